"""The quality report as one JSON document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quality_report_json(report: DataFrame, path: str, order_column: str = "run_order") -> str:
    """Write ``report`` (one small row per feed) as a single JSON array, in ``order_column`` order.

    The report has one row per feed, so gathering it into one document touches a
    handful of rows; the per-feed work that produced it stayed distributed.
    """
    fields = [c for c in report.columns if c != order_column]

    def by_order(a, b):
        return F.when(a["o"] < b["o"], -1).when(a["o"] > b["o"], 1).otherwise(0)

    entries = F.array_sort(F.collect_list(F.struct(F.col(order_column).alias("o"), F.struct(*fields).alias("r"))), by_order)
    document = report.agg(F.to_json(F.transform(entries, lambda e: e["r"])).alias("value"))
    document.coalesce(1).write.mode("overwrite").text(path)
    return path
