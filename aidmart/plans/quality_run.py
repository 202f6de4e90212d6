"""The end-to-end quality job: audit the three raw feeds, write annotated copies and one scored report.

Each feed is audited once and written; everything after that (issue log, scores,
breakdowns, samples) is computed from the written copy, which cuts the lineage so
a lost executor never re-runs the audits.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aidmart.functions import MAX_VALID_DATE
from aidmart.plans import quality
from aidmart.sources.csv import csv_sink, read_feed_csv
from aidmart.sources.report_json import quality_report_json

RUN_ORDER = ["delivery_reports", "beneficiary_updates", "funding_reports"]


def feed_report(audited: DataFrame, table_name: str, samples_per_type: int = 3, max_date: dt.date = MAX_VALID_DATE) -> DataFrame:
    """One report row for an audited feed: counts, score, breakdown map and up to three samples per type."""
    log = quality.feed_issue_log(audited, table_name, max_date=max_date)
    score = quality.feed_score(audited, table_name)
    breakdown = quality.issue_breakdown(log).groupBy("table_name").agg(
        F.map_from_entries(F.collect_list(F.struct("issue_type", "issue_count"))).alias("issue_breakdown")
    )
    samples = (
        quality.issue_samples(log, samples_per_type)
        .groupBy("table_name", "issue_type")
        .agg(F.array_sort(F.collect_list(F.struct("sample_no", F.struct(F.col("row_id").alias("row"), "detail").alias("s")))).alias("items"))
        .groupBy("table_name")
        .agg(F.map_from_entries(F.collect_list(F.struct("issue_type", F.transform("items", lambda x: x["s"])))).alias("sample_issues"))
    )
    empty_counts = F.create_map().cast("map<string,bigint>")
    empty_samples = F.create_map().cast("map<string,array<struct<row:string,detail:string>>>")
    return (
        score.join(breakdown, "table_name", "left")
        .join(samples, "table_name", "left")
        .select(
            "table_name",
            "total_records",
            "total_issues",
            "quality_score_pct",
            F.coalesce(F.col("issue_breakdown"), empty_counts).alias("issue_breakdown"),
            F.coalesce(F.col("sample_issues"), empty_samples).alias("sample_issues"),
        )
    )


def run_quality(
    spark: SparkSession, feeds: dict[str, DataFrame], out_dir: str, now: dt.datetime | None = None, csv_copies: bool = False,
    max_date: dt.date = MAX_VALID_DATE,
) -> DataFrame:
    """Audit each feed, write annotated copies and the report (JSON document and table); return the report table.

    With ``csv_copies`` the annotated feeds are also written as headed CSV under
    ``out_dir/annotated_csv/<feed>``. Delivery dates after ``max_date`` are issues.
    """
    now = now or dt.datetime.now().replace(microsecond=0)
    names = [n for n in RUN_ORDER if n in feeds]

    def audit_one(name: str) -> DataFrame:
        annotated_path = f"{out_dir}/annotated/{name}"
        quality.audit_feed(feeds[name], name, now, max_date).write.mode("overwrite").parquet(annotated_path)
        written = spark.read.parquet(annotated_path)
        if csv_copies:
            csv_sink(written, f"{out_dir}/annotated_csv/{name}")
        return written

    # The feeds are independent: their audits run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        written = list(pool.map(audit_one, names))
    reports = [feed_report(df, name, max_date=max_date).withColumn("run_order", F.lit(order)) for order, (name, df) in enumerate(zip(names, written))]
    report = reports[0]
    for part in reports[1:]:
        report = report.unionByName(part)
    table_path = f"{out_dir}/quality_report_table"
    report.write.mode("overwrite").parquet(table_path)
    stored = spark.read.parquet(table_path)
    quality_report_json(stored.withColumnRenamed("table_name", "table"), f"{out_dir}/quality_report.json")
    return stored.select(
        "table_name",
        "total_records",
        "total_issues",
        "quality_score_pct",
        "issue_breakdown",
        F.size("issue_breakdown").alias("distinct_issue_types"),
        "run_order",
    ).orderBy("run_order")


def run_quality_on_csv(
    spark: SparkSession, in_dir: str, out_dir: str, now: dt.datetime | None = None, names: Sequence[str] = tuple(RUN_ORDER),
    max_date: dt.date = MAX_VALID_DATE,
) -> DataFrame:
    """Run the quality job on the landed CSV folders ``in_dir/<feed>/`` of all ``names``; an absent folder is an error."""
    feeds = {name: read_feed_csv(spark, f"{in_dir.rstrip('/')}/{name}") for name in names}
    return run_quality(spark, feeds, out_dir, now, csv_copies=True, max_date=max_date)


def audit_csv_feeds(
    spark: SparkSession, in_dir: str, out_dir: str, now: dt.datetime | None = None, names: Sequence[str] = tuple(RUN_ORDER),
    max_date: dt.date = MAX_VALID_DATE,
) -> DataFrame:
    """Run the quality job on landed CSV folders and return one row per record with its issue codes.

    ``characters`` is a control total of the record as read: the code points of all its text
    columns but the file name. It is also kept in the annotated copies.
    """
    feeds = {}
    for name in names:
        feed = read_feed_csv(spark, f"{in_dir.rstrip('/')}/{name}")
        lengths = [F.coalesce(F.length(c), F.lit(0)) for c, kind in feed.dtypes if kind == "string" and c != "source_file"]
        feeds[name] = feed.withColumn("characters", reduce(Column.__add__, lengths).cast("bigint"))
    run_quality(spark, feeds, out_dir, now, csv_copies=True, max_date=max_date)
    lines = [
        spark.read.parquet(f"{out_dir}/annotated/{name}").select(
            F.lit(name).alias("table_name"), "source_file", "line_no",
            F.col(quality.FEED_SPECS[name].codes_column).alias("issue_codes"), "issue_count", "characters",
        )
        for name in names
    ]
    return reduce(DataFrame.unionByName, lines)
