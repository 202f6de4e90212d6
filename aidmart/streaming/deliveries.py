"""Streaming validation of delivery report lines as they land.

Lines arrive as files in a landing folder and are read with Structured Streaming.
Each micro-batch goes through :class:`DeliveryBatchProcessor` (``foreachBatch``):

* repeats are found against the ids of all earlier batches (a ``seen_ids`` table with
  one folder per batch, periodically compacted into one snapshot) and within the
  batch (first line per id in file order);
* the batch's outputs (annotated lines, per-day issue tallies, the first line of each id
  with its figures) are each written to a folder named for the batch id.

A batch that Spark replays after a failure overwrites exactly its own folders, and
the stream's checkpoint records which batches are done, so a stop and restart
neither loses nor repeats lines. Results are read by combining the batch folders.

Daily figures count the first line of each id in file order, and lines may land in any order.
So a batch keeps the first line of each of its ids, without looking at earlier batches, and the
figures are taken from the first line over all batches: an earlier line that lands late replaces
the one that counted before. Firsts of older batches are folded into one snapshot from time to
time. A watermark would drop lines that land months late.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from aidmart.functions import MAX_VALID_DATE, half_up_ratio, parse_date, parse_key, parse_number, raw_text
from aidmart.operators.ordering import file_order
from aidmart.plans.quality import annotate_deliveries

OUTPUTS = ("lines", "tallies", "kpis")


def landing_stream(spark: SparkSession, landing_dir: str, schema: StructType, max_files_per_trigger: int = 1) -> DataFrame:
    """Read a landing folder of Parquet files as a stream, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class DeliveryBatchProcessor:
    """Audits one micro-batch of delivery lines and writes its outputs under ``out_dir``."""

    def __init__(
        self,
        out_dir: str,
        camps: DataFrame | None = None,
        outputs: Sequence[str] = OUTPUTS,
        now: dt.datetime | None = None,
        compact_every: int = 20,
        max_date: dt.date = MAX_VALID_DATE,
    ):
        unknown = set(outputs) - set(OUTPUTS)
        if unknown:
            raise ValueError(f"unknown outputs: {sorted(unknown)}")
        if "kpis" in outputs and camps is None:
            raise ValueError("daily figures need the camps table")
        self.out_dir = out_dir.rstrip("/")
        self.camps = camps
        self.outputs = tuple(outputs)
        self.now = now or dt.datetime.now().replace(microsecond=0)
        self.compact_every = compact_every
        self.max_date = max_date

    def _path(self, output: str, batch_id: int) -> str:
        return f"{self.out_dir}/{output}/batch_id={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keyed = batch.withColumns({"_key": raw_text(F.col("distribution_id")), "_order": file_order("received_at")}).persist()
        writes, firsts = {}, None
        if "kpis" in self.outputs:
            writes["kpis"] = self._first_lines(keyed)
            self._fold(spark, batch_id)
        if {"lines", "tallies"} & set(self.outputs):
            firsts = keyed.groupBy("_key").agg(F.min("_order").alias("_batch_first"))
            earlier = self._earlier_ids(spark, batch_id)
            if earlier is not None:
                firsts = firsts.join(earlier.distinct().withColumn("_seen", F.lit(True)), "_key", "left")
            else:
                firsts = firsts.withColumn("_seen", F.lit(None).cast("boolean"))
            firsts = firsts.persist()
            marked = keyed.join(firsts, "_key").withColumn(
                "is_repeat", F.coalesce(F.col("_seen"), F.lit(False)) | (F.col("_order") > F.col("_batch_first"))
            )
            annotated = annotate_deliveries(marked.drop("_order", "_batch_first", "_seen"), self.now, self.max_date)
            writes["seen_ids"] = firsts.where(F.col("_seen").isNull()).select("_key")
            if "lines" in self.outputs:
                writes["lines"] = annotated
            if "tallies" in self.outputs:
                writes["tallies"] = annotated.groupBy(F.to_date("received_at").alias("received_day")).agg(
                    F.count(F.lit(1)).alias("lines"), F.sum("issue_count").cast("bigint").alias("issues")
                )
        # The outputs are independent, so they are written as concurrent jobs.
        with ThreadPoolExecutor(max_workers=len(writes)) as pool:
            list(pool.map(lambda item: item[1].write.mode("overwrite").parquet(self._path(item[0], batch_id)), writes.items()))
        if firsts is not None:
            firsts.unpersist()
        keyed.unpersist()

    def _earlier_ids(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """Ids first seen in batches before ``batch_id``: the latest compacted snapshot plus later per-batch folders.

        Every ``compact_every`` batches the ids seen so far are rewritten as one
        snapshot (``seen_compacted/upto=N``, ids of batches below N), so a long stream
        reads one snapshot and a bounded number of small folders. Rewriting the same
        snapshot on a replay gives the same content.
        """
        deltas = _read_if_present(spark, f"{self.out_dir}/seen_ids")
        compacted = _read_if_present(spark, f"{self.out_dir}/seen_compacted")
        base, since = None, 0
        if compacted is not None:
            latest = compacted.where(F.col("upto") <= batch_id).agg(F.max("upto")).first()[0]
            if latest is not None:
                base, since = compacted.where(F.col("upto") == latest).select("_key"), latest
        if deltas is not None:
            recent = deltas.where((F.col("batch_id") >= since) & (F.col("batch_id") < batch_id)).select("_key")
            base = recent if base is None else base.unionByName(recent)
        if base is not None and batch_id > 0 and batch_id % self.compact_every == 0 and since < batch_id:
            base.write.mode("overwrite").parquet(f"{self.out_dir}/seen_compacted/upto={batch_id}")
            base = spark.read.parquet(f"{self.out_dir}/seen_compacted/upto={batch_id}")
        return base

    def _first_lines(self, keyed: DataFrame) -> DataFrame:
        """The first line of each id in the batch, with what it adds to the daily figures.

        A line without a valid date or a known site adds nothing, but still counts as its id's first.
        """
        cost, _ = parse_number(F.col("total_cost_usd"))
        actual = parse_date(F.col("actual_date"))
        planned = parse_date(F.col("planned_date"))
        figures = keyed.select(
            "_key", "_order", actual.alias("delivery_day"), parse_key(F.col("location_sk")).alias("location_sk"),
            cost.alias("cost"), (F.datediff(actual, planned) > F.lit(3)).alias("late"),
        )
        sited = figures.join(self.camps.select("location_sk", "country"), "location_sk", "left")
        return _earliest(sited.select("_key", F.struct("_order", "delivery_day", "country", "cost", "late").alias("first")))

    def _fold(self, spark: SparkSession, batch_id: int) -> None:
        """Every ``compact_every`` batches, keep the firsts of all earlier batches as one snapshot."""
        if batch_id > 0 and batch_id % self.compact_every == 0:
            earlier = first_lines(spark, self.out_dir, batch_id)
            if earlier is not None:
                earlier.write.mode("overwrite").parquet(f"{self.out_dir}/kpis_folded/upto={batch_id}")


def _earliest(firsts: DataFrame) -> DataFrame:
    return firsts.groupBy("_key").agg(F.min("first").alias("first"))


def first_lines(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame | None:
    """The first line of each id over all batches (or those before one), from the newest snapshot and what came after it."""
    out_dir = out_dir.rstrip("/")
    recent, folded = _read_if_present(spark, f"{out_dir}/kpis"), _read_if_present(spark, f"{out_dir}/kpis_folded")
    if recent is None:
        return None
    if before is not None:
        recent = recent.where(F.col("batch_id") < before)
        folded = None if folded is None else folded.where(F.col("upto") < before)
    newest = folded.agg(F.max("upto")).first()[0] if folded is not None else None
    if newest is not None:
        recent = recent.where(F.col("batch_id") >= newest).select("_key", "first").union(folded.where(F.col("upto") == newest).select("_key", "first"))
    return _earliest(recent)


def run_delivery_stream(
    stream: DataFrame, processor: DeliveryBatchProcessor, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream with ``processor`` on every micro-batch; with ``available_now`` it stops when the landing folder is drained."""
    writer = stream.writeStream.foreachBatch(processor).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def annotated_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """All annotated lines written so far (one row per line, whichever batch carried it)."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/lines").drop("batch_id")


def quality_score_by_day(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quality score per arrival day and cumulatively, from the per-batch tallies written so far."""
    per_day = (
        spark.read.parquet(f"{out_dir.rstrip('/')}/tallies")
        .groupBy("received_day")
        .agg(F.sum("lines").cast("bigint").alias("lines"), F.sum("issues").cast("bigint").alias("issues"))
    )
    running = Window.orderBy("received_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_totals = per_day.withColumns(
        {"cumulative_lines": F.sum("lines").over(running), "cumulative_issues": F.sum("issues").over(running)}
    )

    def score(lines: str, issues: str):
        return half_up_ratio((F.col(lines) - F.col(issues)) * F.lit(100), F.col(lines), 2)

    return with_totals.select(
        "received_day",
        "lines",
        "issues",
        score("lines", "issues").alias("day_score_pct"),
        F.col("cumulative_lines").cast("bigint").alias("cumulative_lines"),
        F.col("cumulative_issues").cast("bigint").alias("cumulative_issues"),
        score("cumulative_lines", "cumulative_issues").alias("cumulative_score_pct"),
    )


def daily_kpis(spark: SparkSession, out_dir: str) -> DataFrame:
    """Deliveries, spend and late deliveries per delivery day and country, from all lines landed so far in whatever order."""
    counted = first_lines(spark, out_dir).select("first.*").where("delivery_day is not null and country is not null")
    return counted.groupBy("delivery_day", "country").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("cost").alias("spend_usd"),
        F.count_if(F.col("late")).alias("late_deliveries"),
    )
