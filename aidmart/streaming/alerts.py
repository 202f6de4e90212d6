"""Streaming delay alerts: one alert per late delivery, with repeats of a recent alert dropped.

A line is late when both dates are valid and the delivery came more than the
threshold after plan. It raises an alert unless an alert for the same delivery id
was raised from a line received at most ``repeat_window`` earlier. Whether a line
alerts depends on the last alert actually raised for its id (a chain that
``dropDuplicatesWithinWatermark`` cannot express), so each micro-batch:

1. keeps only late lines, and joins each id's last alert time from earlier batches
   (a state table with one folder per batch; only state newer than the batch's
   first line minus the window is read, so old state is skipped by Parquet
   statistics);
2. hash-partitions the late lines by id and sorts each partition by (id, file
   order); one ``mapInPandas`` pass walks the sorted rows and applies the chain rule,
   carrying the last alert across Arrow batches, so the cost is one pass over the
   late lines with no per-id call;
3. writes the batch's alerts, with site and program, and the batch's last alert per
   id, each to a folder named for the batch id, so a replayed batch replaces its
   own output and a restart neither loses nor repeats alerts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aidmart.functions import ntz_literal, parse_date, parse_key, raw_text

ALERT_SCHEMA = (
    "alert_key string, source_file string, line_no int, distribution_id string, received_at timestamp_ntz, "
    "planned_date date, actual_date date, delay_days int, location_sk bigint, program_sk bigint"
)


def late_lines(lines: DataFrame, threshold: int = 3) -> DataFrame:
    """Lines with two valid dates and a delay above ``threshold``, with parsed keys and the id they alert for."""
    planned = parse_date(F.col("planned_date"))
    actual = parse_date(F.col("actual_date"))
    return lines.select(
        raw_text(F.col("distribution_id")).alias("alert_key"),
        "source_file",
        "line_no",
        "distribution_id",
        "received_at",
        planned.alias("planned_date"),
        actual.alias("actual_date"),
        F.datediff(actual, planned).alias("delay_days"),
        parse_key(F.col("location_sk")).alias("location_sk"),
        parse_key(F.col("program_sk")).alias("program_sk"),
    ).where(F.col("delay_days") > F.lit(threshold))


def _chain(repeat_window: dt.timedelta):
    window = pd.Timedelta(repeat_window)
    columns = [f.split()[0] for f in ALERT_SCHEMA.split(", ")]

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, last = None, None
        for part in batches:
            keep = []
            for k, received, prior in zip(part["alert_key"], part["received_at"], part["prior_alert"]):
                if k != key:
                    key, last = k, (None if pd.isna(prior) else pd.Timestamp(prior))
                received = pd.Timestamp(received)
                raise_it = last is None or received - last > window
                keep.append(raise_it)
                if raise_it:
                    last = received
            yield part.loc[keep, columns]

    return walk


def _read_if_present(spark, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class AlertBatchProcessor:
    """Raises the alerts of one micro-batch of delivery lines and writes them under ``out_dir``."""

    def __init__(self, out_dir: str, camps: DataFrame, programs: DataFrame, threshold: int = 3,
                 repeat_window: dt.timedelta = dt.timedelta(days=7)):
        self.out_dir = out_dir.rstrip("/")
        self.camps = camps.select("location_sk", "country", "camp_name")
        self.programs = programs.select("program_sk", "program_name")
        self.threshold = threshold
        self.repeat_window = repeat_window

    def _path(self, output: str, batch_id: int) -> str:
        return f"{self.out_dir}/{output}/batch_id={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        late = late_lines(batch, self.threshold).persist()
        first_seen = late.agg(F.min("received_at")).first()[0]
        state = _read_if_present(spark, f"{self.out_dir}/state") if first_seen is not None else None
        if state is not None:
            horizon = ntz_literal(first_seen - self.repeat_window)
            prior = (
                state.where((F.col("batch_id") < batch_id) & (F.col("last_alert") >= horizon))
                .groupBy("alert_key")
                .agg(F.max("last_alert").alias("prior_alert"))
            )
            with_prior = late.join(prior, "alert_key", "left")
        else:
            with_prior = late.withColumn("prior_alert", F.lit(None).cast("timestamp_ntz"))
        ordered = with_prior.repartition("alert_key").sortWithinPartitions("alert_key", "received_at", "source_file", "line_no")
        raised = ordered.mapInPandas(_chain(self.repeat_window), ALERT_SCHEMA)
        # Inside a micro-batch this is an ordinary batch join, so Spark's size-checked broadcast picks the strategy.
        enriched = raised.join(self.camps, "location_sk", "left").join(self.programs, "program_sk", "left")
        enriched.write.mode("overwrite").parquet(self._path("raised", batch_id))
        written = spark.read.parquet(self._path("raised", batch_id))
        written.groupBy("alert_key").agg(F.max("received_at").alias("last_alert")).write.mode("overwrite").parquet(
            self._path("state", batch_id)
        )
        late.unpersist()


def run_alert_stream(stream: DataFrame, processor: AlertBatchProcessor, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Start the alert stream; with ``available_now`` it stops when the landing folder is drained."""
    writer = stream.writeStream.foreachBatch(processor).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def raised_alerts(spark, out_dir: str) -> DataFrame:
    """Every alert raised so far, with site and program (NULL when the key is unreadable or unknown)."""
    return spark.read.parquet(f"{out_dir.rstrip('/')}/raised").select(
        "source_file", "line_no", "distribution_id", "received_at", "planned_date", "actual_date", "delay_days",
        "country", "camp_name", "program_name",
    )
