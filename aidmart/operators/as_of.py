"""As-of join: each event with the state that its group is in at the event's time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aidmart.session import checkpoint_root


def as_of(events: DataFrame, states: DataFrame, group: str, at: str, partitions: int | None = None) -> DataFrame:
    """Add ``state`` to each event: the greatest one of its ``group`` that begins no later than ``at``.

    ``states`` has the columns ``group`` and ``state``, a struct whose first field is the time at which
    it begins. Events and states are sorted together into even slices by group and time, so
    a group with a third of all rows spans many tasks and nobody's events are paired with their
    states. Each slice then takes over the state in which the slice before it ended: one row per
    slice, the only data that is broadcast. ``state`` is NULL before a group's first state and for events
    without a group or time. Repeated events stay; without states every ``state`` is NULL.
    """
    spark = events.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    begins, kind = f"state.{states.schema['state'].dataType.names[0]}", states.schema["state"].dataType
    rows = events.select(F.col(group).alias("_group"), F.col(at).alias("_at"), F.struct(*events.columns).alias("_event"), F.lit(None).cast(kind).alias("state"))
    changes = states.where(F.col(group).isNotNull()).select(
        F.col(group).alias("_group"), F.col(begins).alias("_at"), F.lit(None).cast(rows.schema["_event"].dataType).alias("_event"), "state"
    )
    merged = rows.union(changes).withColumns({"_last": F.col("_event").isNotNull(), "_tie": F.xxhash64("_event", "state")})
    sliced = merged.repartitionByRange(n, "_group", "_at", "_last", "_tie").withColumn("_slice", F.spark_partition_id()).drop("_tie").checkpoint()

    # Only the last group of a slice can go on in the next one.
    ends = sliced.groupBy("_slice").agg(F.max(F.struct("_group", "state")).alias("end")).select("_slice", "end.*")
    so_far = F.max("state").over(Window.partitionBy("_group").orderBy("_slice"))
    before = F.lag(F.struct("_group", "state")).over(Window.orderBy("_slice"))
    carried = ends.withColumn("state", so_far).select("_slice", before.alias("_before")).select(
        "_slice", F.col("_before._group").alias("_group"), F.col("_before.state").alias("_carried")
    ).where("_carried is not null")
    within = Window.partitionBy("_slice", "_group").orderBy("_at", "_last").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = sliced.withColumn("state", F.max("state").over(within)).where("_last").join(F.broadcast(carried), ["_slice", "_group"], "left")
    return found.select("_event.*", F.greatest("state", "_carried").alias("state"))
