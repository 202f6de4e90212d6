"""Operators that depend on the order of rows in a feed.

Feeds are ordered by (arrival time, source file, line number). None of these
operators sorts a whole table into one task or gives a whole key group to one
task: repeats are found with a partial (map-side) minimum per key, and positions
are counted over range partitions, so a key holding a third of all rows is split
across many tasks like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidmart.operators.staging import Staging
from aidmart.session import checkpoint_root


def file_order(arrival: str | Column, source_file: str = "source_file", line_no: str = "line_no") -> Column:
    """Sortable position of a line in its feed: (arrival time, source file, line number)."""
    arrival_col = F.col(arrival) if isinstance(arrival, str) else arrival
    return F.struct(arrival_col.alias("arrival"), F.col(source_file).alias("source_file"), F.col(line_no).alias("line_no"))


def mark_repeats(df: DataFrame, key: Column, order: Column, flag: str = "is_repeat", with_first: bool = False) -> DataFrame:
    """Add ``flag``: true when a line with the same ``key`` comes earlier in ``order``.

    The first occurrence per key is a partial aggregate (combined before the
    shuffle). Keys that repeat are staged as a table and joined back: a join with a
    plain scan, unlike one with an aggregate, lets adaptive execution spread a hot
    key's lines over many tasks. ``key`` must not be NULL (coalesce it).
    With ``with_first`` the first line's order and the key's line count are kept as
    ``first_order`` and ``key_lines``.
    """
    keyed = df.withColumn("_key", key).withColumn("_order", order)
    firsts = keyed.groupBy("_key").agg(F.min("_order").alias("first_order"), F.count(F.lit(1)).alias("key_lines"))
    repeated = Staging(df.sparkSession, "repeated_keys").save(firsts.where("key_lines > 1"), "keys")
    marked = keyed.join(repeated, "_key", "left").withColumns({
        "first_order": F.coalesce("first_order", "_order"),
        "key_lines": F.coalesce("key_lines", F.lit(1)),
    })
    marked = marked.withColumn(flag, F.col("_order") > F.col("first_order"))
    if not with_first:
        marked = marked.drop("first_order", "key_lines")
    return marked.drop("_order")


def first_per_key(df: DataFrame, key: Column, order: Column) -> DataFrame:
    """The earliest row in ``order`` for each ``key``, with all its columns.

    One aggregate of ``min(struct(order, row))``: each task keeps only its own
    earliest row per key before the shuffle, so repeated keys cost no more than
    distinct ones.
    """
    columns = df.columns
    earliest = df.groupBy(key.alias("_key")).agg(F.min(F.struct(order.alias("o"), F.struct(*columns).alias("row"))).alias("_m"))
    return earliest.select(*[F.col(f"_m.row.{c}").alias(c) for c in columns])


def number_in_order(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    name: str = "seq",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 1, 2, 3... (from ``start``) in ``order_cols`` order, within each group of ``group_cols``.

    Rows are range-partitioned on (groups, order), so each task holds an even slice
    even when one group holds most rows. Each task numbers its own rows; per-slice
    row counts (one row per task and group) give the offsets. The slice positions
    are materialised with a reliable checkpoint so a recomputed task cannot number
    rows differently. ``order_cols`` should identify rows; ``group_cols`` must not
    be NULL.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    sliced = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_slot", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sliced = sliced.withColumn("_part", F.shiftright("_slot", 33)).withColumn(
        "_idx", F.col("_slot").bitwiseAND(F.lit((1 << 33) - 1))
    )
    spans = sliced.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = sliced.join(spans, ["_part", *group_cols])
    seq = F.col("_before") + F.col("_idx") - F.col("_first") + F.lit(start)
    return numbered.withColumn(name, seq.cast("bigint")).drop("_slot", "_part", "_idx", "_n", "_first", "_before")


def neighbour_in_order(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    direction: str = "previous",
    prefix: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add, for each row, ``value_cols`` of the previous (or next) row of its group in ``order_cols`` order.

    The window-function form (``lag``/``lead`` over ``partitionBy(group)``) sorts a
    whole group in one task. Here rows are range-partitioned on (group, order) so a
    hot group spans many slices; ``lag``/``lead`` run within each slice, and the first
    (or last) row of a slice takes the boundary row of the group's neighbouring
    slice, found from one row per slice and group. ``order_cols`` should identify rows
    within a group. Neighbour columns are named ``<prefix><value>`` (prefix defaults
    to ``prev_`` or ``next_``); they are NULL where there is no neighbour.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    prefix = prefix or ("prev_" if direction == "previous" else "next_")
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    sliced = df.repartitionByRange(n, *keys).withColumn("_slice", F.spark_partition_id()).checkpoint(eager=True)

    in_slice = Window.partitionBy("_slice", *group_cols).orderBy(*order_cols)
    shift = F.lag if direction == "previous" else F.lead
    edge = F.row_number().over(in_slice) == 1 if direction == "previous" else F.lead(F.lit(1)).over(in_slice).isNull()
    inside = sliced.withColumns({f"_in_{v}": shift(v).over(in_slice) for v in value_cols}).withColumn("_edge", edge)

    boundary_row = F.struct(*order_cols, *[F.col(v).alias(f"_v_{v}") for v in value_cols])
    pick = F.max if direction == "previous" else F.min
    boundaries = sliced.groupBy("_slice", *group_cols).agg(pick(boundary_row).alias("_b"))
    across = Window.partitionBy(*group_cols).orderBy("_slice")
    neighbours = boundaries.withColumn("_nb", (F.lag if direction == "previous" else F.lead)("_b").over(across)).drop("_b")

    joined = inside.join(neighbours, ["_slice", *group_cols], "left")
    filled = {
        f"{prefix}{v}": F.when(F.col("_edge"), F.col(f"_nb._v_{v}")).otherwise(F.col(f"_in_{v}")) for v in value_cols
    }
    return joined.withColumns(filled).drop("_slice", "_edge", "_nb", *[f"_in_{v}" for v in value_cols])
