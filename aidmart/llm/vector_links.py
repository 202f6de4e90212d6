"""Near-duplicate embeddings: NN-descent over representatives of tight balls.

Vectors within half the link angle of a leader all link with each other, so a leader stands for
its ball and a large group of near copies is never compared pair by pair. Each leader has a list of its
nearest leaders, however far they are. The lists start from vectors that lie next to each other in
several random-hyperplane orders and are refined by comparing neighbours of neighbours until no list
improves. Pairs close enough to link are then followed through their groups, with lists that grow
while they are full, until nothing new turns up. A vector's links to a neighbouring ball follow from
its angle to that ball's leader; only where the bounds leave it open are the ball's members compared
one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidmart.llm.components import connected_components
from aidmart.operators.staging import Staging

ORDERS = 12  # random-hyperplane orders that seed the graph
ELECTIONS = 4  # orders used to form balls
CODE_BITS = 60
NEXT = 3  # following vectors compared in each order
NEIGHBOURS = 24  # nearest leaders in each list, and as many that list a leader themselves
GROUPS = 64  # neighbourhoods compared at once
FIRST_LIST = 16
FEW_LINKS = 3  # vectors with at most so many links are audited on their own
_SLACK = 1e-7  # bounds on angles leave room for rounding; such cases are compared exactly
_ROUGH = 1e-3  # the same for angles in single precision


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _prepare(size: int):
    """Unit vectors of the given length with their codes; vectors without a direction are left out."""
    planes = np.random.default_rng(7).standard_normal((size, ORDERS * CODE_BITS))
    powers = 1 << np.arange(CODE_BITS - 1, -1, -1, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column("embedding")).astype(float)
            with np.errstate(all="ignore"):
                values = values / np.abs(values).max(axis=1, keepdims=True)
                values = values / np.linalg.norm(values, axis=1, keepdims=True)
            good = np.isfinite(values).all(axis=1)
            values = values[good]
            codes = (values @ planes > 0).reshape(len(values), ORDERS, CODE_BITS) @ powers
            yield pa.record_batch({
                "vec_id": batch.column("vec_id").filter(pa.array(good)),
                "unit": pa.FixedSizeListArray.from_arrays(values.ravel(), size).cast(pa.list_(pa.float64())),
                "codes": pa.FixedSizeListArray.from_arrays(codes.ravel(), ORDERS).cast(pa.list_(pa.int64())),
            })

    return run


def _with_cosine(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Replace two columns of unit vectors by their ``cosine``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cosine = np.einsum("ij,ij->i", _matrix(batch.column(left)), _matrix(batch.column(right)))
                yield batch.drop_columns([left, right]).append_column("cosine", pa.array(cosine))

    rest = pairs.drop(left, right)
    return pairs.mapInArrow(run, rest.withColumn("cosine", F.lit(0.0)).schema)


def _angle(cosine: str) -> Column:
    return F.acos(F.least(F.greatest(F.col(cosine), F.lit(-1.0)), F.lit(1.0)))


def _form_balls(units: DataFrame, staging: Staging, half: float, bits: int) -> DataFrame:
    """``vec_id``, ``leader`` and ``angle`` to it. The smallest id of each code prefix leads those close to it."""
    free, placed = units, []
    for k in range(ELECTIONS):
        coded = free.withColumn("bucket", F.shiftright(F.col("codes")[k], CODE_BITS - bits))
        leaders = coded.groupBy("bucket").agg(F.min(F.struct("vec_id", "unit")).alias("lead"))
        leaders = staging.save(leaders.select("bucket", F.col("lead.vec_id").alias("leader"), F.col("lead.unit").alias("lead")), f"leaders_{k}")
        compared = _with_cosine(coded.join(leaders, "bucket").select("vec_id", "leader", "unit", "lead"), "unit", "lead")
        joined = compared.withColumn("angle", F.when(F.col("vec_id") == F.col("leader"), 0.0).otherwise(_angle("cosine")))
        placed.append(staging.save(joined.where(F.col("angle") <= half - _SLACK).select("vec_id", "leader", "angle"), f"ball_{k}"))
        free = staging.save(free.join(placed[-1].select("vec_id"), "vec_id", "left_anti"), f"free_{k}")
    balls = free.select("vec_id", F.col("vec_id").alias("leader"), F.lit(0.0).alias("angle"))
    for part in placed:
        balls = balls.union(part)
    return staging.save(balls, "balls")


def _may_link(cosine: np.ndarray, reach: float, radius: np.ndarray, other_radius: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1)) <= reach + radius + other_radius + _ROUGH


def _seed(reach: float):
    """Pairs of leaders that follow each other in one of the orders."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        rows = pa.Table.from_batches(parts).sort_by([("order", "ascending"), ("code", "ascending")]).combine_chunks()
        order, ids, radius = (rows[c].to_numpy() for c in ("order", "leader", "radius"))
        units = _matrix(rows["unit"].combine_chunks())
        for step in range(1, NEXT + 1):
            cosine = np.einsum("ij,ij->i", units[:-step], units[step:]).astype(np.float32)
            near = _may_link(cosine, reach, radius[:-step], radius[step:])
            same = order[:-step] == order[step:]
            for a, b in ((ids[:-step], ids[step:]), (ids[step:], ids[:-step])):
                yield pa.record_batch({"a": a[same], "b": b[same], "cosine": cosine[same], "near": near[same]})

    return run


def _introduce(reach: float):
    """Compare the members of each neighbourhood, for rows that are sorted by ``via``.

    Pairs with a new member come out if they may link or if ``b`` is nearer to ``a`` than the last of
    its list.
    """

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        via, ids, last, radius, new = (rows[c].to_numpy() for c in ("via", "member", "last", "radius", "new"))
        units = _matrix(rows["unit"].combine_chunks())
        starts = np.flatnonzero(np.append(True, via[1:] != via[:-1]))
        sizes = np.diff(np.append(starts, len(via)))
        for k in range(0, len(starts), GROUPS):
            size = sizes[k : k + GROUPS, None]
            place = np.arange(size.max())
            at = np.minimum(starts[k : k + GROUPS, None] + place, len(via) - 1)
            there = place < size
            cosine = units[at] @ units[at].transpose(0, 2, 1)
            pairs = there[:, :, None] & there[:, None, :] & (new[at][:, :, None] | new[at][:, None, :]) & (place[:, None] != place)
            near = _may_link(cosine, reach, radius[at][:, :, None], radius[at][:, None, :])
            group, i, j = np.nonzero(pairs & (near | (cosine > last[at][:, :, None])))
            yield pa.record_batch({"a": ids[at[group, i]], "b": ids[at[group, j]], "cosine": cosine[group, i, j], "near": near[group, i, j]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if batch.num_rows:
                rows = pa.Table.from_batches([batch])
                rows = (pa.concat_tables([rest, rows]) if rest else rows).combine_chunks()
                via = rows["via"].to_numpy()
                whole = int(np.searchsorted(via, via[-1]))  # the last neighbourhood may go on in the next batch
                if whole:
                    yield from compare(rows.slice(0, whole))
                rest = rows.slice(whole)
        if rest:
            yield from compare(rest)

    return run


def _nearest(pairs: DataFrame) -> DataFrame:
    """The first ``NEIGHBOURS`` ``b`` of each ``a``."""
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    return pairs.withColumn("place", place).where(F.col("place") <= NEIGHBOURS).drop("place")


def _neighbours(leaders: DataFrame, staging: Staging, reach: float) -> DataFrame:
    """Pairs (``a`` < ``b``) of leaders whose balls may link, met while every leader's list was refined."""
    ordered = leaders.select("leader", "unit", "radius", F.posexplode("codes").alias("order", "code"))
    kind = "a long, b long, cosine float, near boolean"
    met = [staging.save(ordered.repartitionByRange("order", "code").mapInArrow(_seed(reach), kind), "met_0")]
    known = met[0].groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    lists = staging.save(_nearest(known.withColumn("new", F.lit(True))), "lists_0")
    slim = leaders.select(F.col("leader").alias("member"), F.col("unit").cast("array<float>").alias("unit"), "radius")
    while lists.where("new").take(1):
        back = _nearest(lists.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine", "new"))
        edges = lists.union(back).groupBy(F.col("a").alias("via"), F.col("b").alias("member")).agg(F.max("new").alias("new"))
        edges = staging.save(edges, f"edges_{len(met)}")
        edges = edges.join(edges.where("new").select("via").distinct(), "via", "left_semi")
        last = lists.groupBy(F.col("a").alias("member")).agg(F.when(F.count("*") < NEIGHBOURS, -2.0).otherwise(F.min("cosine")).cast("float").alias("last"))
        rows = edges.join(slim.join(last, "member"), "member").select("via", "member", "last", "radius", "new", "unit")
        compared = rows.repartition("via").sortWithinPartitions("via").mapInArrow(_introduce(reach), kind)
        met.append(staging.save(compared, f"met_{len(met)}"))
        both = lists.select("a", "b", "cosine", F.lit(False).alias("new")).union(met[-1].select("a", "b", "cosine", F.lit(True)))
        # A pair that was met again keeps its first cosine, as sums in another order may round differently.
        once = both.groupBy("a", "b").agg(F.min(F.struct("new", "cosine")).alias("pair")).select("a", "b", "pair.cosine", "pair.new")
        lists = staging.save(_nearest(once), f"lists_{len(met)}")
    return reduce(DataFrame.union, met).where("near AND a < b").select("a", "b").distinct()


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select("a", "b", "angle").union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "angle"))


def _descend(leaders: DataFrame, staging: Staging, reach: float) -> DataFrame:
    """All found pairs (``a`` < ``b``) of leaders whose balls may link."""
    left, right = (leaders.select(F.col("leader").alias(k), F.col("unit").alias(f"unit_{k}"), F.col("radius").alias(f"radius_{k}")) for k in "ab")

    def linkable(pairs: DataFrame) -> DataFrame:
        compared = _with_cosine(pairs.join(left, "a").join(right, "b"), "unit_a", "unit_b").withColumn("angle", _angle("cosine"))
        return compared.where(F.col("angle") <= F.lit(reach) + F.col("radius_a") + F.col("radius_b") + _SLACK).select("a", "b", "angle")

    graph = staging.save(linkable(_neighbours(leaders, staging, reach)), "graph_0")
    longest, step = FIRST_LIST, 0
    while True:
        step += 1
        near = _both_ways(graph).withColumn("place", F.row_number().over(Window.partitionBy("a").orderBy("angle", "b")))
        lists = near.where(F.col("place") <= longest)
        met = lists.select(F.col("a").alias("via"), F.col("b").alias("a")).join(lists.select(F.col("a").alias("via"), "b"), "via")
        new = met.where("a < b").select("a", "b").distinct().join(graph, ["a", "b"], "left_anti")
        found = staging.save(linkable(new), f"found_{step}")
        full = bool(near.where(F.col("place") > longest).take(1))
        if not found.take(1) and not full:
            return graph
        graph = staging.save(graph.union(found), f"graph_{step}")
        longest *= 2 if full else 1


def _count_links(units: DataFrame, balls: DataFrame, leaders: DataFrame, graph: DataFrame, staging: Staging, threshold: float) -> DataFrame:
    """``vec_id``, ``leader``, ``other`` (a neighbouring ball's leader) and ``links`` into that ball."""
    reach = math.acos(threshold)
    others = leaders.select(F.col("leader").alias("other"), F.col("unit").alias("lead"), "radius", "size")
    near = _both_ways(graph).select(F.col("a").alias("leader"), F.col("b").alias("other"))
    pairs = balls.select("vec_id", "leader").join(near, "leader").join(units.select("vec_id", "unit"), "vec_id").join(others, "other")
    seen = _with_cosine(pairs, "unit", "lead").withColumn("angle", _angle("cosine"))
    seen = staging.save(seen.where(F.col("angle") <= reach + F.col("radius") + _SLACK), "near_balls")
    alone = F.col("size") == 1
    whole = (~alone & (F.col("angle") + F.col("radius") <= reach - _SLACK)) | (alone & (F.col("cosine") >= threshold))
    sure = seen.where(whole).select("vec_id", "leader", "other", F.col("size").alias("links"))
    members = balls.select(F.col("leader").alias("other"), F.col("vec_id").alias("member"))
    members = members.join(units.select(F.col("vec_id").alias("member"), F.col("unit").alias("member_unit")), "member").drop("member")
    open_ = seen.where(~whole & ~alone).select("vec_id", "leader", "other").join(units.select("vec_id", "unit"), "vec_id")
    checked = _with_cosine(open_.join(members, "other"), "unit", "member_unit").where(F.col("cosine") >= threshold)
    return staging.save(sure.union(checked.groupBy("vec_id", "leader", "other").agg(F.count("*").alias("links"))), "links")


def audit_recall(vectors: DataFrame, counted: DataFrame, threshold: float, queries: int = 500) -> tuple[float, float]:
    """Mean share of a vector's true links that ``counted`` has: over all vectors, and over those with few.

    Each is taken over up to ``queries`` vectors or more, compared with every vector; those without
    any true link do not count. Large groups thus cannot hide that small ones were missed.
    """
    mixed = counted.select("vec_id", "n_links").orderBy(F.xxhash64("vec_id"))
    chosen = mixed.limit(queries).withColumn("mixed", F.lit(True)).union(mixed.where(F.col("n_links") <= FEW_LINKS).limit(queries).withColumn("mixed", F.lit(False)))
    sample = vectors.join(chosen.groupBy("vec_id", "n_links").agg(F.max("mixed").alias("mixed")), "vec_id").collect()
    if not sample:
        return 1.0, 1.0
    wanted = np.array([r.unit for r in sample]).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch({"query": np.arange(wanted.shape[1]), "links": (_matrix(batch.column("unit")) @ wanted >= threshold).sum(axis=0)})

    true = vectors.select("unit").mapInArrow(run, "query long, links long").groupBy("query").agg(F.sum("links").alias("links")).collect()
    shares = [(sample[r.query], r.links - 1, min(1.0, sample[r.query].n_links / (r.links - 1))) for r in true if r.links > 1]
    overall = [share for row, _, share in shares if row.mixed]
    few = [share for _, links, share in shares if links <= FEW_LINKS]
    return float(np.mean(overall or [1.0])), float(np.mean(few or [1.0]))


def _link_length(vectors: DataFrame, size: int, count: int, threshold: float, least_recall: float) -> DataFrame:
    """``vec_id``, ``n_links`` and ``smallest`` id of the component, for ``count`` vectors of length ``size``."""
    staging = Staging(vectors.sparkSession, "vector_links")
    units = staging.save(vectors.mapInArrow(_prepare(size), "vec_id long, unit array<double>, codes array<long>"), "units")
    reach = math.acos(threshold)
    balls = _form_balls(units, staging, reach / 2, max(1, int(math.log2(count)) - 1))
    described = balls.groupBy("leader").agg(F.max("angle").alias("radius"), F.count("*").alias("size"))
    leaders = staging.save(described.join(units.withColumnRenamed("vec_id", "leader"), "leader"), "leaders")
    graph = _descend(leaders, staging, reach)
    links = _count_links(units, balls, leaders, graph, staging, threshold)

    outside = links.groupBy("vec_id").agg(F.sum("links").alias("outside"))
    counted = balls.join(leaders.select("leader", "size"), "leader").join(outside, "vec_id", "left")
    counted = counted.select("vec_id", "leader", (F.col("size") - 1 + F.coalesce("outside", F.lit(0))).alias("n_links"))
    counted = staging.save(counted, "counted")
    overall, few = audit_recall(units, counted, threshold)
    if min(overall, few) < least_recall:
        raise RuntimeError(f"of a sampled vector's links only {overall:.3f} were found on average, {few:.3f} for vectors with up to {FEW_LINKS} links")

    parts = connected_components(links.select("leader", "other").distinct(), staging, "ball_components").toDF("leader", "part")
    firsts = balls.groupBy("leader").agg(F.min("vec_id").alias("first")).join(parts, "leader", "left")
    firsts = staging.save(firsts.withColumn("part", F.coalesce("part", "leader")), "firsts")
    smallest = staging.save(firsts.groupBy("part").agg(F.min("first").alias("smallest")), "smallest")
    return staging.save(counted.join(firsts, "leader").join(smallest, "part").select("vec_id", "n_links", "smallest"), "named")


def link_vectors(vectors: DataFrame, threshold: float = 0.9, least_recall: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored. Vectors link when
    their cosine in double precision is at least ``threshold``. ``component_id`` is the smallest
    ``vec_id`` reachable by links and ``kept`` marks the vector of that id. Vectors that are NULL,
    zero, hold a NULL or non-finite component or lack an id link with nothing; others link with vectors
    of their own length. Rows that repeat an id count as one vector, that of the largest embedding. Found
    links are checked against a full comparison of a sample; a mean recall below ``least_recall``, over
    all vectors or over those with few links, raises an error instead of returning a partial result.
    """
    usable = F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & ~F.exists("embedding", lambda x: x.isNull())
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    once = rows.where(usable).groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    sizes = once.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("vectors")).where("vectors > 1").orderBy("size").collect()
    ids = vectors.select("vec_id")
    if not sizes:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    named = reduce(DataFrame.union, [_link_length(once.where(F.size("embedding") == size), size, count, threshold, least_recall) for size, count in sizes])
    component = F.coalesce("smallest", "vec_id")
    return ids.join(named, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
