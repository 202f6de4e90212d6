"""Near-duplicate documents by the Jaccard similarity of their word n-grams: a grouped prefix join.

Two sets with a similarity of at least t share a shingle among the rarest n - ceil(t n) + 1
of each, so only those prefixes need an index. The join keeps the work near the number of
real copies:

* Documents with the same set count once, as one class.
* Shingles that a single class holds can link nothing. They leave after one shuffle, and with
  them all classes that lack enough shared shingles for any partner.
* Classes with the same size and the same prefix form one group. Groups meet in the index,
  pairs that sizes and positions rule out go, and members are then compared on whole sets.
* Groups first meet only the leading group of each index entry. After that, only pairs that
  are not yet connected are compared, so a set of many copies is not compared pair by pair,
  and every link that joins two components is still found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aidmart.llm.blocks import bucket_count, pack, unpack
from aidmart.llm.components import connected_components
from aidmart.llm.words import by_bytes, mix, shingle_sets, split_words
from aidmart.operators.staging import Staging

# A shingle or set that at least this share of all documents holds is spread over many
# tasks. At most 1 / COMMON_SHARE times the mean set size of shingles can be that common.
COMMON_SHARE = 0.01

_ROW = {"shingle": np.int64, "class": np.int64, "n": np.int32, "docs": np.int64}
_BLOCK = "bucket long, shingle binary, class binary, n binary, docs binary"


def _signature(shingles: np.ndarray) -> int:
    """One 64-bit value for a set of shingles."""
    parts = np.array([len(shingles), shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(shingles)], np.uint64)
    return int(mix(np.array([mix(parts).sum(dtype=np.uint64)])).view(np.int64)[0])


def _describe_sets(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Set size and signature of each document, and the shingles that are common in a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            sets = list(shingle_sets(split_words(batch.column("text")), size))
            values, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts >= max(2, len(sets) * COMMON_SHARE)
            none: list = [[]] * (len(sets) - 1)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "class": pa.array([_signature(s) if len(s) else None for s in sets], pa.int64()),
                "common": pa.array([values[often].view(np.int64), *none], pa.list_(pa.int64())),
                "common_docs": pa.array([counts[often], *none], pa.list_(pa.int64())),
            })

    return run


def _list_shingles(size: int, common: dict[int, int], home: dict[int, int], buckets: int):
    """Shingles with their classes, in blocks by shingle; common shingles are dealt out by class instead.

    A class occurs once per task, and a very common one only at its home document.
    """
    known = np.array(sorted(common), np.int64)
    holders = np.array([common[h] for h in known.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in by_bytes(batches, "text"):
            sets, classes = [], []
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), shingle_sets(split_words(batch.column("text")), size)):
                if len(found) and (key := _signature(found)) not in seen and home.get(key, doc_id) == doc_id:
                    seen.add(key)
                    sets.append(found.view(np.int64))
                    classes.append(key)
            if not sets:
                continue
            lengths = [len(s) for s in sets]
            shingles = np.concatenate(sets)
            at = np.minimum(np.searchsorted(known, shingles), max(0, len(known) - 1))
            docs = np.where(known[at] == shingles, holders[at], 0) if len(known) else np.zeros(len(shingles), np.int64)
            owner = np.repeat(np.array(classes, np.int64), lengths)
            rows = {"shingle": shingles, "class": owner, "n": np.repeat(np.array(lengths, np.int32), lengths), "docs": docs}
            yield pack(rows, np.where(docs > 0, owner, shingles), buckets)

    return run


def _columns(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """All rows of one partition as arrays."""
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return {}
    return {c.name: np.concatenate([b.column(k).to_numpy(zero_copy_only=False) for b in parts]) for k, c in enumerate(parts[0].schema)}


def _runs(sorted_values: np.ndarray) -> np.ndarray:
    """First index of each run of equal values, and the length of the array."""
    return np.concatenate([[0], np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1, [len(sorted_values)]])


def _keep_shared(buckets: int):
    """Drop shingles of one class only; count the classes of the others and send them on by class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = unpack(batches, _ROW)
        if rows:
            order = np.argsort(rows["shingle"])
            edges = _runs(rows["shingle"][order])
            count = np.empty(len(order), np.int64)
            count[order] = np.repeat(np.diff(edges), np.diff(edges))
            rows["docs"] = np.where(rows["docs"] > 0, rows["docs"], count)
            keep = rows["docs"] > 1
            if keep.any():
                rows = {name: values[keep] for name, values in rows.items()}
                yield pack(rows, rows["class"], buckets)

    return run


def _gather_classes(percent: int):
    """Shared shingles of each class, rarest first, for classes that share enough of them to have a partner."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = unpack(batches, _ROW)
        if not rows:
            return
        order = np.lexsort((rows["shingle"], rows["docs"], rows["class"]))
        keys, shingles, sizes = rows["class"][order], rows["shingle"][order], rows["n"][order]
        first = np.concatenate([[True], (keys[1:] != keys[:-1]) | (shingles[1:] != shingles[:-1])])
        keys, shingles, sizes = keys[first], shingles[first], sizes[first]
        edges = _runs(keys)
        shared, n = np.diff(edges), sizes[edges[:-1]].astype(np.int64)
        enough = 100 * shared >= percent * n
        yield pa.record_batch({
            "class": keys[edges[:-1]][enough],
            "n": n[enough],
            "alone": (n - shared)[enough],
            "shared": pa.LargeListArray.from_arrays(
                np.concatenate([[0], np.cumsum(shared[enough])]), shingles[np.repeat(enough, shared)]
            ).cast(pa.list_(pa.int64())),
        })

    return run


def _possible(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...], percent: int) -> np.ndarray:
    """Whether sets of sizes n can be similar when their first common shingle is at these positions."""
    need = -(-percent * (a[0] + b[0]) // (100 + percent))
    return np.minimum(a[0] - a[1], b[0] - b[1]) >= need


def _meet(percent: int, leaders_only: bool):
    """Pairs of groups that share an index entry: with the entry's leading group, or all pairs not yet connected."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _columns(batches)
        if not rows:
            return
        order = np.lexsort((rows["group"], rows["n"], rows["position"], rows["shingle"]))
        rows = {k: v[order] for k, v in rows.items()}
        edges = _runs(rows["shingle"])
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            if b - a < 2:
                continue
            group, n, position, part = (rows[k][a:b] for k in ("group", "n", "position", "part"))
            if leaders_only:
                lead = np.zeros(1, np.int64)
            else:
                parts, inverse, counts = np.unique(part, return_inverse=True, return_counts=True)
                largest = int(np.argmax(counts))
                lead = np.flatnonzero((inverse != largest) | (parts[inverse] < 0))
            waits = np.ones(b - a, bool)
            for k in lead.tolist():
                waits[k] = False
                other = waits & _possible((n[k], position[k]), (n, position), percent)
                if not leaders_only:
                    other &= (part != part[k]) | (part[k] < 0)
                if other.any():
                    yield pa.record_batch({"group": np.full(other.sum(), group[k]), "other": group[other]})

    return run


def _similar(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) of classes whose whole sets are similar enough."""
    left, right = (classes.select(F.col("class").alias(k), F.col("n").alias(f"n_{k}"), F.col("shared").alias(f"shared_{k}")) for k in "ab")
    both = F.size(F.array_intersect("shared_a", "shared_b"))
    compared = pairs.distinct().join(left, "a").join(right, "b").select("a", "b", "n_a", "n_b", both.alias("both"))
    return compared.where(100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b")


def _shared_sets(source: DataFrame, sets: DataFrame, staging: Staging, size: int, percent: int) -> DataFrame:
    """Classes that can have a partner, with their shared shingles."""
    total = sets.count()
    common = (
        sets.where(F.size("common") > 0)
        .select(F.explode(F.arrays_zip("common", "common_docs")).alias("c"))
        .groupBy(F.col("c.common").alias("shingle")).agg(F.sum("c.common_docs").alias("docs"))
        .where(F.col("docs") >= max(2.0, total * COMMON_SHARE)).collect()
    )
    copied = sets.groupBy("class").agg(F.count("*").alias("docs"), F.min("doc_id").alias("home"))
    homes = copied.where((F.col("docs") >= max(2.0, total * COMMON_SHARE)) & F.col("class").isNotNull() & F.col("home").isNotNull()).collect()
    buckets = bucket_count(int(source.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    lister = _list_shingles(size, {r["shingle"]: r["docs"] for r in common}, {r["class"]: r["home"] for r in homes}, buckets)
    shared = source.mapInArrow(lister, _BLOCK).repartition("bucket").mapInArrow(_keep_shared(buckets), _BLOCK)
    gathered = shared.repartition("bucket").mapInArrow(_gather_classes(percent), "class long, n long, alone long, shared array<long>")
    return staging.save(gathered, "classes")


def _links(classes: DataFrame, staging: Staging, percent: int) -> DataFrame:
    """Links between classes that connect all similar ones."""
    length = F.col("n") - F.ceil(percent * F.col("n") / 100) + 1 - F.col("alone")
    prefix = F.slice("shared", 1, F.greatest(length, F.lit(0)).cast("int"))
    grouped = classes.select("class", "n", "alone", prefix.alias("prefix")).where(F.size("prefix") > 0)
    grouped = staging.save(grouped.withColumn("group", F.xxhash64("n", "alone", "prefix")), "groups")
    members = grouped.select("group", "class")
    leaders = members.groupBy("group").agg(F.min("class").alias("a"))

    def meet(parts: DataFrame, leaders_only: bool) -> DataFrame:
        entries = grouped.dropDuplicates(["group"]).join(parts, "group")
        entries = entries.select("group", "n", "part", F.posexplode("prefix").alias("at", "shingle"), "alone")
        entries = entries.select("shingle", "group", "n", (F.col("alone") + F.col("at")).alias("position"), "part")
        return entries.repartition("shingle").mapInArrow(_meet(percent, leaders_only), "group long, other long").distinct()

    first = meet(members.select("group", F.lit(0).cast("long").alias("part")).distinct(), True)
    inside = members.select("group", F.col("group").alias("other")).distinct()
    pairs = first.union(inside).join(leaders, "group").join(members.toDF("other", "b"), "other").where("a <> b").select("a", "b")
    near = staging.save(_similar(pairs, classes, percent), "leader_links")

    found = connected_components(near, staging, "leader_components").toDF("class", "part")
    placed = members.join(found, "class", "left").select("group", "class", F.coalesce("part", "class").alias("part"))
    placed = staging.save(placed.withColumn("part", F.xxhash64("part").bitwiseAND(F.lit((1 << 63) - 1))), "parts")
    same = F.min("part") == F.max("part")
    parts = placed.groupBy("group").agg(F.when(same, F.min("part")).otherwise(F.lit(-1)).alias("part"))
    across = meet(parts, False).union(parts.where("part < 0").select("group", F.col("group").alias("other")))
    a, b = placed.toDF("group", "a", "part_a"), placed.toDF("other", "b", "part_b")
    pairs = across.join(a, "group").join(b, "other").where("part_a <> part_b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return near.union(staging.save(_similar(pairs, classes, percent), "cross_links"))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 75, staging: Staging | None = None) -> DataFrame:
    """Each document's set size and similarity component.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are runs without
    white space, A to Z as a to z; a set holds the distinct ``size``-word shingles of the whole
    text, or the word sequence itself when it is shorter. Documents link when the similarity of
    their sets is at least ``percent`` / 100. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable by links. A NULL text or one without
    words has an empty set and is alone. Repeated rows are copies of each other. A NULL
    ``doc_id`` never names a component unless no member has an id. An empty table gives an
    empty result.
    """
    staging = staging or Staging(docs.sparkSession, "ngram_join")
    source = docs.select("doc_id", "text")
    schema = "doc_id long, n_shingles long, class long, common array<long>, common_docs array<long>"
    sets = staging.save(source.mapInArrow(_describe_sets(size), schema), "sets")
    classes = _shared_sets(source, sets, staging, size, percent)
    found = connected_components(_links(classes, staging, percent), staging, "class_components").toDF("class", "root")
    firsts = sets.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first_id"))
    rooted = staging.save(firsts.join(found, "class", "left").withColumn("root", F.coalesce("root", "class")), "rooted")
    smallest = staging.save(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "smallest")
    labels = staging.save(rooted.join(smallest, "root").select("class", "component_id"), "labels")
    joined = sets.join(labels, "class", "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 75, staging: Staging | None = None) -> DataFrame:
    """One row, the first as read, of each component of :func:`similar_documents`, with all columns.

    Rows are judged one by one, whatever their ``doc_id``: different texts that share an id, or have
    none, all stay. So does every row without words, which is similar to nothing.
    """
    staging = staging or Staging(docs.sparkSession, "keep_one_of_each")
    # A written copy, so that each row keeps its number in every step.
    numbered = staging.save(docs.withColumn("row_number_as_read", F.monotonically_increasing_id()), "numbered")
    found = similar_documents(numbered.select(F.col("row_number_as_read").alias("doc_id"), "text"), size, percent, staging)
    firsts = found.where("doc_id = component_id").select(F.col("doc_id").alias("row_number_as_read"))
    return numbered.join(firsts, "row_number_as_read", "left_semi").select(docs.columns)
