"""The prefix trie of conversations, with totals of every subtree by centroid decomposition.

A node is a distinct sequence of first turns. Its fingerprint is a sum over its turns of hashes of
(place, role, text), so prefixes of very long conversations get theirs from running sums over slices
and no text leaves the task that reads it.

Totals of subtrees: each component of the parent links has a centroid, the lowest node that holds at
least half of the component's mass. The total below the centroid is added to each node on the path
from it to the component's top; then the centroid goes, and what is left falls apart into components
of at most half the mass. Large components are split by joins, all at once, until they fit one task,
which goes on in the same way. The work grows with nodes times the logarithm of their number, however
deep a conversation or wide a node is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aidmart.operators.ordering import number_in_order
from aidmart.operators.staging import Staging

WORD = r"[^\x20\x09-\x0D]+"
# Four sums of 32-bit hashes: 128 bits, without overflow for up to two billion turns.
PRINT = ["p0", "p1", "p2", "p3"]
# Components of more mass than this are split by joins, smaller ones inside a task.
TASK_MASS = 20_000
NODE = ["conv_id", "depth"]


def turns_in_order(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (1, 2, ...), two hashes and the number of words of each turn.

    Turns are ordered by ``turn``, NULL first, and equal ones by role and text. A NULL role or text
    counts as empty.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    narrow = conversations.select(
        "conv_id", "turn", role.alias("role"), F.left(text, F.lit(32)).alias("head"),
        *[F.xxhash64(F.lit(salt), role, text).alias(f"turn_{salt}") for salt in (1, 2)],
        F.regexp_count(text, F.lit(WORD)).alias("words"),
    )
    order = ["turn", "role", "head", "turn_1", "turn_2"]
    return number_in_order(narrow, order, ["conv_id"], name="place").select("conv_id", "place", "turn_1", "turn_2", "words")


def splice_prefixes(turns: DataFrame, source: Column, kept: Column, staging: Staging) -> DataFrame:
    """Conversations rebuilt from another one's first turns and their own later ones.

    For each ``conv_id`` the first ``kept`` turns come from conversation ``source`` (as many as it has,
    none if it does not exist), followed by the own turns after the first ``kept``. Adds ``length``, the
    rebuilt number of turns; a conversation without any gives one row of place 0.
    """
    sizes = staging.save(turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("own")), "sizes")
    lent = sizes.select(F.col("conv_id").alias("source"), F.col("own").alias("lent"))
    plan = sizes.select("conv_id", "own", source.alias("source"), kept.alias("kept")).join(lent, "source", "left")
    plan = plan.withColumn("lent", F.least("kept", F.coalesce("lent", F.lit(0))))
    plan = staging.save(plan.withColumn("length", F.col("lent") + F.greatest(F.col("own") - F.col("kept"), F.lit(0))), "plan")
    values = ["turn_1", "turn_2", "words"]
    later = turns.join(plan, "conv_id").where("place > kept").select("conv_id", (F.col("place") - F.col("kept") + F.col("lent")).alias("place"), *values, "length")
    most = plan.agg(F.max("kept")).first()[0] or 0
    heads = turns.where(F.col("place") <= most).withColumnRenamed("conv_id", "source")
    first = plan.join(heads, "source").where("place <= kept").select("conv_id", "place", *values, "length")
    none = plan.where("length = 0").select("conv_id", "length", *[F.lit(0).cast("bigint").alias(c) for c in ("place", "turn_1", "turn_2")], F.lit(0).alias("words"))
    return first.unionByName(later).unionByName(none)


def with_fingerprints(turns: DataFrame, staging: Staging) -> DataFrame:
    """Add the fingerprint of each prefix and, as ``q0`` to ``q3``, of the one before it.

    Running sums go by slices of the ordered turns, so one very long conversation is spread over many tasks.
    """
    hashes = [F.xxhash64(F.lit(salt), "turn_1", "turn_2", "place") for salt in (3, 4)]
    halves = [part for h in hashes for part in (F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    terms = [F.when(F.col("place") > 0, half).otherwise(F.lit(0)).alias(f"t{k}") for k, half in enumerate(halves)]
    sliced = turns.select("conv_id", "place", "length", "words", *terms).repartitionByRange("conv_id", "place")
    sliced = staging.save(sliced.withColumn("slice", F.spark_partition_id()), "slices")
    before = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy("slice", "conv_id").agg(*[F.sum(f"t{k}").alias(f"s{k}") for k in range(4)])
    totals = totals.select("slice", "conv_id", *[F.coalesce(F.sum(f"s{k}").over(before), F.lit(0)).alias(f"s{k}") for k in range(4)])
    so_far = Window.partitionBy("slice", "conv_id").orderBy("place")
    sums = sliced.withColumns({p: F.sum(f"t{k}").over(so_far) for k, p in enumerate(PRINT)}).join(totals, ["slice", "conv_id"])
    prints = [(F.col(p) + F.col(f"s{k}")).alias(p) for k, p in enumerate(PRINT)]
    priors = [(F.col(p) + F.col(f"s{k}") - F.col(f"t{k}")).alias(f"q{k}") for k, p in enumerate(PRINT)]
    return sums.select("conv_id", F.col("place").alias("depth"), "length", "words", *prints, *priors)


def _total_below(group: list[dict], sums: tuple[str, ...]) -> None:
    """Centroid decomposition of one component: replaces the ``sums`` of each node by those of its subtree."""
    at = {(n["conv_id"], n["depth"]): k for k, n in enumerate(group)}
    parent = [at.get((n["parent_conv_id"], n["depth"] - 1), -1) for n in group]
    children: list[list[int]] = [[] for _ in group]
    for k, above in enumerate(parent):
        if above >= 0:
            children[above].append(k)
    mass, own = [n["mass"] for n in group], [[n[s] for s in sums] for n in group]
    total, gone = [[0] * len(sums) for _ in group], [False] * len(group)
    tops = [k for k, above in enumerate(parent) if above < 0]
    while tops:
        top = tops.pop()
        centroid = heavy = top
        while heavy is not None:
            centroid = heavy
            heavy = next((c for c in children[centroid] if not gone[c] and 2 * mass[c] >= mass[top]), None)
        below, rest = [0] * len(sums), [centroid]
        while rest:
            node = rest.pop()
            below = [a + b for a, b in zip(below, own[node])]
            rest += [c for c in children[node] if not gone[c]]
        node, removed = centroid, mass[centroid]
        while True:
            total[node] = [a + b for a, b in zip(total[node], below)]
            mass[node] -= removed
            if node == top:
                break
            node = parent[node]
        gone[centroid] = True
        tops += [c for c in children[centroid] if not gone[c]]
        if centroid != top:
            tops.append(top)
    for n, t in zip(group, total):
        n.update(zip(sums, t))


def _inside_tasks(sums: tuple[str, ...]):
    columns = [*NODE, *sums]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        component, group, done = None, [], []

        def finish() -> None:
            if group:
                _total_below(group, sums)
                done.extend({c: n[c] for c in columns} for n in group)
                group.clear()

        for batch in batches:
            for node in batch.to_pylist():
                if (node["top_conv"], node["top_depth"]) != component:
                    finish()
                    component = node["top_conv"], node["top_depth"]
                group.append(node)
            if len(done) >= TASK_MASS:
                yield pa.RecordBatch.from_pylist(done)
                done = []
        finish()
        if done:
            yield pa.RecordBatch.from_pylist(done)

    return run


def _split_large(large: DataFrame, paths: DataFrame, sums: tuple[str, ...], staging: Staging, step: int) -> tuple[DataFrame, DataFrame]:
    """Take the centroid out of every component at once: the totals it adds upwards, and the nodes that are left."""
    component = ["top_conv", "top_depth"]
    half = large.where("2 * mass >= whole").groupBy(*component).agg(F.max(F.struct("depth", "conv_id", "mass")).alias("c"))
    centres = staging.save(half.select(*component, F.col("c.depth").alias("c_depth"), F.col("c.conv_id").alias("c_conv"), F.col("c.mass").alias("c_mass")), f"centroids_{step}")
    # A node lies below the centroid if its conversation's next node after that depth is one of the centroid's children.
    onward = paths.select("conv_id", (F.col("depth") - 1).alias("c_depth"), F.col("parent_conv_id").alias("c_conv"), F.col("owner").alias("child"), F.col("mass").alias("child_mass"))
    met = large.join(centres, component).join(onward, ["conv_id", "c_depth", "c_conv"], "left")
    is_centre = (F.col("conv_id") == F.col("c_conv")) & (F.col("depth") == F.col("c_depth"))
    below = F.col("child").isNotNull() & (F.col("depth") > F.col("c_depth"))
    met = staging.save(met.withColumns({"is_centre": is_centre, "below": below}), f"met_{step}")

    totals = met.where("is_centre or below").groupBy(*component).agg(*[F.sum(s).alias(s) for s in sums]).join(centres, component)
    way = paths.select(F.col("conv_id").alias("c_conv"), F.col("owner").alias("conv_id"), "depth")
    upwards = totals.join(way, "c_conv").where("depth between top_depth and c_depth")
    upwards = staging.save(upwards.select(*NODE, *sums, "c_mass"), f"upwards_{step}")

    kept = ["conv_id", "depth", "parent_conv_id", *sums]
    under = met.where("below").select(F.col("child").alias("top_conv"), (F.col("c_depth") + 1).alias("top_depth"), F.col("child_mass").alias("whole"), "mass", *kept)
    above = met.where("not below and not is_centre").drop("c_mass").join(upwards.select(*NODE, "c_mass"), NODE, "left")
    above = above.join(centres.select(*component, F.col("c_mass").alias("taken")), component)
    above = above.select(*component, (F.col("whole") - F.col("taken")).alias("whole"), (F.col("mass") - F.coalesce("c_mass", F.lit(0))).alias("mass"), *kept)
    return upwards.drop("c_mass"), staging.save(under.unionByName(above), f"left_{step}")


def subtree_totals(nodes: DataFrame, paths: DataFrame, sums: tuple[str, ...], staging: Staging, task_mass: int = TASK_MASS) -> DataFrame:
    """Parts of the totals of ``sums`` over every node's subtree, itself included; a node's parts add up to its total.

    ``nodes`` are named by ``conv_id``, their smallest conversation, and ``depth``; ``mass`` is the number of
    their members' turns from there on. ``paths`` names the node (``owner``) of each conversation at each depth.
    """
    root = nodes.where("depth = 0").select("conv_id", "mass").first()
    if root is None:
        return nodes.select(*NODE, *sums)
    top = {"top_conv": F.lit(root.conv_id), "top_depth": F.lit(0).cast("bigint"), "whole": F.lit(root.mass)}
    state = nodes.withColumns(top).select(*top, "mass", "conv_id", "depth", "parent_conv_id", *sums)
    fitting, parts = [state.where(F.col("whole") <= task_mass)], []
    while (large := state.where(F.col("whole") > task_mass)).take(1):
        upwards, state = _split_large(large, paths, sums, staging, len(parts))
        fitting.append(state.where(F.col("whole") <= task_mass))
        parts.append(upwards)
    whole = reduce(DataFrame.unionByName, fitting).repartition("top_conv", "top_depth").sortWithinPartitions("top_conv", "top_depth")
    schema = ", ".join(f"{c} long" for c in [*NODE, *sums])
    return reduce(DataFrame.unionByName, parts, whole.mapInArrow(_inside_tasks(sums), schema))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's sorted conversation ids, taken as they stream by."""
    node, digest, done = None, None, []
    for batch in batches:
        for owner, depth, conv in zip(*(batch.column(k).to_pylist() for k in range(3))):
            if (owner, depth) == node:
                digest.update(b",%d" % conv)
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (owner, depth), hashlib.sha256(b"%d" % conv)
        if done:
            yield pa.RecordBatch.from_pydict(dict(zip([*NODE, "ends_sha256"], map(list, zip(*done)))))
            done = []
    if node:
        yield pa.RecordBatch.from_pydict(dict(zip([*NODE, "ends_sha256"], ([v] for v in (*node, digest.hexdigest())))))


def prefix_trie(rebuilt: DataFrame, staging: Staging | None = None, task_mass: int = TASK_MASS) -> DataFrame:
    """One row per distinct sequence of first turns, from turns as :func:`splice_prefixes` returns them.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` and ``saved_tokens`` of the subtree, and ``ends_sha256`` of the sorted ids
    of the members that end here. Storing each node once saves the words of its last turn for every member
    but one. The root holds all conversations, also those without turns; an empty table has no nodes.
    """
    staging = staging or Staging(rebuilt.sparkSession, "prefix_trie")
    rows = with_fingerprints(rebuilt, staging)
    # Every conversation passes through the root; one without turns has only that row.
    zero = [F.lit(0).cast("bigint").alias(c) for c in (*PRINT, "q0", "q1", "q2", "q3")]
    start = rows.where("depth <= 1").select("conv_id", F.lit(0).cast("bigint").alias("depth"), "length", F.lit(0).alias("words"), *zero)
    rows = staging.save(rows.where("depth > 0").unionByName(start), "rows")

    prior = F.struct("q0", "q1", "q2", "q3")
    nodes = rows.groupBy("depth", *PRINT).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("length").alias("longest"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("mass"), F.max("words").alias("words"), F.min(prior).alias("prior"),
    )
    nodes = staging.save(nodes, "prints")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.struct(*[F.col(p).alias(f"q{k}") for k, p in enumerate(PRINT)]).alias("prior"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(above, ["depth", "prior"], "left").withColumns({
        "n_leaves": (F.col("longest") == F.col("depth")).cast("bigint"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("words"),
    })
    nodes = staging.save(nodes.select(*NODE, *PRINT, "parent_conv_id", "n_convs", "mass", "n_leaves", "saved_tokens"), "nodes")
    owners = nodes.select("depth", *PRINT, F.col("conv_id").alias("owner"), "parent_conv_id", "mass")
    paths = staging.save(rows.select("conv_id", "depth", "length", *PRINT).join(owners, ["depth", *PRINT]).drop(*PRINT), "paths")

    sums = ("n_leaves", "saved_tokens")
    totals = subtree_totals(nodes, paths, sums, staging, task_mass)
    ends = paths.where("depth = length").select("owner", "depth", "conv_id").repartition("owner", "depth").sortWithinPartitions("owner", "depth", "conv_id")
    ends = ends.mapInArrow(_hash_ends, "conv_id long, depth long, ends_sha256 string")
    children = nodes.where("depth > 0").select(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"), F.lit(1).alias("n_children"))
    facts = nodes.select(*NODE, "parent_conv_id", "n_convs")
    known = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [facts, children, totals, ends])
    none = hashlib.sha256(b"").hexdigest()
    return known.groupBy(*NODE).agg(
        F.max("parent_conv_id").alias("parent_conv_id"), F.max("n_convs").alias("n_convs"),
        F.coalesce(F.sum("n_children"), F.lit(0)).cast("bigint").alias("n_children"),
        *[F.sum(s).alias(s) for s in sums], F.coalesce(F.max("ends_sha256"), F.lit(none)).alias("ends_sha256"),
    )
