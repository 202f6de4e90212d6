"""Connected components of a graph held as an edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aidmart.operators.staging import Staging


def _rank(node: Column) -> Column:
    return F.struct(F.xxhash64(node).alias("priority"), node.alias("node"))


def connected_components(edges: DataFrame, staging: Staging, name: str = "components") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of an edge.

    ``edges`` has two columns of one type, the ends of each link; direction, repeats and
    loops do not matter, and an edge with a NULL end is ignored. In each step a node merges
    into the neighbour of smallest random priority, and links are rewritten between what is
    left, so their number falls by a constant factor whatever the shape of the graph. No
    neighbour list is ever gathered: a step is one minimum per node, combined before its
    shuffle. Steps are staged tables, so joins can split hot nodes and a lost executor
    repeats one step at most.
    """
    left, right = edges.columns
    rest = staging.save(edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b"), f"{name}_links_0")
    merges: list[DataFrame] = []
    while rest.take(1):
        step = len(merges) + 1
        both = rest.union(rest.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(_rank(F.col("b"))).alias("nearest"))
        into = F.least(F.col("nearest"), _rank(F.col("a")))["node"]
        merges.append(staging.save(nearest.select(F.col("a").alias("node"), into.alias("into")), f"{name}_merges_{step}"))
        to_a, to_b = (merges[-1].toDF(end, f"{end}_into") for end in ("a", "b"))
        moved = rest.join(to_a, "a").join(to_b, "b").where("a_into <> b_into")
        links = moved.select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b"))
        rest = staging.save(links.distinct(), f"{name}_links_{step}")
    if not merges:
        return rest.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = merges[-1]
    for merged in reversed(merges[:-1]):
        later = roots.toDF("into", "root")
        roots = merged.join(later, "into", "left").select("node", F.coalesce("root", "into").alias("into"))
    roots = staging.save(roots.toDF("node", "root"), f"{name}_roots")
    smallest = staging.save(roots.groupBy("root").agg(F.min("node").alias("component")), f"{name}_smallest")
    return staging.save(roots.join(smallest, "root").select("node", "component"), name)
