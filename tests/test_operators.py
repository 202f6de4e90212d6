"""Order-aware operators against brute force, with one group holding a third of all rows."""

import random

import pytest
from pyspark.sql import functions as F

from aidmart.operators.ordering import first_per_key, mark_repeats, neighbour_in_order, number_in_order


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 == 0 else f"g{rng.randrange(200)}"
        value = None if i % 17 == 0 else rng.randrange(1000)
        rows.append((group, rng.randrange(10**6), i, value))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, "grp string, t long, seq long, value long")


def expected_by_group(rows):
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        groups.setdefault(r[0], []).append(r)
    return groups


def test_number_in_order_matches_enumeration(spark, skewed_rows):
    df = frame(spark, skewed_rows)
    got = {(r.grp, r.seq): r.n for r in number_in_order(df, ["t", "seq"], ["grp"], name="n", partitions=8).collect()}
    want = {(r[0], r[2]): i + 1 for g in expected_by_group(skewed_rows).values() for i, r in enumerate(g)}
    assert got == want
    whole = {r.seq: r.n for r in number_in_order(df, ["t", "seq"], name="n", start=10, partitions=5).collect()}
    ordered = sorted(skewed_rows, key=lambda r: (r[1], r[2]))
    assert whole == {r[2]: i + 10 for i, r in enumerate(ordered)}


@pytest.mark.parametrize("direction", ["previous", "next"])
def test_neighbour_in_order_matches_lag_and_lead(spark, skewed_rows, direction):
    df = frame(spark, skewed_rows)
    got = {r.seq: r[f"{'prev' if direction == 'previous' else 'next'}_value"]
           for r in neighbour_in_order(df, ["grp"], ["t", "seq"], ["value"], direction=direction, partitions=8).collect()}
    want = {}
    for g in expected_by_group(skewed_rows).values():
        for i, r in enumerate(g):
            j = i - 1 if direction == "previous" else i + 1
            want[r[2]] = g[j][3] if 0 <= j < len(g) else None
    assert got == want


def test_repeats_and_first_rows(spark, skewed_rows):
    df = frame(spark, skewed_rows)
    order = F.struct("t", "seq")
    marked = {r.seq: r.is_repeat for r in mark_repeats(df, F.col("grp"), order).collect()}
    firsts = {g[0][2] for g in expected_by_group(skewed_rows).values()}
    assert marked == {r[2]: r[2] not in firsts for r in skewed_rows}
    kept = {r.seq for r in first_per_key(df, F.col("grp"), order).collect()}
    assert kept == firsts
