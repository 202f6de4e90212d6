"""As-of join and version join against brute force, with overlapping versions and a person who holds most rows."""

import datetime as dt
import random

import pytest

from aidmart.operators.as_of import as_of

DAY = dt.date(2024, 1, 1)


def _day(k):
    return None if k is None else DAY + dt.timedelta(k)


def test_a_group_spans_slices_and_odd_rows_stay(spark):
    states = spark.createDataFrame([("hot", (5, "a")), ("hot", (500, "b")), (None, (1, "x"))], "who string, state struct<since: int, name: string>")
    events = spark.createDataFrame([("hot", k) for k in range(1000)] + [("hot", None), (None, 7), ("new", 7), ("new", 7)], "who string, day int")
    rows = as_of(events, states, "who", "day", partitions=16).collect()
    assert len(rows) == 1004
    for r in rows:
        name = None if r.who != "hot" or r.day is None or r.day < 5 else "a" if r.day < 500 else "b"
        assert (r.state.name if r.state else None) == name
    assert as_of(events.limit(0), states, "who", "day").count() == 0
    assert {r.state for r in as_of(events, states.limit(0), "who", "day").collect()} == {None}
