"""Benchmark leaks: planted items are found, other texts stay. All texts are made up for the test."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from aidmart.llm.decontamination import build_index, drop_leaked, find_leaks
from aidmart.sources.tables import read_table


@pytest.fixture(scope="module")
def case(spark):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in "bcdfg" for b in ("an", "el", "ir", "os", "ut")] + [f"rare{k}" for k in range(3000)]
    text = lambda n: " ".join(rng.choices(words[:25], k=n // 2) + rng.choices(words, k=n - n // 2))
    items = [(k, f"{text(n)}. {text(6)}.") for k, n in enumerate([12, 20, 30, 50, 60, 80, 400])] + [(7, "One."), (8, ""), (9, None), (None, text(9))]
    docs, wanted = [], set()
    for k in range(120):
        body = text(rng.choice([5, 90, 700]))
        if k % 4 == 0:
            item = items[k // 4 % 7]
            body = f"{body}\n{item[1].upper() if k % 8 else item[1]} {text(40)}"
            wanted.add((k, item[0]))
        docs.append((k, body, 0.5))
    docs += [(None, items[0][1], 0.5), (200, None, 0.5), (201, "", 0.5), (202, items[3][1], 0.5), (202, items[3][1], 0.5)]
    return spark.createDataFrame(docs, "doc_id long, text string, score double"), spark.createDataFrame(items, "item_id long, text string"), wanted


def test_finds_planted_items_only(case):
    docs, items, wanted = case
    found = [(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()]
    assert sorted(found, key=str) == sorted([*wanted, (None, 0), (202, 3), (202, 3)], key=str)


def test_drops_leaked_rows_and_keeps_columns(case):
    docs, items, wanted = case
    kept = drop_leaked(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(120), 200, 201} - {d for d, _ in wanted}
    assert drop_leaked(docs, items.limit(0)).count() == docs.count()
    assert find_leaks(docs.limit(0), items).collect() == []


def test_index_scores_are_those_of_all_items():
    items = [(k, f"a b c{k} d{k} e{k % 3}") for k in range(300)]
    index = build_index(items, 0.3)
    from aidmart.llm.words import split_words
    import numpy as np

    query = np.unique(np.searchsorted(index.terms, split_words(pa.array(["a e1 c7 d7 c9"])).hashes))
    total = np.zeros(300)
    for t in query.tolist():
        for k in range(index.bounds[t], index.bounds[t + 1]):
            total[index.items[k]] += index.weights[k]
    passages = np.repeat([4, 9], len(query))
    ((places, found, scores),) = index.search(passages, np.tile(query, 2))
    wanted = np.flatnonzero(total >= 0.3).tolist()
    assert places.tolist() == [4] * len(wanted) + [9] * len(wanted)
    assert found.tolist() == wanted * 2 and np.allclose(scores, total[found])


def test_several_indexes_find_the_same(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs, items = read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    one, many = (sorted(map(tuple, find_leaks(docs, items, index_items=size).collect())) for size in (50_000, 9))
    assert [r[:2] for r in one] == [r[:2] for r in many] and one
    assert np.allclose([r[2:] for r in one], [r[2:] for r in many])
