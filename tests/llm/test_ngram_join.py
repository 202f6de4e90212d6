"""The n-gram join against a comparison of every pair of documents."""

import random
import re

import pytest

from aidmart.llm.ngram_join import similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    fold = {k: k + 32 for k in range(65, 91)}
    words = WORD.findall((text or "").translate(fold))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def components(rows):
    sets = [shingles(t) for _, t in rows]
    parent = list(range(len(rows)))

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                parent[find(a)] = find(b)
    smallest = {}
    for k, (doc_id, _) in enumerate(rows):
        root = find(k)
        smallest[root] = min((x for x in (smallest.get(root), doc_id) if x is not None), default=None)
    return sorted(((i, len(s), smallest[find(k)]) for k, ((i, _), s) in enumerate(zip(rows, sets))), key=str)


def edited(rng, words, share):
    return " ".join(w + "x" if rng.random() < share else w for w in words)


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_comparison_of_all_pairs(spark, seed):
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(400)]
    line = " ".join(rng.choices(words, k=12))
    rows = []
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([3, 8, 40, 150]))
        for _ in range(rng.choice([1, 3, 25])):
            rows.append(edited(rng, base, rng.choice([0, 0.01, 0.03, 0.08])) + (" " + line if rng.random() < 0.4 else ""))
    rows += ["", None, " \n\t", "One", "one", "ONE two", "É a b c d e", "é a b c d e", line, line.upper()]
    rng.shuffle(rows)
    table = list(enumerate(rows)) + [(None, rows[5]), (3, rows[3])]
    docs = spark.createDataFrame([(i, t, "other", 1) for i, t in table], "doc_id long, text string, class string, n int").repartition(5)
    found = sorted((tuple(r) for r in similar_documents(docs).collect()), key=str)
    assert found == components(table)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
