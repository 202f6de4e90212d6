"""Spelling variants against a comparison of every word with every other."""

import os
import re
from collections import Counter
from zlib import crc32

import pytest

from aidmart.llm.queries import spelling_variants
from aidmart.llm.spelling import PIECE, count_words, group_variants
from aidmart.sources.tables import read_table


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def all_pairs(counts):
    """Every near word of each word, by deleting letters; pairs that share such a stem are compared in full."""
    stems = {}
    for w in counts:
        for s in {w} | {w[:i] + w[i + 1 :] for i in range(len(w))}:
            stems.setdefault(s, set()).add(w)
    near = {w: set() for w in counts}
    for group in stems.values():
        for a in group:
            near[a] |= {b for b in group if one_edit(a, b)}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return sorted(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_variants_of_whole_documents(spark, data_root, folder):
    tables, counts = os.path.join(data_root, folder), Counter()
    for r in read_table(spark, tables, "documents").collect():
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or "")
        for run in re.findall("[A-Za-zÀ-ÿ]+", lowered):
            h = crc32(f"{r.doc_id}:{run}".encode())
            if h % 97 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    got = spelling_variants(spark, tables)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == all_pairs(counts) and len(counts) > 100


def test_crowded_indexes_and_chains(spark):
    # Invented words: repeated letters, edits at both ends, a chain of ever more frequent forms, and ties.
    words = {"aaaaa": 3, "aaaaaa": 9, "baaaaa": 30, "aaaab": 3, "abcdef": 4, "abcde": 8, "bcdef": 8, "xbcdef": 16, "xbcdeg": 40, "xbcdegh": 100, "école": 5, "écoles": 11, "ecole": 50}
    words |= {f"word{a}{b}": 3 + (ord(a) * ord(b)) % 17 for a in "abcdefghij" for b in "klmnopqrst"}
    df = spark.createDataFrame(list(words.items()), "word string, n long")
    for size in (7, 4096):
        assert sorted(map(tuple, group_variants(df, index_words=size).collect())) == all_pairs(words)
    assert group_variants(df.limit(0)).count() == 0


def test_long_texts_are_counted_whole(spark):
    # A text longer than one piece, with a word across the border, and rows without text or id.
    rows = [(1, "letters " * (PIECE // 8) + "borderline letters"), (2, None), (None, "letters"), (3, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.word: r.n for r in count_words(df, least=1).collect()} == {"letters": PIECE // 8 + 2, "borderline": 1}
