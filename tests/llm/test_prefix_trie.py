"""The conversation trie against a plain walk over all prefixes."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import pytest

from aidmart.llm.prefix_trie import prefix_trie, splice_prefixes, turns_in_order
from aidmart.llm.queries import conversation_trie
from aidmart.operators.staging import Staging
from aidmart.sources.tables import read_table
from pyspark.sql import functions as F


def walk(rows):
    """Every node with its figures, from (conv_id, turn, role, text) rows."""
    own = defaultdict(list)
    for r in rows:
        own[r["conv_id"]].append((r["turn"] is not None, r["turn"] or 0, r["role"] or "", r["text"] or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members = defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 4
        turns = own.get(c - c % 20, [])[:h] + own[c][h:]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append((c, len(turns)))
    found = {}
    for prefix in sorted(members, key=len, reverse=True):
        convs = members[prefix]
        ends = ",".join(str(c) for c, size in convs if size == len(prefix))
        words = len(re.findall(r"[^\x20\x09-\x0D]+", prefix[-1][1])) if prefix else 0
        node = found.setdefault(prefix, [0, 0, 0])
        node[1] += node[0] == 0
        node[2] += (len(convs) - 1) * words
        if prefix:
            above = found.setdefault(prefix[:-1], [0, 0, 0])
            above[0] += 1
            above[1] += node[1]
            above[2] += node[2]
        parent = members[prefix[:-1]][0][0] if prefix else None
        members[prefix] = convs
        found[prefix].append((convs[0][0], len(prefix), parent, len(convs), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted((*v[3][:4], *v[:3], v[3][4]) for v in found.values())


def result(df):
    return sorted((r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trie_equals_a_plain_walk(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = [r.asDict() for r in read_table(spark, tables, "conversations").collect()]
    assert result(conversation_trie(spark, tables)) == walk(rows)


def test_large_components_are_split_by_joins(spark):
    # Invented turns: one very long conversation, one opening shared by most, copies, and a turn of NULLs.
    rows = [(20, i, "user", f"step {i % 7}") for i in range(300)]
    rows += [(c, i, "user", f"word {i if i < 2 else c % 5 + i}") for c in range(40, 100) for i in range(c % 6)]
    rows += [(c, i, "user", "same") for c in range(200, 230) for i in range(3)] + [(300, None, None, None), (300, 1, "user", "")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("extra", F.lit(1))
    conv, staging = F.col("conv_id"), Staging(spark, "test_trie")
    rebuilt = splice_prefixes(turns_in_order(df), conv - F.pmod(conv, F.lit(20)), F.crc32(conv.cast("string")) % 4, staging)
    expected = walk([dict(zip(("conv_id", "turn", "role", "text"), r)) for r in rows])
    assert result(prefix_trie(rebuilt, staging, task_mass=40)) == expected
    empty = splice_prefixes(turns_in_order(df.limit(0)), conv, F.lit(0), Staging(spark, "test_trie"))
    assert prefix_trie(empty).count() == 0
