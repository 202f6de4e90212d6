"""Vector links against a comparison of every pair."""

import numpy as np

from aidmart.llm.vector_links import audit_recall, link_vectors


def brute_force(rows, threshold):
    usable = {i: np.array(v, float) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids = sorted(usable)
    units = np.array([usable[i] / np.linalg.norm(usable[i]) for i in ids])
    linked = units @ units.T >= threshold
    np.fill_diagonal(linked, False)
    part = np.arange(len(ids))
    while (new := np.minimum(part, np.where(linked, part, len(ids)).min(axis=1))).tolist() != part.tolist():
        part = new
    found = {i: (int(linked[k].sum()), ids[part[k]]) for k, i in enumerate(ids)}
    return sorted((i, *found.get(i, (0, i)), found.get(i, (0, i))[1] == i) for i, _ in rows)


def clouds(noise):
    """Groups of 1 to 150 vectors around random centres, and odd vectors, in random order."""
    rng = np.random.default_rng(5)
    vectors = []
    for size in (1, 2, 5, 30, 150):
        for _ in range(3 if size > 5 else 60):
            centre = rng.standard_normal(24)
            vectors += (centre / np.linalg.norm(centre) + noise * rng.standard_normal((size, 24))).tolist()
    vectors += [vectors[0]] * 5 + [[0.0] * 24, None, [], [None] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, (np.array(vectors[3]) * 1e-30).tolist()]
    order = rng.permutation(len(vectors)).tolist()
    return [(i, vectors[k]) for i, k in enumerate(order)]


def linked(spark, rows):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, unit string")
    return sorted(map(tuple, link_vectors(table).collect()))


def test_near_copies_match_comparison_of_all_pairs(spark):
    rows = clouds(0.02)
    assert linked(spark, rows) == brute_force(rows, 0.9)


def test_loose_groups_around_the_threshold(spark):
    """Here many cosines lie just above or below the threshold: no link is invented, nearly all are found."""
    rows = clouds(0.06)
    found, wanted = linked(spark, rows), brute_force(rows, 0.9)
    assert all(f[1] <= w[1] for f, w in zip(found, wanted))
    assert sum(f[1] for f in found) >= 0.98 * sum(w[1] for w in wanted)


def test_isolated_pairs_find_each_other(spark):
    """Near copies without any other near copy are linked too."""
    rng = np.random.default_rng(3)
    first, other = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in rng.standard_normal((2, 3000, 64)))
    rows = list(enumerate(np.concatenate([first, first + 0.4 * other]).tolist()))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    linked_ids = {r.vec_id for r in link_vectors(table).where("n_links > 0").select("vec_id").collect()}
    wanted = np.einsum("ij,ij->i", first, first + 0.4 * other) / np.linalg.norm(first + 0.4 * other, axis=1) >= 0.9
    assert len(linked_ids & set(np.flatnonzero(wanted).tolist())) >= 0.995 * wanted.sum() > 2000


def test_audit_sees_lost_pairs_beside_a_large_group(spark):
    """All links of 200 copies are found, those of 50 pairs are not."""
    axes = np.eye(51)
    units = [axes[0]] * 200 + [axes[k] for k in range(1, 51) for _ in "ab"]
    vectors = spark.createDataFrame([(i, u.tolist()) for i, u in enumerate(units)], "vec_id long, unit array<double>")
    counted = spark.createDataFrame([(i, 199 if i < 200 else 0) for i in range(300)], "vec_id long, n_links long")
    overall, few = audit_recall(vectors, counted, 0.9)
    assert (round(overall, 3), few) == (0.667, 0.0)


def test_links_within_each_length(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0]), (4, [1.0, 0.0, 0.0]), (5, [2.0, 0.0, 0.0]), (6, [1.0])]
    assert linked(spark, rows) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 4, False), (6, 0, 6, True)]


def test_empty_and_unusable(spark):
    table = spark.createDataFrame([(1, None), (None, [1.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, link_vectors(table).collect()), key=str) == [(1, 0, 1, True), (None, 0, None, True)]
    assert link_vectors(table.limit(0)).collect() == []
