"""Near-duplicate embeddings and nearest neighbours against brute force."""

import numpy as np
from pyspark.sql import functions as F

from siftwork.llm import embedding_dedup, neighbours

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def vectors():
    rng = np.random.default_rng(0)
    x = rng.standard_normal((700, 16))
    x[100:160] = x[7] + 0.08 * rng.standard_normal((60, 16))  # near copies
    x[200:260] = x[8]  # exact copies
    x[260:270] = 3 * x[8]  # the same direction
    x = x.astype(np.float32).astype(float)
    rows = [(i, v.tolist(), int(i % 2 if i >= 300 else 0)) for i, v in enumerate(x)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0),
           (903, [float("inf")] + [1.0] * 15, 0), (904, [None] + [1.0] * 15, 0), (905, [1.0, 2.0], 0),
           (906, x[8].tolist(), None), (None, x[8].tolist(), 0), rows[0], (907, [], 0)]
    return x, rows, odd


def test_groups_of_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 25)  # so that large buckets are split
    x, rows, odd = vectors()
    got = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows + odd, SCHEMA), miss=1e-7).collect()}
    unit, label = x / np.linalg.norm(x, axis=1, keepdims=True), np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    np.fill_diagonal(near, False)
    low = np.arange(len(x))
    while True:
        new = np.minimum(low, np.where(near, low[None, :], len(x)).min(axis=1))
        if (new == low).all():
            break
        low = new
    for i in range(len(x)):
        r = got[i]
        assert (r["n_links"], r["component_id"], r["kept"]) == (near[i].sum(), low[i], low[i] == i)
    for i in range(900, 908):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)
    assert got[None]["kept"] and len(got) == len(x) + 9


def test_no_vectors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert embedding_dedup.near_duplicate_vectors(none).count() == 0
    assert neighbours.nearest(none, F.lit(True)).count() == 0
    few = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [0.5, 0.5], 0)], SCHEMA)
    got = neighbours.nearest(few, F.col("vec_id") == 1, k=5).collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, 0.5)]


def test_neighbours_are_found_with_exact_scores_and_ties_by_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROW_BLOCK", 150)
    x, rows, odd = vectors()
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((20, 16))
    more = (centres[rng.integers(0, 20, 3300)] + 0.3 * rng.standard_normal((3300, 16))).astype(np.float32)
    x = np.concatenate((x, more.astype(float)))
    ids = np.r_[np.arange(700), np.arange(1000, 4300)]
    rows += [(int(i), v.tolist(), 0) for i, v in zip(ids[700:], more)]
    got = neighbours.nearest(spark.createDataFrame(rows + odd[:6] + odd[8:], SCHEMA),
                             F.col("vec_id") % 50 == 0, k=10).collect()
    by = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        by.setdefault(r["query_id"], []).append(r)
    hits = total = 0
    for q in np.flatnonzero(ids % 50 == 0):
        scores = np.array([float(np.dot(v, x[q])) for v in x])
        scores[q] = -np.inf
        best = np.lexsort((ids, -np.round(scores, 9)))[:10]
        found = by[ids[q]]
        assert [r["rank"] for r in found] == list(range(1, 11))
        for r in found:
            assert abs(r["score"] - scores[np.flatnonzero(ids == r["vec_id"])[0]]) < 1e-9
        hits += len({r["vec_id"] for r in found} & set(ids[best].tolist()))
        total += 10
    assert hits / total >= 0.9
    copies = [r["vec_id"] for r in by[200]]  # the scaled copies score highest
    assert copies == list(range(260, 270))


def test_parts_are_balanced_and_cut_few_links():
    rng = np.random.default_rng(3)
    x = np.repeat(rng.standard_normal((8, 12)) * 4, 100, axis=0) + rng.standard_normal((800, 12))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = neighbours.neighbour_graph(x, 8)
    part = neighbours.balanced_partition(near, 8, rng)
    assert np.bincount(part, minlength=8).max() <= 110
    assert (part[near] == part[:, None]).mean() > 0.7
