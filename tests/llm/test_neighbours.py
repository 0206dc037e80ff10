"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np

from loanflow.llm.neighbours import nearest_neighbours


def test_recall_order_and_odd_vectors(spark):
    r = np.random.default_rng(11)
    vectors = r.normal(size=(1500, 16)).astype(np.float32)
    vectors[100:400] = vectors[100]  # a large group of equal vectors
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0] * 3]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(2000 + 50 * i, v, "x") for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, row string")
    found: dict = {}
    for row in nearest_neighbours(frame, frame.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row)
    assert sorted(found) == list(range(0, 1500, 50))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query, near in found.items():
        score = unit @ unit[query]
        score[query] = -2
        best = sorted(range(1500), key=lambda i: (-round(score[i], 12), i))[:5]
        assert [n.rank for n in near] == [1, 2, 3, 4, 5]
        assert all(abs(n.score - score[n.vec_id]) < 1e-12 for n in near)
        hits += len(set(best) & {n.vec_id for n in near})
    assert hits >= 0.9 * 5 * len(found)
    assert [n.vec_id for n in found[150]] == [100, 101, 102, 103, 104]


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (50, [1.0, 1.0]), (7, [0.0, 2.0])], "vec_id long, embedding array<double>")
    rows = nearest_neighbours(frame, frame.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in rows] == [50, 7]
    assert nearest_neighbours(frame.limit(0), frame.limit(0)).count() == 0
