"""Clusters and codes of vectors against plain loops over all centroids and entries."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from loanflow.llm.clustering import VantageTree, cluster_vectors
from loanflow.llm.vector_codes import PartTrie, encode_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, cluster int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, i % 3, "x", 1) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vectors():
    """Vectors on a coarse grid, so that ties and repeated parts are frequent; some can't be used."""
    r = random.Random(3)
    made = [[r.randint(-2, 2) / 4 for _ in range(8)] for _ in range(700)]
    made += made[:5] * 40
    odd = [None, [], [1.0] * 7, [None] + [1.0] * 7, [math.nan] + [1.0] * 7, [math.inf] + [1.0] * 7, [0.0] * 8]
    return [*odd, *made]


def usable(vectors, scale):
    whole = {i: v for i, v in enumerate(vectors) if v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)}
    return {i: [math.floor(scale * x) for x in v] for i, v in whole.items()}


def nearest(v, centroids):
    return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))


def moved(centroids, parts):
    members = [[] for _ in centroids]
    for p in parts:
        members[nearest(p, centroids)[1]].append(p)
    return [[sum(x) // len(m) for x in zip(*m)] if m else c for c, m in zip(centroids, members)]


@pytest.mark.parametrize("spread", [1, 3, 1000])
def test_tree_finds_the_nearest_and_the_first_of_equals(spread):
    r = np.random.default_rng(spread)
    for count in (1, 2, 3, 40):
        centroids, points = r.integers(-spread, spread + 1, (count, 5)), r.integers(-spread, spread + 1, (300, 5))
        number, distance = VantageTree(centroids).nearest(points)
        assert [(d, n) for d, n in zip(distance, number)] == [nearest(p, centroids) for p in points]


def test_clusters(spark, vectors):
    kept = usable(vectors, 256)
    order = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:12]]
    for _ in range(3):
        centroids = moved(centroids, kept.values())
    expected = {i: nearest(v, centroids) for i, v in kept.items()}
    found = cluster_vectors(table(spark, vectors), k=12, rounds=3, length=8).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in found} == expected and len(found) == len(expected)
    for r in found:
        assert r.cluster_inertia == sum(d for d, c in expected.values() if c == r.cluster)
        assert r.inertia == sum(d for d, _ in expected.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_few_or_no_vectors_make_few_or_no_clusters(spark):
    assert {r.cluster for r in cluster_vectors(table(spark, [[1.0] * 4, [2.0] * 4]), length=4).collect()} == {0, 1}
    assert cluster_vectors(table(spark, [None, [1.0]]), length=4).count() == 0


@pytest.mark.parametrize("values", [2, 50, 100_000])
def test_trie_finds_the_nearest_entries(values):
    r = np.random.default_rng(values)
    parts, entries = r.integers(-values, values, (900, 4)), r.integers(-values, values, (20, 4))
    trie = PartTrie(parts)
    assert (trie.leaves[trie.leaf] == parts).all() and trie.times.sum() == len(parts)
    code, error = trie.nearest(entries)
    assert [(e, c) for e, c in zip(error, code)] == [nearest(p, entries) for p in trie.leaves]


def test_codes(spark, vectors):
    kept = usable(vectors, 1024)
    cut = lambda v: [v[i : i + 2] for i in range(0, 8, 2)]
    books = [[cut(kept[i])[part] for i in sorted(kept)[:256]] for part in range(4)]
    for _ in range(2):
        books = [moved(book, [cut(v)[part] for v in kept.values()]) for part, book in enumerate(books)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = encode_vectors(table(spark, vectors), "label", "vec_id", rounds=2).collect()
    assert len(found) == len(kept)
    for r in found:
        best = [nearest(p, book) for p, book in zip(cut(kept[r.vec_id]), books)]
        assert (r.code, r.error, r.label) == ("".join(f"{c:02x}" for _, c in best), sum(e for e, _ in best), r.vec_id % 3)
        assert r.codebooks_sha256 == digest


def test_no_vectors_no_codes(spark):
    assert encode_vectors(table(spark, [])).count() == 0
    assert encode_vectors(table(spark, [None, [math.nan] * 4])).count() == 0
