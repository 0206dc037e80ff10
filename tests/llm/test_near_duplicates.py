"""Near duplicates and components against brute force over small made-up texts."""

from __future__ import annotations

import random

import pytest

from loanflow.llm.components import connected_components
from loanflow.llm.near_duplicates import near_duplicates, without_near_duplicates
from tests.llm.conftest import documents


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def shingle_set(text, n):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_components_of_chains_stars_and_cliques(spark):
    r = random.Random(6)
    links = [(i, i + 1) for i in range(60)] + [(100, 101 + i) for i in range(50)] + [(r.randrange(200, 260), r.randrange(200, 260)) for _ in range(50)]
    r.shuffle(links)
    found = connected_components(spark.createDataFrame([*links, (None, 4), (7, 7)], "a long, b long")).collect()
    nodes = {n for link in links if link[0] != link[1] for n in link}
    assert sorted((f.node, f.component) for f in found) == sorted(roots(nodes, links).items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.fixture(scope="module")
def copies():
    """Exact copies, chains of ever more changed copies, and texts that share a long passage."""
    r = random.Random(7)
    vocabulary = [f"w{i}" for i in range(4000)]
    texts = [None, "", " \n", "Two words", "two  WORDS", "one", "x y z", "x y z w"]
    for _ in range(25):
        words = r.choices(vocabulary, k=r.randint(30, 200))
        for _ in range(r.randint(1, 15)):
            texts.append(" ".join(words))
            if r.random() < 0.7:
                words = list(words)
                for _ in range(r.randint(1, 4)):
                    words[r.randrange(len(words))] = r.choice(vocabulary)
    passage = r.choices(vocabulary, k=60)
    texts += [" ".join(passage + r.choices(vocabulary, k=r.randint(0, 60))) for _ in range(60)]
    r.shuffle(texts)
    return texts


@pytest.mark.parametrize(("n", "small"), [(4, 64), (5, 2)])
def test_groups_match_brute_force(spark, copies, n, small, monkeypatch):
    monkeypatch.setattr("loanflow.llm.near_duplicates.SMALL_BUCKET", small)  # at 2 nearly all buckets are compared in blocks
    sets = [shingle_set(t, n) for t in copies]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = roots(range(len(copies)), links)
    rows = near_duplicates(documents(spark, copies), words=n).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows) == [
        (i, len(sets[i]), expected[i], expected[i] == i) for i in range(len(copies))
    ]


def test_repeated_and_missing_ids(spark):
    texts = ["a b c d e f", "a b c d e f", "other words here", None, "alone without an id", "a b c d e f"]
    frame = documents(spark, texts, ids=[5, 5, 5, None, None, 9])
    rows = near_duplicates(frame).collect()
    assert len(rows) == 6
    assert {(r.doc_id, r.component_id, r.kept) for r in rows} == {(5, 5, True), (9, 5, False), (None, None, True)}
    assert sorted(str(r.doc_id) for r in without_near_duplicates(frame).collect()) == ["5", "5", "None", "None"]  # 5 has two texts
    assert near_duplicates(documents(spark, [])).count() == 0
