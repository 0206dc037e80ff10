"""Mixing: targets against a step-by-step calculation, and what the mix takes of each document."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from loanflow.llm.mixing import mix_sources, mixed_documents, permuted, words_taken
from loanflow.llm.text import WORD
from tests.llm.conftest import documents


def expected_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        left = total - sum(full.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return full | share
        full |= {s: 3 * sizes[s] for s in over}


def test_mix_meets_its_targets(spark):
    r = random.Random(4)
    names = ["b", None, "a", "Z", "é", "empty", ""]
    sources = [names[int(r.random() ** 3 * 7)] for _ in range(3000)]
    texts = [None if s == "empty" or r.random() < 0.02 else " ".join(f"w{r.randrange(99)}" for _ in range(r.choice([0, 3, 90, 700]))) for s in sources]
    rows = words_taken(documents(spark, texts, sources)).collect()
    assert len(rows) == len(texts)
    size, taken = defaultdict(int), defaultdict(int)
    for row in rows:
        assert row.size == len(re.findall(WORD, texts[row.doc_id] or ""))
        assert 0 <= row.taken <= 3 * row.size
        size[row.source] += row.size
        taken[row.source] += row.taken
    targets = expected_targets(dict(size))
    for row in rows:
        assert row.source_size == size[row.source]
        assert row.target == pytest.approx(targets[row.source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 129
    again = words_taken(documents(spark, texts, sources).repartition(3, "text")).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_mixed_documents_hold_the_taken_words(spark):
    texts = [f"d{i} " + "  ".join(f"{i}-{k}" for k in range(i % 300)) for i in range(900)]
    sources = ["abc"[i % 3] for i in range(900)]
    rows = mixed_documents(documents(spark, texts, sources)).collect()
    taken = defaultdict(int)
    for row in rows:
        words = row.text.split()
        assert set(words) <= set(texts[row.doc_id].split()) and len(set(words)) == len(words)
        assert row.n_chars == len(row.text)
        taken[row.doc_id] += len(words)
    expected = {r.doc_id: r.taken for r in words_taken(documents(spark, texts, sources)).collect() if r.taken}
    assert dict(taken) == expected
    assert {r.text for r in rows} & set(texts)


def test_permutations_reach_every_block_once():
    for size in (1, 2, 3, 17, 1000):
        out = permuted(np.arange(size), np.full(size, size), np.full(size, -7))
        assert sorted(out) == list(range(size))


def test_no_rows(spark):
    assert words_taken(documents(spark, [])).count() == 0
    assert mixed_documents(documents(spark, [None, ""])).count() == 0


def test_slots_are_never_broadcast(spark):
    plan = mix_sources(documents(spark, ["a b c"] * 50))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[.*block", plan) and "BroadcastHashJoin [source" not in plan.split("SortMergeJoin")[0]
