"""Shards: near equal bytes, gapless places, few moves when rebalancing."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np

from loanflow.llm.sharding import SlotMap, assign_shards, rebalance
from tests.llm.conftest import documents


def test_every_row_gets_a_place_in_shards_of_equal_size(spark, tmp_path, odd_texts):
    r = random.Random(3)
    texts = [*odd_texts, *("word " * r.randint(1, 400) for _ in range(1500))]
    texts[8] = None  # the very long one
    rows = assign_shards(documents(spark, texts, ids=[None, 7, 7, *range(3, len(texts))]), 5, str(tmp_path / "maps")).collect()
    assert len(rows) == len(texts)
    places, load = defaultdict(list), defaultdict(int)
    for row in rows:
        places[row.shard].append(row.slot)
        load[row.shard] += row.size
        if row.doc_id is not None and row.doc_id > 7:
            text = (texts[row.doc_id] or "").encode()
            assert (row.size, row.text_crc32) == (len(text) + 8, zlib.crc32(text))
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(load.values()) - min(load.values()) < 0.001 * sum(load.values())
    assert SlotMap(spark, str(tmp_path / "maps")).load(0).count() == 8192


def test_rebalancing_moves_few_slots_and_copes_with_a_huge_one():
    sizes = np.random.default_rng(1).integers(900, 1100, 4096)
    before = rebalance(np.arange(4096) % 24, sizes, 24)
    grown = rebalance(before.copy(), sizes, 25)
    load = np.bincount(grown, sizes, 25)
    assert load.max() - load.min() < 0.01 * load.mean()
    assert (grown != before).sum() < 1.2 * 4096 / 25
    sizes[0] = 10**7
    load = np.bincount(rebalance(before, sizes, 24), sizes, 24)
    assert np.sort(load)[-2] - load.min() < 0.02 * load.min()


def test_no_rows(spark, tmp_path):
    assert assign_shards(documents(spark, []), 3, str(tmp_path / "maps")).count() == 0
