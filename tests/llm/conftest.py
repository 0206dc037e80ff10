"""Rows that are made up for the tests, odd ones among them."""

from __future__ import annotations

import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None, ids=None):
    """A documents table; extra columns carry names that operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, "en", s, None if t is None else len(t), "x", 1, None) for i, t, s in zip(ids, texts, sources)]
    return spark.createDataFrame(rows, DOCUMENT + ", token_ids string, size int, words string")


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, very long, non-ASCII and repeated texts."""
    r = random.Random(5)
    words = ["the", "Of", "it's", "naïve", "straße", "日本語", "1984", "...", "don't", "😀", "a b"]
    long = " ".join(r.choice(words) for _ in range(30_000))
    made = ["".join(r.choice([*words, " ", "  ", "\n", "\t", "\r\n", " \n"]) for _ in range(r.randint(0, 60))) for _ in range(150)]
    return [None, "", " ", "\n\n", "one", "one", "<|endoftext|>", "a<|endoftext|>\n\nb", long, *made, *made[:20]]
