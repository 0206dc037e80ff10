"""Quality rules from tokeniser fertility, with plain counts beside them.

A public vocabulary, trained on ordinary text, cuts ordinary words into few,
varied tokens. How many letters it covers per token, how often it falls back
to single bytes and how varied its tokens are tell ordinary text from shouting,
symbol noise, repetition and broken encodings. What is ordinary differs between
scripts and languages, so each has its own bands; and as it differs between
collections too, a text also has to come near the median of its language there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanflow.llm.text import WordHashes, chunks, in_small_batches, mix, starts, utf8_values, window_hashes
from loanflow.session import scratch_path

VOCABULARY_FILE = "piece_bpe_32k.model"
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b"\t\n\v\f\r "
NOT_A_LETTER = bytes(c for c in range(0x80) if not chr(c).isalnum()) + bytes(range(0x80, 0xC0))
NOT_A_CHARACTER = WHITE_SPACE + bytes(range(0x80, 0xC0))  # white space and the bytes that continue a character
WINDOW = 8


@dataclass(frozen=True)
class Band:
    """What ordinary text of a language or script stays within."""

    least_letters_per_token: float
    most_letters_per_token: float
    most_fallback_share: float
    least_entropy: float  # of tokens, as a share of the highest possible for their number


# Languages first; a text in another or no language is judged by its script. The
# vocabulary is mostly Latin: other scripts come in short tokens and single bytes.
BANDS = {
    "en": Band(1.78, 8.0, 0.05, 0.40),
    "de": Band(1.80, 8.0, 0.05, 0.40),
    "fr": Band(1.66, 8.0, 0.05, 0.40),
    "es": Band(1.64, 8.0, 0.05, 0.40),
    "latin": Band(1.50, 8.0, 0.10, 0.40),
    "cyrillic": Band(1.00, 6.0, 0.10, 0.40),
    "greek": Band(0.70, 4.0, 0.30, 0.35),
    "other": Band(0.20, 6.0, 0.95, 0.30),
}
LEAST_OF_MEDIAN = 0.8  # letters per token, as a share of the median of all texts in the same language and script
# The fewer tokens a text has, the further its figures stray from those of its language by chance. Below
# FIRM_TOKENS the bands widen with the standard error, by so many letters per token or so much fallback share.
FIRM_TOKENS = 150
LETTERS_ASTRAY, FALLBACK_ASTRAY = 6.0, 0.5


class Vocabulary:
    """Tokens of single words, each word encoded once per worker."""

    def __init__(self, path: str, most: int = 100_000):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.fallback = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.most, self.known = most, {}

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, joined, and the number of tokens of each word."""
        if len(self.known) > self.most:
            self.known.clear()
        new = list(set(words).difference(self.known))
        tokens = self.model.encode([w.decode("utf-8", "replace") for w in new], num_threads=1)
        self.known.update((w, np.array(t, np.uint16).tobytes()) for w, t in zip(new, tokens))
        found = list(map(self.known.__getitem__, words))
        return np.frombuffer(b"".join(found), np.uint16), np.fromiter(map(len, found), np.int64, len(found)) // 2


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of ``values`` that begin at ``at[:-1]``."""
    total = np.concatenate(([0], np.cumsum(values)))
    return total[at[1:]] - total[at[:-1]]


def repeated_words(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Per text the words inside windows of 8 words that stand in the text twice or more."""
    windows = window_hashes(hashes, WINDOW)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(windows)]
    whole = np.flatnonzero(np.arange(len(windows)) + WINDOW <= at[text + 1])
    keys = mix(windows[whole] + text[whole].astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, whole[twice], 1)
    np.add.at(change, whole[twice] + WINDOW, -1)
    return sums(np.cumsum(change[:-1]) > 0, at)


def token_entropy(tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Per text the entropy of its tokens, as a share of the highest possible; 1 for less than two tokens."""
    count = np.diff(at)
    text = np.repeat(np.arange(len(count)), count)
    pairs, times = np.unique((text << 32) | tokens, return_counts=True)
    part = times / count[pairs >> 32]
    bits = np.bincount(pairs >> 32, -part * np.log2(part), len(count))
    return np.where(count > 1, bits / np.log2(np.maximum(count, 2)), 1.0)


def script(text: bytes) -> str:
    """The script most characters of a text belong to, told by their leading bytes."""
    lead = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    found = {
        "latin": lead[0x41:0x5B].sum() + lead[0x61:0x7B].sum() + lead[0xC3:0xC8].sum(),
        "greek": lead[0xCE:0xD0].sum(),
        "cyrillic": lead[0xD0:0xD4].sum(),
        "other": lead[0xD4:0xF5].sum(),
    }
    return max(found, key=found.get)


def measure(texts: list[bytes], hashes: WordHashes, pieces: Vocabulary) -> dict[str, np.ndarray | list[str]]:
    """Counts and fertility measures of some texts."""
    split = [t.split() for t in texts]
    at = starts(np.array([len(w) for w in split]))
    words = [w for s in split for w in s]
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
    tokens, per_word = pieces.encode(words)
    token_at = starts(per_word)[at]
    n_tokens = np.diff(token_at)
    some = np.maximum(n_tokens, 1)
    return {
        "n_words": np.diff(at),
        "word_chars": np.array([len(t.translate(None, NOT_A_CHARACTER)) for t in texts], np.int64),
        "n_symbols": np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], np.int64),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": repeated_words(hashes.of(words), at),
        "n_tokens": n_tokens,
        "letters_per_token": np.array([len(t.translate(None, NOT_A_LETTER)) for t in texts]) / some,
        "fallback_share": sums(pieces.fallback[tokens], token_at) / some,
        "entropy": token_entropy(tokens.astype(np.int64), token_at),
        "script": [script(t) for t in texts],
    }


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"]
MEASURES = ["letters_per_token", "fallback_share", "entropy"]


def _judged(documents: DataFrame, columns: list[str], path: str, bands: dict[str, Band]) -> DataFrame:
    """Each row's ``columns`` as ``document``, its measures as ``found``, and both verdicts."""

    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes, pieces = WordHashes(), vocabulary(path)
        for batch in batches:
            parts = [pd.DataFrame(measure(chunk, hashes, pieces)) for chunk in chunks(utf8_values(batch))]
            yield pd.concat(parts) if parts else pd.DataFrame({c: [] for c in [*COUNTS, *MEASURES, "script"]})

    kinds = [T.StructField(c, T.LongType()) for c in COUNTS] + [T.StructField(c, T.DoubleType()) for c in MEASURES]
    # Marked so that Spark measures once, not again for every filter on a verdict.
    measures = F.pandas_udf(measured, T.StructType([*kinds, T.StructField("script", T.StringType())])).asNondeterministic()
    stored = scratch_path(documents.sparkSession, "text-measures")  # the medians need all measures before the first verdict
    in_small_batches(documents).select(F.struct(*columns).alias("document"), measures(F.col("text").cast("string")).alias("found")).write.parquet(stored)
    rows = documents.sparkSession.read.parquet(stored)

    astray = F.greatest(F.lit(0.0), 1 / F.sqrt(F.greatest("found.n_tokens", F.lit(1))) - FIRM_TOKENS**-0.5)
    letters = F.col("found.letters_per_token")

    def within(band: Band) -> Column:
        return (
            (letters + LETTERS_ASTRAY * astray >= band.least_letters_per_token)
            & (letters - LETTERS_ASTRAY * astray <= band.most_letters_per_token)
            & (F.col("found.fallback_share") - FALLBACK_ASTRAY * astray <= band.most_fallback_share)
            & (F.col("found.entropy") >= band.least_entropy)
        )

    known = F.when(F.col("document.lang").isin(*bands), F.col("document.lang")).otherwise(F.col("found.script"))
    ordinary = F.lit(True)
    for name, band in bands.items():
        ordinary = F.when(known == name, within(band)).otherwise(ordinary)
    failed = (F.col("found.n_words") < 20) | (100 * F.col("found.n_repeat_words") > 30 * F.col("found.n_words"))
    median = F.percentile_approx("found.letters_per_token", 0.5).alias("median")
    medians = rows.where(~failed).groupBy(F.col("document.lang").alias("lang"), F.col("found.script").alias("script")).agg(median)
    same = (F.col("document.lang") == F.col("lang")) & (F.col("found.script") == F.col("script"))
    rows = rows.join(F.broadcast(medians), same, "left")  # one row for each language and script
    near = F.coalesce(letters + LETTERS_ASTRAY * astray >= LEAST_OF_MEDIAN * F.col("median"), F.lit(True))
    return rows.select("document", "found", failed.alias("base_failed"), (~failed & ordinary & near).alias("kept"))


def judge_quality(documents: DataFrame, path: str, bands: dict[str, Band] = BANDS) -> DataFrame:
    """doc_id, all measures, and two verdicts: ``base_failed`` by plain counts, ``kept`` if fertility agrees too.

    Texts of less than 20 words, or with more than 30 % of their words in
    repeated 8-word windows, fail at once; so an empty or null text does. A null
    or unknown lang is judged by script; without a lang there is no median to
    come near, as a script's languages differ. ``path`` is the vocabulary's file.
    """
    return _judged(documents, ["doc_id", "lang"], path, bands).select("document.doc_id", "found.*", "base_failed", "kept")


def documents_of_quality(documents: DataFrame, path: str, bands: dict[str, Band] = BANDS) -> DataFrame:
    """The rows of ``documents`` that are kept, with all their columns."""
    return _judged(documents, documents.columns, path, bands).where("kept").select("document.*")
