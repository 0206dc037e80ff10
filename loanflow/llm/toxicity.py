"""Toxic spans by a linear-chain conditional random field, and document scores from them.

Labels mark whole documents. Words and word beginnings that stand in toxic
documents far more often than chance allows become markers, and a toxic
document's words with a marker are the labelled toxic tokens. The field learns
from them how a marker and the neighbouring words' tags make a word toxic.
Forward-backward gives each word's marginal, and words with a high marginal are
the offending spans. Clean text holds some toxic words too, the more the longer
it is: a logistic function of how far a document's toxic words exceed what its
length gives by chance is its score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanflow.llm.text import chunks, in_small_batches, starts, utf8, utf8_values
from loanflow.session import checkpoint_root

SAMPLE_ROWS = 10_000  # labelled documents of either class that markers are learnt from
FIELD_ROWS = 200  # documents of either class that the field is fitted to
ASIDE = 5  # one in so many clean documents shows how often clean text holds markers by chance
LEAST_ODDS = 4.0  # log of how many times as often a marker stands in toxic documents
LEAST_EVIDENCE = 20.0  # log-likelihood ratio (G) of a marker; chance reaches it once in 100,000
CHAIN, CONTEXT = 128, 32  # words that are tagged together, and further ones on either side that they are tagged in view of
PREFIXES = (3, 4, 5, 6)
EDGE = b".,;:!?\"'()[]{}*#$%&|<>-_"


def tokens(text: bytes) -> list[bytes]:
    return [w.strip(EDGE) for w in text.lower().split()]


def features(word: bytes) -> list[bytes]:
    """The word itself and its beginnings (marked by a final ``*``), in characters."""
    text = word.decode("utf-8", "replace")
    return [word, *(text[:n].encode() + b"*" for n in PREFIXES if len(text) > n)] if word else []


class Emissions(dict):
    """Each word's evidence: the weight of its strongest marker, 0 without one."""

    def __init__(self, markers: dict[bytes, float], most: int = 200_000):
        self.markers, self.most = markers, most

    def __missing__(self, word: bytes) -> float:
        self[word] = value = max((self.markers.get(f, 0.0) for f in features(word)), default=0.0)
        return value

    def of(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Evidence of all texts' words, joined, and where each text begins."""
        if len(self) > self.most:
            self.clear()
        words = [tokens(t) for t in texts]
        at = starts(np.array([len(w) for w in words]))
        return np.fromiter((self[w] for text in words for w in text), np.float64, at[-1]), at


@dataclass
class Field:
    """A chain of words that are each toxic (1) or not (0)."""

    bias: float = -3.0
    weight: float = 1.0
    moves: tuple[tuple[float, float], tuple[float, float]] = ((0.0, 0.0), (0.0, 0.0))  # log-potential of tag i before tag j

    def marginals(self, evidence: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For chains (rows): each word's probability of being toxic, and the expected number of moves between tags."""
        local = np.where(real, self.bias + self.weight * evidence, 0.0)
        potential = np.exp(np.array(self.moves))
        emitted = np.stack([np.ones_like(local), np.exp(np.clip(local, -30, 30))], axis=-1)
        n, length = local.shape
        forward, backward = np.empty((length, n, 2)), np.ones((length, n, 2))
        forward[0] = emitted[:, 0] / emitted[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, length):
            step = (forward[t - 1] @ potential) * emitted[:, t]
            forward[t] = step / step.sum(axis=1, keepdims=True)
        for t in range(length - 2, -1, -1):
            # Padding behind a chain's end must not speak about it.
            step = np.where(real[:, t + 1, None], (backward[t + 1] * emitted[:, t + 1]) @ potential.T, 1.0)
            backward[t] = step / step.sum(axis=1, keepdims=True)
        both = forward * backward
        toxic = (both[..., 1] / both.sum(axis=-1)).T
        pair = forward[:-1, :, :, None] * potential * (backward[1:] * emitted.transpose(1, 0, 2)[1:])[:, :, None, :]
        pair /= pair.sum(axis=(2, 3), keepdims=True)
        return np.where(real, toxic, 0.0), (pair * real.T[1:, :, None, None]).sum(axis=(0, 1))

    @classmethod
    def fitted(cls, evidence: np.ndarray, real: np.ndarray, tags: np.ndarray, turns: int = 60, rate: float = 0.3) -> Field:
        """The field that makes the tags likeliest, by gradient steps of adaptive size; large parameters cost a little."""
        values = np.array([-3.0, 1.0, 0.0, 0.0, 0.0, 0.0])
        mean, square = np.zeros(6), np.zeros(6)
        before, after = tags[:, :-1], tags[:, 1:]
        seen = np.array([[(real[:, 1:] & (before == i) & (after == j)).sum() for j in (0, 1)] for i in (0, 1)])
        for turn in range(1, turns + 1):
            toxic, moves = cls(values[0], values[1], tuple(map(tuple, values[2:].reshape(2, 2)))).marginals(evidence, real)
            off = np.where(real, tags - toxic, 0.0)
            slope = np.array([off.sum(), (off * evidence).sum(), *(seen - moves).ravel()]) / len(tags) - 0.01 * values
            mean, square = 0.8 * mean + 0.2 * slope, 0.95 * square + 0.05 * slope**2
            values = values + rate * (mean / (1 - 0.8**turn)) / (np.sqrt(square / (1 - 0.95**turn)) + 1e-8)
        return cls(float(values[0]), float(values[1]), tuple(map(tuple, values[2:].reshape(2, 2).tolist())))


def chains(values: np.ndarray, at: np.ndarray, context: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts' words as rows of CHAIN words and up to ``context`` more on either side.

    Also which cells hold words, and each word's place in the grid (in the row where it is no context).
    """
    count = np.diff(at)
    rows = -(-count // CHAIN)
    first, text = starts(rows), np.repeat(np.arange(len(count)), rows)
    start = at[text] + CHAIN * (np.arange(len(text)) - first[text])
    begin, end = np.maximum(at[text], start - context), np.minimum(at[text + 1], start + CHAIN + context)
    width = CHAIN + 2 * context
    words = begin[:, None] + np.arange(width)
    real = words < end[:, None]
    row = np.repeat(first[:-1], count) + (np.arange(at[-1]) - np.repeat(at[:-1], count)) // CHAIN
    return np.where(real, values[np.minimum(words, len(values) - 1)], 0), real, row * width + np.arange(at[-1]) - begin[row]


@dataclass
class ToxicityModel:
    markers: dict[bytes, float]
    field: Field
    chance: float  # toxic words that clean text holds per word
    offset: float  # of the document score's logit
    slope: float

    def word_marginals(self, texts: list[bytes], emissions: Emissions) -> tuple[np.ndarray, np.ndarray]:
        evidence, at = emissions.of(texts)
        if not len(evidence):
            return evidence, at
        grid, real, place = chains(evidence, at, CONTEXT)
        out = np.empty(grid.shape)
        marked = grid.any(axis=1)
        for rows in (np.flatnonzero(marked), np.flatnonzero(~marked)):
            for i in range(0, len(rows), 2048):
                out[rows[i : i + 2048]] = self.field.marginals(grid[rows[i : i + 2048]], real[rows[i : i + 2048]])[0]
        return out.ravel()[place], at

    def scores(self, marginals: np.ndarray, at: np.ndarray) -> np.ndarray:
        logit = self.offset + self.slope * excess(toxic_words(marginals, at), self.chance * np.diff(at))
        return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def toxic_words(marginals: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Each text's expected number of toxic words; words that are hardly toxic add nothing, however many."""
    total = np.concatenate(([0.0], np.cumsum(np.where(marginals >= 0.05, marginals, 0.0))))
    return np.maximum(0.0, total[at[1:]] - total[at[:-1]])


def excess(found: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """How far counts lie above (or below) Poisson expectations, in standard deviations: the signed root of the deviance."""
    ratio = np.where(found > 0, found, 1.0) / np.where(expected > 0, expected, 1.0)
    deviance = 2 * (found * np.log(ratio) - found + expected)
    return np.sign(found - expected) * np.sqrt(np.maximum(0.0, deviance))


def find_markers(labelled: DataFrame) -> dict[bytes, float]:
    """Features (see ``features``) that toxic documents hold beyond chance, with their log-odds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic in (0, 1):
                words: Counter = Counter()
                for text in utf8(batch.filter(pa.compute.equal(batch.column("toxic"), toxic)).column("text")):
                    words.update(set(tokens(text)))
                found: Counter = Counter()
                for word, n in words.items():
                    for feature in features(word):
                        found[feature] += n
                n = list(found.values())
                columns = [pa.array(list(found), pa.binary()), pa.array([v * toxic for v in n], pa.int64()), pa.array([v * (1 - toxic) for v in n], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["feature", "toxic", "clean"])

    counts = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(count, "feature binary, toxic long, clean long")
    totals = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    share = totals[0] / (totals[0] + totals[1])
    both = F.col("toxic") + F.col("clean")
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    evidence = 2 * (part(F.col("toxic"), both * share) + part(F.col("clean"), both * (1 - share)))
    odds = F.log((F.col("toxic") + 0.5) / (totals[0] + 1)) - F.log((F.col("clean") + 0.5) / (totals[1] + 1))
    summed = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    strong = summed.select("feature", evidence.alias("evidence"), odds.alias("odds")).where((F.col("evidence") >= LEAST_EVIDENCE) & (F.col("odds") >= LEAST_ODDS))
    return {bytes(r.feature): r.odds for r in strong.collect()}  # from 2 * SAMPLE_ROWS texts at most


def train(documents: DataFrame, labels: DataFrame, seed: int = 1) -> ToxicityModel:
    """Learn from documents that ``labels`` (doc_id, toxic) marks 0 or 1.

    At most SAMPLE_ROWS documents of either class take part, chosen by a hash of
    doc_id. Without documents of both classes, every text scores 0.5.
    """
    checkpoint_root(documents.sparkSession)
    known = labels.where("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").alias("id"), "toxic")
    chosen = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(SAMPLE_ROWS) for y in (0, 1)]
    ids = F.broadcast(chosen[0].union(chosen[1]))  # at most two samples of ids
    sample = documents.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("id")).select("doc_id", "text", "toxic").checkpoint()
    share = known.agg(F.avg("toxic")).first()[0]
    if sample.select("toxic").distinct().count() < 2:
        return ToxicityModel({}, Field(), 0.0, 0.0, 0.0)
    markers = find_markers(sample)
    chosen = [sample.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIELD_ROWS) for y in (0, 1)]
    fitting = chosen[0].union(chosen[1])
    field = _fitted_field(fitting, markers)
    # Markers are rare in the clean texts they were learnt from, so chance is measured on others, with markers learnt without those.
    aside = (F.col("toxic") == 0) & (F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(ASIDE)) == 0)
    unseen = _toxic_counts(sample.where(aside), ToxicityModel(find_markers(sample.where(~aside)), field, 0.0, 0.0, 0.0))
    chance = (unseen.found.sum() + 1) / (unseen.words.sum() + 1000)  # one in 1000 words until clean text says otherwise
    seen = _toxic_counts(fitting, ToxicityModel(markers, field, 0.0, 0.0, 0.0))
    offset, slope = fitted_logit(excess(seen.found.to_numpy(), chance * seen.words.to_numpy()), seen.toxic.to_numpy(), share)
    return ToxicityModel(markers, field, float(chance), offset, slope)


def _fitted_field(sample: DataFrame, markers: dict[bytes, float]) -> Field:
    """The field, fitted in one task to a sample of 2 * FIELD_ROWS documents at most."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        texts, toxic = utf8(rows.column("text").combine_chunks()), rows.column("toxic").to_numpy()
        evidence, at = Emissions(markers).of(texts)
        field = Field()
        if len(evidence) and markers:
            tags = np.repeat(toxic, np.diff(at)) * (evidence > 0)
            grid, real, _ = chains(evidence, at)
            field = Field.fitted(grid, real, chains(tags, at)[0])
        yield pa.RecordBatch.from_arrays([pa.array([[field.bias, field.weight, *field.moves[0], *field.moves[1]]], pa.list_(pa.float64()))], ["found"])

    bias, weight, *moves = sample.select("text", "toxic").coalesce(1).mapInArrow(fit, "found array<double>").first().found
    return Field(bias, weight, (tuple(moves[:2]), tuple(moves[2:])))


def _toxic_counts(sample: DataFrame, model: ToxicityModel) -> pd.DataFrame:
    """Toxic words (found) and all words of each labelled document; SAMPLE_ROWS rows of numbers at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        emissions = Emissions(model.markers)
        for batch in batches:
            found, words = [], []
            for chunk in chunks(utf8(batch.column("text"))):
                marginals, at = model.word_marginals(chunk, emissions)
                found += toxic_words(marginals, at).tolist()
                words += np.diff(at).tolist()
            columns = [pa.array(found, pa.float64()), pa.array(words, pa.int64()), batch.column("toxic")]
            yield pa.RecordBatch.from_arrays(columns, ["found", "words", "toxic"])

    rows = sample.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(count, "found double, words long, toxic int").collect()
    return pd.DataFrame(rows, columns=["found", "words", "toxic"])


def fitted_logit(x: np.ndarray, y: np.ndarray, share: float, cost: float = 0.01) -> tuple[float, float]:
    """Logistic regression on one variable by Newton steps, with class 1 weighing ``share`` of the whole."""
    inputs, values = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    weight = np.where(y == 1, share / max(1, (y == 1).sum()), (1 - share) / max(1, (y == 0).sum())) * len(y)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(inputs @ values, -30, 30)))
        slope = inputs.T @ (weight * (y - p)) - cost * values
        values = values + np.linalg.solve((inputs * (weight * p * (1 - p))[:, None]).T @ inputs + cost * np.eye(2), slope)
    return float(values[0]), float(values[1])


def _scored(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Each row as ``document`` with its score and offending spans as ``found``."""
    held = documents.sparkSession.sparkContext.broadcast(model)  # learnt from a bounded sample

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        emissions = Emissions(held.value.markers)
        for batch in batches:
            scores, spans = [], []
            for chunk in chunks(utf8_values(batch)):
                marginals, at = held.value.word_marginals(chunk, emissions)
                scores += held.value.scores(marginals, at).tolist()
                spans += [offending(text, marginals[a:b]) for text, a, b in zip(chunk, at, at[1:])]
            yield pd.DataFrame({"score": np.array(scores, float), "spans": pd.Series(spans, dtype=object)})

    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
    kind = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("spans", T.ArrayType(span))])
    scored = F.pandas_udf(score, kind).asNondeterministic()  # so that Spark scores once, not again for a filter
    return in_small_batches(documents).select(F.struct(*documents.columns).alias("document"), scored(F.col("text").cast("string")).alias("found"))


def offending(text: bytes, marginals: np.ndarray) -> list[dict[str, int]]:
    """Character offsets of the words that are more likely toxic than not."""
    words = np.flatnonzero(marginals >= 0.5)
    if not len(words):
        return []
    decoded = text.decode("utf-8", "replace")
    places = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", decoded)]
    return [{"start": places[w][0], "end": places[w][1]} for w in words]


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and spans of every whole text; a null text scores as an empty one."""
    return _scored(documents, model).select("document.doc_id", "found.score", "found.spans")


def without_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``documents`` that score below the threshold, with all their columns."""
    return _scored(documents, model).where(F.col("found.score") < threshold).select("document.*")
