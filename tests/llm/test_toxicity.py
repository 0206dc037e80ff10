"""Toxicity on held-out texts that are made up for the test, with invented words as insults."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from loanflow.llm.toxicity import Field, ToxicityModel, score_toxicity, train, without_toxic
from tests.llm.conftest import documents


def test_marginals_match_enumeration():
    r = np.random.default_rng(1)
    field = Field(-0.5, 1.3, ((0.2, -0.7), (0.1, 0.9)))
    evidence, length = r.normal(size=(1, 6)), 5  # the last word is padding
    real = np.arange(6)[None] < length
    weights, toxic = 0.0, np.zeros(6)
    for tags in itertools.product((0, 1), repeat=length):
        score = sum(y * (field.bias + field.weight * evidence[0, t]) for t, y in enumerate(tags))
        weight = np.exp(score + sum(field.moves[a][b] for a, b in itertools.pairwise(tags)))
        weights += weight
        toxic[:length] += weight * np.array(tags)
    assert field.marginals(evidence, real)[0][0] == pytest.approx(toxic / weights)


def test_held_out_documents(spark):
    r = random.Random(9)
    common = [f"word{i}" for i in range(300)]
    insults = ["grumblefink", "snorwitch", "blatterwort"]
    texts, toxic = [], []
    for i in range(900):
        words = r.choices(common, k=r.randint(5, 200))
        toxic.append(int(i % 5 == 0))
        for _ in range(3 * toxic[-1]):
            words.insert(r.randrange(len(words)), r.choice(insults) + r.choice(["", ".", "s"]))
        texts.append(" ".join(words))
    texts += [None, "", " "]
    frame = documents(spark, texts)
    labels = spark.createDataFrame([(i, y) for i, y in enumerate(toxic) if i % 3 != 1] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = train(frame, labels)
    rows = {row.doc_id: row for row in score_toxicity(frame, model).collect()}
    assert len(rows) == len(texts)
    right = [(rows[i].score >= 0.7) == bool(y) for i, y in enumerate(toxic) if i % 3 == 1]
    assert np.mean(right) > 0.97
    assert all(rows[i].score < 0.3 for i in (900, 901, 902))
    found = [texts[0][s.start : s.end].strip(".s") for s in rows[0].spans]
    assert found and set(found) <= {w.strip("s") for w in insults}
    assert without_toxic(frame, model).columns == frame.columns


def test_length_alone_is_not_toxic(spark):
    # Invented texts: clean ones hold an invented insult once in 10,000 words, so the longest holds about 20.
    r = random.Random(11)
    common = [f"word{i}" for i in range(300)]
    texts, toxic = [], []
    for i in range(1500):
        toxic.append(int(i % 5 == 0))
        words = r.choices(common, k=100)
        for _ in range(3 if toxic[-1] else r.random() < 0.01):
            words[r.randrange(100)] = "grumblefink"
        texts.append(" ".join(words))
    for every in (10_000, 1000):
        words = r.choices(common, k=200_000)
        words[::every] = ["grumblefink"] * len(words[::every])
        texts.append(" ".join(words))
    frame = documents(spark, texts)
    model = train(frame, spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int"))
    scores = {row.doc_id: row.score for row in score_toxicity(frame, model).collect()}
    assert scores[1500] < 0.7 <= scores[1501]
    assert np.mean([(scores[i] >= 0.7) == bool(y) for i, y in enumerate(toxic)]) > 0.97


def test_one_class_alone_teaches_nothing(spark):
    frame = documents(spark, ["a b", None])
    model = train(frame, spark.createDataFrame([(0, 0)], "doc_id long, toxic int"))
    assert [r.score for r in score_toxicity(frame, model).collect()] == [0.5, 0.5]


def test_long_texts_are_tagged_as_if_uncut():
    r = np.random.default_rng(2)
    evidence = np.where(r.random(1000) < 0.1, 5.0, 0.0)
    field = Field(-2.0, 1.0, ((0.5, -0.5), (-0.5, 1.0)))
    whole = field.marginals(evidence[None, :], np.ones((1, 1000), bool))[0][0]
    found, at = ToxicityModel({}, field, 0.0, 0.0, 0.0).word_marginals([b"x"], type("Known", (), {"of": lambda self, texts: (evidence, np.array([0, 1000]))})())
    assert np.abs(found - whole).max() < 1e-6
