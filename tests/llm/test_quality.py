"""Quality counts against a plain calculation, and fertility verdicts on invented text."""

from __future__ import annotations

import random
import re

from loanflow.llm.encoding import tokenizer_path
from loanflow.llm.quality import VOCABULARY_FILE, documents_of_quality, judge_quality
from tests.llm.conftest import documents


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_a_plain_calculation(spark, odd_texts):
    r = random.Random(8)
    texts = [t for t in odd_texts if len(t or "") < 5000]
    texts += [" ".join(r.choice(["a", "b#", "c\n", "|"]) for _ in range(r.randint(5, 120))) for _ in range(40)]
    texts += ["x y z é\n" * 9, "1 2 3 4 5 6 7 8 " * 2, "1 2 3 4 5 6 7 8 9 " * 3]
    for row in judge_quality(documents(spark, texts), tokenizer_path(name=VOCABULARY_FILE)).collect():
        expected = counts(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, texts[row.doc_id]
        assert row.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (row.kept and row.base_failed)


def test_ordinary_text_stays_and_noise_goes(spark):
    ordinary = (
        "The committee met on Tuesday to discuss the new library building and heard from several residents who live near the site. "
        "Most of them welcomed the plan but asked for more trees, better lighting along the path, and a place where children could read outside. "
        "An architect explained how the roof would collect rain for the garden, while the treasurer warned that costs had risen since last spring. "
        "After a short break they agreed to publish a revised drawing before the end of the month and to invite comments from every school in town. "
    )
    noise = " ".join(f"{w.upper()}%%% {w[::-1]}###" for w in ordinary.split())
    frame = documents(spark, [ordinary, noise, None])
    assert [r.text for r in documents_of_quality(frame, tokenizer_path(name=VOCABULARY_FILE)).collect()] == [ordinary]
    assert documents_of_quality(frame.limit(0), tokenizer_path(name=VOCABULARY_FILE)).columns == frame.columns


def test_shouting_and_symbols_stand_out_from_their_language(spark):
    sentences = [
        "The committee met on Tuesday to discuss the new library building and heard from several residents who live near the site.",
        "Most of them welcomed the plan but asked for more trees, better lighting along the path, and a place where children could read outside.",
        "An architect explained how the roof would collect rain for the garden, while the treasurer warned that costs had risen since last spring.",
        "After a short break they agreed to publish a revised drawing before the end of the month and to invite comments from every school in town.",
        "Fishermen along the northern coast reported that the harbour froze earlier than usual and that several boats could not leave before noon.",
        "Her grandmother kept a notebook of recipes, weather observations and small drawings, which the museum now displays beside the old kitchen table.",
        "Engineers tested the bridge with heavy trucks during the night and found that its northern support had moved by less than a finger's width.",
        "Because the train was late, the orchestra began without its second violinist, who arrived during the applause and bowed with everyone else.",
    ]
    ordinary = [" ".join(sentences[i:] + sentences[:i]) for i in range(6)]
    # Noise that is made up for the test.
    noise = [ordinary[0].upper(), " ".join(w + "#*$%" * (i % 2) for i, w in enumerate(ordinary[1].split()))]
    kept = documents_of_quality(documents(spark, [*ordinary, *noise]), tokenizer_path(name=VOCABULARY_FILE)).collect()
    assert sorted(r.doc_id for r in kept) == list(range(6))


def test_short_texts_are_judged_too(spark):
    ordinary = "The committee met on Tuesday to discuss the new library building and heard from several residents who live near the site."
    # Noise that is made up for the test.
    noise = "Q# Z% X| " * 2 + "Q% Z| X# W$ V& J* K< " * 2 + "X% Q| Z# V$ J& "
    kept = documents_of_quality(documents(spark, [ordinary, noise]), tokenizer_path(name=VOCABULARY_FILE)).collect()
    assert [r.text for r in kept] == [ordinary]
