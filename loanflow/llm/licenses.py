"""Licence mentions by a positional index of rare words.

Licence notices are told by few rare words in a fixed order. The words of known
notices are weighed by how few documents hold them, and the index holds each
notice's rarest mandatory word with its position. Where a document has such a
word, the notice would have to begin at one certain place. It is found if its
whole key phrase stands where it should from there, and enough of the rare words
around the phrase do, too: to name a licence isn't to grant it.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of digits, letters a-z and everything outside ASCII.
NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that prove a label by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# How the GNU licences' own file headers name the licence. The version follows only later, and the
# lesser licence's header differs in one word, so the whole wording is the phrase that must stand there.
GPL_HEADER = "gnu general public license as published by the free software foundation"
LGPL_HEADER = "gnu lesser general public license as published by the free software foundation"

# Notices as they are usually written, with the phrase that must stand in each.
NOTICES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", f"under the terms of the {GPL_HEADER} either version 3 of the license", f"{GPL_HEADER} either version 3 of the license"),
    ("gpl-3", f"under the terms of the {GPL_HEADER} version 3", f"{GPL_HEADER} version 3"),
    ("gpl-3", "under the terms of the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl-2", f"under the terms of the {GPL_HEADER} either version 2 of the license", f"{GPL_HEADER} either version 2 of the license"),
    ("gpl-2", f"under the terms of the {GPL_HEADER} version 2", f"{GPL_HEADER} version 2"),
    ("gpl-2", "under the terms of the gnu general public license version 2", "gnu general public license version 2"),
    ("lgpl", f"under the terms of the {LGPL_HEADER}", LGPL_HEADER),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4"),
    ("all-rights-reserved", "all rights reserved", "all rights reserved"),
]
RAREST = 8  # words around a notice's key phrase whose places are compared
AGREEING = 0.6  # share of these words' weight that has to stand at the right places


def normalised(text: Column) -> Column:
    """The text's words in lower case, each with a space before and behind it."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.concat(F.lit(" "), F.btrim(F.regexp_replace(lower, NOT_WORDS, " ")), F.lit(" "))


def count_spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def phrase_places(words: Column, phrase: str) -> tuple[Column, Column, Column]:
    """How often a phrase stands in normalised words, and the first and last word it begins at (null if nowhere)."""
    found = F.contains(words, F.lit(f" {phrase} "))
    behind = count_spaces(F.substring_index(words, f" {phrase} ", -1))
    last = count_spaces(words) - 1 - behind - len(phrase.split())
    return (
        F.when(found, F.regexp_count(words, F.lit(f" {phrase}(?= )"))).otherwise(0),
        F.when(found, count_spaces(F.substring_index(words, f" {phrase} ", 1))),
        F.when(found, last),
    )


def word_weights(texts: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every word of the notices, over all rows of ``texts`` (column words)."""
    known = sorted({w for _, notice, _ in NOTICES for w in notice.split()})
    held = F.array_intersect(F.array(*map(F.lit, known)), F.split("words", " "))
    counts = texts.select(F.explode(F.concat(held, F.array(F.lit(""))))).groupBy("col").count().collect()  # one row for each known word
    found = {r["col"]: r["count"] for r in counts}
    return {w: 1 + math.log((found.get("", 0) + 1) / (found.get(w, 0) + 1)) for w in known}


def notice_index(weights: dict[str, float]) -> list[tuple]:
    """(word, place, notice's label, its words) for every place of a notice's rarest mandatory word.

    A notice without this word lacks its key phrase, so one word is enough to find them all.
    """
    index = []
    for label, notice, phrase in NOTICES:
        words, key = notice.split(), phrase.split()
        begin = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        mandatory = range(begin, begin + len(key))
        rarest = sorted(set(range(len(words))) - set(mandatory), key=lambda i: (-weights[words[i]], i))[:RAREST]
        total = sum(weights[words[i]] for i in rarest)
        compared = [(i, w, weights[w] / total if i in rarest else 0.0, i in mandatory) for i, w in enumerate(words)]
        place = max(mandatory, key=lambda i: (weights[words[i]], -i))
        index.append((words[place], place, label, compared))
    return index


def surroundings(words: Column, sought: list[str], reach: int) -> Column:
    """For each of the ``sought`` words in an array: the word, and up to ``reach`` words on both sides of it."""

    def around(all_words: Column) -> Column:
        places = F.filter(F.transform(all_words, lambda word, at: F.when(word.isin(sought), at)), lambda at: at.isNotNull())
        near = lambda at: F.slice(all_words, F.greatest(at - reach, F.lit(0)) + 1, F.lit(2 * reach + 1))
        return F.transform(places, lambda at: F.struct(F.get(all_words, at).alias("word"), F.least(at, F.lit(reach)).alias("at"), near(at).alias("near")))

    return F.get(F.transform(F.array(words), around), F.lit(0))  # the outer array makes Spark compute the words once


def find_notices(texts: DataFrame, weights: dict[str, float]) -> DataFrame:
    """(row, label, agreement) for the notices found in ``texts`` (columns row and words)."""
    index = notice_index(weights)
    kind = "word string, place int, label string, compared array<struct<place: int, word: string, weight: double, mandatory: boolean>>"
    postings = F.broadcast(texts.sparkSession.createDataFrame(index, kind))  # one row for each notice
    sought = sorted({word for word, *_ in index})
    reach = max(len(compared) for *_, compared in index)

    split = F.split(F.btrim("words"), " ")
    holding = texts.where(F.arrays_overlap(split, F.array(*map(F.lit, sought))))
    candidates = holding.select("row", F.inline(surroundings(split, sought, reach))).join(postings, "word")
    stands = lambda c: F.coalesce(F.get("near", F.col("at") - F.col("place") + c.place) == c.word, F.lit(False))
    missing = F.aggregate("compared", F.lit(0.0), lambda total, c: total + F.when(stands(c), 0.0).otherwise(c.weight))
    whole_phrase = F.forall("compared", lambda c: ~c.mandatory | stands(c))
    return candidates.where(whole_phrase).select("row", "label", F.greatest(F.lit(0.0), 1 - missing).alias("agreement")).where(F.col("agreement") >= AGREEING)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence labels of every whole text, with counts and places of the phrases that prove them.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` come from PHRASES
    alone; ``labels`` adds the notices found by index. ``score`` is 1 with a
    phrase, else the best agreement of a notice, else 0. Null and empty texts have
    no words and no labels.
    """
    texts = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), normalised(F.col("text")).alias("words"))
    found = find_notices(texts, word_weights(texts)).groupBy("row").agg(F.collect_set("label").alias("noticed"), F.max("agreement").alias("agreement"))
    places = {label: phrase_places(F.col("words"), phrase) for phrase, label in PHRASES.items()}
    base = texts.select(
        "doc_id",
        "row",
        F.when(F.col("words") == "  ", 0).otherwise(count_spaces(F.col("words")) - 1).cast("long").alias("n_words"),
        reduce(Column.__add__, [times for times, _, _ in places.values()]).cast("long").alias("n_base"),
        F.least(*[first for _, first, _ in places.values()]).cast("long").alias("first_word"),
        F.greatest(*[last for _, _, last in places.values()]).cast("long").alias("last_word"),
        F.array_compact(F.array(*[F.when(times > 0, F.lit(label)) for label, (times, _, _) in places.items()])).alias("proved"),
    )
    none = F.array().cast("array<string>")
    return base.join(found, "row", "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.array_sort("proved"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("proved", F.coalesce("noticed", none))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("agreement", F.lit(0.0))).alias("score"),
    )
