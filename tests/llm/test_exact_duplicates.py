"""Exact duplicates against a dictionary of normalised texts, and the filter that spares rows a join."""

from __future__ import annotations

import hashlib
import re

from loanflow.llm.exact_duplicates import exact_duplicates, text_digest
from loanflow.llm.membership import marked
from tests.llm.conftest import documents


def normalised(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_groups_of_equal_texts(spark, odd_texts):
    long = "Same beginning, " * 40
    texts = [*odd_texts, long + "a", long + "b", long + "\t\r\n a", long + " a", long + "b ", " x", "x", "x ", "a  b", "a\x0bb", "a b"]
    r = exact_duplicates(documents(spark, texts, ids=[1000 - i for i in range(len(texts))])).collect()
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(normalised(text), []).append(1000 - i)
    expected = [(i, min(g), len(g), i == min(g)) for g in groups.values() for i in g]
    assert sorted(tuple(x) for x in r) == sorted(expected)


def test_one_row_of_each_group_stays_even_if_ids_repeat_or_lack(spark):
    rows = documents(spark, ["a", "a", "a", "b", "b", "c"], ids=[3, 3, None, None, None, 7]).withColumn("kept", rows_kept := text_digest("text"))
    found = exact_duplicates(rows, "doc_id", "text", "kept").collect()
    assert sorted((x.text, x.keep_id, x.group_size) for x in found if x.kept) == [("a", 3, 3), ("b", None, 2), ("c", 7, 1)]
    assert rows.select(rows_kept.alias("digest")).first().digest == hashlib.sha256(b"a").hexdigest()
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_filter_loses_no_match_and_drops_most_others(spark):
    keys = spark.range(0, 4000, 2).selectExpr("if(id = 0, null, id) as id", "cast(id as string) as name")
    rows = marked(spark.range(4000).selectExpr("if(id = 0, null, id) as id", "cast(id as string) as name"), keys, "id", "name")
    found = {r.name for r in rows.where("may_match").collect()}
    assert found >= {str(i) for i in range(0, 4000, 2)} and len(found) < 2010
