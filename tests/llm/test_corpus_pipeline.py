"""The whole run from raw documents to token ids."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import documents


def run(spark, folder, rows, labels):
    rows.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_odd_and_repeated_rows(spark, odd_texts, tmp_path):
    r = random.Random(9)
    words = "harbour committee library garden winter evening music river teacher window bridge market story engine village letter".split()
    ordinary = [" ".join(r.choice(words) for _ in range(60)) for _ in range(30)]
    texts = [*odd_texts, *ordinary, ordinary[0], ordinary[1] + " river"]
    ids = [None, 1, 1, *range(3, len(texts))]
    found = run(spark, tmp_path, documents(spark, texts, ids=ids, sources=["a", None, "b"] * (len(texts) // 3) + ["a"] * (len(texts) % 3)), []).collect()
    assert {*found[0].asDict()} == {"doc_id", "token_ids"} and all(len(x.token_ids) for x in found)
    at = len(odd_texts)
    assert not {at + 30, at + 31} & {x.doc_id for x in found}  # copies go
    assert len({*range(at, at + 30)} & {x.doc_id for x in found}) > 20  # others stay, as far as the mix takes them


def test_no_documents(spark, tmp_path):
    assert run(spark, tmp_path, documents(spark, []), []).count() == 0
