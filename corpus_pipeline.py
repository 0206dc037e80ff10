"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

``run`` takes a folder with the tables documents and labels. Each stage gets what
the one before it left, written as Parquet in the shared folder that
``spark.checkpoint.dir`` names, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanflow.llm.encoding import encode_documents, tokenizer_path
from loanflow.llm.mixing import mixed_documents
from loanflow.llm.near_duplicates import without_near_duplicates
from loanflow.llm.quality import VOCABULARY_FILE, documents_of_quality
from loanflow.llm.toxicity import train, without_toxic
from loanflow.session import scratch_path
from loanflow.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return documents_of_quality(docs, tokenizer_path(name=VOCABULARY_FILE))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model, learnt from the labelled ones among them, finds clean."""
    return without_toxic(docs, train(docs, read_table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents, or parts of them, as often as their sources' weights ask for."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id and token ids."""
    return encode_documents(docs, tokenizer_path())


STAGES = [
    ("quality", keep_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over all documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
