"""The operators applied to whole tables: one function of (spark, tables folder) for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.llm.clustering import cluster_vectors
from loanflow.llm.encoding import encoding_digests, tokenizer_path
from loanflow.llm.exact_duplicates import exact_duplicates, text_digest
from loanflow.llm.licenses import scan_licenses
from loanflow.llm.membership import broadcast_if_small
from loanflow.llm.mixing import words_taken
from loanflow.llm.near_duplicates import near_duplicates
from loanflow.llm.neighbours import nearest_neighbours
from loanflow.llm.quality import VOCABULARY_FILE, judge_quality
from loanflow.llm.sharding import assign_shards
from loanflow.llm.token_files import token_file_digests, write_token_files
from loanflow.llm.toxicity import score_toxicity, train
from loanflow.llm.url_filter import judge_pages
from loanflow.llm.vector_codes import encode_vectors
from loanflow.session import checkpoint_root, scratch_path
from loanflow.sources.tables import read_table

SHARDS = 24


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    records = assign_shards(read_table(spark, folder, "documents"), SHARDS, scratch_path(spark, "slot-maps"))
    return records.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources at weights 5, 2 and 1 takes of each document."""
    return words_taken(read_table(spark, folder, "documents"))


def store_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back: place, length and checksum of each."""
    files = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), files, tokenizer_path())
    return token_file_digests(spark, files)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded and decoded again: number of tokens and digests of ids and text."""
    return encoding_digests(read_table(spark, folder, "documents"), tokenizer_path())


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates among all documents, by sets of four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    judged = judge_quality(read_table(spark, folder, "documents"), tokenizer_path(name=VOCABULARY_FILE))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "n_tokens", "letters_per_token", "fallback_share", "entropy")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from two thirds of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train(documents, read_table(spark, folder, "labels").where(~held_out))
    scored = score_toxicity(documents, model)
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans"
    )


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the addresses of all pages."""
    return judge_pages(read_table(spark, folder, "pages"))


def label_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence mentions in all documents."""
    return scan_licenses(read_table(spark, folder, "documents"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def deduplicate_exactly(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, and which of several equal ones stays."""
    documents = read_table(spark, folder, "documents").withColumn("text_sha256", text_digest("text"))
    return exact_duplicates(documents, "doc_id", "text_sha256").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors in 40 clusters."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors as codes of four bytes, with what that loses of each vector and of each label's vectors."""
    checkpoint_root(spark)
    codes = encode_vectors(read_table(spark, folder, "embeddings"), "vec_id", "label").checkpoint()
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).checkpoint()
    found = codes.join(broadcast_if_small(labels), F.col("label").eqNullSafe(F.col("of")))
    return found.select("vec_id", "code", "error", "label_error", "codebooks_sha256")
