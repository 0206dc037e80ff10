"""Exact duplicates by progressive refinement.

Texts can only be equal if their lengths are, and then only if they begin alike.
A first scan counts lengths and hashes of beginnings; only texts that still have
a possible partner are read and hashed as a whole in the second. Texts
themselves are never shuffled, only their hashes are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanflow.llm.membership import broadcast_if_small, marked
from loanflow.session import checkpoint_root

BEGINNING = 256  # characters
# Runs of white space, but for single spaces, which stay as they are.
UNEVEN_SPACE = r"(?:\x20[\x20\x09-\x0D]|[\x09-\x0D])[\x20\x09-\x0D]*"


def evenly_spaced(text: str | Column) -> Column:
    """The text with each run of ASCII white space as one space; a null is an empty text."""
    return F.coalesce(F.regexp_replace(text, UNEVEN_SPACE, " "), F.lit(""))


def text_digest(text: str | Column) -> Column:
    """SHA-256 of the evenly spaced text in UTF-8, in lower-case hexadecimal digits."""
    return F.sha2(F.encode(evenly_spaced(text), "UTF-8"), 256)


def exact_duplicates(documents: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of every document (doc_id by default) with keep_id, group_size and kept.

    Texts are equal if they differ in nothing but the length and kind of white
    space between words. Of equal texts the row with the smallest doc_id is kept
    (one of them if several have it; one without doc_id only if all lack it), and
    keep_id names it. Null and empty texts are equal. ``documents`` may carry any
    other columns; those named keep_id, group_size or kept are replaced.
    """
    checkpoint_root(documents.sparkSession)
    carried = [c for c in columns or ("doc_id",) if c not in ("keep_id", "group_size", "kept")]
    texts = documents.select(F.struct(*carried).alias("document"), "doc_id", evenly_spaced("text").alias("text"))
    begun = texts.select("*", F.octet_length("text").alias("length"), F.xxhash64(F.substring("text", 1, BEGINNING)).alias("beginning"))
    alike = begun.groupBy("length", "beginning").agg(F.count("*").alias("rows")).where("rows > 1")

    whole = F.when(F.col("may_match"), F.sha2(F.encode("text", "UTF-8"), 256)).alias("whole")
    hashed = marked(begun, alike, "length", "beginning").select("document", "doc_id", whole, F.monotonically_increasing_id().alias("row")).checkpoint()
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")).alias("first")
    groups = hashed.where("whole is not null").groupBy(F.col("whole").alias("same")).agg(first, F.count("*").alias("rows")).where("rows > 1").checkpoint()
    return hashed.join(broadcast_if_small(groups), F.col("whole") == F.col("same"), "left").select(
        "document.*",
        F.when(F.col("same").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("rows", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"),
    )
