"""Mixing sources to target weights from blocks of fixed length.

Each source's documents are laid end to end and cut into blocks of equally many
words. A mix is a list of slots: how many slots each source gets in each output
shard is a multinomial draw, and a pseudorandom permutation of the source's
block numbers says which block fills a slot. Blocks are then joined to slots by
number. A source that has to give more than it holds goes through all its
blocks again under another permutation, so no block repeats before all were taken.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanflow.llm.text import WORD, in_small_batches, mix
from loanflow.session import checkpoint_root

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
BLOCK_WORDS = 128
SHARD_WORDS = 1 << 22
BUCKETS = 4096


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = MOST_EPOCHS) -> DataFrame:
    """Per source its size and the words it should give to a mix as large as all sources together.

    Sources in code-point order (null last) take the weights in turn. None gives
    more than ``most`` times its size; what that leaves over is shared by weight
    among the others. So a target is ``min(most * size, weight * level)`` with
    one common level, found by filling sources up in order of size per weight.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))  # one row for each source from here on
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(turn, F.lit(len(weights))) + 1).cast("int"))
    fills = [F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*fills).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rows = sizes.select("source", "source_size", weight.alias("weight"), (F.lit(float(most)) * F.col("source_size")).alias("most"))
    # The level if exactly the sources before this one give their most. It rises until the first source that
    # stays below its own most and falls from there on, so the right level is the highest.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = rows.withColumn("level", left / sharing).withColumn("level", F.max("level").over(everything))
    return levels.select("source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target"))


def packed_documents(documents: DataFrame) -> DataFrame:
    """Every document with the place of its first word among all words of its source.

    Places are counted inside hashed buckets first and then across a source's
    buckets, so a source that holds most documents is still spread over many tasks.
    ``bucket`` and ``place`` tell rows with the same doc_id apart.
    """
    sized = documents.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text", "source").alias("row_hash"),
    ).withColumn("bucket", F.pmod("row_hash", F.lit(BUCKETS)))
    checkpoint_root(documents.sparkSession)
    sized = sized.checkpoint()
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("held"))
    of_source = Window.partitionBy("source").orderBy("bucket")
    targets = source_targets(sized)
    offsets = (
        buckets.withColumn("before", F.sum("held").over(of_source) - F.col("held"))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select(F.col("source").alias("of"), F.col("bucket").alias("in_bucket"), "before", "source_size", "target")
    )
    in_bucket = Window.partitionBy("source", "bucket").orderBy("row_hash", "doc_id")
    counted = sized.withColumn("place", F.row_number().over(in_bucket)).withColumn(
        "within", F.sum("size").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    )
    return counted.join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in_bucket"))).select(
        "doc_id", "source", "row_hash", "bucket", "place", "size", "source_size", "target", (F.col("before") + F.col("within")).alias("first")
    )


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0..size-1, one for each key, sends ``index``.

    A four-round Feistel network permutes the next power of four; results beyond
    ``size`` are sent on until they fall below it.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m, k = half[todo], low[todo], key[todo].astype(np.uint64)
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            left, right = right, left ^ (mix(right + k + np.uint64(turn)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


@F.pandas_udf(T.LongType())
def permuted_block(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series(permuted(index.to_numpy(), size.to_numpy(), key.to_numpy()))


permuted_block = permuted_block.asNondeterministic()  # it is not; but so Spark calls it once, not again for a filter


def mix_slots(sources: DataFrame, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 1) -> DataFrame:
    """The mix as slots: output shard, source, epoch, block number and words to take from the block's start.

    ``sources`` has one row for each source with its size and target. A source
    fills its target with whole passes over its blocks and one partial pass,
    whose last slot takes only the words still missing.
    """

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                counts = np.random.default_rng(abs(row.key)).multinomial(row.slots, np.full(row.shards, 1 / row.shards))
                columns = {c: getattr(row, c) for c in ("source", "key", "blocks", "slots", "last_words")}
                yield pd.DataFrame(columns | {"shard": np.arange(row.shards), "first": np.cumsum(counts) - counts, "n": counts}).query("n > 0")

    passes = F.floor(F.col("target") / F.col("source_size"))
    rest = F.round(F.col("target") - passes * F.col("source_size")).cast("long")
    counted = sources.where("source_size > 0").select(
        "source",
        F.xxhash64("source", F.lit(seed)).alias("key"),
        F.ceil(F.col("source_size") / block_words).alias("blocks"),
        (passes * F.ceil(F.col("source_size") / block_words) + F.ceil(rest / block_words)).alias("slots"),
        (F.pmod(rest - 1, F.lit(block_words)) + 1).alias("last_words"),
        (rest > 0).alias("partial"),
        F.greatest(F.lit(1), F.ceil(F.sum("target").over(Window.partitionBy()) / shard_words)).alias("shards"),
    ).withColumn("last_words", F.when(F.col("partial"), F.col("last_words")).otherwise(F.lit(block_words)))
    shares = counted.mapInPandas(draw, "source string, key long, blocks long, slots long, last_words long, shard long, first long, n long")
    slots = shares.select("*", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("slot"))
    epoch = F.floor(F.col("slot") / F.col("blocks"))
    return slots.select(
        "shard",
        "source",
        epoch.alias("epoch"),
        permuted_block(F.pmod("slot", "blocks"), "blocks", F.xxhash64("key", epoch)).alias("block"),
        F.when(F.col("slot") == F.col("slots") - 1, F.col("last_words")).otherwise(F.lit(block_words)).alias("words"),
    )


def mix_sources(documents: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix, block by block: which words of which document stand in which output shard.

    Each row is a run of words ``from_word`` to ``to_word`` (exclusive) of one
    document; documents, or parts of them, that the mix leaves out have one row
    with null there. Nulls, empty texts and repeated rows keep rows of their own.
    The same rows give the same mix, however they are partitioned.
    """
    packed = packed_documents(documents)
    sources = packed.select("source", "source_size", "target").distinct()
    slots = mix_slots(sources, block_words).withColumnRenamed("source", "of").withColumnRenamed("block", "number").withColumn("of_mix", F.lit(True))
    end = F.col("first") + F.col("size")
    pieces = packed.select(
        "*",
        F.explode_outer(F.when(F.col("size") > 0, F.sequence(F.floor(F.col("first") / block_words), F.floor((end - 1) / block_words)))).alias("block"),
    )
    # The slots grow with the mix, but Spark can't see by how much the sequences above multiply them.
    joined = pieces.join(slots.hint("merge"), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("number")), "left")
    begin = F.col("block") * block_words
    return joined.select(
        *packed.columns,
        "shard",
        "epoch",
        "block",
        F.when(F.col("of_mix"), F.greatest("first", begin) - F.col("first")).alias("from_word"),
        F.when(F.col("of_mix"), F.least(end, begin + F.col("words")) - F.col("first")).alias("to_word"),
    ).withColumn("words", F.coalesce(F.greatest(F.lit(0), F.col("to_word") - F.col("from_word")), F.lit(0)))


def words_taken(documents: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, and how many of its words the mix takes."""
    row = ["doc_id", "source", "row_hash", "bucket", "place", "size", "source_size", "target"]
    taken = mix_sources(documents).groupBy(*row).agg(F.sum("words").alias("taken"))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix as documents: each pass over a source gives the part of every document that it takes.

    A document taken as a whole keeps its text; of others the taken runs of words
    are joined by line ends. doc_id and the other columns stay, n_chars is counted anew.
    """
    taken = mix_sources(documents).where("words > 0")
    runs = taken.groupBy("doc_id", "row_hash", "bucket", "place", "size", "epoch").agg(
        F.sort_array(F.collect_list(F.struct("from_word", "to_word"))).alias("runs")  # one entry for each block of the document
    )
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    texts = in_small_batches(documents).select(*columns, F.xxhash64("doc_id", "text", "source").alias("row_hash")).dropDuplicates(["doc_id", "row_hash"])
    joined = texts.withColumnRenamed("doc_id", "id").join(
        runs.withColumnRenamed("row_hash", "hash"), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("row_hash") == F.col("hash"))
    )
    text = F.when(F.aggregate("runs", F.lit(0).cast("long"), lambda n, r: n + r.to_word - r.from_word) == F.col("size"), F.col("text")).otherwise(
        chosen_words("text", "runs")
    )
    return joined.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*columns)


@F.pandas_udf(T.StringType())
def chosen_words(texts: pd.Series, runs: pd.Series) -> pd.Series:
    """The given runs of words of each text, with the white space inside them, joined by line ends."""

    def cut(text: str, runs) -> str:
        spans = [m.span() for m in re.finditer(WORD, text)]
        joined: list[list[int]] = []
        for run in runs:
            if joined and joined[-1][1] == run["from_word"]:
                joined[-1][1] = run["to_word"]
            else:
                joined.append([run["from_word"], run["to_word"]])
        return "\n".join(text[spans[a][0] : spans[b - 1][1]] for a, b in joined)

    return pd.Series([cut(t, r) for t, r in zip(texts, runs)], dtype=object)
