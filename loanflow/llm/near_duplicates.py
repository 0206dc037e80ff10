"""Near duplicates by MinHash: banding, signature check, comparison of full sets, connected components.

Documents with equal shingle sets form a class, and only one member of each
goes on. Classes that agree in all minima of some band meet in a bucket. First
every member of a bucket is compared with the bucket's smallest one. Links
found so far give components; only where a bucket still holds several
components are the remaining pairs between them compared, so large groups of
copies never expand into all their pairs and yet no link is lost. Large buckets
are compared block by block on full sets, and of the links found there only
those leave a task that join components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.llm.components import connected_components
from loanflow.llm.membership import marked
from loanflow.llm.text import WordHashes, chunks, in_small_batches, mix, starts, utf8, window_hashes
from loanflow.session import checkpoint_root

# 40 bands of 6 minima find a pair of similarity 0.8 with probability 1 - 5e-6.
BANDS, ROWS = 40, 6
# Estimates from 240 one-byte minima err by 0.026 (standard deviation) at 0.8; this many deviations are let through.
SLACK = 4 * 0.026
SMALL_BUCKET = 16  # buckets up to this size are compared by a join, larger ones in blocks
BLOCK = 1024  # members of a block
BLOCK_SHINGLES = 2 << 20  # on average a block holds no more shingles than this


class Shingles:
    """Sets of word n-grams as sorted 64-bit hashes. Fewer words than n form one shingle."""

    def __init__(self, n: int):
        self.n, self.words = n, WordHashes()

    def of(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        for chunk in chunks(texts):
            split = [t.lower().split() for t in chunk]
            at = starts(np.array([len(w) for w in split]))
            windows = window_hashes(self.words.of([w for words in split for w in words]), self.n)
            for words, begin, end in zip(split, at, at[1:]):
                if 0 < len(words) < self.n:
                    yield np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
                else:
                    yield np.unique(windows[begin : max(begin, end - self.n + 1)])


class MinHash:
    """The smallest values that ``count`` universal hash functions take on a set."""

    def __init__(self, count: int, seed: int = 1):
        random = np.random.default_rng(seed)
        self.factors = random.integers(0, 1 << 31, (count, 1), np.uint32) * np.uint32(2) + np.uint32(1)
        self.terms = random.integers(0, 1 << 32, (count, 1), np.uint32)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        values = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factors), np.iinfo(np.uint32).max, np.uint32)
        for at in range(0, len(values), 512):
            np.minimum(least, (self.factors * values[at : at + 512] + self.terms).min(axis=1), out=least)
        return least


def band_keys(minima: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band, different between bands even for equal minima."""
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in minima.reshape(bands, rows).T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def sketches(documents: DataFrame, words: int, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Per document the size of its shingle set, two sums that identify the set, its minima (one byte each) and band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, minhash = Shingles(words), MinHash(bands * rows)
        for batch in batches:
            out: list[tuple] = []
            for found in shingles.of(utf8(batch.column("text"))):
                least = minhash.of(found)
                sums = [int(mix(found + np.uint64(k)).sum().view(np.int64)) for k in (1, 2)]
                out.append((len(found), *sums, least.astype(np.uint8).tobytes(), band_keys(least, bands, rows) if len(found) else None))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*out), kinds)] if out else [pa.array([], kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "set_a", "set_b", "signature", "bands"])

    source = in_small_batches(documents).select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(sketch, f"doc_id {kind}, n_shingles long, set_a long, set_b long, signature binary, bands array<long>")


def _alike(pairs: DataFrame, classes: DataFrame, least: float) -> DataFrame:
    """Pairs whose signatures don't rule out a similarity of ``least``."""

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("signature_a", "signature_b"))
                yield batch.select(["a", "b"]).filter(pa.array(similarity(a == b) >= least - SLACK))

    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("doc_id").alias(side), F.col("signature").alias(f"signature_{side}")), side)
    return pairs.mapInArrow(agree, pairs.select("a", "b").schema)


def _texts(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and text of the documents that ``ids`` names, and of few others: what a join on doc_id has to shuffle."""
    return marked(documents.select("doc_id", "text"), ids, "doc_id").where("may_match").drop("may_match")


def _shingle_sets(documents: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """doc_id and the whole shingle set (sorted 64-bit hashes) of the documents that ``ids`` names."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for batch in batches:
            sets = pa.array([found.tobytes() for found in shingles.of(utf8(batch.column("text")))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], ["doc_id", "shingles"])

    chosen = _texts(documents, ids).join(ids, "doc_id", "left_semi")
    return chosen.mapInArrow(draw, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, shingles binary")


def _linked_in_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Links that join the components of large buckets.

    Members (band, blocks to cut the bucket into, doc_id, component, signature
    and shingles) are dealt into blocks, and each task compares two blocks on
    full sets. A link between components that the task has joined already says
    nothing new, so a task returns fewer links than it has members.
    """
    dealt = members.withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        signatures = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), -1)
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        ids, own, component = rows["doc_id"].to_numpy(), rows["own"].to_numpy(), pd.factorize(rows["component"])[0]
        found = []
        for i in np.flatnonzero(own == low):
            others = np.flatnonzero((component != component[i]) & ((own == high) if low < high else (np.arange(len(rows)) > i)))
            for j in others[similarity(signatures[others] == signatures[i]) >= percent / 100 - SLACK]:
                if component[i] != component[j] and reaches(sets[i], sets[j], percent):
                    component[component == component[j]] = component[i]
                    found.append((ids[i], ids[j]))
        return pd.DataFrame(found, columns=["a", "b"], dtype=object if not found else None)

    kind = members.schema["doc_id"].dataType.simpleString()
    columns = ["band", "low", "high", "own", "doc_id", "component", "signature", "shingles"]
    return paired.select(*columns).groupBy("band", "low", "high").applyInPandas(compare, f"a {kind}, b {kind}")


def reaches(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets of distinct values have a Jaccard similarity of ``percent`` or more."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def similarity(same: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity from which one-byte minima (columns) two sets share."""
    by_chance = 1 / 256
    return (same.mean(axis=1) - by_chance) / (1 - by_chance)


def _linked(pairs: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets reach the similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(words)
        for batch in batches:
            sides = [utf8(batch.column(c)) for c in ("text_a", "text_b")]
            texts = list(dict.fromkeys(sides[0] + sides[1]))
            sets = dict(zip(texts, shingles.of(texts)))
            keep = [reaches(sets[a], sets[b], percent) for a, b in zip(*sides)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = pairs.checkpoint()
    texts = _texts(documents, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    for side in ("b", "a"):  # many pairs share their a, so its text comes last and isn't shuffled with each of them
        pairs = pairs.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.mapInArrow(compare, pairs.select("a", "b").schema)


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id reachable over links) and kept, for every document.

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` or more. Letter case A-Z doesn't count.
    Texts without words are linked with nothing. Rows that share a doc_id count
    as one document with several texts. Rows without doc_id link with equal
    texts only; without such a text they have no component and are kept.
    """
    checkpoint_root(documents.sparkSession)
    drawn = sketches(documents, words).checkpoint()
    one_set = ["n_shingles", "set_a", "set_b"]
    classes = (
        drawn.where("n_shingles > 0")
        .groupBy(*one_set)
        .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.first("bands").alias("bands"))
        .checkpoint()
    )
    members = classes.where("doc_id is not null").select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    met = members.join(buckets.select("band", "least"), "band").checkpoint()  # only what shares a bucket with others

    stars = met.where("doc_id > least").select(F.col("least").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = _linked(_alike(stars, classes, percent / 100), documents, words, percent).checkpoint()
    components = connected_components(links)

    # Buckets that still hold several components: compare across them, but not again with the smallest member.
    labelled = met.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = (
        labelled.groupBy("band")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"), F.sum("n_shingles").alias("shingles"))
        .where("low < high")
        .select("band", "size", F.ceil(F.greatest(F.col("size") / BLOCK, F.col("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    )
    rest = labelled.where("doc_id > least").join(mixed, "band").select("band", "size", "blocks", "doc_id", "component")
    small = rest.where(F.col("size") <= SMALL_BUCKET)
    other = small.select("band", F.col("doc_id").alias("b"), F.col("component").alias("component_b"))
    crossing = small.withColumnRenamed("doc_id", "a").join(other, "band").where("component < component_b").select("a", "b").distinct()
    large = rest.where(F.col("size") > SMALL_BUCKET).checkpoint()
    sets = _shingle_sets(documents, large.select("doc_id").distinct(), words)
    in_blocks = _linked_in_blocks(large.join(classes.select("doc_id", "signature"), "doc_id").join(sets, "doc_id"), percent)
    more = _linked(_alike(crossing, classes, percent / 100), documents, words, percent).union(in_blocks).checkpoint()
    if not more.isEmpty():
        components = connected_components(links.union(more))

    named = classes.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        *(F.col(c).alias(f"class_{c}") for c in one_set), F.coalesce("component", "doc_id").alias("component")
    )
    same_set = [F.col(c) == F.col(f"class_{c}") for c in one_set]
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return drawn.select("doc_id", *one_set).join(named, same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )


def without_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents less all but one (the smallest doc_id) of each group.

    Of rows that repeat both doc_id and text one stays; if only the doc_id is the
    same, they count as one document with several texts, which goes only if each of
    them has a near copy that stays. Rows without doc_id can't be told apart and all stay.
    """
    found = near_duplicates(documents, words, percent).where("doc_id is not null").groupBy("doc_id").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    doubtful = found.where("not kept or rows > 1").checkpoint()
    rows = marked(documents, doubtful, "doc_id")  # most documents pass without being shuffled
    dropped = doubtful.where("not kept").select("doc_id")
    rest = rows.where("may_match and doc_id is not null").join(dropped, "doc_id", "left_anti").select(*documents.columns)
    return rows.where("not may_match or doc_id is null").select(*documents.columns).union(rest.dropDuplicates(["doc_id", "text"]))
