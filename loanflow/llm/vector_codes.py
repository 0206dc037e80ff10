"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

A task sorts the distinct parts of its vectors, which makes them a trie: parts
that begin with the same components share a path from the root. Going down the
trie depth first, each node adds its component's squared differences from all
entries to those of its parent, so a shared beginning is compared only once. At
a leaf the nearest entry is known. Components are integers, so every run agrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.llm.vectors import PARTIAL_SUMS, add_up, floored_means, integer_vectors, partial_sums, usable_rows

SCALE = 1024
PARTS, ENTRIES = 4, 256
NODES = 256  # nodes whose distances from all entries are held at once, on each level


class PartTrie:
    """The distinct rows of an integer matrix in lexicographic order."""

    def __init__(self, parts: np.ndarray):
        order = np.lexsort(parts.T[::-1])
        ordered = parts[order]
        differs = ordered[1:] != ordered[:-1]
        new = np.concatenate(([True], differs.any(axis=1)))[: len(parts)]
        self.leaf = np.empty(len(parts), np.int64)  # of each given row
        self.leaf[order] = np.cumsum(new) - 1
        self.leaves = ordered[new]
        self.times = np.bincount(self.leaf, minlength=len(self.leaves))
        # The first component in which a leaf differs from the one before: there its path leaves the other's.
        self.forks = np.concatenate(([0], differs.argmax(axis=1)[new[1:]]))[: len(self.leaves)]

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each leaf's nearest entry (the first of equally near ones) and the squared distance."""
        depth = self.leaves.shape[1]
        code, error = np.empty(len(self.leaves), np.int64), np.empty(len(self.leaves), np.int64)
        if not len(self.leaves):
            return code, error
        span = max(self.leaves.max(), entries.max()) - min(self.leaves.min(), entries.min())
        kind = np.int32 if depth * int(span) ** 2 < 1 << 31 else np.int64
        leaves, columns = self.leaves.astype(kind), np.ascontiguousarray(entries.T.astype(kind))

        def descend(begin: int, end: int, level: int, parents: np.ndarray, above: np.ndarray) -> None:
            """Visit the nodes of a level between two leaves; ``above`` holds the distances of their parents."""
            nodes = begin + np.flatnonzero(self.forks[begin:end] <= level)
            for i in range(0, len(nodes), NODES):
                here = nodes[i : i + NODES]
                apart = leaves[here, level, None] - columns[level]
                apart *= apart
                apart += above[np.searchsorted(parents, here, "right") - 1]
                if level + 1 == depth:
                    code[here] = apart.argmin(axis=1)
                    error[here] = apart.min(axis=1)
                else:
                    descend(here[0], nodes[i + NODES] if i + NODES < len(nodes) else end, level + 1, here, apart)

        descend(0, len(leaves), 0, np.zeros(1, np.int64), np.zeros((1, len(entries)), kind))
        return code, error


def _batches(batches: Iterator[pa.RecordBatch], scale: int, length: int) -> Iterator[tuple[pa.RecordBatch, list[PartTrie]]]:
    """The rows of each batch that hold a usable vector, and a trie for each part position."""
    for batch in batches:
        usable, found = integer_vectors(batch.column("embedding"), scale, length)
        yield batch.filter(pa.array(usable)), [PartTrie(part) for part in np.split(found, PARTS, axis=1)]


def encode_vectors(vectors: DataFrame, *columns: str, rounds: int = 4, scale: int = SCALE) -> DataFrame:
    """``columns`` (vec_id by default) of every vector with code, error and codebooks_sha256.

    Components x count as floor(``scale`` * x). The codebooks start as the parts of
    the vectors with the smallest vec_ids. In each round every part goes to its
    nearest entry, and entries move to the floored means of their parts; those
    without parts stay. ``code`` holds two hexadecimal digits for each part,
    ``error`` the squared distances between parts and entries, summed, and
    ``codebooks_sha256`` identifies the final codebooks.

    Left out are vectors that are null, hold a component that is null, non-finite
    or larger than 2^26 when scaled, or have another length than most; the length
    must be a multiple of 4. Repeated rows count as often as they occur.
    """
    spark, columns = vectors.sparkSession, columns or ("vec_id",)
    lengths = vectors.where("vec_id is not null and size(embedding) > 0").groupBy(F.size("embedding").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    length = usual["length"] if usual else PARTS
    first = usable_rows(vectors, scale, length).where("vec_id is not null").orderBy("vec_id", "embedding").limit(ENTRIES).collect()
    codebooks = np.stack(np.split(np.array([r.embedding for r in first], np.int64).reshape(-1, length), PARTS, axis=1))

    def move(books: np.ndarray) -> np.ndarray:
        held = spark.sparkContext.broadcast(books)

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts, size, depth = held.value.shape
            sums, counts = np.zeros((parts * size, depth), np.int64), np.zeros(parts * size, np.int64)
            for _, tries in _batches(batches, scale, length):
                for i, trie in enumerate(tries):
                    add_up(sums, counts, trie.nearest(held.value[i])[0] + i * size, trie.leaves, trie.times)
            yield partial_sums(sums, counts)

        moved = books.copy()
        for number, component, mean in floored_means(vectors.select("embedding").mapInArrow(gather, PARTIAL_SUMS)):
            moved[number // books.shape[1], number % books.shape[1], component] = mean
        held.destroy()
        return moved

    for _ in range(rounds if len(first) else 0):
        codebooks = move(codebooks)
    final = spark.sparkContext.broadcast(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tries in _batches(batches, scale, length):
            found = [trie.nearest(book) for trie, book in zip(tries, final.value)]
            codes = np.stack([code[trie.leaf] for trie, (code, _) in zip(tries, found)], axis=1).astype(np.uint8)
            errors = sum(error[trie.leaf] for trie, (_, error) in zip(tries, found))
            made = [pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors, pa.int64())]
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in columns), *made], [*columns, "code", "error"])

    source = vectors.select(*dict.fromkeys((*columns, "embedding")))
    schema = source.select(*columns, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return source.mapInArrow(encode, schema).withColumn("codebooks_sha256", F.lit(digest))
