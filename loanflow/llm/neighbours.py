"""Approximate nearest neighbours by cosine with an inverted multi-index.

The two halves of each (normalised) vector are quantised on their own, so K
centroids a half span K * K cells. A query walks through pairs of centroids in
order of summed distance, kept in a heap, until the cells it has met hold enough
vectors, and compares itself with those exactly (Babenko and Lempitsky, "The
Inverted Multi-Index", 2012).

Equal vectors count as one, with their smallest ids. Vectors of a cell row
(same first centroid) are dealt into lists of bounded length, and a query goes
to each list at most once.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanflow.session import checkpoint_root

SAMPLE = 16_384  # vectors that centroids are fitted to
CENTROIDS = 128  # for each half
SHARE = 0.3  # of all vectors that a query is compared with, at least; finds over 0.9 of the nearest even among unclustered vectors
LIST_LENGTH = 8192  # vectors in one task's list


@dataclass
class MultiIndex:
    """Centroids of both halves."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fitted(cls, vectors: np.ndarray, centroids: int) -> MultiIndex:
        unit, half = normalised(vectors), vectors.shape[1] // 2
        return cls(centres(unit[:, :half], centroids), centres(unit[:, half:], centroids))

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unit, half = normalised(vectors), vectors.shape[1] // 2
        return squared_distances(unit[:, :half], self.first), squared_distances(unit[:, half:], self.second)


def normalised(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors**2).sum(axis=1)[:, None] - 2 * vectors @ centroids.T + (centroids**2).sum(axis=1)


def centres(vectors: np.ndarray, k: int, turns: int = 15) -> np.ndarray:
    """Lloyd's k-means from spread-out first centroids; a centroid that loses all its vectors stays where it is."""
    chosen = vectors[:1]
    nearest = np.full(len(vectors), np.inf)
    while len(chosen) < min(k, len(vectors)):
        nearest = np.minimum(nearest, squared_distances(vectors, chosen[-1:])[:, 0])
        # The next one stands at an even step through the summed distances.
        total = np.cumsum(np.maximum(nearest, 0))
        chosen = np.vstack([chosen, vectors[min(len(vectors) - 1, int(np.searchsorted(total, total[-1] * ((0.618034 * len(chosen)) % 1))))]])
    for _ in range(turns):
        of = squared_distances(vectors, chosen).argmin(axis=1)
        count = np.bincount(of, minlength=len(chosen))
        sums = np.stack([np.bincount(of, column, len(chosen)) for column in vectors.T], axis=1)
        chosen = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], chosen)
    return chosen


def nearest_cells(first: np.ndarray, second: np.ndarray, held: np.ndarray, enough: int) -> list[tuple[int, int]]:
    """Pairs of centroids in order of summed distance until their cells hold ``enough`` vectors (or all were met)."""
    rows, columns = first.argsort(kind="stable"), second.argsort(kind="stable")
    heap, found, count = [(first[rows[0]] + second[columns[0]], 0, 0)], [], 0
    while heap and count < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]), int(columns[j])
        if held[cell]:
            found.append(cell)
            count += held[cell]
        if j + 1 < len(columns):
            heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
    return found


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (array of double) of vectors that have a direction.

    Left out are null, empty and zero vectors, those that hold a null or
    non-finite component, and those of another length than most.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0)).withColumn("length", F.size("embedding"))
    usual = rows.groupBy("length").count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.col("length") == (usual["length"] if usual else 0)).select("vec_id", "embedding")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, share: float = SHARE, centroids: int = CENTROIDS) -> DataFrame:
    """query_id, rank, vec_id and score (cosine) of each query's ``k`` nearest other vectors.

    ``queries`` are rows of ``vectors``. Ties go to the smaller vec_id. Rows that
    repeat a vec_id with the same vector count once. Queries without a usable
    vector have no rows; with fewer than ``k`` others, all are returned.
    """
    checkpoint_root(vectors.sparkSession)
    # One row for each distinct vector, with as many of its ids as a query can need (one may be the query itself).
    usable = usable_vectors(vectors).distinct().withColumn("same", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id")))
    distinct = usable.where(F.col("same") <= k + 1).groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).checkpoint()
    sample = distinct.orderBy(F.xxhash64("embedding")).limit(SAMPLE).select("embedding").collect()
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = MultiIndex.fitted(np.array([r.embedding for r in sample]), centroids)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                first, second = index.distances(np.stack(batch["embedding"]))
                yield batch.assign(row=first.argmin(axis=1), cell=second.argmin(axis=1))

    placed = distinct.mapInPandas(place, "embedding array<double>, ids array<long>, row int, cell int").checkpoint()
    held = np.zeros((len(index.first), len(index.second)), np.int64)
    for row, cell, count in placed.groupBy("row", "cell").count().collect():  # at most one row for each pair of centroids
        held[row, cell] = count
    enough = math.ceil(share * held.sum()) + k
    lists = np.maximum(1, -(-held.sum(axis=1) // LIST_LENGTH))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            out = []
            for vector, *distances in zip(batch["embedding"], *index.distances(np.stack(batch["embedding"]))):
                cells: dict[int, list[int]] = {}
                for row, cell in nearest_cells(*distances, held, enough):
                    cells.setdefault(row, []).append(cell)
                out += [(vector, row, part, c) for row, c in cells.items() for part in range(lists[row])]
            yield pd.DataFrame(out, columns=["embedding", "row", "part", "cells"])

    def rerank(key: tuple, asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(stored):
            return pd.DataFrame(columns=["embedding", "score", "ids"], dtype=object)
        known, cell = np.stack(stored["embedding"]), stored["cell"].to_numpy()
        norms, out = np.sqrt((known * known).sum(axis=1)), []
        for begin in range(0, len(asked), 512):
            block = asked.iloc[begin : begin + 512]
            vectors = np.stack(block["embedding"])
            met = np.zeros((len(block), len(index.second)), bool)
            for i, cells in enumerate(block["cells"]):
                met[i, cells] = True
            rough = np.where(met[:, cell], vectors @ known.T / norms, -np.inf)
            size = np.sqrt((vectors * vectors).sum(axis=1))
            last = np.partition(rough, -k - 1, axis=1)[:, -k - 1] if len(known) > k + 1 else np.full(len(block), -np.inf)
            # A product of matrices may round differently from place to place: let near ties in and score them alike.
            for i, j in zip(*np.nonzero((rough >= (last - 1e-9 * size)[:, None]) & met[:, cell])):
                out.append((vectors[i], (known[j] * vectors[i]).sum() / (norms[j] * size[i]), stored["ids"].iat[j]))
        return pd.DataFrame(out, columns=["embedding", "score", "ids"])

    asked = usable_vectors(queries).distinct()
    tasks = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # little data but much work: keep Spark from merging tasks
    routed = asked.select("embedding").distinct().repartition(tasks).mapInPandas(route, "embedding array<double>, row int, part int, cells array<int>")
    part = F.pmod(F.xxhash64("embedding"), F.element_at(F.array(*map(F.lit, lists.tolist())), F.col("row") + 1)).cast("int")
    stored = placed.withColumn("part", part)
    near = routed.repartition(tasks, "row", "part").groupBy("row", "part").cogroup(stored.repartition(tasks, "row", "part").groupBy("row", "part")).applyInPandas(rerank, "embedding array<double>, score double, ids array<long>")

    order = [F.desc("score"), F.col("vec_id")]
    best = near.select("embedding", "score", F.explode("ids").alias("vec_id")).withColumn("rank", F.row_number().over(Window.partitionBy("embedding").orderBy(*order)))
    found = best.where(F.col("rank") <= k + 1).select("embedding", "score", "vec_id")
    pairs = asked.withColumnRenamed("vec_id", "query_id").join(found, "embedding").where("vec_id <> query_id")
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
