"""Clusters of vectors around centroids, found with a vantage-point tree.

Every round builds a tree over the centroids and broadcasts it. Each vector
descends into the branch that may hold the nearest centroid and leaves out all
branches that can't hold one as near as the best so far. Components are
integers, so distances, means and ties are exact and every run agrees,
however the vectors are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.llm.vectors import PARTIAL_SUMS, add_up, floored_means, integer_vectors, partial_sums, usable_rows
from loanflow.session import checkpoint_root

SCALE = 256
SEED = 2
CELLS = 1 << 20  # vectors times centroids that are looked at together


class VantageTree:
    """Finds the nearest of some centroids.

    Each node holds one centroid, the vantage point. The others below it are
    split into a nearer and a farther half, whose distances from it lie between
    ``least`` and ``most``.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.vantage: list[int] = []
        self.children: list[tuple[int, int]] = []
        self.least: list[tuple[float, float]] = []
        self.most: list[tuple[float, float]] = []
        self._grow(np.arange(len(centroids)))
        self.vantage, self.children, self.least, self.most = map(np.array, (self.vantage, self.children, self.least, self.most))

    def _grow(self, members: np.ndarray) -> int:
        points = self.centroids[members].astype(float)
        outermost = ((points - points.mean(axis=0)) ** 2).sum(axis=1).argmax()
        distance = np.sqrt(((points - points[outermost]) ** 2).sum(axis=1))
        order = np.delete(np.arange(len(members)), outermost)
        order = order[distance[order].argsort(kind="stable")]
        node = len(self.vantage)
        self.vantage.append(members[outermost])
        for of_node in (self.children, self.least, self.most):
            of_node.append(None)
        halves = np.array_split(order, 2)
        self.least[node] = tuple(distance[h].min() if len(h) else np.inf for h in halves)
        self.most[node] = tuple(distance[h].max() if len(h) else 0.0 for h in halves)
        self.children[node] = tuple(self._grow(members[h]) if len(h) else 0 for h in halves)
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid (the smallest of equally near ones) and the squared distance."""
        number, distance = np.empty(len(vectors), np.int64), np.empty(len(vectors), np.int64)
        step = max(1, CELLS // len(self.vantage))
        for i in range(0, len(vectors), step):
            number[i : i + step], distance[i : i + step] = self._search(vectors[i : i + step])
        return number, distance

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), len(self.centroids))
        # How near each branch may come: known once its parent was visited, infinite before that and after its own visit.
        bound = np.full((len(vectors), len(self.vantage)), np.inf)
        bound[:, 0] = 0
        searching = np.arange(len(vectors))
        while True:
            node = bound[searching].argmin(axis=1)
            nearest = bound[searching, node]
            on = (nearest <= np.sqrt(best[searching])) & np.isfinite(nearest)  # as near counts too: its number may be smaller
            searching, node, nearest = searching[on], node[on], nearest[on]
            if not len(searching):
                return number, best
            bound[searching, node] = np.inf
            point = self.vantage[node]
            apart = vectors[searching] - self.centroids[point]
            squared = np.einsum("ij,ij->i", apart, apart)
            better = (squared < best[searching]) | ((squared == best[searching]) & (point < number[searching]))
            best[searching[better]], number[searching[better]] = squared[better], point[better]
            distance = np.sqrt(squared)
            for side in (0, 1):
                least, most = self.least[node, side], self.most[node, side]
                there = np.isfinite(least)
                # Roots are rounded, so a branch is taken to come a little nearer than they say.
                apart_at_least = np.maximum(distance - most, least - distance)[there] - 1e-9 * (distance + most)[there]
                bound[searching[there], self.children[node, side][there]] = np.maximum(nearest[there], apart_at_least)


def first_centroids(vectors: DataFrame, k: int, length: int, scale: int, seed: int) -> np.ndarray:
    """``k`` vectors picked by a hash of their vec_id, in order of that hash."""
    picked = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    rows = usable_rows(vectors, scale, length).orderBy(picked.asc_nulls_last(), "embedding").limit(k).collect()
    return np.array([r.embedding for r in rows], np.int64).reshape(-1, length)


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, length: int = 64, scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """vec_id, cluster and squared distance of every vector, with figures of its cluster.

    Components x count as floor(``scale`` * x). In each round every vector goes to
    its nearest centroid, and centroids move to the floored means of their
    vectors; those without vectors stay. ``cluster_inertia`` and ``inertia`` add up
    distances over the cluster and over all, ``centroid_sha256`` identifies the
    final centroid.

    Left out are vectors that are null, have another length, or hold a component
    that is null, non-finite or larger than 2^26 when scaled. Repeated rows count
    as often as they occur. With fewer than ``k`` vectors there are fewer clusters.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select("vec_id", "embedding")
    assigned_columns = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    centroids = first_centroids(rows, k, length, scale, seed)
    if not len(centroids):
        return spark.createDataFrame([], f"{assigned_columns}, cluster_inertia long, inertia long, centroid_sha256 string")

    for _ in range(rounds):
        tree = spark.sparkContext.broadcast(VantageTree(centroids))

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(tree.value.centroids), np.zeros(len(tree.value.centroids), np.int64)
            for batch in batches:
                found = integer_vectors(batch.column("embedding"), scale, length)[1]
                add_up(sums, counts, tree.value.nearest(found)[0], found)
            yield partial_sums(sums, counts)

        means = floored_means(rows.select("embedding").mapInArrow(gather, PARTIAL_SUMS))
        centroids = centroids.copy()
        for number, component, mean in means:
            centroids[number, component] = mean
        tree.destroy()

    final = spark.sparkContext.broadcast(VantageTree(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, found = integer_vectors(batch.column("embedding"), scale, length)
            number, distance = final.value.nearest(found)
            columns = [batch.column("vec_id").filter(pa.array(usable)), pa.array(number, pa.int32()), pa.array(distance, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    assigned = rows.mapInArrow(assign, assigned_columns).checkpoint()
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}  # k rows at most
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    figures = [(number, found, sum(inertia.values()), digests[number]) for number, found in inertia.items()]
    clusters = spark.createDataFrame(figures, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
