"""Vectors with integer components, and exact means of groups of them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 26  # with components up to this, squared distances in 256 dimensions fit 64 bits


def integer_vectors(column: pa.Array, scale: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a usable vector, and floor(scale * x) for every component x of those.

    A usable vector has ``length`` components, none of them null, non-finite or
    beyond LARGEST when scaled.
    """
    usable = pc.fill_null(pc.equal(pc.list_value_length(column), length), False).to_numpy(zero_copy_only=False)
    values = pc.list_flatten(column.filter(pa.array(usable))).cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
    scaled = np.floor(values * scale)
    fine = (np.abs(scaled) <= LARGEST).all(axis=1)  # false for a component that is no number
    usable[usable] = fine
    return usable, scaled[fine].astype(np.int64)


def usable_rows(vectors: DataFrame, scale: int, length: int) -> DataFrame:
    """Rows (vec_id, embedding) of the usable vectors, with their integer components."""

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, found = integer_vectors(batch.column("embedding"), scale, length)
            column = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), length).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(usable)), column], ["vec_id", "embedding"])

    rows = vectors.select("vec_id", "embedding")
    return rows.mapInArrow(quantise, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, embedding array<long>")


def add_up(sums: np.ndarray, counts: np.ndarray, group: np.ndarray, vectors: np.ndarray, weights: np.ndarray | None = None) -> None:
    """Add each vector, ``weights`` times, to the sums and counts of its group."""
    order = group.argsort(kind="stable")
    found, at = np.unique(group[order], return_index=True)
    if len(found):
        weights = np.ones(len(group), np.int64) if weights is None else weights
        sums[found] += np.add.reduceat((vectors * weights[:, None])[order], at, axis=0)
        counts[found] += np.add.reduceat(weights[order], at)


PARTIAL_SUMS = "number int, members long, sums array<long>"


def partial_sums(sums: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One task's sums as rows of PARTIAL_SUMS, one for each group that has members."""
    some = np.flatnonzero(counts)
    columns = [pa.array(some, pa.int32()), pa.array(counts[some]), pa.array(sums[some].tolist(), pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays(columns, ["number", "members", "sums"])


def floored_means(partials: DataFrame) -> Iterable[tuple[int, int, int]]:
    """(number, component, floor(sum / members)) of every group with members, exactly; one row for each component of a mean."""
    parts = partials.select("number", "members", F.posexplode("sums").alias("component", "sum"))
    exact = lambda name: F.sum(F.col(name).cast("decimal(38,0)")).alias(name)
    for row in parts.groupBy("number", "component").agg(exact("sum"), exact("members")).collect():
        yield row["number"], row["component"], int(row["sum"]) // int(row["members"])
