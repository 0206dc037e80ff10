"""Shards of near equal size through fixed virtual slots.

Records hash into a fixed number of virtual slots. Only the slots are assigned
to shards, by a small versioned map that is stored as a table. Rebalancing
edits the map: it moves as few slots as even out the shards, so most records
stay where they are, and every version can still be read.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanflow.session import checkpoint_root

SLOTS = 8192
ROW_BYTES = 8  # what a record takes besides its text


def measured_records(documents: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size, text_crc32 and virtual_slot of every record.

    The slot follows from doc_id and text, so rows that repeat one doc_id (or
    have none) with other texts still spread over many slots.
    """
    text = F.col("text").cast("binary")
    return documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).cast("long").alias("text_crc32"),
    ).withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def rebalance(shard_of: np.ndarray, sizes: np.ndarray, shards: int) -> np.ndarray:
    """A new slot-to-shard map with near equal sums of ``sizes`` per shard.

    Again and again the fullest shard gives the emptiest one the slot that comes
    closest to half of their difference. A shard whose slots are all larger than
    the difference (one huge record, say) keeps them and is left aside.
    """
    shard_of = np.where(shard_of < shards, shard_of, np.arange(len(shard_of)) % shards)
    load = np.bincount(shard_of, sizes, shards).astype(np.int64)
    held = defaultdict(set)
    for slot, shard in enumerate(shard_of.tolist()):
        if sizes[slot]:
            held[shard].add(slot)
    movable = set(range(shards))
    while movable:
        full, empty = max(movable, key=lambda s: (load[s], s)), int(load.argmin())
        gap = load[full] - load[empty]
        slots = np.array(sorted(held[full]), np.int64)
        slots = slots[sizes[slots] < gap] if len(slots) else slots
        if not len(slots):
            movable.remove(full)
            continue
        slot = int(slots[np.abs(2 * sizes[slots] - gap).argmin()])
        shard_of[slot] = empty
        held[full].remove(slot)
        held[empty].add(slot)
        load[full] -= sizes[slot]
        load[empty] += sizes[slot]
        movable.add(empty)
    return shard_of


class SlotMap:
    """The stored versions of a slot-to-shard map, one Parquet folder for each."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def save(self, version: int, shard_of: np.ndarray) -> None:
        rows = [(slot, shard) for slot, shard in enumerate(shard_of.tolist())]
        self.spark.createDataFrame(rows, "virtual_slot int, shard int").coalesce(1).write.parquet(f"{self.folder}/version={version}")

    def load(self, version: int) -> DataFrame:
        return self.spark.read.schema("virtual_slot int, shard int").parquet(f"{self.folder}/version={version}")


def assign_shards(documents: DataFrame, shards: int, folder: str, slots: int = SLOTS) -> DataFrame:
    """Every record with its shard and its place there (``slot``, counted from 0 without gaps).

    Writes version 0 of the map (slots dealt in turn) and version 1 (evened out
    by bytes) to the new folder ``folder``. Records are numbered inside their
    virtual slot, and slots follow each other inside a shard, so no task ever
    holds a whole shard. Fully equal rows share a slot. An empty table gives no rows.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    records = measured_records(documents, slots).checkpoint()
    held = records.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect()  # at most one row for each slot
    sizes, counts = np.zeros(slots, np.int64), np.zeros(slots, np.int64)
    for slot, size, count in held:
        sizes[slot], counts[slot] = size, count

    versions = SlotMap(spark, folder)
    dealt = np.arange(slots) % shards
    versions.save(0, dealt)
    versions.save(1, rebalance(dealt, sizes, shards))

    # Where each virtual slot begins within its shard.
    filled = spark.createDataFrame([(s, n) for s, n in enumerate(counts.tolist())], "virtual_slot int, n long")
    in_shard = Window.partitionBy("shard").orderBy("virtual_slot")
    places = versions.load(1).join(filled, "virtual_slot").select("virtual_slot", "shard", (F.sum("n").over(in_shard) - F.col("n")).alias("first"))
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (
        records.withColumn("place", F.row_number().over(in_slot) - 1)
        .join(F.broadcast(places), "virtual_slot")  # one row for each slot
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"), "virtual_slot")
    )
