"""A filter of fixed size that tells most rows outside a large set of keys from those inside.

Each key marks one of 2^25 bits. The bitmaps take 4 MB however many keys there
are, so they can always be broadcast, and rows that can't match drop out before
a join shuffles them. A few other rows pass too, the more the fuller the bitmaps
are; so an exact step has to follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAPS, BITS = 1024, 32_768  # Spark's own bitmap functions fix the number of bits


def _slot(columns: tuple[str, ...]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(BITMAPS * BITS))


def marked(rows: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with the column ``may_match``: false only where no row of ``keys`` has the same ``columns``.

    Both sides need equal types in these columns; a null matches a null.
    """
    bit = F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    # Slots are shuffled, not bitmaps: each of many tasks would otherwise send most of the 4 MB.
    slots = keys.select(_slot(columns).alias("slot")).distinct().withColumn("bitmap", F.bitmap_bucket_number("slot"))
    bitmaps = slots.repartition("bitmap").groupBy("bitmap").agg(bit)
    place = F.bitmap_bit_position(_slot(columns))
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(_slot(columns)) == F.col("bitmap"), "left")
    return found.withColumn("may_match", F.coalesce(F.getbit(byte, F.pmod(place, F.lit(8)).cast("int")) == 1, F.lit(False))).drop("bitmap", "bits")


def broadcast_if_small(rows: DataFrame, most: int = 200_000) -> DataFrame:
    """``rows``, marked for a broadcast if there are at most ``most`` of them; else Spark joins them by shuffling.

    ``rows`` are counted, so they should be cheap to compute again, such as a checkpoint.
    """
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows
