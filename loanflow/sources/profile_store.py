"""The key-value profile store, kept as a table in buckets.

An entry is ``(key, customer_id, data)``: key ``customer:<id>``, the customer
id as text and the profile as one JSON object. Writes are folded in with
last-write-wins per key; nothing is ever deleted. A lookup opens only the
buckets its keys lie in and decodes only the entries it finds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanflow.functions.codec import decode_json, is_json_object
from loanflow.model import CUSTOMER_PROFILE, PROFILE_KEY_PREFIX
from loanflow.sources.bucketed_table import BUCKETS, BucketedTable

STORE_ENTRY = T.StructType([T.StructField(name, T.StringType()) for name in ("key", "customer_id", "data")])


def profile_key(customer_id: str | F.Column) -> F.Column:
    """``customer:<id>`` with the id as decimal text."""
    c = F.col(customer_id) if isinstance(customer_id, str) else customer_id
    return F.concat(F.lit(PROFILE_KEY_PREFIX), c.cast("string"))


def latest_writes(writes: DataFrame) -> DataFrame:
    """One entry per key: the write with the greatest written_at, then write_seq.

    A grouped ``max_by`` keeps only one candidate per key in each task before
    the shuffle, so a key written very often costs no more than any other.
    """
    order = F.struct(F.col("written_at"), F.col("write_seq"))
    latest = writes.groupBy("key").agg(
        F.max_by(F.struct("customer_id", "data"), order).alias("entry")
    )
    return latest.select("key", "entry.customer_id", "entry.data")


def upsert(previous: DataFrame, fresh: DataFrame) -> DataFrame:
    """The entries after ``fresh`` ones (one for each key) replaced those of the same key."""
    return previous.join(fresh.select("key"), "key", "left_anti").unionByName(fresh)


class ProfileStore:
    """The profile store under the folder ``root``; every call sees the latest load."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.table = BucketedTable(spark, root, "key", STORE_ENTRY, buckets)

    def load(self, writes: DataFrame) -> None:
        """Apply a log of writes: the last one of each key replaces what is stored, all other keys stay."""
        self.table.merge(latest_writes(writes), upsert)

    def entries(self) -> DataFrame:
        """All stored entries, undecoded."""
        return self.table.read()

    def lookup(self, customer_ids: DataFrame) -> DataFrame:
        """``lookup_profiles`` in the buckets that may hold the given ids."""
        keys = customer_ids.where("customer_id is not null").select(profile_key("customer_id").alias("key"))
        return lookup_profiles(self.table.read(self.table.buckets_of(keys)), customer_ids)


def decode_entries(store: DataFrame) -> DataFrame:
    """Store entries with ``data`` decoded as a profile; undecodable data gives a null profile."""
    text = F.col("data")
    profile = F.when(is_json_object(text), decode_json(text, CUSTOMER_PROFILE))
    return store.select("key", profile.alias("customer_profile"))


def profile_scan(store: DataFrame) -> DataFrame:
    """Every stored profile decoded into profile columns (entries that do not decode are skipped)."""
    decoded = decode_entries(store).where(F.col("customer_profile").isNotNull())
    return decoded.select("customer_profile.*")


def lookup_profiles(store: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Decoded profiles of the given customer ids, keyed by ``customer_id`` (BIGINT).

    Every id is looked up, and an empty id set is fine. Ids without an entry, or
    with one that is no JSON object, have no row.
    """
    wanted = customer_ids.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("id"), profile_key("customer_id").alias("key"))
    # Grouping makes repeated ids count once, and keeps Spark from parsing the whole store ahead of the join.
    hits = store.join(wanted, "key").groupBy("key", "id").agg(F.any_value("data").alias("data"))
    profile = decode_json(F.col("data"), CUSTOMER_PROFILE).alias("customer_profile")
    return hits.where(is_json_object(F.col("data"))).select(F.col("id").alias("customer_id"), profile)
