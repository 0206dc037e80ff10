"""Jobs that bring applications and customer profiles together, from tables, topics and the profile store.

The written tables keep ``customer_profile`` as typed nested fields; the
returned frames show it as one JSON object, which any reader can compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.functions.codec import decode_json, is_json_object, payload_text
from loanflow.model import CUSTOMER_PROFILE, EMBEDDED_TOPIC, EVENT_FIELDS, LOOKUP_TOPIC
from loanflow.operators import enrich, generate
from loanflow.session import scratch_path
from loanflow.sources import messages, profile_store, tables
from loanflow.sources.profile_store import profile_key


def _kept(rows: DataFrame, target: str) -> DataFrame:
    """Write the rows and read them back, with the profile as JSON text."""
    rows.write.mode("errorifexists").parquet(target)
    return profile_as_json(rows.sparkSession.read.parquet(target))


def profile_as_json(rows: DataFrame) -> DataFrame:
    """The same rows with ``customer_profile`` as one JSON object; null fields are left out."""
    return rows.withColumn(enrich.PROFILE_COLUMN, F.to_json(enrich.PROFILE_COLUMN))


def enrich_applications(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Applications with their customer's whole profile, written as one wide table."""
    rows = enrich.enrich_applications(tables.applications(spark, folder), tables.profiles(spark, folder))
    return _kept(rows, target or scratch_path(spark, "enriched-applications"))


def profile_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The stored profiles of the customers that appear among applications."""
    store = profile_store.ProfileStore(spark, scratch_path(spark, "profile-store"))
    store.load(tables.profile_writes(spark, folder))
    return profile_as_json(store.lookup(tables.applications(spark, folder).select("customer_id").distinct()))


def generate_enriched(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Synthetic applications that carry their customer's profile, as many as there are landed ones."""
    profiles = tables.profiles(spark, folder)
    made = generate.generate_applications(spark, profiles, tables.applications(spark, folder).count(), seed=seed)
    return profile_as_json(enrich.enrich_applications(made, profiles))


def unmatched_applications(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Applications of the lookup topic that find no usable profile, with the reason, written as a table."""
    records = tables.messages(spark, folder).where(F.col("topic") == LOOKUP_TOPIC)
    landed = messages.land_applications(records, embedded_profile=False).select("partition", "offset", "event_id", "customer_id")
    store = profile_store.latest_writes(tables.profile_writes(spark, folder)).select(
        F.col("key").alias("store_key"), F.coalesce(is_json_object(F.col("data")), F.lit(False)).alias("readable")
    )
    reason = (
        F.when(F.col("customer_id").isNull(), "no_customer")
        .when(F.col("store_key").isNull(), "no_profile")
        .when(~F.col("readable"), "unreadable_profile")
    )
    rows = landed.join(store, profile_key("customer_id") == F.col("store_key"), "left").withColumn("reason", reason)
    unmatched = rows.where("reason is not null").select("partition", "offset", "event_id", "customer_id", "reason")
    unmatched.write.mode("errorifexists").parquet(target := target or scratch_path(spark, "unmatched-applications"))
    return spark.read.parquet(target)


def unify_applications(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One row per event from the records of both topics, each with its customer's profile, written as a table.

    The first delivery of an event counts. Its profile comes from the message
    itself or, on the lookup topic, from the profile store. Records that cannot
    become applications are written beside the table, under ``<target>-rejected``.
    """
    target = target or scratch_path(spark, "unified-applications")
    records = tables.messages(spark, folder)
    messages.quarantine(records).write.mode("errorifexists").parquet(f"{target}-rejected")
    order = F.struct("timestamp", "topic", "partition", "offset")
    delivered = messages.classify_records(records).where("reason is null")
    # Only the raw value travels to the shuffle, and one candidate per event leaves each task.
    first = delivered.groupBy(F.col("__app.event_id").alias("id")).agg(F.min_by(F.struct("topic", "value"), order).alias("record"))
    decoded = messages.decode_applications(first.select("record.*"), embedded_profile=True, keep=["topic", "value"])
    # A profile that is no JSON object, such as a list, is none.
    nested = F.get_json_object(payload_text("value"), f"$.{enrich.PROFILE_COLUMN}")
    embedded = F.when((F.col("topic") == EMBEDDED_TOPIC) & is_json_object(nested), F.col(enrich.PROFILE_COLUMN))
    store = profile_store.latest_writes(tables.profile_writes(spark, folder)).select(F.col("key").alias("store_key"), "data")
    looked_up = (F.col("topic") == LOOKUP_TOPIC) & (profile_key("customer_id") == F.col("store_key"))
    stored = F.when(is_json_object(F.col("data")), decode_json(F.col("data"), CUSTOMER_PROFILE))
    joined = decoded.withColumn("embedded", F.when(F.col("customer_id").isNotNull(), embedded)).join(store, looked_up, "left")
    return _kept(joined.select(*EVENT_FIELDS, F.coalesce("embedded", stored).alias(enrich.PROFILE_COLUMN)), target)
