"""Readers for the landed tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a folder.
Reading through ``spark.read.parquet`` keeps column pruning, nested-field
pruning and filter pushdown available to every job built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

APPLICATIONS = "loan_applications"
PROFILES = "customer_profiles"
PROFILE_WRITES = "profile_writes"
MESSAGES = "application_messages"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table's files as a stream; the pattern lets a table be one file or a folder."""
    schema = read_table(spark, folder, name).schema
    return spark.readStream.schema(schema).parquet(f"{table_path(folder, name)}*")


def applications(spark: SparkSession, folder: str) -> DataFrame:
    """Landed application events, one row per delivery."""
    return read_table(spark, folder, APPLICATIONS)


def profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Customer profile snapshot, one row per customer."""
    return read_table(spark, folder, PROFILES)


def profile_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Write log of the key-value profile store."""
    return read_table(spark, folder, PROFILE_WRITES)


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records as a topic reader returns them."""
    return read_table(spark, folder, MESSAGES)
