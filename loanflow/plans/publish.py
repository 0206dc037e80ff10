"""Jobs that turn results and applications into topic messages.

Messages are ``(key, value)`` rows; a sink config (``loanflow.sinks.messages``)
says whether they go to a Kafka topic or a folder. Without a sink the
messages go to a fresh folder under the session's shared checkpoint folder
and are returned read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanflow.functions.codec import encode_event, encode_result
from loanflow.model import EVENT_FIELDS
from loanflow.plans import batch
from loanflow.session import scratch_path
from loanflow.sinks.messages import FolderSink, MessageSink, write_messages
from loanflow.sources import tables


def _deliver(spark: SparkSession, messages: DataFrame, sink: MessageSink | None, label: str) -> DataFrame:
    target = sink or FolderSink(scratch_path(spark, label))
    write_messages(messages, target)
    if isinstance(target, FolderSink):
        return spark.read.parquet(target.path)
    return messages


def encode_results(spark: SparkSession, folder: str) -> DataFrame:
    """Risk alerts encoded as messages keyed by event_id (the key also stays in the value)."""
    return encode_result(batch.risk_alerts(spark, folder), key_column="event_id")


def keyed_batch_sink(spark: SparkSession, folder: str, sink: MessageSink | None = None) -> DataFrame:
    """Customer risk written as messages keyed by customer_id, the whole row as JSON."""
    messages = encode_result(batch.customer_risk(spark, folder), key_column="customer_id")
    return _deliver(spark, messages, sink, "customer-risk-messages")


def publish_events(spark: SparkSession, folder: str, sink: MessageSink | None = None) -> DataFrame:
    """Every application row as a message keyed by event_id, for backfill or replay."""
    messages = encode_event(tables.applications(spark, folder), EVENT_FIELDS)
    return _deliver(spark, messages, sink, "published-events")
