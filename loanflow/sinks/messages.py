"""Writing (key, value) messages to a topic or a folder, in batch or as a stream.

A sink is described by a config object; the stream writer checks the
config's kind before starting, so a wrong one is rejected up front rather than
failing inside a running query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class KafkaSink:
    """A Kafka topic; needs the Kafka connector on the classpath."""

    bootstrap_servers: str
    topic: str


@dataclass(frozen=True)
class FolderSink:
    """A folder of Parquet files holding the message columns."""

    path: str


MessageSink = KafkaSink | FolderSink


def write_messages(messages: DataFrame, sink: MessageSink) -> None:
    """Write a bounded DataFrame of messages (``value`` and optional ``key``)."""
    if isinstance(sink, KafkaSink):
        (
            messages.write.format("kafka")
            .option("kafka.bootstrap.servers", sink.bootstrap_servers)
            .option("topic", sink.topic)
            .save()
        )
    elif isinstance(sink, FolderSink):
        messages.write.mode("errorifexists").parquet(sink.path)
    else:
        raise TypeError(f"not a message sink: {type(sink).__name__}")


def write_batch(messages: DataFrame, sink: MessageSink, batch_id: int) -> None:
    """Write a micro-batch of messages; in a folder, a batch that is repeated after a restart replaces itself."""
    if isinstance(sink, FolderSink):
        messages.write.mode("overwrite").parquet(f"{sink.path}/batch={batch_id}")
    else:
        write_messages(messages, sink)


def stream_messages(
    messages: DataFrame,
    sink: MessageSink,
    query_name: str,
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start a streaming query writing messages; every query has its own checkpoint."""
    if not isinstance(sink, (KafkaSink, FolderSink)):
        raise TypeError(f"a message stream needs a topic or folder sink, got {type(sink).__name__}")
    writer = (
        messages.writeStream.queryName(query_name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    if isinstance(sink, KafkaSink):
        writer = (
            writer.format("kafka")
            .option("kafka.bootstrap.servers", sink.bootstrap_servers)
            .option("topic", sink.topic)
        )
        return writer.start()
    return writer.format("parquet").option("path", sink.path).start()


def print_rows(rows: DataFrame, truncate: bool = False) -> None:
    """Print every row, fetching one partition at a time; ``truncate`` cuts values to 20 characters."""
    print(" | ".join(rows.columns))
    for row in rows.toLocalIterator():
        values = ["NULL" if value is None else str(value) for value in row]
        print(" | ".join(v if len(v) <= 20 or not truncate else f"{v[:17]}..." for v in values))
