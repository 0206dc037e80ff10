"""Structured Streaming jobs of the two pipelines.

The embedded pipeline decodes applications that carry their profile and
publishes five results, each from its own query with its own sink and
checkpoint. The lookup pipeline joins each micro-batch to the profile store,
re-read per batch, and publishes per-customer risk. Every query keeps a
durable checkpoint, so a restart resumes offsets and window state.

Sources are streaming DataFrames built by ``loanflow.sources.messages`` (a
Kafka topic, or a folder replay with the same columns) or any other stream of
applications; sinks are described by ``loanflow.sinks.messages`` configs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loanflow.functions.codec import decode_json, encode_result, payload_text
from loanflow.model import APPLICATION_EVENT, TOPIC_RECORD
from loanflow.operators import alerts, risk
from loanflow.operators.enrich import enrich_applications
from loanflow.sinks.messages import FolderSink, MessageSink, stream_messages, write_batch
from loanflow.sources.messages import decode_applications
from loanflow.sources.profile_store import ProfileStore
from loanflow.streaming.closed_windows import closed_windows

log = logging.getLogger(__name__)

ALERT_WATERMARK = "30 seconds"


def alert_result(enriched: DataFrame, name: str) -> DataFrame:
    """Risk or fraud alerts over a stream; the 30 s watermark drops nothing (no state follows)."""
    marked = enriched.withWatermark("timestamp", ALERT_WATERMARK)
    if name == "risk":
        return alerts.risk_alerts(marked)
    if name == "fraud":
        return alerts.fraud_alerts(marked)
    raise ValueError(f"unknown alert result {name!r}")


def json_values(rows: DataFrame) -> DataFrame:
    """Rows as unkeyed JSON messages (null fields omitted, times ISO-8601 UTC in ms)."""
    return encode_result(rows).select("value")


@dataclass
class Started:
    """Queries that started, and the results whose query failed to start."""

    queries: dict[str, StreamingQuery] = field(default_factory=dict)
    failures: dict[str, str] = field(default_factory=dict)

    def await_all(self) -> None:
        """Wait until every query has ended; the first that fails stops the others and raises its error."""
        running = dict(self.queries)
        while running:
            for name, q in list(running.items()):
                try:
                    if q.awaitTermination(1):
                        del running[name]
                except StreamingQueryException as exc:
                    for other in self.queries.values():
                        other.stop()
                    raise RuntimeError(f"stream {name} failed: {exc}") from exc


def start_each(
    builders: dict[str, Callable[[], StreamingQuery]],
) -> Started:
    """Start every query; one that fails to start is logged and skipped, none starting is an error."""
    started = Started()
    for name, build in builders.items():
        try:
            started.queries[name] = build()
        except Exception as exc:
            log.error("result %s failed to start: %s", name, exc)
            started.failures[name] = str(exc)
    if not started.queries:
        raise RuntimeError(f"no result stream started: {started.failures}")
    return started


EMBEDDED_RESULTS = ["risk", "fraud", "stats", "segment", "channel"]


def embedded_analytics(
    records: DataFrame,
    sinks: dict[str, MessageSink],
    checkpoint_root: str,
    trigger: dict | None = None,
) -> Started:
    """The embedded-profile job: five results from the enriched topic, one query each.

    ``records`` is the stream of the enriched topic's records; each value is
    decoded with its nested profile. Values that do not decode contribute
    nothing to the windows (no event time) and raise no alert.
    """
    arrival = ["arrived_at", "partition", "offset"]
    events = decode_applications(records.withColumnRenamed("timestamp", "arrived_at"), embedded_profile=True, keep=arrival)

    def builder(name: str) -> Callable[[], StreamingQuery]:
        def build() -> StreamingQuery:
            if name not in ("risk", "fraud"):
                return closed_windows(
                    events,
                    name,
                    lambda rows, batch_id: write_batch(json_values(rows), sinks[name], batch_id),
                    checkpoint=f"{checkpoint_root}/{name}",
                    arrival=arrival,
                    query_name=f"embedded_{name}",
                    trigger=trigger,
                )
            return stream_messages(
                json_values(alert_result(events, name)),
                sinks[name],
                query_name=f"embedded_{name}",
                checkpoint=f"{checkpoint_root}/{name}",
                trigger=trigger,
            )

        return build

    return start_each({name: builder(name) for name in EMBEDDED_RESULTS if name in sinks})


def alert_streams(
    applications: DataFrame,
    profiles: DataFrame,
    out_root: str,
    checkpoint_root: str,
    trigger: dict | None = None,
) -> Started:
    """Risk and fraud alerts over arriving applications, one sink and checkpoint per kind.

    Each sink holds (kind, event_id, timestamp, ingested_at) of every alert.
    """
    enriched = enrich_applications(applications, profiles).withWatermark(
        "timestamp", ALERT_WATERMARK
    )
    rules = {"risk": alerts.RiskRule().condition(), "fraud": alerts.FraudRule().condition()}

    def builder(kind: str) -> Callable[[], StreamingQuery]:
        def build() -> StreamingQuery:
            rows = enriched.where(rules[kind]).select(
                F.lit(kind).alias("kind"), "event_id", "timestamp", "ingested_at"
            )
            writer = (
                rows.writeStream.queryName(f"alerts_{kind}")
                .outputMode("append")
                .option("checkpointLocation", f"{checkpoint_root}/{kind}")
                .format("parquet")
                .option("path", f"{out_root}/{kind}")
            )
            if trigger:
                writer = writer.trigger(**trigger)
            return writer.start()

        return build

    return start_each({kind: builder(kind) for kind in rules})


def risk_alert_stream(
    applications: DataFrame,
    profiles: DataFrame,
    sink_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Risk alerts into a file sink; the sink's commit log makes restarts exactly-once."""
    rows = alert_result(enrich_applications(applications, profiles), "risk")
    writer = (
        rows.writeStream.queryName("risk_alerts")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .format("parquet")
        .option("path", sink_path)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def fraud_message_stream(
    applications: DataFrame,
    profiles: DataFrame,
    sink: MessageSink,
    checkpoint: str,
    query_name: str = "fraud_alerts",
    output_mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Fraud alerts as unkeyed JSON messages to a topic or folder."""
    rows = alert_result(enrich_applications(applications, profiles), "fraud")
    return stream_messages(json_values(rows), sink, query_name, checkpoint, output_mode, trigger)


def _enrich_from_store(batch: DataFrame, store: str, keep: list[str] | None = None) -> DataFrame:
    """Decode a batch of lookup-topic records and join each to its profile as the store holds it now."""
    payload = decode_json(payload_text("value"), APPLICATION_EVENT).alias("__e")
    apps = batch.select(payload, *(keep or [])).select("__e.*", *(keep or []))
    apps = apps.where(F.col("customer_id").isNotNull())
    profiles = ProfileStore(batch.sparkSession, store).lookup(apps.select("customer_id").distinct())
    return apps.join(profiles, "customer_id", "inner")


def _per_batch(records: DataFrame, process: Callable[[DataFrame, int], None], query_name: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = records.writeStream.queryName(query_name).option("checkpointLocation", checkpoint).foreachBatch(process)
    return (writer.trigger(**trigger) if trigger else writer).start()


def stream_customer_risk(
    records: DataFrame,
    store: str,
    sink: MessageSink,
    checkpoint: str,
    trigger: dict | None = None,
    per_record: bool = True,
) -> StreamingQuery:
    """Per-batch customer risk from the lookup topic, published keyed by customer.

    Each batch on its own: decode, look up every customer in the profile store
    (the folder ``store``), join, score, and publish. Profiles loaded while the
    stream runs count from the next batch on. With ``per_record`` every record is
    scored as its own batch (the one-record batches of the original job) while a
    micro-batch may carry many records. A repeated micro-batch replaces its
    messages in a folder; a topic gets them again.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        if per_record:
            batch = batch.withColumn("__record", F.struct("topic", "partition", "offset"))
        keys = ["__record"] if per_record else []
        scored = risk.customer_risk(_enrich_from_store(batch, store, keep=keys), extra_keys=keys)
        write_batch(encode_result(scored, key_column="customer_id"), sink, batch_id)

    return _per_batch(records, process, "stream_customer_risk", checkpoint, trigger)


def lookup_customer_risk(
    records: DataFrame,
    store: str,
    figures: str,
    sink: MessageSink,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Cumulative per-customer risk from the lookup topic, published keyed by customer.

    Each batch's partial figures are merged into the stored table under the folder
    ``figures``, labelled by batch id, so a repeated batch is merged once. The
    figures of all customers in the batch are published.
    """
    from loanflow.plans.stored import CustomerRiskStore

    def process(batch: DataFrame, batch_id: int) -> None:
        table = CustomerRiskStore(batch.sparkSession, figures)
        partials = risk.risk_partials(_enrich_from_store(batch, store)).persist()
        try:
            table.merge_increment(partials, f"batch-{batch_id}")
            write_batch(encode_result(table.figures(partials), key_column="customer_id"), sink, batch_id)
        finally:
            partials.unpersist()

    return _per_batch(records, process, "lookup_customer_risk", checkpoint, trigger)


_SEEN = T.StructType([T.StructField("seen", T.BooleanType(), False)])


def _keep_first_function():
    """The per-key state function; built in a closure so workers receive it by value."""

    def keep_first(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Emit a key's earliest record (timestamp, partition, offset) the first time the key is seen."""
        if state.exists:
            return
        first = None
        for records in batches:  # only the earliest record so far is held, however many share the key
            if not records.empty:
                found = records if first is None else pd.concat([first, records], ignore_index=True)
                first = found.sort_values(["timestamp", "partition", "offset"], kind="stable").head(1)
        if first is not None:
            state.update((True,))
            yield first

    return keep_first


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Drop redelivered records: per topic and non-null key only the first delivery passes.

    The first delivery is the earliest by (timestamp, partition, offset) among
    the records of the first micro-batch holding the key; seen keys are kept
    in the checkpointed state. Records with a null key all pass.
    """
    keyed = records.where(F.col("key").isNotNull())
    unkeyed = records.where(F.col("key").isNull())
    firsts = keyed.groupBy("topic", "key").applyInPandasWithState(
        _keep_first_function(), TOPIC_RECORD, _SEEN, "append", GroupStateTimeout.NoTimeout
    )
    return firsts.unionByName(unkeyed)


def batch_sizes(
    records: DataFrame, report: Callable[[int, int], None], checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Call ``report`` with each non-empty micro-batch's id and how many records it took.

    Batches are many when they are small, so nothing is written for each of them.
    A repeated micro-batch is reported again under its id.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        n = batch.count()
        if n:
            report(batch_id, n)

    writer = (
        records.writeStream.queryName("batch_sizes")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def payloads(spark: SparkSession, sinks: dict[str, FolderSink]) -> DataFrame:
    """(result, payload) rows read back from folder sinks of the embedded job."""
    parts = [
        spark.read.parquet(s.path).select(F.lit(name).alias("result"), F.col("value").alias("payload"))
        for name, s in sinks.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

