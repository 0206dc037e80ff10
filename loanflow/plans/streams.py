"""Streaming jobs run over the landed tables until all of their rows are processed.

Where the order of arrival doesn't matter, a stream reads the table's own
files. Where it does, Spark appends the table to an input folder in a few
slices of time, and the stream runs after each one on the same checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.model import EMBEDDED_TOPIC, LOOKUP_TOPIC
from loanflow.operators.enrich import enrich_applications
from loanflow.operators.risk import RISK_KEYS
from loanflow.session import scratch_path
from loanflow.sinks.messages import FolderSink, print_rows
from loanflow.sources import profile_store, tables
from loanflow.streaming import jobs
from loanflow.streaming.closed_windows import closed_windows
from loanflow.streaming.deduplicate import deduplicate_within

AVAILABLE_NOW = {"availableNow": True}
SLICES = 3


def in_slices(rows: DataFrame, order: str, run: Callable[[DataFrame], None], slices: int = SLICES) -> None:
    """Append ``rows`` to a folder in slices of rising ``order`` (a time) and call ``run`` with its stream after each."""
    folder = scratch_path(rows.sparkSession, "arrivals")
    at = F.unix_micros(order)
    cuts = rows.agg(F.percentile_approx(at, [k / slices for k in range(1, slices)])).first()[0] if slices > 1 else []
    number = F.lit(0)
    for cut in cuts or []:
        number = number + F.when(at > cut, 1).otherwise(0)
    for k in range(slices):
        rows.where(number == k).write.mode("append").parquet(folder)
        run(rows.sparkSession.readStream.schema(rows.schema).parquet(folder))


def _windows(spark: SparkSession, folder: str, name: str, slices: int, with_profiles: bool = False, show: bool = False) -> DataFrame:
    out = scratch_path(spark, f"windows-{name}")

    def publish(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{out}/result/batch={batch_id}")
        if show:
            print(f"-------- batch {batch_id} --------")
            print_rows(spark.read.parquet(f"{out}/result/batch={batch_id}"))

    def run(stream: DataFrame) -> None:
        events = enrich_applications(stream, tables.profiles(spark, folder)) if with_profiles else stream
        closed_windows(
            events, name, publish, f"{out}/checkpoint", ["ingested_at"], f"windows_{name}", AVAILABLE_NOW
        ).awaitTermination()

    in_slices(tables.applications(spark, folder), "ingested_at", run, slices)
    return spark.read.parquet(f"{out}/result").drop("batch")


def stream_sliding_window(spark: SparkSession, folder: str, slices: int = SLICES) -> DataFrame:
    """Application statistics per sliding minute, each window once, without rows that came too late."""
    return _windows(spark, folder, "stats", slices)


def stream_tumbling_window(spark: SparkSession, folder: str, slices: int = SLICES) -> DataFrame:
    """Channel metrics per half minute, under the same rule."""
    return _windows(spark, folder, "channel", slices)


def stream_segment_windows(spark: SparkSession, folder: str, slices: int = SLICES) -> DataFrame:
    """Segment analysis per sliding minute, under the same rule; only applications with a profile count."""
    return _windows(spark, folder, "segment", slices, with_profiles=True)


def console_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Application statistics printed in full, batch by batch; returns what was printed."""
    return _windows(spark, folder, "stats", SLICES, show=True)


def stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Risk and fraud alerts of all arriving applications."""
    out = scratch_path(spark, "alerts")
    arriving = tables.table_stream(spark, folder, tables.APPLICATIONS)
    jobs.alert_streams(arriving, tables.profiles(spark, folder), out, f"{out}-checkpoint", AVAILABLE_NOW).await_all()
    return spark.read.parquet(f"{out}/risk").unionByName(spark.read.parquet(f"{out}/fraud"))


def stream_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Risk alerts of a stream that is stopped and restarted while applications arrive."""
    out = scratch_path(spark, "resumed-alerts")

    def run(stream: DataFrame) -> None:
        jobs.risk_alert_stream(stream, tables.profiles(spark, folder), out, f"{out}-checkpoint", AVAILABLE_NOW).awaitTermination()

    in_slices(tables.applications(spark, folder), "ingested_at", run)
    return spark.read.parquet(out)


def stream_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud alerts as JSON messages in a folder."""
    out = scratch_path(spark, "fraud-messages")
    arriving = tables.table_stream(spark, folder, tables.APPLICATIONS)
    jobs.fraud_message_stream(
        arriving, tables.profiles(spark, folder), FolderSink(out), f"{out}-checkpoint", trigger=AVAILABLE_NOW
    ).awaitTermination()
    return spark.read.parquet(out)


def event_stream_scan(spark: SparkSession, folder: str, topic: str = EMBEDDED_TOPIC) -> DataFrame:
    """Every record of one topic, as a stream delivers them."""
    out = scratch_path(spark, "topic-records")
    records = tables.table_stream(spark, folder, tables.MESSAGES).where(F.col("topic") == topic)
    _to_files(records, out)
    return spark.read.parquet(out)


def _to_files(rows: DataFrame, out: str) -> None:
    writer = rows.writeStream.option("checkpointLocation", f"{out}-checkpoint").format("parquet").option("path", out)
    writer.trigger(**AVAILABLE_NOW).start().awaitTermination()


def stream_rate_limit(spark: SparkSession, folder: str, most: int = 1000) -> DataFrame:
    """How many records each micro-batch took when at most ``most`` are allowed."""
    out, files = scratch_path(spark, "batch-sizes"), scratch_path(spark, "small-files")
    records = tables.messages(spark, folder)
    records.write.option("maxRecordsPerFile", most).parquet(files)
    stream = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1).parquet(files)
    sizes: dict[int, int] = {}
    jobs.batch_sizes(stream, sizes.__setitem__, f"{out}-checkpoint", AVAILABLE_NOW).awaitTermination()
    spark.createDataFrame(list(sizes.items()), "batch_id long, records long").coalesce(1).write.parquet(out)
    return spark.read.parquet(out)


def stream_deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """The first delivery of each message."""
    out = scratch_path(spark, "first-deliveries")
    in_slices(tables.messages(spark, folder), "timestamp", lambda stream: _to_files(jobs.deduplicate_records(stream), out))
    return spark.read.parquet(out)


def stream_deduplicate_watermarked(spark: SparkSession, folder: str, delay_seconds: int = 900) -> DataFrame:
    """All messages less copies that follow within a quarter of an hour."""
    out = scratch_path(spark, "recent-deliveries")

    def run(stream: DataFrame) -> None:
        deduplicate_within(stream, out, f"{out}-checkpoint", delay_seconds, AVAILABLE_NOW).awaitTermination()

    in_slices(tables.messages(spark, folder), "timestamp", run)
    return spark.read.parquet(out).drop("batch")


def _store(spark: SparkSession, folder: str) -> str:
    target = scratch_path(spark, "profile-store")
    profile_store.ProfileStore(spark, target).load(tables.profile_writes(spark, folder))
    return target


def _lookup_records(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("topic") == LOOKUP_TOPIC)


def stream_customer_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Risk figures of each streamed application on its own, keyed by customer."""
    out = scratch_path(spark, "record-risk")
    records = _lookup_records(tables.table_stream(spark, folder, tables.MESSAGES))
    jobs.stream_customer_risk(records, _store(spark, folder), FolderSink(out), f"{out}-checkpoint", AVAILABLE_NOW).awaitTermination()
    return spark.read.parquet(out).select("key", "value")


def lookup_customer_risk(spark: SparkSession, folder: str) -> DataFrame:
    """The last message about each customer group that the cumulative risk stream published."""
    out, store = scratch_path(spark, "cumulative-risk"), _store(spark, folder)

    def run(stream: DataFrame) -> None:
        jobs.lookup_customer_risk(
            _lookup_records(stream), store, f"{out}/figures", FolderSink(f"{out}/messages"), f"{out}/checkpoint", AVAILABLE_NOW
        ).awaitTermination()

    in_slices(tables.messages(spark, folder), "timestamp", run)
    group = [F.get_json_object("value", f"$.{key}").alias(key) for key in RISK_KEYS]
    last = spark.read.parquet(f"{out}/messages").groupBy(*group).agg(F.max_by(F.struct("key", "value"), "batch").alias("message"))
    return last.select("message.*")


def _run_embedded(spark: SparkSession, folder: str) -> tuple[dict[str, FolderSink], jobs.Started]:
    root = scratch_path(spark, "embedded")
    sinks = {name: FolderSink(f"{root}/{name}") for name in jobs.EMBEDDED_RESULTS}
    runs = []

    def run(stream: DataFrame) -> None:
        runs.append(jobs.embedded_analytics(stream.where(F.col("topic") == EMBEDDED_TOPIC), sinks, f"{root}-checkpoint", AVAILABLE_NOW))
        runs[-1].await_all()

    in_slices(tables.messages(spark, folder), "timestamp", run)
    return sinks, runs[-1]


def embedded_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """The five results of the topic whose applications carry their profile, as published."""
    return jobs.payloads(spark, _run_embedded(spark, folder)[0])


def stream_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the five results started, and how many rows each delivered."""
    sinks, started = _run_embedded(spark, folder)
    delivered = jobs.payloads(spark, {name: sinks[name] for name in started.queries}).groupBy("result").agg(F.count("*").alias("rows"))
    states = spark.createDataFrame([(name, name in started.queries) for name in sinks], "result string, started boolean")
    rows = F.when(F.col("started"), F.coalesce("rows", F.lit(0)))
    return states.join(delivered, "result", "left").select("result", "started", rows.alias("rows"))
