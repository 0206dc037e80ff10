"""Streaming jobs against batch results, and windows against slicing of the input."""

from __future__ import annotations

import json
import re

import pytest

from loanflow.functions.codec import encode_result
from loanflow.operators import late_data, windows
from loanflow.plans import batch, streams
from loanflow.sources import tables
from tests.conftest import assert_same_rows, spark_rows, tables_dir


def closed_by_rule(applications):
    """Channel statistics from each row's own watermark, computed over the whole table at once."""
    from pyspark.sql import functions as F

    judged = late_data.watermark_at_arrival(applications.where("timestamp is not null"), ["ingested_at"])
    placed = judged.withColumn("window", F.window("timestamp", "60 seconds", "30 seconds"))
    last = applications.agg(F.max("timestamp")).first()[0]
    kept = placed.where("watermark is null or window.end > watermark").where(F.col("window.end") <= F.lit(last) - F.expr("interval 60 seconds"))
    return windows.flatten_window(windows.application_stats(kept))


@pytest.mark.parametrize("slices", [1, 7])
def test_windows_do_not_depend_on_how_arrivals_are_batched(spark, slices):
    folder = tables_dir("sf0.001")
    found = streams.stream_sliding_window(spark, folder, slices)
    assert_same_rows(spark_rows(found), spark_rows(closed_by_rule(tables.applications(spark, folder))))


def test_alert_streams_equal_batch_alerts(spark):
    folder = tables_dir("sf0.001")
    assert_same_rows(spark_rows(streams.stream_resume(spark, folder)), spark_rows(batch.risk_alerts(spark, folder)))
    alerts = streams.stream_alerts(spark, folder)
    for kind, job in (("risk", batch.risk_alerts), ("fraud", batch.fraud_alerts)):
        assert sorted(r.event_id for r in alerts.where(alerts.kind == kind).collect()) == sorted(r.event_id for r in job(spark, folder).collect())
    sent = [json.loads(r.value) for r in streams.stream_sink(spark, folder).collect()]
    expected = [json.loads(r.value) for r in encode_result(batch.fraud_alerts(spark, folder)).collect()]
    assert sorted(sent, key=str) == sorted(expected, key=str)


def test_topic_streams_deliver_each_record_once(spark):
    folder = tables_dir("sf0.001")
    records = tables.messages(spark, folder)
    topic = records.where("topic = 'stream-loan-events'")
    assert_same_rows(spark_rows(streams.event_stream_scan(spark, folder)), spark_rows(topic))
    sizes = [r.records for r in streams.stream_rate_limit(spark, folder, most=10).collect()]
    assert sum(sizes) == records.count() and max(sizes) <= 10
    first: dict = {}
    for r in sorted(records.collect(), key=lambda r: (r.timestamp, r.partition, r.offset)):
        first.setdefault((r.topic, bytes(r.key)) if r.key is not None else (r.topic, r.partition, r.offset), r)
    found = {(r.topic, r.partition, r.offset) for r in streams.stream_deduplicate(spark, folder).collect()}
    assert found == {(r.topic, r.partition, r.offset) for r in first.values()}


def test_small_batches_are_counted_without_a_write_for_each(spark, tmp_path):
    from loanflow.streaming import jobs

    for k in range(3):
        spark.range(k + 1).coalesce(1).write.mode("append").parquet(f"{tmp_path}/records")
    stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/records")
    sizes = {}
    query = jobs.batch_sizes(stream, sizes.__setitem__, f"{tmp_path}/checkpoint", streams.AVAILABLE_NOW)
    query.awaitTermination()
    assert sorted(sizes) == [0, 1, 2] and sorted(sizes.values()) == [1, 2, 3]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))) <= 2 * len(sizes)  # those of the counts


def test_cumulative_risk_counts_every_scored_record(spark):
    folder = tables_dir("sf0.001")
    single = [json.loads(r.value) for r in streams.stream_customer_risk(spark, folder).collect()]
    total = [json.loads(r.value) for r in streams.lookup_customer_risk(spark, folder).collect()]
    assert all(r["applications_count"] == 1 for r in single)
    assert sum(r["applications_count"] for r in total) == len(single) > 0


def test_window_state_holds_sums_not_events(spark, tmp_path):
    from datetime import datetime, timedelta

    from loanflow.streaming.closed_windows import closed_windows

    start, arrivals = datetime(2024, 3, 4), str(tmp_path / "arrivals")
    schema = "timestamp timestamp, ingested_at timestamp, application_channel string, requested_amount float, automated_decision string"
    found = []
    for batch in range(3):
        at = start + timedelta(seconds=20 * batch)
        rows = [(at, at + timedelta(milliseconds=i), "WEB", 10.0, "APPROVED") for i in range(500)]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(arrivals)
        stream = spark.readStream.schema(schema).parquet(arrivals)
        publish = lambda rows, batch_id: found.extend(rows.collect())
        closed_windows(stream, "stats", publish, str(tmp_path / "checkpoint"), ["ingested_at"], "sums", streams.AVAILABLE_NOW).awaitTermination()
        assert spark.read.parquet(f"{tmp_path}/checkpoint/windows/open/batch={batch}").count() <= 3
    assert not found  # all windows are still open
    at = start + timedelta(minutes=5)
    spark.createDataFrame([(at, at, "WEB", None, None)], schema).write.mode("append").parquet(arrivals)
    closed_windows(spark.readStream.schema(schema).parquet(arrivals), "stats", publish, str(tmp_path / "checkpoint"), ["ingested_at"], "sums", streams.AVAILABLE_NOW).awaitTermination()
    assert sorted((r.window_start, r.total_applications, r.avg_requested_amount, r.approved_count) for r in found) == [
        (start - timedelta(seconds=30), 1000, 10.0, 1000),
        (start, 1500, 10.0, 1500),
        (start + timedelta(seconds=30), 500, 10.0, 500),
    ]


def test_windowed_stream_computes_each_needed_column_once(spark, tmp_path):
    from datetime import datetime, timedelta

    from pyspark.sql import functions as F

    from loanflow.streaming.closed_windows import closed_windows

    start, arrivals, found = datetime(2024, 3, 4), str(tmp_path / "arrivals"), []
    at = lambda seconds: start + timedelta(seconds=seconds)
    rows = [(at(5), at(5), "WEB", 10.0, "APPROVED")] * 2 + [(at(6), None, "WEB", None, None), (at(7), at(7), None, 3.0, "REJECTED")]
    rows += [(None, at(8), "WEB", 99.0, "APPROVED"), (at(300), at(300), "WEB", 1.0, None), (at(9), at(301), "WEB", 50.0, "APPROVED")]
    schema = "timestamp timestamp, ingested_at timestamp, application_channel string, requested_amount float, automated_decision string"
    spark.createDataFrame(rows, schema).write.parquet(arrivals)
    needed, unneeded = (spark.sparkContext.accumulator(0) for _ in range(2))
    counted = lambda seen: F.udf(lambda text: seen.add(1) or text)("application_channel")
    stream = spark.readStream.schema(schema).parquet(arrivals).withColumns({"application_channel": counted(needed), "device": counted(unneeded)})
    publish = lambda rows, batch_id: found.extend(rows.collect())
    closed_windows(stream, "stats", publish, str(tmp_path / "checkpoint"), ["ingested_at"], "once", streams.AVAILABLE_NOW).awaitTermination()
    assert (needed.value, unneeded.value) == (len(rows), 0)
    # Copies count again; rows without an event time, and the one that came after its windows had closed, don't count.
    figures = {(r.window_start, r.application_channel, r.total_applications, r.total_requested_amount, r.approved_count) for r in found}
    assert figures == {(w, *group) for w in (at(-30), start) for group in (("WEB", 3, 20.0, 2), (None, 1, 3.0, 0))}


def test_arrivals_of_one_minute_spread_over_many_ranges(spark):
    rows = spark.range(5000).selectExpr("timestamp_millis(id * 10) as ingested_at", "timestamp_seconds(pmod(id * 7919, 5000)) as timestamp")
    judged = late_data.watermark_at_arrival(rows, ["ingested_at"])
    latest, expected = None, {}
    for r in sorted(rows.collect(), key=lambda r: r.ingested_at):
        expected[r.ingested_at] = latest and latest.timestamp() - 60
        latest = max(latest, r.timestamp) if latest else r.timestamp
    assert {r.ingested_at: r.watermark and r.watermark.timestamp() for r in judged.collect()} == expected
    plan = judged._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"(\d+, ?){50}", plan)  # the cuts between ranges
    assert late_data.watermark_at_arrival(rows.limit(0), ["ingested_at"]).count() == 0


def test_ranges_of_arrivals_are_cut_without_shuffling_every_arrival(spark):
    rows = spark.range(5000).selectExpr("if(id < 1000, null, timestamp_millis(greatest(id, 2000))) as ingested_at", "timestamp_seconds(id) as timestamp")
    context = spark.sparkContext
    context.setJobGroup("cuts", "cuts between ranges")
    try:
        judged = late_data.watermark_at_arrival(rows, ["ingested_at"])
        assert len(context.statusTracker().getJobIdsForGroup("cuts")) <= 2  # one pass, and one task that joins what it found
    finally:
        context.setJobGroup("", "")
    # Rows that share an arrival, or have none, get the same watermark.
    found = {(r.ingested_at and r.ingested_at.microsecond // 1000, r.watermark and r.watermark.timestamp()) for r in judged.collect()}
    assert found == {(None, None), (0, 999 - 60)} | {(k % 1000, k - 1 - 60) for k in range(2001, 5000)}
