"""Redeliveries within and beyond the time that keys are remembered."""

from __future__ import annotations

from datetime import datetime, timedelta

from loanflow.model import TOPIC_RECORD
from loanflow.plans import streams
from loanflow.sources import tables
from loanflow.streaming.deduplicate import deduplicate_within
from tests.conftest import tables_dir


def test_late_records_survive_and_keys_are_forgotten(spark, tmp_path):
    start, arrivals, out, checkpoint = datetime(2024, 3, 4), *(str(tmp_path / n) for n in ("arrivals", "out", "checkpoint"))
    batches = [
        [("a", 0, 1), ("a", 1, 2), (None, 1, 3), (None, 1, 4), ("b", 5, 5)],
        [("a", 10, 6), ("c", 100, 7)],  # a is at most 10 minutes old
        [("late", 2, 8), ("c", 101, 9), ("b", 300, 10)],  # late is older than everything remembered
    ]
    for rows in batches:
        made = [(k and k.encode(), b"{}", "t", 0, offset, start + timedelta(minutes=minute), 0) for k, minute, offset in rows]
        spark.createDataFrame(made, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int").select(
            *TOPIC_RECORD.names
        ).write.mode("append").parquet(arrivals)
        stream = spark.readStream.schema(spark.read.parquet(arrivals).schema).parquet(arrivals)
        deduplicate_within(stream, out, checkpoint, 600, streams.AVAILABLE_NOW).awaitTermination()
    assert sorted(r.offset for r in spark.read.parquet(out).collect()) == [1, 3, 4, 5, 7, 8, 10]
    assert [bytes(r.key) for r in spark.read.parquet(f"{checkpoint}/seen/batch=2").collect()] == [b"b"]


def test_only_copies_are_dropped(spark):
    folder = tables_dir("sf0.001")
    records = sorted(tables.messages(spark, folder).collect(), key=lambda r: (r.timestamp, r.partition, r.offset))
    must, last = set(), {}
    for r in records:
        key = (r.topic, r.key and bytes(r.key))
        if r.key is None or key not in last:
            must.add((r.topic, r.partition, r.offset))
        last.setdefault(key, r.timestamp)
    found = streams.stream_deduplicate_watermarked(spark, folder)
    assert found.columns == tables.messages(spark, folder).columns
    kept = {(r.topic, r.partition, r.offset): r for r in found.collect()}
    assert must <= set(kept) and found.count() == len(kept)
    for place in set(kept) - must:  # copies may pass only once their key was forgotten
        r = kept[place]
        earlier = [o.timestamp for o in kept.values() if o.topic == r.topic and o.key == r.key and o.timestamp < r.timestamp]
        assert earlier and r.timestamp - max(earlier) > timedelta(minutes=15)
