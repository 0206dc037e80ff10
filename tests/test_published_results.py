"""What jobs publish, decoded again and compared with the rows behind it."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime

from loanflow.functions.codec import encode_result
from loanflow.plans import batch, publish, streams, unify
from loanflow.sources import tables
from tests.conftest import tables_dir


def test_result_messages_leave_nulls_out_and_cut_times_to_milliseconds(spark):
    rows = spark.createDataFrame([(7, None, datetime(2024, 3, 4, 5, 6, 7, 891234), 0.5), (None, "ü\"", None, None)], "id long, name string, at timestamp, score double")
    sent = {(r.key, r.value) for r in encode_result(rows, key_column="id").collect()}
    assert sent == {("7", '{"id":7,"at":"2024-03-04T05:06:07.891Z","score":0.5}'), (None, '{"name":"ü\\""}')}


def test_embedded_job_publishes_each_alert_and_window_once(spark):
    folder = tables_dir("sf0.001")
    sent = {}
    for r in streams.embedded_analytics(spark, folder).collect():
        sent.setdefault(r.result, []).append(json.loads(r.payload))
    events = batch.decode_events(spark, folder).collect()
    profile = lambda e: json.loads(e.customer_profile) if isinstance(e.customer_profile, str) else e.customer_profile and e.customer_profile.asDict(True)
    risky = []
    for e in events:
        debt = ((profile(e) or {}).get("financial_profile") or {}).get("debt_to_income_ratio")
        if None not in (e.risk_assessment_score, e.requested_amount, debt) and e.risk_assessment_score > 65 and e.requested_amount > 50_000 and debt >= 0.4:
            risky.append(e.event_id)
    assert Counter(a.get("event_id") for a in sent["risk"]) == Counter(risky)
    for name, group in (("stats", ["application_channel"]), ("segment", ["customer_segment", "loan_purpose"]), ("channel", ["application_channel"])):
        assert max(Counter((w["window_start"], *(w.get(g) for g in group)) for w in sent[name]).values()) == 1
    # Each application counts in at most two sliding windows, and in one of half a minute.
    timed = sum(e.timestamp is not None for e in events)
    assert 0 < sum(w["total_applications"] for w in sent["channel"]) <= timed
    assert 1.5 * timed < sum(w["total_applications"] for w in sent["stats"]) <= 2 * timed


def test_each_windowed_result_of_the_fan_out_decodes_a_message_once(spark, tmp_path):
    from pyspark.sql import functions as F

    from loanflow.sinks.messages import FolderSink
    from loanflow.streaming import jobs

    records = tables.table_stream(spark, tables_dir("sf0.001"), tables.MESSAGES)
    passed = spark.sparkContext.accumulator(0)
    counted = F.udf(lambda value: passed.add(1) or value, "binary")
    sinks = {name: FolderSink(f"{tmp_path}/{name}") for name in ("stats", "segment", "channel")}
    started = jobs.embedded_analytics(records.withColumn("value", counted("value")), sinks, f"{tmp_path}/checkpoint", streams.AVAILABLE_NOW)
    started.await_all()
    assert set(started.queries) == set(sinks)
    assert passed.value == len(sinks) * tables.messages(spark, tables_dir("sf0.001")).count()


def test_keyed_messages_hold_the_whole_row(spark):
    folder = tables_dir("sf0.001")
    sent = Counter((r.key, json.loads(r.value)["applications_count"]) for r in publish.keyed_batch_sink(spark, folder).collect())
    assert sent == Counter((str(r.customer_id), r.applications_count) for r in batch.customer_risk(spark, folder).collect())


def test_enriched_rows_carry_their_customers_profile(spark):
    folder = tables_dir("sf0.001")
    segment = {p.customer_id: p.customer_segment for p in tables.profiles(spark, folder).select("customer_id", "customer_segment").collect()}
    expected = Counter((a.event_id, segment[a.customer_id]) for a in tables.applications(spark, folder).collect() if a.customer_id in segment)
    found = unify.enrich_applications(spark, folder).collect()
    assert Counter((r.event_id, json.loads(r.customer_profile).get("customer_segment")) for r in found) == expected
    made = unify.generate_enriched(spark, folder).collect()
    assert len(made) == tables.applications(spark, folder).count()
    assert all(json.loads(r.customer_profile).get("customer_segment") == segment[r.customer_id] for r in made)
