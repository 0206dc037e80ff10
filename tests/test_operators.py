"""Hand-built rows with edge cases, checked against worked-out answers or brute force."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from loanflow.functions.codec import decode_events, encode_event
from loanflow.model import APPLICATION_EVENT, EVENT_FIELDS
from loanflow.operators import alerts, fraud, history, risk, sketches, windows
from loanflow.operators.late_data import late_rows
from loanflow.sources.messages import quarantine, land_applications
from tests.conftest import tables_dir

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _enriched(spark, rows):
    """Rows of (score, amount, ratio, identity, seconds, check) with a nested profile."""
    schema = (
        "event_id string, timestamp timestamp, customer_id bigint, risk_assessment_score float, "
        "requested_amount float, identity_verification_score float, application_completion_time int, "
        "fraud_check_result string, automated_decision string, device_fingerprint string, ip_address string, "
        "geo_location map<string,float>, customer_profile struct<customer_id: bigint, risk_category: string, "
        "financial_profile: struct<credit_score: int, debt_to_income_ratio: float>>"
    )
    data = []
    for i, (score, amount, ratio, ident, secs, check) in enumerate(rows):
        data.append(
            (f"e{i}", T0, 1, score, amount, ident, secs, check, None, None, None, None,
             (1, "High", (700, ratio)))
        )
    return spark.createDataFrame(data, schema)


def test_risk_rule_boundaries(spark):
    rows = [
        (65.01, 50000.01, 0.41, None, None, None),
        (65.0, 60000.0, 0.50, None, None, None),
        (80.0, 50000.0, 0.50, None, None, None),
        (80.0, 60000.0, 0.40, None, None, None),  # a stored 0.40 widens above 0.4
        (80.0, 60000.0, 0.39, None, None, None),
        (80.0, 60000.0, None, None, None, None),
    ]
    got = sorted(r.event_id for r in alerts.risk_alerts(_enriched(spark, rows)).collect())
    assert got == ["e0", "e3"]


def test_fraud_rule_cases(spark):
    rows = [
        (None, None, None, 0.49, 300, "PASS"),
        (None, None, None, 0.50, 110, "PASS"),
        (None, None, None, 0.90, 109, "PASS"),
        (None, None, None, 0.90, 300, "FLAG"),
        (None, None, None, None, None, "FAIL"),
        (None, None, None, 0.55, 115, "REVIEW"),
        (None, None, None, None, 300, "PASS"),
        (None, None, None, 0.90, 300, "flag"),
        (None, None, None, 0.90, 300, " FAIL"),
        (None, None, None, None, None, None),
    ]
    got = sorted(r.event_id for r in alerts.fraud_alerts(_enriched(spark, rows)).collect())
    assert got == ["e0", "e2", "e3", "e4"]


def test_window_figures(spark):
    base = datetime(2024, 1, 1, 0, 1, tzinfo=timezone.utc)
    data = [
        (base, 100.0, "APPROVED", 300, 1),
        (base + timedelta(seconds=29), 200.0, "REJECTED", 500, 3),
        (base + timedelta(seconds=30), 300.0, "APPROVED", 400, 2),
        (base + timedelta(seconds=60), None, None, 600, 5),
        (None, 50.0, "APPROVED", 10, 1),
    ]
    apps = spark.createDataFrame(
        data,
        "timestamp timestamp, requested_amount float, automated_decision string, "
        "application_completion_time int, number_of_attempts int",
    ).withColumn("application_channel", F.lit("WEB"))
    stats = {
        int((r.window_start - base.replace(tzinfo=None)).total_seconds()): r
        for r in windows.flatten_window(windows.application_stats(apps)).collect()
    }
    assert {k: (r.total_applications, r.total_requested_amount, r.approved_count) for k, r in stats.items()} == {
        -30: (2, 300.0, 1),
        0: (3, 600.0, 2),
        30: (2, 300.0, 1),
        60: (1, None, 0),
    }
    chan = {
        int((r.window_start - base.replace(tzinfo=None)).total_seconds()): r
        for r in windows.flatten_window(windows.channel_metrics(apps)).collect()
    }
    assert {k: (r.avg_completion_time, r.avg_attempts, r.total_applications, r.approval_rate) for k, r in chan.items()} == {
        0: (400.0, 2.0, 2, 0.5),
        30: (400.0, 2.0, 1, 1.0),
        60: (600.0, 5.0, 1, 0.0),
    }


def test_customer_risk_golden(spark):
    def row(cid, score, decision):
        return (cid, score, decision)

    data = [row(1, 60.0, "APPROVED"), row(1, 80.0, "REJECTED"), row(2, 50.0, "PENDING")]
    data += [row(3, 71.0, "APPROVED")] + [row(3, 71.0, "REJECTED")] * 7
    data += [row(4, None, "APPROVED")]
    df = spark.createDataFrame(data, "customer_id bigint, risk_assessment_score float, automated_decision string")
    enriched = df.select(
        "*",
        F.lit("MORTGAGE").alias("loan_purpose"),
        F.lit(1000.0).cast("float").alias("requested_amount"),
        F.struct(
            F.lit("Mass").alias("customer_segment"),
            F.lit(0.5).cast("float").alias("churn_risk_score"),
            F.struct(F.lit("FULL_TIME").alias("employment_type"), F.lit(700).alias("credit_score")).alias(
                "financial_profile"
            ),
            F.struct(F.lit(10).alias("investment_risk_score")).alias("behavioral_metrics"),
        ).alias("customer_profile"),
    )
    got = {r.customer_id: (r.applications_count, r.approval_rate, r.risk_segment) for r in risk.customer_risk(enriched).collect()}
    assert got == {
        1: (2, 0.5, "medium_risk"),
        2: (1, 0.0, "low_risk"),
        3: (8, 0.13, "high_risk"),
        4: (1, 1.0, "low_risk"),
    }


def test_rounding_is_half_up_from_the_exact_fraction(spark):
    from loanflow.functions.scoring import approval_rate_rounded

    df = spark.createDataFrame([(23, 40), (1, 8), (0, 0), (2, 3)], "a long, n long")
    got = [r.x for r in df.select(approval_rate_rounded("a", "n").alias("x")).collect()]
    assert got == [0.58, 0.13, 0.0, 0.67]


def test_late_rows_example(spark):
    # arrivals [10, 40], [160], [165], [20, 80]: event 20 loses both windows, 80 loses one
    def at(s):
        return T0 + timedelta(seconds=s)

    data = [("a", at(10), at(1000)), ("b", at(40), at(1000)), ("c", at(160), at(1001)),
            ("d", at(165), at(1002)), ("e", at(20), at(1003)), ("f", at(80), at(1003))]
    df = spark.createDataFrame(data, "event_id string, timestamp timestamp, ingested_at timestamp")
    got = {r.event_id: r.windows_dropped for r in late_rows(df, ["ingested_at"]).collect()}
    assert got == {"e": 2, "f": 1}


def test_fraud_rings_match_union_find(spark):
    folder = tables_dir("sf0.01")
    apps = spark.read.parquet(f"{folder}/loan_applications.parquet")
    got = {(r.customer_id, r.ring_id, r.ring_size) for r in fraud.fraud_rings(apps).collect()}
    rows = apps.select("customer_id", "device_fingerprint", "ip_address").where("customer_id IS NOT NULL").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in rows:
        find(r.customer_id)
        for attr in (("d", r.device_fingerprint), ("i", r.ip_address)):
            if attr[1] is None:
                continue
            if attr in owner:
                a, b = find(owner[attr]), find(r.customer_id)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[attr] = r.customer_id
    groups = {}
    for c in list(parent):
        groups.setdefault(find(c), []).append(c)
    want = {(c, min(g), len(g)) for g in groups.values() if len(g) >= 2 for c in g}
    assert got == want


def test_frequent_items_bounds(spark):
    folder = tables_dir("sf0.01")
    apps = spark.read.parquet(f"{folder}/loan_applications.parquet")
    s = 0.001
    got = {r.ip_address: r.estimated_count for r in sketches.frequent_items(apps, "ip_address", s).collect()}
    counts = {r.ip_address: r["count"] for r in apps.where("ip_address IS NOT NULL").groupBy("ip_address").count().collect()}
    n = sum(counts.values())
    for ip, c in counts.items():
        if c >= s * n:
            assert ip in got
        if c < s * n / 2:
            assert ip not in got
    for ip, est in got.items():
        assert counts[ip] - s * n / 2 <= est <= counts[ip]


def test_approximate_distinct_and_percentiles_within_bounds(spark):
    folder = tables_dir("sf0.01")
    apps = spark.read.parquet(f"{folder}/loan_applications.parquet")
    est = sketches.approx_distinct_customers(apps)
    exact = (
        apps.where("timestamp IS NOT NULL")
        .groupBy(F.window("timestamp", "1 hour").start.alias("window_start"), "application_channel")
        .agg(F.countDistinct("customer_id").alias("exact"))
    )
    joined = est.join(exact, [est.window_start == exact.window_start, est.application_channel.eqNullSafe(exact.application_channel)])
    for r in joined.collect():
        assert abs(r.customers_estimate - r.exact) <= max(0.05 * r.exact, 0.5)
    pct = sketches.amount_percentiles(apps).where("n >= 100").collect()
    for r in pct:
        vals = sorted(
            x.a for x in apps.where(F.col("loan_purpose") == r.loan_purpose)
            .where("requested_amount IS NOT NULL").select(F.col("requested_amount").cast("double").alias("a")).collect()
        )
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k / len(vals) - q) <= 0.01 for k in ranks)


def test_profile_diff_matches_parsed_json(spark):
    folder = tables_dir("sf0.01")
    writes = spark.read.parquet(f"{folder}/profile_writes.parquet")
    got = {r.write_seq: r.changed_fields for r in history.profile_diff(writes).collect()}
    rows = sorted(writes.collect(), key=lambda r: (r.key, r.written_at, r.write_seq))

    def parse(t):
        try:
            v = json.loads(t) if t is not None else None
        except ValueError:
            return None
        return v if isinstance(v, dict) else None

    for prev, cur in zip(rows, rows[1:]):
        if prev.key != cur.key:
            continue
        a, b = parse(prev.data), parse(cur.data)
        want = None if a is None or b is None else sorted(k for k in set(a) | set(b) if a.get(k) != b.get(k))
        assert got[cur.write_seq] == want


def test_published_events_decode_back_to_the_rows(spark):
    folder = tables_dir("odd")
    apps = spark.read.parquet(f"{folder}/loan_applications.parquet").select(*EVENT_FIELDS)
    messages = encode_event(apps, EVENT_FIELDS)
    sample = json.loads(messages.first().value)
    assert list(sample) == sorted(EVENT_FIELDS)
    back = decode_events(messages, APPLICATION_EVENT)

    def comparable(df):
        return df.withColumn("geo_location", F.array_sort(F.map_entries("geo_location")))

    assert comparable(back).exceptAll(comparable(apps)).count() == 0
    assert comparable(apps).exceptAll(comparable(back)).count() == 0


def test_quarantine_and_landing_cover_every_record(spark):
    folder = tables_dir("odd")
    recs = spark.read.parquet(f"{folder}/application_messages.parquet")
    bad = quarantine(recs)
    landed = land_applications(recs)
    assert bad.count() + landed.count() == recs.count()
    assert bad.select("topic", "partition", "offset").intersect(landed.select("topic", "partition", "offset")).count() == 0


@pytest.mark.parametrize(
    "value, reason",
    [
        (None, "empty"),
        (b"", "empty"),
        (b"not json", "malformed"),
        (b'{"event_id": "x", "timestamp": "2024-03-04 10:00:00"', "malformed"),
        (b'{"event_id": "x", "timestamp": "2024-03-04 10:00:00"} junk', "malformed"),
        (b'{"event_id": "x", "timestamp": "2024-03-04 10:00:00"}{"a": 1}', "malformed"),
        (b'{"event_id": "x", "timestamp": "2024-03-04 10:00:00"}]', "malformed"),
        (b'{"event_id": "x", "timestamp": "2024-03-04 10:00:00"}}', "malformed"),
        (b'{"event_id": "x", "timestamp": "2024-03-04 10:00:00"}, {"a": 1}', "malformed"),
        (b"{}", "no_event_id"),
        (b'{"event_id": "x", "timestamp": "soon"}', "no_timestamp"),
        (b'{"event_id": "x", "timestamp": "2024-03-04T10:00:00", "number_of_attempts": "two"}', None),
    ],
)
def test_quarantine_reasons(spark, value, reason):
    # Payloads below are made up for the test, some deliberately broken.
    recs = spark.createDataFrame(
        [(b"k", value, "t", 0, 1, T0, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    got = [r.reason for r in quarantine(recs, embedded_profile=False).collect()]
    assert got == ([] if reason is None else [reason])


def test_fraud_classifier_separates_held_out_events(spark):
    from loanflow.operators.classifier import train_and_score
    from loanflow.session import scratch_path

    folder = tables_dir("sf0.1")
    apps = spark.read.parquet(f"{folder}/loan_applications.parquet")
    profiles = spark.read.parquet(f"{folder}/customer_profiles.parquet")
    result = train_and_score(apps, profiles, scratch_path(spark, "fraud-model-test"))
    assert result.scores.count() >= 2000
    assert result.test_auc >= 0.65
    probs = [r.fraud_probability for r in result.scores.limit(100).collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_console_prints_every_row(spark, capsys):
    from loanflow.sinks.messages import print_rows

    print_rows(spark.range(3000).repartition(7).selectExpr("id", "IF(id = 5, NULL, repeat('x', 30)) AS text"))
    lines = capsys.readouterr().out.splitlines()
    assert lines[0] == "id | text"
    assert sorted(int(line.split(" | ")[0]) for line in lines[1:]) == list(range(3000))
    assert "5 | NULL" in lines and f"6 | {'x' * 30}" in lines
