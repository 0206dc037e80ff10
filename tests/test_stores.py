"""The profile store and the stored risk table: merges touch few files, lookups read few."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from loanflow.model import LOOKUP_TOPIC, TOPIC_RECORD
from loanflow.plans import streams, unify
from loanflow.plans.stored import CustomerRiskStore
from loanflow.sinks.messages import FolderSink
from loanflow.sources.profile_store import ProfileStore
from loanflow.streaming import jobs
from tests.conftest import tables_dir

WRITE = "key string, customer_id string, data string, written_at timestamp, write_seq long"


def writes(spark, *rows):
    """Writes of profiles that are made up for the test, in order."""
    return spark.createDataFrame([(k, k[9:], d, datetime(2024, 3, 1), i) for i, (k, d) in enumerate(rows)], WRITE)


def profile(segment):
    return json.dumps({"customer_segment": segment, "financial_profile": {"credit_score": 700}, "unknown": 1})


@pytest.fixture
def store(spark, tmp_path):
    made = ProfileStore(spark, str(tmp_path / "store"))
    made.load(writes(spark, *((f"customer:{i}", profile("old")) for i in range(300)), ("customer:7", profile("Mass")), ("customer:8", "N/A")))
    return made


def test_a_load_replaces_its_keys_and_rewrites_only_their_buckets(spark, store):
    before = {r.key: r.data for r in store.entries().collect()}
    files = set(store.entries().inputFiles())
    assert len(before) == 300 and before["customer:7"] == profile("Mass")
    store.load(writes(spark, ("customer:7", "first"), ("customer:7", None)))
    assert {r.key: r.data for r in store.entries().collect()} == before | {"customer:7": None}
    assert len(files - set(store.entries().inputFiles())) == 1
    store.load(writes(spark))
    assert store.entries().count() == 300


def test_a_lookup_reads_few_buckets_and_decodes_only_what_it_finds(spark, store):
    ids = spark.createDataFrame([(7,), (8,), (9,), (None,), (4000,)], "customer_id long")
    found = store.lookup(ids)
    assert {r.customer_id: r.customer_profile.customer_segment for r in found.collect()} == {7: "Mass", 9: "old"}
    assert 0 < len(found.inputFiles()) <= 4 < len(store.entries().inputFiles())
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    above, _, below = plan.partition("Join Inner")
    assert "from_json" in above and "json" not in below.split("\n", 1)[1].lower()
    assert store.lookup(ids.limit(0)).count() == 0


def test_an_increment_counts_once_and_leaves_other_customers_files_alone(spark, tmp_path):
    table = CustomerRiskStore(spark, str(tmp_path))
    assert table.figures().count() == 0
    names = table.partials.schema.names
    figures = lambda customers: spark.createDataFrame(
        [tuple({"customer_id": c, "applications_count": 2, "approved": 1, "sum_risk_assessment_score": 120.0, "n_risk_assessment_score": 2}.get(n) for n in names) for c in customers],
        table.partials.schema,
    )
    assert table.merge_increment(figures([*range(100), None]), "monday")
    files = set(table.partials.read().inputFiles())
    assert table.merge_increment(figures([5]), "tuesday") and not table.merge_increment(figures([5]), "tuesday")
    assert len(files - set(table.partials.read().inputFiles())) == 1
    counts = {r.customer_id: (r.applications_count, r.avg_risk_score, r.risk_segment) for r in table.figures().collect()}
    assert counts == {c: (4 if c == 5 else 2, 60.0, "medium_risk") for c in [*range(100), None]}
    assert table.figures(figures([5, 6])).count() == 2


def test_profiles_loaded_while_a_stream_runs_count_from_the_next_batch_on(spark, store, tmp_path):
    arrivals, sink = str(tmp_path / "arrivals"), FolderSink(str(tmp_path / "messages"))

    def arrive(offset, customer):
        value = json.dumps({"event_id": str(offset), "customer_id": customer, "risk_assessment_score": 80.0}).encode()
        spark.createDataFrame([(b"k", bytearray(value), LOOKUP_TOPIC, 0, offset, datetime(2024, 3, 4), 0)], TOPIC_RECORD).write.mode("append").parquet(arrivals)
        stream = spark.readStream.schema(TOPIC_RECORD).parquet(arrivals)
        root = store.table.root
        jobs.lookup_customer_risk(stream, root, str(tmp_path / "figures"), sink, str(tmp_path / "checkpoint"), streams.AVAILABLE_NOW).awaitTermination()

    arrive(1, 7)
    arrive(2, 5000)  # not in the store yet
    store.load(writes(spark, ("customer:7", profile("Affluent")), ("customer:5000", profile("New"))))
    arrive(3, 7)
    arrive(4, 5000)
    sent = [(r.batch, r.key, json.loads(r.value)) for r in spark.read.parquet(sink.path).collect()]
    last = {(k, v["customer_segment"]): v["applications_count"] for _, k, v in sorted(sent, key=lambda s: s[0])}
    assert last == {("7", "Mass"): 1, ("7", "Affluent"): 1, ("5000", "New"): 1}


def test_profile_lookup_finds_each_customer_with_a_readable_profile(spark):
    folder = tables_dir("sf0.001")
    latest = {}
    for w in sorted(spark.read.parquet(f"{folder}/profile_writes.parquet").collect(), key=lambda w: (w.written_at, w.write_seq)):
        latest[w.key] = w.data
    wanted = {r.customer_id for r in spark.read.parquet(f"{folder}/loan_applications.parquet").select("customer_id").distinct().collect()}

    def segment(text):
        try:
            found = json.loads(text or "")
        except ValueError:
            return None
        return (found.get("customer_segment"), found["credit_product_count"]) if isinstance(found, dict) else None

    expected = {c: segment(latest.get(f"customer:{c}")) for c in wanted if c is not None}
    found = {r.customer_id: json.loads(r.customer_profile) for r in unify.profile_lookup(spark, folder).collect()}
    assert {c: (p.get("customer_segment"), p.get("credit_product_count")) for c, p in found.items()} == {c: v for c, v in expected.items() if v}
