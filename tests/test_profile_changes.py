"""Changed profile fields over made-up store writes, and customers numbered alike however they are partitioned."""

from __future__ import annotations

from loanflow.operators.generate import generate_applications
from loanflow.operators.history import profile_diff


def test_values_compare_as_parsed_json(spark):
    texts = ['{"a": {"x": 1, "y": "1.0"}, "b": 5, "c": 1}', '{"c": 1.0, "b": "5", "a": {"y": "1.0", "x": 1e0}}', '{"b": "5", "a": {"y": "1", "x": 1}, "c": 1, "d": null}', "[1]"]
    writes = spark.createDataFrame([("k", i, t) for i, t in enumerate(texts)], "key string, write_seq long, data string")
    rows = profile_diff(writes.selectExpr("*", "timestamp_seconds(write_seq) as written_at")).orderBy("write_seq").collect()
    assert [r.changed_fields for r in rows] == [["b"], ["a"], None]


def test_numbers_compare_by_value_however_they_are_written(spark):
    texts = ['{"a": 1e10, "b": [0.1, -2], "c": 1e-7, "d": 12345678901234567, "e": "1e1"}', '{"a": 10000000000, "b": [1e-1, -2.0], "c": 0.0000001, "d": 12345678901234568, "e": "10"}']
    writes = spark.createDataFrame([("k", i, t) for i, t in enumerate(texts)], "key string, write_seq long, data string")
    assert profile_diff(writes.selectExpr("*", "timestamp_seconds(write_seq) as written_at")).first().changed_fields == ["d", "e"]


def test_generated_rows_do_not_depend_on_partitions(spark):
    profiles = spark.range(100).selectExpr("id * 7 as customer_id")
    made = [sorted(generate_applications(spark, p, 200).select("event_id", "customer_id").collect()) for p in (profiles, profiles.repartition(13))]
    assert made[0] == made[1] and len(made[0]) == 200
