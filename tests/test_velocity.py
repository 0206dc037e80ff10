"""Velocity features at the edges of their time spans, on applications made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

from loanflow.operators.velocity import application_velocity

DAY, SECOND = timedelta(days=1), timedelta(seconds=1)
SCHEMA = "event_id string, timestamp timestamp, customer_id long, device_fingerprint string, ip_address string, requested_amount float"


def test_spans_and_missing_values(spark):
    start = datetime(2024, 3, 4, 10)
    rows = [
        ("a", start, 1, "d", "1.1.1.1", 100.0),
        ("b", start, 1, "d", " 1.1.1.1 ", 50.0),  # at the same time as a, so neither counts for the other
        ("c", start + timedelta(hours=1), 2, "d", "1.1.1.1", None),
        ("d", start + timedelta(hours=1) + SECOND, None, None, "1.1.1.1", 1.0),
        ("e", start + DAY, 1, "d", None, 7.0),  # a and b are exactly 24 hours old
        ("f", start + DAY + SECOND, 1, "d", None, 7.0),
        ("g", None, 1, "d", "1.1.1.1", 7.0),
    ]
    found = {r.event_id: tuple(r)[2:] for r in application_velocity(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {
        "a": (0, 0.0, 0, 0, 0),
        "b": (0, 0.0, 0, 0, 0),
        "c": (0, 0.0, 2, 1, 2),
        "d": (None, None, None, None, 1),
        "e": (2, 150.0, 3, 2, None),
        "f": (1, 7.0, 2, 2, None),
    }


def test_counts_follow_every_span_in_few_shuffles(spark):
    import random

    dice, start = random.Random(5), datetime(2024, 3, 4)
    pick = lambda *values: dice.choice(values)
    rows = [  # times on a grid of hours, so that many are equal or exactly a day apart
        (f"e{i}", start + timedelta(hours=dice.randrange(80)), pick(1, 2, 3, 4, None), pick("a", "b", "c", None), pick("x", "y", None), pick(1.0, 2.5, None))
        for i in range(150)
    ]
    result = application_velocity(spark.createDataFrame(rows, SCHEMA))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3  # one for each kind of key

    def expected(at, customer, device, address):
        before = [r for r in rows if at - DAY <= r[1] < at]
        own = [r for r in before if r[2] == customer]
        same = [r for r in before if r[3] == device]
        return (
            *((len(own), sum(r[5] or 0.0 for r in own)) if customer else (None, None)),
            *((len(same), len({r[2] for r in same} - {None})) if device else (None, None)),
            sum(r[4] == address and r[1] >= at - timedelta(hours=1) for r in before) if address else None,
        )

    assert {r.event_id: tuple(r)[2:] for r in result.collect()} == {r[0]: expected(*r[1:5]) for r in rows}
