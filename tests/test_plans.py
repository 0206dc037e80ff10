"""Physical plans: analytics stay in the JVM and read only the columns they use."""

from __future__ import annotations

import contextlib
import io

import pytest

from loanflow.plans import batch
from tests.conftest import tables_dir

ANALYTICS = [
    batch.customer_risk,
    batch.risk_alerts,
    batch.fraud_alerts,
    batch.application_stats,
    batch.segment_analysis,
    batch.channel_metrics,
    batch.application_cube,
    batch.repeat_applicants,
    batch.enrich_as_of,
    batch.stream_late_data,
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", ANALYTICS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, tables_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_risk_alerts_read_only_used_profile_leaves(spark):
    df = batch.risk_alerts(spark, tables_dir("sf0.001"))
    plan = _plan(df)
    assert "financial_profile:struct<credit_score:int,debt_to_income_ratio:float>" in plan
    for column in ("risk_assessment_score", "requested_amount"):
        assert f"GreaterThan({column}" in plan
    assert "behavioral_metrics" not in plan
    assert "address" not in plan


def test_customer_risk_adds_up_before_the_join(spark):
    plan = _plan(batch.customer_risk(spark, tables_dir("sf0.001")))
    below_join = plan[plan.index("Join") :]
    assert "partial_sum(cast(requested_amount" in below_join


def test_frequent_ips_read_the_table_once(spark):
    result = batch.frequent_ips_approx(spark, tables_dir("sf0.001"))
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("MapInPandas") == 1
    assert "ReusedExchange" in final
