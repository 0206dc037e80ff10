"""Validation of landed rows against the source domains of the fields the analytics read.

Rules are column predicates evaluated in one pass; each failing rule of a row
yields one violation row. A rule fails when its value is null or out of domain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanflow.model import (
    APPLICATION_CHANNELS,
    CUSTOMER_SEGMENTS,
    DECISIONS,
    EMPLOYMENT_TYPES,
    FRAUD_CHECK_RESULTS,
)


def _between(c: Column, lo: float, hi: float) -> Column:
    return c.isNotNull() & (c >= F.lit(lo)) & (c <= F.lit(hi))


def _rounded(c: Column, places: int = 2) -> Column:
    return F.round(c.cast("double"), places)


def _in_domain(c: Column, values: list[str]) -> Column:
    return c.isNotNull() & c.isin(*values)


def application_rules() -> list[tuple[str, Column]]:
    """(rule, passes) pairs for landed applications; case and spaces matter."""
    return [
        ("customer_present", F.col("customer_id").isNotNull()),
        ("time_present", F.col("timestamp").isNotNull()),
        ("amount_range", _between(F.col("requested_amount").cast("double"), 5000.0, 500000.0)),
        ("risk_range", _between(F.col("risk_assessment_score").cast("double"), 1.0, 100.0)),
        ("identity_range", _between(_rounded(F.col("identity_verification_score")), 0.10, 1.00)),
        ("channel_domain", _in_domain(F.col("application_channel"), APPLICATION_CHANNELS)),
        ("decision_domain", _in_domain(F.col("automated_decision"), DECISIONS)),
        ("fraud_domain", _in_domain(F.col("fraud_check_result"), FRAUD_CHECK_RESULTS)),
    ]


def profile_rules() -> list[tuple[str, Column]]:
    """(rule, passes) pairs for customer profiles; a null section fails its rules."""
    fin = "financial_profile"
    return [
        ("credit_score_range", _between(F.col(f"{fin}.credit_score"), 300, 850)),
        ("dti_range", _between(_rounded(F.col(f"{fin}.debt_to_income_ratio")), 0.10, 0.60)),
        ("segment_domain", _in_domain(F.col("customer_segment"), CUSTOMER_SEGMENTS)),
        ("churn_range", _between(F.col("churn_risk_score").cast("double"), 0.0, 1.0)),
        ("age_range", _between(F.col("age"), 18, 90)),
        ("employment_domain", _in_domain(F.col(f"{fin}.employment_type"), EMPLOYMENT_TYPES)),
    ]


def violations(df: DataFrame, rules: list[tuple[str, Column]], ids: list[str]) -> DataFrame:
    """One row per input row and failed rule: the id columns and the rule name."""
    failed = F.filter(
        F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in rules]),
        lambda x: x.isNotNull(),
    )
    return df.select(*ids, F.explode(failed).alias("rule"))


def application_violations(applications: DataFrame) -> DataFrame:
    """Violations per (event_id, ingested_at, rule); exact copies give one row."""
    return violations(applications, application_rules(), ["event_id", "ingested_at"]).dropDuplicates()


def profile_violations(profiles: DataFrame) -> DataFrame:
    """Violations per (customer_id, rule)."""
    return violations(profiles, profile_rules(), ["customer_id"])
