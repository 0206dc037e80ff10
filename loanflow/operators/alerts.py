"""Row-level alert rules over enriched applications.

Both rules are narrow transformations (filter and project): they never
shuffle, so they run at the speed of the scan on tables and add no state on
streams. Thresholds compare the stored FLOAT widened exactly to double against
a double constant; a null in a compared field makes that comparison false.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanflow.functions.scoring import as_double
from loanflow.operators.enrich import profile_field


@dataclass(frozen=True)
class RiskRule:
    """High risk score, large amount and an indebted applicant, all required."""

    risk_score_above: float = 65.0
    amount_above: float = 50000.0
    debt_to_income_above: float = 0.4

    def risky_application(self) -> Column:
        score = as_double("risk_assessment_score") > F.lit(float(self.risk_score_above))
        return score & (as_double("requested_amount") > F.lit(float(self.amount_above)))

    def indebted_applicant(self) -> Column:
        ratio = as_double(profile_field("financial_profile.debt_to_income_ratio"))
        return ratio > F.lit(float(self.debt_to_income_above))

    def condition(self) -> Column:
        # A plain conjunction: each part can then filter its own side of a join, down to the scan.
        return self.risky_application() & self.indebted_applicant()


@dataclass(frozen=True)
class FraudRule:
    """Weak identity check, very fast completion, or a failed or flagged check."""

    identity_score_below: float = 0.5
    completion_seconds_below: int = 110
    flagged_results: tuple[str, ...] = ("FLAG", "FAIL")

    def condition(self) -> Column:
        weak_identity = as_double("identity_verification_score") < F.lit(
            float(self.identity_score_below)
        )
        too_fast = F.col("application_completion_time") < F.lit(int(self.completion_seconds_below))
        flagged = F.col("fraud_check_result").isin(*self.flagged_results)
        return (
            F.coalesce(weak_identity, F.lit(False))
            | F.coalesce(too_fast, F.lit(False))
            | F.coalesce(flagged, F.lit(False))
        )


def risk_alerts(enriched: DataFrame, rule: RiskRule = RiskRule()) -> DataFrame:
    """Applications that pass the risk rule, with the figures that triggered it."""
    return enriched.where(rule.condition()).select(
        "event_id",
        "timestamp",
        profile_field("risk_category").alias("risk_category"),
        "automated_decision",
        "risk_assessment_score",
        profile_field("financial_profile.credit_score").alias("credit_score"),
        "requested_amount",
        profile_field("financial_profile.debt_to_income_ratio").alias("debt_to_income_ratio"),
    )


def fraud_alerts(enriched: DataFrame, rule: FraudRule = FraudRule()) -> DataFrame:
    """Applications that pass the fraud rule; customer_id is the profile's."""
    return enriched.where(rule.condition()).select(
        "event_id",
        "timestamp",
        "fraud_check_result",
        "identity_verification_score",
        "device_fingerprint",
        "ip_address",
        profile_field("customer_id").alias("customer_id"),
        "geo_location",
        "application_completion_time",
    )
