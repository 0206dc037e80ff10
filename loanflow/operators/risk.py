"""Per-customer risk figures.

The roll-up is kept as mergeable partial sums (counts and sums), from which the
means, rates and bands follow. That one representation serves a single table
scan, a cumulative stream and an incremental upsert of daily increments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanflow.functions.scoring import approval_rate_rounded, is_approved, risk_band
from loanflow.operators.enrich import enrich_applications, profile_field

RISK_KEYS = ["customer_id", "customer_segment", "employment_type", "loan_purpose"]

# (output mean, source column) pairs of customer_risk, in output order.
RISK_MEANS = [
    ("avg_risk_score", "risk_assessment_score"),
    ("avg_credit_score", "credit_score"),
    ("avg_requested_amount", "requested_amount"),
    ("avg_investment_risk", "investment_risk_score"),
    ("avg_churn_risk", "churn_risk_score"),
]

CUSTOMER_RISK_COLUMNS = RISK_KEYS + [
    "applications_count",
    *[m for m, _ in RISK_MEANS],
    "approval_rate",
    "risk_segment",
]


def risk_inputs(enriched: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """The keys and measures customer risk reads from an enriched row."""
    return enriched.select(
        *(extra_keys or []),
        F.col("customer_id"),
        profile_field("customer_segment").alias("customer_segment"),
        profile_field("financial_profile.employment_type").alias("employment_type"),
        F.col("loan_purpose"),
        F.col("risk_assessment_score").cast("double").alias("risk_assessment_score"),
        profile_field("financial_profile.credit_score").cast("double").alias("credit_score"),
        F.col("requested_amount").cast("double").alias("requested_amount"),
        profile_field("behavioral_metrics.investment_risk_score")
        .cast("double")
        .alias("investment_risk_score"),
        profile_field("churn_risk_score").cast("double").alias("churn_risk_score"),
        F.col("automated_decision"),
    )


def risk_partials(enriched: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Mergeable per-group partial figures: row count, approvals, sums and counts.

    ``extra_keys`` split the groups further (for example per source record).
    """
    inputs = risk_inputs(enriched, extra_keys)
    aggs = [F.count(F.lit(1)).alias("applications_count"), F.count_if(is_approved()).alias("approved")]
    for _, src in RISK_MEANS:
        aggs.append(F.sum(src).alias(f"sum_{src}"))
        aggs.append(F.count(src).alias(f"n_{src}"))
    return inputs.groupBy(*(extra_keys or []), *RISK_KEYS).agg(*aggs)


def merge_partials(partials: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Add up partial figures that share a key (null is a key value)."""
    keys = [*(extra_keys or []), *RISK_KEYS]
    measure_cols = [c for c in partials.columns if c not in keys]
    return partials.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in measure_cols])


def finish_risk(partials: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Means, rounded approval rate and risk band from partial figures."""
    means = [
        F.try_divide(F.col(f"sum_{src}"), F.col(f"n_{src}").cast("double")).alias(name)
        for name, src in RISK_MEANS
    ]
    return partials.select(
        *(extra_keys or []),
        *RISK_KEYS,
        F.col("applications_count").cast("long").alias("applications_count"),
        *means,
        approval_rate_rounded("approved", "applications_count").alias("approval_rate"),
    ).withColumn("risk_segment", risk_band("avg_risk_score"))


def customer_risk(enriched: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Risk profile per customer, segment, employment type and loan purpose.

    ``extra_keys`` score finer groups (for example each source record on its
    own); they are not part of the output.
    """
    keys = extra_keys or []
    return finish_risk(risk_partials(enriched, keys), keys).select(*CUSTOMER_RISK_COLUMNS)


def risk_partials_by_join(applications: DataFrame, profiles: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """``risk_partials`` of applications and profiles that are not joined yet.

    Applications are added up per customer and purpose first. However many of
    them one customer owns, only a few rows per customer reach the join.
    """
    measured = ["risk_assessment_score", "requested_amount"]
    aggs = [F.count(F.lit(1)).alias("applications_count"), F.count_if(is_approved()).alias("approved")]
    for name in measured:
        aggs += [F.sum(F.col(name).cast("double")).alias(f"sum_{name}"), F.count(name).alias(f"n_{name}")]
    joined = enrich_applications(applications.groupBy(*(extra_keys or []), "customer_id", "loan_purpose").agg(*aggs), profiles)

    figures = ["applications_count", "approved", *(f"{part}_{name}" for name in measured for part in ("sum", "n"))]
    of_profile = {
        "credit_score": "financial_profile.credit_score",
        "investment_risk_score": "behavioral_metrics.investment_risk_score",
        "churn_risk_score": "churn_risk_score",
    }
    repeated = []
    for name, path in of_profile.items():
        value, times = profile_field(path).cast("double"), F.col("applications_count")
        repeated += [(value * times).alias(f"sum_{name}"), F.when(value.isNotNull(), times).otherwise(0).alias(f"n_{name}")]
    partials = joined.select(
        *(extra_keys or []),
        "customer_id",
        profile_field("customer_segment").alias("customer_segment"),
        profile_field("financial_profile.employment_type").alias("employment_type"),
        "loan_purpose",
        *figures,
        *repeated,
    )
    return merge_partials(partials, extra_keys)


def customer_risk_by_join(applications: DataFrame, profiles: DataFrame) -> DataFrame:
    """``customer_risk`` of applications and profiles that are not joined yet."""
    return finish_risk(risk_partials_by_join(applications, profiles)).select(*CUSTOMER_RISK_COLUMNS)


def risk_segment(applications: DataFrame) -> DataFrame:
    """Each customer's mean risk score and risk band; null customer is one row."""
    return (
        applications.groupBy("customer_id")
        .agg(F.avg(F.col("risk_assessment_score").cast("double")).alias("avg_risk_score"))
        .withColumn("risk_segment", risk_band("avg_risk_score"))
    )


def distinct_customers(applications: DataFrame) -> DataFrame:
    """The distinct customer ids among applications, null included: input to profile lookup."""
    return applications.select("customer_id").distinct()
