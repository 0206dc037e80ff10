"""Joining applications to customer profiles, and lifting profile fields.

Every analytic reads one enriched shape: the application's own columns plus the
profile nested as ``customer_profile``. Applications arriving on the embedded
topic already carry it; landed applications get it from the profile table here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_COLUMN = "customer_profile"


def nest_profile(profiles: DataFrame, key: str = "customer_id") -> DataFrame:
    """(key, customer_profile) with every profile column inside the struct.

    Later selections of single leaves are pruned back to the Parquet scan, so
    nesting costs nothing for the columns a job does not read.
    """
    return profiles.select(
        F.col(key).alias("__profile_key"),
        F.struct(*[F.col(c) for c in profiles.columns]).alias(PROFILE_COLUMN),
    )


def enrich_applications(applications: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inner equi-join of applications to profiles on customer_id.

    Null or unknown ids drop out; every application row is kept, repeats
    included. No join hint: Catalyst broadcasts the pruned profile side only
    when its estimated size is under the broadcast threshold, and otherwise
    plans a shuffle join whose skewed partitions (one customer may own a large
    share of all applications) adaptive execution splits at run time.
    """
    nested = nest_profile(profiles)
    joined = applications.join(
        nested, applications["customer_id"] == nested["__profile_key"], "inner"
    )
    return joined.drop("__profile_key")


PROFILE_FIELD_PATHS = [
    ("customer_id", "customer_id"),
    ("customer_segment", "customer_segment"),
    ("risk_category", "risk_category"),
    ("churn_risk_score", "churn_risk_score"),
    ("employment_type", "financial_profile.employment_type"),
    ("credit_score", "financial_profile.credit_score"),
    ("debt_to_income_ratio", "financial_profile.debt_to_income_ratio"),
    ("investment_risk_score", "behavioral_metrics.investment_risk_score"),
]


def project_profile_fields(profiles: DataFrame, prefix: str | None = None) -> DataFrame:
    """The profile fields the analytics read, each named by its leaf.

    ``prefix`` names a struct column holding the profile (for enriched rows);
    a null section yields null leaves.
    """
    base = f"{prefix}." if prefix else ""
    return profiles.select(*[F.col(base + path).alias(name) for name, path in PROFILE_FIELD_PATHS])


def profile_field(path: str) -> F.Column:
    """A field of the nested profile of an enriched row."""
    return F.col(f"{PROFILE_COLUMN}.{path}")
