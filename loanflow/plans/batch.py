"""Batch jobs over the landed tables.

Each job takes a session and the folder holding the tables and returns the
result DataFrame, lazily. Jobs whose result is meant to be kept write it
(see ``loanflow.plans.stored``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.model import EMBEDDED_TOPIC
from loanflow.operators import alerts, drift, fraud, generate, history, late_data, reports, risk, sketches, windows
from loanflow.operators.enrich import enrich_applications, project_profile_fields
from loanflow.sources import messages, profile_store, tables


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_applications(tables.applications(spark, folder), tables.profiles(spark, folder))


def customer_risk(spark: SparkSession, folder: str) -> DataFrame:
    """How risky is each customer, per segment, employment type and loan purpose."""
    return risk.customer_risk_by_join(tables.applications(spark, folder), tables.profiles(spark, folder))


def risk_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """High-risk applications: high score, large amount, indebted applicant."""
    return alerts.risk_alerts(_enriched(spark, folder))


def fraud_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Applications that look fraudulent."""
    return alerts.fraud_alerts(_enriched(spark, folder))


def application_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Application volume, amount and approvals per sliding minute and channel."""
    return windows.flatten_window(windows.application_stats(tables.applications(spark, folder)))


def segment_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Applications, credit quality and amounts per sliding minute, segment and purpose."""
    return windows.flatten_window(windows.segment_analysis(_enriched(spark, folder)))


def channel_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Completion time, attempts and approval rate per 30-second window and channel."""
    return windows.flatten_window(windows.channel_metrics(tables.applications(spark, folder)))


def approval_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Approval rate per channel, unrounded and rounded."""
    return reports.approval_rate_by_channel(tables.applications(spark, folder))


def risk_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's risk band by mean risk score."""
    return risk.risk_segment(tables.applications(spark, folder))


def distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers among applications."""
    return risk.distinct_customers(tables.applications(spark, folder))


def project_profile_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    """The profile fields the analytics use, lifted out of the profile sections."""
    return project_profile_fields(tables.profiles(spark, folder))


def alert_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily applications and alerts per channel."""
    return reports.alert_counts_daily(_enriched(spark, folder))


def customer_alert_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer volume, alerts, devices and risk band."""
    return reports.customer_alert_summary(tables.applications(spark, folder), tables.profiles(spark, folder))


def application_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and amounts for every combination of channel, purpose and segment."""
    return reports.application_cube(_enriched(spark, folder))


def decision_mix_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each decision within each channel."""
    return reports.decision_mix_by_channel(tables.applications(spark, folder))


def top_risky_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Riskiest customers per segment."""
    return reports.top_risky_customers(tables.applications(spark, folder), tables.profiles(spark, folder))


def top_customers_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Customers filing the most applications."""
    return reports.top_customers_by_volume(tables.applications(spark, folder))


def acquisition_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, reach and approval rate per campaign and referral."""
    return reports.acquisition_performance(tables.applications(spark, folder))


def missing_documents_by_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is missing per purpose."""
    return reports.missing_documents_by_purpose(tables.applications(spark, folder))


def verification_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Applications by verification outcomes and decision."""
    return reports.verification_outcomes(tables.applications(spark, folder))


def merchant_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant categories per customer segment."""
    return reports.merchant_category_mix(tables.profiles(spark, folder))


def collateral_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Collateral coverage per purpose and collateral type."""
    return reports.collateral_coverage(tables.applications(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival lag per hour and channel."""
    return reports.late_arrival_report(tables.applications(spark, folder))


def customer_application_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per customer profile."""
    return reports.customer_application_summary(
        tables.applications(spark, folder), tables.profiles(spark, folder)
    )


def risk_segment_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily risk band per customer with change flags."""
    return reports.risk_segment_daily(tables.applications(spark, folder))


def pricing_by_credit_band(spark: SparkSession, folder: str) -> DataFrame:
    """Rates, amounts and approvals per credit band and purpose."""
    return reports.pricing_by_credit_band(_enriched(spark, folder))


def cosigner_approval(spark: SparkSession, folder: str) -> DataFrame:
    """Approval with and without cosigner per purpose."""
    return reports.cosigner_approval(tables.applications(spark, folder))


def shared_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Device fingerprints used by more than one customer."""
    return fraud.shared_devices(tables.applications(spark, folder))


def ip_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """IP addresses filing bursts of applications within ten minutes."""
    return fraud.ip_bursts(tables.applications(spark, folder))


def repeat_applicants(spark: SparkSession, folder: str) -> DataFrame:
    """Applications filed within a day of the same customer's previous one."""
    return fraud.repeat_applicants(tables.applications(spark, folder))


def fraud_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Customers connected through shared devices or IP addresses."""
    return fraud.fraud_rings(tables.applications(spark, folder))


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per hour and channel."""
    return sketches.approx_distinct_customers(tables.applications(spark, folder))


def amount_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of requested amounts per purpose."""
    return sketches.amount_percentiles(tables.applications(spark, folder))


def frequent_ips_approx(spark: SparkSession, folder: str) -> DataFrame:
    """IP addresses behind at least 0.1% of applications."""
    apps = tables.applications(spark, folder)
    return sketches.frequent_items(apps, "ip_address", support=0.001)


def profile_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Fields each profile-store write changed against the previous write of its key."""
    return history.profile_diff(tables.profile_writes(spark, folder))


def enrich_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Applications with the profile version in force at their event time."""
    return history.enrich_as_of(tables.applications(spark, folder), tables.profile_writes(spark, folder))


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Applications decoded from the embedded topic's record values."""
    recs = tables.messages(spark, folder).where(F.col("topic") == F.lit(EMBEDDED_TOPIC))
    return messages.decode_applications(recs, embedded_profile=True)


def land_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Applications from every topic record that can land."""
    return messages.land_applications(tables.messages(spark, folder), embedded_profile=True)


def profile_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every profile of the store (last write per key) decoded into profile columns."""
    store = profile_store.latest_writes(tables.profile_writes(spark, folder))
    return profile_store.profile_scan(store)


def stream_late_data(spark: SparkSession, folder: str) -> DataFrame:
    """Application rows the one-minute watermark cuts from sliding-minute statistics."""
    return late_data.stream_late_data(tables.applications(spark, folder))


def score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each day's score distributions have moved from the first day's."""
    return drift.score_drift(fraud.one_row_per_event(tables.applications(spark, folder)))


def generate_applications(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Synthetic applications for the stored customers, as many as landed applications."""
    n = tables.applications(spark, folder).count()
    return generate.generate_applications(spark, tables.profiles(spark, folder), n, seed=seed)
