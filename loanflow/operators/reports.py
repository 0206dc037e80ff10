"""Reporting aggregates over applications and profiles.

Every report is a grouped aggregate Catalyst can split into a partial
(map-side) and a final step, so a hot key (one customer, channel or device
owning a large share of rows) is collapsed inside each task before the
shuffle. Windows run only over already-aggregated rows, whose groups are
bounded by the number of distinct small-domain values (decisions, documents,
dates per customer), never over raw application rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanflow.functions.scoring import (
    approval_rate,
    approval_rate_rounded,
    count_approved,
    floor_time,
    risk_band,
    seconds_between,
    utc_date,
)
from loanflow.operators.alerts import FraudRule, RiskRule
from loanflow.operators.enrich import enrich_applications, profile_field

HOUR_MICROS = 3_600_000_000


def alert_counts_daily(
    enriched: DataFrame, risk: RiskRule = RiskRule(), fraud: FraudRule = FraudRule()
) -> DataFrame:
    """Daily applications, risk alerts and fraud alerts per channel (UTC event date)."""
    return (
        enriched.where(F.col("timestamp").isNotNull())
        .groupBy(utc_date("timestamp").alias("event_date"), "application_channel")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.count_if(risk.condition()).alias("risk_alerts"),
            F.count_if(fraud.condition()).alias("fraud_alerts"),
        )
    )


def customer_alert_summary(
    applications: DataFrame, profiles: DataFrame, risk: RiskRule = RiskRule(), fraud: FraudRule = FraudRule()
) -> DataFrame:
    """Per customer with a profile: volume, alert counts, distinct devices, first and last time, risk band.

    Applications are added up before the join, so it gets one row per customer.
    """
    summed = applications.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count_if(risk.risky_application()).alias("risky"),
        F.count_if(fraud.condition()).alias("fraud_alerts"),
        F.countDistinct("device_fingerprint").alias("distinct_devices"),
        F.min("timestamp").alias("first_application"),
        F.max("timestamp").alias("last_application"),
        F.avg(F.col("risk_assessment_score").cast("double")).alias("avg_risk_score"),
    )
    return enrich_applications(summed, profiles).select(
        "customer_id",
        "applications",
        F.when(risk.indebted_applicant(), F.col("risky")).otherwise(0).alias("risk_alerts"),
        "fraud_alerts",
        "distinct_devices",
        "first_application",
        "last_application",
        "avg_risk_score",
        risk_band("avg_risk_score").alias("risk_segment"),
    )


def application_cube(enriched: DataFrame) -> DataFrame:
    """Counts, approvals and amounts for every subset of channel, purpose and segment.

    ``all_*`` flags tell a subtotal's null apart from a null value.
    """
    rows = enriched.select(
        "application_channel",
        "loan_purpose",
        profile_field("customer_segment").alias("customer_segment"),
        "automated_decision",
        F.col("requested_amount").cast("double").alias("amount"),
    )
    return rows.cube("application_channel", "loan_purpose", "customer_segment").agg(
        (F.grouping("application_channel") == 1).alias("all_channels"),
        (F.grouping("loan_purpose") == 1).alias("all_purposes"),
        (F.grouping("customer_segment") == 1).alias("all_segments"),
        F.count(F.lit(1)).alias("application_count"),
        count_approved().alias("approved_count"),
        F.sum("amount").alias("total_requested_amount"),
    )


def decision_mix_by_channel(applications: DataFrame) -> DataFrame:
    """Share of each automated decision within each channel."""
    counts = applications.groupBy("application_channel", "automated_decision").agg(
        F.count(F.lit(1)).alias("applications")
    )
    per_channel = Window.partitionBy("application_channel")
    return counts.withColumn(
        "share", F.col("applications") / F.sum("applications").over(per_channel)
    )


def _rank_top(df: DataFrame, k: int, order: list, partition: list | None = None) -> DataFrame:
    """Rows ranked 1..k by ``order`` within ``partition``.

    ``row_number() <= k`` lets Spark insert a partial per-task limit before the
    shuffle, so at most k rows per group and task move across the network.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k)


def top_risky_customers(
    applications: DataFrame, profiles: DataFrame, k: int = 10, min_applications: int = 3
) -> DataFrame:
    """Per segment, the k customers with the highest mean risk score (ties: smaller id).

    Applications are added up before the join, so it meets one row per customer.
    """
    added = applications.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("applications"),
        F.sum(F.col("risk_assessment_score").cast("double")).alias("risk"),
        F.count("risk_assessment_score").alias("scored"),
    )
    per_customer = (
        enrich_applications(added, profiles)
        .groupBy(profile_field("customer_segment").alias("customer_segment"), "customer_id")
        .agg(
            F.sum("applications").alias("applications"),
            F.try_divide(F.sum("risk"), F.sum("scored")).alias("avg_risk_score"),
        )
    )
    qualified = per_customer.where(
        (F.col("applications") >= min_applications) & F.col("avg_risk_score").isNotNull()
    )
    ranked = _rank_top(
        qualified,
        k,
        [F.col("avg_risk_score").desc(), F.col("customer_id").asc()],
        ["customer_segment"],
    )
    return ranked.select(
        "customer_segment",
        F.col("rank").cast("int").alias("rank"),
        "customer_id",
        "applications",
        "avg_risk_score",
    )


def top_customers_by_volume(applications: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with most applications (ties: smaller id), profile or not."""
    per_customer = (
        applications.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.sum(F.col("requested_amount").cast("double")).alias("total_requested_amount"),
        )
    )
    order = [F.col("applications").desc(), F.col("customer_id").asc()]
    # A global top-k: each task keeps its own k best before one small final merge.
    top = per_customer.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "customer_id", "applications", "total_requested_amount"
    )


def acquisition_performance(applications: DataFrame) -> DataFrame:
    """Volume, reach and approval rate per marketing campaign and partner referral.

    One scan: each row fans out to its campaign and its referral, if any.
    """
    sources = F.array(
        F.struct(F.lit("campaign").alias("source_type"), F.col("marketing_campaign_id").alias("source_id")),
        F.struct(F.lit("referral").alias("source_type"), F.col("partner_referral_id").alias("source_id")),
    )
    fanned = applications.select(
        F.explode(sources).alias("src"),
        "customer_id",
        "automated_decision",
        F.col("requested_amount").cast("double").alias("amount"),
    ).where(F.col("src.source_id").isNotNull())
    grouped = fanned.groupBy(
        F.col("src.source_type").alias("source_type"), F.col("src.source_id").alias("source_id")
    ).agg(
        F.count(F.lit(1)).alias("applications"),
        F.countDistinct("customer_id").alias("customers"),
        count_approved().alias("approved"),
        F.avg("amount").alias("avg_requested_amount"),
    )
    return grouped.select(
        "source_type",
        "source_id",
        "applications",
        "customers",
        "approved",
        approval_rate_rounded("approved", "applications").alias("approval_rate"),
        "avg_requested_amount",
    )


def _item_share(df: DataFrame, group: str, items: F.Column, item_name: str, count_name: str) -> DataFrame:
    """Per group and item: rows listing the item (once per row) and its share of the group's rows.

    Each row contributes one marker entry (counting the group's rows) plus its
    distinct items, so a single aggregation yields numerators and divisors.
    """
    entries = F.concat(
        F.array(F.struct(F.lit(True).alias("total"), F.lit(None).cast("string").alias("item"))),
        F.transform(
            F.coalesce(F.array_distinct(items), F.array().cast("array<string>")),
            lambda x: F.struct(F.lit(False).alias("total"), x.alias("item")),
        ),
    )
    counted = (
        df.select(F.col(group), F.explode(entries).alias("e"))
        .groupBy(group, "e.total", "e.item")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_group = Window.partitionBy(group)
    divisor = F.max(F.when(F.col("total"), F.col("n"))).over(per_group)
    with_share = counted.withColumn("share", F.col("n") / divisor)
    return with_share.where(~F.col("total")).select(
        group, F.col("item").alias(item_name), F.col("n").alias(count_name), "share"
    )


def missing_documents_by_purpose(applications: DataFrame) -> DataFrame:
    """How often each document is missing, per loan purpose."""
    return _item_share(
        applications, "loan_purpose", F.col("missing_documents"), "document", "applications_missing"
    )


def merchant_category_mix(profiles: DataFrame) -> DataFrame:
    """Which merchant categories each segment's customers list, and their share."""
    return _item_share(
        profiles,
        "customer_segment",
        F.col("behavioral_metrics.frequent_merchant_categories"),
        "category",
        "customers",
    )


def verification_outcomes(applications: DataFrame) -> DataFrame:
    """Applications by employment verification, income verification and decision."""
    return applications.groupBy(
        "employment_verification_status", "income_verification_status", "automated_decision"
    ).agg(F.count(F.lit(1)).alias("applications"))


def collateral_coverage(applications: DataFrame) -> DataFrame:
    """Collateral value over requested amount, per purpose and collateral type."""
    amount = F.col("requested_amount").cast("double")
    value = F.col("collateral_value").cast("double")
    coverage = F.when(value.isNotNull() & amount.isNotNull() & (amount > 0), value / amount)
    return applications.groupBy("loan_purpose", "collateral_type").agg(
        F.count(F.lit(1)).alias("applications"),
        F.count("collateral_value").alias("valued"),
        F.avg(coverage).alias("avg_coverage"),
    )


def late_arrival_report(applications: DataFrame, late_after_seconds: float = 60.0) -> DataFrame:
    """Arrival lag behind event time per UTC hour and channel."""
    lag = seconds_between("ingested_at", "timestamp")
    rows = applications.where(F.col("timestamp").isNotNull()).select(
        floor_time("timestamp", HOUR_MICROS).alias("hour_start"),
        "application_channel",
        lag.alias("lag"),
    )
    grouped = rows.groupBy("hour_start", "application_channel").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") > F.lit(float(late_after_seconds))).alias("late_rows"),
        F.max("lag").alias("max_lag_seconds"),
    )
    return grouped.withColumn("late_share", F.col("late_rows") / F.col("rows"))


def customer_application_summary(applications: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per profile: count, first and last time, total amount, latest decision."""
    latest_key = F.when(
        F.col("timestamp").isNotNull(), F.struct(F.col("timestamp"), F.col("event_id"))
    )
    per_customer = (
        applications.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.min("timestamp").alias("first_application"),
            F.max("timestamp").alias("last_application"),
            F.sum(F.col("requested_amount").cast("double")).alias("total_requested_amount"),
            F.max_by("automated_decision", latest_key).alias("last_decision"),
        )
    )
    joined = profiles.select("customer_id", "customer_segment").join(
        per_customer, "customer_id", "left"
    )
    return joined.select(
        "customer_id",
        "customer_segment",
        F.coalesce(F.col("applications"), F.lit(0)).cast("long").alias("applications"),
        "first_application",
        "last_application",
        "total_requested_amount",
        "last_decision",
    )


def risk_segment_daily(applications: DataFrame) -> DataFrame:
    """Each customer's daily risk band, flagged when it differs from the previous active day."""
    daily = (
        applications.where(F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("customer_id", utc_date("timestamp").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.avg(F.col("risk_assessment_score").cast("double")).alias("avg_risk_score"),
        )
        .withColumn("risk_segment", risk_band("avg_risk_score"))
    )
    # Groups hold one row per active day of a customer: bounded by the time span.
    by_customer = Window.partitionBy("customer_id").orderBy("event_date")
    previous = F.lag("risk_segment").over(by_customer)
    return daily.withColumn("changed", F.when(previous.isNotNull(), previous != F.col("risk_segment")))


def pricing_by_credit_band(enriched: DataFrame, band_width: int = 50) -> DataFrame:
    """Interest rates, amounts and approvals per credit-score band and purpose."""
    score = profile_field("financial_profile.credit_score")
    band = (score - F.pmod(score, F.lit(band_width))).cast("int")
    rows = enriched.select(
        band.alias("credit_band"),
        "loan_purpose",
        F.col("proposed_interest_rate").cast("double").alias("rate"),
        F.col("requested_amount").cast("double").alias("amount"),
        "automated_decision",
    )
    grouped = rows.groupBy("credit_band", "loan_purpose").agg(
        F.count(F.lit(1)).alias("applications"),
        F.avg("rate").alias("avg_interest_rate"),
        F.avg("amount").alias("avg_requested_amount"),
        count_approved().alias("approved"),
    )
    return grouped.select(
        "credit_band",
        "loan_purpose",
        "applications",
        "avg_interest_rate",
        "avg_requested_amount",
        approval_rate_rounded("approved", "applications").alias("approval_rate"),
    )


def cosigner_approval(applications: DataFrame) -> DataFrame:
    """Approval rates with and without a cosigner, per loan purpose."""
    grouped = applications.groupBy("cosigner_present", "loan_purpose").agg(
        F.count(F.lit(1)).alias("applications"), count_approved().alias("approved")
    )
    return grouped.withColumn("approval_rate", approval_rate("approved", "applications"))


def approval_rate_by_channel(applications: DataFrame) -> DataFrame:
    """Approval rate per channel, unrounded and rounded half-up to two places."""
    grouped = applications.groupBy("application_channel").agg(
        F.count(F.lit(1)).alias("total"), count_approved().alias("approved")
    )
    return grouped.select(
        "application_channel",
        "total",
        "approved",
        approval_rate("approved", "total").alias("rate"),
        approval_rate_rounded("approved", "total").alias("rate_rounded"),
    )
