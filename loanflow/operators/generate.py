"""Synthetic loan applications for existing customers, at any size.

Every value is a column expression over ``xxhash64(seed, row, field)``, so a
row's content depends only on the seed and its row number: the same call gives
the same table on any cluster and any partitioning. Rows are produced on the
executors by ``spark.range``; nothing is built on the driver.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanflow.model import (
    APPLICATION_CHANNELS,
    BROWSER_LANGUAGES,
    COLLATERAL_TYPES,
    DECISIONS,
    DEVICE_TYPES,
    EVENT_FIELDS,
    FRAUD_CHECK_RESULTS,
    LOAN_PURPOSES,
    LOAN_TERMS_MONTHS,
    REQUIRED_DOCUMENTS,
    VERIFICATION_STATUSES,
)
from loanflow.session import checkpoint_root

# User-agent templates of the application front ends; the version is filled in per row.
USER_AGENT_TEMPLATES = [
    "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) LoanApp/{v}",
    "Mozilla/5.0 (Macintosh; Intel Mac OS X 13_4) AppleWebKit/537.36 (KHTML, like Gecko) LoanApp/{v}",
    "Mozilla/5.0 (X11; Linux x86_64) AppleWebKit/537.36 (KHTML, like Gecko) LoanApp/{v}",
    "Mozilla/5.0 (iPhone; CPU iPhone OS 17_0 like Mac OS X) AppleWebKit/605.1.15 LoanApp/{v}",
    "Mozilla/5.0 (Linux; Android 14) AppleWebKit/537.36 (KHTML, like Gecko) LoanApp/{v} (in-app webview)",
]


class _Draw:
    """Deterministic draws for one row: each field hashes (seed, row, field name)."""

    def __init__(self, seed: int, row: Column):
        self.seed = seed
        self.row = row

    def h(self, field: str) -> Column:
        return F.abs(F.xxhash64(F.lit(self.seed), self.row, F.lit(field)) % F.lit(1 << 62))

    def num(self, field: str, lo: int, hi: int) -> Column:
        return (F.lit(lo) + F.pmod(self.h(field), F.lit(hi - lo + 1))).cast("int")

    def cents(self, field: str, lo: float, hi: float) -> Column:
        lo_c, hi_c = round(lo * 100), round(hi * 100)
        return ((F.lit(lo_c) + F.pmod(self.h(field), F.lit(hi_c - lo_c + 1))) / F.lit(100.0)).cast("float")

    def pick(self, field: str, values: list) -> Column:
        arr = F.array(*[F.lit(v) for v in values])
        return F.element_at(arr, (F.pmod(self.h(field), F.lit(len(values))) + 1).cast("int"))

    def chance(self, field: str, percent: int) -> Column:
        return F.pmod(self.h(field), F.lit(100)) < F.lit(percent)

    def hex_digits(self, field: str, digits: int) -> Column:
        return F.lower(F.lpad(F.hex(F.pmod(self.h(field), F.lit(16**digits))), digits, "0"))

    def uuid(self, field: str, tail: Column | None = None) -> Column:
        last = F.lower(F.lpad(F.hex(tail), 12, "0")) if tail is not None else self.hex_digits(field + "5", 12)
        return F.concat_ws(
            "-",
            self.hex_digits(field + "1", 8),
            self.hex_digits(field + "2", 4),
            F.concat(F.lit("4"), self.hex_digits(field + "3", 3)),
            F.concat(
                F.lower(F.hex(F.lit(8) + F.pmod(self.h(field + "4"), F.lit(4)))),
                self.hex_digits(field + "6", 3),
            ),
            last,
        )


def _indexed_customers(profiles: DataFrame) -> DataFrame:
    """(idx, customer_id) with dense indexes 0..n-1 in order of customer_id, however the profiles are partitioned.

    Ids are numbered within range partitions; only one count per partition is
    added up in order.
    """
    checkpoint_root(profiles.sparkSession)
    ids = profiles.select("customer_id").where(F.col("customer_id").isNotNull())
    numbered = (
        ids.repartitionByRange("customer_id")
        .sortWithinPartitions("customer_id")
        .select("customer_id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
        .checkpoint()  # a second run could draw other ranges
    )
    parts = numbered.groupBy("part").agg(F.count("*").alias("size"), F.min("at").alias("first"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    offsets = parts.select("part", (before - F.col("first")).alias("shift"))
    return numbered.join(offsets, "part").select((F.col("at") + F.col("shift")).alias("idx"), "customer_id")


def generate_applications(
    spark: SparkSession,
    profiles: DataFrame,
    n: int,
    seed: int = 42,
    start: datetime = datetime(2024, 3, 4, tzinfo=timezone.utc),
    rate_per_second: float = 2.0,
) -> DataFrame:
    """``n`` applications in the 38-field layout for customers drawn uniformly with replacement."""
    customers = _indexed_customers(profiles)
    n_customers = customers.count()
    if n_customers == 0:
        raise ValueError("no customers to generate applications for")
    row = F.col("id")
    d = _Draw(seed, row)
    start_us = int(start.timestamp() * 1_000_000)
    offset_us = F.floor(
        (row * F.lit(1_000_000) + F.pmod(d.h("time"), F.lit(1_000_000))) / F.lit(float(rate_per_second))
    )
    ts = F.timestamp_micros(F.lit(start_us) + offset_us.cast("long"))
    amount = d.cents("amount", 5000, 500000)
    term = d.pick("term", LOAN_TERMS_MONTHS)
    docs = F.array(*[F.lit(x) for x in REQUIRED_DOCUMENTS])
    missing = F.slice(
        F.concat(docs, docs),
        (F.pmod(d.h("missing_from"), F.lit(len(REQUIRED_DOCUMENTS))) + 1).cast("int"),
        d.num("missing_count", 0, 3),
    )
    utc_day = F.date_from_unix_date(
        ((F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(86_400_000_000))) / F.lit(86_400_000_000)).cast("int")
    )
    user_agent = F.element_at(
        F.array(*[F.lit(t) for t in USER_AGENT_TEMPLATES]),
        (F.pmod(d.h("ua"), F.lit(len(USER_AGENT_TEMPLATES))) + 1).cast("int"),
    )
    version = F.concat(d.num("ua_major", 1, 9).cast("string"), F.lit("."), d.num("ua_minor", 0, 999).cast("string"))
    base = spark.range(0, n).select(
        row.alias("id"),
        F.pmod(d.h("customer"), F.lit(n_customers)).alias("idx"),
        d.uuid("event", tail=row).alias("event_id"),
        ts.alias("timestamp"),
        d.pick("channel", APPLICATION_CHANNELS).alias("application_channel"),
        d.pick("purpose", LOAN_PURPOSES).alias("loan_purpose"),
        amount.alias("requested_amount"),
        term.cast("int").alias("requested_term_months"),
        (d.num("rate", 29, 150) / F.lit(1000.0)).cast("float").alias("proposed_interest_rate"),
        F.when(~d.chance("collateral_none", 20), d.pick("collateral", COLLATERAL_TYPES)).alias("collateral_type"),
        F.when(~d.chance("collateral_value_null", 30), amount * (F.lit(1.2) + d.num("cover", 0, 80) / F.lit(100.0)))
        .cast("float")
        .alias("collateral_value"),
        d.chance("cosigner", 20).alias("cosigner_present"),
        F.when(~d.chance("cosigner_score_null", 80), d.num("cosigner_score", 600, 850)).alias("cosigner_credit_score"),
        (amount / term * (F.lit(1.1) + d.num("payment", 0, 20) / F.lit(100.0))).cast("float").alias("monthly_payment"),
        d.cents("dti_after", 0.2, 0.8).alias("debt_to_income_ratio_after_loan"),
        d.cents("app_score", 300, 850).alias("application_score"),
        d.cents("risk", 1, 100).alias("risk_assessment_score"),
        d.pick("decision", DECISIONS).alias("automated_decision"),
        docs.alias("required_documents"),
        missing.alias("missing_documents"),
        F.lit(True).alias("credit_check_consent"),
        d.pick("employment_verification", VERIFICATION_STATUSES).alias("employment_verification_status"),
        d.pick("income_verification", VERIFICATION_STATUSES).alias("income_verification_status"),
        d.cents("identity", 0.1, 1.0).alias("identity_verification_score"),
        d.pick("fraud", FRAUD_CHECK_RESULTS).alias("fraud_check_result"),
        d.uuid("device").alias("device_fingerprint"),
        F.concat_ws(".", *[d.num(f"ip{i}", 1, 255).cast("string") for i in range(4)]).alias("ip_address"),
        d.num("session", 60, 3600).alias("session_duration"),
        d.num("attempts", 1, 5).alias("number_of_attempts"),
        d.num("previous", 0, 5).alias("previous_applications_count"),
        F.when(~d.chance("campaign_null", 70), F.concat(F.lit("CAMP_"), d.num("campaign", 1000, 9999).cast("string"))).alias(
            "marketing_campaign_id"
        ),
        F.when(~d.chance("referral_null", 80), F.concat(F.lit("REF_"), d.num("referral", 1000, 9999).cast("string"))).alias(
            "partner_referral_id"
        ),
        d.num("completion", 300, 1800).alias("application_completion_time"),
        F.replace(user_agent, F.lit("{v}"), version).alias("user_agent"),
        d.pick("language", BROWSER_LANGUAGES).alias("browser_language"),
        F.create_map(
            F.lit("latitude"),
            (d.num("lat", -90_000_000, 90_000_000) / F.lit(1e6)).cast("float"),
            F.lit("longitude"),
            (d.num("lon", -180_000_000, 180_000_000) / F.lit(1e6)).cast("float"),
        ).alias("geo_location"),
        d.pick("device_type", DEVICE_TYPES).alias("device_type"),
        d.uuid("correlation").alias("correlation_id"),
        F.concat(
            F.lit("BATCH_"), F.date_format(utc_day, "yyyyMMdd"), F.lit("_"), d.num("batch", 1000, 9999).cast("string")
        ).alias("batch_id"),
    )
    joined = base.join(customers, "idx")
    return joined.select(*[F.col(c) for c in EVENT_FIELDS])
