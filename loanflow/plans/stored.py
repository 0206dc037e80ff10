"""Jobs that keep their result as a table.

Each writes Parquet to a target folder and returns the table read back, so
later jobs start from the written copy rather than from the lineage. Without
an explicit target, results go to a fresh folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanflow.functions.scoring import utc_date
from loanflow.model import ENRICHED_EVENT
from loanflow.operators import history, quality, risk, velocity
from loanflow.operators.fraud import one_row_per_event
from loanflow.session import scratch_path
from loanflow.sources import messages, profile_store, tables
from loanflow.sources.bucketed_table import BUCKETS, BucketedTable


def _write(df: DataFrame, target: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)


def dedupe_applications(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One row per event_id, the earliest delivery; written as a new table."""
    apps = tables.applications(spark, folder)
    return _write(one_row_per_event(apps), target or scratch_path(spark, "dedupe_applications"))


def application_velocity(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """How active each application's customer, device and IP address were just before it; written as a feature table."""
    events = one_row_per_event(tables.applications(spark, folder))
    return _write(velocity.application_velocity(events), target or scratch_path(spark, "application_velocity"))


def profile_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The profile store's write log as a versioned history table."""
    hist = history.profile_history(tables.profile_writes(spark, folder))
    return _write(hist, target or scratch_path(spark, "profile_history"))


def profile_quality_report(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Violations of the profile field domains, written as a table."""
    v = quality.profile_violations(tables.profiles(spark, folder))
    return _write(v, target or scratch_path(spark, "profile_quality_report"))


def application_quality_report(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Violations of the application field domains, written as a table."""
    v = quality.application_violations(tables.applications(spark, folder))
    return _write(v, target or scratch_path(spark, "application_quality_report"))


def load_profiles(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Fold the profile write log into the store (last write wins, nothing deleted) and return all its entries.

    ``store`` is the store's folder; without one, a new store is made.
    """
    target = profile_store.ProfileStore(spark, store or scratch_path(spark, "profile_store"))
    target.load(tables.profile_writes(spark, folder))
    return target.entries()


def quarantine_messages(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Topic records that cannot become applications, with the reason; written as a table."""
    bad = messages.quarantine(tables.messages(spark, folder), embedded_profile=True)
    return _write(bad, target or scratch_path(spark, "quarantine_messages"))


class CustomerRiskStore:
    """A stored per-customer risk table, merged one increment at a time.

    The table holds mergeable partial figures (counts and sums) keyed by
    customer, segment, employment type and purpose. A merge rewrites only the
    buckets of the customers it holds, and an increment (a UTC date, a
    micro-batch) merged before is skipped. Means, rates and bands are derived
    when the table is read.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        schema = risk.risk_partials(spark.createDataFrame([], ENRICHED_EVENT)).schema
        self.partials = BucketedTable(spark, root, "customer_id", T.StructType([T.StructField(f.name, f.dataType) for f in schema]), buckets)

    def merge_increment(self, increment: DataFrame, label: str) -> bool:
        """Merge partial figures labelled ``label``; False if that label was merged already."""
        return self.partials.merge(increment, lambda stored, new: risk.merge_partials(stored.unionByName(new)), label)

    def figures(self, customers: DataFrame | None = None) -> DataFrame:
        """The risk figures of all groups, or of those that ``customers`` (customer_id) names."""
        if customers is None:
            return risk.finish_risk(self.partials.read()).select(*risk.CUSTOMER_RISK_COLUMNS)
        stored = self.partials.read(self.partials.buckets_of(customers))
        return risk.finish_risk(stored.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")).select(*risk.CUSTOMER_RISK_COLUMNS)


def customer_risk_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge each UTC event date of enriched applications, oldest first, into the stored table.

    All dates are added up in one pass over the applications; each merge then reads only its date's figures.
    """
    store = CustomerRiskStore(spark, target or scratch_path(spark, "customer_risk_store"))
    dated = tables.applications(spark, folder).where("timestamp is not null").withColumn("day", utc_date("timestamp"))
    daily = scratch_path(spark, "daily-risk")
    risk.risk_partials_by_join(dated, tables.profiles(spark, folder), ["day"]).write.partitionBy("day").parquet(daily)
    increments = spark.read.parquet(daily)
    for row in increments.select("day").distinct().orderBy("day").collect():  # one row for each date
        store.merge_increment(increments.where(F.col("day") == row.day), row.day.isoformat())
    return store.figures()


def fraud_classifier(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train the fraud-check classifier, save it, and return held-out scores.

    The area under the ROC curve on the held-out events is written to ``<model_path>-metrics``.
    """
    from loanflow.operators.classifier import train_and_score

    result = train_and_score(
        tables.applications(spark, folder), tables.profiles(spark, folder),
        model_path := model_path or scratch_path(spark, "fraud_model"),
    )
    metrics = spark.createDataFrame([(float(result.test_auc),)], "test_auc double")
    metrics.coalesce(1).write.mode("overwrite").json(f"{model_path}-metrics")
    return result.scores
