"""Versioned profile history from the profile store's write log.

Versions of a key are ordered by (written_at, write_seq). A key is written a
handful of times, so windows partitioned by key stay small; the as-of join
never needs a window over applications, because each application falls into
exactly one version's validity interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanflow.functions.codec import decode_json, is_json_object
from loanflow.model import CUSTOMER_PROFILE
from loanflow.sources.profile_store import profile_key

# The pieces of a JSON text: strings, numbers, and what stands between them.
JSON_PIECE = r'"(?:[^"\\]|\\.)*+"|-?\d[\d.eE+-]*|[^"\d-]+|-'


def _one_spelling(json: F.Column) -> F.Column:
    """The JSON text with equal numbers written alike: ``1e1`` and ``10.0`` as ``10``. Strings stay."""

    def rewritten(piece: F.Column) -> F.Column:
        number = piece.cast("double")
        whole = (number % 1 == 0) & (F.abs(number) < 1e37)
        spelt = F.when(whole, number.cast("decimal(38,0)").cast("string")).otherwise(number.cast("string"))
        return F.when(piece.rlike(r"^-?\d+[.eE]"), spelt).otherwise(piece)

    return F.array_join(F.transform(F.regexp_extract_all(json, F.lit(JSON_PIECE), F.lit(0)), rewritten), "")


def _version_order() -> list[F.Column]:
    return [F.col("written_at").asc(), F.col("write_seq").asc()]


def profile_history(writes: DataFrame) -> DataFrame:
    """One row per write with its validity interval ``[valid_from, valid_to)``.

    ``valid_to`` is the next version's written_at (null for the current
    version); writes sharing written_at give the earlier one an empty interval.
    """
    by_key = Window.partitionBy("key").orderBy(*_version_order())
    next_from = F.lead("written_at").over(by_key)
    has_next = F.lead("write_seq").over(by_key).isNotNull()
    return writes.select(
        "key",
        "write_seq",
        "data",
        F.col("written_at").alias("valid_from"),
        next_from.alias("valid_to"),
        (~has_next).alias("is_current"),
    )


def profile_diff(writes: DataFrame) -> DataFrame:
    """Top-level profile fields each write changed against the key's previous write.

    Values compare as parsed JSON: the order of keys and the way a number is
    written don't count, but 5 and "5" differ. A field missing on one side and
    null on the other is unchanged. Null or non-object data on either side gives null.
    """

    def value(v: F.Column) -> F.Column:
        """One spelling for equal values, with keys in order."""
        return F.when(~F.is_variant_null(v), _one_spelling(F.to_json(v)))

    def parsed(c: F.Column) -> F.Column:
        fields = F.try_parse_json(c).cast("map<string,variant>")
        return F.when(is_json_object(c), F.transform_values(fields, lambda _, v: value(v)))

    by_key = Window.partitionBy("key").orderBy(*_version_order())
    paired = writes.select(
        "key",
        "write_seq",
        parsed(F.col("data")).alias("cur"),
        F.lag(parsed(F.col("data"))).over(by_key).alias("prev"),
        F.lag("write_seq").over(by_key).alias("previous_write_seq"),
    ).where(F.col("previous_write_seq").isNotNull())
    names = F.array_union(F.map_keys("cur"), F.map_keys("prev"))
    changed = F.array_sort(
        F.filter(names, lambda k: ~F.element_at("cur", k).eqNullSafe(F.element_at("prev", k)))
    )
    both = F.col("cur").isNotNull() & F.col("prev").isNotNull()
    return paired.select(
        "key",
        "write_seq",
        "previous_write_seq",
        F.when(both, changed).alias("changed_fields"),
    )


def enrich_as_of(applications: DataFrame, writes: DataFrame) -> DataFrame:
    """Each application with its customer's profile as it stood at the event time.

    The version is the latest write of ``customer:<id>`` not after the
    application's timestamp (ties: greatest write_seq). The join is an
    equi-join on the store key with a range condition on the validity
    interval, which matches at most one version per application.
    """
    versions = profile_history(writes).select(
        F.col("key").alias("__key"),
        "write_seq",
        "valid_from",
        "valid_to",
        F.when(is_json_object(F.col("data")), decode_json(F.col("data"), CUSTOMER_PROFILE)).alias(
            "__profile"
        ),
    )
    apps = applications.select(
        "event_id", "ingested_at", "customer_id", "timestamp", profile_key("customer_id").alias("__app_key")
    )
    cond = (
        (F.col("__app_key") == F.col("__key"))
        & (F.col("valid_from") <= F.col("timestamp"))
        & (F.col("valid_to").isNull() | (F.col("timestamp") < F.col("valid_to")))
    )
    joined = apps.join(versions, cond, "left")
    return joined.select(
        "event_id",
        "ingested_at",
        "customer_id",
        "timestamp",
        F.col("write_seq").alias("profile_write_seq"),
        F.col("__profile.customer_segment").alias("customer_segment"),
        F.col("__profile.financial_profile.credit_score").alias("credit_score"),
        F.col("__profile.financial_profile.debt_to_income_ratio").alias("debt_to_income_ratio"),
    )
