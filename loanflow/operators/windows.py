"""Event-time window aggregates over applications.

Each function works on a table or on a stream. Windows are epoch-aligned and
half-open ``[start, end)`` in UTC; a row with no event time falls in none.
On a stream the caller sets a watermark first (see ``loanflow.streaming``);
the aggregate itself is the same plan, so stream and table results agree on
closed windows. The group keys are few (channels, segments by purposes), so
partial aggregation before the shuffle leaves a handful of rows per window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanflow.functions.scoring import approval_rate, is_approved
from loanflow.operators.enrich import profile_field

EVENT_TIME = "timestamp"


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and ``window_end`` columns."""
    rest = [c for c in df.columns if c != "window"]
    return df.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *rest,
    )


@dataclass(frozen=True)
class WindowedResult:
    """An aggregate per window and group whose figures all follow from sums.

    Sums of parts can be added up, so a stream has to remember only one row for
    each open window and group, however many events fall into it.
    """

    size: str
    slide: str
    keys: dict[str, Column]
    sums: dict[str, Column]  # what each event adds
    figures: list[Column]  # the result's columns, from the sums

    def additions(self, rows: DataFrame, *kept: str | Column) -> DataFrame:
        """Each event's group and what it adds to the sums, next to the columns ``kept``."""
        return rows.select(*kept, *[column.alias(name) for name, column in (self.keys | self.sums).items()])

    def partial(self, rows: DataFrame) -> DataFrame:
        """The sums of some events, which the column ``window`` may have placed already."""
        window = F.col("window") if "window" in rows.columns else F.window(EVENT_TIME, self.size, self.slide).alias("window")
        return self.merged(self.additions(rows, window))

    def merged(self, partials: DataFrame) -> DataFrame:
        """Additions to the same window and group, or sums of them, added up."""
        return partials.groupBy("window", *self.keys).agg(*[F.sum(name).alias(name) for name in self.sums])

    def finished(self, sums: DataFrame) -> DataFrame:
        return sums.select("window", *self.keys, *self.figures)


def _mean(sum_name: str, count_name: str) -> Column:
    return F.try_divide(F.col(sum_name), F.col(count_name).cast("double"))


def _value_and_count(name: str, value: Column) -> dict[str, Column]:
    return {name: value.cast("double"), f"n_{name}": value.isNotNull().cast("long")}


def _decisions() -> dict[str, Column]:
    return {"total_applications": F.lit(1), "approved_count": F.when(is_approved(), 1).otherwise(0)}


def stats_result(size: str = "60 seconds", slide: str = "30 seconds") -> WindowedResult:
    return WindowedResult(
        size,
        slide,
        {"application_channel": F.col("application_channel")},
        _decisions() | _value_and_count("total_requested_amount", F.col("requested_amount")),
        [
            F.col("total_applications"),
            F.col("total_requested_amount"),
            _mean("total_requested_amount", "n_total_requested_amount").alias("avg_requested_amount"),
            F.col("approved_count"),
        ],
    )


def segment_result(size: str = "60 seconds", slide: str = "30 seconds") -> WindowedResult:
    credit_score, amount = profile_field("financial_profile.credit_score"), F.col("requested_amount")
    return WindowedResult(
        size,
        slide,
        {"customer_segment": profile_field("customer_segment"), "loan_purpose": F.col("loan_purpose")},
        {"application_count": F.lit(1)} | _value_and_count("credit_scores", credit_score) | _value_and_count("amounts", amount),
        [
            F.col("application_count"),
            _mean("credit_scores", "n_credit_scores").alias("avg_credit_score"),
            _mean("amounts", "n_amounts").alias("avg_requested_amount"),
        ],
    )


def channel_result(size: str = "30 seconds") -> WindowedResult:
    times, attempts = F.col("application_completion_time"), F.col("number_of_attempts")
    return WindowedResult(
        size,
        size,
        {"application_channel": F.col("application_channel")},
        _decisions() | _value_and_count("times", times) | _value_and_count("attempts", attempts),
        [
            _mean("times", "n_times").alias("avg_completion_time"),
            _mean("attempts", "n_attempts").alias("avg_attempts"),
            F.col("approved_count"),
            F.col("total_applications"),
            approval_rate("approved_count", "total_applications").alias("approval_rate"),
        ],
    )


def _computed(result: WindowedResult, rows: DataFrame) -> DataFrame:
    return result.finished(result.partial(rows))


def application_stats(applications: DataFrame, size: str = "60 seconds", slide: str = "30 seconds") -> DataFrame:
    """Volume, requested amount and approvals per sliding window and channel."""
    return _computed(stats_result(size, slide), applications)


def segment_analysis(enriched: DataFrame, size: str = "60 seconds", slide: str = "30 seconds") -> DataFrame:
    """Applications, mean credit score and mean amount per window, segment and purpose.

    Means weight applications, not customers.
    """
    return _computed(segment_result(size, slide), enriched)


def channel_metrics(applications: DataFrame, size: str = "30 seconds") -> DataFrame:
    """Completion time, attempts and approval rate per tumbling window and channel."""
    return _computed(channel_result(size), applications)
