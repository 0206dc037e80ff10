"""Scalar column expressions shared by the analytics.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never move rows through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

APPROVED = "APPROVED"

# Risk bands by mean risk score: above HIGH is high risk, above MEDIUM medium risk.
HIGH_RISK_ABOVE = 70.0
MEDIUM_RISK_ABOVE = 50.0

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_approved(decision: str | Column = "automated_decision") -> Column:
    """True only for the exact text APPROVED; null and other spellings are false."""
    return F.coalesce(col(decision) == F.lit(APPROVED), F.lit(False))


def count_approved(decision: str | Column = "automated_decision") -> Column:
    return F.count_if(is_approved(decision))


def approval_rate(approved: str | Column, total: str | Column) -> Column:
    """approved / total as double, 0.0 when the total is zero."""
    return F.coalesce(
        F.try_divide(col(approved).cast("double"), col(total).cast("double")), F.lit(0.0)
    )


def approval_rate_rounded(approved: str | Column, total: str | Column) -> Column:
    """approved / total rounded half-up to two places, from the exact fraction.

    Integer arithmetic avoids the binary error of the double quotient, so
    23/40 gives 0.58 and 1/8 gives 0.13; a zero total gives 0.0.
    """
    a = col(approved).cast("long")
    n = col(total).cast("long")
    hundredths = F.floor(F.try_divide(a * 200 + n, n * 2))
    return F.coalesce(hundredths.cast("double") / F.lit(100.0), F.lit(0.0))


def risk_band(mean_score: str | Column) -> Column:
    """high_risk above 70, medium_risk above 50, else low_risk; a null mean is low_risk."""
    m = col(mean_score)
    return (
        F.when(m > F.lit(HIGH_RISK_ABOVE), F.lit("high_risk"))
        .when(m > F.lit(MEDIUM_RISK_ABOVE), F.lit("medium_risk"))
        .otherwise(F.lit("low_risk"))
    )


def as_double(c: str | Column) -> Column:
    """Widen a stored FLOAT exactly to double, the form every threshold compares in."""
    return col(c).cast("double")


def floor_time(ts: str | Column, width_micros: int) -> Column:
    """Epoch-aligned start of the ``width_micros`` bucket holding ``ts``, in UTC.

    Integer arithmetic on microseconds, independent of the session time zone.
    """
    us = F.unix_micros(col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_micros)))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    us = F.unix_micros(col(ts))
    days = ((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact difference of two timestamps in seconds, as double."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))).cast("double") / F.lit(
        float(MICROS_PER_SECOND)
    )
