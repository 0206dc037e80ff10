"""Which rows an event-time watermark cuts from windowed aggregates.

A row arriving at time A is judged against W = (latest event time among rows
that arrived strictly before A) - delay, and is left out of each of its
windows whose end <= W. This computes that per row without ordering all rows
in one task: arrivals are cut into ranges of about equally many; a running
maximum runs inside each range and across the ranges' own maxima.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 64


def _seconds(duration: str) -> int:
    value, unit = duration.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}
    return int(value) * scale[unit]


def watermark_at_arrival(
    rows: DataFrame,
    arrival: list[str],
    event_time: str = "timestamp",
    delay: str = "60 seconds",
    ranges: int = RANGES,
) -> DataFrame:
    """``rows`` with ``watermark``: the event-time watermark each row is judged against.

    ``arrival`` lists the columns ordering arrivals; its first column is a
    timestamp that cuts them into ``ranges``, at quantiles that a first pass over
    that column finds. Rows equal in all ``arrival`` columns arrive together. The
    first arrival has a null watermark.
    """
    delay_us = _seconds(delay) * 1_000_000
    first = arrival[0]
    timed = rows.where(F.col(event_time).isNotNull())
    # Exact quantiles aren't needed: any cuts give the same watermarks.
    shares = [k / ranges for k in range(1, ranges)]
    cuts = timed.agg(F.percentile_approx(F.unix_micros(first), shares, 10 * ranges)).first()[0]
    earlier_cuts = F.filter(F.array(*map(F.lit, sorted(set(cuts or [])))).cast("array<long>"), lambda cut: cut < F.unix_micros(first))
    groups = timed.groupBy(*arrival).agg(F.max(event_time).alias("__gmax")).withColumn("__bucket", F.size(earlier_cuts))
    before_in_bucket = (
        Window.partitionBy("__bucket")
        .orderBy(*[F.col(c).asc_nulls_first() for c in arrival])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    groups = groups.withColumn("__inb", F.max("__gmax").over(before_in_bucket))
    # One row per range.
    buckets = groups.groupBy("__bucket").agg(F.max("__gmax").alias("__bmax"))
    earlier = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("__bucket", F.max("__bmax").over(earlier).alias("__prior"))
    marks = groups.join(buckets, "__bucket").select(
        *arrival,
        F.timestamp_micros(
            F.unix_micros(F.greatest("__inb", "__prior")) - F.lit(delay_us)
        ).alias("watermark"),
    )
    return rows.join(marks, arrival, "left")


def windows_lost(event_time: Column, watermark: Column, size_s: int, slide_s: int) -> Column:
    """How many of the row's windows (size, slide in seconds) end at or before the watermark."""
    us = F.unix_micros(event_time)
    slide_us = slide_s * 1_000_000
    last_start = us - F.pmod(us, F.lit(slide_us))
    lost = F.lit(0)
    for k in range(size_s // slide_s):
        end = last_start - F.lit(k * slide_us) + F.lit(size_s * 1_000_000)
        lost = lost + F.when(end <= F.unix_micros(watermark), 1).otherwise(0)
    return F.when(watermark.isNull(), F.lit(0)).otherwise(lost)


def late_rows(
    rows: DataFrame,
    arrival: list[str],
    size: str = "60 seconds",
    slide: str = "30 seconds",
    delay: str = "60 seconds",
    event_time: str = "timestamp",
) -> DataFrame:
    """Rows with ``windows_dropped`` >= 1 under the watermark, with that count."""
    marked = watermark_at_arrival(rows, arrival, event_time, delay)
    lost = windows_lost(F.col(event_time), F.col("watermark"), _seconds(size), _seconds(slide))
    return marked.withColumn("windows_dropped", lost.cast("int")).where(
        F.col(event_time).isNotNull() & (F.col("windows_dropped") > 0)
    )


def stream_late_data(applications: DataFrame) -> DataFrame:
    """Application rows the one-minute watermark cuts from sliding-minute statistics.

    Arrival order is ingested_at; rows sharing an ingested_at arrive together.
    """
    cut = late_rows(applications, ["ingested_at"])
    return cut.select("event_id", "timestamp", "ingested_at", "windows_dropped")
