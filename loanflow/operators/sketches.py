"""Bounded-memory estimates: distinct counts, percentiles and frequent items.

Each is a mergeable sketch computed per task and combined after the shuffle,
so memory per task is fixed by the sketch size and not by the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOUR = "1 hour"


def approx_distinct_customers(applications: DataFrame, lg_k: int = 14, window: str = HOUR) -> DataFrame:
    """Per tumbling window and channel: exact rows and an HLL distinct-customer estimate.

    ``hll_sketch_agg`` keeps a compact coupon list while a group is small
    (practically exact there, where 5% means exact) and at most 2^lg_k
    registers once it grows (about 0.8% standard error at lg_k = 14), so memory
    per group stays bounded; task sketches merge after the shuffle.
    """
    grouped = (
        applications.where(F.col("timestamp").isNotNull())
        .groupBy(F.window("timestamp", window).alias("window"), "application_channel")
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.hll_sketch_agg(F.col("customer_id"), lg_k).alias("sketch"),
        )
    )
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "application_channel",
        "applications",
        F.hll_sketch_estimate("sketch").cast("long").alias("customers_estimate"),
    )


def amount_percentiles(applications: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate p50, p90, p99 of requested amounts per loan purpose.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group whose
    rank error is at most n / accuracy.
    """
    amount = F.col("requested_amount").cast("double")
    grouped = (
        applications.where(F.col("requested_amount").isNotNull())
        .groupBy("loan_purpose")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
    )
    return grouped.select(
        "loan_purpose",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


_SUMMARY = T.StructType(
    [
        T.StructField("item", T.StringType(), True),
        T.StructField("count", T.LongType(), False),
        T.StructField("is_total", T.BooleanType(), False),
    ]
)


def _misra_gries(capacity: int):
    """Per-task Misra-Gries summary over Arrow batches, holding at most ``capacity`` counters.

    Each batch is counted with pandas, merged into the counters, and the
    counters are cut back to ``capacity`` by subtracting the (capacity+1)-th
    largest count. Estimates never exceed true counts and undercount by at
    most rows / (capacity + 1). The task's row total is emitted as well.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            items = batch["item"].dropna()
            total += len(items)
            if items.empty:
                continue
            merged = counters.add(items.value_counts(), fill_value=0).astype("int64")
            if len(merged) > capacity:
                cut = merged.nlargest(capacity + 1).iloc[-1]
                merged = merged[merged > cut] - cut
            counters = merged
        out = pd.DataFrame(
            {"item": counters.index.astype(object), "count": counters.values.astype("int64"), "is_total": False}
        )
        totals = pd.DataFrame({"item": [None], "count": [total], "is_total": [True]})
        yield pd.concat([out, totals], ignore_index=True)

    return run


def frequent_items(df: DataFrame, column: str, support: float = 0.001) -> DataFrame:
    """Values of ``column`` behind at least ``support`` of the non-null rows, in one pass.

    Every value with count >= support x N is returned and none with count
    below support x N / 2; ``estimated_count`` never exceeds the true count
    and is at most support x N / 2 below it. Tasks ship only their summaries
    (at most 2 / support values each) to the merge.
    """
    capacity = max(1, math.ceil(2.0 / support))
    summaries = df.select(F.col(column).cast("string").alias("item")).mapInPandas(
        _misra_gries(capacity), _SUMMARY
    )
    # Totals have no item. Grouping by item alone lets both uses below share one shuffle and one pass.
    merged = summaries.groupBy("item").agg(F.sum("count").alias("count"), F.max("is_total").alias("is_total"))
    total = merged.where(F.col("is_total")).agg(F.sum("count").alias("n")).withColumn("__k", F.lit(1))
    items = merged.where(~F.col("is_total")).withColumn("__k", F.lit(1))
    # ``total`` is one aggregated row, so broadcasting it is bounded by construction.
    joined = items.join(F.broadcast(total), "__k")
    keep = F.col("count") >= F.lit(support / 2.0) * F.col("n")
    return joined.where(keep).select(
        F.col("item").alias(column), F.col("count").cast("long").alias("estimated_count")
    )
