"""How far the distribution of each model score moves from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanflow.functions.scoring import utc_date

SCORES = ["application_score", "risk_assessment_score", "identity_verification_score"]


def score_drift(events: DataFrame) -> DataFrame:
    """Per UTC date and score: number of values, mean and largest distance from the first date's distribution.

    The distance is that of Kolmogorov and Smirnov: the largest difference
    between the two shares of values up to any number. Equal values are
    counted before they are ordered, so a task orders at most the distinct
    scores of one day, however many applications there are.
    """
    long = events.where("timestamp is not null").select(utc_date("timestamp").alias("event_date"), *SCORES)
    values = long.unpivot(["event_date"], SCORES, "score", "value").where("value is not null and not isnan(value)")
    counted = values.groupBy("score", "event_date", "value").agg(F.count("*").alias("n"))
    days = counted.groupBy("score", "event_date").agg(
        F.sum("n").alias("scored"), (F.sum(F.col("value").cast("double") * F.col("n")) / F.sum("n")).alias("avg_score")
    )
    first = days.groupBy("score").agg(F.min_by(F.struct("event_date", "scored"), "event_date").alias("first"))
    days = days.join(first, "score")

    at_first = counted.join(first, "score").where(F.col("event_date") == F.col("first.event_date"))
    baseline = at_first.select("score", "value", F.col("n").alias("n_first")).join(days.select("score", "event_date"), "score")
    own = counted.select("score", "event_date", "value", "n", F.lit(0).cast("long").alias("n_first"))
    both = own.unionByName(baseline.select("score", "event_date", "value", F.lit(0).cast("long").alias("n"), "n_first"))
    up_to = Window.partitionBy("score", "event_date").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = (
        both.groupBy("score", "event_date", "value")
        .agg(F.sum("n").alias("n"), F.sum("n_first").alias("n_first"))
        .select("score", "event_date", F.sum("n").over(up_to).alias("below"), F.sum("n_first").over(up_to).alias("below_first"))
    )
    distance = F.abs(F.col("below") / F.col("scored") - F.col("below_first") / F.col("first.scored"))
    drift = running.join(days, ["score", "event_date"]).groupBy("score", "event_date").agg(F.max(distance).alias("drift"))
    return days.join(drift, ["score", "event_date"]).select("event_date", "score", "scored", "avg_score", "drift")
