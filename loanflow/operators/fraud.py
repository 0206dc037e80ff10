"""Fraud signals across applications: shared devices, IP bursts, repeat filers, rings.

None of these ever collects one customer's or one device's rows into a single
task: shared devices and bursts are grouped aggregates with map-side partial
aggregation; repeat filers order rows inside time buckets and bridge bucket
edges through per-bucket summaries; rings are connected components found by
iterated joins over a star-shaped edge list, never over all pairs of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanflow.functions.scoring import floor_time, seconds_between
from loanflow.session import checkpoint_root

TEN_MINUTES_MICROS = 600_000_000
HOUR_MICROS = 3_600_000_000


def shared_devices(applications: DataFrame, min_customers: int = 2) -> DataFrame:
    """Device fingerprints used by at least ``min_customers`` distinct customers."""
    per_device = (
        applications.where(F.col("device_fingerprint").isNotNull())
        .groupBy("device_fingerprint")
        .agg(
            F.countDistinct("customer_id").alias("customers"),
            F.count(F.lit(1)).alias("applications"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    return per_device.where(F.col("customers") >= min_customers)


def ip_bursts(
    applications: DataFrame, min_applications: int = 5, window_micros: int = TEN_MINUTES_MICROS
) -> DataFrame:
    """Trimmed IP addresses with at least ``min_applications`` rows in a tumbling window."""
    rows = applications.where(
        F.col("ip_address").isNotNull() & F.col("timestamp").isNotNull()
    ).select(
        F.trim(F.col("ip_address")).alias("ip_address"),
        floor_time("timestamp", window_micros).alias("window_start"),
        "customer_id",
    )
    grouped = rows.groupBy("ip_address", "window_start").agg(
        F.count(F.lit(1)).alias("applications"),
        F.countDistinct("customer_id").alias("customers"),
    )
    return grouped.where(F.col("applications") >= min_applications).select(
        "ip_address",
        "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(window_micros)).alias("window_end"),
        "applications",
        "customers",
    )


def one_row_per_event(applications: DataFrame) -> DataFrame:
    """Keep the earliest delivery of each event_id (copies describe one event)."""
    first = Window.partitionBy("event_id").orderBy(F.col("ingested_at").asc())
    return (
        applications.withColumn("__n", F.row_number().over(first))
        .where(F.col("__n") == 1)
        .drop("__n")
    )


def repeat_applicants(
    applications: DataFrame, max_gap_seconds: float = 86_400.0, bucket_micros: int = HOUR_MICROS
) -> DataFrame:
    """Applications filed at most ``max_gap_seconds`` after the same customer's previous one.

    A customer's applications are ordered by (timestamp, event_id). Ordering
    happens inside (customer, time bucket) groups, so a customer with a huge
    share of all rows still spreads over many tasks; the first row of a bucket
    takes its predecessor from the latest earlier bucket's last row.
    """
    rows = (
        one_row_per_event(applications)
        .where(F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull())
        .select(
            "event_id",
            "customer_id",
            "timestamp",
            (F.unix_micros("timestamp") - F.pmod(F.unix_micros("timestamp"), F.lit(bucket_micros))).alias(
                "bucket"
            ),
        )
    )
    order = [F.col("timestamp").asc(), F.col("event_id").asc()]
    in_bucket = Window.partitionBy("customer_id", "bucket").orderBy(*order)
    with_prev = rows.select(
        "*",
        F.lag("event_id").over(in_bucket).alias("prev_event_id"),
        F.lag("timestamp").over(in_bucket).alias("prev_timestamp"),
    )
    # Last row of every (customer, bucket); then each bucket's predecessor bucket's last row.
    last = rows.groupBy("customer_id", "bucket").agg(
        F.max(F.struct("timestamp", "event_id")).alias("last")
    )
    by_customer = Window.partitionBy("customer_id").orderBy("bucket")
    carried = last.select(
        "customer_id", "bucket", F.lag("last").over(by_customer).alias("carry")
    )
    joined = with_prev.join(carried, ["customer_id", "bucket"], "left")
    prev_id = F.coalesce(F.col("prev_event_id"), F.col("carry.event_id"))
    prev_ts = F.coalesce(F.col("prev_timestamp"), F.col("carry.timestamp"))
    gap = seconds_between(F.col("timestamp"), prev_ts)
    result = joined.select(
        "event_id",
        "customer_id",
        "timestamp",
        prev_id.alias("previous_event_id"),
        gap.alias("gap_seconds"),
    )
    return result.where(
        F.col("previous_event_id").isNotNull() & (F.col("gap_seconds") <= F.lit(float(max_gap_seconds)))
    )


def _star_edges(applications: DataFrame, attribute: str) -> DataFrame:
    """Edges (node, hub) linking every customer of an attribute value to its smallest customer.

    Linear in the number of (value, customer) pairs, unlike all pairs of a group.
    """
    pairs = (
        applications.where(F.col(attribute).isNotNull() & F.col("customer_id").isNotNull())
        .select(F.col(attribute).alias("value"), "customer_id")
        .distinct()
    )
    hubs = pairs.groupBy("value").agg(F.min("customer_id").alias("hub"))
    return (
        pairs.join(hubs, "value")
        .where(F.col("customer_id") != F.col("hub"))
        .select(F.col("customer_id").alias("src"), F.col("hub").alias("dst"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (
        both.join(least, "src")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    oriented = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).where(F.col("src") != F.col("dst"))
    least = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    moved = oriented.join(least, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = least.select("src", F.col("m").alias("dst"))
    return moved.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) with the component named by its smallest node.

    Alternates large-star and small-star rounds until the edge set stops
    changing, which takes O(log^2 n) rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014); each round's edges are checkpointed to the shared checkpoint
    folder, which cuts the lineage and lets a lost executor resume from the
    last round rather than from the start.
    """
    checkpoint_root(edges.sparkSession)
    current = edges.select("src", "dst").distinct().checkpoint()
    while True:
        nxt = _small_star(_large_star(current)).checkpoint()
        changed = (
            nxt.exceptAll(current).limit(1).count() > 0 or current.exceptAll(nxt).limit(1).count() > 0
        )
        current = nxt
        if not changed:
            break
    # Converged edges are stars: every non-root node points at its root.
    members = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    return members.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))


def fraud_rings(applications: DataFrame) -> DataFrame:
    """Customers linked through a shared device or IP address, grouped into rings of 2+."""
    edges = _star_edges(applications, "device_fingerprint").unionByName(
        _star_edges(applications, "ip_address")
    )
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("ring_size"))
    return (
        components.join(sizes, "component")
        .where(F.col("ring_size") >= 2)
        .select(
            F.col("node").alias("customer_id"),
            F.col("component").alias("ring_id"),
            F.col("ring_size").cast("long").alias("ring_size"),
        )
    )
