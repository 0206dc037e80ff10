"""How active a customer, device and IP address were just before each application.

Time is cut into slots as long as the time looked back on. An application then
counts in two slots only: in its own from its time on, and in the next one until
it expires there. So every slot of a key is added up on its own by running
totals, with one shuffle for each kind of key, and a busy key spreads over as
many tasks as it has slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR


def _in_slots(events: DataFrame, key: str, length: int, needed: list[str]) -> DataFrame:
    """``events`` in their own slots, each with a copy in the next slot, placed ``at`` the time when it expires.

    Copies have ``own`` false and hold only the key and the ``needed`` columns.
    Events without a key have no copy and share no slot, so they spread over tasks.
    """
    start = F.col("at") - F.pmod("at", F.lit(length))
    place = lambda own, at, slot: F.struct(F.lit(own).alias("own"), at.alias("at"), slot.alias("slot"))
    both = F.array(place(True, F.col("at"), start), place(False, F.col("at") + length, start + length))
    places = F.when(F.col(key).isNull(), F.array(place(True, F.col("at"), F.xxhash64("event_id")))).otherwise(both)
    kept = [F.col(c) if c in (key, *needed) else F.when(F.col("place.own"), F.col(c)).alias(c) for c in events.columns if c != "at"]
    return events.withColumn("place", F.explode(places)).select(*kept, "place.*").repartition(key, "slot")


def _before(key: str, at_start: Column, change: Column) -> Column:
    """The slot's sum of ``at_start`` and of every ``change`` strictly before the row's time; null without a key."""
    slot = Window.partitionBy(key, "slot").orderBy("at")
    whole = slot.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = slot.rangeBetween(Window.unboundedPreceding, -1)
    return F.when(F.col(key).isNotNull(), F.sum(at_start).over(whole) + F.coalesce(F.sum(change).over(earlier), F.lit(0)))


def _amount_before(key: str, amount: Column) -> Column:
    """The sum of ``amount`` over the key's earlier events that have not expired."""
    return _before(key, F.when(F.col("own"), 0).otherwise(amount), F.when(F.col("own"), amount).otherwise(-amount))


def _with_turns(rows: DataFrame, key: str, user: str) -> DataFrame:
    """Add whether a ``user`` of the key counts ``at_start`` of the slot, and the ``change`` where one begins or ceases to.

    A user counts until the last copy expires, and from the first event of the
    slot on; where that comes before the copy expires, nothing changes.
    """
    turns = Window.partitionBy(key, "slot", user).orderBy("own", "at")  # copies first
    place = F.struct("own", "at")
    marked = rows.select("*", F.lead(place).over(turns).alias("next"), F.lag(place).over(turns).alias("last"))
    known = F.col(user).isNotNull()
    last_copy = known & ~F.col("own") & F.coalesce("next.own", F.lit(True))
    first_own = known & F.col("own") & ~F.coalesce("last.own", F.lit(False))
    ceases = last_copy & F.coalesce(F.col("next.at") >= F.col("at"), F.lit(True))
    begins = first_own & F.coalesce(F.col("at") >= F.col("last.at"), F.lit(True))
    return marked.select(*rows.columns, last_copy.cast("int").alias("at_start"), (begins.cast("int") - ceases.cast("int")).alias("change"))


def application_velocity(events: DataFrame) -> DataFrame:
    """One row for each event (one row per event_id, with a time), and what happened in the time before it.

    Counted are events strictly earlier and at most 24 hours older: the customer's
    and the device's applications, the sum of the customer's requested amounts, and
    the device's distinct customers; and the IP address's applications of the last
    hour. Spaces around an address don't count. A figure is null if the event
    lacks what it is about.
    """
    customer, device, address = "customer_id", "device_fingerprint", "ip_address"
    rows = events.where("timestamp is not null").select(
        "event_id",
        F.unix_micros("timestamp").alias("at"),
        customer,
        device,
        F.btrim(address, F.lit(" ")).alias(address),
        F.coalesce(F.col("requested_amount").cast("double"), F.lit(0.0)).alias("amount"),
    )
    one = F.lit(1)
    by_customer = _in_slots(rows, customer, DAY, ["amount"]).select(
        "event_id", "at", "own", customer, device, address,
        _amount_before(customer, one).alias("customer_applications_24h"),
        _amount_before(customer, F.col("amount")).alias("customer_amount_24h"),
    ).where("own").drop("own")
    by_device = _with_turns(_in_slots(by_customer, device, DAY, [customer]), device, customer).select(
        "event_id", "at", "own", address, "customer_applications_24h", "customer_amount_24h",
        _amount_before(device, one).alias("device_applications_24h"),
        _before(device, F.col("at_start"), F.col("change")).alias("device_customers_24h"),
    ).where("own").drop("own")
    by_address = _in_slots(by_device, address, HOUR, []).select("*", _amount_before(address, one).alias("ip_applications_1h")).where("own")
    figures = ["customer_applications_24h", "customer_amount_24h", "device_applications_24h", "device_customers_24h", "ip_applications_1h"]
    return by_address.select("event_id", F.timestamp_micros("at").alias("timestamp"), *figures)
