"""Windowed results of a stream whose late rows are judged one arrival at a time.

Spark's own watermark moves once per micro-batch, so what it cuts depends on
how arrivals happen to be batched. Here every row is judged against the event
times that arrived before it, whatever batch it came in. Each micro-batch adds
its sums to those of windows still open, publishes the windows that have
closed, and leaves the rest in the checkpoint for the next one: one row for each
open window and group, however many events there were.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanflow.operators import windows
from loanflow.operators.late_data import watermark_at_arrival

DELAY_SECONDS = 60


RESULTS = {"stats": windows.stats_result, "segment": windows.segment_result, "channel": windows.channel_result}


def closed_windows(
    events: DataFrame,
    name: str,
    publish: Callable[[DataFrame, int], None],
    checkpoint: str,
    arrival: list[str],
    query_name: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish each window of the result ``name`` once, when the latest event time is a minute past its end.

    ``arrival`` names the columns that order arrivals; micro-batches must
    follow that order. A row leaves out the windows that had closed when it
    arrived. ``publish`` gets the closed windows and the batch id, and may get
    the same batch again after a restart.
    """
    result, state = RESULTS[name](), f"{checkpoint}/windows"

    def process(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        kept = spark.read.parquet(f"{state}/open/batch={batch_id - 1}") if batch_id else None
        earlier = spark.read.parquet(f"{state}/latest/batch={batch_id - 1}").first().latest if batch_id else None
        times = [t for t in (earlier, rows.agg(F.max(F.unix_micros("timestamp"))).first()[0]) if t is not None]
        latest = max(times, default=None)

        before = F.timestamp_micros(F.lit(earlier).cast("long") - DELAY_SECONDS * 1_000_000)
        judged = watermark_at_arrival(rows, arrival, delay=f"{DELAY_SECONDS} seconds")
        mark = F.greatest("watermark", before)
        placed = judged.withColumn("mark", mark).withColumn("window", F.window("timestamp", result.size, result.slide))
        added = placed.where("mark is null or window.end > mark").select("window", *result.keys, *result.sums)
        sums = result.merged(added if kept is None else added.unionByName(kept)).persist()
        closed = F.col("window.end") <= F.timestamp_micros(F.lit(latest).cast("long") - DELAY_SECONDS * 1_000_000)
        closed = F.coalesce(closed, F.lit(False))
        publish(windows.flatten_window(result.finished(sums.where(closed))), batch_id)
        sums.where(~closed).coalesce(1).write.mode("overwrite").parquet(f"{state}/open/batch={batch_id}")
        spark.createDataFrame([(latest,)], "latest long").coalesce(1).write.mode("overwrite").parquet(f"{state}/latest/batch={batch_id}")
        sums.unpersist()

    def read_once(batch: DataFrame, batch_id: int) -> None:
        """Judging takes several passes, and without a copy each would decode or join the events again."""
        rows = batch.persist(StorageLevel.DISK_ONLY)
        try:
            process(rows.where("timestamp is not null"), batch_id)
        finally:
            rows.unpersist()

    # Columns are chosen before the micro-batch, which otherwise reads every column of the stream.
    # Rows are not: a filter on a decoded field would decode each event a second time.
    added = result.additions(events, "timestamp", *arrival)
    writer = added.writeStream.queryName(query_name).option("checkpointLocation", checkpoint).foreachBatch(read_once)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
