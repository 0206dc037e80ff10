"""Dropping redelivered records from a stream while remembering each key for a limited time only.

Spark's own deduplication within a watermark also drops records that arrive
late, copies or not. Here a late record is only held against the keys still
remembered, and passes if it is no copy of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanflow.model import TOPIC_RECORD

KEY = ["topic", "key"]


def deduplicate_within(records: DataFrame, out: str, checkpoint: str, delay_seconds: int = 900, trigger: dict | None = None) -> StreamingQuery:
    """Write topic records to the folder ``out``, less redeliveries.

    A record is dropped if one of the same topic and key that is at most
    ``delay_seconds`` older was written before, or comes earlier (by timestamp,
    partition and offset) in the same micro-batch. Records without a key all pass.

    The checkpoint remembers each output until the latest timestamp lies more than
    the delay past it, so a copy that arrives even later than that may pass. A repeated micro-batch replaces its output.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark, state = batch.sparkSession, f"{checkpoint}/seen"
        order = F.struct("timestamp", "partition", "offset")
        record = F.struct(*TOPIC_RECORD.names)
        # A key's other records in this batch are copies; only one candidate for each key leaves a task.
        firsts = batch.where("key is not null").groupBy(*KEY).agg(F.min_by(record, order).alias("record")).select("record.*")
        if batch_id:
            seen = spark.read.parquet(f"{state}/batch={batch_id - 1}")
            known = seen.select(F.col("topic").alias("of"), F.col("key").alias("seen"), "written")
            copy = (F.col("topic") == F.col("of")) & (F.col("key") == F.col("seen")) & (F.col("timestamp") >= F.col("written"))
            firsts = firsts.join(known, copy, "left_anti")
        firsts = firsts.persist()
        firsts.unionByName(batch.where("key is null").select(*TOPIC_RECORD.names)).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

        written = firsts.select(*KEY, F.col("timestamp").alias("written"))
        written = written if not batch_id else written.unionByName(seen.select(*KEY, "written"))
        latest = batch.agg(F.max("timestamp")).first()[0]
        live = written if latest is None else written.where(F.col("written") >= F.lit(latest) - F.make_dt_interval(secs=F.lit(delay_seconds)))
        live.write.mode("overwrite").parquet(f"{state}/batch={batch_id}")
        firsts.unpersist()

    writer = records.writeStream.queryName("deduplicate_within").option("checkpointLocation", checkpoint).foreachBatch(process)
    return (writer.trigger(**trigger) if trigger else writer).start()
