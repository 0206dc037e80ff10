"""Topic records: subscribing, decoding and landing.

A topic is read either from Kafka or, for replay and tests, from a folder of
files holding the same seven columns a topic reader returns. Landing turns
records into applications; records that cannot become one are quarantined
with a reason so they can be inspected and replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.functions.codec import decode_json, is_json_object, payload_text
from loanflow.model import (
    APPLICATION_EVENT,
    EMBEDDED_TOPIC,
    ENRICHED_EVENT,
    TOPIC_RECORD,
)

# Lost offsets are skipped on the embedded topic and stop the lookup topic by default.
FAIL_ON_DATA_LOSS_DEFAULT = {EMBEDDED_TOPIC: False}


def kafka_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    fail_on_data_loss: bool | None = None,
    max_records_per_batch: int | None = None,
) -> DataFrame:
    """Subscribe to one Kafka topic from its earliest offset.

    Needs the Kafka connector on the classpath. ``max_records_per_batch`` caps
    each micro-batch; uncapped by default.
    """
    if fail_on_data_loss is None:
        fail_on_data_loss = FAIL_ON_DATA_LOSS_DEFAULT.get(topic, True)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_records_per_batch:
        reader = reader.option("maxOffsetsPerTrigger", int(max_records_per_batch))
    return reader.load().select(*[f.name for f in TOPIC_RECORD.fields])


def file_topic_stream(
    spark: SparkSession,
    folder: str,
    topic: str | None = None,
    file_glob: str | None = None,
    max_files_per_batch: int | None = None,
    ignore_missing_files: bool = False,
) -> DataFrame:
    """Replay topic records from Parquet files, in file modification order.

    Records of other topics are filtered out when ``topic`` is given. Missing
    files are skipped only when ``ignore_missing_files`` is set, mirroring how
    lost offsets are handled on the topic.
    """
    reader = spark.readStream.schema(TOPIC_RECORD).option(
        "ignoreMissingFiles", str(ignore_missing_files).lower()
    )
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_batch))
    records = reader.parquet(folder)
    if topic is not None:
        records = records.where(F.col("topic") == F.lit(topic))
    return records


def decode_applications(records: DataFrame, embedded_profile: bool, keep: list[str] | None = None) -> DataFrame:
    """Applications decoded from record values.

    With ``embedded_profile`` the profile nested in each payload is decoded
    as ``customer_profile``. Values that are not JSON become all-null rows.
    ``keep`` names columns of the record to carry along.
    """
    schema = ENRICHED_EVENT if embedded_profile else APPLICATION_EVENT
    kept = keep or []
    return records.select(decode_json(payload_text("value"), schema).alias("__e"), *kept).select("__e.*", *kept)


QUARANTINE_REASONS = ["empty", "malformed", "no_event_id", "no_timestamp"]


def classify_records(records: DataFrame, embedded_profile: bool = True) -> DataFrame:
    """Records with the decoded application and the reason it cannot land (null if it lands).

    Reasons, first that applies: empty (null or zero bytes), malformed (not one
    JSON object), no_event_id, no_timestamp (missing, null or not a valid time).
    Records with some bad fields still land; those fields are null.
    """
    schema = ENRICHED_EVENT if embedded_profile else APPLICATION_EVENT
    text = payload_text("value")
    decoded = decode_json(text, schema)
    reason = (
        F.when(F.col("value").isNull() | (F.length(F.col("value")) == 0), F.lit("empty"))
        .when(~is_json_object(text), F.lit("malformed"))
        .when(F.col("__app.event_id").isNull(), F.lit("no_event_id"))
        .when(F.col("__app.timestamp").isNull(), F.lit("no_timestamp"))
    )
    with_app = records.withColumn("__app", decoded)
    return with_app.withColumn("reason", reason)


def land_applications(records: DataFrame, embedded_profile: bool = True) -> DataFrame:
    """Applications from the records that can land, with their record coordinates."""
    classified = classify_records(records, embedded_profile)
    return classified.where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", "__app.*"
    )


def quarantine(records: DataFrame, embedded_profile: bool = True) -> DataFrame:
    """Records that cannot land, unchanged, with the reason."""
    classified = classify_records(records, embedded_profile)
    return classified.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "key", "value", "reason"
    )
