"""JSON payload decoding and encoding.

Decoding is lenient, as the topics demand: a value that is not JSON becomes an
all-null row, a field that does not fit its type becomes null while its
siblings survive, and unknown fields are ignored. Zone-less times are read as
UTC. Encoding has two forms: result messages (null fields omitted, times
ISO-8601 UTC with milliseconds) and published application events (every field
present, nulls explicit, keys sorted, times as ``YYYY-MM-DD HH:MM:SS[.ffffff]``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DECODE_OPTIONS = {"mode": "PERMISSIVE", "timeZone": "UTC"}

RESULT_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}

PUBLISH_JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC"}


def payload_text(value: str | Column = "value") -> Column:
    """Message bytes as UTF-8 text."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def decode_json(text: Column, schema: T.StructType) -> Column:
    """A struct column parsed from JSON text with the lenient rules above."""
    return F.from_json(text, schema, DECODE_OPTIONS)


def decode_events(records: DataFrame, schema: T.StructType, value: str = "value") -> DataFrame:
    """Typed top-level columns from JSON payloads; key and topic metadata are dropped."""
    return records.select(decode_json(payload_text(value), schema).alias("__event")).select(
        "__event.*"
    )


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object; false for other JSON, junk or null.

    The JSON functions stop reading at the end of the first value. Inside an
    array and inside another object, whatever follows the object shows up as a
    second element or as a syntax error.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    closed = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone & closed, F.lit(False))


def encode_result(df: DataFrame, key_column: str | None = None) -> DataFrame:
    """(key, value) messages: value is the whole row as JSON, null fields omitted.

    Times become ISO-8601 UTC text with milliseconds. With ``key_column`` the
    key is that column as text and the column also stays inside the value.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in df.columns]), RESULT_JSON_OPTIONS)
    key = F.col(key_column).cast("string") if key_column else F.lit(None).cast("string")
    return df.select(key.alias("key"), value.alias("value"))


def _publish_timestamp(ts: Column) -> Column:
    """UTC text ``YYYY-MM-DD HH:MM:SS`` plus ``.ffffff`` when the fraction is not zero.

    Built from integer microseconds, so the session time zone plays no part.
    """
    us = F.unix_micros(ts)
    micros_of_day = F.pmod(us, F.lit(86_400_000_000))
    days = ((us - micros_of_day) / F.lit(86_400_000_000)).cast("int")
    seconds_of_day = (micros_of_day / F.lit(1_000_000)).cast("long")
    frac = F.pmod(micros_of_day, F.lit(1_000_000))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    whole = F.concat(
        F.date_from_unix_date(days).cast("string"),
        F.lit(" "),
        two((seconds_of_day / 3600).cast("long")),
        F.lit(":"),
        two(F.pmod((seconds_of_day / 60).cast("long"), F.lit(60))),
        F.lit(":"),
        two(F.pmod(seconds_of_day, F.lit(60))),
    )
    return F.when(frac == 0, whole).otherwise(
        F.concat(whole, F.lit("."), F.lpad(frac.cast("string"), 6, "0"))
    )


def encode_event(df: DataFrame, fields: list[str], key_column: str = "event_id") -> DataFrame:
    """(key, value) messages publishing application events.

    ``value`` holds exactly ``fields`` in sorted order, every one present with
    nulls written as null; the event time is zone-less UTC text.
    """
    cols = []
    for name in sorted(fields):
        c = F.col(name)
        if isinstance(df.schema[name].dataType, T.TimestampType):
            c = _publish_timestamp(c)
        cols.append(c.alias(name))
    value = F.to_json(F.struct(*cols), PUBLISH_JSON_OPTIONS)
    return df.select(F.col(key_column).cast("string").alias("key"), value.alias("value"))
