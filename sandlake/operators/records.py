"""Per-record ingest transform: decode, validate, normalise points, stamp the day, tag.

Every step is a column expression, so one transform serves batch backfills
and Structured Streaming alike, needs no shuffle and no state, and runs in
the JVM.  One output row is produced per input message; a bad record is
tagged, never dropped, so it cannot stop the rest of the batch.

Failure types, first match wins:

``envelope``  record id or data is missing;
``encoding``  the data is not base64 (lenient rule) or not UTF-8;
``json``      the text is not exactly one JSON object;
``number``    key ``Puntos`` exists but its text, commas deleted, is not a float.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandlake.functions import jsontext as J
from sandlake.functions.dates import utc_day
from sandlake.functions.encoding import decode_base64_lenient, encode_base64, utf8_text
from sandlake.functions.numbers import parse_float_text

MESSAGE_SCHEMA = "record_id string, partition_key string, data string, arrival_ts timestamp"
MESSAGE_SCHEMA_COLUMNS = ["record_id", "partition_key", "data", "arrival_ts"]

POINTS_KEY = "Puntos"
DAY_KEY = "processing_date"
OK = "Ok"
FAILED = "ProcessingFailed"
UNKNOWN_ID = "unknown"
ERROR_TYPES = ("envelope", "encoding", "json", "number")

# Columns of a tagged delivery: one row per message.
DELIVERY_COLUMNS = ["record_id", "result", "error_type", "processing_date", "payload", "data"]


def decode(df: DataFrame, data: str = "data") -> DataFrame:
    """Add ``_text`` (decoded UTF-8 text or null) and ``_obj`` (marked object or null)."""
    text = utf8_text(decode_base64_lenient(F.col(data)))
    return J.with_object(df.withColumn("_text", text), "_text", "_obj")


def decode_failure(record_id: Column, data: Column, text: Column, obj: Column) -> Column:
    """First failing decode stage, or null when the payload is one JSON object."""
    return (
        F.when(record_id.isNull() | data.isNull(), F.lit("envelope"))
        .when(text.isNull(), F.lit("encoding"))
        .when(obj.isNull(), F.lit("json"))
    )


def with_points(df: DataFrame, obj: str = "_obj", key: str = POINTS_KEY, prefix: str = "_p") -> DataFrame:
    """Add the presence, raw text, kind and normalised value (``<prefix>_value``) of a points key."""
    d = J.with_field(df, obj, key, prefix)
    kind, text = F.col(f"{prefix}_kind"), F.col(f"{prefix}_text")
    d = d.withColumn(f"{prefix}_num", F.when(kind.isin("string", "integer", "number"), F.replace(text, F.lit(","), F.lit(""))))
    return d.withColumn(f"{prefix}_value", parse_float_text(F.col(f"{prefix}_num")))


def transform(df: DataFrame, day: Column | None = None) -> DataFrame:
    """Tag every message and build the normalised payload of the good ones.

    ``day`` is the processing day to stamp; by default the UTC date of
    ``arrival_ts``.  Output columns: the delivery columns plus the input's
    other columns and helper columns prefixed ``_`` (``_obj`` the parsed
    object, ``_has_points`` / ``_points`` the normalised points,
    ``_incoming_day`` the payload's own processing day, ``_no_data`` whether the
    message came without data, which ``data`` shows as empty text).
    """
    return tag_decoded(decode(df), utc_day(F.col("arrival_ts")) if day is None else day)


def tag_decoded(decoded: DataFrame, stamped_day: Column) -> DataFrame:
    """:func:`transform` for messages that :func:`decode` or a mending step has decoded."""
    d = with_points(decoded)
    d = J.with_field(d, "_obj", DAY_KEY, "_d")
    failure = decode_failure(F.col("record_id"), F.col("data"), F.col("_text"), F.col("_obj"))
    d = (
        d.withColumn("error_type", J.pinned(
            F.coalesce(failure, F.when(F.col("_p_has") & F.col("_p_value").isNull(), F.lit("number")))))
        .withColumn("_has_points", F.col("_p_has"))
        .withColumn("_points", F.col("_p_value"))
        .withColumn("_incoming_day", F.col("_d_text"))
        .withColumn("_day", stamped_day)
    )
    ok = F.col("error_type").isNull()
    payload = J.render_object(
        F.col("_obj"),
        drop=[POINTS_KEY, DAY_KEY],
        extra=[
            (POINTS_KEY, F.when(F.col("_has_points"), J.double_json(F.col("_points")))),
            (DAY_KEY, J.quote(F.col("_day"))),
        ],
    )
    return (
        d.withColumn("record_id", F.coalesce(F.col("record_id"), F.lit(UNKNOWN_ID)))
        .withColumn("result", F.when(ok, F.lit(OK)).otherwise(F.lit(FAILED)))
        .withColumn("processing_date", F.when(ok, F.col("_day")))
        .withColumn("payload", F.when(ok, payload))
        .withColumn("_no_data", F.col("data").isNull())
        .withColumn("data", F.when(ok, F.lit(None).cast("string")).otherwise(F.coalesce(F.col("data"), F.lit(""))))
    )


def deliveries(df: DataFrame, day: Column | None = None) -> DataFrame:
    """The six delivery columns, one row per message."""
    return transform(df, day).select(*DELIVERY_COLUMNS)


def decode_records(df: DataFrame) -> DataFrame:
    """record_id as given, the first failing decode stage and the decoded text."""
    d = decode(df)
    return d.select(
        "record_id",
        decode_failure(F.col("record_id"), F.col("data"), F.col("_text"), F.col("_obj")).alias("failure"),
        F.col("_text").alias("text"),
    )


def normalize_points(df: DataFrame) -> DataFrame:
    """Points text and normalised value for every message whose payload is one JSON object."""
    d = decode(df)
    d = d.where(decode_failure(F.col("record_id"), F.col("data"), F.col("_text"), F.col("_obj")).isNull())
    d = with_points(d)
    return d.select(
        "record_id",
        F.col("_p_has").alias("has_puntos"),
        F.col("_p_text").alias("raw"),
        F.col("_p_value").alias("puntos"),
        (~F.col("_p_has") | F.col("_p_value").isNotNull()).alias("valid"),
    )


def stamp_date(df: DataFrame, day: Column | None = None) -> DataFrame:
    """Incoming and stamped processing day of every good record."""
    t = transform(df, day).where(F.col("result") == OK)
    return t.select(
        "record_id",
        F.col("_incoming_day").alias("incoming_date"),
        "processing_date",
        (F.col("_incoming_day").isNotNull() & (F.col("_incoming_day") != F.col("processing_date"))).alias("replaced"),
    )


def tag_records(df: DataFrame, day: Column | None = None) -> DataFrame:
    """Delivery result per record; good records carry their re-encoded line as data."""
    t = transform(df, day)
    ok = F.col("result") == OK
    return t.select(
        "record_id",
        "result",
        F.when(ok, encode_base64(F.concat(F.col("payload"), F.lit("\n")))).otherwise(F.col("data")).alias("data"),
        F.col("processing_date").alias("partition_day"),
    )


def encode_records(df: DataFrame, day: Column | None = None) -> DataFrame:
    """Good records re-encoded as base64 of their JSON line."""
    t = transform(df, day).where(F.col("result") == OK)
    return t.select("record_id", encode_base64(F.concat(F.col("payload"), F.lit("\n"))).alias("data"))
