"""Mending failed messages, so that they can be ingested again.

Four faults can be mended without guessing at content:

* a missing record id becomes ``unknown``;
* base64 text that only lacks its padding is completed;
* one byte-order mark at the start of the payload is dropped;
* a ``Puntos`` that holds no number at all (null, or text without a digit that
  is no float literal either) is removed, as absent points are valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandlake.functions import jsontext as J
from sandlake.functions.encoding import decode_base64_lenient, utf8_text
from sandlake.operators import records as R

BYTE_ORDER_MARK = chr(0xFEFF)


def decode_padded(data: Column) -> Column:
    """Decoded bytes of base64 text, with the padding it may lack; null where padding does not help."""
    return F.coalesce(*(decode_base64_lenient(F.concat(data, F.lit(padding))) for padding in ("", "=", "==")))


def without_empty_points(decoded: DataFrame) -> DataFrame:
    """The parsed objects without a points entry that holds no number."""
    d = R.with_points(decoded, prefix="_m")
    wordy = (F.col("_m_kind") == "string") & F.col("_m_value").isNull() & ~F.col("_m_text").rlike("[0-9]")
    drop = F.col("_m_has") & ((F.col("_m_kind") == "null") | wordy)
    others = F.filter("_obj", lambda e: e["key"] != F.lit(J.marked_key(R.POINTS_KEY)))
    return d.withColumn("_obj", J.pinned(F.when(drop, others).otherwise(F.col("_obj"))))


def ingest_again(failures: DataFrame) -> DataFrame:
    """Failed messages (``record_id``, ``data``, ``error_type``, ``arrival_day``) mended and tagged anew.

    Keeps these columns as they came and adds ``error_after`` (null where the
    mended record is good), its ``processing_date``, ``Puntos`` and ``payload``.
    """
    kept = failures.withColumn("_first", F.col("error_type")).withColumn("_given", F.col("data")).withColumn(
        "record_id", F.coalesce("record_id", F.lit(R.UNKNOWN_ID)))
    text = utf8_text(decode_padded(F.col("data")))
    bare = F.when(F.col("_decoded").startswith(BYTE_ORDER_MARK), F.substr("_decoded", F.lit(2))).otherwise(F.col("_decoded"))
    decoded = J.with_object(kept.withColumn("_decoded", text).withColumn("_text", bare), "_text", "_obj")
    tagged = R.tag_decoded(without_empty_points(decoded), F.col("arrival_day"))
    return tagged.select(
        "record_id", F.col("_given").alias("data"), F.col("_first").alias("error_type"), "arrival_day",
        F.col("error_type").alias("error_after"), "processing_date",
        F.when(F.col("error_type").isNull(), F.col("_points")).alias("Puntos"), "payload")
