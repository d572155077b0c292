"""Operators over parsed JSON objects: field kinds and schema discovery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandlake.functions import jsontext as J


def entries(df: DataFrame, obj: str = "_obj") -> DataFrame:
    """One row per top-level entry of each parsed object: ``_key``, ``_kind``; other columns kept."""
    others = [c for c in df.columns if c != obj]
    e = df.select(*others, F.explode(F.col(obj)).alias("_e"))
    return e.select(*others, J.unmark_key(F.col("_e.key")).alias("_key"), J.kind(F.col("_e.value")).alias("_kind"))


def combined_kind(kinds: Column) -> Column:
    """Kind of a key from the set of kinds of its values.

    Null values do not count; integers mixed with other numbers are
    ``number``; more than one remaining kind is ``mixed``; no non-null value
    gives null.
    """
    non_null = F.array_remove(kinds, "null")
    merged = F.when(
        F.array_contains(non_null, "number"), F.array_distinct(F.transform(non_null, lambda k: F.when(k == "integer", F.lit("number")).otherwise(k)))
    ).otherwise(non_null)
    return F.when(F.size(merged) == 0, F.lit(None).cast("string")).when(
        F.size(merged) == 1, F.element_at(merged, 1)
    ).otherwise(F.lit("mixed"))


def field_report(df: DataFrame, obj: str = "_obj") -> DataFrame:
    """Per top-level key: objects holding it, objects with a non-null value, and its kind."""
    e = entries(df.select(obj), obj)
    per_kind = e.groupBy("_key", "_kind").agg(F.count(F.lit(1)).alias("_n"))
    return per_kind.groupBy("_key").agg(
        F.sum("_n").alias("objects"),
        F.sum(F.when(F.col("_kind") != "null", F.col("_n")).otherwise(F.lit(0))).alias("non_null"),
        combined_kind(F.collect_set("_kind")).alias("kind"),
    )
