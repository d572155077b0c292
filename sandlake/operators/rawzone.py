"""Operators over the raw zone read line by line (one JSON object per line, folder day)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandlake.functions import jsontext as J
from sandlake.functions.numbers import parse_decimal_text
from sandlake.operators import records as R
from sandlake.operators.objects import combined_kind, entries

DAY = "processing_date"


def parse_lines(raw_lines: DataFrame, text: str = "line") -> DataFrame:
    """Add ``_obj``: the marked entries of lines that are exactly one JSON object, else null.

    Lines that were parsed before are returned as they are.
    """
    return raw_lines if "_obj" in raw_lines.columns else J.with_object(raw_lines, text, "_obj")


def parsed_once(raw_lines: DataFrame, path: str) -> DataFrame:
    """The parsed lines, written to ``path`` and read back, for jobs that derive several results from them."""
    parsed = parse_lines(raw_lines).select(DAY, "file_name", "line_no", "_obj")
    parsed.write.parquet(path)
    return raw_lines.sparkSession.read.schema(parsed.schema).parquet(path)


def with_cast_points(df: DataFrame, obj: str = "_obj", key: str = "Puntos", prefix: str = "_c") -> DataFrame:
    """Add ``<prefix>_has`` and ``<prefix>_value``: points as the batch jobs cast them.

    JSON numbers are taken as given; strings only when they are a plain
    decimal literal (or signed NaN / Infinity) after trimming; anything else
    is null.
    """
    d = J.with_field(df, obj, key, prefix)
    kind, text = F.col(f"{prefix}_kind"), F.col(f"{prefix}_text")
    return d.withColumn(
        f"{prefix}_value", F.when(kind.isin("string", "integer", "number"), parse_decimal_text(text))
    )


def with_string_field(df: DataFrame, obj: str, key: str, out: str) -> DataFrame:
    """Add ``out``: the value of a top-level key when it is a JSON string, else null."""
    d = J.with_field(df, obj, key, "_s")
    return d.withColumn(out, F.when(F.col("_s_kind") == "string", F.col("_s_text"))).drop(
        "_s_raw", "_s_has", "_s_kind", "_s_text"
    )


def with_text_field(df: DataFrame, obj: str, key: str, out: str) -> DataFrame:
    """Add ``out``: the value of a top-level key as text (strings as is, numbers as JSON text)."""
    return df.withColumn(out, J.value_text(J.get_raw(F.col(obj), key)))


def points_cast_report(raw_lines: DataFrame) -> DataFrame:
    """Per object line: whether ``Puntos`` exists and its value under the batch cast."""
    p = with_cast_points(parse_lines(raw_lines).where(F.col("_obj").isNotNull()))
    return p.select("file_name", "line_no", F.col("_c_has").alias("has_key"), F.col("_c_value").alias("puntos"))


def payload_day(raw_lines: DataFrame) -> DataFrame:
    """Payload day of every line against the day of the folder holding it."""
    p = with_string_field(parse_lines(raw_lines), "_obj", DAY, "payload_day")
    pday = F.col("payload_day")
    return p.select(
        "file_name", "line_no", "payload_day", F.col(DAY).alias("folder_day"),
        F.when(pday.isNotNull(), pday == F.col(DAY)).alias("matches"),
    )


def discovered_rows(raw_lines: DataFrame, text: str = "line") -> DataFrame:
    """Rows of the raw table as discovery builds them: one per object line, folder day wins."""
    p = parse_lines(raw_lines, text).where(F.col("_obj").isNotNull())
    p = with_text_field(p, "_obj", "IdPersona", "IdPersona")
    p = with_text_field(p, "_obj", "ApellidosNombre", "ApellidosNombre")
    p = with_string_field(with_cast_points(p), "_obj", "EquipoVoleyPlaya", "EquipoVoleyPlaya")
    return p.select("IdPersona", "ApellidosNombre", F.col("_c_value").alias("Puntos"), "EquipoVoleyPlaya", F.col(DAY))


def typed_players(raw_lines: DataFrame) -> DataFrame:
    """One typed player row per object line, whichever schema the line was written with.

    Points come from ``Puntos`` or, only without that key, from ``puntos``, with
    thousands commas deleted.  Names and ids keep strings and numbers as text.
    All other keys stay together in ``rest``, as a JSON object or null.
    """
    p = parse_lines(raw_lines).where(F.col("_obj").isNotNull())
    names = ["IdPersona", "ApellidosNombre", "EquipoVoleyPlaya"]
    for name in names:
        p = J.with_field(p, "_obj", name, "_t").withColumn(
            name, F.when(F.col("_t_kind").isin("string", "integer", "number"), F.col("_t_text")))
    p = R.with_points(R.with_points(p, prefix="_p"), key="puntos", prefix="_q")
    p = p.withColumn("rest", J.render_object(F.col("_obj"), drop=[*names, "Puntos", "puntos", DAY], extra=[]))
    return p.select(
        "file_name", "line_no", "IdPersona", "ApellidosNombre",
        F.when(F.col("_p_has"), F.col("_p_value")).otherwise(F.col("_q_value")).alias("Puntos"),
        "EquipoVoleyPlaya", DAY, F.when(F.col("rest") != "{}", F.col("rest")).alias("rest"))


def discover_columns(raw_lines: DataFrame) -> DataFrame:
    """Columns of the raw zone with the JSON kind of their values and non-null counts.

    The folder day is a column of its own (kind string, present on every
    object line) and hides any payload key of the same name.
    """
    p = parse_lines(raw_lines).where(F.col("_obj").isNotNull()).select("_obj")
    e = entries(p).where(F.col("_key") != DAY)
    per_kind = e.groupBy("_key", "_kind").agg(F.count(F.lit(1)).alias("_n"))
    cols = per_kind.groupBy(F.col("_key").alias("column_name")).agg(
        combined_kind(F.collect_set("_kind")).alias("kind"),
        F.sum(F.when(F.col("_kind") != "null", F.col("_n")).otherwise(F.lit(0))).cast("long").alias("non_null"),
    )
    day = p.agg(F.lit(DAY).alias("column_name"), F.lit("string").alias("kind"), F.count(F.lit(1)).alias("non_null"))
    return cols.unionByName(day)


def skipped_lines(raw_lines: DataFrame) -> DataFrame:
    """Lines discovery skips: blank, broken or not a single JSON object."""
    return parse_lines(raw_lines).where(F.col("_obj").isNull()).select(DAY, "file_name", "line_no")
