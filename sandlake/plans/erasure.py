"""Erasing players from the raw zone, file by file.

The zone has one folder per day and, below it, one per delivered file (or batch).
A run that erases players copies only the files that hold them, without their
lines, and then names the copies in a manifest::

    <zone>/processing_date=<day>/file_name=<name>/              as delivered
    <zone>_rewritten/run=<id>/processing_date=<day>/...         copies without the erased lines
    <zone>_manifest/                                            which run holds a file's current lines

The manifest of a run is one file that appears at once, so a reader sees all old
files or all new ones, and a run that stops before leaves the zone as it was.

Delivered files are never deleted here.  Those that the manifest replaces still
hold the erased lines, so remove them with the storage's own tools once nothing
reads them; :func:`replaced_files` lists them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sandlake.functions import jsontext as J
from sandlake.operators import players as P
from sandlake.operators import rawzone as Z
from sandlake.sources.tables import folder_exists

LINES_SCHEMA = "value string, processing_date string, {part} string"
MANIFEST_SCHEMA = "processing_date string, part string, run string, number bigint, lines bigint, erased bigint"


def write_zone(raw_lines: DataFrame, zone: str, part: str = "file_name") -> None:
    """Write lines as a zone of text files, one folder per day and file."""
    raw_lines.select(F.col("line").alias("value"), Z.DAY, part).write.partitionBy(Z.DAY, part).option("lineSep", "\n").text(zone)


def manifest(spark: SparkSession, zone: str) -> DataFrame:
    """All entries of the zone's manifest; none if nothing was ever erased."""
    path = f"{zone}_manifest"
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path) if folder_exists(spark, path) else spark.createDataFrame([], MANIFEST_SCHEMA)


def current_lines(spark: SparkSession, zone: str, part: str = "file_name") -> DataFrame:
    """The zone's lines as they are now: ``line``, its day and its file."""
    reader = lambda columns: spark.read.schema(LINES_SCHEMA.format(part=part) + columns).option("lineSep", "\n")
    lines = reader("").text(zone).withColumn("run", F.lit(""))
    if folder_exists(spark, f"{zone}_manifest"):
        newest = manifest(spark, zone).groupBy(Z.DAY, F.col("part").alias(part)).agg(F.max_by("run", "number").alias("newest"))
        if folder_exists(spark, f"{zone}_rewritten"):
            lines = lines.unionByName(reader(", run string").text(f"{zone}_rewritten"))
        lines = lines.join(newest, [Z.DAY, part], "left").where(F.col("run") == F.coalesce("newest", F.lit("")))
    return lines.select(Z.DAY, part, F.col("value").alias("line"))


def replaced_files(spark: SparkSession, zone: str) -> DataFrame:
    """Day and file of everything delivered that the manifest has replaced."""
    return manifest(spark, zone).select(Z.DAY, "part").distinct()


def names_player(parsed: DataFrame, ids: Sequence[str]) -> Column:
    """True for lines about one of the players.

    A line that is one JSON object is about the player of its id.  Any other
    line, such as one cut off midway, is about a player whose id stands in it as a whole
    run of digits.
    """
    wanted = [str(i) for i in ids]
    runs = F.regexp_extract_all("line", F.lit("([0-9]+)"), F.lit(1))
    own = J.value_text(J.get_raw(F.col("_obj"), P.ID)).isin(wanted)
    return F.when(F.col("_obj").isNotNull(), F.coalesce(own, F.lit(False))).otherwise(
        F.arrays_overlap(runs, F.array(*map(F.lit, wanted)).cast("array<string>")))


def forget_players(spark: SparkSession, zone: str, ids: Sequence[str], part: str = "file_name") -> DataFrame:
    """Erase the lines of the players ``ids`` from the zone; per file, its lines before and those erased.

    All other lines keep their text.  The tables built on the zone are rebuilt
    from :func:`current_lines` by whoever owns them.
    """
    parsed = Z.parse_lines(current_lines(spark, zone, part))
    marked = parsed.select(Z.DAY, part, "line", names_player(parsed, ids).alias("_erase"))
    run, report_path = uuid.uuid4().hex, f"{zone}_reports/{uuid.uuid4().hex}"
    marked.groupBy(Z.DAY, part).agg(F.count(F.lit(1)).alias("lines"), F.count_if("_erase").alias("erased")).write.parquet(report_path)
    report = spark.read.schema(f"processing_date string, {part} string, lines bigint, erased bigint").parquet(report_path)
    touched = report.where("erased > 0")
    if not touched.isEmpty():
        rest = marked.where(~F.col("_erase")).join(touched.select(Z.DAY, part), [Z.DAY, part], "left_semi")
        rest.select(F.col("line").alias("value"), F.lit(run).alias("run"), Z.DAY, part).write.mode("append").partitionBy(
            "run", Z.DAY, part).option("lineSep", "\n").text(f"{zone}_rewritten")
        number = manifest(spark, zone).agg(F.coalesce(F.max("number"), F.lit(0)) + 1).first()[0]
        touched.select(Z.DAY, F.col(part).alias("part"), F.lit(run).alias("run"), F.lit(number).cast("bigint").alias("number"),
                       "lines", "erased").coalesce(1).write.mode("append").parquet(f"{zone}_manifest")
    return report
