"""The current player ranking as ranking files that the publisher reads.

::

    <folder>/files/export=<id>/first=<n>/   one JSON array: the players from position n on
    <folder>/published/                     one row per export, written last

Readers take the newest published export only, so a rerun replaces the files as a
whole and a run that stops midway leaves the earlier ones in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sandlake.functions.numbers import grouped_text
from sandlake.operators import players as P
from sandlake.operators import snapshots as S
from sandlake.sources.tables import folder_exists

#: Players in one file at most, so that a task holds one file's text.
FILE_PLAYERS = 10_000
PUBLISHED_SCHEMA = "number int, export string"


def _last_export(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    path = f"{folder}/published"
    if not folder_exists(spark, path):
        return 0, None
    last = spark.read.schema(PUBLISHED_SCHEMA).parquet(path).agg(F.max(F.struct("number", "export")).alias("last")).select("last.*").first()
    return last.number or 0, last.export


def with_positions(ranked: DataFrame, path: str) -> DataFrame:
    """``ranked``, a sorted frame, with ``position`` counted from 1 through all its rows.

    The sorted rows are written under ``path`` with their place in their partition;
    a position is that place plus the rows of the partitions before.
    """
    ranked.withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    placed = ranked.sparkSession.read.parquet(path).withColumn("_split", F.shiftright("_place", 33))
    before = F.sum("_rows").over(Window.orderBy("_split").rowsBetween(Window.unboundedPreceding, -1))
    starts = placed.groupBy("_split").agg(F.count(F.lit(1)).alias("_rows")).select("_split", F.coalesce(before, F.lit(0)).alias("_start"))
    position = F.col("_start") + F.col("_place").bitwiseAND(2 ** 33 - 1) + 1
    return placed.join(F.broadcast(starts), "_split").withColumn("position", position).drop("_split", "_start", "_place")


def export_ranking(raw: DataFrame, folder: str, file_players: int = FILE_PLAYERS) -> None:
    """Write the current ranking of the raw player table ``raw`` as a new export under ``folder``.

    Players go by their current points, highest first (NaN above all, null last),
    and then by id.  Points are formatted text, left out when null.
    """
    spark, export = raw.sparkSession, uuid.uuid4().hex
    ranked = P.latest_names(raw).join(P.latest_points(raw), P.ID).select(P.ID, P.NAME, F.col("points").alias(P.POINTS), F.col("team").alias(P.TEAM))
    placed = with_positions(ranked.orderBy(F.col(P.POINTS).desc_nulls_last(), P.ID), f"{folder}/ranked/export={export}")
    keep_nulls = {"ignoreNullFields": "false"}
    player = F.when(F.col(P.POINTS).isNull(), F.to_json(F.struct(P.ID, P.NAME, P.TEAM), keep_nulls)).otherwise(
        F.to_json(F.struct(P.ID, P.NAME, grouped_text(F.col(P.POINTS)).alias(P.POINTS), P.TEAM), keep_nulls))
    filed = placed.select("position", player.alias("player"), (F.col("position") - F.pmod(F.col("position") - 1, F.lit(file_players))).alias("first"))
    listed = F.transform(F.array_sort(F.collect_list(F.struct("position", "player"))), lambda p: p["player"])
    filed.groupBy("first").agg(F.concat(F.lit("["), F.array_join(listed, ","), F.lit("]")).alias("value")) \
        .write.partitionBy("first").text(f"{folder}/files/export={export}")
    number = _last_export(spark, folder)[0] + 1
    spark.range(1).select(F.lit(number).alias("number"), F.lit(export).alias("export")).write.mode("append").parquet(f"{folder}/published")


def ranking_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files of the newest export in the publisher's form; ``snapshot_id`` is the position of a file's first player."""
    files = spark.read.schema("value string").option("wholetext", "true").text(
        f"{folder}/files/export={_last_export(spark, folder)[1]}")
    # From the path, as an export without players has no folder to find the column in.
    first = F.regexp_extract("_metadata.file_path", "/first=([0-9]+)/[^/]*$", 1).cast("bigint")
    return files.select(first.alias("snapshot_id"), F.col("_metadata.file_modification_time").alias("exported_at"),
                        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("body"))


def exported_players(spark: SparkSession, folder: str) -> DataFrame:
    """Every player of the newest export as read back from its files."""
    return S.json_array_scan(ranking_files(spark, folder)).select(
        (F.col("snapshot_id") + F.col("position")).alias("position"), *S.PLAYER_FIELDS)
