"""Tier and team tables kept as versions, each refresh adding only what is new.

::

    <store>/tiers/version=<n>/      tier rows of the raw lines that version n added, by tier
    <store>/teams/version=<n>/      sums of the teams that version n changed
    <store>/published/              one row per version, written last

A version exists from the moment its row is published.  Readers take the newest
published version of both tables, so they see all of a refresh or nothing of it,
and a refresh that fails leaves the current version in place.  Older versions stay readable.

Sums of points, of rows with points and of rows merge by adding, so a refresh reads
the new lines and the last sums of their teams, never older lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sandlake.functions.numbers import round_half_away
from sandlake.functions.tiers import classify
from sandlake.operators import players as P
from sandlake.operators import rawzone as Z
from sandlake.plans.jobs import DISCOVERED_SCHEMA
from sandlake.sources.tables import folder_exists
from sandlake.streaming.ingest import start_batches

PUBLISHED_SCHEMA = "version int, processing_date string, batch string"
TIERS_SCHEMA = f"{DISCOVERED_SCHEMA}, version int, {P.TIER} string"
SUMS_SCHEMA = f"{P.TEAM} string, total double, with_points bigint, rows bigint, version int"


def _read(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    path = f"{store}/{name}"
    return spark.read.schema(schema).parquet(path) if folder_exists(spark, path) else spark.createDataFrame([], schema)


def published(spark: SparkSession, store: str) -> DataFrame:
    """Every published version with its newest day."""
    return _read(spark, store, "published", PUBLISHED_SCHEMA)


def publish_version(lines: DataFrame, batch: str, store: str) -> None:
    """Publish the tables with the raw-zone ``lines`` (``line``, ``processing_date``) added, as one new version.

    ``batch`` names the lines; publishing the same batch again changes nothing.
    """
    spark = lines.sparkSession
    last = published(spark, store).agg(F.coalesce(F.max("version"), F.lit(0)), F.max("processing_date"),
                                       F.coalesce(F.max(F.col("batch") == batch), F.lit(False))).first()
    if last[2]:
        return
    version = last[0] + 1
    rows = Z.discovered_rows(lines).withColumn(P.TIER, classify(F.col(P.POINTS)))
    rows.write.mode("overwrite").partitionBy(P.TIER).parquet(f"{store}/tiers/version={version}")
    added = spark.read.schema(f"{DISCOVERED_SCHEMA}, {P.TIER} string").parquet(f"{store}/tiers/version={version}")
    new = added.groupBy(P.TEAM).agg(F.sum(P.POINTS).alias("total"), F.count(P.POINTS).alias("with_points"), F.count(F.lit(1)).alias("rows"))
    known = newest_sums(spark, store, last[0]).join(
        new.select(F.col(P.TEAM).alias("_team")), F.col(P.TEAM).eqNullSafe(F.col("_team")), "left_semi")
    merged = known.unionByName(new).groupBy(P.TEAM).agg(*(F.sum(c).alias(c) for c in ("total", "with_points", "rows")))
    merged.write.mode("overwrite").parquet(f"{store}/teams/version={version}")
    day = lines.agg(F.greatest(F.max(Z.DAY), F.lit(last[1])).alias("processing_date"))
    day.select(F.lit(version).alias("version"), "processing_date", F.lit(batch).alias("batch")).coalesce(1).write.mode("append").parquet(
        f"{store}/published")


def newest_sums(spark: SparkSession, store: str, version: int) -> DataFrame:
    """Each team's sums as of ``version``."""
    sums = _read(spark, store, "teams", SUMS_SCHEMA).where(F.col("version") <= version)
    return sums.groupBy(P.TEAM).agg(F.max_by(F.struct("total", "with_points", "rows"), "version").alias("s")).select(P.TEAM, "s.*")


def team_columns() -> list:
    """The team table's columns from a team's sums."""
    mean = F.when(F.col("with_points") > 0, F.col("total") / F.col("with_points"))
    return [P.TEAM, F.col("total").alias("total_puntos_equipo"), round_half_away(mean).alias("media_puntos_equipo"),
            F.col("rows").alias("numero_jugadores")]


def team_versions(spark: SparkSession, store: str) -> DataFrame:
    """The team table of every published version."""
    versions = published(spark, store)
    newest = versions.select(F.max("version")).scalar()
    after = F.lead("version").over(Window.partitionBy(P.TEAM).orderBy("version"))
    held = _read(spark, store, "teams", SUMS_SCHEMA).where(F.col("version") <= newest).withColumn(
        "until", F.coalesce(after - 1, newest)).withColumn("version", F.explode(F.sequence("version", "until")))
    return held.join(versions, "version").select("version", "processing_date", *team_columns())


def read_tiers(spark: SparkSession, store: str, version: int | None = None) -> DataFrame:
    """The tier table of ``version``, by default the newest."""
    until = published(spark, store).select(F.max("version")).scalar() if version is None else F.lit(version)
    return _read(spark, store, "tiers", TIERS_SCHEMA).where(F.col("version") <= until).drop("version")


def register_newest(spark: SparkSession, store: str, database: str) -> None:
    """Register ``tiers`` and ``teams`` as views that always show the newest published version."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    newest = f"version <= (SELECT max(version) FROM parquet.`{store}/published`)"
    columns = [f.name for f in spark.createDataFrame([], TIERS_SCHEMA).schema if f.name != "version"]
    spark.sql(f"CREATE OR REPLACE VIEW {database}.tiers AS SELECT {', '.join(columns)} FROM parquet.`{store}/tiers` WHERE {newest}")
    spark.sql(f"""CREATE OR REPLACE VIEW {database}.teams AS
        SELECT {P.TEAM}, s.total AS total_puntos_equipo, round(s.total / nullif(s.with_points, 0), 2) AS media_puntos_equipo,
               s.rows AS numero_jugadores
        FROM (SELECT {P.TEAM}, max_by(struct(total, with_points, rows), version) AS s
              FROM parquet.`{store}/teams` WHERE {newest} GROUP BY {P.TEAM})""")


def start_refresh(spark: SparkSession, zone: str, store: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start refreshing the tables from the files of the raw zone that ``checkpoint`` has not seen yet."""
    lines = spark.readStream.schema("value string, processing_date string").option("lineSep", "\n").text(zone).select(
        F.col("value").alias("line"), Z.DAY)
    return start_batches(lines, lambda df, batch: publish_version(df, batch, store), checkpoint, trigger)
