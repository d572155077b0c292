"""Composed batch jobs: tier table, team table, ingest backfill and the full refresh.

Each job takes its inputs by name or path and writes partitioned Parquet,
replacing what a previous run of the same job wrote at that path.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandlake.functions.dates import utc_day
from sandlake.operators import players as P
from sandlake.operators import rawzone as Z
from sandlake.operators import records as R
from sandlake.sources import lake
from sandlake.sources.tables import RAW_PLAYERS_SCHEMA

TIER_TABLE_SCHEMA = RAW_PLAYERS_SCHEMA + ", Categoria string"
TEAM_TABLE_SCHEMA = (
    "nombre_equipo string, total_puntos_equipo double, media_puntos_equipo double, numero_jugadores bigint, "
    "EquipoVoleyPlaya string"
)
DISCOVERED_SCHEMA = (
    "IdPersona string, ApellidosNombre string, Puntos double, EquipoVoleyPlaya string, processing_date string"
)


def read_raw_table(spark: SparkSession, database: str | None, table_name: str) -> DataFrame:
    """The named raw table, whole and unfiltered, with points cast to double."""
    name = f"{database}.{table_name}" if database else table_name
    df = spark.table(name)
    return df.withColumn(P.POINTS, F.col(P.POINTS).try_cast("double"))


def tier_table(raw: DataFrame) -> DataFrame:
    """Every raw row with its points tier."""
    return P.with_tier(raw)


def tier_job(spark: SparkSession, database: str | None, table_name: str, output_path: str) -> DataFrame:
    """Classify every row of the named raw table and write the tier table partitioned by tier."""
    out = tier_table(read_raw_table(spark, database, table_name))
    lake.write_partitioned(out, output_path, [P.TIER])
    return out


def team_job(spark: SparkSession, database: str | None, table_name: str, output_path: str) -> DataFrame:
    """Summarise the named raw table per team, write the team table partitioned by team and read it back."""
    return write_team_table(P.team_summary(read_raw_table(spark, database, table_name)), output_path)


def write_team_table(teams: DataFrame, path: str) -> DataFrame:
    """Write ``teams`` partitioned by team and read it back with the exact names.

    A folder name cannot tell an empty team name from a missing one, so the
    column ``nombre_equipo`` keeps the name as it is.
    """
    lake.write_partitioned(teams.withColumn("nombre_equipo", F.col(P.TEAM)), path, [P.TEAM])
    return exact_teams(teams.sparkSession, path)


def exact_teams(spark: SparkSession, path: str) -> DataFrame:
    """The written team table with every team's exact name."""
    return lake.read_partitioned(spark, path, TEAM_TABLE_SCHEMA).select(
        F.col("nombre_equipo").alias(P.TEAM), "total_puntos_equipo", "media_puntos_equipo", "numero_jugadores")


def read_tier_table(spark: SparkSession, path: str) -> DataFrame:
    return lake.read_partitioned(spark, path, TIER_TABLE_SCHEMA)


def read_team_table(spark: SparkSession, path: str) -> DataFrame:
    return lake.read_partitioned(spark, path, TEAM_TABLE_SCHEMA).select(
        P.TEAM, "total_puntos_equipo", "media_puntos_equipo", "numero_jugadores"
    )


def register_processed(spark: SparkSession, database: str, tier_path: str, team_path: str) -> list[str]:
    """Register the tier and team tables by name with all their partition folders."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    lake.register_table(spark, f"{database}.tiers", tier_path, TIER_TABLE_SCHEMA, [P.TIER])
    lake.register_table(spark, f"{database}.teams", team_path, TEAM_TABLE_SCHEMA, [P.TEAM])
    return [f"{database}.tiers", f"{database}.teams"]


def registration_report(spark: SparkSession, database: str) -> DataFrame:
    """Per registered processed table: partition column, partition folders and rows of a full scan."""
    reports = []
    for short, col in (("tiers", P.TIER), ("teams", P.TEAM)):
        name = f"{database}.{short}"
        reports.append(
            spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(short).alias("table_name"), F.lit(col).alias("partition_column"),
                lake.partition_count(spark, name).alias("partitions"), "rows",
            )
        )
    return reports[0].unionByName(reports[1])


def ingest_batch(messages: DataFrame, root: str) -> dict[str, str]:
    """Backfill ingest: tag every message once, then land good payloads by day and failures by type.

    The tagged deliveries are written first and both zones are derived from
    that written table, so each message is decoded exactly once.  All three
    folders are overwritten on a rerun.
    """
    paths = {"deliveries": f"{root}/deliveries", "raw": f"{root}/raw", "errors": f"{root}/errors"}
    t = R.transform(messages).select(*R.DELIVERY_COLUMNS, F.col("arrival_ts"), F.col("_no_data").alias("no_data"))
    t.write.mode("overwrite").option("compression", "snappy").parquet(paths["deliveries"])
    written = messages.sparkSession.read.parquet(paths["deliveries"])
    write_zones(written, paths["raw"], paths["errors"], mode="overwrite")
    return paths


def write_zones(tagged: DataFrame, raw_path: str, errors_path: str, mode: str) -> None:
    """Good payloads as JSON lines by processing day; failures as JSON lines by error type."""
    ok = tagged.where(F.col("result") == R.OK).select(F.col("payload").alias("value"), "processing_date")
    lake.write_partitioned(ok, raw_path, ["processing_date"], mode=mode, fmt="text")
    for kind in R.ERROR_TYPES:
        bad = tagged.where(F.col("error_type") == kind).select(
            "record_id", F.when(~F.col("no_data"), F.col("data")).alias("data"), utc_day(F.col("arrival_ts")).alias("arrival_day"))
        lake.write_partitioned(bad, f"{errors_path}/{kind}", [], mode=mode, fmt="json")


LOG = logging.getLogger(__name__)


@dataclass
class StageResult:
    stage: str
    status: str
    rows: int | None


def full_refresh(spark: SparkSession, raw_lines: DataFrame, root: str, database: str) -> DataFrame:
    """Discover the raw zone, run the tier job, the team job only if tiers succeeded, then register.

    Returns one row per stage (discover, tier, team, register) with its status
    and the rows it wrote.
    """
    results: list[StageResult] = []
    raw_path, tier_path, team_path = f"{root}/raw_table", f"{root}/tiers", f"{root}/teams"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    try:
        discovered = Z.discovered_rows(raw_lines)
        lake.write_partitioned(discovered, raw_path, ["processing_date"])
        lake.register_table(spark, f"{database}.raw", raw_path, DISCOVERED_SCHEMA, ["processing_date"])
        n = spark.table(f"{database}.raw").count()
        results.append(StageResult("discover", "SUCCEEDED", n))
    except Exception:
        LOG.exception("Stage discover failed")
        results.append(StageResult("discover", "FAILED", 0))
    tier_ok = False
    if results[0].status == "SUCCEEDED":
        try:
            tier_job(spark, database, "raw", tier_path)
            results.append(StageResult("tier", "SUCCEEDED", spark.read.schema(
                DISCOVERED_SCHEMA + ", Categoria string").parquet(tier_path).count()))
            tier_ok = True
        except Exception:
            LOG.exception("Stage tier failed")
            results.append(StageResult("tier", "FAILED", 0))
    else:
        results.append(StageResult("tier", "SKIPPED", 0))
    if tier_ok:
        try:
            team_job(spark, database, "raw", team_path)
            results.append(StageResult("team", "SUCCEEDED", spark.read.schema(TEAM_TABLE_SCHEMA).parquet(team_path).count()))
        except Exception:
            LOG.exception("Stage team failed")
            results.append(StageResult("team", "FAILED", 0))
    else:
        results.append(StageResult("team", "SKIPPED", 0))
    registered = 0
    try:
        if tier_ok:
            lake.register_table(spark, f"{database}.tiers", tier_path, DISCOVERED_SCHEMA + ", Categoria string",
                                ["Categoria"])
            registered += 1
        if results[2].status == "SUCCEEDED":
            lake.register_table(spark, f"{database}.teams", team_path, TEAM_TABLE_SCHEMA, [P.TEAM])
            registered += 1
        results.append(StageResult("register", "SUCCEEDED" if registered == 2 else "FAILED", registered))
    except Exception:
        LOG.exception("Stage register failed")
        results.append(StageResult("register", "FAILED", registered))
    return spark.createDataFrame(
        [(r.stage, r.status, r.rows) for r in results], "stage string, status string, rows bigint"
    )

