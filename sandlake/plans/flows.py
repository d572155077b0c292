"""Whole runs from the source to the answer, over the zones that they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sandlake.functions import jsontext as J
from sandlake.functions.dates import utc_date
from sandlake.functions.tiers import TIER_LABELS
from sandlake.operators import players as P
from sandlake.operators import rawzone as Z
from sandlake.operators import records as R
from sandlake.operators.ranking import join_null_safe, rank_desc
from sandlake.plans import erasure, jobs
from sandlake.plans.publish import publish_snapshots
from sandlake.sources import lake
from sandlake.sources.tables import folder_exists
from sandlake.streaming import ingest as ST

#: Input of one delivery at most.
DELIVERY_BYTES = 64 * 1024 * 1024
TYPED_SCHEMA = ("file_name string, line_no bigint, IdPersona string, ApellidosNombre string, Puntos double, "
                "EquipoVoleyPlaya string, rest string, processing_date string")


def landing_ingest(spark: SparkSession, snapshots: DataFrame, root: str) -> DataFrame:
    """Publish ranking files to a landing folder, ingest it as a stream and read both zones back.

    One row per published message: its key, result, error type, day, points and
    payload, the payload of a failed one as it was published.
    """
    landing = publish_snapshots(snapshots, root)["landing"]
    messages = spark.readStream.schema(R.MESSAGE_SCHEMA).option("maxBytesPerTrigger", str(DELIVERY_BYTES)).json(landing)
    ST.run_to_end(ST.start_ingest(messages, f"{root}/zones", f"{root}/checkpoint"))
    good = ST.read_raw_zone(spark, f"{root}/zones").select(
        "value", "processing_date", F.lit(R.OK).alias("result"), F.lit(None).cast("string").alias("error_type"))
    failed = ST.read_errors(spark, f"{root}/zones").select(
        F.unbase64("data").cast("string").alias("value"), F.lit(None).cast("string").alias("processing_date"),
        F.lit(R.FAILED).alias("result"), "error_type")
    landed = Z.with_cast_points(Z.parse_lines(good.unionByName(failed), "value"))
    return landed.select(
        J.value_text(J.get_raw(F.col("_obj"), P.ID)).alias("partition_key"), "result", "error_type", "processing_date",
        F.when(F.col("result") == R.OK, F.col("_c_value")).alias("Puntos"), F.col("value").alias("payload"))


def ingest_with_stops(spark: SparkSession, messages: DataFrame, root: str) -> DataFrame:
    """Ingest a message table that arrives in parts, stopping after each; the deliveries of all runs.

    Each third of the month's days is appended to a landing folder and ingested to its end by a
    run of its own, as after a stop.
    """
    day = F.dayofmonth(utc_date(F.col("arrival_ts")))
    for part, (low, high) in enumerate([(0, 10), (10, 20), (20, 31)]):
        messages.where((day > low) & (day <= high)).write.parquet(f"{root}/landing/part={part}")
        source = spark.readStream.schema(f"{R.MESSAGE_SCHEMA}, part int").parquet(f"{root}/landing").drop("part")
        ST.run_to_end(ST.start_ingest(source, f"{root}/zones", f"{root}/checkpoint"))
    return ST.read_deliveries(spark, f"{root}/zones").select(*R.DELIVERY_COLUMNS)


def raw_zone_lines(spark: SparkSession, raw_path: str) -> DataFrame:
    """Lines of a raw zone folder with their day, as the refresh takes them; without those of erased players."""
    if folder_exists(spark, f"{raw_path}_manifest"):
        return erasure.current_lines(spark, raw_path, "batch").select("line", Z.DAY)
    return spark.read.schema("value string, processing_date string").text(raw_path).select(
        F.col("value").alias("line"), "processing_date")


def final_ranking(spark: SparkSession, messages: DataFrame, root: str, database: str) -> DataFrame:
    """Ingest a message stream, refresh the processed tables and rank the teams from them.

    ``messages`` is a streaming source.  The stage report is written under
    ``report``; a failed stage ends the run.
    """
    ST.run_to_end(ST.start_ingest(messages, f"{root}/zones", f"{root}/checkpoint"))
    report = jobs.full_refresh(spark, raw_zone_lines(spark, ST.zone_paths(f"{root}/zones")["raw"]), f"{root}/lake", database)
    report.write.json(f"{root}/report")
    failed = [r.stage for r in report.where("status <> 'SUCCEEDED'").collect()]
    if failed:
        raise RuntimeError(f"Refresh stages without success: {', '.join(failed)}")
    tiers = spark.table(f"{database}.tiers").groupBy(P.TEAM).agg(
        *[F.count_if(F.col(P.TIER) == label).alias(label.lower()) for label in TIER_LABELS])
    teams = rank_desc(jobs.exact_teams(spark, f"{root}/lake/teams"), "total_puntos_equipo")
    return join_null_safe(teams, tiers, [P.TEAM]).select(
        "rank", P.TEAM, "total_puntos_equipo", "media_puntos_equipo", "numero_jugadores", "platino", "oro", "plata", "bronce")


def typed_table(spark: SparkSession, raw_lines: DataFrame, root: str, name: str) -> DataFrame:
    """Write all object lines as one typed player table by day, register it as ``name`` and read it.

    Other lines are set aside under ``skipped`` with their file and number.
    """
    parsed = Z.parsed_once(raw_lines, f"{root}/parsed")
    lake.write_partitioned(Z.typed_players(parsed), f"{root}/players", [Z.DAY])
    Z.skipped_lines(parsed).write.mode("overwrite").json(f"{root}/skipped")
    lake.register_table(spark, name, f"{root}/players", TYPED_SCHEMA, [Z.DAY])
    return spark.table(name)


def compact_zone(raw_lines: DataFrame, path: str, file_bytes: int = 32 * 1024 * 1024) -> DataFrame:
    """Write each day's lines as few files of about ``file_bytes`` under ``path`` and read them back.

    A line's file follows from its place in the day's bytes: prefix sums over the
    totals of the input partitions, then within each.  A file passes
    ``file_bytes`` by its last line at most.  The merged zone is a folder of its
    own and the input stays untouched, so a run that stops midway changes nothing.
    """
    spark = raw_lines.sparkSession
    placed = raw_lines.select(
        Z.DAY, "line", (F.octet_length("line") + 1).cast("long").alias("_size"), F.spark_partition_id().alias("_split"),
        F.monotonically_increasing_id().alias("_place"))
    placed.write.parquet(f"{path}/placed")  # fixes the order in which the places are counted
    placed = spark.read.schema(placed.schema).parquet(f"{path}/placed")
    before = Window.partitionBy(Z.DAY).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(Z.DAY, "_split").agg(F.sum("_size").alias("_bytes")).select(
        Z.DAY, "_split", F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(Z.DAY, "_split").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("_offset") + F.coalesce(F.sum("_size").over(inside), F.lit(0))
    filed = placed.join(offsets, [Z.DAY, "_split"]).select(
        F.col("line").alias("value"), Z.DAY, F.floor(at / file_bytes).cast("int").alias("part"))
    filed.repartition(Z.DAY, "part").write.partitionBy(Z.DAY, "part").option("lineSep", "\n").text(f"{path}/merged")
    merged = spark.read.schema("value string, processing_date string, part int").option("lineSep", "\n").text(f"{path}/merged")
    name = F.regexp_extract("_metadata.file_path", "/processing_date=[^/]*/(.*)$", 1)
    return merged.select(Z.DAY, name.alias("file_name"), F.col("value").alias("line"))
