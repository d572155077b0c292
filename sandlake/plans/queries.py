"""Named queries over a folder of input tables.

Every function takes a ``SparkSession`` and the folder holding the tables
(``ranking_messages``, ``ranking_snapshots``, ``raw_players``, ``raw_lines``)
and returns a DataFrame over the whole input.  Jobs that write zones or
tables do so under a fresh folder of the session's shared checkpoint root
and return what they read back.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandlake.operators import messages as M
from sandlake.operators import players as P
from sandlake.operators import rawzone as Z
from sandlake.operators import records as R
from sandlake.operators import snapshots as S
from sandlake.plans import jobs
from sandlake.sources import lake
from sandlake.sources.tables import (
    RAW_PLAYERS_SCHEMA, new_work_dir, read_table, spread, stream_table,
)
from sandlake.streaming import ingest as ST


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "ranking_messages"))


def _message_table(spark: SparkSession, root: str) -> DataFrame:
    """The message table as stored, for queries that do not decode payloads."""
    return read_table(spark, root, "ranking_messages")


def _message_stream(spark: SparkSession, root: str, **options) -> DataFrame:
    return spread(stream_table(spark, root, "ranking_messages", R.MESSAGE_SCHEMA, **options))


def _players(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_players")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_lines")


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ranking_snapshots")


def _database(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


# --- per-record ingest steps ------------------------------------------------------------------

def decode_records(spark: SparkSession, root: str) -> DataFrame:
    """Decode each message's payload, marking the first stage that fails."""
    return R.decode_records(_messages(spark, root))


def normalize_points(spark: SparkSession, root: str) -> DataFrame:
    """Points text and comma-free float of every message whose payload is one JSON object."""
    return R.normalize_points(_messages(spark, root))


def stamp_date(spark: SparkSession, root: str) -> DataFrame:
    """Incoming and stamped processing day of every good record."""
    return R.stamp_date(_messages(spark, root))


def encode_records(spark: SparkSession, root: str) -> DataFrame:
    """Good records re-encoded as base64 JSON lines."""
    return R.encode_records(_messages(spark, root))


def tag_records(spark: SparkSession, root: str) -> DataFrame:
    """Delivery result and data for every record."""
    return R.tag_records(_messages(spark, root))


# --- ingest jobs ------------------------------------------------------------------------------

def batch_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One-off ingest of the whole message table into raw and error zones (overwriting them)."""
    out = new_work_dir(spark, "batch_ingest")
    paths = jobs.ingest_batch(_messages(spark, root), out)
    return spark.read.parquet(paths["deliveries"]).select(*R.DELIVERY_COLUMNS)


def stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Streaming ingest of the message table; returns the deliveries landed by the stream."""
    out = new_work_dir(spark, "stream_ingest")
    src = _message_stream(spark, root)
    ST.run_to_end(ST.start_ingest(src, out, f"{out}/_checkpoint"))
    ST.run_to_end(ST.start_ingest(_message_stream(spark, root), out, f"{out}/_checkpoint"))
    return ST.read_deliveries(spark, out).select(*R.DELIVERY_COLUMNS)


def stream_ingest_restart(spark: SparkSession, root: str) -> DataFrame:
    """Streaming ingest in several runs with stops between them; equal to one uninterrupted run."""
    from sandlake.plans import flows

    return flows.ingest_with_stops(spark, _message_table(spark, root), new_work_dir(spark, "stream_ingest_restart"))


def dedup_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Streaming ingest that lands each repeated delivery only once."""
    out = new_work_dir(spark, "dedup_ingest")
    for _ in range(2):
        src = _message_stream(spark, root)
        ST.run_to_end(ST.start_ingest(src, out, f"{out}/_checkpoint", dedup=True))
    return ST.read_deliveries(spark, out).select(*R.DELIVERY_COLUMNS)


def dead_letter_sink(spark: SparkSession, root: str) -> DataFrame:
    """Failed records read back from the error zone written by the streaming ingest."""
    out = new_work_dir(spark, "dead_letters")
    ST.run_to_end(ST.start_ingest(_message_stream(spark, root), out, f"{out}/_checkpoint"))
    return ST.read_errors(spark, out).select("record_id", F.coalesce("data", F.lit("")).alias("data"), "error_type", "arrival_day")


def dead_letter_replay(spark: SparkSession, root: str) -> DataFrame:
    """Failed records mended and ingested again: what each failed for, and what it still fails for."""
    from sandlake.streaming import replay

    out = new_work_dir(spark, "dead_letter_replay")
    ST.run_to_end(ST.start_ingest(_message_stream(spark, root), out, f"{out}/_checkpoint"))
    ST.run_to_end(replay.start_replay(spark, out, f"{out}/_replay"))
    return replay.read_replays(spark, out).select(
        "record_id", F.coalesce("data", F.lit("")).alias("data"), "error_type", "error_after", "processing_date", "Puntos")


def raw_day_sink(spark: SparkSession, root: str) -> DataFrame:
    """Good records per day folder of the raw zone written by the streaming ingest."""
    out = new_work_dir(spark, "raw_day_sink")
    ST.run_to_end(ST.start_ingest(_message_stream(spark, root), out, f"{out}/_checkpoint"))
    lines = Z.with_cast_points(Z.parse_lines(ST.read_raw_zone(spark, out), "value"))
    landed = lines.select("processing_date", F.col("_c_has").alias("_has"), F.col("_c_value").alias("_p"))
    return landed.groupBy("processing_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_has")).alias("with_points"),
        F.count_if(F.isnan("_p") | (F.abs(F.col("_p")) == float("inf"))).alias("nan_or_infinite"),
    )


def buffered_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Ingest in micro-batches capped at 64 MB of input (60 s trigger when run continuously).

    Returns one row per delivered micro-batch: records, good records and the
    characters of good payloads it landed.
    """
    out = new_work_dir(spark, "buffered_delivery")
    src = _message_stream(spark, root, max_bytes=64 * 1024 * 1024)
    ST.run_to_end(ST.start_ingest(src, out, f"{out}/_checkpoint"))
    d = ST.read_deliveries(spark, out)
    return d.groupBy(F.substring_index("batch", "-", -1).cast("long").alias("batch")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("result") == R.OK).alias("ok"),
        F.sum(F.length("payload")).cast("long").alias("payload_chars"),
    )


def landing_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ranking files published to a landing folder and streamed from there into the zones."""
    from sandlake.plans import flows

    return flows.landing_ingest(spark, _snapshots(spark, root), new_work_dir(spark, "landing_ingest"))


def final_ranking_run(spark: SparkSession, root: str) -> DataFrame:
    """The final team ranking, from the message stream through zones and processed tables."""
    from sandlake.plans import flows

    return flows.final_ranking(spark, _message_stream(spark, root), new_work_dir(spark, "final_ranking"), _database("final"))


# --- message monitoring -----------------------------------------------------------------------

def error_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Failures per error type with distinct keys and arrival span."""
    return M.error_type_counts(_messages(spark, root))


def ingest_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC arrival day: messages, good records and failures per type."""
    return M.ingest_daily_summary(_messages(spark, root))


def ingest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """One-row balance of the ingest."""
    return M.ingest_reconciliation(_messages(spark, root))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Messages delivered more than once."""
    return M.duplicate_deliveries(_message_table(spark, root))


def hot_partition_keys(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Stream keys carrying the most messages."""
    return M.hot_partition_keys(_message_table(spark, root), k)


def approx_heavy_partition_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stream keys with at least one percent of messages, from bounded summaries."""
    return M.approx_heavy_partition_keys(_message_table(spark, root))


def late_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Days between ranking date and arrival of good records."""
    return M.late_rankings(_messages(spark, root))


def ingest_latency_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival hour, the spread of seconds between ranking date and arrival."""
    return M.ingest_latency_by_hour(_messages(spark, root))


def restated_points(spark: SparkSession, root: str) -> DataFrame:
    """Each player's points by ranking date, late updates included."""
    return M.restated_points(_messages(spark, root))


def payload_field_report(spark: SparkSession, root: str) -> DataFrame:
    """Top-level payload fields on the stream and their JSON kinds."""
    return M.payload_field_report(_messages(spark, root))


def arrivals_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Messages and characters per UTC minute, from the stream (nothing dropped for lateness)."""
    out = new_work_dir(spark, "arrivals_per_minute")
    src = stream_table(spark, root, "ranking_messages", R.MESSAGE_SCHEMA)
    ST.run_to_end(ST.start_arrival_partials(src, f"{out}/partials", f"{out}/_checkpoint"))
    return ST.read_arrivals(spark, f"{out}/partials")


def streaming_error_counts(spark: SparkSession, root: str) -> DataFrame:
    """Failures per UTC arrival hour and error type from the stream, with the hour's share."""
    out = new_work_dir(spark, "streaming_error_counts")
    src = _message_stream(spark, root)
    ST.run_to_end(ST.start_error_partials(src, f"{out}/partials", f"{out}/_checkpoint"))
    return ST.read_error_counts(spark, f"{out}/partials")


def streaming_team_summary(spark: SparkSession, root: str) -> DataFrame:
    """Team totals kept up to date by a stateful stream; the final result table."""
    out = new_work_dir(spark, "streaming_team_summary")
    for _ in range(2):
        src = _message_stream(spark, root)
        ST.run_to_end(ST.start_team_summary(src, f"{out}/result", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/result")


def streaming_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per processing day and tier kept by a stateful stream; the final result table."""
    out = new_work_dir(spark, "streaming_tier_counts")
    for _ in range(2):
        src = _message_stream(spark, root)
        ST.run_to_end(ST.start_tier_counts(src, f"{out}/result", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/result")


def update_impact(spark: SparkSession, root: str) -> DataFrame:
    """How each points update on the stream moves its player in the ranking and between tiers."""
    from sandlake.streaming import impact

    out = new_work_dir(spark, "update_impact")
    impact.store_standings(_players(spark, root), f"{out}/standings")
    ST.run_to_end(impact.start_impacts(_message_stream(spark, root), f"{out}/standings", out, f"{out}/_checkpoint"))
    return impact.read_impacts(spark, out).drop("batch")


# --- publishing -------------------------------------------------------------------------------

def keyed_publish(spark: SparkSession, root: str) -> DataFrame:
    """Raw player rows published as keyed stream messages into a landing folder."""
    out = new_work_dir(spark, "keyed_publish")
    from sandlake.plans.publish import publish_rows

    landing = publish_rows(_players(spark, root), f"{out}/landing")
    return spark.read.schema(R.MESSAGE_SCHEMA).json(landing).select("record_id", "partition_key", "data")


def snapshot_publish(spark: SparkSession, root: str) -> DataFrame:
    """Ranking files published element by element; rejects kept apart."""
    out = new_work_dir(spark, "snapshot_publish")
    from sandlake.plans.publish import publish_snapshots, read_publish_report

    paths = publish_snapshots(_snapshots(spark, root), out)
    return read_publish_report(spark, paths)


def snapshot_to_team_table(spark: SparkSession, root: str) -> DataFrame:
    """Ranking files through publish and ingest to the team table."""
    out = new_work_dir(spark, "snapshot_to_team_table")
    from sandlake.plans.publish import snapshot_flow

    return snapshot_flow(spark, _snapshots(spark, root), out)


def json_array_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every element of every ranking file, absent fields kept apart from nulls.

    A scan report (bodies read, bodies that are not one JSON array) is written
    next to the run's other outputs.
    """
    out = new_work_dir(spark, "json_array_scan")
    snaps = _snapshots(spark, root)
    bad = S.invalid_bodies(snaps).select(F.count(F.lit(1))).scalar()
    snaps.agg(F.count(F.lit(1)).alias("bodies")).select("bodies", bad.alias("not_an_array")).write.json(f"{out}/report")
    return S.json_array_scan(snaps)


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Players added, removed and changed between consecutive ranking files."""
    return S.snapshot_diff(_snapshots(spark, root))


def snapshot_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Players listed more than once within one ranking file."""
    return S.snapshot_duplicate_ids(_snapshots(spark, root))


def ranking_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Listed players of every ranking file against the raw table of that day."""
    return S.file_audit(_snapshots(spark, root), _players(spark, root))


# --- raw zone lines ---------------------------------------------------------------------------

def cast_points(spark: SparkSession, root: str) -> DataFrame:
    """Raw-zone points cast to double as the batch jobs do."""
    return Z.points_cast_report(_lines(spark, root))


def payload_day(spark: SparkSession, root: str) -> DataFrame:
    """Payload day of every raw-zone line against its folder day."""
    return Z.payload_day(_lines(spark, root))


def discover_raw(spark: SparkSession, root: str) -> DataFrame:
    """Columns and value kinds of the raw zone; the discovered rows are registered by day."""
    out = new_work_dir(spark, "discover_raw")
    lines = Z.parsed_once(_lines(spark, root), f"{out}/parsed")
    db = _database("raw_zone")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    lake.write_partitioned(Z.discovered_rows(lines), f"{out}/raw_table", ["processing_date"])
    lake.register_table(spark, f"{db}.raw", f"{out}/raw_table", jobs.DISCOVERED_SCHEMA, ["processing_date"])
    skipped = Z.skipped_lines(lines).select(F.count(F.lit(1))).scalar()
    lines.agg(F.count(F.lit(1)).alias("lines")).select("lines", skipped.alias("skipped_lines")).write.json(
        f"{out}/report"
    )
    return Z.discover_columns(lines)


def raw_schema_history(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the raw zone at any depth, its kinds and when each occurred; registers a table with these fields."""
    from sandlake.operators import fields

    out, db = new_work_dir(spark, "raw_schema_history"), _database("nested")
    fields.field_history(spread(_lines(spark, root))).write.parquet(f"{out}/fields")
    history = spark.read.schema(fields.FIELDS_SCHEMA).parquet(f"{out}/fields")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    fields.register_lines(spark, _lines(spark, root), history, f"{out}/lines", f"{db}.raw_lines")
    return history


def raw_zone_to_table(spark: SparkSession, root: str) -> DataFrame:
    """One typed player table from raw-zone lines of any schema."""
    from sandlake.plans import flows

    db = _database("typed")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    return flows.typed_table(spark, _lines(spark, root), new_work_dir(spark, "raw_zone_to_table"), f"{db}.players")


def compact_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    """Each day's raw lines merged into few large files, read back."""
    from sandlake.plans import flows

    return flows.compact_zone(_lines(spark, root), new_work_dir(spark, "compact_raw_zone"))


def forget_players(spark: SparkSession, root: str, ids: Sequence[str] = ("100001",)) -> DataFrame:
    """Players erased from the raw zone's files and from the tables built on it; lines and erased lines per file."""
    from sandlake.plans import erasure

    out = new_work_dir(spark, "forget_players")
    erasure.write_zone(_lines(spark, root), f"{out}/raw")
    report = erasure.forget_players(spark, f"{out}/raw", ids)
    jobs.full_refresh(spark, erasure.current_lines(spark, f"{out}/raw"), f"{out}/tables", _database("remaining"))
    return report


def versioned_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The team table of every version, with one refresh after each day's raw files arrive."""
    from sandlake.plans import versions

    out, lines = new_work_dir(spark, "versioned_refresh"), _lines(spark, root)
    for day in sorted(r[0] for r in lines.select(P.DAY).distinct().collect()):
        lines.where(F.col(P.DAY) == day).select("line").write.option("lineSep", "\n").text(f"{out}/raw/{P.DAY}={day}")
        ST.run_to_end(versions.start_refresh(spark, f"{out}/raw", f"{out}/store", f"{out}/_checkpoint"))
    versions.register_newest(spark, f"{out}/store", _database("newest"))
    return versions.team_versions(spark, f"{out}/store")


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Discover, tier job, team job if tiers succeeded, register; one status row per stage."""
    out = new_work_dir(spark, "full_refresh")
    return jobs.full_refresh(spark, _lines(spark, root), out, _database("refresh"))


def refresh_tier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tier counts per day of the tier table a full refresh builds."""
    out = new_work_dir(spark, "refresh_tier_counts")
    jobs.full_refresh(spark, _lines(spark, root), out, _database("refresh"))
    t = spark.read.parquet(f"{out}/tiers")
    return t.groupBy(F.col("processing_date").cast("string").alias("processing_date"), "Categoria").agg(
        F.count(F.lit(1)).alias("rows")
    )


def refresh_team_table(spark: SparkSession, root: str) -> DataFrame:
    """The team table a full refresh builds from the raw zone."""
    out = new_work_dir(spark, "refresh_team_table")
    db = _database("refresh")
    jobs.full_refresh(spark, _lines(spark, root), out, db)
    return jobs.exact_teams(spark, f"{out}/teams")


# --- batch jobs over the raw table ------------------------------------------------------------

def _raw_view(spark: SparkSession, root: str) -> tuple[str, str]:
    """Register raw_players under a fresh database and return (database, table)."""
    db = _database("raw")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    path = f"{root.rstrip('/')}/raw_players.parquet"
    spark.sql(f"CREATE TABLE {db}.raw_players USING parquet LOCATION '{path}'")
    return db, "raw_players"


def raw_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The named raw table read whole with points as double."""
    db, table = _raw_view(spark, root)
    return jobs.read_raw_table(spark, db, table)


def tier_job(spark: SparkSession, root: str) -> DataFrame:
    """Tier table written partitioned by tier, read back."""
    db, table = _raw_view(spark, root)
    out = new_work_dir(spark, "tier_job")
    jobs.tier_job(spark, db, table, f"{out}/tiers")
    return jobs.read_tier_table(spark, f"{out}/tiers").select(*P_RAW_COLS, "Categoria")


def team_job(spark: SparkSession, root: str) -> DataFrame:
    """Team summary of the raw table (also written partitioned by team)."""
    db, table = _raw_view(spark, root)
    out = new_work_dir(spark, "team_job")
    return jobs.team_job(spark, db, table, f"{out}/teams")


def team_table_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Team table written one folder per team and read back with a declared schema."""
    out = new_work_dir(spark, "team_table_roundtrip")
    jobs.write_team_table(P.team_summary(_players(spark, root)), f"{out}/teams")
    return jobs.read_team_table(spark, f"{out}/teams")


def register_processed(spark: SparkSession, root: str) -> DataFrame:
    """Tier and team tables written, registered with their partitions and scanned by name."""
    out = new_work_dir(spark, "register_processed")
    raw = _players(spark, root)
    lake.write_partitioned(P.with_tier(raw), f"{out}/tiers", [P.TIER])
    jobs.write_team_table(P.team_summary(raw), f"{out}/teams")
    db = _database("processed")
    jobs.register_processed(spark, db, f"{out}/tiers", f"{out}/teams")
    return jobs.registration_report(spark, db)


def tier_counts_sql(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct players per tier, by SQL over the registered tier table."""
    out = new_work_dir(spark, "tier_counts_sql")
    raw = _players(spark, root)
    lake.write_partitioned(P.with_tier(raw), f"{out}/tiers", [P.TIER])
    db = _database("processed")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    lake.register_table(spark, f"{db}.tiers", f"{out}/tiers", jobs.TIER_TABLE_SCHEMA, [P.TIER])
    return spark.sql(
        f"SELECT Categoria, count(*) AS rows, count(DISTINCT IdPersona) AS players FROM {db}.tiers GROUP BY Categoria"
    )


def players_in_tier(spark: SparkSession, root: str, tier: str = "Platino", day: str | None = None) -> DataFrame:
    """Rows of one tier on one day, reading only that tier's and that day's partition folders.

    The tier table is laid out by tier and then by processing day, so both
    filters prune folders; the default day is the latest day present.
    """
    out = new_work_dir(spark, "players_in_tier")
    raw = _players(spark, root)
    lake.write_partitioned(P.with_tier(raw), f"{out}/tiers", [P.TIER, P.DAY])
    t = jobs.read_tier_table(spark, f"{out}/tiers")
    wanted_day = F.lit(day) if day is not None else t.select(F.max(P.DAY)).scalar()
    return t.where((F.col(P.TIER) == tier) & (F.col(P.DAY) == wanted_day)).select(P.ID, P.NAME, P.TEAM, P.POINTS, P.DAY)


def incremental_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Tier table appended by a checkpointed stream over the raw table; rerun adds nothing."""
    out = new_work_dir(spark, "incremental_tiers")
    for _ in range(2):
        src = stream_table(spark, root, "raw_players", RAW_PLAYERS_SCHEMA)
        ST.run_to_end(ST.start_incremental_tiers(src, f"{out}/tiers", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/tiers").select(*P_RAW_COLS, "Categoria")


P_RAW_COLS = [P.ID, P.NAME, P.POINTS, P.TEAM, P.DAY, "Licencia", "Torneos"]


# --- raw table analytics ----------------------------------------------------------------------

def tier_counts_by_day(spark: SparkSession, root: str) -> DataFrame:
    return P.tier_counts(_players(spark, root), [P.DAY])


def team_tier_matrix(spark: SparkSession, root: str) -> DataFrame:
    return P.team_tier_matrix(_players(spark, root))


def latest_points_per_player(spark: SparkSession, root: str) -> DataFrame:
    return P.latest_points(_players(spark, root))


def current_team_summary(spark: SparkSession, root: str) -> DataFrame:
    return P.current_team_summary(_players(spark, root))


def team_history(spark: SparkSession, root: str) -> DataFrame:
    """Team standings on every processing day, from what each player held that day."""
    return P.team_history(_players(spark, root))


def points_history_changes(spark: SparkSession, root: str) -> DataFrame:
    return P.points_history_changes(_players(spark, root))


def player_rank_history(spark: SparkSession, root: str) -> DataFrame:
    """Each player's national rank on every processing day they appear, from the day's best points."""
    return P.rank_history(_players(spark, root))


def rank_movers(spark: SparkSession, root: str) -> DataFrame:
    return P.rank_movers(_players(spark, root))


def team_ranking_by_day(spark: SparkSession, root: str) -> DataFrame:
    return P.team_ranking_by_day(_players(spark, root))


def tier_transitions(spark: SparkSession, root: str) -> DataFrame:
    return P.tier_transitions(_players(spark, root))


def top_players_per_team(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return P.top_players_per_team(_players(spark, root), k)


def top_players_per_tier(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return P.top_players_per_tier(_players(spark, root), k)


def tier_of_points(spark: SparkSession, root: str) -> DataFrame:
    return P.tier_of_points(_players(spark, root))


def daily_team_summary(spark: SparkSession, root: str) -> DataFrame:
    return P.summarize(_players(spark, root), [P.DAY, P.TEAM])


def team_summary_rollup(spark: SparkSession, root: str) -> DataFrame:
    return P.team_summary_rollup(_players(spark, root))


def player_percentile(spark: SparkSession, root: str) -> DataFrame:
    return P.player_percentile(_players(spark, root))


def distinct_players_per_team(spark: SparkSession, root: str) -> DataFrame:
    return P.distinct_players_per_team(_players(spark, root))


def player_transfers(spark: SparkSession, root: str) -> DataFrame:
    return P.player_transfers(_players(spark, root))


def transfer_clusters(spark: SparkSession, root: str) -> DataFrame:
    from sandlake.operators.graph import team_clusters

    return team_clusters(spark, P.player_transfers(_players(spark, root)))


def current_ranking_upsert(spark: SparkSession, root: str) -> DataFrame:
    from sandlake.plans.upsert import upsert_by_day

    out = new_work_dir(spark, "current_ranking")
    return upsert_by_day(spark, _players(spark, root), f"{out}/current")


def export_ranking_files(spark: SparkSession, root: str) -> DataFrame:
    """The current player ranking written as ranking files, read back from them."""
    from sandlake.plans import exports

    out = new_work_dir(spark, "export_ranking_files")
    exports.export_ranking(_players(spark, root), out)
    return exports.exported_players(spark, out)


def recover_player_ids(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows that lost their player id, with the id of the one player of that name."""
    from sandlake.plans.recovery import recover_player_ids as recover

    found = recover(_players(spark, root), new_work_dir(spark, "recover_player_ids"))
    return found.select(P.NAME, P.TEAM, P.POINTS, P.DAY, "candidates", "recovered_id")


def player_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return P.player_name_conflicts(_players(spark, root))


def federation_summary(spark: SparkSession, root: str) -> DataFrame:
    return P.federation_summary(_players(spark, root))


def tournament_participation(spark: SparkSession, root: str) -> DataFrame:
    return P.tournament_participation(_players(spark, root))


def team_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return P.team_name_variants(_players(spark, root))


def player_ranking(spark: SparkSession, root: str, k: int | None = 100) -> DataFrame:
    return P.player_ranking(_players(spark, root), k)


def team_ranking(spark: SparkSession, root: str, k: int | None = None) -> DataFrame:
    return P.team_ranking(_players(spark, root), k)


def approx_distinct_players_per_day(spark: SparkSession, root: str) -> DataFrame:
    from sandlake.operators.approx import distinct_players

    return distinct_players(_players(spark, root), P.DAY)


def approx_distinct_players_per_team(spark: SparkSession, root: str) -> DataFrame:
    from sandlake.operators.approx import distinct_players

    return distinct_players(_players(spark, root), P.TEAM)


def approx_points_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from sandlake.operators.approx import points_quantiles

    return points_quantiles(_players(spark, root))
