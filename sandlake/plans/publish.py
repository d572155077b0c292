"""Publishing rows and ranking files as keyed stream messages into a landing folder.

Messages are clustered by their stream key before they are appended, the
way a keyed stream routes them; the ``rebalance`` hint lets adaptive
execution split a key that carries a large share of the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandlake.functions.encoding import encode_base64
from sandlake.operators import players as P
from sandlake.operators import rawzone as Z
from sandlake.operators import records as R
from sandlake.operators import snapshots as S
from sandlake.plans import jobs
from sandlake.sources import lake

LANDING_SCHEMA = (
    "record_id string, partition_key string, data string, arrival_ts timestamp, snapshot_id bigint, position int"
)
REJECTS_SCHEMA = "snapshot_id bigint, position int, status string"


def row_messages(df: DataFrame) -> DataFrame:
    """One message per row: id, key (the player id, or ``None`` without one) and base64 JSON data.

    The JSON object holds the row's non-null columns; non-finite points are
    written as bare ``NaN`` / ``Infinity`` tokens like any other number.
    """
    body = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    body = F.regexp_replace(body, r'("Puntos":)"(NaN|Infinity|-Infinity)"', "$1$2")
    return df.select(
        F.monotonically_increasing_id().cast("string").alias("record_id"),
        F.coalesce(F.col(P.ID), F.lit("None")).alias("partition_key"),
        encode_base64(body).alias("data"),
    )


def publish_rows(df: DataFrame, landing: str) -> str:
    """Append one keyed message per row to ``landing``; returns the folder."""
    lake.cluster(row_messages(df), ["partition_key"]).write.mode("append").json(landing)
    return landing


def publish_snapshots(snapshots: DataFrame, root: str) -> dict[str, str]:
    """Publish every player object of the ranking files; rejects go to a folder of their own."""
    paths = {"landing": f"{root}/landing", "rejects": f"{root}/rejects"}
    plan = S.publish_plan(snapshots)
    # Written once, so that both folders come from one parse of the files.
    plan.write.mode("overwrite").parquet(f"{root}/plan")
    plan = snapshots.sparkSession.read.schema(plan.schema).parquet(f"{root}/plan")
    published = plan.where(F.col("status") == "published").select(
        F.concat_ws("-", F.col("snapshot_id").cast("string"), F.col("position").cast("string")).alias("record_id"),
        "partition_key",
        encode_base64(F.col("message")).alias("data"),
        F.col("exported_at").alias("arrival_ts"),
        "snapshot_id", "position",
    )
    lake.cluster(published, ["partition_key"]).write.mode("append").json(paths["landing"])
    rejects = plan.where(F.col("status") != "published").select("snapshot_id", "position", "status")
    rejects.write.mode("append").json(paths["rejects"])
    return paths


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    return spark.read.schema(LANDING_SCHEMA).json(landing)


def read_publish_report(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Published messages and rejects read back: snapshot, position, status, key and message."""
    pub = read_landing(spark, paths["landing"]).select(
        "snapshot_id", "position", F.lit("published").alias("status"), "partition_key",
        F.unbase64("data").cast("string").alias("message"),
    )
    rej = spark.read.schema(REJECTS_SCHEMA).json(paths["rejects"]).select(
        "snapshot_id", "position", "status",
        F.lit(None).cast("string").alias("partition_key"), F.lit(None).cast("string").alias("message"),
    )
    return pub.unionByName(rej)


def snapshot_flow(spark: SparkSession, snapshots: DataFrame, root: str) -> DataFrame:
    """Ranking files -> landing -> ingest (raw zone, dead letters) -> team table.

    Returns the written team table, with team names kept exactly.
    """
    paths = publish_snapshots(snapshots, root)
    messages = read_landing(spark, paths["landing"]).select(*R.MESSAGE_SCHEMA_COLUMNS)
    zones = jobs.ingest_batch(messages, f"{root}/ingest")
    lines = spark.read.schema("value string, processing_date string").text(zones["raw"])
    parsed = Z.with_string_field(Z.with_cast_points(Z.parse_lines(lines, "value")), "_obj", P.TEAM, P.TEAM)
    rows = parsed.select(P.TEAM, F.col("_c_value").alias(P.POINTS))
    return jobs.write_team_table(P.team_summary(rows), f"{root}/teams")
