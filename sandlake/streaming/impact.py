"""What each points update on the stream does to its player's rank and tier.

An update meets the standing before its arrival day: what the raw table held up to
the last processing day before.  The standings are stored once::

    <standings>/players/            each player's days with their points
    <standings>/values/day=<day>/   players per points value after each day, in value ranges
    <standings>/days/               per day, the players above each value range
    <standings>/bounds/             the bounds of the value ranges

and every micro-batch only looks up its own updates there.  It replaces only its own
folders below ``updates`` and ``impacts``, so a batch repeated after a failure
neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sandlake.functions import jsontext as J
from sandlake.functions.tiers import classify
from sandlake.operators import players as P
from sandlake.operators import records as R
from sandlake.operators import standings as T
from sandlake.streaming.ingest import start_batches

VALUES_SCHEMA = "points double, players bigint, range int, day string"
IMPACTS_SCHEMA = (f"record_id string, {P.ID} string, points_before double, points_after double, rank_before int, rank_after int, "
                  "tier_before string, tier_after string, batch string")


def store_standings(raw: DataFrame, path: str) -> None:
    """Write the standings after every processing day of the raw player table to the new folder ``path``."""
    spark = raw.sparkSession
    T.histories(raw).write.parquet(f"{path}/players")
    T.held_values(raw).write.parquet(f"{path}/held")
    held = spark.read.parquet(f"{path}/held")
    spark.range(1).select(T.range_bounds(held).alias("bounds")).write.parquet(f"{path}/bounds")
    bounds = spark.read.parquet(f"{path}/bounds").select("bounds").scalar()
    ranged = T.with_range(held, bounds)
    ranged.hint("rebalance", "day").write.partitionBy("day").parquet(f"{path}/values")
    T.day_totals(ranged).write.parquet(f"{path}/days")


def points_updates(messages: DataFrame) -> DataFrame:
    """Good messages with points and a player id that is a string or a number."""
    t = J.with_field(R.transform(messages).where((F.col("result") == R.OK) & F.col("_has_points")), "_obj", P.ID, "_i")
    return t.where(F.col("_i_kind").isin("string", "integer", "number")).select(
        "record_id", F.col("_i_text").alias(P.ID), F.col("_points").alias("points_after"), F.col("processing_date").alias("arrived"))


def impacts(updates: DataFrame, standings: str) -> DataFrame:
    """Each update with its player's points, rank and tier before and after it.

    A rank is one more than the other players with greater points.  A player
    outside the standing has no points, rank or tier before.
    """
    spark = updates.sparkSession
    days = spark.read.parquet(f"{standings}/days")
    all_days = days.agg(F.collect_list("day")).scalar()
    met = updates.join(spark.read.parquet(f"{standings}/players"), P.ID, "left").withColumn("_days", all_days) \
        .withColumn("_own", F.try_element_at(F.filter("history", lambda h: h["day"] < F.col("arrived")), F.lit(-1))) \
        .withColumn("day", F.array_max(F.filter("_days", lambda d: d < F.col("arrived")))) \
        .select("record_id", P.ID, "points_after", "day", F.col("_own.points").alias("points_before"), F.col("_own").isNotNull().alias("_stood"))
    asked = met.where("day is not null").select("day", F.explode(F.array("points_before", "points_after")).alias("points")).distinct()
    above = T.players_above(asked, spark.read.schema(VALUES_SCHEMA).parquet(f"{standings}/values"), days,
                            spark.read.parquet(f"{standings}/bounds").select("bounds").scalar())
    for side in ("before", "after"):
        found = above.select(F.col("day").alias("_day"), F.col("points").alias("_points"), F.col("above").alias(f"_above_{side}"))
        met = met.join(found, (F.col("day") == F.col("_day")) & F.col(f"points_{side}").eqNullSafe(F.col("_points")), "left").drop("_day", "_points")
    # The player's own old points don't count against the new ones.
    own = F.coalesce(F.col("points_before") > F.col("points_after"), F.lit(False)).cast("int")
    stood = lambda value: F.when(F.col("_stood"), value)
    return met.select(
        "record_id", P.ID, "points_before", "points_after", stood(F.col("_above_before") + 1).cast("int").alias("rank_before"),
        (F.coalesce("_above_after", F.lit(0)) - own + 1).cast("int").alias("rank_after"),
        stood(classify(F.col("points_before"))).alias("tier_before"), classify(F.col("points_after")).alias("tier_after"))


def write_impact_batch(updates: DataFrame, batch: str, standings: str, root: str) -> None:
    """Write one batch of updates, each decoded once, and then their impacts."""
    path = f"{root}/updates/batch={batch}"
    updates.write.mode("overwrite").parquet(path)
    written = updates.sparkSession.read.schema(updates.schema).parquet(path)
    impacts(written, standings).write.mode("overwrite").parquet(f"{root}/impacts/batch={batch}")


def start_impacts(messages: DataFrame, standings: str, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start telling the impact of every update on the message stream, by the stored ``standings``."""
    return start_batches(points_updates(messages), lambda df, batch: write_impact_batch(df, batch, standings, root), checkpoint, trigger)


def read_impacts(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(IMPACTS_SCHEMA).parquet(f"{root}/impacts")
