"""The ranking as it stood after every processing day, stored so that any rank can be looked up.

A standing is not kept player by player for each day.  Two tables hold what the
lookups need: each player's own days with their points, and how many players held
each points value after each day.  The second is split into value ranges, whose
totals per day say how many players stand above a range; a lookup reads one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandlake.operators import players as P

RANGES = 64


def histories(raw: DataFrame) -> DataFrame:
    """Per player the sorted ``history`` of (day, points), one entry per day the player appears."""
    return P.day_points(raw).groupBy(P.ID).agg(
        F.array_sort(F.collect_list(F.struct(F.col(P.DAY).alias("day"), "points"))).alias("history"))


def held_values(raw: DataFrame) -> DataFrame:
    """``day``, ``points`` and the ``players`` who held that value after that day.

    A player's change adds one to the new value and takes one from the old.  The
    changes are summed per value and day before a value's days are spelled out.
    """
    days = raw.agg(F.array_sort(F.collect_set(P.DAY))).scalar()
    left = F.lead(P.DAY).over(Window.partitionBy(P.ID).orderBy(P.DAY))
    moves = P.day_points(raw).withColumn("_left", left).select("points", F.explode(F.array(
        F.struct(F.col(P.DAY).alias("day"), F.lit(1).alias("n")), F.struct(F.col("_left").alias("day"), F.lit(-1).alias("n")))).alias("_m"))
    changes = moves.where("_m.day is not null").groupBy("points", F.col("_m.day").alias("_from")).agg(F.sum("_m.n").alias("_n"))
    by_value = Window.partitionBy("points").orderBy("_from")
    held = changes.select("points", "_from", F.sum("_n").over(by_value).alias("players"), F.lead("_from").over(by_value).alias("_until"))
    shown = F.filter("_days", lambda d: (d >= F.col("_from")) & (F.col("_until").isNull() | (d < F.col("_until"))))
    return held.where("players > 0").withColumn("_days", days).select(F.explode(shown).alias("day"), "points", "players")


def with_range(df: DataFrame, bounds: Column) -> DataFrame:
    """Add ``range``: the number of the value range that holds ``points``, higher for higher points; 0 for null."""
    found = F.when(F.col("points").isNull(), 0).otherwise(1 + F.size(F.filter("_bounds", lambda b: b <= F.col("points"))))
    return df.withColumn("_bounds", bounds).withColumn("range", found).drop("_bounds")


def range_bounds(held: DataFrame) -> Column:
    """Bounds that split the values of ``held`` into about equally many per range."""
    bounds = held.select(F.percentile_approx("points", [i / RANGES for i in range(1, RANGES)], 10000)).scalar()
    return F.coalesce(bounds, F.array().cast("array<double>"))


def day_totals(ranged: DataFrame) -> DataFrame:
    """Per day, ``above``: for each value range the players in higher ranges."""
    totals = ranged.groupBy("day", "range").agg(F.sum("players").alias("n")).groupBy("day").agg(
        F.collect_list(F.struct("range", "n")).alias("_t"))
    over = lambda r: F.aggregate(F.filter("_t", lambda t: t["range"] > r), F.lit(0).cast("long"), lambda s, t: s + t["n"])
    return totals.select("day", F.transform(F.sequence(F.lit(0), F.lit(RANGES)), over).alias("above"))


def players_above(asked: DataFrame, ranged: DataFrame, days: DataFrame, bounds: Column) -> DataFrame:
    """For distinct ``(day, points)``, ``above``: the players with greater points after that day (NaN greatest, null least)."""
    placed = with_range(asked, bounds)
    needed = ranged.join(placed.select("day", "range").distinct(), ["day", "range"], "left_semi")
    # An asked value counts no player and comes before the players who hold it.
    higher = Window.partitionBy("day", "range").orderBy(F.col("points").desc_nulls_last(), "players").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    both = needed.select("day", "range", "points", "players").unionByName(placed.withColumn("players", F.lit(0).cast("long")))
    inside = both.withColumn("_inside", F.sum("players").over(higher)).where("players = 0")
    return inside.join(days, "day").select("day", "points", (F.col("_inside") + F.get("above", F.col("range"))).alias("above"))
