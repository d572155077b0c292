"""Approximate aggregates with stated error bounds.

* distinct players: HyperLogLog++ at 1% relative standard deviation, so the
  estimate stays within a few percent of the exact count;
* quantiles: Greenwald-Khanna summaries with accuracy 10000, so the returned
  value's rank is within n / 10000 of the exact position.

Both aggregate partially on the map side and shuffle fixed-size sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID, POINTS, TEAM = "IdPersona", "Puntos", "EquipoVoleyPlaya"


def distinct_players(df: DataFrame, key: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null players and exact rows per value of ``key``."""
    return df.groupBy(key).agg(
        F.approx_count_distinct(ID, rsd).cast("double").alias("players_estimate"),
        F.count(F.lit(1)).alias("rows"),
    )


def points_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of non-null, non-NaN points per team."""
    v = df.where(F.col(POINTS).isNotNull() & ~F.isnan(POINTS))
    g = v.groupBy(TEAM).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(POINTS, [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select(TEAM, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
