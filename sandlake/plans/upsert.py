"""A current-ranking table keyed by player, merged day by day from the raw table.

The table is kept as versioned Parquet folders (``version=N``); each merge
reads the latest version, merges the incoming days and writes the next
version, so a failed merge never leaves a half-written current table and a
rerun of the same days produces the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandlake.operators import players as P

STATE_SCHEMA = "IdPersona string, latest_date string, points double, team string"


def merge_days(spark: SparkSession, state_path: str, version: int, candidates: DataFrame) -> int:
    """Merge day candidates into version ``version`` of the table, writing version ``version + 1``."""
    state = None if version == 0 else spark.read.schema(STATE_SCHEMA).parquet(f"{state_path}/version={version}")
    merged = P.merge_current(state, candidates)
    merged.write.mode("overwrite").parquet(f"{state_path}/version={version + 1}")
    return version + 1


def upsert_by_day(spark: SparkSession, raw: DataFrame, state_path: str) -> DataFrame:
    """Merge all days of ``raw`` in day order: the earlier half of the day range, then the later
    half, then the later half again (a repeated merge changes nothing).

    The split day is the midpoint of the day range, computed as a scalar
    subquery, so planning the batches collects nothing to the driver.  Days
    compare as ``YYYY-MM-DD`` text, and every row falls in exactly one half.
    """
    candidates = P.current_from_days(raw)
    day = F.try_to_date(F.col("latest_date"), "yyyy-MM-dd")
    bounds = candidates.select(F.min(day).alias("lo"), F.max(day).alias("hi"))
    cut = bounds.select(
        F.date_add(F.col("lo"), (F.datediff(F.col("hi"), F.col("lo")) / 2).cast("int")).cast("string")
    ).scalar()
    in_early = F.coalesce(F.col("latest_date") <= cut, F.lit(True))
    early = candidates.where(in_early)
    late = candidates.where(~in_early)
    version = 0
    for batch in (early, late, late):
        version = merge_days(spark, state_path, version, batch)
    return spark.read.schema(STATE_SCHEMA).parquet(f"{state_path}/version={version}")
