"""Player ids recovered by name for raw rows that lost theirs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandlake.operators import players as P
from sandlake.sources import lake


def recover_player_ids(raw: DataFrame, root: str) -> DataFrame:
    """Write the raw table with recovered ids filled in under ``players``; returns the rows that had none.

    Those rows are written first, under ``recovered``, with the ids found for
    them; the table is put together from there and from the rows with an id,
    which need no join.
    """
    P.recovered_ids(raw).write.parquet(f"{root}/recovered")
    found = raw.sparkSession.read.parquet(f"{root}/recovered")
    mended = found.withColumn(P.ID, F.col("recovered_id")).select(*raw.columns)
    lake.write_partitioned(raw.where(F.col(P.ID).isNotNull()).unionByName(mended), f"{root}/players", [P.DAY])
    return found
