"""Replay of dead-lettered records: mend what can be mended and land it in the raw zone.

The error zone is read as a stream whose checkpoint is the ledger of what has
been replayed, so every failure is taken up once, however often the replay runs
and wherever it stops.  Each batch first writes its outcomes::

    replays/batch=<id>/       every replayed failure with what it still fails for (Parquet)

and then lands the mended payloads from there in the raw zone, in folders of its
own.  A batch repeated after a failure replaces its own folders.  The error zone
keeps all failures with their original data; :func:`open_errors` lists those that
are still to be looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sandlake.operators import records as R
from sandlake.operators.mending import ingest_again
from sandlake.streaming import ingest as ST

REPLAYS_SCHEMA = ("record_id string, data string, error_type string, arrival_day string, error_after string, "
                  "processing_date string, Puntos double, payload string, batch string")


def write_replay_batch(outcomes: DataFrame, batch: str, root: str) -> None:
    """Write one batch of outcomes and land its mended payloads, replacing only this batch's folders."""
    path = f"{root}/replays/batch={batch}"
    outcomes.write.mode("overwrite").parquet(path)
    written = outcomes.sparkSession.read.schema(outcomes.schema).parquet(path)
    ST.land_payloads(written.where("error_after is null"), batch, root)


def start_replay(spark: SparkSession, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start replaying the failures below ``root`` that ``checkpoint`` has not seen yet."""
    folder = ST.zone_paths(root)["errors"]
    kinds = ",".join(R.ERROR_TYPES)
    failures = spark.readStream.schema("record_id string, data string, arrival_day string").json(f"{folder}/{{{kinds}}}/batch=*")
    kind = F.regexp_extract("_metadata.file_path", r"/([a-z]+)/batch=[^/]*/[^/]*$", 1)
    outcomes = ingest_again(failures.withColumn("error_type", kind))
    return ST.start_batches(outcomes, lambda df, batch: write_replay_batch(df, batch, root), checkpoint, trigger)


def read_replays(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(REPLAYS_SCHEMA).parquet(f"{root}/replays")


def open_errors(spark: SparkSession, root: str) -> DataFrame:
    """Replayed failures that could not be mended, with the reason that is left."""
    return read_replays(spark, root).where("error_after is not null").select(
        "record_id", "data", "error_type", "error_after", "arrival_day")
