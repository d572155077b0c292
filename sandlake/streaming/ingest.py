"""Structured Streaming ingest and streaming summaries.

Ingest runs one stateless transform per micro-batch, writes its result, and
fills both zones from those files, so each message is decoded once:

``deliveries/batch=<id>/``                     every tagged message (Parquet)
``raw/processing_date=<day>/batch=<id>/``      good payloads as JSON lines
``errors/<type>/batch=<id>/``                  failed records with original data

A batch is named by the query's id, which lives in its checkpoint, and its number
there, so several sources can feed one root.  Each write replaces only the
folders of its own batch, so a micro-batch replayed after a failure rewrites the
same files instead of adding copies, and earlier batches are never touched.
Progress lives in the query checkpoint, so a restart resumes where the last
committed batch ended and a run with no new input writes nothing.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sandlake.functions.dates import utc_day, utc_hour, utc_minute
from sandlake.functions.tiers import classify
from sandlake.operators import records as R
from sandlake.operators.rawzone import with_string_field

DELIVERIES_SCHEMA = (
    "record_id string, result string, error_type string, processing_date string, payload string, "
    "data string, arrival_ts timestamp, partition_key string, no_data boolean, batch string"
)
RAW_ZONE_SCHEMA = "value string, processing_date string, batch string"
ERRORS_SCHEMA = "record_id string, data string, arrival_day string, batch string"


def zone_paths(root: str) -> dict[str, str]:
    return {"deliveries": f"{root}/deliveries", "raw": f"{root}/raw", "errors": f"{root}/errors"}


def write_ingest_batch(tagged: DataFrame, batch: str, root: str) -> None:
    """Write one tagged micro-batch to the three zones, replacing only this batch's folders."""
    paths = zone_paths(root)
    delivered = f"{paths['deliveries']}/batch={batch}"
    deliveries = tagged.select(*R.DELIVERY_COLUMNS, "arrival_ts", "partition_key", "no_data")
    deliveries.write.mode("overwrite").parquet(delivered)
    t = tagged.sparkSession.read.schema(deliveries.schema).parquet(delivered)
    land_payloads(t.where(F.col("result") == R.OK), batch, root)
    for kind in R.ERROR_TYPES:
        data = F.when(~F.col("no_data"), F.col("data")).alias("data")
        t.where(F.col("error_type") == kind).select("record_id", data, utc_day(F.col("arrival_ts")).alias("arrival_day")) \
            .write.mode("overwrite").json(f"{paths['errors']}/{kind}/batch={batch}")


def land_payloads(good: DataFrame, batch: str, root: str) -> None:
    """Write ``payload`` of the good records to the raw zone by day, replacing only this batch's folders."""
    lines = good.select(F.col("payload").alias("value"), "processing_date", F.lit(batch).alias("batch"))
    lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("processing_date", "batch").text(
        zone_paths(root)["raw"])


def tagged_stream(messages: DataFrame, dedup: bool = False) -> DataFrame:
    """The ingest transform over a message stream; with ``dedup``, exact repeats are dropped first.

    Deduplication keys each message by two independent hashes of its four
    columns (nulls kept distinct), so the state store holds 12 bytes per
    distinct message rather than the payload itself.
    """
    src = messages.select("record_id", "partition_key", "data", "arrival_ts")
    if dedup:
        row = F.to_json(F.struct("record_id", "partition_key", "data", F.unix_micros("arrival_ts").alias("arrival")))
        src = (
            src.withColumn("_h1", F.xxhash64(row)).withColumn("_h2", F.hash(row))
            .dropDuplicates(["_h1", "_h2"]).drop("_h1", "_h2")
        )
    return R.transform(src).select(*R.DELIVERY_COLUMNS, "arrival_ts", "partition_key", F.col("_no_data").alias("no_data"))


def start_ingest(messages: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                 dedup: bool = False) -> StreamingQuery:
    """Start the ingest query over a streaming message DataFrame."""
    tagged = tagged_stream(messages, dedup=dedup)
    return start_batches(tagged, lambda df, batch: write_ingest_batch(df, batch, root), checkpoint, trigger)


def start_batches(stream: DataFrame, write: Callable[[DataFrame, str], None], checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Start ``write(micro-batch, name)``, whose name stays the same when a batch is repeated after a failure."""
    query_id, known = [], threading.Event()

    def named(df: DataFrame, number: int) -> None:
        known.wait()
        write(df, f"{query_id[0]}-{number}")

    writer = stream.writeStream.foreachBatch(named).option("checkpointLocation", checkpoint)
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    query_id.append(query.id)
    known.set()
    return query


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(DELIVERIES_SCHEMA).parquet(zone_paths(root)["deliveries"])


def read_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(RAW_ZONE_SCHEMA).text(zone_paths(root)["raw"])


def read_errors(spark: SparkSession, root: str) -> DataFrame:
    """Failed records of the error zone; ``data`` is null where the message came without any."""
    folder = zone_paths(root)["errors"]
    return reduce(DataFrame.unionByName, (
        spark.read.schema(ERRORS_SCHEMA).json(f"{folder}/{kind}").withColumn("error_type", F.lit(kind)) for kind in R.ERROR_TYPES))


# --- streaming summaries ----------------------------------------------------------------------

def _overwrite_table(path: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(path)
    return write


def good_records(messages: DataFrame) -> DataFrame:
    """Good records of a message stream with their team (string values only) and points."""
    t = with_string_field(R.transform(messages).where(F.col("result") == R.OK), "_obj", "EquipoVoleyPlaya", "_team")
    return t.select("processing_date", "arrival_ts", F.col("_team").alias("EquipoVoleyPlaya"), F.col("_points").alias("points"))


def start_team_summary(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running team totals, rounded means and counts; the result table is rewritten after each batch."""
    g = good_records(messages).groupBy("EquipoVoleyPlaya").agg(
        F.sum("points").alias("total"), F.avg("points").alias("_avg"), F.count(F.lit(1)).alias("players")
    )
    g = g.select("EquipoVoleyPlaya", "total", F.round("_avg", 2).alias("mean"), "players")
    return (
        g.writeStream.outputMode("complete").foreachBatch(_overwrite_table(out))
        .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    )


def start_tier_counts(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running record counts per processing day and tier; rewritten after each batch."""
    g = good_records(messages).groupBy("processing_date", classify(F.col("points")).alias("Categoria")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return (
        g.writeStream.outputMode("complete").foreachBatch(_overwrite_table(out))
        .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    )


def _append_partials(path: str):
    def write(df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)
        )
    return write


def start_arrival_partials(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per micro-batch, message and character counts per UTC minute, appended by batch id.

    No state is kept: a late row simply adds to its minute in a later batch,
    so nothing is ever dropped for lateness; readers sum the partials.
    """
    g = messages.select(utc_minute(F.col("arrival_ts")).alias("window_start"),
                        F.coalesce(F.length("data"), F.lit(0)).alias("_len"))
    return (
        g.writeStream.foreachBatch(
            lambda df, bid: _append_partials(out)(
                df.groupBy("window_start").agg(F.count(F.lit(1)).alias("messages"), F.sum("_len").cast("long").alias("bytes")),
                bid,
            )
        ).option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    )


def read_arrivals(spark: SparkSession, out: str) -> DataFrame:
    p = spark.read.schema("window_start timestamp, messages long, bytes long, batch long").parquet(out)
    return p.groupBy("window_start").agg(F.sum("messages").alias("messages"), F.sum("bytes").alias("bytes"))


def start_error_partials(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per micro-batch, message counts per UTC arrival hour and outcome, appended by batch id."""
    t = R.transform(messages).select(
        utc_hour(F.col("arrival_ts")).alias("hour_start"), F.coalesce("error_type", F.lit("")).alias("error_type")
    )
    return (
        t.writeStream.foreachBatch(
            lambda df, bid: _append_partials(out)(
                df.groupBy("hour_start", "error_type").agg(F.count(F.lit(1)).alias("n")), bid
            )
        ).option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    )


def read_error_counts(spark: SparkSession, out: str) -> DataFrame:
    p = spark.read.schema("hour_start timestamp, error_type string, n long, batch long").parquet(out)
    per = p.groupBy("hour_start", "error_type").agg(F.sum("n").alias("n"))
    hours = per.groupBy("hour_start").agg(F.sum("n").alias("_all"))
    return per.where(F.col("error_type") != "").join(hours, "hour_start").select(
        "hour_start", "error_type", F.col("n").alias("failed"), (F.col("n") / F.col("_all")).alias("share")
    )


def start_incremental_tiers(raw_players: DataFrame, out: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Append newly arrived raw rows, classified, to the tier table (exactly once via the sink log)."""
    t = raw_players.withColumn("Puntos", F.col("Puntos").try_cast("double")).withColumn(
        "Categoria", classify(F.col("Puntos"))
    )
    return (
        t.writeStream.format("parquet").partitionBy("Categoria").outputMode("append")
        .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start(out)
    )

