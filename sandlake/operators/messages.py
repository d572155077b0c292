"""Monitoring operators over the message stream as delivered.

All of them run the same ingest transform as the delivery job, so their
counts agree with what lands in the raw and error zones.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandlake.functions import jsontext as J
from sandlake.functions.dates import day_text_is_valid, utc_date, utc_day, utc_hour
from sandlake.operators import records as R
from sandlake.operators.objects import field_report
from sandlake.operators.ranking import rank_desc, top_k_rank
from sandlake.sources.tables import checkpoint_root

MESSAGE_COLUMNS = ["record_id", "partition_key", "data", "arrival_ts"]


def error_type_counts(messages: DataFrame) -> DataFrame:
    """Failures per error type: rows, distinct stream keys, first and last arrival."""
    t = R.transform(messages).where(F.col("error_type").isNotNull())
    return t.groupBy("error_type").agg(
        F.count(F.lit(1)).alias("failed"),
        F.count_distinct("partition_key").alias("keys"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )


def ingest_daily_summary(messages: DataFrame) -> DataFrame:
    """Per UTC arrival day: messages, good records and failures of each type."""
    t = R.transform(messages).withColumn("arrival_day", utc_day(F.col("arrival_ts")))
    return t.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("error_type").isNull()).alias("ok"),
        *[F.count_if(F.col("error_type") == e).alias(e) for e in R.ERROR_TYPES],
    )


def ingest_reconciliation(messages: DataFrame) -> DataFrame:
    """One-row balance: input, good, failed, exact repeats, null record ids, good days."""
    t = R.transform(messages.select(*MESSAGE_COLUMNS, F.col("record_id").alias("_rid")))
    distinct_rows = messages.select(*MESSAGE_COLUMNS).distinct().select(F.count(F.lit(1))).scalar()
    return t.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("result") == R.OK).alias("ok"),
        F.count_if(F.col("result") != R.OK).alias("failed"),
        F.count_if(F.col("_rid").isNull()).alias("null_record_ids"),
        F.count_distinct(F.col("processing_date")).alias("days"),
    ).select(
        "messages", "ok", "failed", (F.col("messages") - distinct_rows).alias("repeated"), "null_record_ids", "days"
    )


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Messages delivered more than once (equal in all four columns), with their copy count."""
    g = messages.groupBy(*MESSAGE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") > 1).select("record_id", "partition_key", "arrival_ts", "copies")


def hot_partition_keys(messages: DataFrame, k: int = 10) -> DataFrame:
    """Stream keys ranked by message count (ties at the cut kept), with their share of all rows."""
    counts = messages.groupBy("partition_key").agg(F.count(F.lit(1)).alias("messages"))
    total = messages.select(F.count(F.lit(1))).scalar()
    top = top_k_rank(counts, "messages", k)
    return top.select(
        "partition_key", "messages", F.col("rank").cast("int").alias("rank"), (F.col("messages") / total).alias("share")
    )


def approx_heavy_partition_keys(messages: DataFrame, support: float = 0.01, capacity: int = 1000) -> DataFrame:
    """Stream keys carrying at least ``support`` of all messages, from mergeable summaries.

    Every partition keeps at most ``capacity`` counters, so no exact count per
    key is ever built and each task's memory is bounded.  Summed counters
    undercount by at most n / (capacity + 1).  The reported share adds half
    that bound (so it is within half the bound of the true share), and keys
    are listed when it reaches three quarters of ``support``: every key at
    ``support`` is listed and none below ``support / 2``, provided
    ``capacity`` exceeds 2 / support.
    """

    def misra_gries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Bounded frequent-items summary of one partition: at most ``capacity``
        # counters, each undercounting by at most (partition rows) / (capacity + 1).
        counts = pd.Series(dtype="int64")
        for pdf in batches:
            batch = pdf["partition_key"].value_counts(dropna=False)
            counts = counts.add(batch, fill_value=0).astype("int64")
            if len(counts) > capacity:
                cut = counts.nlargest(capacity + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        if len(counts):
            yield pd.DataFrame({"partition_key": counts.index.astype(object), "estimate": counts.values.astype("int64")})

    summaries = messages.select("partition_key").mapInPandas(misra_gries, "partition_key string, estimate long")
    merged = summaries.groupBy("partition_key").agg(F.sum("estimate").alias("estimate"))
    total = messages.select(F.count(F.lit(1))).scalar()
    slack = 1.0 / (capacity + 1)
    share = F.col("estimate") / total + F.lit(slack / 2)
    return merged.where(share >= 0.75 * support).select("partition_key", share.alias("share_estimate"))


def with_ranking_date(messages: DataFrame) -> DataFrame:
    """Good records with ``_ranking_date``: the payload's ranking day if it is a valid date, else null."""
    t = J.with_field(R.transform(messages).where(F.col("result") == R.OK), "_obj", "FechaRanking", "_f")
    return t.withColumn("_ranking_date", F.when(
        (F.col("_f_kind") == "string") & day_text_is_valid(F.col("_f_text")), F.col("_f_text")))


def late_rankings(messages: DataFrame) -> DataFrame:
    """Days between a good record's ranking date and its arrival, with messages and players per lag."""
    t = with_ranking_date(messages).where(F.col("_ranking_date").isNotNull())
    lag = F.datediff(utc_date(F.col("arrival_ts")), F.to_date("_ranking_date", "yyyy-MM-dd")).cast("int")
    return t.groupBy(lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("partition_key").alias("players")
    )


def ingest_latency_by_hour(messages: DataFrame) -> DataFrame:
    """Per UTC arrival hour, the spread of seconds between ranking date and arrival of good records.

    Median and 95th percentile are values that occur.  They come from distributed
    ranks, so no task holds an hour; the latencies are checkpointed first, so
    payloads are decoded once.
    """
    midnight = F.unix_date(F.to_date("_ranking_date", "yyyy-MM-dd")).cast("long") * 86_400_000_000
    checkpoint_root(messages.sparkSession)
    late = with_ranking_date(messages).where(F.col("_ranking_date").isNotNull()).select(
        utc_hour(F.col("arrival_ts")).alias("hour_start"),
        ((F.unix_micros("arrival_ts") - midnight) / 1_000_000).alias("latency")).checkpoint()
    ranked = rank_desc(late, "latency", by=["hour_start"], group_size="_n")
    reached = F.col("_n") - F.col("rank") + 1  # latencies of the hour that this one is not below
    return ranked.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("messages"), F.min("latency").alias("least_s"),
        F.min(F.when(2 * reached >= F.col("_n"), F.col("latency"))).alias("median_s"),
        F.min(F.when(100 * reached >= 95 * F.col("_n"), F.col("latency"))).alias("p95_s"),
        F.max("latency").alias("greatest_s"))


def restated_points(messages: DataFrame) -> DataFrame:
    """Each player's last and first received points for every ranking date.

    Records without a valid ranking date count for their arrival day.  Of
    messages that arrived at the same time the greatest points hold, so neither
    order nor repeated deliveries change the points.
    """
    t = J.with_field(with_ranking_date(messages).where(F.col("_has_points")), "_obj", "IdPersona", "_i")
    t = t.where(F.col("_i_kind").isin("string", "integer", "number"))
    arrived = F.unix_micros("arrival_ts")
    return t.groupBy(F.col("_i_text").alias("IdPersona"),
                     F.coalesce("_ranking_date", utc_day(F.col("arrival_ts"))).alias("ranking_date")).agg(
        F.max_by("_points", F.struct(arrived, "_points")).alias("points"),
        F.max_by("_points", F.struct(-arrived, "_points")).alias("first_points"),
        F.max("arrival_ts").alias("last_arrival"), F.count(F.lit(1)).alias("messages"))


def payload_field_report(messages: DataFrame) -> DataFrame:
    """Top-level payload fields on the stream: objects holding each and the kind of its values."""
    d = R.decode(messages)
    d = d.where(R.decode_failure(F.col("record_id"), F.col("data"), F.col("_text"), F.col("_obj")).isNull())
    rep = field_report(d)
    return rep.select(F.col("_key").alias("field"), F.col("objects").alias("messages"), "kind")
