"""Cutting a table into contiguous shards of nearly equal bytes.

Rows keep their input order.  Each partition's total is known from one
aggregation; prefix sums over those totals place every partition in the whole,
and prefix sums inside it place every row.  A row's shard is its place divided
by the target size.  No window ever spans more than one input partition, so a
repeated text or key weighs no more than any other row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sandlake.llm.texts import written

COLUMNS = ("size", "shard", "slot")


def byte_size(text: str = "text"):
    """UTF-8 bytes of a text (none for null) plus one for its line end."""
    return (F.coalesce(F.octet_length(F.col(text)), F.lit(0)) + 1).cast("long")


def assign_shards(df: DataFrame, shards: int = 8, size=None) -> DataFrame:
    """``df`` with ``size``, ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard).

    ``size`` is the bytes that a row takes, by default those of its ``text``.
    Shards differ by no more than one row's size.  Input columns with these
    names are replaced.  The rows with their partition and place are written
    once to the shared work folder, so their order is fixed even if an executor
    is lost; select only the columns wanted in the result.
    """
    size = byte_size() if size is None else size
    placed = written(df.select(*(c for c in df.columns if c not in COLUMNS), size.cast("long").alias("size"),
                               F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_place")),
                     "shards")
    totals = placed.groupBy("_part").agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select(
        "_part", F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.ceil(F.sum("_bytes").over(whole) / shards).alias("_target"))
    inside = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    rows = placed.join(offsets, "_part").select(
        *(c for c in placed.columns if c not in ("_part", "_place")),
        (F.expr("_bytes_before") + F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("_at"),
        (F.expr("_rows_before") + F.count(F.lit(1)).over(inside)).alias("_row"), "_target",
    ).withColumn("shard", F.expr("cast(least(_at div _target, " + str(shards - 1) + ") as int)"))
    starts = rows.groupBy("shard").agg(F.min("_row").alias("_first"))
    return rows.join(F.broadcast(starts), "shard").select(
        *(c for c in rows.columns if c not in ("_at", "_row", "_target", "shard")), "shard",
        (F.col("_row") - F.col("_first")).alias("slot"))


def write_shards(df: DataFrame, path: str, shards: int = 8) -> None:
    """Writes ``df`` as Parquet under ``path``, one ``shard=<n>`` folder per shard."""
    assign_shards(df, shards).write.partitionBy("shard").parquet(path)
