"""Zones of the lake: partitioned writes, table registration and read-back.

Writes cluster rows by the partition key with the ``rebalance`` hint, so
adaptive execution can split a key holding a large share of the rows into
several tasks (and files) instead of one.  Overwrite is the default save
mode, so a rerun replaces its output instead of doubling it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def cluster(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cluster rows by ``keys`` before a partitioned write (skew-aware)."""
    return df.hint("rebalance", *keys) if keys else df


def write_partitioned(df: DataFrame, path: str, keys: Sequence[str], mode: str = "overwrite",
                      fmt: str = "parquet") -> None:
    """Write ``df`` under ``path`` with one folder per value of ``keys`` (Snappy for Parquet)."""
    w = cluster(df, keys).write.mode(mode)
    if keys:
        w = w.partitionBy(*keys)
    if fmt == "parquet":
        w = w.option("compression", "snappy")
    w.format(fmt).save(path)


def register_table(spark: SparkSession, name: str, path: str, schema: str, partition_cols: Sequence[str]) -> None:
    """Register the Parquet folder ``path`` as table ``name`` and discover its partition folders."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet {parts} LOCATION '{path}'")
    if partition_cols:
        spark.catalog.recoverPartitions(name)


def partition_count(spark: SparkSession, name: str):
    """Scalar column: number of partition folders registered for table ``name``."""
    return spark.sql(f"SHOW PARTITIONS {name}").select(F.count(F.lit(1))).scalar()


def read_partitioned(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned folder with a declared schema, so partition values keep their text."""
    return spark.read.schema(schema).format(fmt).load(path)
