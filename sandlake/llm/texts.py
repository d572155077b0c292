"""Shared helpers: per-batch text functions, hold-out folds, bounded labelled samples, written steps."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sandlake.sources.tables import new_work_dir

ARROW = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
         "boolean": pa.bool_(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64()),
         "array<string>": pa.list_(pa.string())}

#: Texts that are Python objects at one time, however many rows an Arrow batch has.
AT_ONCE = 256
#: Odd multipliers that spread the bits of a hash.
BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def gram_hashes(ids: np.ndarray, k: int) -> np.ndarray:
    """A hash of every run of ``k`` ids."""
    n = len(ids) - k + 1
    h = np.zeros(max(n, 0), dtype=np.uint64)
    for i in range(k if n > 0 else 0):
        h = (h + ids[i:i + n].astype(np.uint64) + np.uint64(1)) * BASE
        h ^= h >> np.uint64(29)
    return h * MIX


def with_text_columns(df: DataFrame, make: Callable[[list], Sequence], columns: str,
                      keep: Sequence[str] | None = None, text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``df`` (all by default) plus ``columns`` computed from its texts.

    ``columns`` is a DDL list; ``make`` takes the texts of one Arrow batch (null
    texts as None) and returns one list of values per column.  A kept column
    with the name of a computed one is replaced by it.  Kept columns pass
    through as Arrow buffers, so no row is rebuilt in Python.  A text that is
    kept as well is handed over once.
    """
    new = T.StructType.fromDDL(columns)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    source = df.select(*(F.col(f"`{c}`") for c in kept))
    if kept.count(text) == 1 and source.schema[text].dataType == T.StringType():
        place = kept.index(text)
    else:
        source, place = df.select(*(F.col(f"`{c}`") for c in kept), F.col(text).cast("string").alias("_text_in")), len(kept)
    types = [ARROW[f.dataType.simpleString()] for f in new.fields]
    names = kept + new.names

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, AT_ONCE):
                batch = whole.slice(at, AT_ONCE)
                made = make(batch.column(place).to_pylist())
                arrays = [pa.array(values, type=kind) for values, kind in zip(made, types)]
                yield pa.RecordBatch.from_arrays(batch.columns[:len(kept)] + arrays, names=names)

    return source.mapInArrow(run, T.StructType(source.schema.fields[:len(kept)] + new.fields))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model here learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """About ``rows`` documents at most with a known ``label``, none of them held out.

    The labels are thinned before the join, so the joined side is bounded by
    ``rows`` and can be broadcast; the documents are scanned once.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max(label).alias("_label"))
    total = known.count()
    share = min(1.0, rows / max(total, 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.join(F.broadcast(chosen), "doc_id")


def written(df: DataFrame, job: str, spark: SparkSession | None = None) -> DataFrame:
    """``df`` written once as Parquet to the shared work folder and read back.

    Later steps then read fixed files: nothing is computed twice, and losing an
    executor loses none of it.
    """
    spark = spark or df.sparkSession
    path = new_work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def for_join(df: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """A written table of a few fixed-size columns, to be broadcast if it has at most ``rows`` rows.

    The other side of the join then stays where it is; beyond that size both sides are shuffled.
    """
    return F.broadcast(df) if df.count() <= rows else df
