"""Ranking operators that stay distributed.

``rank`` here always means one plus the number of rows (in the same group)
with a strictly greater value, NaN above every number, nulls last.

* ``top_k_rank`` keeps the rows ranked at most ``k`` within each group.  It ranks
  the ``k`` greatest distinct values of each group and joins them back, so any
  number of tied rows stays spread over the tasks that hold them.
* ``rank_desc`` ranks every row without a global sort in one task: distinct
  values are counted first (hot values collapse map-side), assigned to value
  buckets from approximate quantiles, ranked inside each bucket, and offset by
  the counts of the buckets above.  Each task holds one bucket of distinct
  values, never a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sandlake.sources.tables import checkpoint_root


def top_k_rank(df: DataFrame, value: str, k: int, by: Sequence[str] = (), out: str = "rank") -> DataFrame:
    """Rows whose rank within ``by`` is at most ``k``, all ties at the cut included.

    ``df`` is read twice, so ``value`` must come out the same both times:
    checkpoint sums of fractions first.
    """
    keys = [*by, value]
    best = Window.partitionBy(*by).orderBy(F.col(value).desc_nulls_last())
    above = F.sum("_n").over(best.rowsBetween(Window.unboundedPreceding, -1))
    ranks = (
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= k)
        .select(*(F.col(c).alias(f"_key{i}") for i, c in enumerate(keys)),
                (F.lit(1) + F.coalesce(above, F.lit(0))).cast("int").alias(out))
        .where(F.col(out) <= k)
    )
    same = [df[c].eqNullSafe(ranks[f"_key{i}"]) for i, c in enumerate(keys)]
    # Without groups the ranks are k rows at most, and then the rows of df need not move.
    return df.join(ranks if by else F.broadcast(ranks), same).select(df["*"], ranks[out])


def rank_desc(df: DataFrame, value: str, by: Sequence[str] = (), out: str = "rank",
              group_size: str | None = None, buckets: int = 64) -> DataFrame:
    """Add ``out``: one plus the number of rows in the same ``by`` group with a greater ``value``.

    With ``group_size`` set, also add that column: the number of rows with a
    non-null value in the group.
    """
    keys = list(by) if by else ["_all"]
    base = df if by else df.withColumn("_all", F.lit(0))
    checkpoint_root(df.sparkSession)
    # The distinct-value counts feed the bounds, the bucket totals and the local
    # ranks; a reliable checkpoint computes them once for all three.
    counts = base.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    probs = [i / buckets for i in range(1, buckets)]
    bounds = (
        counts.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.percentile_approx(value, probs, 10000).alias("_bounds"))
    )
    v = F.col(value)
    bucketed = join_null_safe(counts, bounds, keys, "left").withColumn(
        "_b",
        F.when(v.isNull(), F.lit(buckets)).otherwise(
            F.size(F.filter(F.coalesce(F.col("_bounds"), F.array().cast("array<double>")), lambda b: b > v))
        ),
    ).drop("_bounds")
    per_bucket = bucketed.groupBy(*keys, "_b").agg(
        F.sum("_n").alias("_bn"), F.sum(F.when(v.isNotNull(), F.col("_n"))).alias("_nn")
    )
    w_off = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*keys)
    offsets = per_bucket.select(
        *keys, "_b",
        F.coalesce(F.sum("_bn").over(w_off), F.lit(0)).alias("_off"),
        F.coalesce(F.sum("_nn").over(w_all), F.lit(0)).alias("_size"),
    )
    w_loc = Window.partitionBy(*keys, "_b").orderBy(v.desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_loc", F.coalesce(F.sum("_n").over(w_loc), F.lit(0)))
    ranks = join_null_safe(local, offsets, keys + ["_b"]).select(
        *keys, F.col(value).alias("_v"),
        (F.lit(1) + F.col("_off") + F.col("_loc")).cast("int").alias(out),
        F.col("_size").cast("long").alias("_size"),
    )
    cond = [base[k].eqNullSafe(ranks[k]) for k in keys] + [base[value].eqNullSafe(ranks["_v"])]
    joined = base.join(ranks, cond, "left").select(base["*"], ranks[out], ranks["_size"])
    if group_size:
        joined = joined.withColumnRenamed("_size", group_size)
    else:
        joined = joined.drop("_size")
    return joined.drop("_all") if not by else joined


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating nulls as equal, keeping one copy of each key column."""
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    others = [c for c in right.columns if c not in keys]
    return left.join(right, cond, how).select(left["*"], *[right[c] for c in others])
