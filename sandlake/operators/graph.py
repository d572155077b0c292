"""Connected components of a graph, as iterated DataFrame joins.

Each round, every node takes the least label among itself, its neighbours and
its current label's own label (min-label propagation with pointer jumping, so
labels travel along long chains in far fewer rounds than the chain's length);
rounds repeat until no label changes.  The edge list is deduplicated and
symmetric, the label table holds one row per node, and every round ends in a
reliable checkpoint, so neither long chains nor a lost executor make Spark
repeat earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandlake.sources.tables import checkpoint_root


def connected_components(spark: SparkSession, edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` where the component is the least node of its connected component."""
    checkpoint_root(spark)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    sym = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = sym.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")).withColumnRenamed("a", "node")
    labels = labels.withColumn("moved", F.lit(True)).checkpoint()
    while labels.where("moved").limit(1).count():
        via = sym.join(labels.select(F.col("node").alias("b"), "label"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("label").alias("_near"))
        hop = labels.select(F.col("node").alias("label"), F.col("label").alias("_jump"))
        least = F.least(F.col("label"), F.coalesce("_near", "label"), F.coalesce("_jump", "label"))
        labels = labels.join(via, "node", "left").join(hop, "label", "left").select(
            "node", least.alias("label"), (least != F.col("label")).alias("moved")).checkpoint()
    return labels.select("node", F.col("label").alias("component"))


def team_clusters(spark: SparkSession, transfers: DataFrame) -> DataFrame:
    """Team keys on at least one transfer edge, with their cluster (least key) and its size."""
    comp = connected_components(spark, transfers, "from_team", "to_team")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("team_key"), F.col("component").alias("cluster"), "size"
    )
