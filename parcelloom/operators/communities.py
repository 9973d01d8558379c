"""Modularity-based community detection for weighted graphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelloom.operators.joins import lookup_join
from parcelloom.workspace import materialize


def _merge_priority(volume_col: str, community_col: str) -> Column:
    return F.struct(
        F.col(volume_col).alias("volume"),
        F.xxhash64(community_col).alias("draw"),
        F.col(community_col).alias("community"),
    )


def _find_best_merges(edges: DataFrame, total_weight: float) -> DataFrame:
    """Find the merge target (`into`) with the highest positive modularity gain for each `community`.

    A merge is kept only if the target has the higher volume (ties are broken by hash), which
    prevents two communities from swapping labels.
    """
    volumes = edges.groupBy("a").agg(F.sum("weight"))
    cross_edges = lookup_join(
        edges.filter(F.col("a") != F.col("b")), volumes.toDF("a", "volume_a"), "a"
    )
    cross_edges = lookup_join(cross_edges, volumes.toDF("b", "volume_b"), "b")
    expected_share = (F.col("volume_a") / total_weight) * (
        F.col("volume_b") / total_weight
    )
    merge_candidate = F.struct(
        (2 * (F.col("weight") / total_weight - expected_share)).alias("gain"),
        _merge_priority("volume_b", "b").alias("partner"),
    )
    return (
        cross_edges.groupBy("a", "volume_a")
        .agg(F.max(merge_candidate).alias("best"))
        .filter(
            (F.col("best.gain") > 0)
            & (F.col("best.partner") > _merge_priority("volume_a", "a"))
        )
        .select("a", "best.partner.community")
        .toDF("community", "into")
    )


def _relabel(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = lookup_join(df, merges, {column: "community"})
    return joined.withColumn(column, F.coalesce("into", column)).drop("into")


def modularity_communities(edges: DataFrame) -> DataFrame:
    """Assign each `node` a `community` by greedily merging neighbours to increase modularity.

    `edges` must be materialized, with columns `a`, `b` and `weight` and every edge in both directions.
    Each iteration selects merges for all communities at once and contracts the graph by about half.
    Stops when no merge increases modularity. Only connected nodes are merged.
    """
    total_weight = edges.agg(F.sum("weight")).first()[0]
    assignments = edges.select(
        F.col("a").alias("node"), F.col("a").alias("community")
    ).distinct()
    while total_weight:
        merges = materialize(_find_best_merges(edges, total_weight))
        if merges.isEmpty():
            break
        assignments = materialize(_relabel(assignments, "community", merges))
        contracted = _relabel(_relabel(edges, "a", merges), "b", merges)
        edges = materialize(
            contracted.groupBy("a", "b").agg(F.sum("weight").alias("weight"))
        )
    return assignments
