"""Iterative graph algorithms built on joins and aggregations.

Intermediate state is materialized to shared storage to truncate lineage and limit recomputation
after executor loss. Adjacency lists are never collected, and `lookup_join` handles the skew from
high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelloom.operators.joins import lookup_join, with_group_totals
from parcelloom.operators.records import union_by_name
from parcelloom.workspace import materialize

_BASE_RANK_INDEX = -1


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("other")),
        F.struct(F.col("low").alias("node"), F.col("high").alias("other")),
    )
    return edges.select(F.inline(both_directions))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    return lookup_join(edges, min_neighbours, {"low": "high"}).select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges = with_group_totals(edges, "high", F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    violates_star = (F.count("*") > 1) & F.bool_or(F.col("other") < F.col("node"))
    nodes = _symmetrize_edges(edges).groupBy("node").agg(violates_star.alias("tangled"))
    return nodes.filter("tangled").isEmpty()


def connected_components(df: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """Find components of nodes connected, directly or transitively, by a shared `link_col` value.

    Returns `node_col` and `component` (the component's minimum node), omitting the minimum nodes
    themselves. Alternates large-star and small-star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014), so the iteration count is logarithmic in path length.
    """
    edges = materialize(
        with_group_totals(
            df.select(node_col, link_col), link_col, F.min(node_col).alias("low")
        )
        .filter(F.col(node_col) > F.col("low"))
        .select(F.col(node_col).alias("high"), "low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF(node_col, "component")


def _run_pointer_jumping(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Resolve roots from distinct `node` and `parent` pairs, doubling the jump distance each iteration.

    Returns the nodes that reach a root, and a jump table for each distance 1, 2, 4, ... listing the
    nodes with an `ancestor` at exactly that distance. Depths are contiguous, so once an iteration
    resolves no nodes, the remaining ones must lead into cycles.
    """
    unresolved = edges.select(
        "node",
        F.col("parent").alias("ancestor"),
        F.lit(1).cast("long").alias("depth"),
        F.lit(False).alias("at_root"),
    )
    resolved, jump_tables = [], []
    while True:
        jump_tables.append(unresolved)
        ancestors = union_by_name(unresolved, *resolved).toDF(
            "ancestor", "next", "next_depth", "next_at_root"
        )
        updated = materialize(
            lookup_join(unresolved, ancestors, "ancestor").select(
                "node",
                F.coalesce("next", "ancestor").alias("ancestor"),
                (F.col("depth") + F.zeroifnull("next_depth")).alias("depth"),
                F.coalesce("next_at_root", F.lit(True)).alias("at_root"),
            )
        )
        resolved.append(updated.filter("at_root"))
        unresolved = updated.filter(~F.col("at_root"))
        if not updated.agg(F.bool_or("at_root") & ~F.bool_and("at_root")).first()[0]:
            return (
                union_by_name(*resolved).select(
                    "node", F.col("ancestor").alias("root"), "depth"
                ),
                jump_tables,
            )


def find_roots(edges: DataFrame) -> DataFrame:
    """Return `root` and `depth` per `node`, given one `parent` each. Omits nodes that lead into cycles."""
    return _run_pointer_jumping(edges)[0]


def find_roots_and_descendant_counts(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a forest's `find_roots` result and the number of `descendants` of each non-leaf `node`.

    Every distance is a unique sum of distinct powers of two, so propagating counts once per jump
    table reaches each ancestor exactly once, without enumerating ancestor-descendant pairs.
    """
    roots, jump_tables = _run_pointer_jumping(edges)
    counts = None
    for jump_table in reversed(jump_tables):
        if counts is None:
            contributions = jump_table.select(
                F.col("ancestor").alias("node"), F.lit(1).alias("descendants")
            )
        else:
            contributions = counts.union(
                lookup_join(jump_table, counts, "node").select(
                    "ancestor", F.zeroifnull("descendants") + 1
                )
            )
        counts = materialize(
            contributions.groupBy("node").agg(F.sum("descendants").alias("descendants"))
        )
    return roots, counts


def _build_transition_matrix(
    edges: DataFrame, nodes: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Build the sparse transition matrix: a `factor` from each rank vector `slot` to each `next_slot`.

    A node's rank is a shared base rank plus contributions from incoming edges. The vector has one
    slot for the base rank and one per node with incoming edges. Nodes without any, usually the vast
    majority, contribute only through the base rank and add no per-iteration cost.
    """
    targets = nodes.select(
        F.col("node").alias("target"), F.col("slot").alias("next_slot")
    ).dropna()
    edge_transitions = lookup_join(
        lookup_join(edges, targets, "target"), nodes, {"source": "node"}
    ).select(
        "slot",
        "next_slot",
        (damping * F.col("weight") / F.col("out_weight")).alias("factor"),
    )
    teleport_probability = F.when(F.isnull("out_weight"), 1.0).otherwise(1 - damping)
    base_transitions = nodes.select(
        "slot", F.lit(_BASE_RANK_INDEX), teleport_probability / num_nodes
    )
    return (
        edge_transitions.union(base_transitions)
        .withColumn("slot", F.explode(F.array("slot", F.lit(_BASE_RANK_INDEX))))
        .dropna()
        .groupBy("slot", "next_slot")
        .agg(F.sum("factor").alias("factor"))
    )


def pagerank(
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    checkpoint_interval: int = 5,
) -> DataFrame:
    """Compute weighted PageRank over distinct `source` and `target` pairs with a positive `weight`.

    Returns each `node` with its in-degree (`in_edges`) and its `rank` after exactly `iterations`
    steps from a uniform distribution. Dangling nodes distribute their rank evenly over all nodes.
    """
    edges = materialize(edges)
    endpoints = union_by_name(
        edges.select(F.col("source").alias("node"), "weight"),
        edges.select(F.col("target").alias("node")),
    )
    nodes = materialize(
        endpoints.groupBy("node")
        .agg(
            F.sum("weight").alias("out_weight"),
            F.count_if(F.isnull("weight")).alias("in_edges"),
        )
        .withColumn(
            "slot", F.when(F.col("in_edges") > 0, F.monotonically_increasing_id())
        )
    )
    num_nodes = max(nodes.count(), 1)
    transitions = materialize(
        _build_transition_matrix(edges, nodes, num_nodes, damping)
    )
    rank_vector = edges.sparkSession.range(1, numPartitions=1).select(
        F.lit(_BASE_RANK_INDEX).alias("slot"), F.lit(1 / num_nodes).alias("value")
    )
    for iteration in range(iterations):
        if iteration % checkpoint_interval == 0:
            rank_vector = materialize(rank_vector)
        rank_vector = (
            lookup_join(transitions, rank_vector, "slot", "inner")
            .groupBy(F.col("next_slot").alias("slot"))
            .agg(F.sum(F.col("factor") * F.col("value")).alias("value"))
        )
    rank_vector = materialize(rank_vector)
    base_rank = (
        rank_vector.filter(F.col("slot") == _BASE_RANK_INDEX).select("value").scalar()
    )
    return lookup_join(nodes, rank_vector, "slot").select(
        "node", "in_edges", (base_rank + F.zeroifnull("value")).alias("rank")
    )
