"""Exact top-k inner product search for a set of queries over all rows of a table.

Candidates are hash-partitioned into shards and queries into blocks. Each task searches one shard's
ball tree for one block, so neither input has to fit in memory. Shards are processed in waves that
grow by a factor of 8. After each wave, every query's kth result becomes a pruning threshold for
later shards, which return only better hits: about 7 * k rows per query per wave, regardless of the
number of shards.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelloom.llm.arrays import run_indices, ranges
from parcelloom.llm.ball_tree import NO_SCORE, TopK
from parcelloom.llm.workers import ship_library
from parcelloom.operators.records import top_per_group
from parcelloom.workspace import materialize

_WAVE_GROWTH_FACTOR = 8
_HITS_SCHEMA = "query_id bigint, id bigint, score bigint"


def quantize(vector: str, scale: int = 256) -> Column:
    """Map each component to `floor(scale * x)`, saturating at 64 bits, or to null if non-finite."""

    def quantize_component(value: Column) -> Column:
        double_value = value.cast("double")
        return F.when(F.abs(double_value) < math.inf, F.floor(scale * double_value))

    return F.transform(vector, quantize_component)


def _prepare_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    vectors = df.select(F.col(key).cast("bigint"), F.col(vector).cast("array<bigint>"))
    valid_vectors = (
        vectors.toDF("id", "vector").dropna().filter(F.forall("vector", F.isnotnull))
    )
    return materialize(valid_vectors.groupBy("id").agg(F.min("vector").alias("vector")))


def _to_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padding all rows to a common width."""
    columns = [table["vector"].combine_chunks() for table in tables]
    all_dims = [column.value_lengths().to_numpy() for column in columns]
    matrices = [
        np.zeros((len(dims), max(map(np.max, all_dims))), np.int64) for dims in all_dims
    ]
    for matrix, column, dims in zip(matrices, columns, all_dims):
        matrix[run_indices(dims), ranges(0, dims)] = column.flatten().to_numpy()
    return matrices


def _search_shard(block: pa.Table, shard: pa.Table, k: int, leaf_size: int) -> pa.Table:
    column_names = ["query_id", "id", "score"]
    if not len(block) or not len(shard):
        return pa.table([np.empty(0, np.int64)] * 3, column_names)
    queries, vectors = _to_matrices(block, shard)
    thresholds = [
        block[col].fill_null(NO_SCORE).to_numpy() for col in ("floor_score", "floor_id")
    ]
    top_k = TopK(block["id"].to_numpy(), queries, k, *thresholds)
    top_k.search(shard["id"].to_numpy(), vectors, leaf_size)
    query_ids = top_k.query_ids[top_k.found.nonzero()[0]]
    return pa.table(
        [query_ids, top_k.ids[top_k.found], top_k.scores[top_k.found]], column_names
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int")


def _explode_range(values: range) -> Column:
    return F.explode(F.sequence(F.lit(values[0]), F.lit(values[-1])))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    key: str = "vec_id",
    vector: str = "vector",
    shard_rows: int = 16_384,
    block_rows: int = 4096,
    leaf_size: int = 128,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `key` and `score`.

    Both inputs need an integer `key` and an integer array `vector`; see `quantize`. The score is
    the exact inner product, saturating at 64 bits, with shorter vectors zero-padded. Ties go to
    the smaller key, and a query never matches its own key. Rows with a null key, vector or
    component are ignored, and duplicate keys keep only their smallest vector. Empty input returns
    no rows. `shard_rows`, `block_rows` and `leaf_size` bound per-task memory and do not affect the
    result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(queries.sparkSession)
    queries = _prepare_vectors(queries, key, vector)
    candidates = _prepare_vectors(candidates, key, vector)
    num_blocks = math.ceil(queries.count() / block_rows) or 1
    num_shards = math.ceil(candidates.count() / shard_rows) or 1
    top_k = queries.selectExpr(
        "id AS query_id", "id", "0L AS score", "0 AS position"
    ).limit(0)
    wave = range(1)
    while wave:
        thresholds = top_k.filter(F.col("position") == k).selectExpr(
            "query_id AS id", "score AS floor_score", "id AS floor_id"
        )
        query_blocks = queries.join(thresholds, "id", "left").withColumn(
            "block", _hash_partition_id(num_blocks)
        )
        candidate_shards = candidates.withColumn(
            "shard", _hash_partition_id(num_shards)
        )
        candidate_shards = candidate_shards.filter(
            F.col("shard").between(wave[0], wave[-1])
        )
        hits = (
            query_blocks.withColumn("shard", _explode_range(wave))
            .groupBy("block", "shard")
            .cogroup(
                candidate_shards.withColumn(
                    "block", _explode_range(range(num_blocks))
                ).groupBy("block", "shard")
            )
            .applyInArrow(
                lambda block, shard: _search_shard(block, shard, k, leaf_size),
                _HITS_SCHEMA,
            )
        )
        merged = hits.unionByName(top_k.drop("position"))
        top_k = materialize(
            top_per_group(merged, ["query_id"], [F.desc("score"), "id"], k)
        )
        wave = range(wave.stop, min(wave.stop * _WAVE_GROWTH_FACTOR, num_shards))
    return top_k.select(
        "query_id", F.col("position").alias("rank"), F.col("id").alias(key), "score"
    )
