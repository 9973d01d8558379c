"""Best-fit bin packing of documents into training sequences of several allowed lengths."""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelloom.llm.arrays import run_indices
from parcelloom.llm.workers import ship_library
from parcelloom.operators.joins import lookup_join
from parcelloom.workspace import materialize

DEFAULT_LENGTHS = (512, 1024, 2048, 4096, 8192)

_COPIES_PER_ROW = 256


def sequence_costs(
    lengths: Sequence[int] = DEFAULT_LENGTHS,
    overhead: float = 128,
    attention_parity: int = 32_768,
) -> dict[int, float]:
    """Return the training cost, in tokens, of each sequence length.

    Each sequence has a fixed `overhead`. The attention cost is quadratic in the length and equals
    the linear cost at `attention_parity` tokens.
    """
    return {
        length: overhead + length + length**2 / attention_parity for length in lengths
    }


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack chunks sorted by descending size. Return their bin IDs and offsets, and bin capacities.

    Each chunk goes into the open bin, of any capacity, that leaves the least free space; ties go to
    the oldest bin. If none fits, a new bin is opened at the feasible capacity with the lowest cost
    per token. Finally, each bin is shrunk to the cheapest capacity that holds its contents.
    """
    lengths = sorted(costs)
    feasible_lengths = [lengths[start:] for start in range(len(lengths))]
    initial_capacities = [
        min(options, key=lambda length: costs[length] / length)
        for options in feasible_lengths
    ]
    final_capacities = [min(options, key=costs.get) for options in feasible_lengths]
    open_bins: list[tuple[int, int]] = []
    bin_ids, offsets, loads = [], [], []
    for size in sizes:
        best_index = bisect_left(open_bins, (size, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            free_space = initial_capacities[bisect_left(lengths, size)]
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return (
        bin_ids,
        offsets,
        [final_capacities[bisect_left(lengths, load)] for load in loads],
    )


def _pack_group(
    chunks: pa.Table, costs: Mapping[int, float], n_groups: int
) -> pa.Table:
    tie_breakers = [(name, "ascending") for name in ("key", "size", "start")]
    chunks = chunks.sort_by([("n_tokens", "descending"), *tie_breakers])
    chunks = chunks.take(run_indices(chunks["copies"].to_numpy()))
    bin_ids, offsets, capacities = map(
        np.array, pack_best_fit(chunks["n_tokens"].to_pylist(), costs)
    )
    return pa.table(
        {
            "sequence_id": bin_ids * n_groups + chunks["group"].to_numpy(),
            "capacity": capacities[bin_ids],
            "offset": offsets,
            "key": chunks["key"],
            "doc_tokens": chunks["size"],
            "start": chunks["start"],
            "n_tokens": chunks["n_tokens"],
        }
    )


def pack_documents(
    docs: DataFrame,
    size: Column,
    *,
    key: str = "doc_id",
    costs: Mapping[int, float] | None = None,
    group_pieces: int = 10_000,
) -> DataFrame:
    """Build a packing plan for documents of `size` tokens, using the sequence lengths in `costs`.

    Each row assigns a chunk of `n_tokens` tokens, beginning at token `start` of document `key`
    (length `doc_tokens`), to `offset` in sequence `sequence_id` (length `capacity`). Only documents
    over the maximum length are split, into full-length chunks and a remainder. Every token is
    assigned exactly once.

    Only sizes are shuffled. Chunks are hash-partitioned into groups of about `group_pieces` with
    similar size distributions and packed by `pack_best_fit`, so the plan is independent of input
    partitioning. Ties in size are broken by key. Duplicate rows and null keys are packed normally.
    Null or non-positive sizes are skipped, and empty input produces an empty plan.
    """
    costs = sequence_costs() if costs is None else dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError("costs must name at least one length, and only positive ones")
    ship_library(docs.sparkSession)
    max_length = max(costs)
    doc_sizes = materialize(
        docs.select(F.col(key).alias("key"), size.cast("bigint").alias("size"))
        .filter("size > 0")
        .groupBy("key", "size")
        .count()
    )
    n_chunks = doc_sizes.agg(
        F.sum(F.ceil(F.col("size") / max_length) * F.col("count"))
    ).first()[0]
    n_groups = math.ceil((n_chunks or 1) / group_pieces)
    chunks = (
        doc_sizes.withColumn(
            "start", F.expr(f"explode(sequence(0, size - 1, {max_length}))")
        )
        .withColumn(
            "copy", F.expr(f"explode(sequence(0, count - 1, {_COPIES_PER_ROW}))")
        )
        .selectExpr(
            "key",
            "size",
            "start",
            f"least(size - start, {max_length}) AS n_tokens",
            f"least(count - copy, {_COPIES_PER_ROW}) AS copies",
            f"pmod(xxhash64(key, size, start, copy), {n_groups}) AS group",
        )
    )
    schema = (
        f"sequence_id bigint, capacity bigint, offset bigint, key {dict(doc_sizes.dtypes)['key']}, "
        "doc_tokens bigint, start bigint, n_tokens bigint"
    )
    return (
        chunks.groupBy("group")
        .applyInArrow(lambda group: _pack_group(group, costs, n_groups), schema)
        .withColumnRenamed("key", key)
    )


def build_sequences(
    plan: DataFrame,
    docs: DataFrame,
    tokens: Column,
    pad_token: int,
    *,
    key: str = "doc_id",
) -> DataFrame:
    """Build one row per `sequence_id` in the plan, with padded `tokens` and chunk `offsets`.

    `tokens` holds the arrays whose sizes were packed. The plan cannot distinguish rows with the
    same key and size, so they all use the lexicographically smallest of their token arrays.
    """
    tokenized_docs = docs.select(F.col(key).alias("key"), tokens.alias("tokens"))
    join_key = F.struct("key", F.size("tokens").cast("bigint").alias("doc_tokens"))
    tokenized_docs = tokenized_docs.groupBy(join_key.alias("document")).agg(
        F.min("tokens").alias("tokens")
    )
    keyed_plan = plan.withColumn(
        "document", F.struct(F.col(key).alias("key"), "doc_tokens")
    )
    chunk = F.struct(
        "offset", F.slice("tokens", F.col("start") + 1, "n_tokens").alias("tokens")
    )
    # A sequence holds at most `capacity` chunks and tokens, which bounds the collected list.
    sequences = (
        lookup_join(keyed_plan, tokenized_docs, "document", "inner")
        .groupBy("sequence_id", "capacity")
        .agg(
            F.array_sort(F.collect_list(chunk)).alias("pieces"),
            F.sum("n_tokens").alias("used"),
        )
    )
    padding = F.array_repeat(
        F.lit(pad_token), (F.col("capacity") - F.col("used")).cast("int")
    )
    return sequences.select(
        "sequence_id",
        F.concat(F.flatten("pieces.tokens"), padding).alias("tokens"),
        F.col("pieces.offset").alias("offsets"),
    )
