"""Near-duplicate detection with 64-bit SimHash fingerprints and deletion-variant signatures.

Exact duplicates share a fingerprint, and all steps after hashing operate on distinct fingerprints,
so any number of exact duplicates costs the same as one document.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parcelloom.llm.corpus import unique_column_name
from parcelloom.llm.workers import map_texts
from parcelloom.operators.graphs import connected_components
from parcelloom.operators.joins import lookup_join
from parcelloom.workspace import materialize

BITS = 64
SEED = 42
# Above this Hamming distance, segments are so short that unrelated texts collide on each signature.
MAX_DISTANCE = 3

_SHINGLES_PER_BATCH = 1 << 15


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(shingle_size))))
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8)).reshape(-1, BITS).sum(0, np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def simhash(text: str = "text", shingle_words: int = 3) -> Column:
    """Return the SimHash fingerprint of the full text as a signed 64-bit integer.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in
    the XXH64 hash of more than half of the shingles, counting duplicates. Text shorter than a
    shingle is treated as one shingle. Null text or text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(doc, shingle_words) for doc in encoded], pa.int64()
        )

    return map_texts(compute_fingerprints, "bigint", text)


def _segment_bit_ranges(max_distance: int) -> list[range]:
    """Return enough segments that any pair within `max_distance` has one differing by <= 1 bit."""
    num_segments = max_distance // 2 + 1
    return [
        range(BITS * i // num_segments, BITS * (i + 1) // num_segments)
        for i in range(num_segments)
    ]


def _bit_mask(bits: range) -> Column:
    return F.lit(int(np.uint64(sum(1 << bit for bit in bits)).view(np.int64))).cast(
        "bigint"
    )


def _single_bit_mask(position: str) -> Column:
    """Return a mask with only the bit at `position` set, or 0 for position -1."""
    return F.expr(f"if({position} < 0, 0L, shiftleft(1L, {position}))")


def _explode_segments(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    masks = F.array(*map(_bit_mask, _segment_bit_ranges(max_distance)))
    return fingerprints.select(
        "fingerprint", F.explode(masks).alias("segment")
    ).withColumn("value", F.col("fingerprint").bitwiseAND(F.col("segment")))


def _find_pairs_by_wildcard(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Self-join on each segment with at most one wildcard bit, and verify the Hamming distance.

    Fingerprints that differ at the wildcard bit have a 1 and a 0 there, so each variant is needed
    on only one side of the join. Equal segments match once, on the variant without a wildcard.
    """
    variants = (
        _explode_segments(fingerprints, max_distance)
        .withColumn("position", F.explode(F.sequence(F.lit(-1), F.lit(BITS - 1))))
        .withColumn("wildcard", _single_bit_mask("position"))
        .filter("(segment & wildcard) = wildcard")
        .selectExpr("fingerprint", "wildcard", "segment ^ wildcard AS mask")
    )
    left = variants.filter("(fingerprint & wildcard) = wildcard").select(
        "fingerprint", "mask"
    )
    right = variants.filter("(fingerprint & wildcard) = 0").selectExpr(
        "fingerprint AS other", "mask AS other_mask", "wildcard = 0 AS whole"
    )
    same_variant = F.expr(
        "mask = other_mask AND (fingerprint & mask) = (other & other_mask)"
    )
    within_distance = F.expr("bit_count(fingerprint ^ other)") <= max_distance
    canonical_order = F.expr("NOT whole OR fingerprint > other")
    # Spark estimates each side's size from the fingerprints, not their dozens of exploded variants,
    # so without the merge hint it would broadcast far more data than its threshold allows.
    return left.join(
        right.hint("merge"), same_variant & within_distance & canonical_order
    ).select("fingerprint", "other")


def _find_pairs_by_probing(
    queries: DataFrame, fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Probe every value within `max_distance`, at a fixed cost per query regardless of skew."""
    probes = queries.selectExpr(
        "fingerprint", "fingerprint AS other", f"{BITS} AS position"
    )
    for _ in range(max_distance):
        lower_positions = F.sequence(
            F.lit(-1), F.greatest(F.col("position") - 1, F.lit(-1))
        )
        probes = probes.withColumn("position", F.explode(lower_positions)).withColumn(
            "other", F.col("other").bitwiseXOR(_single_bit_mask("position"))
        )
    probes = probes.filter("fingerprint != other").drop("position")
    return probes.join(fingerprints.toDF("other"), "other", "left_semi")


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2, max_bucket: int = 1000
) -> DataFrame:
    """Return all pairs `high` > `low` of distinct `fingerprint` values within `max_distance` bits.

    Comparing all fingerprints with the same signature takes quadratic time, so those that share a
    segment with more than `max_bucket` others skip the self-join and probe for their neighbours
    instead. Both strategies are exact, and `max_bucket` does not affect the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}")
    fingerprints = fingerprints.select("fingerprint")
    segments = _explode_segments(fingerprints, max_distance)
    bucket_keys = ["segment", "value"]
    hot_buckets = materialize(
        segments.groupBy(*bucket_keys).count().filter(F.col("count") > max_bucket + 1)
    )
    if hot_buckets.isEmpty():
        pairs = _find_pairs_by_wildcard(fingerprints, max_distance)
    else:
        hot_segments = lookup_join(segments, hot_buckets, bucket_keys, "left_semi")
        hot_fingerprints = materialize(hot_segments.select("fingerprint").distinct())
        remaining = fingerprints.join(hot_fingerprints, "fingerprint", "left_anti")
        pairs = _find_pairs_by_wildcard(remaining, max_distance).unionByName(
            _find_pairs_by_probing(hot_fingerprints, fingerprints, max_distance)
        )
    pair_cols = ("fingerprint", "other")
    return pairs.select(
        F.greatest(*pair_cols).alias("high"), F.least(*pair_cols).alias("low")
    ).distinct()


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the smallest `member` and the connected component (`group`) of each `fingerprint`."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    edges = materialize(find_near_duplicate_pairs(distinct, max_distance)).select(
        F.explode(F.array("high", "low")).alias("fingerprint"), "high"
    )
    components = connected_components(edges, "fingerprint", "high")
    return distinct.join(components, "fingerprint", "left").select(
        "fingerprint", "member", F.coalesce("component", "fingerprint").alias("group")
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `component_id` (its component's smallest key).

    Fingerprints are connected if they differ in at most `max_distance` bits. Null and empty texts
    form one group. Duplicate rows are preserved. Rows with null keys are grouped like any other,
    and a group with only null keys has a null `component_id`. Empty input returns no rows.
    """
    fingerprints = materialize(
        docs.select(
            F.col(key).alias("member"),
            simhash(text, shingle_words).alias("fingerprint"),
        )
    )
    groups = materialize(_cluster_fingerprints(fingerprints, max_distance))
    # Both lookup tables have about one row per document, too many to broadcast through the driver.
    component_ids = groups.groupBy("group").agg(F.min("member").alias("component_id"))
    component_lookup = lookup_join(groups, component_ids.hint("merge"), "group").drop(
        "member", "group"
    )
    return lookup_join(
        fingerprints, component_lookup.hint("merge"), "fingerprint"
    ).toDF(key, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Deduplicate to exactly one unchanged row per group from `near_duplicate_groups`.

    Keeps the row with the smallest key, with nulls ordered last. Ties on the key are broken
    deterministically by row content.
    """
    sort_key = F.struct(
        F.isnull(key).alias("unnamed"),
        F.col(key).alias("key"),
        F.xxhash64(text).alias("digest"),
    )
    fingerprints = docs.select(
        sort_key.alias("member"), simhash(text, shingle_words).alias("fingerprint")
    )
    id_col = unique_column_name(docs, "identity")
    rank_col = unique_column_name(docs, "copy")
    canonical = (
        _cluster_fingerprints(fingerprints, max_distance)
        .groupBy("group")
        .agg(F.min("member").alias(id_col))
    )
    # Duplicate rows are removed before the shuffle, and the join then reuses its partitioning.
    row_hash = F.xxhash64(F.struct(docs["*"]).cast("string"))
    deduplicated = (
        docs.withColumn(id_col, sort_key)
        .withColumn(
            rank_col, F.row_number().over(Window.partitionBy(id_col).orderBy(row_hash))
        )
        .filter(F.col(rank_col) == 1)
    )
    canonical_ids = canonical.select(id_col).hint("merge")
    return deduplicated.join(canonical_ids, id_col, "left_semi").drop(id_col, rank_col)
