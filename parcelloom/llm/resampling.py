"""Select documents similar to a target corpus using importance resampling.

Two bag-of-n-grams models are fitted over hashed unigrams and bigrams: one on the target texts and
one on the raw corpus. A document's importance weight is its likelihood ratio under the two models
(Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).
Punctuation is treated as tokens because it often distinguishes low-quality text.
"""

import math
import warnings
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelloom.llm.corpus import hash_to_uniform
from parcelloom.llm.words import split_words
from parcelloom.llm.workers import map_texts, ship_library, slice_texts, sanitize_text
from parcelloom.workspace import materialize

_HISTOGRAM_BINS = 4096


def _hash_ngram_features(
    texts: pa.Array, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every unigram and bigram."""
    row_indices, hashes = split_words(texts, punctuation=True).ngrams(2)
    return row_indices, (hashes % np.uint64(buckets)).view(np.int64)


def bucket_counts(docs: DataFrame, text: str, buckets: int) -> np.ndarray:
    """Count unigrams and bigrams per hash bucket. Each task emits one batch of partial counts."""
    ship_library(docs.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in slice_texts(batch[0]):
                counts += np.bincount(
                    _hash_ngram_features(texts, buckets)[1], minlength=buckets
                )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
        )

    texts = docs.select(sanitize_text(text).alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "bucket bigint, count bigint")
    bucket_ids, totals = partial_counts.groupBy("bucket").sum("count").toArrow().columns
    return np.bincount(bucket_ids.to_numpy(), totals.to_numpy(), buckets)


def fit_log_ratios(
    target: DataFrame,
    raw: DataFrame,
    *,
    text: str = "text",
    buckets: int = 1 << 16,
    smoothing: float = 1.0,
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in `target` to its probability in `raw`.

    The target model is smoothed towards the raw model with `smoothing` pseudocounts per bucket. If
    the target has no text, all log ratios are 0, sampling is uniform and a warning is issued.
    """
    target_counts, raw_counts = (
        bucket_counts(docs, text, buckets) for docs in (target, raw)
    )
    if not target_counts.any():
        warnings.warn(
            "the target has no text: all documents get the same weight", stacklevel=2
        )
    raw_probs = (raw_counts + smoothing) / (raw_counts + smoothing).sum()
    prior = smoothing * buckets
    return np.log((target_counts / raw_probs + prior) / (target_counts.sum() + prior))


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Return the exact kth largest value using iterative histogram refinement.

    Requires at least `k` values, all finite. Unlike a sort with a limit, the amount of data
    collected does not grow with `k`.
    """
    value = F.col(column)
    low, high = df.agg(F.min(value), F.max(value)).first()
    while low < high:
        bin_index = F.floor((value - low) / (high - low) * _HISTOGRAM_BINS).alias(
            "slot"
        )
        bins = df.filter(value.between(low, high)).groupBy(bin_index)
        histogram = bins.agg(F.count("*"), F.min(value), F.max(value)).collect()
        for _, row_count, low, high in sorted(histogram, reverse=True):
            if row_count >= k:
                break
            k -= row_count
    return low


def importance_resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    *,
    size: int | None = None,
    share: float | None = None,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Sample `size` rows, or the fraction `share` rounded up, by weight without replacement.

    Returns `key`, `log_weight`, `priority` and a `selected` flag for every row. The priority is the
    log weight plus Gumbel noise, and the rows with the highest priorities are selected. The noise
    is derived from the seed, key and text, so it is deterministic across partitionings and retries.
    Duplicate rows therefore tie, and all rows tied at the cutoff are selected. Null or empty text
    has log weight 0, null keys are treated like any other key, and empty input returns no rows.
    """
    if (size is None) == (share is None):
        raise ValueError("give either size or share")
    ratios_bc = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        row_indices, buckets = _hash_ngram_features(texts, len(ratios_bc.value))
        return pa.array(
            np.bincount(row_indices, ratios_bc.value[buckets], len(texts)), pa.float64()
        )

    gumbel_noise = -F.log(-F.log(hash_to_uniform(F.lit(seed), key, text)))
    scored = materialize(
        docs.select(key, map_texts(compute_log_weights, "double", text), gumbel_noise)
        .toDF("key", "log_weight", "noise")
        .selectExpr("key", "log_weight", "log_weight + noise AS priority")
    )
    total = scored.count()
    sample_size = min(
        total, size if share is None else math.ceil(Fraction(str(share)) * total)
    )
    cutoff = (
        kth_largest(scored, "priority", sample_size) if sample_size > 0 else math.inf
    )
    return scored.withColumnRenamed("key", key).withColumn(
        "selected", F.col("priority") >= cutoff
    )
