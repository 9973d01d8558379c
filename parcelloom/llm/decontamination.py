"""Detect benchmark contamination in documents by candidate retrieval and verification.

Benchmark items are split into spans and indexed with BM25, using the same word shingles that
verification compares. Each document passage is run as a block-max WAND query. Passages are twice
the span length and overlap by half, so a quoted span is fully contained in one of them. Each
candidate item is then verified by its word overlap with the document. The index is broadcast in
size-limited shards, so the corpus is never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelloom.llm.arrays import (
    distinct_pairs,
    mix64,
    run_indices,
    lookup_indices,
    ranges,
)
from parcelloom.llm.bm25 import BlockMaxIndex, bm25_weights
from parcelloom.llm.words import Words, shingle_hashes, split_words
from parcelloom.llm.workers import map_texts
from parcelloom.operators.records import union_by_name
from parcelloom.workspace import materialize

# Prevents rounding errors from dropping a passage that scores exactly its item's threshold.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Benchmark:
    """A table of benchmark items and the settings used to detect leaks of them.

    If `answer` is not set, the last quarter of an item's words is treated as its answer. Matching
    ignores case, punctuation and whitespace. Null texts are treated as empty, items without words
    never match, and duplicate items count once.

    An item's word overlaps if it is part of a shingle of `shingle_words` words that also occurs
    anywhere in the document. An item is leaked if at least a `min_overlap` fraction of its question
    or answer overlaps, with at least `min_words` overlapping words in total. Shorter items must
    overlap completely. An item of any length is also leaked if `excerpt_words` words overlap.

    Only retrieved candidates are verified. A span is a group of up to `span_words` consecutive
    shingles. An item's score is the highest BM25 score of any passage against any of its spans,
    normalized by that span's score against itself. The retrieval threshold is `min_score`, lowered
    for any item whose leaks could score less, so `min_score` affects performance but not results.

    `shard_words` limits the size of the index held by each task. A larger benchmark requires one
    corpus scan per shard and produces the same result.
    """

    items: DataFrame
    key: str = "item_id"
    question: str = "text"
    answer: str | None = None
    min_score: float = 0.4
    span_words: int = 32
    shingle_words: int = 5
    min_overlap: float = 0.5
    min_words: int = 8
    excerpt_words: int = 13
    shard_words: int = 1_000_000


def _hash_item_shingles(
    words: np.ndarray, bounds: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `size`-word shingles and their per-item offsets.

    A non-empty item shorter than `size` forms a single shingle.
    """
    lengths = np.diff(bounds)
    sizes = np.minimum(lengths, size)
    counts = np.minimum(lengths - sizes + 1, lengths)
    starts = ranges(bounds[:-1], counts)
    sizes = np.repeat(sizes, counts)
    shingles = np.empty(len(starts), np.uint64)
    for width in np.unique(sizes).tolist():
        shingles[sizes == width] = shingle_hashes(words, width)[starts[sizes == width]]
    return shingles, np.append(0, np.cumsum(counts))


def _nth_smallest(values: np.ndarray, n: float) -> float:
    """Return the `n`-th smallest value, with `n` truncated and clamped to [1, len(values)]."""
    return np.sort(values)[: max(int(n), 1)][-1]


class _BenchmarkShard:
    """The BM25 index and word hashes for one shard of benchmark items."""

    def __init__(self, items: pa.Table, weights: pa.Table, benchmark: Benchmark):
        self.stride = benchmark.span_words
        self.min_overlap = benchmark.min_overlap
        self.min_words = benchmark.min_words
        self.shingle_words = benchmark.shingle_words
        self.excerpt_words = benchmark.excerpt_words
        self.keys = items["key"].to_pylist()
        self.key_type = items["key"].type
        self.question_words = items["question_words"].to_numpy()
        words = items["words"].combine_chunks()
        self.words = words.values.to_numpy().view(np.uint64)
        self.bounds = words.offsets.to_numpy()
        self.run_sizes = np.unique(
            np.minimum(np.diff(self.bounds), self.shingle_words)
        ).tolist()
        spans = items["spans"].to_numpy()
        self.span_items = run_indices(spans)
        first_spans = np.cumsum(spans) - spans
        posting_items = lookup_indices(
            weights["item"].to_numpy(), items["item"].to_numpy()
        )
        terms = weights["term"].to_numpy().view(np.uint64)
        weight = weights["weight"].to_numpy()
        entries = first_spans[posting_items] + weights["span"].to_numpy()

        shingles, shingle_bounds = _hash_item_shingles(
            self.words, self.bounds, self.shingle_words
        )
        counts = np.diff(shingle_bounds)
        item_idx = run_indices(counts)
        span_idx = (
            first_spans[item_idx]
            + ranges(0, counts) * spans[item_idx] // counts[item_idx]
        )
        postings = lookup_indices(
            mix64(shingles).view(np.int64) ^ span_idx,
            mix64(terms).view(np.int64) ^ entries,
        )
        shingle_weights = np.split(weight[postings], shingle_bounds[1:-1])
        lower_bounds = np.array(
            [self._least_score(*pair) for pair in enumerate(shingle_weights)]
        )
        # Scale weights by each item's threshold so a single search covers all items.
        self.thresholds = np.minimum(lower_bounds, max(benchmark.min_score, _TOLERANCE))
        self.index = BlockMaxIndex(
            terms, entries, weight / self.thresholds[posting_items]
        )

    def _least_score(self, item: int, shingle_weights: np.ndarray) -> float:
        """Return a lower bound on the score of any leak of `item`, wherever its shingles occur.

        Shingles weighted below the bound together cover too few words to form a leak. Every leak
        thus contains a shingle of at least this weight, and the passage with it scores no less.
        """
        size = self.bounds[item + 1] - self.bounds[item] - len(shingle_weights) + 1
        padded = np.pad(shingle_weights, size - 1, constant_values=np.inf)
        min_weights = np.lib.stride_tricks.sliding_window_view(padded, size).min(axis=1)
        parts = filter(len, np.split(min_weights, [self.question_words[item]]))
        overlap_bound = min(
            _nth_smallest(part, self.min_overlap * len(part)) for part in parts
        )
        return min(
            max(overlap_bound, _nth_smallest(min_weights, self.min_words)),
            _nth_smallest(min_weights, self.excerpt_words),
        )

    def _known_runs(self, words: Words, size: int) -> np.ndarray:
        """Return start positions (row 0) and term IDs (row 1) of indexed `size`-word shingles."""
        terms = lookup_indices(shingle_hashes(words.hashes, size), self.index.terms)
        starts = np.flatnonzero(terms >= 0)
        starts = starts[words.texts[starts] == words.texts[starts + size - 1]]
        return np.stack([starts, terms[starts]])

    def _retrieve(self, words: Words) -> dict[int, dict[int, float]]:
        """Map each document to its candidate items and their best passage scores."""
        starts, terms = np.hstack(
            [self._known_runs(words, size) for size in self.run_sizes]
        )
        doc_indices = words.texts[starts]
        passage_counts = -(-words.counts // self.stride)
        stride_idx = (starts - words.bounds[doc_indices]) // self.stride
        passages = (np.cumsum(passage_counts) - passage_counts)[
            doc_indices
        ] + stride_idx
        overlapping_passages = np.concatenate([passages, passages - (stride_idx > 0)])
        queries = distinct_pairs(
            overlapping_passages, np.tile(terms, 2), len(self.index.terms)
        )
        passage_docs = run_indices(passage_counts)
        best_scores = defaultdict(dict)
        for passage, span, scaled_scores in self.index.search(*queries, 1 - _TOLERANCE):
            items = self.span_items[span]
            scores = scaled_scores * self.thresholds[items]
            for doc_idx, item, score in zip(passage_docs[passage], items, scores):
                best_scores[doc_idx][item] = max(
                    score, best_scores[doc_idx].get(item, 0)
                )
        return best_scores

    def _verify(
        self, text: np.ndarray, candidates: dict[int, float]
    ) -> Iterator[tuple]:
        """Yield the candidate items leaked in `text`, in descending score order."""
        shingles_by_size = {}
        for item, score in sorted(candidates.items(), key=lambda pair: -pair[1]):
            words = self.words[self.bounds[item] : self.bounds[item + 1]]
            size = min(self.shingle_words, len(words))
            if size > len(text):
                continue
            if size not in shingles_by_size:
                shingles_by_size[size] = np.sort(shingle_hashes(text, size))
            doc_hashes = shingles_by_size[size]
            targets = shingle_hashes(words, size)
            matched = (
                doc_hashes.take(np.searchsorted(doc_hashes, targets), mode="clip")
                == targets
            )
            covered = np.convolve(matched, np.ones(size)) > 0
            parts = np.split(covered, [self.question_words[item]])
            overlaps = [part.mean() if len(part) else 0.0 for part in parts]
            required = (
                self.min_words
                if max(overlaps) >= self.min_overlap
                else self.excerpt_words
            )
            if covered.sum() >= min(required, len(words)):
                yield self.keys[item], round(score, 6), *overlaps

    def leaks(self, texts: pa.Array, best_only: bool = False) -> pa.Array:
        words = split_words(texts)
        leaks = [[] for _ in range(len(texts))]
        for doc_idx, candidates in self._retrieve(words).items():
            hashes = words.hashes[words.bounds[doc_idx] : words.bounds[doc_idx + 1]]
            leaks[doc_idx] = list(
                islice(self._verify(hashes, candidates), 1 if best_only else None)
            )
        metrics = dict.fromkeys(
            ("score", "question_overlap", "answer_overlap"), pa.float64()
        )
        return pa.array(
            leaks, pa.list_(pa.struct({"item_id": self.key_type, **metrics}))
        )


def _hash_words(text: str) -> Column:
    def hash_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        return words.per_text(words.hashes.view(np.int64))

    return map_texts(hash_batch, "array<bigint>", text)


def _hash_shingles(words: str, size: int) -> Column:
    def hash_batch(items: pa.Array) -> pa.Array:
        word_hashes = items.values.to_numpy().view(np.uint64)
        shingles, bounds = _hash_item_shingles(
            word_hashes, items.offsets.to_numpy(), size
        )
        return pa.ListArray.from_arrays(bounds, shingles.view(np.int64))

    return F.arrow_udf(hash_batch, "array<bigint>")(words)


def _tokenize_items(benchmark: Benchmark) -> DataFrame:
    """Tokenize and deduplicate the benchmark items.

    Each row has an `item` hash, `key`, hashed `words`, and the counts `question_words`, `runs`
    (shingles) and `spans`.
    """
    answer = _hash_words(benchmark.answer) if benchmark.answer else F.array()
    question_fraction = 1 if benchmark.answer else 0.75
    return (
        benchmark.items.select(benchmark.key, _hash_words(benchmark.question), answer)
        .toDF("key", "question", "answer")
        .select(
            "key",
            F.concat("question", "answer").alias("words"),
            F.ceil(F.size("question") * question_fraction).alias("question_words"),
        )
        .filter("size(words) > 0")
        .distinct()
        .withColumn("item", F.xxhash64("key", "words", "question_words"))
        .withColumn(
            "runs", F.greatest(F.size("words") - benchmark.shingle_words + 1, F.lit(1))
        )
        .withColumn("spans", F.ceil(F.col("runs") / benchmark.span_words))
    )


def _choose_shard_count(df: DataFrame, total_words: int, max_words: int) -> int:
    """Return a shard count for which no hash shard exceeds `max_words` words."""
    shards = math.ceil(total_words / max_words)
    while shards > 1:
        sizes_df = df.groupBy(F.pmod("item", F.lit(shards))).agg(
            F.sum(F.size("words")).alias("n")
        )
        if sizes_df.filter(F.col("n") > max_words).isEmpty():
            break
        shards += math.ceil(shards / 4)
    return shards


def _build_leak_columns(
    benchmark: Benchmark, text: str, best_only: bool = False
) -> Iterator[Column]:
    """Yield one array column of leaked items per shard, limited to the top match if `best_only`."""
    key_type = benchmark.items.select(benchmark.key).dtypes[0][1]
    leak_type = (
        f"array<struct<item_id:{key_type}, score:double, "
        "question_overlap:double, answer_overlap:double>>"
    )
    items_df = materialize(_tokenize_items(benchmark))
    word_count = F.size("words")
    stats_df = items_df.agg(
        F.sum(word_count), F.max(word_count), F.sum("runs"), F.sum("spans")
    )
    total_words, max_item_words, shingles, spans = stats_df.first()
    if not total_words:
        yield F.array().cast(leak_type)
        return
    hashes = F.posexplode(_hash_shingles("words", benchmark.shingle_words))
    terms_df = items_df.select("item", "spans", "runs", hashes).selectExpr(
        "item", "pos * spans DIV runs AS span", "col AS term"
    )
    weights_df = materialize(
        bm25_weights(terms_df, ["item", "span"], spans, shingles / spans)
    )
    shards = _choose_shard_count(
        items_df, total_words, max(benchmark.shard_words, max_item_words)
    )
    for shard_id in range(shards):
        in_shard = F.pmod("item", F.lit(shards)) == shard_id
        if len(items := items_df.filter(in_shard).toArrow()):
            shard = _BenchmarkShard(
                items.sort_by("item"), weights_df.filter(in_shard).toArrow(), benchmark
            )
            shard_bc = items_df.sparkSession.sparkContext.broadcast(shard)
            yield map_texts(
                lambda texts, bc=shard_bc: bc.value.leaks(texts, best_only),
                leak_type,
                text,
            )


def find_leaks(
    docs_df: DataFrame, benchmark: Benchmark, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return one row per document row and leaked benchmark item, omitting clean documents.

    The output has `key`, `item_id`, the best passage `score`, the fractions `question_overlap` and
    `answer_overlap`, and `leaked` (`question`, `answer`, `question_and_answer` or `excerpt`). Tied
    items, duplicate rows and null keys are all retained. Null or empty texts never match, and the
    result is empty if either input is empty.
    """
    shard_dfs = [
        docs_df.select(key, leaks.alias("leaks")).select(key, F.inline("leaks"))
        for leaks in _build_leak_columns(benchmark, text)
    ]
    parts = [
        F.when(F.col(f"{part}_overlap") >= benchmark.min_overlap, part)
        for part in ("question", "answer")
    ]
    leaked = F.nullif(F.concat_ws("_and_", *parts), F.lit(""))
    return union_by_name(*shard_dfs).withColumn(
        "leaked", F.coalesce(leaked, F.lit("excerpt"))
    )


def drop_leaks(
    docs_df: DataFrame, benchmark: Benchmark, *, text: str = "text"
) -> DataFrame:
    """Drop the rows that `find_leaks` would flag and return the rest unchanged.

    One leak is enough to drop a row, so candidates are verified by score until the first match.
    """
    for shard_idx, leaks in enumerate(
        _build_leak_columns(benchmark, text, best_only=True)
    ):
        # Materialize between passes so a task never holds multiple shards at once.
        docs_df = (materialize(docs_df) if shard_idx else docs_df).filter(
            F.size(leaks) == 0
        )
    return docs_df
