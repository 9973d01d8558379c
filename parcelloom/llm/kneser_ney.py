"""Per-class interpolated Kneser-Ney bigram models for two text classes, with shared backoff counts.

Spark counts the bigrams of each class. Most words are equally likely in both classes or too rare
to estimate, so counting them separately would only add noise to a comparison. The vocabulary is
therefore limited to discriminative words and stems, plus the words of discriminative bigrams. Each
word maps to its most discriminative form, which lets rare and unseen words share their stem's
counts, and all remaining words map to one out-of-vocabulary (OOV) symbol. Discounts and
continuation counts are still computed per word, so each model is a word-level model whose counts
are aggregated by symbol.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelloom.llm.arrays import mix64, lookup_indices
from parcelloom.llm.words import Words, split_words
from parcelloom.llm.workers import map_texts
from parcelloom.workspace import materialize

CLASSES = ("negative", "positive")

# A word key packs six bits from each of the first eight bytes, a flag, and a hash of all bytes.
# Masking it therefore yields the keys of the word's stems (prefixes of four to eight bytes).
_STEM_MASKS = [(1 << 6 * size) - 1 for size in range(4, 9)]
_WHOLE_WORD_FLAG = 1 << 48
_START_KEY = 0

# Chi-squared critical value at p = 0.001.
_G_TEST_CRITICAL_VALUE = 10.83


def _word_keys(words: Words) -> np.ndarray:
    stems = sum((words.heads >> 8 * byte & 63) << 6 * byte for byte in range(8))
    return (stems | _WHOLE_WORD_FLAG | words.hashes << 49).view(np.int64)


def _lag_values(values: np.ndarray, words: Words, default: int) -> np.ndarray:
    """Lag `values` by one word within each text, using `default` for the first word."""
    previous = np.roll(values, 1)
    previous[words.bounds[:-1][words.counts > 0]] = default
    return previous


def _encode_symbols(keys: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Map each word to the lowest vocabulary index among its forms, or `len(vocabulary)` if OOV."""
    symbols = np.full(len(keys), len(vocabulary))
    for mask in [*_STEM_MASKS, -1]:
        indices = lookup_indices(keys & mask, vocabulary)
        np.minimum(symbols, indices, out=symbols, where=indices >= 0)
    return symbols


@dataclass(frozen=True)
class ClassModels:
    """P(w | v) = seen[v, w] + backoff[v] * unigram[w], with one row per class in each array."""

    vocabulary: np.ndarray  # start-of-text key, followed by word and stem keys
    bigrams: np.ndarray
    seen: (
        np.ndarray
    )  # padded with a trailing zero column for bigrams missing from `bigrams`
    backoff: np.ndarray
    unigram: np.ndarray

    def probabilities(self, previous: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each symbol given the previous symbol."""
        bigram_indices = lookup_indices(
            previous * (len(self.vocabulary) + 1) + symbols, self.bigrams
        )
        backoff_probs = self.backoff.take(previous, 1) * self.unigram.take(symbols, 1)
        return self.seen.take(bigram_indices, 1) + backoff_probs

    def log_likelihoods(self, words: Words) -> np.ndarray:
        """Return each text's mean log-likelihood per word by class, or 0 if it has no words."""
        symbols = _encode_symbols(_word_keys(words), self.vocabulary)
        log_probs = np.log(self.probabilities(_lag_values(symbols, words, 0), symbols))
        totals = [np.bincount(words.texts, row, len(words.counts)) for row in log_probs]
        return np.array(totals) / np.maximum(words.counts, 1)


def _extract_bigrams(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    keys = _word_keys(words)
    bigrams = [_lag_values(keys, words, _START_KEY), keys]
    return words.per_text(pa.StructArray.from_arrays(bigrams, ["previous", "word"]))


def _class_count_exprs() -> list[Column]:
    return [
        F.count_if(F.col("label") == label).alias(name)
        for label, name in enumerate(CLASSES)
    ]


def _class_sum_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in CLASSES]


def _kinds(suffix: str = "") -> list[Column]:
    return [F.count_if(F.col(name) > 0).alias(name + suffix) for name in CLASSES]


def _g_statistic(target_col: str, other_col: str, odds: float) -> Column:
    """Return the one-sided G statistic for `target_col` exceeding `odds` times `other_col`."""
    total = F.col(target_col) + F.col(other_col)
    terms = [
        F.when(
            F.col(name) > 0, F.col(name) * F.log(F.col(name) / (total * proportion))
        ).otherwise(0)
        for name, proportion in (
            (target_col, odds / (1 + odds)),
            (other_col, 1 / (1 + odds)),
        )
    ]
    return F.when(
        F.col(target_col) > odds * F.col(other_col), 2 * (terms[0] + terms[1])
    ).otherwise(0)


def _discriminative_score(counts: DataFrame, min_ratio: float) -> Column:
    """Return the G statistic for a row being over `min_ratio` times as frequent in either class."""
    negative_total, positive_total = (
        total or 1 for total in counts.agg(*_class_sum_exprs()).first()
    )
    return F.greatest(
        _g_statistic(
            "positive", "negative", min_ratio * positive_total / negative_total
        ),
        _g_statistic(
            "negative", "positive", min_ratio * negative_total / positive_total
        ),
    )


def _build_vocabulary(
    continuation_counts: DataFrame, score: Column, max_symbols: int
) -> np.ndarray:
    """Build the vocabulary from words and stems with a significant `score`, highest first.

    Continuation counts (distinct preceding words) are not inflated by duplicate documents. If there
    are too few examples for any score to be significant, fall back to all whole-word candidates.
    """
    forms = F.array("word", *[F.col("word").bitwiseAND(mask) for mask in _STEM_MASKS])
    candidates = (
        continuation_counts.withColumn("key", F.explode(F.array_distinct(forms)))
        .groupBy("key")
        .agg(*_class_sum_exprs())
        .select("key", score.alias("evidence"))
        .orderBy(
            F.desc("evidence"), F.col("key").bitwiseAND(_WHOLE_WORD_FLAG), F.desc("key")
        )
        .limit(max_symbols)
        .toArrow()
    )
    keys = candidates["key"].to_numpy()
    is_significant = candidates["evidence"].to_numpy() >= _G_TEST_CRITICAL_VALUE
    is_selected = (
        is_significant if is_significant.any() else keys & _WHOLE_WORD_FLAG != 0
    )
    return np.concatenate([[_START_KEY], keys[is_selected]])


def _select_significant_keys(
    counts: DataFrame, score: Column, limit: int, *key_cols: str
) -> np.ndarray:
    """Return up to `limit` significant keys by descending score, one array row per key column."""
    ranked = (
        counts.filter(score >= _G_TEST_CRITICAL_VALUE)
        .orderBy(score.desc(), *key_cols)
        .limit(limit)
    )
    return np.array(
        [column.to_numpy() for column in ranked.select(*key_cols).toArrow().columns]
    )


def _bigram_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(first.view(np.uint64)) + second.view(np.uint64)


def _count_continuations(examples: DataFrame, bigrams: np.ndarray) -> DataFrame:
    """Count the distinct words preceding each `pair` (a column index into `bigrams`) per class."""
    target_keys = _bigram_keys(*bigrams)

    def find_occurrences(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        keys = _word_keys(words)
        previous = _lag_values(keys, words, _START_KEY)
        bigram_indices = lookup_indices(_bigram_keys(previous, keys), target_keys)
        positions = np.flatnonzero(bigram_indices >= 0)
        fields = [
            bigram_indices[positions],
            _lag_values(previous, words, _START_KEY)[positions],
        ]
        matches = pa.StructArray.from_arrays(fields, ["pair", "before"])
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, words.bounds), matches
        )

    occurrences_col = map_texts(
        find_occurrences, "array<struct<pair:bigint, before:bigint>>", "text"
    )
    occurrences = examples.select("label", occurrences_col.alias("found")).select(
        "label", F.inline("found")
    )
    return (
        occurrences.groupBy("pair", "before")
        .agg(*_class_count_exprs())
        .groupBy("pair")
        .agg(*_kinds())
    )


def _add_phrase_words(
    vocabulary: np.ndarray, candidates: np.ndarray, examples: DataFrame, score: Column
) -> np.ndarray:
    """Append words that are only discriminative as a bigram, highest-scoring bigram first.

    `candidates` are selected on raw counts, which duplicate documents inflate, so each is rescored
    on its continuation counts in the same way as a single word.
    """
    is_oov = [
        _encode_symbols(keys, vocabulary) == len(vocabulary) for keys in candidates
    ]
    bigrams = candidates.compress(is_oov[0] & is_oov[1], axis=1)
    if not bigrams.size:
        return vocabulary
    (selected,) = _select_significant_keys(
        _count_continuations(examples, bigrams), score, bigrams.shape[1], "pair"
    )
    keys = bigrams.T[selected].ravel()
    return np.concatenate(
        [vocabulary, keys[np.sort(np.unique(keys, return_index=True)[1])]]
    )


def _stack_class_columns(table: pa.Table, suffix: str = "") -> np.ndarray:
    return np.array([table[name + suffix].to_numpy() for name in CLASSES], float)


def _sum_by_symbol(
    symbols: pa.ChunkedArray, values: np.ndarray, n_symbols: int
) -> np.ndarray:
    return np.array([np.bincount(symbols.to_numpy(), row, n_symbols) for row in values])


def _estimate_unigram_probs(
    counts: pa.Table, n_symbols: int, discount: float
) -> np.ndarray:
    """Estimate discounted continuation probabilities per class, backing off to pooled counts."""
    continuations = _sum_by_symbol(
        counts["word"], _stack_class_columns(counts), n_symbols
    )
    type_counts = _sum_by_symbol(
        counts["word"], _stack_class_columns(counts, "_kinds"), n_symbols
    )
    class_probs = (continuations - discount * type_counts) / np.maximum(
        continuations.sum(1, keepdims=True), 1
    )
    pooled = continuations.sum(0) + 1
    return class_probs + (1 - class_probs.sum(1, keepdims=True)) * pooled / pooled.sum()


def fit_class_models(
    examples: DataFrame,
    *,
    discount: float = 0.75,
    min_ratio: float = 4.0,
    max_symbols: int = 50_000,
    max_bigrams: int = 500_000,
) -> ClassModels:
    """Fit one bigram model per `label` (0 and 1) on the `text` column of `examples`.

    `max_symbols` and `max_bigrams` limit the model size. The rarest bigrams beyond the limit are
    pruned and their probability mass moves to the backoff, so the probabilities still sum to 1.
    """
    if not 0 < discount < 1:
        raise ValueError("discount must lie between 0 and 1")
    bigrams_col = map_texts(
        _extract_bigrams, "array<struct<previous:bigint, word:bigint>>", "text"
    )
    word_bigrams = materialize(
        examples.select("label", bigrams_col.alias("pairs"))
        .select("label", F.inline("pairs"))
        .groupBy("previous", "word")
        .agg(*_class_count_exprs())
    )
    continuation_counts = materialize(word_bigrams.groupBy("word").agg(*_kinds()))
    score = _discriminative_score(continuation_counts, min_ratio)
    candidates = _select_significant_keys(
        word_bigrams,
        _discriminative_score(word_bigrams, min_ratio),
        max_bigrams,
        "previous",
        "word",
    )
    vocabulary = _build_vocabulary(continuation_counts, score, max_symbols)
    vocabulary = _add_phrase_words(vocabulary, candidates, examples, score)[
        : max_symbols + 1
    ]
    n_symbols = len(vocabulary) + 1

    @F.arrow_udf("bigint")
    def encode_keys(keys: pa.Array) -> pa.Array:
        return pa.array(_encode_symbols(keys.to_numpy(), vocabulary))

    def aggregate_by_symbol(counts: DataFrame, *columns: str) -> DataFrame:
        encoded = counts.withColumns({name: encode_keys(name) for name in columns})
        return encoded.groupBy(*columns).agg(*_class_sum_exprs(), *_kinds("_kinds"))

    symbol_bigrams = materialize(aggregate_by_symbol(word_bigrams, "previous", "word"))
    contexts = symbol_bigrams.groupBy("previous").agg(*_class_sum_exprs()).toArrow()
    count_desc = (F.col("negative") + F.col("positive")).desc()
    top_bigrams = (
        symbol_bigrams.orderBy(count_desc, "previous", "word")
        .limit(max_bigrams)
        .toArrow()
    )
    previous = top_bigrams["previous"].to_numpy()
    totals = _sum_by_symbol(
        contexts["previous"], _stack_class_columns(contexts), n_symbols
    )[:, previous]
    discounted_probs = (
        _stack_class_columns(top_bigrams)
        - discount * _stack_class_columns(top_bigrams, "_kinds")
    ) / np.maximum(totals, 1)
    return ClassModels(
        vocabulary=vocabulary,
        bigrams=previous * n_symbols + top_bigrams["word"].to_numpy(),
        seen=np.pad(discounted_probs, ((0, 0), (0, 1))),
        backoff=1
        - _sum_by_symbol(top_bigrams["previous"], discounted_probs, n_symbols),
        unigram=_estimate_unigram_probs(
            aggregate_by_symbol(continuation_counts, "word").toArrow(),
            n_symbols,
            discount,
        ),
    )
