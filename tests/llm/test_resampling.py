"""Tests for importance weights against reference n-gram counts, and the sampling distribution."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from parcelloom.llm.corpus import stratified_sample, read_corpus
from parcelloom.llm.queries import quality_sample
from parcelloom.llm.resampling import fit_log_ratios, importance_resample, kth_largest
from tests.llm.corpus import (
    documents,
    generate_text,
    query_corpus,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows


def ngrams(text):
    words = re.findall(r"\w+|[^\w\s]+", (text or "").lower())
    return Counter([*words, *zip(words, words[1:])])


def test_log_weights_match_target_to_raw_log_ratios(spark):
    target = ["The cat sat.", "the dog sat."]
    buckets = 1 << 20
    raw = [*target, "BUY!! now!! BUY!!", "the cat", "", None]
    target_counts, raw_counts = (
        sum(map(ngrams, texts), Counter()) for texts in (target, raw)
    )

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1 / buckets) / (raw_counts.total() + 1)
        return math.log(
            (target_counts[ngram] + raw_prob) / (target_counts.total() + 1) / raw_prob
        )

    target_docs = documents(spark, enumerate(target))
    docs = documents(spark, enumerate(raw))
    ratios = fit_log_ratios(
        target_docs, docs.repartition(3), buckets=buckets, smoothing=1 / buckets
    )
    weights = [
        row[1] for row in collect_sorted_rows(importance_resample(docs, ratios, size=1))
    ]
    assert weights == pytest.approx(
        [sum(map(log_ratio, ngrams(text).elements())) for text in raw]
    )


def test_rows_are_sampled_in_proportion_to_weight(spark):
    # With a single bucket, a one-word text has three times the weight of an empty text.
    docs = documents(spark, [(n, "word" * (n % 2)) for n in range(40_000)])
    ratios = np.log([3.0])

    def sample_ids(df, seed):
        sample = importance_resample(df, ratios, share=0.05, seed=seed).filter(
            "selected"
        )
        return {row.doc_id for row in sample.collect()}

    baseline_ids = sample_ids(docs, 0)
    assert len(baseline_ids) == 2000
    assert np.mean([doc_id % 2 for doc_id in baseline_ids]) == pytest.approx(
        0.75, abs=0.03
    )
    assert sample_ids(docs.repartition(5), 0) == baseline_ids
    assert len(sample_ids(docs, 1) & baseline_ids) < 300


@pytest.mark.parametrize("k", [1, 2, 1500, 2900, 3002])
def test_kth_largest_handles_ties_and_outliers(spark, k):
    values = [
        1e12,
        -1e15,
        *[0.5] * 1000,
        *np.random.default_rng(0).random(2000).tolist(),
    ]
    df = spark.createDataFrame([(value,) for value in values], "value double")
    assert kth_largest(df, "value", k) == sorted(values)[-k]


def test_handles_nulls_duplicates_long_texts_and_any_sample_size(spark):
    rows = [(1, generate_text(1, 200_000))] * 3 + [
        (2, None),
        (3, ""),
        (None, generate_text(2, 100)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))

    def sample_rows(size):
        result = importance_resample(docs, np.ones(8), size=size)
        return collect_sorted_rows(
            result.filter("selected").select("doc_id", "log_weight")
        )

    assert sample_rows(0) == []
    assert sample_rows(2) == [(1, 399_999)] * 3
    assert sample_rows(99) == [(None, 199), *[(1, 399_999)] * 3, (2, 0), (3, 0)]


def test_selects_held_out_documents_by_quality(spark, large_dir):
    docs, labels = (
        read_corpus(spark, large_dir, name) for name in ("documents", "labels")
    )
    target = stratified_sample(
        docs, labels.filter("doc_id % 2 = 0"), "quality", 5000, classes=[1]
    )
    true_labels = dict(
        query_corpus(
            large_dir, "SELECT doc_id, quality FROM labels WHERE doc_id % 2 = 1"
        )
    )
    sample = importance_resample(
        docs, fit_log_ratios(target, docs), share=0.85
    ).collect()
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.selected) for row in sample
    )
    assert confusion_matrix[1, False] < 0.04 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]


def test_quality_sample_selects_requested_fraction(spark, sample_dir):
    [(total,)] = query_corpus(sample_dir, "SELECT count(*) FROM documents")
    sample = quality_sample(spark, sample_dir, share=0.5)
    selection_counts = Counter(row.selected for row in sample.collect())
    assert selection_counts == {True: total - total // 2, False: total // 2}


def test_empty_input_warns_and_returns_no_rows(spark, tmp_path):
    with pytest.warns(UserWarning, match="no text"):
        assert quality_sample(spark, write_corpus(tmp_path)).collect() == []
