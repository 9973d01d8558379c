"""Tests for tokenizing texts into hashed words and stratified sampling of labelled documents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelloom.llm.arrays import slice_by_cost
from parcelloom.llm.corpus import stratified_sample
from parcelloom.llm.words import split_words
from parcelloom.llm.workers import map_texts
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows


@given(
    st.lists(st.text("aaabbBÉé7語 \n.!«—。", max_size=40), min_size=1), st.booleans()
)
def test_hashes_are_equal_iff_tokens_are_equal(texts, punctuation):
    pattern = r"\w+|[^\w\s]+" if punctuation else r"\w+"
    expected = [re.findall(pattern, text.lower()) for text in texts]
    words = split_words(pa.array(texts), punctuation=punctuation)
    tokens = [token for text_tokens in expected for token in text_tokens]
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


def test_long_word_hash_depends_on_entire_word():
    parts = ["a" * 8, "b" * 8, "c" * 8]
    texts = [
        "".join(parts),
        parts[0] + parts[2] + parts[1],
        "x" * 10**6,
        "x" * (10**6 - 1) + "y",
    ]
    assert len(set(split_words(pa.array(texts)).hashes)) == 4


def test_ngrams_are_order_sensitive_and_respect_text_boundaries():
    rows, hashes = split_words(pa.array(["skipped", "a b", "", "b a"])[1:]).ngrams(3)
    assert sorted(rows) == [0, 0, 0, 2, 2, 2]
    assert len(set(hashes)) == 4


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_input_and_split_at_cost_limit(costs):
    parts = [costs[part] for part in slice_by_cost(np.array(costs, int), 10)]
    assert sum(parts, []) == costs
    assert all(sum(part[:-1]) < 10 for part in parts)


def test_invalid_utf8_is_repaired_before_reaching_python(spark):
    texts = spark.range(1).select(
        F.unhex(F.lit("61ff2062")).cast("string").alias("text")
    )
    counts = map_texts(
        lambda batch: pa.array(split_words(batch).counts), "bigint", "text"
    )
    assert collect_sorted_rows(texts.select(counts)) == [(2,)]


def test_stratified_sample_is_bounded_weighted_and_deterministic(spark):
    docs = documents(
        spark, [(n, f"text {n}") for n in range(42)] + [(41, "a repeat")] * 50
    )
    label_rows = [(n, 0) for n in range(42)] + [(40, 1), (41, 1), (None, 1), (3, None)]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    sample = collect_sorted_rows(stratified_sample(docs, labels, "toxic", 10))
    assert [row[:2] for row in sample] == [(0, 4.0)] * 10 + [(1, 1.0)] * 2
    assert [row[2] for row in sample[10:]] == ["a repeat", "text 40"]
    assert (
        collect_sorted_rows(
            stratified_sample(docs.repartition(3), labels.coalesce(1), "toxic", 10)
        )
        == sample
    )
