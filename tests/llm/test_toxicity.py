"""Tests for Kneser-Ney models against the textbook formula, and toxicity on held-out documents."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from parcelloom.llm.kneser_ney import fit_class_models
from parcelloom.llm.queries import toxicity_scores
from parcelloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from parcelloom.llm.words import split_words
from tests.llm.corpus import (
    TOXIC_WORDS,
    documents,
    insert_toxic_words,
    generate_text,
    query_corpus,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_sorted_rows


def create_examples_df(spark, rows):
    return spark.createDataFrame(rows, "label int, text string")


def labels(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


def reference_probability(rows, label, previous, word, discount=0.75):
    """Return the interpolated Kneser-Ney probability of `word` given `previous` in class `label`.

    The vocabulary contains every word in `rows`, a start symbol and an unknown-word symbol.
    """
    bigram_counts = [
        Counter(
            p
            for row_label, t in rows
            if row_label == n
            for p in zip(["^", *t.split()], t.split())
        )
        for n in (0, 1)
    ]
    continuations = [
        Counter(second for _, second in counts) for counts in bigram_counts
    ]
    pooled_counts = continuations[0] + continuations[1]
    class_counts = continuations[label]
    pooled_prob = (pooled_counts[word] + 1) / (
        pooled_counts.total() + len(pooled_counts) + 2
    )
    unigram = (
        max(class_counts[word] - discount, 0)
        + discount * len(class_counts) * pooled_prob
    ) / class_counts.total()
    successor_counts = [
        count for (first, _), count in bigram_counts[label].items() if first == previous
    ]
    discounted_count = max(bigram_counts[label][previous, word] - discount, 0)
    return (
        (discounted_count + discount * len(successor_counts) * unigram)
        / sum(successor_counts)
        if successor_counts
        else unigram
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, insert_toxic_words(generate_text(n)) if n % 8 == 0 else generate_text(n))
        for n in range(400)
    ]
    rows += [
        (8 * n, insert_toxic_words(generate_text("copied"))) for n in range(100, 300)
    ] + [(9999, None)]
    label_rows = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows] + [
        (1, None),
        (None, 1),
        (8, 1),
        (-1, 1),
    ]
    return train_toxicity(
        with_conflicting_columns(documents(spark, rows)), labels(spark, label_rows)
    )


def test_log_likelihoods_match_reference_formula(spark):
    rows = [(0, "a b a b c"), (0, "c a"), (1, "a x x b"), (1, "x a x")]
    texts = ["a b", "x x x", "c x unseen a b"]
    models = fit_class_models(create_examples_df(spark, rows))
    expected = [
        np.mean(
            [
                np.log(reference_probability(rows, label, *p))
                for p in zip(["^", *words], words)
            ]
        )
        for label in (0, 1)
        for words in map(str.split, texts)
    ]
    assert models.log_likelihoods(
        split_words(pa.array(texts))
    ).ravel() == pytest.approx(expected)


def test_probabilities_sum_to_one_in_pruned_model(spark):
    rows = [
        (n % 2, insert_toxic_words(generate_text(n)) if n % 2 else generate_text(n))
        for n in range(200)
    ]
    models = fit_class_models(
        create_examples_df(spark, rows), max_symbols=9, max_bigrams=4
    )
    symbols = np.arange(len(models.vocabulary) + 1)
    assert (len(symbols), len(models.bigrams)) == (11, 4)
    for previous in symbols:
        probabilities = models.probabilities(np.full_like(symbols, previous), symbols)
        assert probabilities.min() > 0 and probabilities.sum(axis=1) == pytest.approx(
            [1, 1]
        )


def test_generalizes_to_unseen_texts_and_inflected_toxic_words(spark, model):
    inflected = tuple(f"{word.upper()}ish!" for word in TOXIC_WORDS)
    clean = [generate_text(("new", n), 5 + 3 * n) for n in range(100)] + [
        generate_text("copied")
    ]
    toxic = [
        insert_toxic_words(text, words)
        for text in clean[:30]
        for words in (TOXIC_WORDS, inflected)
    ]
    docs = documents(spark, enumerate([*clean, *toxic, " ".join(TOXIC_WORDS * 9)]))
    assert [text for _, text in collect_sorted_rows(drop_toxic(docs, model))] == clean


def test_detects_toxic_bigram_of_benign_words(spark):
    def make_text(n):
        """Build a text containing two marker words that form a bigram only in the toxic class.

        Both classes use the marker words equally often.
        """
        if n % 4 == 0:
            return insert_toxic_words(generate_text(n), ("wet sock",))
        words = generate_text(n).split()
        for position, word in zip(range(n % 9, 80, 12), ["sock", "wet"] * 3):
            words.insert(position, word)
        return " ".join(words)

    train_docs = documents(spark, [(n, make_text(n)) for n in range(400)])
    trained_model = train_toxicity(
        train_docs, labels(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    )
    clean_docs = drop_toxic(
        documents(spark, [(n, make_text(n)) for n in range(400, 500)]), trained_model
    )
    assert [doc_id for doc_id, _ in collect_sorted_rows(clean_docs)] == [
        n for n in range(400, 500) if n % 4
    ]


def test_handles_null_empty_duplicate_and_long_texts(spark, model):
    mildly_toxic = insert_toxic_words(generate_text("mild"))
    texts = [
        None,
        "",
        "?!",
        mildly_toxic,
        mildly_toxic,
        f"{mildly_toxic} " * 3000,
        generate_text(0, 200_000),
    ]
    texts.append(f"{texts[-1]} {' '.join(TOXIC_WORDS * 5000)}")
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    scored = score_toxicity(docs, model)
    scores = [
        score for _, score in collect_sorted_rows(scored.select("doc_id", "score"))
    ]
    assert scored.columns == docs.columns
    assert scores[:3] == [0, 0, 0] and scores[3] == scores[4] == pytest.approx(
        scores[5], abs=0.01
    )
    assert [round(score) for score in scores[3:]] == [1, 1, 1, 0, 1]
    assert collect_sorted_rows(drop_toxic(docs, model)) == collect_sorted_rows(
        docs.filter("doc_id IN (0, 1, 2, 6)")
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("marks", [[], [(1, 1), (2, 1)]])
def test_missing_training_class_warns_and_scores_zero(spark, marks):
    docs = documents(
        spark, [(1, generate_text(1)), (2, insert_toxic_words(generate_text(2)))]
    )
    with pytest.warns(UserWarning, match="scores 0"):
        untrained_model = train_toxicity(docs, labels(spark, marks))
    assert collect_sorted_rows(
        score_toxicity(docs, untrained_model).select("score")
    ) == [(0.0,), (0.0,)]


def test_held_out_accuracy(spark, large_dir):
    true_labels = dict(query_corpus(large_dir, "SELECT doc_id, toxic FROM labels"))
    rows = toxicity_scores(spark, large_dir).collect()
    assert [(len(rows),)] == query_corpus(large_dir, "SELECT count(*) FROM documents")
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    rows = [
        (n, insert_toxic_words(generate_text(n)) if n % 4 == 0 else generate_text(n))
        for n in range(150)
    ]

    def compute_scores(flipped_ids):
        label_rows = [
            (doc_id, 1, int((doc_id % 4 == 0) != (doc_id in flipped_ids)))
            for doc_id, _ in rows
        ]
        corpus_dir = write_corpus(
            tmp_path / str(len(flipped_ids)), documents=rows, labels=label_rows
        )
        return toxicity_scores(spark, corpus_dir)

    baseline = compute_scores(set()).collect()
    assert_same_rows(
        compute_scores({row.doc_id for row in baseline if row.held_out}),
        map(tuple, baseline),
    )
