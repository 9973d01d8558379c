"""Tests for exact top-k search against a brute-force reference."""

import math

import numpy as np
import pytest

from parcelloom.definitions import get_sql_definition
from parcelloom.llm.ball_tree import MAX_SCORE, NO_SCORE, TopK
from parcelloom.llm.queries import nearest_embeddings
from parcelloom.llm.search import top_k_search
from tests.llm.corpus import query_corpus, with_conflicting_columns, write_corpus
from tests.support import assert_same_rows, collect_sorted_rows


def reference_search(queries, candidates, k):
    for query_id, query_vector in queries:
        scores = [
            (-sum(a * b for a, b in zip(query_vector, candidate_vector)), candidate_id)
            for candidate_id, candidate_vector in candidates
            if candidate_id != query_id
        ]
        for rank, (negated_score, candidate_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, candidate_id, -negated_score


def create_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


def test_nearest_embeddings_matches_sql_definition(spark, sample_dir):
    result = nearest_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(
        result, query_corpus(sample_dir, get_sql_definition(nearest_embeddings))
    )


def test_matches_reference_across_shards_and_blocks_with_ties(spark):
    points = np.random.default_rng(0).integers(-2, 3, (600, 4))
    points[::3] = [2, 2, 1, 0]
    points[1::50] = 0
    rows = list(enumerate(points.tolist(), -300))
    sizes = {"shard_rows": 50, "block_rows": 30, "leaf_size": 4}
    result = top_k_search(
        create_vectors_df(spark, rows[::7]), create_vectors_df(spark, rows), 5, **sizes
    )
    assert collect_sorted_rows(result) == list(reference_search(rows[::7], rows, 5))


def test_bounds_prune_candidates_and_shared_threshold_prunes_more():
    rng = np.random.default_rng(0)
    centres = rng.integers(-999, 999, (32, 8))
    points = np.repeat(centres, 64, 0) + rng.integers(-9, 9, (2048, 8))
    ids = np.arange(len(points))

    def run_search(threshold):
        top_k = TopK(
            ids[::100], points[::100], 3, np.full(21, threshold), np.zeros(21, int)
        )
        top_k.search(ids, points, leaf_size=16)
        return top_k

    rows = list(enumerate(points.tolist()))
    baseline = run_search(NO_SCORE)
    assert baseline.ids.ravel().tolist() == [
        row[2] for row in reference_search(rows[::100], rows, 3)
    ]
    assert baseline.scored_pairs < 0.3 * 21 * len(points)
    threshold = int(np.median(baseline.scores))
    thresholded = run_search(threshold)
    assert thresholded.scored_pairs < baseline.scored_pairs
    assert (
        thresholded.ids[thresholded.found].tolist()
        == baseline.ids[baseline.scores > threshold].tolist()
    )


def test_scores_are_exact_beyond_float_precision_and_saturate_on_overflow(spark):
    big = 2**31
    rows = [
        (0, [big, 1]),
        (1, [big, 1]),
        (2, [big, 2]),
        (3, [2**62, 0]),
        (4, [-(2**62), 0]),
    ]
    assert collect_sorted_rows(
        top_k_search(
            create_vectors_df(spark, rows[:1]), create_vectors_df(spark, rows), 9
        )
    ) == [
        (0, 1, 3, MAX_SCORE),
        (0, 2, 2, big**2 + 2),
        (0, 3, 1, big**2 + 1),
        (0, 4, 4, -MAX_SCORE),
    ]


def test_nearest_embeddings_handles_ragged_duplicate_and_invalid_vectors(
    spark, tmp_path
):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (1, [9.0]),
        (2, []),
        (3, [-0.001, 1, 7]),
    ]
    invalid_rows = [
        (50, None),
        (100, [math.nan]),
        (5, [math.inf]),
        (6, [1.0, None]),
        (None, [1.0]),
    ]
    corpus_dir = write_corpus(tmp_path, embeddings=valid_rows + invalid_rows)
    assert collect_sorted_rows(nearest_embeddings(spark, corpus_dir)) == [
        (0, 1, 1, 256 * 128),
        (0, 2, 2, 0),
        (0, 3, 3, -512),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])], [(0, [])]]
)
def test_returns_no_rows_without_queries_or_candidates(spark, tmp_path, rows):
    assert (
        nearest_embeddings(spark, write_corpus(tmp_path, embeddings=rows)).collect()
        == []
    )
