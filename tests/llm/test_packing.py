"""Test best-fit packing against a reference implementation, and the text-to-sequence round trip."""

import base64
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelloom.llm.packing import (
    DEFAULT_LENGTHS,
    pack_best_fit,
    build_sequences,
    pack_documents,
    sequence_costs,
)
from parcelloom.llm.queries import packed_sequences
from parcelloom.llm.tokens import TOKENIZER_DIR_ENV_VAR, token_count, token_ids
from tests.llm.corpus import documents, query_corpus, with_conflicting_columns
from tests.support import collect_sorted_rows

COSTS = {4: 6, 8: 9, 16: 20}


@pytest.fixture
def tokenizer(tmp_path):
    """Write a byte-level vocabulary with one merge: token 256 is `ab` and 257 is end-of-text."""
    tokens = [*(bytes([byte]) for byte in range(256)), b"ab"]
    lines = [
        f"{base64.b64encode(token).decode()} {rank}"
        for rank, token in enumerate(tokens)
    ]
    (path := tmp_path / "bytes.tiktoken").write_text("\n".join(lines))
    return str(path)


def reference_best_fit(sizes, costs):
    free_space, loads, placements = [], [], []
    for size in sizes:
        if not any(free >= size for free in free_space):
            free_space.append(
                min((c for c in sorted(costs) if c >= size), key=lambda c: costs[c] / c)
            )
            loads.append(0)
        best_bin = free_space.index(min(free for free in free_space if free >= size))
        placements.append((best_bin, loads[best_bin]))
        free_space[best_bin] -= size
        loads[best_bin] += size
    return placements, [
        min((c for c in sorted(costs) if c >= load), key=costs.get) for load in loads
    ]


def assert_valid_packing(plan, lengths):
    """Assert that chunks are contiguous and capacities are minimal, and return the fill ratio."""
    sequences = defaultdict(list)
    for row in sorted(plan):
        assert row.offset == sum(sequences[row.sequence_id, row.capacity])
        sequences[row.sequence_id, row.capacity].append(row.n_tokens)
    assert len(sequences) == len({row.sequence_id for row in plan})
    for (_, capacity), sizes in sequences.items():
        assert capacity == min(length for length in lengths if length >= sum(sizes))
    return sum(row.n_tokens for row in plan) / sum(
        capacity for _, capacity in sequences
    )


@given(
    st.lists(st.integers(1, 16)),
    st.fixed_dictionaries(dict.fromkeys((4, 7, 16), st.integers(1, 30))),
)
def test_best_fit_matches_reference_implementation(sizes, costs):
    sizes.sort(reverse=True)
    bins, offsets, capacities = pack_best_fit(sizes, costs)
    assert (list(zip(bins, offsets)), capacities) == reference_best_fit(sizes, costs)


def test_opens_bin_with_lowest_cost_per_token_then_downsizes():
    assert pack_best_fit([11, 6, 5, 3, 2], COSTS) == (
        [0, 1, 0, 2, 1],
        [0, 0, 11, 0, 6],
        [16, 8, 4],
    )


def test_multiple_lengths_cost_less_than_max_length_only():
    rng, costs = random.Random(0), sequence_costs()
    sizes = [min(8192, int(rng.lognormvariate(6, 1)) + 1) for _ in range(3000)]
    sizes.sort(reverse=True)
    mixed_lengths, fixed_lengths = (
        pack_best_fit(sizes, cost_table)[2]
        for cost_table in (costs, {8192: costs[8192]})
    )
    assert sum(map(costs.get, mixed_lengths)) < 0.95 * sum(
        map(costs.get, fixed_lengths)
    )


def test_packed_sequences_covers_sample_data_with_high_fill_ratio(spark, sample_dir):
    plan = packed_sequences(spark, sample_dir).collect()
    assert assert_valid_packing(plan, DEFAULT_LENGTHS) > 0.99
    tokens_per_doc = Counter()
    for row in sorted(plan, key=lambda row: row.start):
        assert row.start == tokens_per_doc[row.doc_id]
        tokens_per_doc[row.doc_id] += row.n_tokens
    assert tokens_per_doc == {row.doc_id: row.doc_tokens for row in plan}
    assert tokens_per_doc.keys() == {
        doc_id for (doc_id,) in query_corpus(sample_dir, "SELECT doc_id FROM documents")
    }


def test_handles_nulls_ties_and_skewed_duplicates_across_groups(spark):
    rows = (
        [(n, n % 40) for n in range(1000)]
        + [(7, 3)] * 900
        + [(None, 5), (None, 5), (1, None)]
    )
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, length long")
    )

    def pack(df):
        return pack_documents(df, F.col("length"), costs=COSTS, group_pieces=300)

    plan = pack(docs_df).collect()
    assert_valid_packing(plan, COSTS)
    assert Counter((row.doc_id, row.start, row.n_tokens) for row in plan) == Counter(
        (doc_id, start, min(16, size - start))
        for doc_id, size in rows
        for start in range(0, size or 0, 16)
    )
    assert Counter(pack(docs_df.repartition(7)).collect()) == Counter(plan)


def test_document_tokens_round_trip_through_sequences(spark, tokenizer):
    texts = [None, "", "abc", "é😀 <|endoftext|> " * 5, "abc"]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (4, "abc")])
    )
    plan_df = pack_documents(docs_df, token_count("text", tokenizer), costs=COSTS)
    sequences_df = build_sequences(
        plan_df, docs_df, token_ids("text", tokenizer), pad_token=-1
    )
    sequences = {row.sequence_id: row for row in sequences_df.collect()}
    reconstructed = defaultdict(list)
    for row in plan_df.orderBy("start").collect():
        sequence = sequences[row.sequence_id]
        assert len(sequence.tokens) == row.capacity and row.offset in sequence.offsets
        reconstructed[row.doc_id] += sequence.tokens[
            row.offset : row.offset + row.n_tokens
        ]
    assert reconstructed == {
        0: [257],
        1: [257],
        2: [256, 99, 257],
        3: [*texts[3].encode(), 257],
        4: [256, 99, 257] * 2,
    }


def test_token_count_does_not_truncate_long_texts(spark, tokenizer):
    texts = ["ab cab  " * 100_000, " " * 1_200_000, "x" * 120_000]
    counts_df = documents(spark, enumerate(texts)).select(
        "doc_id", token_count("text", tokenizer)
    )
    assert collect_sorted_rows(counts_df) == [
        (0, 600_001),
        (1, 1_200_001),
        (2, 120_001),
    ]


def test_handles_empty_table_and_rejects_invalid_arguments(spark, monkeypatch):
    assert pack_documents(documents(spark, []), F.length("text")).collect() == []
    with pytest.raises(ValueError, match="length"):
        pack_documents(documents(spark, []), F.length("text"), costs={})
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match=TOKENIZER_DIR_ENV_VAR):
        token_count()
