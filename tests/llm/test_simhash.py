"""Tests for SimHash fingerprints, near-duplicate pairs and groups against brute force."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from parcelloom.llm.queries import near_duplicates
from parcelloom.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_pairs,
    simhash,
)
from tests.llm.corpus import (
    documents,
    generate_text,
    query_corpus,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import executed_plan, collect_sorted_rows

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text, size=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        words[start : start + size] for start in range(max(len(words) - size + 1, 1))
    ]
    hashes = [
        xxh64_intdigest(" ".join(shingle).encode(), 42)
        for shingle in shingles
        if shingle
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_near_duplicate_pairs(fingerprints, max_distance):
    pairs = combinations(sorted(fingerprints, reverse=True), 2)
    return sorted(
        (a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    )


def reference_duplicate_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    group_ids = {value: doc_id for doc_id, value in sorted(fingerprints, reverse=True)}
    edges = reference_near_duplicate_pairs(group_ids, 2)
    while unmerged_edges := [(a, b) for a, b in edges if group_ids[a] != group_ids[b]]:
        for a, b in unmerged_edges:
            group_ids[a] = group_ids[b] = min(group_ids[a], group_ids[b])
    return sorted(
        (doc_id, f"{value:016x}", group_ids[value]) for doc_id, value in fingerprints
    )


def clustered_fingerprints():
    rng, values = random.Random(0), set()
    for centre in (0, UINT64_MASK, 1 << 63, *(rng.getrandbits(64) for _ in range(3))):
        bits = [
            0,
            31,
            32,
            63,
            *rng.sample(range(1, 31), 3),
            *rng.sample(range(33, 63), 3),
        ]
        for _ in range(25):
            values.add(
                centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(5)))
            )
    return [value - (value >> 63 << 64) for value in values]


def test_near_duplicates_matches_brute_force(spark, sample_dir):
    expected = reference_duplicate_groups(
        query_corpus(sample_dir, "SELECT doc_id, text FROM documents")
    )
    assert collect_sorted_rows(near_duplicates(spark, sample_dir)) == expected
    assert len({row[2] for row in expected}) < len(expected)


@pytest.mark.parametrize("size", [1, 3])
def test_fingerprints_match_reference_on_edge_cases(spark, size):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one TWO",
        "É é x\x1cy\x85z",
        "a\x0bb\x0cc\rd",
        "a a a a b",
    ]
    texts += [generate_text("long", 70_000), "x" * 10**6]
    fingerprints = documents(spark, enumerate(texts)).select(
        "doc_id", simhash("text", size)
    )
    assert [row[1] & UINT64_MASK for row in collect_sorted_rows(fingerprints)] == [
        reference_fingerprint(text, size) for text in texts
    ]


@pytest.mark.parametrize(
    "distance, max_bucket",
    [(0, 1000), (1, 1000), (2, 1000), (3, 1000), (2, 0), (2, 4), (3, 6)],
)
def test_pairs_match_reference_across_distances_and_bucket_limits(
    spark, distance, max_bucket
):
    values = clustered_fingerprints()
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    assert collect_sorted_rows(
        find_near_duplicate_pairs(fingerprints, distance, max_bucket)
    ) == reference_near_duplicate_pairs(values, distance)


def test_pair_search_uses_equi_join(spark):
    fingerprints = spark.range(50).toDF("fingerprint")
    assert not re.search(
        "Cartesian|NestedLoop", executed_plan(find_near_duplicate_pairs(fingerprints))
    )
    with pytest.raises(ValueError, match="max_distance"):
        find_near_duplicate_pairs(fingerprints, 4)


def test_grouping_does_not_broadcast_per_document_data(spark, tmp_path, event_log):
    rows = [(n, generate_text(n % 300)) for n in range(400)]
    with event_log:
        groups = collect_sorted_rows(
            near_duplicates(spark, write_corpus(tmp_path, documents=rows))
        )
    assert groups == reference_duplicate_groups(rows)
    assert event_log.largest_broadcast < 300


def test_near_duplicates_are_grouped_transitively(spark):
    words = generate_text("chain", 3000).split()
    rows = [
        (100 - step, " ".join(words[3 * step : 2700 + 3 * step])) for step in range(60)
    ]
    expected = reference_duplicate_groups(rows)
    groups = near_duplicate_groups(documents(spark, rows))
    assert collect_sorted_rows(groups.drop("fingerprint")) == [
        (doc_id, group) for doc_id, _, group in expected
    ]
    pairs = [(a[1], b[1]) for a, b in combinations(expected, 2) if a[2] == b[2]]
    assert max((int(a, 16) ^ int(b, 16)).bit_count() for a, b in pairs) > 2


def test_handles_nulls_duplicates_and_skewed_group(spark):
    rows = [(n, generate_text("hot")) for n in range(10, 400)] + [
        (10, generate_text("hot"))
    ] * 200
    rows += [
        (None, generate_text("hot")),
        (None, generate_text(1)),
        (None, generate_text(2)),
        (None, generate_text(2)),
    ]
    rows += [
        (2, None),
        (1, ""),
        (3, "  "),
        (5, generate_text(3)),
        (5, generate_text(4)),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).repartition(3)

    groups = collect_sorted_rows(near_duplicate_groups(docs).drop("fingerprint"))
    assert len(groups) == len(rows)
    skewed_group = {(n, 10) for n in (None, *range(10, 400))}
    assert set(groups) == skewed_group | {(None, None), (1, 1), (2, 1), (3, 1), (5, 5)}

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        (10, generate_text("hot")),
        (None, generate_text(1)),
        (None, generate_text(2)),
        (1, ""),
        *rows[-2:],
    ]
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        with_conflicting_columns(documents(spark, expected))
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
