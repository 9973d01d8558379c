"""Tests for skewed lookup joins, key range filters, contact suppression and flag joins."""

import pytest
from pyspark.sql import functions as F

from parcelloom.operators.joins import (
    attach_flags,
    lookup_join,
    suppress_contacts,
    filter_by_key_ranges,
)
from parcelloom.session import temporary_settings
from tests.support import collect_sorted_rows

# Thresholds at which a few megabytes behave like a table that is too large to broadcast.
LARGE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}
FACT_ROWS = 60_000


def measure_largest_task_share(spark, join_fn, adaptive):
    """Return the fraction of rows in the largest partition after a skewed join.

    A third of the fact rows share one key, and the lookup side is aggregated by the join key
    immediately before the join.
    """
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    facts_df = spark.range(FACT_ROWS, numPartitions=16).select(
        key, F.xxhash64("id").alias("value")
    )
    with temporary_settings(
        spark, LARGE_JOIN_CONF | {"spark.sql.adaptive.enabled": adaptive}
    ):
        joined_df = join_fn(facts_df, facts_df.groupBy("key").count(), "key", "left")
        partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("count"), F.max("value")
        )
        partition_sizes = [row[1] for row in partition_stats_df.collect()]
    assert sum(partition_sizes) == FACT_ROWS
    return max(partition_sizes) / FACT_ROWS


def test_plain_join_leaves_hot_key_in_one_partition(spark):
    assert (
        measure_largest_task_share(spark, lambda left, *args: left.join(*args), "true")
        > 1 / 3
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_lookup_join_distributes_hot_key_across_partitions(spark, adaptive):
    assert measure_largest_task_share(spark, lookup_join, adaptive) < 0.1


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    facts_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "k int, v string"
    )
    lookup_df = spark.createDataFrame(
        [(1, 10), (1, 11), (None, 12), (3, 13)], "k int, w int"
    )
    with temporary_settings(
        spark, LARGE_JOIN_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        salted_df = lookup_join(facts_df, lookup_df, "k", how)
        assert collect_sorted_rows(salted_df) == collect_sorted_rows(
            facts_df.join(lookup_df, "k", how)
        )


def test_lookup_join_matches_int_and_long_keys(spark):
    facts_df = spark.createDataFrame([(1,)], "key int")
    lookup_df = spark.createDataFrame([(1, "found")], "id long, name string")
    assert collect_sorted_rows(lookup_join(facts_df, lookup_df, {"key": "id"})) == [
        (1, "found")
    ]


@pytest.mark.parametrize(
    "dtype, wanted, between",
    [
        ("long", [-(2**63), 7, 9, 2**63 - 1], [-(2**62), 2**62]),
        ("long", [2**62, 2**62 + 1], [0]),
        ("string", ["FR", "FRa1", "FRz"], ["FR5", "FRm"]),
        ("string", ["", "😀"], ["é"]),
        ("string", [], ["a"]),
    ],
)
def test_key_range_filter_keeps_requested_keys_and_skips_gaps(
    spark, dtype, wanted, between
):
    def make_keys_df(values):
        return spark.createDataFrame([(value,) for value in values], f"key {dtype}")

    filtered_df = filter_by_key_ranges(
        make_keys_df([*wanted, *between]), make_keys_df([*wanted, None]), "key"
    )
    assert [key for (key,) in collect_sorted_rows(filtered_df)] == wanted


@pytest.mark.parametrize(
    "blocked, nulls, expected",
    [
        (["A@X"], "strict", [" ", "b@x", "b@x"]),
        (["A@X", None], "strict", []),
        ([], "strict", [None, " ", " a@x ", "b@x", "b@x"]),
        (["A@X", None], "ignore", ["b@x", "b@x"]),
        ([], "ignore", [" a@x ", "b@x", "b@x"]),
    ],
)
def test_suppress_contacts_null_handling(spark, blocked, nulls, expected):
    def make_emails_df(values):
        return spark.createDataFrame([(value,) for value in values], "email string")

    contacts_df = make_emails_df([" a@x ", "b@x", "b@x", " ", None])
    allowed_df = suppress_contacts(
        contacts_df, make_emails_df(blocked), "email", "email", nulls
    )
    assert [email for (email,) in collect_sorted_rows(allowed_df)] == expected
    assert collect_sorted_rows(
        suppress_contacts(allowed_df, make_emails_df(blocked), "email", "email", nulls)
    ) == collect_sorted_rows(allowed_df)


def test_attach_flags_fans_out_rows_unless_collapsed(spark):
    people_df = spark.createDataFrame([("a",), ("b",)], "key string")
    flags = [("a", True), ("a", True), ("a", False), ("a", None)]
    accounts_df = spark.createDataFrame(flags, "key string, web boolean")
    fanned_out_df = attach_flags(people_df, accounts_df, "key", ["web"])
    assert collect_sorted_rows(fanned_out_df) == [
        ("a", False),
        ("a", False),
        ("a", True),
        ("b", False),
    ]
    collapsed_df = attach_flags(people_df, accounts_df, "key", ["web"], collapse=True)
    assert collect_sorted_rows(collapsed_df) == [("a", True), ("b", False)]
