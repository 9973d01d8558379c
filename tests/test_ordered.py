"""Tests for the block-wise ordered operators against pure Python reference implementations."""

import math
import random
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from parcelloom.operators.ordered import (
    as_of_join,
    exact_quantiles,
    with_running_aggregates,
    sessionize,
    with_range_blocks,
)
from parcelloom.session import temporary_settings
from tests.support import assert_same_rows, collect_sorted_rows

START = datetime(2024, 3, 30)


def test_running_sums_carry_across_range_blocks(spark):
    values = random.Random(0).sample(range(10_000), 500)
    df = spark.createDataFrame([(value,) for value in values], "value long")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        blocks_df = with_range_blocks(df, ["value"])
    sums = {"sum": F.col("value")}
    result_df = with_running_aggregates(
        blocks_df, [], ["value"], F.col("block"), sums, overall=True
    )
    assert blocks_df.select("block").distinct().count() > 1
    assert collect_sorted_rows(result_df.select("sum", "sum_overall")) == [
        (running_sum, sum(values)) for running_sum in accumulate(sorted(values))
    ]


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_as_of_join(spark, direction):
    rng = random.Random(1)
    times = [None, *(START + timedelta(hours=hours) for hours in range(0, 200, 5))]

    def make_random_rows(count):
        return [
            (rng.choice("aabc") if n else None, rng.choice(times), n)
            for n in range(count)
        ]

    def find_nearest_match(key, time):
        candidates = [
            row[1:] for row in right if key and time and row[0] == key and row[1]
        ]
        if direction == "backward":
            return max((c for c in candidates if c[0] <= time), default=(None, None))
        return min((c for c in candidates if c[0] >= time), default=(None, None))

    left = make_random_rows(150)
    right = make_random_rows(40)
    joined_df = as_of_join(
        spark.createDataFrame(left, "key string, asked timestamp_ntz, question int"),
        spark.createDataFrame(right, "key string, known timestamp_ntz, answer int"),
        ["key"],
        "asked",
        "known",
        direction,
    )
    assert_same_rows(joined_df, [(*row, *find_nearest_match(*row[:2])) for row in left])


def test_exact_quantiles_over_all_magnitudes(spark):
    rng = random.Random(2)
    groups = {
        "spread": [
            rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 18)) for _ in range(300)
        ],
        "ties": [0] * 9 + [5, None],
        None: [7],
        "unmeasured": [None],
    }
    levels = {"half": Fraction(1, 2), "most": Fraction(9, 10)}
    expected = []
    for key, values in groups.items():
        non_null = sorted(value for value in values if value is not None)
        quantiles = [
            non_null[math.ceil(q * len(non_null)) - 1] if non_null else None
            for q in levels.values()
        ]
        expected.append((key, len(values), len(non_null), *quantiles))
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "key string, value long")
    assert_same_rows(exact_quantiles(df, ["key"], "value", levels), expected)


def test_session_continues_at_exact_gap_boundary(spark):
    gap = timedelta(minutes=30)
    epsilon = timedelta(microseconds=1)
    session1 = [START - epsilon, START - epsilon + gap, START - epsilon + 2 * gap]
    session2 = [session1[-1] + gap + epsilon, session1[-1] + gap + epsilon]
    df = spark.createDataFrame(
        [(1, t) for t in session1 + session2], "user int, time timestamp_ntz"
    )
    assert_same_rows(
        sessionize(df, "user", "time", gap),
        [(1, time, session[0]) for session in (session1, session2) for time in session],
    )
