"""Tests that compare approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from parcelloom.plans.customers.retailers import (
    approx_retailer_overlap,
    estimate_retailer_overlap,
)
from parcelloom.plans.deliveries import estimates
from tests.support import make_delivery, collect_sorted_rows, sql_rows, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Build a dataset with a few heavy hitters and more distinct customers than any sketch retains."""
    frequent_emails = ["over@x"] * 210 + ["under@x"] * 100 + ["hot@x"] * 4000
    emails = [f"{n}@x" for n in range(100_000)]
    for index, email in enumerate(frequent_emails):
        emails.insert(index * 24, email)
    rows = [
        make_delivery(
            numero_colis=parcel_id, shipping_id=parcel_id, recipient_email=email
        )
        for parcel_id, email in enumerate(emails)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), parcel_events=rows)


@pytest.fixture(params=["large_dir", "awkward_dir", "crowded_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def about(exact, scale=None):
    return pytest.approx(
        exact, abs=max(0.03 * (scale or exact), 2 if scale or exact else 0)
    )


def test_purchase_frequency(spark, folder):
    exact = sql_rows(folder, "exact_orders_and_customers")
    rows = estimates.approx_purchase_frequency(spark, folder).collect()
    assert {row[0]: row[1:3] for row in rows} == {
        key: (about(orders), about(customers)) for key, orders, customers in exact
    }
    assert all(
        ratio == (orders / customers if customers else None)
        for _, orders, customers, ratio in rows
    )


def test_estimate_is_unaffected_by_row_order_and_duplicates(spark, data):
    rows = [
        make_delivery(shipping_id=n, recipient_email=f"{n}@x") for n in range(30_000)
    ]
    unique_dir, duplicated_dir = (
        data(parcel_events=events) for events in (rows, rows[::-1] + rows)
    )
    assert collect_sorted_rows(
        estimates.approx_purchase_frequency(spark, unique_dir)
    ) == collect_sorted_rows(estimates.approx_purchase_frequency(spark, duplicated_dir))


def test_rolling_reach(spark, folder, tmp_path):
    exact = sql_rows(folder, "exact_rolling_reach")
    reach_df = estimates.approx_rolling_reach(spark, folder, output=str(tmp_path))
    assert collect_sorted_rows(reach_df) == [
        (*row[:2], *map(about, row[2:])) for row in exact
    ]
    assert all(str(tmp_path) in file for file in reach_df.inputFiles())
    for sketch in pq.read_table(tmp_path)["customers"].to_pylist():
        assert len(sketch) < 2**16 and b"EXAMPLE" not in sketch


def test_delivery_time_quantiles(spark, folder):
    exact = sql_rows(folder, "delivery_durations")
    rows = estimates.approx_delivery_time_quantiles(spark, folder).collect()
    assert {row[:2]: row.parcel_count for row in rows} == {
        key: len(hours) for key, hours in exact
    }
    for row in rows:
        hours = dict(exact)[row[:2]]
        tolerance = 0.002 * len(hours) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(hours, value - 1e-10) + 1
            max_rank = bisect_right(hours, value + 1e-10)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(hours)
                <= max_rank + tolerance
            )


def test_heavy_recipients(spark, folder):
    exact = dict(sql_rows(folder, "recipient_row_counts"))
    total = sum(exact.values())
    rows = estimates.approx_heavy_recipients(spark, folder).collect()
    assert {key for key, n in exact.items() if n >= 0.002 * total} <= {
        row[0] for row in rows
    }
    for key, estimate, total_rows in rows:
        assert total_rows == total and exact[key] >= 0.001 * total
        assert abs(estimate - exact[key]) <= 0.001 * total


def test_retailer_overlap(spark, folder, tmp_path):
    top_retailers = sql_rows(folder, "largest_retailers_customers")
    expected = []
    for (retailer_a, customers_a), (retailer_b, customers_b) in combinations(
        sorted(top_retailers), 2
    ):
        union_size = len({*customers_a, *customers_b})
        intersection_size = len({*customers_a} & {*customers_b})
        expected.append(
            (
                retailer_a,
                retailer_b,
                about(union_size),
                about(intersection_size, scale=union_size),
            )
        )
    rows = collect_sorted_rows(
        approx_retailer_overlap(spark, folder, output=str(tmp_path))
    )
    assert [row[:4] for row in rows] == expected
    assert all(
        overlap == intersection / union for *_, union, intersection, overlap in rows
    )
    assert (
        collect_sorted_rows(
            estimate_retailer_overlap(spark.read.parquet(str(tmp_path)), top=20)
        )
        == rows
    )
