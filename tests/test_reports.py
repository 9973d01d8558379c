"""Tests for the customer profile report, using hand-written rows."""

from datetime import date

import pytest

from parcelloom.plans.deliveries import profile
from parcelloom.sources.tables import MissingColumnsError, read_table
from tests.support import make_delivery, executed_plan, collect_sorted_rows


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def test_dominant_pickup_prefers_locker_unless_strategy_is_most_frequent(spark, data):
    pickup_types = [
        (1, "REL"),
        (1, "REL"),
        (1, "APM"),
        (2, "REL"),
        (None, "REL"),
        (None, "REL"),
    ]
    data_dir = data(
        parcel_events=[
            make_delivery(numero_colis=n, type_point_retrait=t) for n, t in pickup_types
        ]
    )
    alphabetical_df = profile.dominant_pickup_share(spark, data_dir)
    assert collect_rows(alphabetical_df) == [("REL", 66.67), ("APM", 33.33)]
    most_frequent_df = profile.dominant_pickup_share(
        spark, data_dir, strategy="most_frequent"
    )
    assert collect_rows(most_frequent_df) == [("REL", 100.0)]


def test_lookback_window_is_relative_to_run_date(spark, data):
    data_dir = data(parcel_events=[make_delivery()])
    assert (
        profile.delivery_mode_share(spark, data_dir, run_date=date(2026, 6, 1)).count()
        == 1
    )
    assert (
        profile.delivery_mode_share(spark, data_dir, run_date=date(2026, 6, 2)).count()
        == 0
    )


def test_destination_share_excludes_masked_postal_codes(spark, data):
    codes = ["75001", "01100", "01200", "@1234", None]
    data_dir = data(
        parcel_events=[make_delivery(recipient_postal_code=code) for code in codes]
    )
    shares_df = profile.destination_department_share(spark, data_dir)
    assert collect_rows(shares_df) == [("01", "FR", 66.67), ("75", "FR", 33.33)]


@pytest.mark.parametrize(
    "city, expected", [("Lyon", [100.0, 0.0]), (None, [None, None])]
)
def test_origin_share_retains_departments_with_null_city(spark, data, city, expected):
    rows = [
        make_delivery(sender_postal_code="69", sender_city=city),
        make_delivery(sender_postal_code="01"),
    ]
    shares_df = profile.origin_department_share(spark, data(parcel_events=rows))
    assert [row.percentage for row in shares_df.collect()] == expected


def test_customer_mode_can_be_mixed_across_single_mode_shipments(spark, data):
    data_dir = data(
        parcel_events=[
            make_delivery(),
            make_delivery(shipping_id=2, delivery_mode="APM"),
        ]
    )
    assert collect_rows(profile.mode_mix_share(spark, data_dir)) == [
        ("APM", 50.0),
        ("PUDO", 50.0),
    ]
    assert collect_rows(profile.customer_mode_mix_share(spark, data_dir)) == [
        ("Mixed", 1, 100.0)
    ]


def test_purchase_frequency_does_not_normalize_emails(spark, data):
    rows = [
        make_delivery(shipping_id=n, recipient_email=e)
        for n, e in enumerate(["a@x", "A@X", None])
    ]
    assert collect_sorted_rows(
        profile.purchase_frequency(spark, data(parcel_events=rows))
    ) == [(3, 2, 1.5)]


def test_report_shares_are_sorted_and_sum_to_100(spark, sample_dir):
    rows = profile.customer_profile_report(spark, sample_dir).collect()
    for report in {row.report for row in rows} - {"purchase_frequency"}:
        values = [row.value for row in rows if row.report == report]
        assert values == sorted(values, reverse=True)
        assert sum(values) == pytest.approx(100, abs=0.005 * len(values))


def test_report_error_lists_missing_columns(spark, sample_dir, tmp_path):
    events_df = read_table(spark, sample_dir, "parcel_events").drop(
        "sender_city", "shipping_id"
    )
    events_df.limit(1).write.parquet(str(tmp_path / "parcel_events.parquet"))
    with pytest.raises(
        MissingColumnsError, match="parcel_events .* shipping_id, sender_city"
    ):
        profile.customer_profile_report(spark, str(tmp_path))


def test_share_uses_single_scan_with_predicate_pushdown_and_column_pruning(
    spark, sample_dir
):
    plan = executed_plan(profile.destination_department_share(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert "EqualTo(event_type,ParcelDelivered)" in plan
    assert (
        "struct<event_type:string,recipient_postal_code:string,recipient_country:string>"
        in plan
    )
