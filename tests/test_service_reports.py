"""Tests for the operational reports, using small inputs and hand-computed results."""

from datetime import date, datetime, timedelta

from parcelloom.operators.shares import category_mix, dominant_category
from parcelloom.plans.customers.loyalty import customer_growth
from parcelloom.plans.deliveries import service
from parcelloom.plans.deliveries.points import point_peak_occupancy
from parcelloom.plans.deliveries.tracking import tracking_paths
from parcelloom.plans.marketing.mailing import optin_source_yield
from parcelloom.plans.marketing.survival import optin_survival
from parcelloom.plans.quality.audits import billing_reconciliation
from parcelloom.plans.quality.feed_profiles import announcement_corrections
from parcelloom.session import temporary_settings
from parcelloom.sources.consent_files import OPTIN, OPTOUT
from tests.support import (
    assert_same_rows,
    make_delivery,
    feed,
    make_file_lines,
    collect_sorted_rows,
)

JUNE = datetime(2024, 6, 1)


def events(*steps):
    """Build event rows from (parcel number, unprefixed event type, hours since 1 June) tuples."""
    return [
        make_delivery(
            numero_colis=parcel,
            event_type=(
                event_type if event_type == "InTransit" else f"Parcel{event_type}"
            ),
            event_date=JUNE + timedelta(hours=hours),
            delivery_point_code="FR-1",
        )
        for parcel, event_type, hours in steps
    ]


def test_category_operators_with_and_without_known_categories(spark):
    modes_by_key = {
        1: ["HOME", "DRONE", "HOME"],
        2: ["HOME", None],
        3: ["APM", "APM"],
        4: [None],
    }
    df = spark.createDataFrame(
        [(k, m) for k, modes in modes_by_key.items() for m in modes], "k int, m string"
    )

    def collect_labels(result_df):
        return [label for _, label in collect_sorted_rows(result_df)]

    assert collect_labels(category_mix(df, "k", "m", ["APM"])) == [
        "Mixed",
        "Other",
        "APM",
        "Other",
    ]
    assert collect_labels(dominant_category(df, "k", "m")) == [
        "DRONE",
        "HOME",
        "APM",
        None,
    ]
    most_frequent_df = dominant_category(df, "k", "m", strategy="most_frequent")
    assert collect_labels(most_frequent_df) == ["HOME", "HOME", "APM", None]


def test_unused_labels_include_only_parcels_never_dropped_off(spark, data):
    labels = [
        (1, JUNE),
        (2, JUNE),
        (2, JUNE),
        (3, JUNE),
        (4, JUNE),
        (4, datetime(2024, 10, 2)),
    ]
    data_dir = data(
        shipments=[
            {
                "id_envoi": n,
                "id_utilisateur": 10 + n,
                "numero_colis": parcel,
                "date_creation": time,
            }
            for n, (parcel, time) in enumerate(labels)
        ],
        parcel_events=events(
            (1, "InTransit", 9), (2, "Announced", 0), (3, "Cancelled", 1)
        ),
        billing=[
            {"numero_colis": 2, "montant_centimes": cents} for cents in (450, 450, -50)
        ],
    )
    assert collect_sorted_rows(service.unused_labels(spark, data_dir)) == [
        (2, 12, JUNE, 400, False),
        (3, 13, JUNE, 0, True),
    ]


def test_funnel_groups_parcels_by_first_event_month(spark, data):
    steps = [
        (1, "PickedUp", -1),
        (1, "Delivered", 5),
        (1, "Delivered", 6),
        (2, "Announced", -9),
    ]
    data_dir = data(
        parcel_events=events(*steps, (3, "Available", 1), (3, "Returned", 200))
    )
    assert collect_sorted_rows(service.parcel_milestone_funnel(spark, data_dir)) == [
        (date(2024, 5, 1), 2, 1, 0, 1, 0, 50.0),
        (date(2024, 6, 1), 1, 0, 1, 0, 1, 0.0),
    ]


def test_wait_times_exclude_parcels_not_collected_after_arrival(spark, data):
    arrivals = [(parcel, "Available", 0) for parcel in range(1, 6)]
    collections = [
        (parcel, "Delivered", h) for parcel, h in ((1, 1), (2, 2), (3, 10), (4, -1))
    ]
    data_dir = data(parcel_events=events(*arrivals, *collections))
    wait_times_df = service.collection_wait_times(spark, data_dir)
    assert collect_sorted_rows(wait_times_df) == [(JUNE.date(), "PUDO", 5, 3, 120, 600)]


def test_occupancy_ends_at_collection_or_after_two_weeks(spark, data):
    steps = [
        (1, "Available", 0),
        (2, "Available", 1),
        (1, "Delivered", 5),
        (3, "Available", 5),
    ]
    data_dir = data(parcel_events=events(*steps, (4, "Available", 1 + 14 * 24)))
    assert collect_sorted_rows(point_peak_occupancy(spark, data_dir)) == [
        ("FR-1", 4, 2, JUNE.replace(hour=1))
    ]


def test_paths_collapse_consecutive_duplicate_codes_across_days(spark, data):
    scans = [(1, "PEC", 1), (1, "PEC", 2), (1, "LIV", 3)]
    scans += [(2, "LIV", 2), (2, "PEC", 1), (3, "ANO", 1)]
    documents = [
        {
            "code": code,
            "date": f"2024-06-0{day} 08:00:00",
            "expedition": {"idExpedition": shipment},
        }
        for shipment, code, day in scans
    ]
    assert collect_sorted_rows(
        tracking_paths(spark, data(tracking_events=feed(*documents)))
    ) == [
        ("ANO", 1, 33.33, 0.0),
        ("PEC>LIV", 2, 66.67, 36.0),
    ]


def scan(shipment, code, hours):
    """A document of the scan feed, made up for the tests."""
    time = JUNE + timedelta(hours=hours)
    return {"code": code, "date": str(time), "expedition": {"idExpedition": shipment}}


def test_paths_shuffle_each_scan_once(spark, data, event_log):
    steps = (("PEC", 0), ("TRI", 24), ("LIV", 48))
    documents = [scan(shipment, *step) for shipment in range(5000) for step in steps]
    with event_log:
        paths = collect_sorted_rows(
            tracking_paths(spark, data(tracking_events=feed(*documents)))
        )
    assert paths == [("PEC>TRI>LIV", 5000, 100.0, 48.0)]
    assert event_log.rows_shuffled < 1.1 * len(documents)


def test_paths_distribute_skewed_shipments_across_tasks(spark, data, event_log):
    stuck_scans = [scan(1, "TRI", hours) for hours in range(12_001)] + [
        scan(1, "ANO", 30)
    ]
    duplicate_scans = [scan(2, "PEC", 0)] * 12_000
    data_dir = data(
        tracking_events=feed(
            *stuck_scans, *duplicate_scans, scan(3, "PEC", 0), scan(3, "PEC", 6)
        )
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with temporary_settings(spark, no_coalesce_conf), event_log:
        paths = collect_sorted_rows(tracking_paths(spark, data_dir))
    assert paths == [("PEC", 2, 66.67, 3.0), ("TRI>ANO>TRI", 1, 33.33, 12_000.0)]
    assert event_log.largest_shuffle_read < 6000


def test_paths_break_ties_by_code_and_ignore_duplicate_and_invalid_scans(spark, data):
    valid_scans = [
        scan(1, "TRI", 0),
        scan(1, "PEC", 0),
        scan(1, "PEC", 2),
        scan(2, "", 0),
    ]
    # Synthetic malformed messages.
    invalid_scans = [
        scan(None, "LIV", 3),
        scan(1, None, 3),
        scan(1, "LIV", 3) | {"date": None},
        None,
    ]
    messages = feed(*valid_scans, *invalid_scans) * 2 + [{"message_id": 9, "doc": None}]
    assert collect_sorted_rows(
        tracking_paths(spark, data(tracking_events=messages))
    ) == [
        ("", 1, 50.0, 0.0),
        ("PEC>TRI>PEC", 1, 50.0, 2.0),
    ]
    assert collect_sorted_rows(tracking_paths(spark, data())) == []


def test_billing_reconciliation_separates_duplicate_and_distinct_lines(spark, data):
    lines = [(2, 100), (2, 100), (3, 100), (3, -30), (9, 7)]
    data_dir = data(
        parcels=[{"numero_colis": parcel, "marque": "X1"} for parcel in (1, 2, 3)],
        parcel_events=events((1, "Delivered", 0)),
        billing=[
            {"numero_colis": parcel, "montant_centimes": cents}
            for parcel, cents in lines
        ],
    )
    assert collect_sorted_rows(billing_reconciliation(spark, data_dir)) == [
        (False, None, False, "once", 1, 1, 7),
        (True, "X1", False, "repeated", 1, 2, 200),
        (True, "X1", False, "several", 1, 2, 70),
        (True, "X1", True, "unbilled", 1, 0, 0),
    ]


def test_customer_churns_after_twelve_inactive_months_and_can_reactivate(spark, data):
    months = [(2021, 1), (2022, 1), (2024, 3)]
    orders = [
        make_delivery(shipping_id=y, first_event_date=datetime(y, m, 9))
        for y, m in months
    ]
    assert collect_sorted_rows(customer_growth(spark, data(parcel_events=orders))) == [
        (date(2021, 1, 1), 1, 0, 0, 1),
        (date(2023, 1, 1), 0, 0, 1, -1),
        (date(2024, 3, 1), 0, 1, 0, 1),
    ]


def test_corrections_ignore_reverted_and_formatting_only_changes(spark, data):
    versions = [
        (1, 1, "a@x", "P"),
        (1, 2, "b@x", "Q"),
        (1, 3, " A@X", "P"),
        (2, 1, "a@x", None),
    ]
    documents = [
        {
            "idExpedition": shipment,
            "dateAnnonce": f"2024-06-0{day} 08:00:00",
            "codeEnseigne": "R",
        }
        | {"destinataire": {"email": email}, "lirem": point}
        for shipment, day, email, point in (*versions, (2, 2, "a@x", "P"))
    ]
    corrections_df = announcement_corrections(
        spark, data(announcements=feed(*documents))
    )
    assert collect_sorted_rows(corrections_df) == [("R", 2, 0, 0, 1)]


def test_each_opt_in_record_counts_under_one_outcome(spark, data):
    emails = ["", "junk", "out@x.fr", "OUT@x.fr", "in@x.fr", " IN@x.fr"]
    data_dir = data(
        optin_lines=make_file_lines(OPTIN, *[f"1,{email},,,,site" for email in emails]),
        optout_lines=make_file_lines(OPTOUT, "out@x.fr", "junk"),
    )
    assert collect_sorted_rows(optin_source_yield(spark, data_dir)) == [
        ("site", 6, 1, 1, 2, 1, 1)
    ]


def test_survival_right_censors_active_subscribers(spark, data):
    optins = [("a", 1), ("b", 29), ("c", 1), ("d", 1), ("a", 20)]
    optouts = ["a@x;2024-10-02", "c@x;2024-09-01", "c@x;2024-10-11", "d@x;2024-11-01"]
    data_dir = data(
        optin_lines=make_file_lines(
            OPTIN, *[f"1,{n}@x,,,2024-10-{day:02d},site" for n, day in optins]
        ),
        optout_lines=make_file_lines(OPTOUT, *optouts),
    )
    assert_same_rows(
        optin_survival(spark, data_dir).drop("source"),
        [
            (1, 4, 1, 0, 0.75),
            (2, 3, 0, 1, 0.75),
            (10, 2, 1, 0, 0.375),
            (30, 1, 0, 1, 0.375),
        ],
    )
