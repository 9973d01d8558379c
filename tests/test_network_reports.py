"""Tests for the flow and feed reports, using small synthetic inputs and hand-computed results."""

from datetime import date, datetime

from parcelloom.plans.deliveries import points, returns, volumes
from parcelloom.plans.quality import audits, feed_profiles
from tests.support import assert_same_rows, make_delivery, feed, table_rows


def make_deliveries(columns, *rows):
    return [make_delivery(**values) for values in table_rows(columns, *rows)]


def make_french_pickup_points(**codes_by_type):
    rows = [
        ("FR", code, point_type)
        for point_type, codes in codes_by_type.items()
        for code in codes
    ]
    return table_rows("country code type", *rows)


def test_flow_matrix_computes_shares_per_origin(spark, data):
    routes = [(1, "75001", "69001"), (1, "75001", "69002"), (2, "75020", "69001")]
    routes += [(2, "75020", "13001"), (3, "75001", "@3001"), (4, " 1000", "13001")]
    events = make_deliveries(
        "numero_colis sender_postal_code recipient_postal_code", *routes
    )
    assert_same_rows(
        volumes.department_flow_matrix(spark, data(parcel_events=events)),
        [
            (None, "75", "FR", "69", 2, 66.67),
            (None, "75", "FR", "13", 1, 33.33),
            (None, " 1", "FR", "13", 1, 100.0),
        ],
    )


def test_flows_distinguish_ambiguous_unknown_and_missing_locations(spark, data):
    routes = [
        (1, "FR-1", "FR-2"),
        (1, "FR-1", "FR-2"),
        (2, "FR-3", "FR-4"),
        (3, "fr-1", None),
    ]
    data_dir = data(
        parcel_events=make_deliveries(
            "numero_colis pickup_point_code delivery_point_code", *routes
        ),
        pickup_locations=make_french_pickup_points(PUDO="113", LOCKER="23", HUB="14"),
    )
    type_pairs = [("PUDO", "LOCKER"), ("BOTH", "OTHER"), ("UNKNOWN", "NONE")]
    assert_same_rows(
        volumes.location_type_flows(spark, data_dir),
        [(date(2024, 6, 1), *pair, 1) for pair in type_pairs],
    )


def test_top_points_returns_three_busiest_per_type(spark, data):
    deliveries = [(n, f"FR-{code}", "75001") for n, code in enumerate("44321999")]
    data_dir = data(
        parcel_events=make_deliveries(
            "numero_colis delivery_point_code recipient_postal_code", *deliveries
        ),
        pickup_locations=make_french_pickup_points(PUDO="12344", LOCKER="3"),
    )
    assert_same_rows(
        points.top_points_per_department(spark, data_dir),
        [
            ("75", "PUDO", 1, "FR-4", 2),
            ("75", "PUDO", 2, "FR-1", 1),
            ("75", "PUDO", 3, "FR-2", 1),
            ("75", "LOCKER", 1, "FR-3", 1),
        ],
    )


def test_return_chains_resolve_root_shipment_unless_cyclic(spark, data):
    links = [
        ("2", "10"),
        ("2", "9"),
        (3, 2),
        ("4", "10"),
        ("5", "5"),
        ("6", "5"),
        ("7", None),
    ]
    messages = feed(*table_rows("idExpedition idExpeditionOrigine", *links))
    assert_same_rows(
        returns.return_chains(spark, data(announcements=messages)),
        [
            ("2", "10", "10", 1, 4),
            ("3", "2", "10", 2, 4),
            ("4", "10", "10", 1, 4),
            ("5", "5", None, None, None),
            ("6", "5", None, None, None),
        ],
    )


def test_duplicate_events_are_counted_by_load_month(spark, data):
    events = [
        *[make_delivery(loaded_at=datetime(2024, 6, 6))] * 2,
        make_delivery(loaded_at=datetime(2024, 7, 1)),
        make_delivery(shipping_id=None, event_date=None, recipient_postal_code="@5001"),
    ]
    assert_same_rows(
        audits.parcel_event_quality(spark, data(parcel_events=events)),
        [(date(2024, 6, 1), 3, 1, 0, 1, 1, 1), (date(2024, 7, 1), 1, 1, 1, 0, 0, 0)],
    )


def test_phone_validation_counts_accepted_rejected_and_missing(spark, data):
    phones = [
        ("06 39 9", None),
        (None, "06.39"),
        ("0600000000", "0700000000"),
        ("0639981234", ""),
    ]
    parties = table_rows("telephone1 telephone2", *phones, ("0600000000", "0639981234"))
    messages = feed(
        *[{"codeEnseigne": "R1", "destinataire": party} for party in parties]
    )
    assert_same_rows(
        feed_profiles.phone_validation_report(spark, data(announcements=messages)),
        [("R1", "destinataire", 2, 3, 0), ("R1", "expediteur", 0, 0, 5)],
    )


def test_feed_reconciliation_reports_each_mismatch_type(spark, data):
    day1 = datetime(2024, 1, 1)
    day2 = datetime(2024, 1, 2)
    scans = [
        ("1", "PEC", day2),
        ("2", "pec", day2),
        (3, "PEC", day1),
        ("3", "PEC", day2),
    ]
    data_dir = data(
        announcements=feed(
            *[{"idExpedition": key, "dateAnnonce": str(day2)} for key in "123"]
        ),
        tracking_events=feed(
            *[
                {"expedition": {"idExpedition": key}, "code": code, "date": str(time)}
                for key, code, time in [*scans, ("4", "PEC", day1)]
            ]
        ),
    )
    assert_same_rows(
        feed_profiles.feed_reconciliation(spark, data_dir),
        [
            ("2", "not_picked_up", day2, None),
            ("3", "pickup_first", day2, day1),
            ("4", "not_announced", None, day1),
        ],
    )
