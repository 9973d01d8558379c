"""Tests for customer and sender reports, using small synthetic inputs and hand-computed results."""

from datetime import date, datetime

from parcelloom.plans.customers import base, contacts, habits, loyalty, retailers
from parcelloom.plans.marketing.consent import optout_near_matches
from parcelloom.plans.senders import labels, value
from parcelloom.sources.consent_files import OPTIN, OPTOUT
from tests.support import (
    assert_same_rows,
    make_delivery,
    feed,
    make_file_lines,
    table_rows,
)


def orders(**days_by_email):
    """Build one delivered shipment for each of an email's space-separated ISO dates."""
    email_days = [
        (email, day) for email, days in days_by_email.items() for day in days.split()
    ]
    return [
        make_delivery(
            shipping_id=n,
            recipient_email=email,
            first_event_date=datetime.fromisoformat(day),
        )
        for n, (email, day) in enumerate(email_days)
    ]


def test_first_activity_and_roles(spark, data):
    def make_announcement(shipment_id, retailer, sender, recipient, mode):
        return {
            "idExpedition": shipment_id,
            "numeroExpedition": shipment_id,
            "codeMarque": "X1",
            "codeEnseigne": retailer,
            "dateAnnonce": "2024-01-01 00:00:00",
            "expediteur": {"email": sender},
            "destinataire": {"email": recipient},
            "livraison": {"mode": mode},
        }

    def make_pickup(shipment_id, day):
        return {
            "code": "PEC",
            "date": f"{day} 00:00:00",
            "expedition": {"idExpedition": shipment_id},
        }

    data_dir = data(
        announcements=feed(
            make_announcement("1", "R1", "shop@x", " ann@x", "REL"),
            make_announcement("2", "R2", "Ann@x", "bob@x", "RET"),
            make_announcement("3", "R3", "never@x", "shop@x", "REL"),
        ),
        tracking_events=feed(
            make_pickup("1", "2024-01-02"), make_pickup("2", "2024-01-09")
        ),
    )
    assert_same_rows(
        base.customer_first_activity(spark, data_dir).drop("client"),
        [
            ("SHOP@X", True, False, datetime(2024, 1, 2), False),
            ("ANN@X", True, True, datetime(2024, 1, 2), True),
            ("BOB@X", False, True, datetime(2024, 1, 9), False),
        ],
    )


def test_account_flag_conflicts_ignore_nulls(spark, data):
    early = datetime(2020, 1, 1)
    cutoff = datetime(2024, 10, 31)
    late = datetime(2024, 10, 31, 1)
    accounts = table_rows(
        "id_compte email origine estabonneoptinmr membreactif datepremiercolis",
        (1, "a", "WEB", True, True, cutoff),
        (2, " A", "APP", False, True, early),
        (3, "b", "web", True, True, early),
        (4, "b", "APP", None, True, early),
        (5, "b", "WEB", False, True, late),
        (6, "c", "WEB", True, None, early),
    )
    assert_same_rows(
        base.account_flags_by_email(spark, data(accounts=accounts)),
        [("A", 2, True, True, True, early), ("B", 2, False, True, False, early)],
    )


def test_golden_record_uses_latest_valid_value_per_field(spark, data):
    def make_message(day, shipment_id, phone, postal_code, country):
        recipient = {
            "email": "a",
            "telephone1": phone,
            "adresse": {"codePostal": postal_code},
        }
        return {
            "idExpedition": shipment_id,
            "dateAnnonce": f"2024-01-0{day} 00:00:00",
            "destinataire": recipient,
            "livraison": {"pays": country},
        }

    messages = feed(
        make_message(3, "2", "06 12 00 00 00", "@5001", ""),
        make_message(1, "1", "06.39.98.12 34", "75001", "FR"),
        make_message(2, 1, "0639", "69001", "ES"),
        make_message(2, None, None, "", "BE"),
    )
    assert_same_rows(
        contacts.golden_contact_record(spark, data(announcements=messages)),
        [("A", "0639981234", "69001", "BE", datetime(2024, 1, 3), 2)],
    )


def test_dominant_type_counts_distinct_parcels_and_prefers_lockers_on_tie(spark, data):
    deliveries = [("a", 1, "REL"), ("A", 2, "REL"), *[("a", 3, "APM")] * 5]
    deliveries += [("b", 4, "REL"), ("b", 4, "APM"), ("c", 5, "DOM")]
    events = table_rows("recipient_email numero_colis type_point_retrait", *deliveries)
    data_dir = data(parcel_events=[make_delivery(**event) for event in events])
    assert_same_rows(
        habits.customer_dominant_type(spark, data_dir),
        [("A", 2, 1, "REL", 2 / 3), ("B", 1, 1, "APM", 0.5)],
    )


def test_favorite_point_counts_as_most_used_on_tie(spark, data):
    deliveries = [(1, "FR-2"), (1, "FR-2"), (2, "FR-2"), (2, "FR-1"), (3, "FR-1")]
    users = [(1, "A", "FR-2"), (2, "a ", None), (3, "b", "FR-1")]
    data_dir = data(
        parcel_events=[
            make_delivery(
                recipient_email="a", numero_colis=parcel, delivery_point_code=point
            )
            for parcel, point in deliveries
        ],
        web_users=table_rows("id email favorite_pickup_code", *users),
    )
    assert_same_rows(
        habits.favorite_point_loyalty(spark, data_dir),
        [(1, 3, "FR-1", 2, "FR-2", 2, True), (2, 3, "FR-1", 2, None, 0, False)],
    )


def test_retention_uses_calendar_months(spark, data):
    events = orders(
        a="2023-12-31 2024-01-01 2024-01-20", b="2023-12-01 2024-03-01", c="2024-01-05"
    )
    december = date(2023, 12, 1)
    january = date(2024, 1, 1)
    assert_same_rows(
        loyalty.cohort_retention(spark, data(parcel_events=events)),
        [
            (december, 0, 2, 2, 1.0),
            (december, 1, 1, 2, 0.5),
            (december, 3, 1, 2, 0.5),
            (january, 0, 1, 1, 1.0),
        ],
    )


def test_customer_is_overdue_only_after_longest_repurchase_interval(spark, data):
    events = orders(
        a="2024-10-08 2024-10-11 2024-10-11 2024-10-21 2024-11-01",
        b="2024-10-12 2024-10-21",
        c="2024-01-01 2024-01-01",
    )
    last_order_date = date(2024, 10, 21)
    assert_same_rows(
        loyalty.repurchase_intervals(spark, data(parcel_events=events)),
        [
            ("A", 3, last_order_date, 6.5, 10, False),
            ("B", 2, last_order_date, 9.0, 9, True),
        ],
    )


def test_recency_segment_migration_includes_every_web_user(spark, data):
    data_dir = data(
        parcel_events=orders(a="2023-10-31", b="2024-07-31", c="2024-08-01 2024-11-01"),
        web_users=table_rows("id email", *enumerate(["a", "b", "c", None])),
    )
    assert_same_rows(
        loyalty.recency_segment_migration(spark, data_dir),
        [
            ("less than 3 months", "6+ months", 1, 100.0),
            ("Prospect", "3-6 months", 1, 33.33),
            ("Prospect", "less than 3 months", 1, 33.33),
            ("Prospect", "Prospect", 1, 33.33),
        ],
    )


def test_acquisition_is_attributed_to_first_retailer_only(spark, data):
    shipments = [
        ("a", "R2", 2024),
        ("a", "R1", 2023),
        ("b", "R1", 2023),
        ("b", "R1", 2024),
    ]
    shipments += [("c", "R2", 2024), ("c", "R1", 2024)]
    messages = [
        {
            "destinataire": {"email": email},
            "codeEnseigne": retailer,
            "dateAnnonce": f"{year}-05-01 00:00:00",
        }
        for email, retailer, year in shipments
    ]
    accounts = [(1, "A", True, True), (2, "a", True, True), (3, "b", True, False)]
    accounts += [(4, "b", False, True)]
    data_dir = data(
        announcements=feed(*messages),
        accounts=table_rows("id_compte email membreactif estabonneoptinmr", *accounts),
    )
    assert_same_rows(
        retailers.retailer_acquisition(spark, data_dir),
        [("R1", 2023, 2, 1, 2, 1), ("R2", 2024, 1, 1, 0, 0)],
    )


def test_near_matches_differ_by_exactly_one_character(spark, data):
    data_dir = data(
        optin_lines=make_file_lines(OPTIN, "1,anna@x", "2,bob@x", "3,eve@x"),
        optout_lines=make_file_lines(
            OPTOUT, "ana@x", "annna@x", "anna.x", "obb@x", "eve@x", "eva@x"
        ),
    )
    assert_same_rows(
        optout_near_matches(spark, data_dir),
        [
            ("ANNA@X", "ANA@X", "delete"),
            ("ANNA@X", "ANNNA@X", "insert"),
            ("ANNA@X", "ANNA.X", "replace"),
        ],
    )


def test_label_band_transitions_track_activation_growth_and_churn(spark, data):
    label_rows = [(1, 1, 1), (1, 1, 1), (1, 2, 2), (1, 3, 2), (2, 4, 1), (1, 5, 10)]
    data_dir = data(
        web_users=table_rows("id est_pro", (1, False), (2, True)),
        shipments=table_rows(
            "id_envoi id_utilisateur numero_colis date_creation",
            *[
                (n, *label, datetime(2024, month, 9))
                for n, (*label, month) in enumerate(label_rows)
            ],
        ),
    )
    assert_same_rows(
        labels.label_band_transitions(spark, data_dir),
        [
            (date(2024, 1, 1), "none", "1 étiquette", 1),
            (date(2024, 2, 1), "1 étiquette", "2 étiquettes", 1),
            (date(2024, 3, 1), "2 étiquettes", "none", 1),
            (date(2024, 10, 1), "none", "1 étiquette", 1),
        ],
    )


def test_pickup_point_with_two_types_sets_both_sender_flags(spark, data):
    data_dir = data(
        parcels=table_rows(
            "numero_colis email_expediteur", (1, "a"), (2, "A"), (3, "b"), (4, "c")
        ),
        parcel_events=[
            make_delivery(numero_colis=1, pickup_point_code="FR-1"),
            make_delivery(numero_colis=2, delivery_point_code="FR-2"),
            make_delivery(numero_colis=3, pickup_point_code="fr-1"),
            make_delivery(numero_colis=4, event_date=datetime(2021, 10, 30)),
        ],
        pickup_locations=table_rows(
            "country code type",
            ("FR", "1", "PUDO"),
            ("FR", "1", "LOCKER"),
            ("FR", "2", "PUDO"),
        ),
    )
    assert_same_rows(
        value.sender_usage_flags(spark, data_dir),
        [("A", 2, True, True, False, True), ("B", 1, False, False, False, False)],
    )


def test_sender_ranking_breaks_ties_by_email(spark, data):
    senders = enumerate(["z", "Z ", "é", "b", " ", None])
    data_dir = data(parcels=table_rows("numero_colis email_expediteur", *senders))
    assert_same_rows(
        value.sender_concentration(spark, data_dir),
        [("Z", 2, 1, 0.5, 0.5), ("B", 1, 2, 0.25, 0.75), ("É", 1, 3, 0.25, 1.0)],
    )
