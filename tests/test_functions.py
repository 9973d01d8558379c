"""Unit tests for column-level business rules. All emails, phones and secrets are synthetic."""

import hmac
from datetime import date, datetime

import pytest

from parcelloom.functions import contacts, measures, periods, places, segments

RUN_DATE = date(2024, 10, 31)


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of `cases` to its value."""

    def assert_cases(function, types, cases):
        inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
        df = spark.createDataFrame(
            inputs, ", ".join(f"c{i} {t}" for i, t in enumerate(types))
        )
        results = [row[0] for row in df.select(function(*df.columns)).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_email_key_only_uppercases_and_trims_spaces(check):
    cases = {" zoé@x ": "ZOÉ@X", "a@x\t": "A@X\t", "  ": None, "": None, None: None}
    check(contacts.email_key, ["string"], cases)


def test_email_validation(check):
    valid = ["a@b.c", "é.+@b.c.d", "a" * 250 + "@b.c"]
    invalid = [
        "@b.c",
        "a@b",
        "a@b.",
        "a@.b",
        "a@b..c",
        "a@@b.c",
        "a b@c.d",
        "a" * 251 + "@b.c",
    ]
    check(
        contacts.is_valid_email,
        ["string"],
        {email: email in valid for email in valid + invalid},
    )


def test_normalize_phone_removes_only_spaces_and_dots(check):
    cases = {" 06 39.98 00 01": "0639980001", "+33-6": "+33-6", "..": "", None: None}
    check(contacts.normalize_phone, ["string"], cases)


def test_dialable_phone_returns_null_for_invalid_numbers(check):
    cases = {
        "06 39.980001": "0639980001",
        "0612000000": None,
        "0639980001\n": None,
        "123": None,
    }
    check(contacts.dialable_phone, ["string"], cases)


def test_resolve_phone_from_two_candidates(check):
    max_length_phone = "0000" + "9" * 38
    cases = {
        ("0639980001", None): "0639980001",
        (None, "inconnu"): "inconnu",
        ("1234", None): None,
        (None, None): None,
        ("0600000000", "0000000000"): None,
        ("0000000000", "0639980001"): "0000000000",
        ("0639980001", ""): None,
        ("0639980001", "inconnu"): None,
        ("0639980001", "06001e3"): None,
        ("0600-12", "0600+12"): None,
        (max_length_phone, max_length_phone): max_length_phone,
        (max_length_phone + "9", "06001"): None,
    }
    check(contacts.resolve_phone, ["string", "string"], cases)


@pytest.mark.parametrize("secret", ["short", "long" * 40])
def test_pseudonymize_matches_standard_hmac(check, secret):
    expected = hmac.new(secret.encode(), "ZOÉ@X".encode(), "sha256").hexdigest()
    check(
        lambda c: contacts.pseudonymize(c, secret),
        ["string"],
        {"ZOÉ@X": expected, None: None},
    )


def test_department_from_postal_code(check):
    cases = {"01100": "01", " 7500": " 7", "7": "7", "": "", "@1234": None, None: None}
    check(places.department, ["string"], cases)


def test_market_filter_falls_back_to_language_only_when_country_is_null(check):
    cases = {
        ("FR", "nl"): True,
        ("BE", "fr"): False,
        ("", "fr"): False,
        (None, "fr-BE"): True,
        (None, None): False,
    }
    check(places.market_filter, ["string", "string"], cases)


def test_timestamp_parsing(check):
    invalid = [
        "2024-03-31",
        "2023-02-29T00:00:00",
        "2024-03-31T24:00:00",
        "0000-01-01 00:00:00",
    ]
    invalid += [
        "2024-03-31T02:30:00+02:00",
        " 2024-03-31T02:30:00",
        "2024-03-31T02:30:00\n",
    ]
    cases = {
        "2024-03-31T02:30:00Z": datetime(2024, 3, 31, 2, 30),
        "2024-02-29 23:59:59.999999999": datetime(2024, 2, 29, 23, 59, 59, 999999),
    }
    check(periods.readable_time, ["string"], cases | dict.fromkeys(invalid))


def test_shift_months_clamps_to_month_end():
    assert periods.shift_months(RUN_DATE, -8) == date(2024, 2, 29)
    assert periods.shift_months(datetime(2024, 12, 31, 9), 2) == datetime(
        2025, 2, 28, 9
    )


def test_trailing_window_bounds(check):
    start = datetime(2023, 10, 31)
    end = datetime(2024, 10, 31)
    after_end = datetime(2024, 10, 31, 9)
    check(
        lambda c: periods.in_trailing_window(c, RUN_DATE, 12),
        ["timestamp_ntz"],
        {datetime(2023, 10, 30, 23): False, start: True, after_end: True, None: None},
    )
    check(
        lambda c: periods.in_trailing_window(
            c, RUN_DATE, 12, lower_inclusive=False, capped=True
        ),
        ["timestamp_ntz"],
        {start: False, end: True, after_end: False},
    )


def test_whole_months_counts_only_completed_months(check):
    cases = {
        (date(2024, 1, 31), date(2024, 4, 30)): 2,
        (date(2024, 1, 30), date(2024, 4, 30)): 3,
    }
    check(periods.whole_months, ["date", "date"], cases)


def test_durations_ignore_daylight_saving(check):
    dst_interval = (datetime(2024, 3, 31, 1), datetime(2024, 3, 31, 3, 30))
    check(
        periods.hours_between, ["timestamp_ntz", "timestamp_ntz"], {dst_interval: 2.5}
    )


def test_percentage_rounds_half_up(check):
    cases = {
        (201, 20000): 1.01,
        (2, 3): 66.67,
        (0, 5): 0.0,
        (0, 0): None,
        (10**13, 10**13): 100.0,
    }
    check(measures.percentage, ["long", "long"], cases)


def test_volume_bands(check):
    cases = {0: None, 1: "1 étiquette", 3: "3 étiquettes"}
    cases |= {4: "4 à 8 étiquettes", 8: "4 à 8 étiquettes", 9: "9+ étiquettes"}
    check(segments.volume_band, ["long"], cases)


def test_recency_segments(check):
    cases = {
        date(2024, 11, 30): "less than 3 months",
        date(2024, 8, 1): "less than 3 months",
        date(2024, 7, 31): "3-6 months",
        date(2024, 5, 1): "3-6 months",
        date(2024, 4, 30): "6+ months",
        None: "Prospect",
    }
    check(lambda c: segments.recency_segment(c, RUN_DATE), ["date"], cases)


def test_consumer_is_active_until_end_of_thirteenth_month(check):
    cases = {
        (date(2023, 10, 1), None): True,
        (date(2023, 9, 30), None): False,
        (date(2024, 10, 1), 7): False,
        (None, None): False,
    }
    check(
        lambda *cols: segments.is_active_consumer(*cols, RUN_DATE),
        ["date", "long"],
        cases,
    )


@pytest.mark.parametrize(
    "first_activity, expected",
    [
        (datetime(2023, 10, 31), {"activ_an_1", "activ_24"}),
        (datetime(2023, 11, 1), {"activ_an_1", "activ_12"}),
        (datetime(2022, 10, 31), {"activ_36"}),
        (datetime(2021, 10, 31), set()),
    ],
)
def test_cohorts_do_not_overlap(spark, first_activity, expected):
    df = spark.createDataFrame([(first_activity,)], "time timestamp_ntz")
    row = df.withColumns(segments.cohort_flags("time", RUN_DATE)).drop("time").first()
    assert {name for name, value in row.asDict().items() if value} == expected
