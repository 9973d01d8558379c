"""Erasure and pseudonyms. The addresses and secrets are made up for the test."""

import hmac
from pathlib import Path

import pytest

from parcelloom.plans.marketing import privacy
from parcelloom.session import temporary_settings
from parcelloom.sources.consent_files import OPTOUT
from parcelloom.sources.tables import read_table
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    make_delivery,
    make_file_lines,
    collect_sorted_rows,
    sql_rows,
)


@pytest.fixture
def folder(data):
    return data(
        optout_lines=make_file_lines(
            OPTOUT, "GONE@x;;effacement", "kept@x;;plainte", ";;effacement"
        ),
        web_users=[
            {"id": 1, "email": " gone@x", "billing_address_id": 10},
            {"id": 2, "email": "gone@x", "billing_address_id": 20},
            {"id": 3, "email": None, "billing_address_id": 20},
        ],
        addresses=[{"id": 10}, {"id": 20}, {"id": 30}],
        accounts=[
            {"id_compte": 1, "email": "Gone@X"},
            {"id_compte": 2, "email": "kept@x"},
        ],
        parcels=[{"numero_colis": 1, "email_expediteur": "gone@x", "marque": "X1"}],
        parcel_events=[
            make_delivery(recipient_email=email)
            for email in ("gone@x", "gone@x", "kept@x")
        ],
    )


def test_erasure_removes_only_requested_contacts(spark, folder, tmp_path):
    def read_output(table, *columns):
        return collect_sorted_rows(
            read_table(spark, str(tmp_path), table).select(*columns)
        )

    input_snapshot = {path: path.read_bytes() for path in Path(folder).iterdir()}
    first_result = collect_sorted_rows(
        privacy.contact_erasure(spark, folder, output=str(tmp_path))
    )
    assert (
        collect_sorted_rows(
            privacy.contact_erasure(spark, folder, output=str(tmp_path))
        )
        == first_result
    )
    assert read_output("web_users", "id") == [(3,)]
    assert read_output("addresses", "id") == [(20,), (30,)]
    assert read_output("accounts", "email") == [("kept@x",)]
    assert read_output("parcels", "*") == [(1, None, "X1")]
    assert read_output("parcel_events", "recipient_email") == [
        (None,),
        (None,),
        ("kept@x",),
    ]
    assert {
        path: path.read_bytes() for path in Path(folder).iterdir()
    } == input_snapshot


def test_erasure_handles_requests_above_broadcast_threshold(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(privacy, "MAX_BROADCAST_BYTES", 0)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_definition(privacy.contact_erasure, spark, awkward_dir)


def test_erasure_rejects_overwriting_input(spark, folder):
    with pytest.raises(ValueError, match="input"):
        privacy.contact_erasure(spark, folder, output=folder)
    assert read_table(spark, folder, "web_users").count() == 3


def test_verify_erasure_detects_remaining_email(spark, folder):
    tables = {name: read_table(spark, folder, name) for name in privacy.ADDRESS_COLUMNS}
    keys_df = spark.createDataFrame([("KEPT@X",)], "email_key string")
    with pytest.raises(RuntimeError, match="accounts, parcel_events"):
        privacy.verify_erasure(tables, keys_df)


@pytest.mark.parametrize("secret", ["first secret", "second secret"])
def test_tokens_depend_only_on_email_and_secret(spark, awkward_dir, tmp_path, secret):
    def compute_token(key):
        return key and hmac.new(secret.encode(), key.encode(), "sha256").hexdigest()

    plaintext_rows = sql_rows(awkward_dir, "identified_activity")
    privacy.pseudonymous_activity_export(
        spark, awkward_dir, output=str(tmp_path), secret=secret
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path)),
        [(*row[:3], *map(compute_token, row[3:])) for row in plaintext_rows],
    )
    assert not any(secret.encode() in file.read_bytes() for file in tmp_path.iterdir())


def test_secret_is_read_from_environment_or_generated_per_run(
    spark, folder, monkeypatch
):
    def collect_export(**options):
        return collect_sorted_rows(
            privacy.pseudonymous_activity_export(spark, folder, **options)
        )

    monkeypatch.setenv(privacy.SECRET_ENV_VAR, "from the environment")
    assert collect_export() == collect_export(secret="from the environment")
    monkeypatch.delenv(privacy.SECRET_ENV_VAR)
    with pytest.warns(UserWarning, match="unset"):
        assert collect_export() != collect_export()


def test_secret_does_not_leak_into_event_log(spark, folder, event_log):
    secret = "made up for the test"
    with event_log:
        privacy.pseudonymous_activity_export(spark, folder, secret=secret).collect()
    xored_keys = [
        bytes(byte ^ pad for byte in secret.encode()) for pad in (0, 0x36, 0x5C)
    ]
    log_text = event_log.text.lower()
    assert "sha2(" in log_text
    assert not [
        variant
        for variant in (secret, *map(bytes.hex, xored_keys))
        if variant in log_text
    ]
