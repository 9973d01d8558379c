"""Tests for feed redaction against a Python reference. Emails and malformed JSON are synthetic."""

import json
import re
from datetime import datetime
from decimal import Decimal

import pytest

from parcelloom.definitions import render_sql
from parcelloom.plans.customers.base import latest_announcements
from parcelloom.plans.marketing.redaction import (
    announcement_feed_redaction,
    verify_redaction,
)
from parcelloom.sources.consent_files import OPTOUT
from parcelloom.sources.feeds import read_feed
from tests.support import feed, make_file_lines, run_sql

ERASED_KEYS_SQL = (
    "SELECT email_key FROM ({{optout_records}}) WHERE motif = 'effacement'"
)
TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,9})?Z?"


def try_parse_json(text):
    try:
        return json.loads(text or "", parse_float=Decimal)
    except ValueError:
        return None


def announced(doc, fallback):
    try:
        return datetime.fromisoformat(
            re.fullmatch(TIMESTAMP_PATTERN, doc["dateAnnonce"])[0]
        )
    except (KeyError, TypeError, ValueError):
        return fallback


def reference_redaction(text, loaded_at, erased_keys):
    if not isinstance(doc := try_parse_json(text), dict):
        return "malformed", 0, None
    is_expired = str(announced(doc, loaded_at)) < "2020-11-01"
    parties = [
        party
        for party in (doc.get("expediteur"), doc.get("destinataire"))
        if isinstance(party, dict)
        and (is_expired or str(party.get("email")).strip(" ").upper() in erased_keys)
    ]
    contact_fields = {"email", "telephone1", "telephone2"}
    removed = [
        party.pop(name) for party in parties for name in contact_fields & party.keys()
    ]
    return (
        "expired" if is_expired else "erased" if parties else "kept",
        len(removed),
        doc,
    )


def assert_redacted(spark, data_dir, output_dir):
    erased_keys = {
        key for (key,) in run_sql(data_dir, render_sql(ERASED_KEYS_SQL)).fetchall()
    }
    messages = (
        run_sql(data_dir, "FROM announcements ORDER BY 1")
        .select("doc, loaded_at")
        .fetchall()
    )
    redacted_rows = sorted(
        announcement_feed_redaction(spark, data_dir, output=output_dir).collect()
    )
    for row, (text, loaded_at) in zip(redacted_rows, messages, strict=True):
        assert (*row[1:3], try_parse_json(row.doc)) == reference_redaction(
            text, loaded_at, erased_keys
        )
        assert row.loaded_at == loaded_at and (row.action != "kept" or row.doc == text)
    assert {row.action for row in redacted_rows} == {
        "malformed",
        "expired",
        "erased",
        "kept",
    }


def test_redaction_is_idempotent_and_keeps_sample_feed_readable(
    spark, sample_dir, tmp_path
):
    assert_redacted(spark, sample_dir, str(tmp_path))
    input_count, output_count = (
        latest_announcements(spark, d).count() for d in (sample_dir, str(tmp_path))
    )
    (tmp_path / "optout_lines.parquet").symlink_to(f"{sample_dir}/optout_lines.parquet")
    rerun_df = announcement_feed_redaction(spark, str(tmp_path))
    assert (
        output_count == input_count and rerun_df.filter("removed_members > 0").isEmpty()
    )


def test_redaction_handles_edge_case_documents(spark, data, tmp_path):
    other_fields = '"n":null,"big":123456789012345678901234.50,"é\\"":["1",1,{"email":true}],"o":{}'
    erased_party = '{"email":" Gone@x","telephone1":null,"x":null}'
    expired_date = '"dateAnnonce":"2020-10-31 23:59:59"'
    texts = [
        f'{{"expediteur":{erased_party},"destinataire":{{"email":"b@x"}},"tiers":{erased_party},{other_fields}}}',
        f'{{{expired_date},"expediteur":"text","destinataire":{{"telephone2":5}},{other_fields}}}',
        f'{{{expired_date},"expediteur":null,"destinataire":[{erased_party}]}}',
        '{"destinataire":{"email":"b@x","email":42}}',
        f'{{"expediteur":{erased_party}, "expediteur":7}}',
        *(
            None,
            "",
            "[]",
            "7",
            "null",
            f'{{"expediteur":{erased_party}',
            f'{{}},"expediteur":{erased_party}',
        ),
    ]
    messages = [row | {"doc": text} for row, text in zip(feed(*texts), texts)]
    optouts = make_file_lines(
        OPTOUT, "gone@x;;effacement", "42;;effacement", "b@x;;plainte"
    )
    assert_redacted(
        spark, data(announcements=messages, optout_lines=optouts), str(tmp_path)
    )


def test_redaction_detects_remaining_email_and_rejects_overwriting_input(spark, data):
    data_dir = data(announcements=feed({}, {"destinataire": {"email": "gone@x"}}))
    keys_df = spark.createDataFrame([("GONE@X",)], "email_key string")
    with pytest.raises(RuntimeError, match="message 1"):
        verify_redaction(read_feed(spark, data_dir, "announcements"), keys_df)
    with pytest.raises(ValueError, match="input"):
        announcement_feed_redaction(spark, data_dir, output=data_dir)
