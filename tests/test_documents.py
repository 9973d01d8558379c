"""Reading JSON documents. The broken ones are made up for the test."""

import json
import random

import pytest
from pyspark.sql import functions as F

from parcelloom.operators.documents import flatten_json, json_members
from parcelloom.plans.quality import loads
from parcelloom.sources.feeds import pickup_scans
from tests.support import executed_plan, feed, collect_sorted_rows

FIELDS = {"a": "a", "c": "b.c"}


@pytest.fixture
def documents(spark):
    return lambda *texts: spark.createDataFrame(
        [(text,) for text in texts], "doc string"
    )


def test_drops_documents_that_are_not_a_single_complete_object(documents):
    malformed = [
        None,
        "",
        "null",
        "5",
        '[{"a":1}]',
        '{"a":1',
        '{"a":1,"b":{"c":2}',
        '{"a":1}}',
    ]
    malformed += [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        "{'a':1}",
        '{"a":NaN}',
    ]
    malformed += [
        '{"b":{"c":1,},"a":1}',
        '{"a":1},"b":2',
        '{"a":1},"b":{}',
        '{"a":1},"b":null}} x',
    ]
    malformed += [
        '{"a":1},"complete":true} x',
        '{"a":1}},"x":{"y":1',
        '{}},"members":{"x":{"a":1}',
    ]
    assert flatten_json(documents(*malformed), "doc", FIELDS).collect() == []


def test_well_formed_flag_matches_strict_parser_on_fuzzed_documents(documents):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text, parse_constant=int), dict)
        except ValueError:
            return False

    def corrupt(text):
        offset = rng.randrange(len(text))
        noise = rng.choice(["", "'y'", "NaN", *'{}[]",:\\ 0x\t'])
        return text[:offset] + noise + text[offset + rng.randrange(4) :]

    rng = random.Random(0)
    valid_texts = [
        '{"a":"x\\n","z":[1,{"y":-2.5}],"b":{"c":10,"d":null}}',
        '{"b":[{"c":"y"}],"a":{"k":1}}',
    ]
    fuzzed_texts = {
        corrupt(text) for text in valid_texts * 1500 for text in (text, corrupt(text))
    }
    rows = flatten_json(
        documents(*fuzzed_texts), "doc", FIELDS, keep_malformed=True
    ).collect()
    assert [row.doc for row in rows if row.well_formed != is_json_object(row.doc)] == []


def test_parses_valid_edge_case_objects(documents):
    expected = {
        "{}": (None, None),
        ' {"a": 80000000053, "b": {"c": ""}}\n': ("80000000053", ""),
        '{"b": "text", "a": "kept"}': ("kept", None),
        '{"b": [{"c": 1}], "a": true}': ("true", None),
        '{"A": 1, "a": null, "b": {"C": 2}}': (None, None),
    }
    rows = flatten_json(documents(*expected), "doc", FIELDS).collect()
    assert {row.doc: (row.a, row.c) for row in rows} == expected


def test_filters_do_not_reparse_json(documents):
    flattened_df = flatten_json(
        documents('{"a":1,"b":{"c":2}}'), "doc", FIELDS, required=["a", "c"]
    )
    assert (
        executed_plan(flattened_df.filter(F.col("a") != F.col("c"))).count("from_json")
        == 1
    )


def test_json_members_recurses_into_objects_but_not_arrays(documents):
    text = json.dumps(
        {"a": {"b": {"c": None, "d": [{"hidden": 1}]}}, "e": 1.5, "f": {}}
    )
    assert collect_sorted_rows(json_members(documents(text), "doc")) == [
        ("a", "object"),
        ("a.b", "object"),
        ("a.b.c", "null"),
        ("a.b.d", "array"),
        ("e", "number"),
        ("f", "object"),
    ]


def test_pickup_scans_match_unicode_escaped_code(documents):
    scan = '{"code":"P\\u0045C","date":"2024-01-01 10:00:00","expedition":{"idExpedition":7}}'
    assert [row.id_expedition for row in pickup_scans(documents(scan)).collect()] == [
        "7"
    ]


@pytest.mark.parametrize(
    "load", [loads.announcement_load_quarantine, loads.tracking_events_load]
)
def test_loads_quarantine_documents_with_trailing_content(spark, data, tmp_path, load):
    timestamp = "2024-01-01 10:00:00"
    announcement = {
        "idExpedition": 1,
        "numeroExpedition": 1,
        "codeMarque": 1,
        "dateAnnonce": timestamp,
    }
    messages = feed(
        *[announcement | {"code": "PEC", "date": timestamp, "expedition": announcement}]
        * 3
    )
    messages[1]["doc"] += ',"lirem":"FR-1"'
    messages[2]["doc"] += ',"complete":true} junk'
    load(
        spark,
        data(announcements=messages, tracking_events=messages),
        output=str(tmp_path),
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "outcome=quarantined"))
    assert {(row.message_id, row.reason) for row in quarantined_df.collect()} == {
        (1, "malformed"),
        (2, "malformed"),
    }
