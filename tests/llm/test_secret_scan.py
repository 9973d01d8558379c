"""Tests for automata and secret scanning against Python's `re` engine. All credentials are fake."""

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelloom.llm.automata import SEPARATOR, compile_automaton
from parcelloom.llm.queries import document_secrets
from parcelloom.llm.secret_scan import (
    DEFAULT_RULES,
    Rule,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import (
    documents,
    query_corpus,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows

REFERENCE_RULES = {
    "assign": (
        r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}

patterns = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", ".", "(?i:C)"]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "({}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{0,2}", "{2,}"]),
        ),
    ),
    max_leaves=4,
)


def plain_spans(text, group=1):
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_report(doc_id, text):
    spans = plain_spans(text, group=0)
    serialized = ",".join(":".join(map(str, span)) for span in spans)
    counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
    return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(DEFAULT_RULES)


@given(patterns, st.text("abc", max_size=7))
def test_automaton_matches_regex_in_both_directions(pattern, text):
    lengths = range(len(text) + 1)
    forward, backward = (
        compile_automaton([pattern], backwards=reverse) for reverse in (False, True)
    )
    assert list(forward.match_lengths(text.encode())) == [
        n for n in lengths if re.fullmatch(pattern, text[:n])
    ]
    assert list(backward.match_lengths(text.encode()[::-1])) == [
        n for n in lengths if re.fullmatch(pattern, text[len(text) - n :])
    ]


@given(
    patterns.filter(lambda pattern: not re.fullmatch(pattern, "")),
    st.text("abc", max_size=9),
)
def test_any_rule_finds_leftmost_longest_matches(pattern, text):
    expected, last_end = [], 0
    for start in range(len(text)):
        ends = [
            n
            for n in range(len(text), start, -1)
            if re.fullmatch(pattern, text[start:n])
        ]
        if ends and start >= last_end:
            expected.append(("any", start, last_end := ends[0]))
    assert (
        SecretScanner([Rule("any", pattern)]).scan(pa.array([text, text]))
        == [expected] * 2
    )


def test_automata_are_minimal():
    assert len(compile_automaton(["(a|b)*abb"]).table) == 5
    assert (
        len(compile_automaton(["a+a*|aa+|a"]).table)
        == len(compile_automaton(["a+"]).table)
        == 3
    )


def test_scan_is_correct_when_lane_states_never_converge():
    automaton = compile_automaton(["x(aaa)*b"], anywhere=True)
    data, state = b"x" + b"a" * 3000 + b"b" + SEPARATOR, automaton.start
    expected = [state := automaton.step(state, byte) for byte in data]
    assert automaton.scan(np.frombuffer(data, np.uint8)).tolist() == expected


@pytest.mark.parametrize("window", [1, 127, 128, 1000])
def test_finds_matches_across_window_boundaries(window):
    automaton = compile_automaton(["x(aaa)*b", "ab"], anywhere=True)
    data = np.frombuffer(b"x" + b"a" * 300 + b"b xab xb", np.uint8)
    ends, pattern_masks = automaton.match_ends(data, window)
    assert (ends.tolist(), pattern_masks.tolist()) == (
        [302, 306, 309],
        [0b11, 0b10, 0b01],
    )


def test_peak_memory_is_bounded_for_long_text(scanner):
    size = 32_000_000
    texts = pa.array(["é  " * (size // 4) + "token=" + "Z" * 12])
    tracemalloc.start()
    spans = scanner.scan(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert spans == [[("assign", 24_000_006, 24_000_018)]] and peak < 3 * size


@pytest.mark.parametrize("pattern", [r"^a", r"a\b", r"(a)\1", r"a(?=b)", r"a+?", r"a*"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        SecretScanner([Rule("bad", pattern)])


def test_base_rule_spans_match_reference_on_random_texts(scanner):
    parts = "token PassWord passwd ſecret secret api_key APIKEY AKIA Q7Q7Q7Q7".split()
    parts += [
        "=",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "é",
        "😀",
        "-",
        "0123abcd",
        "deadbeef",
        "f",
        "xyz",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(4000)]
    spans_per_text = scanner.scan(pa.array(texts))
    actual = [
        [span for span in spans if span[0] in REFERENCE_RULES]
        for spans in spans_per_text
    ]
    assert actual == list(map(plain_spans, texts))
    assert {span[0] for spans in actual for span in spans} == REFERENCE_RULES.keys()


def test_match_below_min_length_still_consumes_input(scanner):
    texts = [
        "token=secret: " + "Z" * 20,
        "secret: " + "Z" * 12,
        "secret: " + "Z" * 11,
        "Z",
    ]
    assert scanner.scan(pa.array(texts)) == [[], [("assign", 8, 20)], [], []]


@pytest.mark.parametrize(
    "kind, before, secret, after",
    [
        (
            "private_key",
            "-----BEGIN RSA PRIVATE KEY-----\n",
            "MadeUp+\n" * 6 + "x==",
            "\n-----END",
        ),
        ("service_token", "use ", "ghp_" + "MadeUp" * 6, " here"),
        ("web_token", "Bearer ", "eyJMadeUpHeader.MadeUpClaims.MadeUpSignature", ","),
        (
            "url_password",
            "db://ann:",
            "made-up",
            "@db.example:5432/x or http://db.example:8080/",
        ),
    ],
)
def test_detects_private_keys_tokens_and_url_passwords(
    scanner, kind, before, secret, after
):
    spans = scanner.scan(pa.array([before + secret + after]))
    assert spans == [[(kind, len(before), len(before + secret))]]


def test_document_secrets_matches_regex_reference(spark, sample_dir):
    rows = query_corpus(sample_dir, "SELECT doc_id, text FROM documents")
    assert collect_sorted_rows(document_secrets(spark, sample_dir)) == sorted(
        reference_report(*r) for r in rows
    )


def test_document_secrets_handles_null_empty_long_and_duplicate_rows(spark, tmp_path):
    overlapping = "é😀 token = '" + "ab12" * 5 + "'"
    rows = [
        (1, None),
        (2, ""),
        (3, overlapping),
        (3, overlapping),
        (4, "é " * 10**6 + overlapping),
        (5, "f" * 200_000),
    ]
    result = document_secrets(spark, write_corpus(tmp_path, documents=rows))
    assert collect_sorted_rows(result) == [reference_report(*row) for row in rows]
    assert result.filter("doc_id = 3").first().spans == "assign:3:32,hex:12:32"


def test_reports_full_assignment_span_but_applies_min_length_to_value(spark, tmp_path):
    texts = [
        'é API_KEY": "AKIA' + "Q" * 14 + '"',
        "password = " + "Z" * 11,
        "db://ann:made-up@db",
    ]
    result = document_secrets(spark, write_corpus(tmp_path, documents=enumerate(texts)))
    expected_spans = "assign:2:31,access:13:31"
    digest, empty_digest = (
        hashlib.sha256(spans.encode()).hexdigest() for spans in (expected_spans, "")
    )
    assert collect_sorted_rows(result) == [
        (0, 1, 1, 0, digest, expected_spans),
        (1, 0, 0, 0, empty_digest, ""),
        (2, 0, 0, 0, empty_digest, "url_password:9:16"),
    ]


def test_redaction_removes_all_secrets_and_preserves_other_data(spark):
    texts = [None, "", "plain", "é token=XY" + "ab12" * 5 + "Z, then AKIA" + "Q" * 16]
    docs = with_conflicting_columns(documents(spark, enumerate(texts))).withColumn(
        "chars", F.lit(-1)
    )
    redacted = redact_secrets(docs, length="chars")
    assert redacted.dtypes == docs.dtypes
    assert [
        row[1:]
        for row in collect_sorted_rows(
            redacted.select("doc_id", "text", "chars", "changed")
        )
    ] == [
        *[(text, -1, "kept") for text in texts[:3]],
        ("é token=[REDACTED], then [REDACTED]", 35, "kept"),
    ]
    assert collect_sorted_rows(find_secrets(redacted).select("secrets")) == [([],)] * 4


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert document_secrets(spark, write_corpus(tmp_path)).collect() == []
