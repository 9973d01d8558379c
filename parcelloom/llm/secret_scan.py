"""Detect and redact credentials using a single automaton for all rules.

The combined automaton scans each byte once, regardless of the number of rules, and reports the rule
and end offset of each match. Small per-rule automata then run only around those rare offsets to
locate the start of the match and of its secret.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelloom.llm.automata import SEPARATOR, compile_automaton
from parcelloom.llm.corpus import unique_column_name
from parcelloom.llm.words import utf8_bytes
from parcelloom.llm.workers import map_texts


@dataclass(frozen=True)
class Rule:
    """A detection rule: a `context` pattern, then a `secret` pattern, then a literal `ending`.

    Matches of a rule are leftmost-longest and non-overlapping. A match whose secret has fewer than
    `min_length` characters is discarded, and scanning resumes after it. The reported span covers
    only the secret unless `with_context` extends it to include the context, which never counts
    towards `min_length`.
    """

    kind: str
    secret: str
    context: str = ""
    min_length: int = 1
    ending: str = ""
    with_context: bool = False

    @property
    def pattern(self) -> str:
        return f"(?:{self.context})(?:{self.secret}){re.escape(self.ending)}"


# Credential assignments, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        context=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# The base rules plus published formats for private keys, common service tokens and URL passwords.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"[A-Za-z0-9+/=]+(\s+[A-Za-z0-9+/=]+)*",
        context=r"BEGIN (RSA |EC |DSA |OPENSSH |ENCRYPTED )?PRIVATE KEY-----\s*",
        min_length=32,
    ),
    Rule(
        "service_token",
        r"(gh[pousr]_|xox[abprs]-|[rs]k_live_|AIza)[\w-]+",
        min_length=24,
    ),
    Rule("web_token", r"eyJ[\w-]+\.[\w-]+\.[\w-]+", min_length=32),
    Rule("url_password", r"[\w.~%!$&*+=-]+", context=r"://[\w.%-]+:", ending="@"),
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class _SpanLocator:
    """Resolves one rule's match end offsets in a text to the byte spans of its secrets."""

    def __init__(self, rule: Rule):
        self.ending_bytes = len(rule.ending.encode())
        self.whole = compile_automaton([rule.pattern])
        self.beginnings = compile_automaton(
            [rule.pattern], anywhere=True, backwards=True
        )
        self.context = compile_automaton([rule.context])
        self.secret = compile_automaton([rule.secret], backwards=True)
        if self.secret.accepts[self.secret.start]:
            raise ValueError(f"the secret of rule {rule.kind!r} may be empty")

    def _starts(self, text: memoryview, ends: list[int]) -> list[int]:
        """Find match starts by scanning backwards from each end while a match is still possible.

        Each byte is read at most once.
        """
        automaton = self.beginnings
        starts = []
        pos = len(text)
        for end in reversed(ends):
            if end > pos:
                continue
            state = automaton.start
            for pos in reversed(range(end)):
                state = automaton.step(state, text[pos])
                if automaton.accepts[state]:
                    starts.append(pos)
                if state == automaton.start:
                    break
        return starts[::-1]

    def spans(
        self, text: memoryview, ends: list[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the (match start, secret start, secret end) byte offsets of each match."""
        cursor = 0
        for start in self._starts(text, ends):
            if start >= cursor:
                cursor = start + max(self.whole.match_lengths(text[start:]))
                end = cursor - self.ending_bytes
                match = text[start:end]
                context_lens = set(self.context.match_lengths(match))
                secret_lens = self.secret.match_lengths(match[::-1])
                yield start, end - next(
                    n for n in secret_lens if len(match) - n in context_lens
                ), end


def _to_code_point_offsets(text: np.ndarray, byte_offsets: set[int]) -> dict[int, int]:
    """Map byte offsets in a UTF-8 text to code point offsets."""
    bounds = sorted(byte_offsets | {0})
    char_counts = (
        int(np.count_nonzero(text[a:b] & 0xC0 != 0x80)) for a, b in pairwise(bounds)
    )
    return dict(zip(bounds, accumulate(char_counts, initial=0)))


class SecretScanner:
    """A compiled rule set. Its size is bounded by the automata's state limit."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.locators = [_SpanLocator(rule) for rule in rules]
        self.automaton = compile_automaton(
            [rule.pattern for rule in rules], anywhere=True
        )

    def _locate(
        self, text: np.ndarray, ends: np.ndarray, rule_masks: np.ndarray
    ) -> list[tuple[str, int, int]]:
        byte_spans = [
            (rule, span)
            for bit, (rule, locator) in enumerate(zip(self.rules, self.locators))
            for span in locator.spans(
                memoryview(text), ends[rule_masks & 1 << bit != 0].tolist()
            )
        ]
        char_offsets = _to_code_point_offsets(
            text, {pos for _, span in byte_spans for pos in span}
        )
        spans = [
            (
                rule.kind,
                char_offsets[match_start if rule.with_context else start],
                char_offsets[end],
            )
            for rule, (match_start, start, end) in byte_spans
            if char_offsets[end] - char_offsets[start] >= rule.min_length
        ]
        return sorted(spans, key=lambda span: span[1])

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return the (kind, start, end) of every secret in each text."""
        data, offsets = utf8_bytes(texts, SEPARATOR)
        ends, rule_masks = self.automaton.match_ends(data)
        bounds = np.searchsorted(ends, offsets)
        spans_by_row = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(np.diff(bounds)):
            text = data[offsets[row] : offsets[row + 1]]
            row_slice = slice(bounds[row], bounds[row + 1])
            spans_by_row[row] = self._locate(
                text, ends[row_slice] - offsets[row], rule_masks[row_slice]
            )
        return spans_by_row


_get_scanner = lru_cache(maxsize=4)(SecretScanner)


def find_secrets(
    docs: DataFrame, *, text: str = "text", rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of each secret in the full text.

    Offsets are zero-based code point positions and `end` is exclusive. Spans are sorted by start,
    then by rule order, and spans from different rules may overlap. Null or empty text has no spans.
    Each input row produces one output row, including duplicates.
    """
    scanner_bc = docs.sparkSession.sparkContext.broadcast(_get_scanner(tuple(rules)))
    spans = map_texts(
        lambda texts: pa.array(scanner_bc.value.scan(texts), _SPANS_TYPE),
        "array<struct<kind:string, start:bigint, end:bigint>>",
        text,
    )
    return docs.withColumn("secrets", spans)


def _redact_spans(
    text: str, spans: list[tuple[str, int, int]], placeholder: str
) -> str:
    unredacted_parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            unredacted_parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return placeholder.join([*unredacted_parts, text[cursor:]])


def redact_secrets(
    docs: DataFrame,
    *,
    text: str = "text",
    rules: Sequence[Rule] = DEFAULT_RULES,
    placeholder: str = "[REDACTED]",
    length: str | None = None,
) -> DataFrame:
    """Replace each span from `find_secrets` with `placeholder`, merging overlapping spans.

    `length` optionally names a character count column to update for redacted texts. All rows and
    columns are preserved. Rows without secrets, including those with null text, are unchanged.
    """
    scanner_bc = docs.sparkSession.sparkContext.broadcast(_get_scanner(tuple(rules)))

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_texts = [
            _redact_spans(value.as_py(), spans, placeholder) if spans else None
            for value, spans in zip(texts, scanner_bc.value.scan(texts))
        ]
        return pa.array(redacted_texts, pa.string())

    redacted_col = unique_column_name(docs, "changed")
    updates = {text: F.coalesce(redacted_col, text)}
    if length:
        updates[length] = F.coalesce(F.length(redacted_col), length)
    redacted = docs.withColumn(redacted_col, map_texts(redact_batch, "string", text))
    return redacted.withColumns(updates).drop(redacted_col)
