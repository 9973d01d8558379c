"""Paragraph-level detection of licence statements in documents."""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelloom.llm.corpus import bounded_sample
from parcelloom.llm.license_model import LicenseModel
from parcelloom.llm.license_texts import TEMPLATES, Template
from parcelloom.llm.workers import map_texts, sanitize_text

# A line ends a paragraph if it ends a sentence or is followed by a blank line. Other lines are
# treated as hard-wrapped, which is common in licence texts.
_LINE_END = re.compile(r"\n\s*")
_SENTENCE_ENDS = (".", "!", "?", "。")

_MAX_EXAMPLE_CHARS = 2000

_FINDING_FIELDS = {
    "start": ("bigint", pa.int64()),
    "end": ("bigint", pa.int64()),
    "family": ("string", pa.string()),
    "license": ("string", pa.string()),
    "probability": ("double", pa.float64()),
    "similarity": ("double", pa.float64()),
}


def paragraph_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield each paragraph's start and exclusive end offsets. Empty text yields one empty span."""
    start = line_start = 0
    for line_break in _LINE_END.finditer(text):
        line = text[line_start : line_break.start()].rstrip()
        if line.endswith(_SENTENCE_ENDS) or line_break[0].count("\n") > 1:
            yield start, line_start + len(line)
            start = line_break.end()
        line_start = line_break.end()
    yield start, len(text)


def train_license_model(
    docs: DataFrame,
    *,
    text: str = "text",
    templates: Sequence[Template] = TEMPLATES,
    sample_rows: int = 2000,
    **thresholds: float,
) -> LicenseModel:
    """Fit a `LicenseModel` using negative examples sampled from the corpus.

    Samples one line, truncated to 2,000 characters, from each of at most `sample_rows` documents.
    If `docs` is empty, the templates alone are enough to train the model.
    """
    lines = F.split("text", "\n")
    line = F.get(lines, F.pmod(F.hash("text"), F.size(lines)))
    sample = (
        bounded_sample(
            docs.select(sanitize_text(text).alias("text")), sample_rows, docs.count()
        )
        .select(F.substring(line, 1, _MAX_EXAMPLE_CHARS))
        .collect()
    )
    return LicenseModel(templates, sorted({row[0] for row in sample}), **thresholds)


def scan_licenses(
    docs: DataFrame, model: LicenseModel, *, text: str = "text"
) -> DataFrame:
    """Scan the full text and add a `licenses` array with one entry per licence per paragraph.

    Each entry holds the paragraph's `start` and exclusive `end` in code points, plus the `family`,
    `license`, `probability` and template `similarity` from `LicenseModel.classify`. Entries are
    ordered by sentence, then descending probability, then family. Null or empty text produces no
    entries. All input rows are preserved, including duplicates.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def scan_batch(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        spans = [
            (row, *span)
            for row, doc in enumerate(texts)
            for span in paragraph_spans(doc)
        ]
        findings = [[] for _ in texts]
        paragraphs = [texts[row][start:end] for row, start, end in spans]
        for paragraph_index, finding in broadcast_model.value.classify(paragraphs):
            row, start, end = spans[paragraph_index]
            findings[row].append((start, end, *finding))
        return pa.array(
            findings,
            pa.list_(
                pa.struct({name: types[1] for name, types in _FINDING_FIELDS.items()})
            ),
        )

    fields_ddl = ", ".join(
        f"{name}:{types[0]}" for name, types in _FINDING_FIELDS.items()
    )
    return docs.withColumn(
        "licenses", map_texts(scan_batch, f"array<struct<{fields_ddl}>>", text)
    )
