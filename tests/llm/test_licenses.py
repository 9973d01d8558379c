"""Tests for license detection, including wordings absent from the classifier's training data."""

import numpy as np
import pytest

from parcelloom.llm.license_model import LicenseModel, SoftmaxRegression
from parcelloom.llm.license_texts import TEMPLATES, Template
from parcelloom.llm.licenses import paragraph_spans, scan_licenses, train_license_model
from parcelloom.llm.queries import document_licenses
from tests.llm.corpus import (
    documents,
    generate_text,
    query_corpus,
    with_conflicting_columns,
    write_corpus,
)

# The projects, companies and people are fictional.
LICENSE_STATEMENTS = {
    "Widgetry is released under the terms of the MIT license.": ("MIT", "MIT"),
    "Copyright 2020 Acme Ltd. ALL RIGHTS RESERVED": ("Proprietary", "Proprietary"),
    "Our code is licensed under Apache License 2.0, see the file.": (
        "Apache",
        "Apache-2.0",
    ),
    "// SPDX-License-Identifier: BSD-3-Clause": ("BSD", "BSD-3-Clause"),
    "You may copy it under the GNU General Public License version 2.": (
        "GPL",
        "GPL-2.0",
    ),
    "This library is under the GNU Lesser General Public License.": ("LGPL", "LGPL"),
    "Photo by Ann, CC BY-NC-SA 4.0": ("CC-BY-NC", "CC-BY-NC-SA-4.0"),
    "The tables are licensed under CC BY 4.0 by their authors.": ("CC-BY", "CC-BY-4.0"),
    "© Exemple, tous droits réservés": ("Proprietary", "Proprietary"),
    "Licensed under the Frobnitz Shared Source License, Version 2.0.": (
        "unknown",
        None,
    ),
    "Released under the Acme Public License.": ("unknown", None),
}
NON_LICENSE_TEXTS = [
    "He lost his license last year.",
    "The other day we went under the bridge with the general.",
    "All seats are reserved for members.",
    "Version 3 of the plan was released on Monday.",
    "Sie kommt mit.",
    "",
]


@pytest.fixture(scope="module")
def model():
    lines = [generate_text(n, n % 60) for n in range(300)]
    return LicenseModel(TEMPLATES, [*lines, "All rights reserved."])


def predict_paragraph_licenses(model, paragraphs):
    """Map each matching paragraph to its (family, license), asserting at most one match each."""
    predictions = [
        (paragraphs[index], finding[:2])
        for index, finding in model.classify(paragraphs)
    ]
    assert predictions == list(dict(predictions).items())
    return dict(predictions)


def test_classifies_unseen_wordings_unknown_licenses_and_hard_negatives(model):
    paragraphs = [
        *LICENSE_STATEMENTS,
        *NON_LICENSE_TEXTS,
        *[generate_text(("new", n)) for n in range(200)],
    ]
    assert predict_paragraph_licenses(model, paragraphs) == LICENSE_STATEMENTS


def test_detects_every_template_embedded_in_other_text(model):
    paragraphs = [
        f"{generate_text(n, 20)}. {t.text} {generate_text(-n, 9)}"
        for n, t in enumerate(TEMPLATES)
    ]
    actual = predict_paragraph_licenses(model, paragraphs)
    assert [actual.get(text, [None])[0] for text in paragraphs] == [
        t.family for t in TEMPLATES
    ]


@pytest.mark.parametrize(
    "paragraph, licenses",
    [
        (
            "All rights reserved. Licensed under the Apache 2.0 License.",
            "Apache-2.0 Proprietary",
        ),
        (
            "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: GPL-3.0",
            "GPL-3.0 MIT",
        ),
        (
            "Licensed under the Apache License, Version 2.0 or the MIT License.",
            "Apache-2.0 MIT",
        ),
        (
            "Released under the MIT License. Icons are licensed under CC BY 4.0.",
            "CC-BY-4.0 MIT",
        ),
        (
            "Licensed under GPLv2. The tools are licensed under GPLv3.",
            "GPL-2.0 GPL-3.0",
        ),
        (
            "Released under the ISC License. Yes, it is licensed under the ISC License!",
            "ISC",
        ),
    ],
)
def test_reports_each_license_once_per_paragraph(model, paragraph, licenses):
    assert (
        sorted(finding[1] for _, finding in model.classify([paragraph]))
        == licenses.split()
    )


def test_detects_each_unknown_license_alongside_known_licenses(model):
    # Both license names are fictional.
    acme = "Released under the Acme Public License."
    frobnitz = "Licensed under the Frobnitz Shared Source License, Version 2.0."
    expected = {
        f"All rights reserved. {acme}": ["Proprietary", "unknown"],
        f"{acme} {frobnitz}": ["unknown", "unknown"],
        f"{acme} Released under the MIT License. {frobnitz}": [
            "unknown",
            "MIT",
            "unknown",
        ],
        f"{acme} {acme}": ["unknown"],
    }
    actual = {
        text: [finding[0] for _, finding in model.classify([text])] for text in expected
    }
    assert actual == expected


def test_scattered_keywords_do_not_match_a_known_family(model):
    sentences = [
        "The general public came",
        "A gnu ran",
        "He is licensed under a public license",
    ]
    findings = model.classify([f". {generate_text(0, 300)}. ".join(sentences)])
    assert {finding[0] for _, finding in findings} <= {"unknown"}


def test_custom_template_matches_respect_min_similarity():
    template = Template(
        "House", "House-1", "Shared within the guild hall by leave of the wardens."
    )
    paragraphs = [template.text, "Shared within the guild hall."]
    for similarity, expected in ((0.1, paragraphs), (0.9, paragraphs[:1])):
        model = LicenseModel([*TEMPLATES[:5], template], [], min_similarity=similarity)
        assert predict_paragraph_licenses(model, paragraphs) == dict.fromkeys(
            expected, ("House", "House-1")
        )


def test_calibration_corrects_overconfident_model():
    features = np.arange(1000), np.arange(1000) % 2
    regression = SoftmaxRegression(classes=2, width=2)
    regression.fit(features, features[1])
    regression.calibrate(features, features[1] ^ (np.arange(1000) < 100))
    odds = np.exp(np.diff(regression.logits(features, 1000), axis=0))[0, 1]
    assert odds / (1 + odds) == pytest.approx(0.9, abs=0.02)


def test_keeps_wrapped_lines_in_one_paragraph():
    text = "One.\r\nTwo goes\non here!\nA title\n \nLast"
    paragraphs = [text[start:end] for start, end in paragraph_spans(text)]
    assert paragraphs == ["One.", "Two goes\non here!", "A title", "Last"]


def test_handles_edge_case_rows(spark):
    notice = "Released under\nthe MIT License."
    texts = [
        None,
        "",
        f"É😀.\n{notice}\nAll rights reserved.",
        "Word.\n" * 200_000 + notice,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *[(None, notice)] * 2])
    )
    scanned_df = scan_licenses(docs_df, train_license_model(docs_df))
    assert scanned_df.columns == docs_df.columns
    rows = scanned_df.orderBy("doc_id").collect()
    assert [[entry[:3] for entry in row.licenses] for row in rows] == [
        [(0, 31, "MIT")],
        [(0, 31, "MIT")],
        [],
        [],
        [(4, 35, "MIT"), (36, 56, "Proprietary")],
        [(1_200_000, 1_200_031, "MIT")],
    ]


def test_document_licenses_matches_notices_in_sample_data(spark, large_dir):
    phrases = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public License",
        "MIT": "MIT License",
        "Proprietary": "All rights reserved",
    }
    expected = {
        doc_id: ",".join(family for family, phrase in phrases.items() if phrase in text)
        for doc_id, text in query_corpus(
            large_dir, "SELECT doc_id, text FROM documents"
        )
    }
    actual_df = document_licenses(spark, large_dir).select("doc_id", "families")
    assert dict(actual_df.collect()) == expected
    assert set(expected.values()) >= phrases.keys()


def test_handles_empty_table(spark, tmp_path):
    assert document_licenses(spark, write_corpus(tmp_path)).collect() == []
