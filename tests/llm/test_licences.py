"""Test licence detection on synthetic notices held out from the classifier's training data."""

import numpy as np
import pytest

from gustline.llm.licences import fit_licence_model, split_paragraphs, scan_licences
from gustline.llm.logistic import (
    SparseBinaryMatrix,
    calibrate_weights,
    fit_weights,
    predict_probabilities,
)
from gustline.llm.queries import document_licences, read_table
from tests.llm.corpus import (
    TextGenerator,
    collect_sorted_by_id,
    make_numbered_documents,
)
from tests.support import data_dir, to_sorted_tuples

HELD_OUT = [
    (
        "MIT",
        "This project is released under the MIT licence, see the file for details.",
    ),
    ("MIT", "// SPDX-License-Identifier: MIT"),
    (
        "Apache",
        "Copyright Example Ltd. All rights reserved. Licensed under the Apache License.",
    ),
    (
        "BSD",
        "Our code is licensed under the BSD 3-Clause License and comes with no warranty.",
    ),
    (
        "GPL",
        "# This tool is distributed under the terms of the GNU General\n# Public License.",
    ),
    (
        "LGPL",
        "The library is licensed under the GNU Lesser General Public License, version 2.1.",
    ),
    ("AGPL", "RELEASED UNDER THE GNU AFFERO GENERAL PUBLIC LICENSE"),
    ("MPL", "These files are licensed under the Mozilla Public License 2.0."),
    ("CC-BY", "Photo by A. Nobody, licensed under CC BY 4.0."),
    (
        "CC-BY-SA",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    ("CC-BY-NC", "Slides licensed under CC BY-NC-SA 3.0."),
    (
        "public-domain",
        "This is free and unencumbered software released into the public domain!",
    ),
    ("proprietary", "© 2031 Example Press, all rights reserved worldwide."),
    ("unknown", "This work is licensed under a Frobnitz Community License."),
    ("unknown", "Licensed under the Academic Free License version 3.0."),
    ("none", "She renewed her fishing license and reserved a table for all."),
    ("none", "Er kam mit der Bahn, the MIT campus being near."),
    ("none", "The Apache helicopter was shown to the general public."),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(read_table(spark, data_dir("sf0.01"), "documents"), 500)


def test_classifies_held_out_notices_by_licence_family(spark, model):
    generator = TextGenerator(21)
    texts = [
        f"{generator.text(40)}.\n{text}\n\n{generator.text(40)}" for _, text in HELD_OUT
    ]
    rows = collect_sorted_by_id(
        scan_licences(make_numbered_documents(spark, texts), model)
    )
    assert [(row.licence, text) for row, (_, text) in zip(rows, HELD_OUT)] == HELD_OUT
    for row, (family, text) in zip(rows, HELD_OUT):
        assert [row.text[n.start : n.end] for n in row.notices] == [text] * (
            family != "none"
        )


def test_licence_grant_anywhere_overrides_all_rights_reserved(spark, model):
    long_text = f"All rights reserved.\n{TextGenerator(22).text(80_000)} released under the MIT License."
    rows = collect_sorted_by_id(
        scan_licences(make_numbered_documents(spark, [long_text, None, ""]), model)
    )
    expected = [("MIT", ["proprietary", "MIT"]), ("none", []), ("none", [])]
    assert [(row.licence, row.families) for row in rows] == expected


def test_prediction_without_template_match_is_unknown(spark, model):
    fragment = "Permission is hereby granted, free of charge, to any person obtaining"
    docs = make_numbered_documents(spark, [fragment])
    assert scan_licences(docs, model).first().licence == "unknown"
    assert scan_licences(docs, model, min_similarity=0.4).first().licence == "MIT"


def test_detects_all_document_notices_without_false_positives(spark):
    input_dir = data_dir("sf0.01")
    mention_expr = (
        "regexp_extract(text, 'MIT L|Apache|GNU|CC BY-NC|All rights', 0) AS mention"
    )
    docs = read_table(spark, input_dir, "documents").selectExpr("doc_id", mention_expr)
    result_df = document_licences(spark, input_dir).join(docs, "doc_id")
    assert dict(set(to_sorted_tuples(result_df, "licence", "mention"))) == {
        "MIT": "MIT L",
        "Apache": "Apache",
        "GPL": "GNU",
        "CC-BY-NC": "CC BY-NC",
        "proprietary": "All rights",
        "none": "",
    }
    assert result_df.select("licence", "mention").distinct().count() == 6


def test_wrapped_lines_are_one_paragraph():
    assert split_paragraphs("a\nb.\nc\n\nd!\r\ne") == ["a\nb.", "c", "\nd!\r", "e"]


def test_calibrated_probabilities_match_held_out_rates():
    # Each row has one feature, which matches the label in all training rows and 80% of held-out rows.
    feature = np.arange(1000) % 2
    matrix = SparseBinaryMatrix(1000, np.arange(1000), feature)
    weights = fit_weights(matrix, feature, n_classes=2, n_features=2)
    assert predict_probabilities(matrix, weights).max(axis=0).min() > 0.99
    noisy_labels = np.where(np.arange(1000) < 200, 1 - feature, feature)
    probabilities = predict_probabilities(
        matrix, calibrate_weights(weights, matrix, noisy_labels, shifted=1)
    )
    assert probabilities.max(axis=0) == pytest.approx(0.8, abs=0.02)
