"""Test that the license scan identifies families and versions in unseen wording and ignores unrelated text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector

from farehouse.llm.licenses import fit_calibration, scan_licenses, train_license_model
from farehouse.llm.tables import read_documents
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    make_documents,
    sort_rows,
    random_text,
)

# These license statements are test data; none of them applies to this code.
WRAPPED_HEADER = """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version."""

LICENSE_STATEMENTS = {
    "Our code may be used as the MIT license allows.": ("MIT", "MIT"),
    "ALL OF THIS IS COVERED BY THE APACHE LICENSE, VERSION 2.0": (
        "Apache",
        "Apache-2.0",
    ),
    "We chose the GNU General Public License, version 2, for the tool.": (
        "GPL",
        "GPL-2.0",
    ),
    "// SPDX-License-Identifier: AGPL-3.0-only": ("AGPL", "AGPL-3.0"),
    WRAPPED_HEADER: ("LGPL", "LGPL-2.1"),
    "Photo shared under CC BY-SA 3.0.": ("CC-BY-SA", "CC-BY-SA-3.0"),
    "Photo shared under CC BY-NC-ND 4.0.": ("CC-BY-NC-ND", "CC-BY-NC-ND-4.0"),
    "Article under a Creative Commons Attribution 4.0 International License.": (
        "CC-BY",
        "CC-BY-4.0",
    ),
    "Use is governed by the BSD 3-Clause License.": ("BSD", "BSD-3-Clause"),
    "© 2021 Example Ltd. All Rights Reserved.": ("proprietary", "proprietary"),
}

OTHER_TEXTS = [
    "Her fishing license expired, so the rights to the pond were reserved for others.",
    "Licensed under the Frobnicator Community License, Version 7.",
    "Wir fahren mit dem Zug zum Apache Canyon.",
    "The general told the public that version 3 was free.",
]

# License statements used in the sample corpus.
CORPUS_LINES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "All rights reserved.": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark, city_dir):
    return train_license_model(read_documents(spark, city_dir))


def run_license_scan(spark, model, texts) -> list:
    return (
        scan_licenses(make_documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


def test_calibration_recovers_temperature_and_unknown_class_bias(spark):
    rng = np.random.default_rng(0)
    logits = 2 * rng.normal(size=(3_000, 3))
    labels = (logits / 1.25 + [1.0, 0, 0] + rng.gumbel(size=logits.shape)).argmax(
        axis=1
    )
    df = spark.createDataFrame(pa.table({"label": labels, "logits": logits.tolist()}))
    assert fit_calibration(
        df.withColumn("rawPrediction", array_to_vector(df.logits))
    ) == (1.25, 1.0)


def test_detects_family_version_and_paragraph_for_unseen_wording(spark, model):
    rows = run_license_scan(
        spark,
        model,
        [
            f"{random_text(1, 30)}.\n{text}\n\n{random_text(2, 30)}"
            for text in LICENSE_STATEMENTS
        ],
    )
    actual = [
        [(f.paragraph, f.family, f.identifier) for f in row.findings if f.confirmed]
        for row in rows
    ]
    assert actual == [[(1, *expected)] for expected in LICENSE_STATEMENTS.values()]


def test_unlisted_licenses_and_legal_sounding_text_are_unknown(spark, model):
    assert [row.license for row in run_license_scan(spark, model, OTHER_TEXTS)] == [
        "unknown"
    ] * len(OTHER_TEXTS)


def test_license_at_end_of_long_text_takes_precedence_over_all_rights_reserved(
    spark, model
):
    (row,) = run_license_scan(
        spark,
        model,
        [
            f"All rights reserved.\n{random_text(3, 50_000)}\n\nReleased under the ISC License."
        ],
    )
    assert (row.license, row.families) == ("ISC", ["proprietary", "ISC"])


def test_detects_all_corpus_licenses_without_python_udfs(spark, city_dir, model):
    docs = read_documents(spark, city_dir)
    result = scan_licenses(docs, model)
    assert_no_python_udfs(result)
    for row in result.join(docs, "doc_id").collect():
        expected_families = {
            family for line, family in CORPUS_LINES.items() if line in row.text
        }
        assert expected_families <= set(row.families)
        assert (
            not row.families
            or "licens" in row.text.lower()
            or "reserved" in row.text.lower()
        )


def test_handles_edge_case_rows_and_empty_corpus(spark):
    model = train_license_model(make_documents(spark, []))
    licensed_rows = [
        (None, "Released under the MIT License."),
        (9008, "MIT License"),
        (1, "MIT License"),
        (1, "MIT License"),
    ]
    actual = (
        scan_licenses(make_documents(spark, EDGE_CASE_ROWS + licensed_rows), model)
        .select("doc_id", "license")
        .collect()
    )
    expected = [(doc_id, "unknown") for doc_id, _ in EDGE_CASE_ROWS] + [
        (doc_id, "MIT") for doc_id, _ in licensed_rows
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert scan_licenses(make_documents(spark, []), model).collect() == []
