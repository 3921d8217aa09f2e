import re

import pytest

from crosstown.llm import queries
from crosstown.llm.licenses import fit_license_model, scan_licenses
from tests.helpers import assert_rows, physical_plan, table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)

# Synthetic notices and hard negatives, none of which appears verbatim in the training data.
HELD_OUT_NOTICES = {
    "# Copyright 2031 Example Corp. Licensed under the Apache License, Version 2.0": "Apache",
    "This project is made available under the MIT license; see the file COPYING.": "MIT",
    "Our parser comes under the BSD 3-Clause License.": "BSD",
    "You may share it under the GNU General Public License, either version 2 or any later one.": "GPL",
    "The codec is covered by the GNU Lesser General Public License 2.1": "LGPL",
    "Server code: GNU Affero General Public License v3": "AGPL",
    "These files fall under the Mozilla Public License 2.0.": "MPL",
    "Photo by A. Person, CC BY 4.0": "CC-BY",
    "Map data under CC BY-SA 4.0.": "CC-BY-SA",
    "Slides: CC BY-NC-SA 4.0": "CC-BY-NC",
    "© 2031 Example Press. ALL RIGHTS RESERVED.": "proprietary",
    "She renewed her fishing license at the town hall.": "unknown",
    "He studied at MIT and was released from the army in May.": "unknown",
    "The general told the public that all rights would be respected.": "unknown",
    "Version 2.0 of the software is free of bugs.": "unknown",
}
LICENSE_BY_LINE = {
    "licensed under cc by nc 4 0": "CC-BY-NC",
    "under the gnu general public license version 3": "GPL",
    "licensed under the apache license version 2 0": "Apache",
    "released under the mit license": "MIT",
    "all rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = (
        [" ".join(random_words(n, 30)) for n in range(200)]
        + EDGE_CASE_TEXTS
        + ["Released under the MIT License."] * 50
    )
    return fit_license_model(with_conflicting_columns(documents(spark, texts)))


def test_classifies_held_out_notices_and_hard_negatives(spark, model):
    assert_rows(
        scan_licenses(documents(spark, list(HELD_OUT_NOTICES)), model).select(
            "text", "license"
        ),
        HELD_OUT_NOTICES.items(),
    )


def test_scans_every_paragraph_of_long_text(spark, model):
    paragraphs = [
        "MIT License",
        *random_words("long", 50_000),
        "All rights reserved.",
        "reserved, rights, proprietary",
    ]
    (row,) = scan_licenses(
        documents(spark, ["\n".join(paragraphs)]), model, min_probability=0.001
    ).collect()
    assert row.licenses == ["MIT", "proprietary"]
    assert {finding.paragraph: finding.confirmed for finding in row.findings} == {
        0: True,
        50_001: True,
        50_002: False,
    }
    assert all(0.8 < finding.probability < 1 for finding in row.findings[:2])


def test_scans_edge_case_rows_without_shuffle_or_python_udf(spark, model):
    docs = [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (3, "one")]
    scanned_df = scan_licenses(
        with_conflicting_columns(documents(spark, docs)).selectExpr(
            "*", "1 AS license"
        ),
        model,
    )
    assert_rows(
        scanned_df, [(*row, *CONFLICTING_COLUMNS, "unknown", [], []) for row in docs]
    )
    assert not re.search("Python|Arrow|UDF|Exchange", physical_plan(scanned_df))


def test_custom_templates_and_empty_table(spark):
    custom_model = fit_license_model(
        documents(spark, []), {"house": ["Example House Licence, edition nine"]}
    )
    assert scan_licenses(documents(spark, []), custom_model).count() == 0
    docs_df = documents(
        spark, ["Under the Example House\nLicence, edition nine.\n\nHello."]
    )
    assert (
        scan_licenses(docs_df, custom_model, separator=r"\n\s*\n")
        .first()
        .findings[0]
        .similarity
        == 1
    )


def test_document_licenses_query_detects_all_intact_notices(spark, data_dir):
    detected = {
        row.doc_id: set(row.licenses)
        for row in queries.document_licenses(spark, data_dir).collect()
    }
    for row in table(data_dir, "documents"):
        lines = [
            f" {' '.join(re.findall(r'[^\W_]+', line))} "
            for line in (row["text"] or "").lower().split("\n")
        ]
        exact_matches = {
            family
            for notice, family in LICENSE_BY_LINE.items()
            for line in lines
            if f" {notice} " in line
        }
        assert exact_matches <= detected[row["doc_id"]]
        # Any extra detection must come from a notice that was corrupted in a copy of a document.
        assert exact_matches == detected[row["doc_id"]] or re.search(
            "licens|rights|by nc", "".join(lines)
        )
