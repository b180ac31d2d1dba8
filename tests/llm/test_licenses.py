"""Tests for license detection on synthetic notices worded differently from the training data."""

import random

from forumweave.llm.licenses import scan_licenses
from tests.llm.corpora import (
    make_corpus,
    sorted_rows,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

NOTICES = {
    "The code in this folder comes under the MIT license.": "MIT",
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this "
    "software and associated\ndocumentation files, to deal in it without restriction.": "MIT",
    "We offer it to you under the APACHE LICENSE, VERSION 2.0.": "Apache",
    "Copying is allowed under version 2 of the GNU General Public License.": "GPL",
    "The library comes under the GNU Lesser General Public License 2.1.": "LGPL",
    "Our server is covered by the GNU Affero General Public License.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Photo by Ann Example, CC BY-SA 3.0.": "CC-BY-SA",
    "Shared under CC BY-NC 4.0 by its author.": "CC-BY-NC",
    "Reuse is welcome under Creative Commons Attribution 4.0.": "CC-BY",
    "© 2020 Example Ltd. All Rights Reserved.": "proprietary",
    "The data are given away under CC0 1.0.": "public-domain",
    "Licensed under the Example Community License.": "unknown",
    "Her pilot's license was renewed by the general office.": "unknown",
    "Wir fahren mit dem Zug, und dann mit dem Bus.": "unknown",
    "Apache helicopters flew over the public square.": "unknown",
}


def test_detects_licenses_with_edge_case_rows_and_clashing_columns(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, f"{random_text(rng, 40)}.\n{notice}\n\n{random_text(rng, 9)}")
        for doc_id, notice in enumerate(NOTICES)
    ]
    long_row = (
        90,
        f"{random_text(rng, 30_000)} released under the MIT License {random_text(rng, 50)}",
    )
    dual_license_row = (91, "Code: MIT License.\nPictures: CC BY-ND 4.0.")
    documents = with_clashing_columns(
        make_corpus(
            spark,
            [*rows, long_row, dual_license_row, dual_license_row, *edge_case_rows()],
        )
    )
    results = scan_licenses(documents).collect()

    expected = [
        (doc_id, [name] * (name != "unknown"))
        for doc_id, name in enumerate(NOTICES.values())
    ]
    expected += [(90, ["MIT"]), *[(91, ["CC-BY-ND", "MIT"])] * 2]
    expected += [(doc_id, []) for doc_id, _ in edge_case_rows()]
    assert sorted_rows((row.doc_id, row.licenses) for row in results) == sorted_rows(
        expected
    )
    assert all(row.license in (row.licenses or ["unknown"]) for row in results)
    (notice,) = next(row.notices for row in results if row.doc_id == 0)
    assert (notice.paragraph, notice.template_share, notice.confirmed) == (1, 1, True)
    assert 0.5 <= notice.probability <= 1


def test_prediction_without_template_match_returns_unknown_license(spark):
    altered_notice = "Redistribution and use in source and binary forms, with or without modification."
    row = scan_licenses(make_corpus(spark, [(1, altered_notice)])).first()
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("BSD", False)
    ]
    assert (row.license, row.licenses) == ("unknown", [])


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_corpus(spark, [])).collect() == []
