"""Tests for license detection based on known sentences and their order."""

from staygauge.core.frames import create_local_df
from staygauge.llm import queries
from staygauge.llm.licenses import scan_licenses
from staygauge.llm.tables import load
from tests.llm.corpus import (
    assert_no_python_udfs,
    assert_no_shuffle,
    collect_sorted,
    create_documents_df,
    generate_text,
)

BSD_GRANT = "Redistribution and use in source and binary forms are permitted if:\n"
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = "3. No name may be used to endorse or promote products derived from this software.\n"
GNU_HEADER = """
 * You can redistribute it under the terms of the GNU General Public
 * License as published by the Free Software Foundation; either version 2 of
 * the License, or (at your option) any later version.
 * It is distributed WITHOUT ANY WARRANTY. See the GNU General Public License for more details.
"""
MIT_TEXT = """Copyright (c) 2020 Nobody. All rights reserved.

Permission is hereby granted, free of charge, to any person
obtaining a copy of this software, to deal in it.

The above copyright notice and this permission notice shall be included in all copies.
"""

CASES = [
    (None, [], "none"),
    ("", [], "none"),
    ("Er kommt mit Apache 2 Helikoptern. She lost her driving licence.", [], "none"),
    ("This file is not licensed under the GPL.", [], "none"),
    ("The gas was released under pressure.", [], "none"),
    ("Released under the MIT Licence.", ["MIT"], "permissive"),
    (MIT_TEXT, ["MIT"], "permissive"),
    (BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE, ["BSD-2-Clause"], "permissive"),
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE, ["Unknown"], "unknown"),
    (GNU_HEADER, ["GPL-2.0-or-later"], "copyleft"),
    (
        "Licensed under the GNU Lesser General Public License v2.1",
        ["LGPL-2.1-only"],
        "copyleft",
    ),
    ("Subject to the Mozilla Public License, v. 2.0.", ["MPL-2.0"], "copyleft"),
    ("// SPDX-License-Identifier: GPL-3.0-or-later", ["GPL-3.0-or-later"], "copyleft"),
    ("Licensed under CC BY-NC-SA 4.0", ["CC-BY-NC-SA-4.0"], "restricted"),
    (
        "Creative Commons Attribution 3.0. MIT License.",
        ["CC-BY-3.0", "MIT"],
        "permissive",
    ),
    (
        "GPLv3\nApache License, Version 2.0. GPLv3.",
        ["GPL-3.0-only", "Apache-2.0"],
        "copyleft",
    ),
    ("Licensed under the Acme Community License.", ["Unknown"], "unknown"),
    ("This work is in the public domain.", ["Public-Domain"], "public domain"),
    ("© 2021 Acme. ALL RIGHTS RESERVED", ["All-Rights-Reserved"], "proprietary"),
    (f"{generate_text(100_000, 1)} under the MIT license", ["MIT"], "permissive"),
]


def test_classifies_known_unknown_and_missing_licenses(spark):
    result = scan_licenses(create_documents_df(spark, [text for text, _, _ in CASES]))
    assert collect_sorted(result, "licenses", "license_category") == [
        case[1:] for case in CASES
    ]


def test_labels_sentences_in_order_without_udfs_or_shuffle(spark):
    result = scan_licenses(
        create_local_df(spark, [(1, MIT_TEXT)], "doc_id bigint, text string")
    )
    expected_sentences = ["COPYRIGHT", "RIGHTS_RESERVED", "MIT_GRANT", "MIT_NOTICE"]
    assert collect_sorted(result, "license_sentences") == [expected_sentences]
    assert_no_python_udfs(result)
    assert_no_shuffle(result)


def test_document_licenses_detects_license_lines_in_corpus(spark, medium_dir):
    license_by_line = {
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "All-Rights-Reserved",
    }
    texts = collect_sorted(load(spark, medium_dir, "documents"), "text")
    actual = collect_sorted(queries.document_licenses(spark, medium_dir), "licenses")
    assert set(actual) >= set(license_by_line.values())
    for text, licenses in zip(texts, actual, strict=True):
        expected = {name for line, name in license_by_line.items() if line in text}
        if expected or not any(
            keyword in text.lower() for keyword in ("licen", "rights", "cc by")
        ):
            assert licenses == ",".join(expected)
