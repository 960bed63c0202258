"""Test detection of public licence notices in synthetic documents."""

from riskloom.llm.licence_rules import CATEGORIES, RULES, SENTENCE_PATTERNS
from riskloom.llm.licences import scan_licences
from riskloom.llm.queries import document_licences
from tests.helpers import rows
from tests.llm.samples import (
    make_edge_case_rows,
    documents,
    generate_text,
    read_table_rows,
)

_BSD_PREAMBLE = """/* Copyright (c) 2020 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and
 * binary forms, with or without modification, are permitted provided that:
 *
"""
_BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above notice.\n"
)
_BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must\n *    reproduce the above notice.\n"
)
_BSD_ENDORSEMENT_CLAUSE = """ * 3. No name may be used to endorse or promote products derived from
 *    this software without specific prior written permission.
"""
_MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
_MIT_NOTICE = (
    "The above copyright notice and this permission notice shall be included in it. "
)
_WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
_GPL_HEADER = """# This program is free software; you can redistribute it and/or modify it under the
# terms of the GNU {}General Public License as published by the Free Software Foundation; either
# version {} of the License, or (at your option) any later version."""

_LICENCE_CASES = [
    (
        _BSD_PREAMBLE
        + _BSD_SOURCE_CLAUSE
        + _BSD_BINARY_CLAUSE
        + _BSD_ENDORSEMENT_CLAUSE
        + _WARRANTY_DISCLAIMER,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        _BSD_PREAMBLE + _BSD_SOURCE_CLAUSE + _BSD_BINARY_CLAUSE + _WARRANTY_DISCLAIMER,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (_BSD_BINARY_CLAUSE + _BSD_SOURCE_CLAUSE, [], "unknown"),
    (_MIT_GRANT + _MIT_NOTICE + _WARRANTY_DISCLAIMER, ["MIT"], "permissive"),
    (_MIT_GRANT + _WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    (_MIT_NOTICE + _MIT_GRANT, [], "unknown"),
    (_MIT_GRANT + "Something else. " * 9 + _MIT_NOTICE, [], "unknown"),
    (_GPL_HEADER.format("", 2), ["GPL-2.0-or-later"], "copyleft"),
    (_GPL_HEADER.format("Lesser ", 2.1), ["LGPL-2.1-or-later"], "weak_copyleft"),
    ("Released under the GPLv3", ["GPL-3.0-only"], "copyleft"),
    ("Distributed under the GNU AGPL.", ["AGPL"], "copyleft"),
    (
        "// SPDX-License-Identifier: GPL-3.0-or-later\nint x;",
        ["GPL-3.0-or-later"],
        "copyleft",
    ),
    ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"], "permissive"),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    ("Licence: CC BY-SA 3.0", ["CC-BY-SA-3.0"], "copyleft"),
    (
        "Available under a Creative Commons Attribution 4.0 licence",
        ["CC-BY-4.0"],
        "permissive",
    ),
    ("Licensed under CC-BY-NC-ND.", ["CC-BY-NC-ND"], "non_commercial"),
    ("Published under CC0.", ["CC0-1.0"], "public_domain"),
    (
        "All rights reserved. License: MIT",
        ["All-Rights-Reserved", "MIT"],
        "proprietary",
    ),
    ("Released under the MIT License.\n" * 300, ["MIT"], "permissive"),
    (
        f"{generate_text(1, 40_000)}\nRELEASED UNDER THE MIT LICENCE",
        ["MIT"],
        "permissive",
    ),
    ("This is not licensed under the MIT License.", [], "none"),
    ("They studied at MIT and got a driving licence under the new rules.", [], "none"),
]


def test_rules_reference_known_sentence_patterns_and_categories():
    referenced_patterns = {
        step.rstrip("?") for rule in RULES for step in rule.sentences.split()
    }
    assert referenced_patterns == SENTENCE_PATTERNS.keys()
    assert {rule.category for rule in RULES} == set(CATEGORIES)


def test_detects_licences_by_sentence_sequence(spark):
    docs_df = documents(spark, [(n, case[0]) for n, case in enumerate(_LICENCE_CASES)])
    actual = rows(scan_licences(docs_df))
    assert [row[:3] for row in actual] == [
        (n, *case[1:]) for n, case in enumerate(_LICENCE_CASES)
    ]
    assert actual[1][3] == [
        "all_rights",
        "bsd_permission",
        "bsd_source",
        "bsd_binary",
        "as_is",
    ]


def test_handles_edge_case_documents_and_empty_input(spark):
    actual = rows(scan_licences(documents(spark, make_edge_case_rows())))
    assert [row[1:] for row in actual] == [([], "none", [])] * len(
        make_edge_case_rows()
    )
    assert rows(scan_licences(documents(spark, []))) == []


def test_detects_licences_in_sample_corpus(spark, medium_dir):
    notices = {
        "All-Rights-Reserved": "All rights reserved.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0-only": "licensed under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT License.",
    }
    texts = read_table_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (i, [licence for licence, notice in notices.items() if notice in text])
        for i, text in texts
    ]
    assert (
        rows(document_licences(spark, medium_dir).select("doc_id", "licences"))
        == expected
    )
