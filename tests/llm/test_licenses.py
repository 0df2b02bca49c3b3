"""Test license detection. The copyright holders and one clause are fictional."""

from tests.llm.support import documents, edge_case_rows, generate_text, sorted_rows
from tests.support import collect_tuples
from trackflow.llm.license_rules import CATEGORIES, RULES, SENTENCE_PATTERNS
from trackflow.llm.licenses import scan_licenses

BSD = """ * Copyright (c) 2020 Ann Example. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
 * 1. Redistributions of source code must retain the above copyright notice.
 {}
 * 2. Redistributions in binary
 *    form must reproduce the above copyright notice.
"""
ENDORSEMENT = (
    "3. Neither the name of Example may be used to endorse or promote products."
)
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this. "
MIT_TERMS = (
    "The copyright notice and this permission notice shall be included in all copies. "
)
GPL = """You can redistribute it and/or modify it under the terms of the GNU General Public License
as published by the Free Software Foundation; either version 2 of the License, or (at your option)
any later version."""

NOTICES = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    "LICENSED  under the Apache\nLicence, Version 2.0 (see it).": (
        ["Apache-2.0"],
        "permissive",
    ),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC"], "restricted"),
    "Licensed under CC BY-NC-SA 4.0.": (["CC-BY-NC-SA"], "restricted"),
    "Available under a Creative Commons Attribution-ShareAlike licence": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: LGPL-2.1-or-later": (
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "All rights reserved.": (["All-Rights-Reserved"], "proprietary"),
    "Released under GPLv3. Released under MIT. Released under MIT.": (
        ["MIT", "GPL-3.0-only"],
        "copyleft",
    ),
    "This is not licensed under the MIT License.": ([], None),
    "She studied at MIT and holds a driving licence.": ([], None),
    GPL: (["GPL-2.0-or-later"], "copyleft"),
    BSD.format(""): (["BSD-2-Clause"], "permissive"),
    BSD.format("") + ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    BSD.format("Redistribution on Sundays is forbidden."): (
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    MIT_GRANT + MIT_TERMS: (["MIT"], "permissive"),
    MIT_TERMS + MIT_GRANT: ([], None),
}


def test_detects_notices_embedded_in_text(spark):
    rows = [
        (n, f"{generate_text(n, 20)}.\n{notice}\n{generate_text(n, 5)}")
        for n, notice in enumerate(NOTICES)
    ]
    actual = sorted(
        collect_tuples(
            scan_licenses(documents(spark, rows)), "doc_id", "licenses", "category"
        )
    )
    assert dict(zip(NOTICES, (row[1:] for row in actual))) == NOTICES


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows(
        f"{generate_text(1, 9)}. " * 20_000 + "Released under the MIT License."
    )
    expected = [(i, ["MIT"] if i == 9007 else []) for i, _ in rows]
    actual = collect_tuples(scan_licenses(documents(spark, rows)), "doc_id", "licenses")
    assert sorted_rows(actual) == sorted_rows(expected)
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rules_use_known_sentences_and_categories():
    assert {name for rule in RULES for name in rule.sentences.split()} <= set(
        SENTENCE_PATTERNS
    )
    assert {rule.category for rule in RULES} <= set(CATEGORIES)
