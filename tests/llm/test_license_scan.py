"""Tests for the license scanner. Notices are abridged and copyright holders are fictional."""

from __future__ import annotations

import random
import textwrap

from tallyhouse.llm import reports
from tallyhouse.llm.license_rules import CATEGORIES, ALL_RIGHTS_RESERVED, RULES
from tallyhouse.llm.license_scan import scan_licenses
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, per_text, read_sample_rows
from tests.support import to_sorted_tuples

COPYRIGHT_LINE = "Copyright (c) 2020 Example Inc. All rights reserved."
WARRANTY_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.'
BSD_PREAMBLE = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that:"
SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice."
)
BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice."
)
NO_ENDORSEMENT_CLAUSE = "3. No name may be used to endorse or promote products derived from this software without permission."
MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in it."
NOTICE_CLAUSE = "The above copyright notice and this permission notice shall be included in all copies."
APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at"
)
GNU = "You can redistribute it and/or modify it under the terms of the GNU {} Public License"
GNU_VERSION = (
    " as published by the Free Software Foundation, either version {} of the License"
)


def format_block_comment(*sentences: str) -> str:
    return textwrap.indent(textwrap.fill(" ".join(sentences), 40), " * ")


def test_classifies_hand_labelled_notices(spark):
    cases = {
        format_block_comment(
            COPYRIGHT_LINE,
            BSD_PREAMBLE,
            SOURCE_CLAUSE,
            BINARY_CLAUSE,
            NO_ENDORSEMENT_CLAUSE,
            WARRANTY_DISCLAIMER,
        ): (["BSD-3-Clause"], "permissive"),
        format_block_comment(
            COPYRIGHT_LINE,
            BSD_PREAMBLE,
            SOURCE_CLAUSE,
            BINARY_CLAUSE,
            WARRANTY_DISCLAIMER,
        ): (["BSD-2-Clause"], "permissive"),
        format_block_comment(MIT, NOTICE_CLAUSE, WARRANTY_DISCLAIMER): (
            ["MIT"],
            "permissive",
        ),
        format_block_comment(MIT, WARRANTY_DISCLAIMER): (["MIT-0"], "permissive"),
        format_block_comment(
            BSD_PREAMBLE, BINARY_CLAUSE, SOURCE_CLAUSE, WARRANTY_DISCLAIMER
        ): ([], "unknown"),
        format_block_comment(
            MIT, NOTICE_CLAUSE, "Use it on Sundays only.", WARRANTY_DISCLAIMER
        ): ([], "unknown"),
        GNU.format("Lesser General")
        + GNU_VERSION.format(2.1): (["LGPL-2.1"], "copyleft"),
        GNU.format("General")
        + GNU_VERSION.format(3)
        + ", or any later version.": (["GPL-3.0-or-later"], "copyleft"),
        GNU.format("General"): (["GPL"], "copyleft"),
        "// SPDX-License-Identifier: MIT OR Apache-2.0": (
            ["Apache-2.0", "MIT"],
            "permissive",
        ),
        "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
            ["MPL-2.0"],
            "copyleft",
        ),
        "Available under the Creative Commons Attribution-ShareAlike Licence 4.0": (
            ["CC-BY-SA-4.0"],
            "copyleft",
        ),
        "Licensed under CC BY-NC-ND 3.0. Released under the GPLv2.": (
            ["CC-BY-NC-ND-3.0", "GPL-2.0"],
            "restricted",
        ),
        "Filler. " * 50_000
        + "cell | cell\nRELEASED UNDER THE MIT LICENSE. " * 2: (["MIT"], "permissive"),
        COPYRIGHT_LINE: ([ALL_RIGHTS_RESERVED], "proprietary"),
        "This is not licensed under the MIT License.": ([], "unknown"),
        "She studied under the MIT faculty in a room subject to MIT rules.": (
            [],
            "none",
        ),
        **dict.fromkeys(EDGE_CASE_TEXTS, ([], "none")),
    }
    results = per_text(spark, cases, scan_licenses("text"))
    assert [(result["licenses"], result["category"]) for result in results] == list(
        cases.values()
    )
    assert results[1]["sentences"] == [
        "Copyright",
        "AllRightsReserved",
        "BsdGrant",
        "BsdSource",
        "BsdBinary",
        "AsIs",
    ]
    assert documents(spark, []).select(scan_licenses("text")).collect() == []


def test_restricted_texts_are_classified_as_unknown_or_proprietary(spark):
    texts = [
        "No part of this book may be distributed under the MIT License. All rights reserved.",
        "No part of this book may be\ndistributed under the MIT License.",
        "THIS IS IN NO WAY\nLICENSED UNDER THE MIT LICENSE.",
        "Nothing here is in the public domain. All rights reserved.",
        "Nothing here is in the public domain.",
        "Licensed under the Apache License, Version 2.0, with the Commons Clause restriction.",
        "Licensed under the Business Source License 1.1. The helper is released under the MIT License.",
        "Licensed under the Business Source License 1.1. This file is released under the MIT License.",
        "Only this page is released under the MIT License.",
        "Released under the MIT License. For personal use only.",
        "SPDX-License-Identifier: BUSL-1.1 AND MIT",
        f"{COPYRIGHT_LINE} A long story follows. This code is released under the MIT License.",
        format_block_comment(
            MIT.replace("in it", "in it for non-commercial purposes"),
            NOTICE_CLAUSE,
            WARRANTY_DISCLAIMER,
        ),
    ]
    categories = per_text(spark, texts, scan_licenses("text").category)
    assert [
        text
        for text, category in zip(texts, categories)
        if category not in ("unknown", "proprietary")
    ] == []


def test_identifies_licenses_from_spdx_tags_headings_and_full_texts(spark):
    body = "This License grants you many things. Portions are Copyright (C) ____. All Rights Reserved."
    lgpl = f"GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n{body}"
    apache = f"Apache License\n Version 2.0, January 2004\n\n{body}\n\nEND OF TERMS AND CONDITIONS\n\n"
    exhibit = "Use this Exhibit A rather than the Original Code Source Code for Your Modifications."
    cases = {
        "// SPDX-License-Identifier: GPL-2.0+\nint main() {}": (
            ["GPL-2.0-or-later"],
            "copyleft",
        ),
        "#!/bin/sh\n# SPDX-License-Identifier: GPL-2.0-only\necho": (
            ["GPL-2.0"],
            "copyleft",
        ),
        f"The MIT License (MIT)\n\n{COPYRIGHT_LINE}\n\n{MIT} {NOTICE_CLAUSE} {WARRANTY_DISCLAIMER}": (
            ["MIT"],
            "permissive",
        ),
        "Copyright 2020 Example Inc. Licensed under the MIT license. See LICENSE for details.": (
            ["MIT"],
            "permissive",
        ),
        f"{lgpl} You may choose that version for the Library.": (
            ["LGPL-3.0"],
            "copyleft",
        ),
        f"MOZILLA PUBLIC LICENSE\n Version 1.1\n\n{body} {exhibit}": (
            ["MPL-1.1"],
            "copyleft",
        ),
        apache: (["Apache-2.0"], "permissive"),
        f"{APACHE_HEADER}\n\n  http://www.apache.org/licenses/LICENSE-2.0\n": (
            ["Apache-2.0"],
            "permissive",
        ),
        "Released under the GPLv3. If not, see <https://www.gnu.org/licenses/>.": (
            ["GPL-3.0"],
            "copyleft",
        ),
        f"{apache}The License does not grant the right to sell.": (
            ["Apache-2.0"],
            "unknown",
        ),
    }
    results = per_text(spark, cases, scan_licenses("text"))
    assert [(result["licenses"], result["category"]) for result in results] == list(
        cases.values()
    )


def reference_license_match(labels: list[str]) -> tuple[list[str], str]:
    licenses, unmatched, pos = {}, [], 0
    while pos < len(labels):
        for spdx, category, rule in RULES:
            if labels[pos:][: len(rule.split())] == rule.split():
                while unmatched and unmatched[-1] in ("Copyright", "AllRightsReserved"):
                    unmatched.pop()
                licenses[spdx], unmatched, pos = (
                    category,
                    [*unmatched, "Prose"],
                    pos + len(rule.split()),
                )
                break
        else:
            unmatched = [*unmatched, labels[pos]]
            pos = pos + 1
    if "AllRightsReserved" in unmatched and not licenses:
        licenses[ALL_RIGHTS_RESERVED] = "proprietary"
    category = max(
        licenses.values(),
        key=CATEGORIES.index,
        default="none" if set(labels) == {"Prose"} else "unknown",
    )
    is_ambiguous = (
        set(unmatched) - {"Prose", "Copyright", "AsIs"} and category in CATEGORIES[:3]
    )
    return sorted(licenses), "unknown" if is_ambiguous else category


def test_randomly_mutated_notices_match_reference_implementation(spark):
    sentence_labels = {
        **{
            COPYRIGHT_LINE: "Copyright AllRightsReserved",
            WARRANTY_DISCLAIMER: "AsIs",
            MIT: "MitGrant",
            NOTICE_CLAUSE: "MitNotice",
        },
        **{
            BSD_PREAMBLE: "BsdGrant",
            SOURCE_CLAUSE: "BsdSource",
            BINARY_CLAUSE: "BsdBinary",
            NO_ENDORSEMENT_CLAUSE: "BsdEndorsement",
        },
        "It rained.": "Prose",
        "The licensee owes a fee.": "Unknown",
        "Released under the GPLv3.": "Under:GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "Under:CC-BY-NC-4.0",
        "Perhaps it is released under the MIT License.": "Under:MIT Unknown",
    }
    rng, notices = random.Random(6), []
    templates = [
        [
            COPYRIGHT_LINE,
            BSD_PREAMBLE,
            SOURCE_CLAUSE,
            BINARY_CLAUSE,
            NO_ENDORSEMENT_CLAUSE,
            WARRANTY_DISCLAIMER,
        ],
        [COPYRIGHT_LINE, MIT, NOTICE_CLAUSE, WARRANTY_DISCLAIMER],
    ]
    templates.append(
        ["It rained.", COPYRIGHT_LINE, "Released under the GPLv3.", WARRANTY_DISCLAIMER]
    )
    for _ in range(300):
        notice = [*rng.choice(templates)]
        for _ in range(rng.randrange(4)):
            removed = (
                notice.pop(rng.randrange(len(notice))) if rng.random() < 0.6 else None
            )
            if added := rng.choice([removed, None, rng.choice(list(sentence_labels))]):
                notice.insert(rng.randint(0, len(notice)), added)
        notices.append(notice)
    expected = [
        reference_license_match(" ".join(map(sentence_labels.get, notice)).split())
        for notice in notices
    ]
    results = per_text(
        spark,
        [format_block_comment(*notice) for notice in notices],
        scan_licenses("text"),
    )
    assert [(result["licenses"], result["category"]) for result in results] == expected
    assert len({category for _, category in expected}) >= 5


def test_report_finds_exactly_the_licenses_in_sample_data(spark, medium_dir):
    spdx_by_line = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    expected = [
        (
            row["doc_id"],
            ",".join(
                spdx for line, spdx in spdx_by_line.items() if line in row["text"]
            ),
        )
        for row in read_sample_rows(medium_dir)
    ]
    assert to_sorted_tuples(
        reports.document_licenses(spark, medium_dir).select("doc_id", "licenses")
    ) == sorted(expected)
