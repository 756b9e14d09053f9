"""Tests for licence detection on common notices in synthetic documents."""

import random
from pathlib import Path

import pytest
import regex

from tests.llm.texts import (
    make_docs,
    get_physical_plan,
    prose,
    uses_python_worker,
    read_stored_rows,
)
from tillbook.llm import license_rules as rules
from tillbook.llm.licenses import SENTENCE_END_PATTERN, scan_licenses
from tillbook.llm.reports import declared_licenses

PREAMBLE = """Copyright (c) 2020 Example, Inc. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above\n * copyright notice.\n"
)
BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example nor those of its contributors may be used to
 * endorse or promote products derived from this software without prior written permission.
"""
MIT = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software, to deal in the Software without restriction.
# The above copyright notice and this permission notice shall be included in all copies.
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GNU = """// This program is free software: you can redistribute it and/or modify
// it under the terms of the GNU %s Public License as published by the Free
// Software Foundation, either version %s of the License, or (at your option) any later version."""
BSD = PREAMBLE + SOURCE_CLAUSE + BINARY_CLAUSE + ENDORSEMENT_CLAUSE
RESERVED = (["All-Rights-Reserved"], "proprietary")
RESTRICTED = (["Restricted-Use"], "restricted")

NOTICES = {
    PREAMBLE + SOURCE_CLAUSE + BINARY_CLAUSE: (["BSD-2-Clause"], "permissive"),
    PREAMBLE
    + SOURCE_CLAUSE
    + BINARY_CLAUSE
    + ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    PREAMBLE + BINARY_CLAUSE + SOURCE_CLAUSE: (["Unknown"], "unknown"),
    MIT: (["MIT"], "permissive"),
    "RELEASED!! UNDER the MIT Licence. Released under the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    GNU % ("General", "3"): (["GPL-3.0-or-later"], "copyleft"),
    GNU % ("Lesser General", "2.1"): (["LGPL-2.1-or-later"], "copyleft"),
    "This file is distributed under the GPLv2.": (["GPL-2.0"], "copyleft"),
    "// SPDX-License-Identifier: AGPL-3.0-or-later": (
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    "SPDX-License-Identifier: MIT OR Apache-2.0": (["MIT", "Apache-2.0"], "permissive"),
    'Licensed under the Apache License, Version 2.0 (the "License");': (
        ["Apache-2.0"],
        "permissive",
    ),
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Text is available under a Creative Commons Attribution-ShareAlike 4.0 License.": (
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    "Code released under the MIT License. Photos licensed under CC BY-NC-ND 3.0.": (
        ["MIT", "CC-BY-NC-ND-3.0"],
        "restricted",
    ),
    "Photo by A. Example, CC BY-SA 3.0": (["CC-BY-SA-3.0"], "copyleft"),
    "It is not available under CC BY 4.0.": ([], "none"),
    "Name: example\nLicense: BSD-3-Clause\nAuthor: nobody": (
        ["BSD-3-Clause"],
        "permissive",
    ),
    "  GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991": (["GPL-2.0"], "copyleft"),
    "This work is dedicated to the public domain.": (
        ["Public-Domain"],
        "public_domain",
    ),
    "Licensed under the Example Community License.": (["Unknown"], "unknown"),
    "© 2024 Example. All rights reserved.": (["All-Rights-Reserved"], "proprietary"),
    "This file is not licensed under the MIT License.": ([], "none"),
    "We compared the MIT license with the GPL, version 2.": ([], "none"),
    "My driving licence lay under the seat.": ([], "none"),
    f"{prose(1, 200_000)}\nReleased under the MIT License": (["MIT"], "permissive"),
    "This file cannot be distributed under the MIT License. All rights reserved.": RESERVED,
    "It may not, in any country, be distributed under the MIT License.": ([], "none"),
    "No part of this is released under the MIT License. All rights reserved.": RESERVED,
    "It isn't released under MIT but is licensed under the GPL.": (
        ["GPL", "Unknown"],
        "copyleft",
    ),
    "If not stated otherwise, text is licensed under the GPL.": (["GPL"], "copyleft"),
    "Licensed under MIT. The logo is not licensed under MIT.": (
        ["MIT", "Unknown"],
        "unknown",
    ),
    BSD + " * 4. This software may not be used for commercial purposes.": RESTRICTED,
    BSD + " * 4. Commercial use of this software is prohibited.": RESTRICTED,
    BSD + " * 4. Every user must send the author a postcard.": (["Unknown"], "unknown"),
    MIT.replace("copies.", "copies. It shall be used for Good."): (
        ["Unknown"],
        "unknown",
    ),
    "Released under the MIT License. For personal use only.": (
        ["MIT", "Restricted-Use"],
        "restricted",
    ),
    "Released under the MIT License. The server is licensed under the Business Source License.": (
        ["MIT", "Unknown"],
        "unknown",
    ),
    "SPDX-License-Identifier: MIT AND BUSL-1.1": (["MIT", "Unknown"], "unknown"),
    "Version 2.0 of this tool is licensed under the GPL.": (["GPL"], "copyleft"),
    "Licensed under the GPL. Its license 3.0 server is gone.": (["GPL"], "copyleft"),
    "You cannot sell a house under water, and it may not be used for any purpose.": (
        [],
        "none",
    ),
    "You cannot use -x with -y. Colour is not provided by this tool. Licensed under MIT.": (
        ["MIT"],
        "permissive",
    ),
    BSD + " * 4. Any commercial use requires an agreement.": (["Unknown"], "unknown"),
    MIT.replace("without restriction", "for non-commercial purposes"): RESTRICTED,
    "Business Source License 1.1\n\nParts are licensed under MIT.": (
        ["Unknown", "MIT"],
        "unknown",
    ),
    "You may use this file under the terms of the GPL version 3. Parts are licensed under MIT.": (
        ["GPL-3.0", "MIT"],
        "copyleft",
    ),
    "Licensed under MIT. The data may be used only under the Example Research License.": (
        ["MIT", "Unknown"],
        "unknown",
    ),
    "You may copy and redistribute this program under the GPLv2.": (
        ["GPL-2.0"],
        "copyleft",
    ),
    "This code may be used under the terms of the MIT License.": (
        ["MIT"],
        "permissive",
    ),
    "You may not use this file under the MIT License. All rights reserved.": RESERVED,
    "Do not use this lamp under water. It was used under artistic direction.": (
        [],
        "none",
    ),
    "Permission is granted to copy, distribute and/or modify this document under the terms of the"
    " GNU Free Documentation License, Version 1.3 or any later version.": (
        ["GFDL-1.3-or-later"],
        "copyleft",
    ),
    "This is subject to the terms of the Common Development and Distribution License, v1.0.": (
        ["CDDL-1.0"],
        "copyleft",
    ),
    "SPDX-License-Identifier: Artistic-2.0": (["Artistic-2.0"], "copyleft"),
    "Licensed under the EUPL-1.2": (["EUPL-1.2"], "copyleft"),
    "This map is made available under the Open Database License v1.0.": (
        ["ODbL-1.0"],
        "copyleft",
    ),
    "Licensed under the SIL Open Font License, Version 1.1.": (["OFL-1.1"], "copyleft"),
    "": ([], "none"),
    None: ([], "none"),
}


def test_detects_licenses_and_handles_edge_cases(spark):
    result = scan_licenses(make_docs(spark, [(None, text) for text in [*NOTICES, MIT]]))
    rows = result.collect()
    assert len(rows) == len(NOTICES) + 1 and all(row["a.b"] == "extra" for row in rows)
    mismatches = [
        row for row in rows if (row.licenses, row.license_category) != NOTICES[row.text]
    ]
    assert [
        (row.text[-80:], row.sentence_ids, row.licenses) for row in mismatches
    ] == []
    assert rows[-1].sentence_ids == ["mit-permission", "mit-notice", "as-is"]
    assert not uses_python_worker(result) and "Exchange" not in get_physical_plan(
        result
    )


def reference_license_scan(text):
    """Return the sentence IDs and licences of a text, computed in pure Python."""
    text, sentences = (text or "").lower(), []
    obligation_stems = (
        f"|{rules.OBLIGATION_STEMS}"
        if regex.search(rules.EXPLICIT_LEGAL_STEMS, text)
        else ""
    )
    for raw in (
        regex.split(SENTENCE_END_PATTERN, text)
        if regex.search(rules.LEGAL_STEMS, text)
        else ()
    ):
        if regex.search(rules.LEGAL_STEMS + obligation_stems, raw):
            normalized = " ".join(regex.findall("[a-z0-9]+", raw)).replace(
                "licenc", "licens"
            )
            normalized = regex.sub(
                rules.NEGATED_GRANT_PATTERN, rules.NEGATED_GRANT_TOKEN, normalized
            )
            matches = {
                n: regex.search(rf"\b(?:{p})\b", normalized)
                for n, p in rules.SENTENCE_PATTERNS.items()
            }
            names = sorted(
                filter(matches.get, matches),
                key=lambda name: (matches[name].end(), name),
            )
            sentences.append(
                names
                or ["unknown"]
                * bool(regex.search(rules.UNKNOWN_CLAUSE_PATTERN, normalized))
            )
    sentence_ids = [name for names in sentences for name in names]
    sequence = ".".join(f"<{'><'.join(names)}>" for names in sentences if names)
    for rule in rules.RULES:
        sequence = regex.sub(rule.pattern(), f"[{rule.license}]", sequence)
    licenses = regex.findall(r"\[(.*?)\]", sequence)
    final_rules = (
        rules.QUALIFIER_RULES if licenses else [rules.ALL_RIGHTS_RESERVED_RULE]
    )
    licenses += [rule.license for rule in final_rules if rule.sentences in sequence]
    return sentence_ids, list(dict.fromkeys(licenses))


def test_shuffled_notices_match_reference(spark):
    lines = [
        line
        for text in NOTICES
        if text and len(text) < 2000
        for line in text.splitlines()
    ]
    rng = random.Random(0)
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 6))) for _ in range(200)]
    for row in scan_licenses(make_docs(spark, list(enumerate(texts)))).collect():
        assert (row.sentence_ids, row.licenses) == reference_license_scan(row.text)
    assert reference_license_scan("Licensed under GPLv2")[0] == ["gpl", "v2.0"]


def test_full_license_texts_match_only_their_own_license(spark):
    license_dir = Path("/usr/share/common-licenses")
    names = {"Apache-2.0": "Apache-2.0", "BSD": "BSD-3-Clause", "MPL-2.0": "MPL-2.0"}
    names |= {
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-2.1": "LGPL-2.1",
        "LGPL-3": "LGPL-3.0",
    }
    names |= {"Artistic": "Artistic-1.0", "GPL-1": "GPL-1.0", "LGPL-2": "LGPL-2.0"}
    names |= {name: name for name in ("GFDL-1.2", "GFDL-1.3", "MPL-1.1")}
    if not all((license_dir / file).exists() for file in names):
        pytest.skip("this system keeps no licence texts")
    texts = [(license_dir / file).read_text() for file in names]
    rows = scan_licenses(
        make_docs(spark, list(enumerate([*texts, "\n\n".join(texts)])))
    ).collect()
    *per_file, combined = (row.licenses for row in sorted(rows))
    assert per_file == [[name] for name in names.values()] and combined == list(
        names.values()
    )


def test_rules_reference_only_known_sentence_ids():
    referenced_ids = {
        name for rule in rules.RULES for name in regex.split(r"[ +?]+", rule.sentences)
    }
    assert referenced_ids <= {*rules.SENTENCE_PATTERNS, "unknown", "...", ""}


def test_empty_input(no_docs):
    assert scan_licenses(no_docs).collect() == []


def test_report_on_sample_data(spark, sample):
    license_by_notice = {
        "All rights reserved.": "All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    }
    expected = {
        doc_id: [name for notice, name in license_by_notice.items() if notice in text]
        for doc_id, text in read_stored_rows(sample, "documents", "doc_id", "text")
    }
    assert sum(map(len, expected.values())) > 10
    rows = declared_licenses(spark, sample).collect()
    assert {row.doc_id: row.licenses for row in rows} == expected
