"""Tests for license template matching and directory inheritance. All files and copyright holders are fictional."""

import textwrap

import pytest

from tests.comparison import create_df, records
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tunelift.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tunelift.llm.licenses import UNRECOGNIZED, TemplateIndex, scan_licenses

FILES_SCHEMA = "doc_id bigint, path string, text string"
INDEX = TemplateIndex(TEMPLATES, 0.75)
DISCLAIMER = 'THIS SOFTWARE IS PROVIDED "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'


def full_license_text(name: str) -> str:
    """Build the text of a license file, with a paragraph for each numbered condition."""
    terms = (
        max(TEMPLATES[name], key=len)
        .replace("\n1.", "\n\n1.")
        .replace("\n2.", "\n\n2.")
        .replace("\n3.", "\n\n3.")
    )
    return f"Copyright (c) 2020 Example Works. All rights reserved.\n\n{terms}\n\n{DISCLAIMER}\n"


@pytest.mark.parametrize("name", TEMPLATES)
def test_detects_every_template_in_mid_file_comment(name):
    for template in TEMPLATES[name]:
        comment = textwrap.indent(textwrap.fill(template, 70), " * ")
        detected_license, similarity = INDEX.identify(
            f"{prose(1, 3000)}\n/*\n{comment}\n */\n{prose(2, 50)}"
        )
        assert (detected_license, similarity) == (name, pytest.approx(1))


@pytest.mark.parametrize(
    "name",
    ["MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "LGPL-3.0", "Apache-2.0"],
)
def test_full_license_takes_precedence_over_partial_matches(name):
    assert INDEX.identify(full_license_text(name))[0] == name


@pytest.mark.parametrize(
    ("line", "name"),
    [
        ("This project is released under the MIT licence.", "MIT"),
        ("licensed under the GNU General Public License version 2", "GPL-2.0"),
        ("Licensed under the GNU General Public License v3.0", "GPL-3.0"),
        ("Licensed under the Apache License v2", "Apache-2.0"),
        ("Licensed under the Apache License", "Apache-2.0"),
        ("GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991", "LGPL-2.0"),
        ("This work is licensed under CC BY-NC-SA 2.5", UNRECOGNIZED),
        ("Copyright 2020 Example Works. All rights reserved.", ALL_RIGHTS_RESERVED),
        ("You need a driving licence and the owner's permission.", None),
        ("Licensed under the Example Works Proprietary Agreement.", None),
    ],
)
def test_detects_reworded_notices_and_ignores_incidental_mentions(line, name):
    assert INDEX.identify(f"{prose(1, 30)}\n{line}\n{prose(2, 30)}")[0] == name


def test_detects_apache_license_without_appendix():
    title = "  Apache License\n  Version 2.0, January 2004\n  https://www.apache.org/licenses/"
    heading = "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"
    assert (
        INDEX.identify(f"{title}\n\n{heading}\n\n1. Definitions.\n\n{prose(1, 1400)}")[
            0
        ]
        == "Apache-2.0"
    )


def test_files_inherit_license_from_nearest_ancestor_directory(spark, as_if_large):
    cases_by_path = {
        "one/LICENSE": (full_license_text("MIT"), "MIT", "license_file", "one/LICENSE"),
        "one/main.py": ("print(1)", "MIT", "inherited", "one/LICENSE"),
        "one/license.py": ("def check(): ...", "MIT", "inherited", "one/LICENSE"),
        "/one//a/b/c/deep.py": (None, "MIT", "inherited", "one/LICENSE"),
        "one/own.c": (
            "// SPDX-License-Identifier: GPL-2.0-only\nint x;",
            "GPL-2.0",
            "notice",
            "one/own.c",
        ),
        "one/vendor/COPYING.txt": (
            full_license_text("ISC"),
            "ISC",
            "license_file",
            "one/vendor/COPYING.txt",
        ),
        "one/vendor/LICENSE-MIT": (
            full_license_text("MIT"),
            "MIT",
            "license_file",
            "one/vendor/LICENSE-MIT",
        ),
        "one/vendor/lib/x.c": ("", "ISC", "inherited", "one/vendor/COPYING.txt"),
        "one/vendored/x.c": ("", "MIT", "inherited", "one/LICENSE"),
        "one/closed/Licence.md": (
            "Ask first.",
            UNRECOGNIZED,
            "license_file",
            "one/closed/Licence.md",
        ),
        "one/closed/y.c": ("", UNRECOGNIZED, "inherited", "one/closed/Licence.md"),
        "two/main.py": ("print(2)", None, "none", None),
        "": ("", None, "none", None),
        None: ("no path", None, "none", None),
    }
    cases_by_path |= {
        f"one/odd/{i}": (text, "MIT", "inherited", "one/LICENSE")
        for i, text in enumerate(EDGE_CASE_TEXTS)
    }
    rows = [
        (doc_id, path, case[0])
        for doc_id, (path, case) in enumerate(cases_by_path.items())
    ] * 2
    scanned = records(
        scan_licenses(
            with_conflicting_columns(
                create_df(spark, FILES_SCHEMA, rows), "license", "directory", "own"
            )
        )
    )
    assert len(scanned) == len(rows)
    for row in scanned:
        assert (row["license"], row["origin"], row["found_in"]) == cases_by_path[
            row["path"]
        ][1:], row["path"]


def test_handles_empty_input(spark):
    assert scan_licenses(create_df(spark, FILES_SCHEMA, [])).isEmpty()
