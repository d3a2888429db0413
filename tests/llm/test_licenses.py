"""Tests for license detection on texts with known expected matches."""

import re
import textwrap
from pathlib import Path

import pytest

from rentlens.llm import queries
from rentlens.llm.license_texts import iter_license_texts
from rentlens.llm.licenses import scan_licenses
from rentlens.operators.lookups import create_local_table
from rentlens.sources.tables import read_input_table
from tests.llm.corpus import (
    documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)

LICENSE_TEXTS = {
    name: text.strip()
    for name, _, text in iter_license_texts()
    if text.startswith("\n")
}
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSE_SPDX_IDS = {
    **{name: name for name in ("Apache-2.0", "CC0-1.0", "MPL-1.1", "MPL-2.0")},
    **{
        name: f"{name}.0-only"
        for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    },
    **{name: f"{name}-only" for name in ("LGPL-2.1", "GFDL-1.2", "GFDL-1.3")},
    "Artistic": "Artistic-1.0-Perl",
    "BSD": "BSD-3-Clause",
}


def _rewrap_text(text: str, width: int, prefix: str) -> str:
    lines = (
        line
        for paragraph in text.split("\n\n")
        for line in [*textwrap.wrap(paragraph, width, break_long_words=False), ""]
    )
    return "\r\n".join(prefix + line for line in lines)


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="this system ships no licence files"
)
def test_system_licenses_match_when_rewrapped_but_not_when_terms_change(spark):
    texts_by_name, cases = {
        name: (SYSTEM_LICENSES_DIR / name).read_text()
        for name in SYSTEM_LICENSE_SPDX_IDS
    }, []
    for name, text in texts_by_name.items():
        widths = (90, 200) if name == "BSD" else (31, 47, 60, 90, 200)
        layouts = [
            text,
            *(
                _rewrap_text(text, width, prefix)
                for width in widths
                for prefix in ("", " * ")
            ),
        ]
        cases += [(layout, SYSTEM_LICENSE_SPDX_IDS[name]) for layout in layouts] + [
            (text.replace(" and ", " or ", 3), None)
        ]
    # The copyright holders are fictional.
    apache = texts_by_name["Apache-2.0"]
    apache_with_holder = apache.replace(
        "[yyyy] [name of copyright owner]", "2021 Example Ltd"
    )
    cases += [
        (apache_with_holder, "Apache-2.0"),
        (apache.partition("APPENDIX")[0], "Apache-2.0"),
    ]
    cases.append(
        (
            texts_by_name["BSD"]
            .replace("the University", "Ada, Inc.")
            .replace("THE REGENTS", "ADA"),
            "BSD-3-Clause",
        )
    )
    cases += [
        (texts_by_name["GPL-3"].replace("30 days", "90 days"), None),
        (f"{apache}\nNo commercial use.", None),
    ]
    matches = (
        scan_licenses(documents(spark, enumerate(text for text, _ in cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.license_id if row.matched == "text" else None for row in matches] == [
        license_id for _, license_id in cases
    ]


def test_license_takes_precedence_over_all_rights_reserved(spark):
    docs = documents(
        spark,
        {
            1: "All Rights Reserved.\nReleased under the MIT License.",
            2: "Hi\nAll rights reserved",
        },
    )
    assert to_sorted_tuples(scan_licenses(docs).select("doc_id", "category")) == [
        (1, "permissive"),
        (2, "restricted"),
    ]


def test_notices_in_input_documents_match_dictionary_lookup(spark, tables):
    def tokenize(line: str) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\W_]+", line.lower()))

    license_by_tokens = {tokenize(text): name for name, _, text in iter_license_texts()}
    docs = read_input_table(spark, tables, "documents")
    expected = {
        row.doc_id: {*map(license_by_tokens.get, map(tokenize, row.text.split("\n")))}
        - {None}
        for row in docs.collect()
    }
    assert {
        row.doc_id: set(row.licenses)
        for row in queries.license_matches(spark, tables).collect()
    } == expected
    assert any(expected.values())


def test_variants_match_and_changed_terms_do_not(spark):
    # The copyright holders are fictional.
    rewrapped = textwrap.fill(
        LICENSE_TEXTS["MIT"].upper(), 22, initial_indent=" * ", subsequent_indent=" * "
    )
    respelled = (
        LICENSE_TEXTS["MIT"]
        .replace("sublicense", "sub-licence")
        .replace(" and this", " & this")
        .replace('"', "”")
    )
    texts = {
        1: f"MIT License\r\n\r\nCopyright (c) 2020 Ada Example\r\n\r\n{LICENSE_TEXTS['MIT']}",
        2: f"/* © Example Ltd\n{rewrapped}\n */",
        3: respelled.replace("above copyright", "above\ncopyright"),
        4: "Copyright 1999 X\nAll rights reserved.\n"
        + LICENSE_TEXTS["BSD-3-Clause"].replace("\nii ", "\n(b) "),
        5: LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"),
        6: f"{generate_text(1, 100_000)}\nLicenced under CC BY-NC 4.0!\nAll rights reserved.",
        7: "Not released under the MIT License.",
    }
    docs = with_conflicting_columns(
        documents(spark, [*texts.items(), (7, texts[7]), (8, None), (None, "")]),
        "licenses",
    )
    assert to_sorted_tuples(
        scan_licenses(docs).select("doc_id", "license_id", "matched", "licenses")
    ) == [
        *[(doc_id, "MIT", "text", ["MIT"]) for doc_id in (1, 2, 3)],
        (4, "BSD-3-Clause", "text", ["BSD-3-Clause"]),
        (5, None, None, []),
        (6, "CC-BY-NC-4.0", "line", ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"]),
        *[(doc_id, None, None, []) for doc_id in (7, 8, None)],
    ]


def test_custom_catalogue_handles_ties_and_blank_entries(spark):
    entries = [
        ("B", "x", "Our licence."),
        ("A", "y", "our LICENSE"),
        ("Blank", "z", "..."),
        ("Null", "z", None),
    ]
    catalogue_df = create_local_table(
        spark, entries, "license_id string, category string, text string"
    )
    matches_df = scan_licenses(
        documents(spark, {1: "Our\nlicense", 2: "!"}), catalogue_df
    )
    assert to_sorted_tuples(matches_df.select("doc_id", "license_id", "category")) == [
        (1, "A", "y"),
        (2, None, None),
    ]
    assert scan_licenses(documents(spark, []), catalogue_df).collect() == []
