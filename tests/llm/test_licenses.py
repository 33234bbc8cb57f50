import textwrap

from epitally.llm.license_texts import TEXTS
from epitally.llm.licenses import known_licenses, read_licenses, scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, uses_python_udf
from tests.support import assert_same_rows


def test_matches_license_variants_but_not_modified_terms(spark):
    mit_variant = (
        TEXTS["MIT"]
        .replace("sublicense", "sub-licence")
        .replace("HOLDERS", "OWNERS")
        .replace(" and ", " & ")
    )
    bsd_comment = textwrap.indent(
        f"Copyright © 2001 A. Person\nAll rights reserved.\n{TEXTS['BSD-3-Clause']}",
        " * ",
    )
    mpl_header = textwrap.indent(
        textwrap.fill(TEXTS["MPL-2.0"].replace("https", "http"), 40), "// "
    )
    cases = {
        f"The MIT License (MIT)\r\n\r\nCopyright (c) 2020 A. Person\r\n{textwrap.fill(mit_variant, 31)}": (
            "MIT",
            True,
        ),
        TEXTS["MIT"]
        .upper()
        .replace('"', "“")
        .replace("ABOVE ", "ABOVE\n"): ("MIT", True),
        bsd_comment.replace("1. ", "(a) ").replace("2. ", "- "): ("BSD-3-Clause", True),
        TEXTS["BSD-2-Clause"]: ("BSD-2-Clause", True),
        f"{mpl_header}\n\nint main() {{}}": ("MPL-2.0", False),
        "a b\n" * 50_000
        + "Licenced under CC BY-NC 4.0.\n# SPDX-License-Identifier: ISC": (
            "CC-BY-NC-4.0 ISC",
            False,
        ),
        "x\nThis work is licensed under the GNU General Public License, version 3.": (
            "GPL-3.0-only",
            False,
        ),
        "This work is licensed under the GNU General Public License, version 4.": (
            "",
            False,
        ),
        "This work is not licensed under the MIT License": ("", False),
        TEXTS["MIT"].replace("free of charge", "for a fee"): ("", False),
        **dict.fromkeys(EDGE_CASE_TEXTS, ("", False)),
    }
    scanned = scan_licenses(
        documents(spark, [*enumerate(cases), (None, TEXTS["0BSD"])] * 2),
        known_licenses(spark),
    )
    expected = [(n, *outcome) for n, outcome in enumerate(cases.values())] + [
        (None, "0BSD", True)
    ]
    assert_same_rows(
        scanned.selectExpr("doc_id", "array_join(licenses, ' ')", "is_license_text"),
        expected,
    )
    assert not uses_python_udf(scanned)


def test_built_in_licenses_have_unique_digests(spark):
    scanned = scan_licenses(
        known_licenses(spark), known_licenses(spark), id_column="license"
    ).collect()
    assert all(row.is_license_text for row in scanned)
    assert len({row.digest for row in scanned}) == len(
        {(row.digest, row.license) for row in scanned}
    )


def test_reads_license_catalog_from_files(spark, tmp_path):
    # Synthetic licenses.
    for name, text in {
        "Own-1.0": "Do as\nyou please.",
        "Alias": "do as you please",
        "Blank": "\n",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    scanned = scan_licenses(
        documents(spark, [(1, "DO AS YOU PLEASE!"), (2, "")]),
        read_licenses(spark, str(tmp_path)),
    )
    assert {row.doc_id: row.licenses for row in scanned.collect()} == {
        1: ["Alias", "Own-1.0"],
        2: [],
    }


def test_empty_input(spark):
    assert scan_licenses(documents(spark, []), known_licenses(spark)).collect() == []
