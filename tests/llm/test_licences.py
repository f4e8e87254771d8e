"""Test licence detection on reworded, rewrapped and altered texts."""

import re
import textwrap
import unicodedata
from importlib import metadata, resources

import pytest
from pyspark.sql import functions as F

from offerloom.llm import jobs
from offerloom.llm.licence_text import canonical_text
from offerloom.llm.licences import read_catalogue, scan_licences, standard_catalogue
from tests.llm.corpora import create_documents_df, generate_prose, sha256_hex
from tests.support import assert_rows_equal, table


def read_licence_text(name: str) -> str:
    return (
        resources.files("offerloom.llm") / "licence_texts" / f"{name}.txt"
    ).read_text()


def reference_canonicalize(text: str | None) -> str:
    """Canonicalize text character by character, assuming no copyright notices, lists or spelling variants."""
    casefolded = (
        unicodedata.normalize("NFKC", text or "").casefold().replace("&", " and ")
    )
    normalized = " ".join(
        "".join(char if char.isalnum() else " " for char in casefolded).split()
    )
    return " ".join(
        normalized.replace("all rights reserved", "").replace("https", "http").split()
    )


@pytest.mark.parametrize(
    "text, canonical",
    [
        ("The “Programme” — AS-IS & sub-licence;", "the program as is and sublicense"),
        ("# Copyright (c) 2020 A. Nobody\n# All rights reserved.\n# Terms", "terms"),
        (
            "© Made-up Ltd\n(C) 1999 Someone\nCopyright The Made-up Authors\nTerms",
            "terms",
        ),
        (
            "the above\ncopyright notice\n(c) You must",
            "the above copyright notice c you must",
        ),
        ("THE\nCOPYRIGHT OWNERS at https://ﬁle", "the copyright holders at http file"),
        ("All Rights Reserved.", "all rights reserved"),
        (" ...\n", ""),
        (
            "Copyright 2020 Someone. Commercial use is forbidden.",
            "commercial use is forbidden",
        ),
        ("Copyright 2020 Someone NOT FOR SALE", "not for sale"),
        (
            "(c) 2020 Made-up, Inc. and others <a@example.com> Everyone may",
            "everyone may",
        ),
        (
            "Copyright 2020 One,\n  Another and The Rest\nKeep this note",
            "keep this note",
        ),
        (
            "met: 1. Keep. (b) Share;\n # 3) See part 4. Now",
            "met keep share see part 4 now",
        ),
        (
            "IN NO EVENT SHALL MADE-UP\nLTD BE LIABLE",
            "in no event shall the holder be liable",
        ),
        ("in no event shall you be liable", "in no event shall you be liable"),
    ],
)
def test_canonicalizes_text(text, canonical):
    assert canonical_text(text) == canonical


def test_matches_variants_but_not_altered_terms(spark):
    # The copyright holders are fictional test data.
    mit = read_licence_text("MIT")
    bsd = read_licence_text("BSD-3-Clause")
    rewrapped = textwrap.fill(
        mit.replace("sublicense", "sub-licence").replace('"', "“"), 33
    )
    texts = [
        f"The MIT Licence (MIT)\n\nCopyright © 2031 Nobody & Co.\n\n{rewrapped}",
        textwrap.indent(
            f"Copyright 2030 Nobody\nAll rights reserved.\n\n{bsd.upper()}", " * "
        ),
        mit.replace("without restriction", "with restriction"),
        f"{read_licence_text('MPL-2.0.header')}\ncode\nReleased under the MIT License.\n{generate_prose(9000)}",
        "It was never released under the MIT License.",
    ]
    docs_df = create_documents_df(spark, enumerate(texts)).withColumns(
        {"licence": F.lit(1), "scope": F.lit(2)}
    )
    rows = sorted(scan_licences(docs_df, standard_catalogue(spark)).collect())
    assert [row.licence for row in rows] == ["MIT", "BSD-3-Clause", None, None, None]
    assert rows[3].matches == [(1, 3, "paragraph", "MPL-2.0"), (6, 6, "line", "MIT")]
    assert rows[2].matches == rows[4].matches == []


def test_detects_multi_paragraph_licences_embedded_in_other_text(spark):
    # The surrounding file contents, copyright holder and altered wording are fictional test data.
    names = (
        "MIT",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Apache-2.0.header",
        "GPL-3.0-or-later.header",
    )
    cases = []
    for name in names:
        text = read_licence_text(name).strip()
        expected_matches = [
            (4, 4 + text.count("\n"), "excerpt", name.removesuffix(".header"))
        ]
        comment = textwrap.indent(text.replace("sublicense", "sub-licence"), "   ")
        source = f"int a;\n/* Copyright 2030 Nobody\nAll rights reserved.\n{comment} */\nint b;"
        cases += [
            (
                f"A non-commercial tool, 100 per\ncent free\n\n{text}\n\n{generate_prose(80)}",
                expected_matches,
            ),
            (source, expected_matches),
            (
                f"Read me\n\n{text.replace(' the ', ' our ', 2)}\n\n{generate_prose(80)}",
                [],
            ),
        ]
    mit = read_licence_text("MIT").strip()
    repeated_matches = [(2, 20, "excerpt", "MIT"), (22, 38, "excerpt", "MIT")]
    cases.append((f"Read me\nMIT License\n\n{mit}\n\n{mit}", repeated_matches))
    texts, expected = zip(*cases)
    scanned_df = scan_licences(
        create_documents_df(spark, enumerate(texts)), standard_catalogue(spark)
    )
    assert [row.matches for row in sorted(scanned_df.collect())] == list(expected)


def test_matches_single_line_texts_and_named_holders_but_not_added_terms(spark):
    # The copyright holders and the added terms are fictional test data.
    mit, bsd = (
        " ".join(read_licence_text(name).split()) for name in ("MIT", "BSD-3-Clause")
    )
    bsd_with_holder = re.sub(
        "THE COPYRIGHT HOLDERS? (AND|OR) CONTRIBUTORS", "MADE-UP, INC.", bsd
    )
    bsd_with_holder = re.sub(
        r"\d\. ",
        "\n * ",
        bsd_with_holder.replace("the copyright holder", "Made-up, Inc."),
    )
    copyright_notice = "Copyright 2020 Made-up, Inc. All rights reserved."
    cases = [
        (f"MIT License Copyright (c) 2020 Some One {mit}", "MIT", ["MIT"]),
        (f"Copyright (c) 2020 Some One {bsd}", "BSD-3-Clause", ["BSD-3-Clause"]),
        (f"{copyright_notice}\n\n{bsd_with_holder}", "BSD-3-Clause", ["BSD-3-Clause"]),
        (read_licence_text("ISC").replace("THE AUTHOR", "SOME ONE"), "ISC", ["ISC"]),
        (f'{{"name": "tool", "licence": "{mit}", "version": 1}}', None, ["MIT"]),
        (f"Copyright 2020 Someone. Commercial use is forbidden.\n{mit}", None, ["MIT"]),
        (mit.replace("HOLDERS BE", "HOLDERS, EXCEPT FOR PAID USE, BE"), None, []),
        (
            bsd.replace("Neither the name", "The name").replace(" nor ", " and "),
            None,
            [],
        ),
        (f"Read me\n{copyright_notice}", None, ["LicenseRef-All-Rights-Reserved"]),
    ]
    docs_df = create_documents_df(spark, enumerate(text for text, *_ in cases))
    scanned_df = scan_licences(docs_df, standard_catalogue(spark))
    expected = [(doc_id, *result) for doc_id, (_, *result) in enumerate(cases)]
    assert_rows_equal(
        scanned_df.select("doc_id", "licence", "matches.licence"), expected
    )


def test_detects_licences_of_installed_packages(spark):
    marker_phrases = {
        "MIT": "to any person obtaining a copy of this software",
        "BSD": "redistribution and use in source and binary forms",
        "Apache": "terms and conditions for use reproduction and distribution",
    }
    files = [
        file for package in metadata.distributions() for file in package.files or ()
    ]
    paths = [
        file.locate() for file in files if re.match("LICEN[CS]E|COPYING", file.name)
    ]
    texts = sorted(
        {path.read_text(errors="replace") for path in paths if path.is_file()}
    )
    rows = scan_licences(
        create_documents_df(spark, enumerate(texts)), standard_catalogue(spark)
    ).collect()
    for family, phrase in marker_phrases.items():
        candidates = [
            row for row in rows if phrase in reference_canonicalize(texts[row.doc_id])
        ]
        detected = [
            any(match.licence.startswith(family) for match in row.matches)
            for row in candidates
        ]
        assert detected and sum(detected) >= 0.9 * len(detected)


def test_rejects_oversized_catalogue(spark):
    with pytest.raises(ValueError, match="over 5 different"):
        scan_licences(
            create_documents_df(spark, []), standard_catalogue(spark), max_outlines=5
        )


def test_custom_catalogue_handles_ties_and_null_or_empty_entries(spark, tmp_path):
    for name in ("Zeta-1.0", "Alpha-1.0"):
        (tmp_path / f"{name}.txt").write_text("Do as\nyou like.")
    invalid_rows = [(None, "do as you like"), ("Null", None), ("Blank", "")]
    invalid_df = table(spark, invalid_rows, "licence string, text string")
    docs_df = create_documents_df(spark, [(1, "DO AS YOU LIKE"), (2, ""), (None, None)])
    scanned_df = scan_licences(
        docs_df, read_catalogue(spark, str(tmp_path)).union(invalid_df)
    )
    assert_rows_equal(
        scanned_df.select("doc_id", "licence", "matches.licence"),
        [(1, "Alpha-1.0", ["Alpha-1.0", "Zeta-1.0"]), (2, None, []), (None, None, [])],
    )


def test_report_detects_notices_in_sample_corpus(spark, corpus_dir, corpus_rows):
    licence_by_notice = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    expected = []
    for doc_id, text in set(corpus_rows):
        licences = [
            licence
            for notice, licence in licence_by_notice.items()
            if notice in (text or "").split("\n")
        ]
        expected.append(
            (doc_id, sha256_hex(reference_canonicalize(text)), ",".join(licences))
        )
    assert any(row[2] for row in expected)
    report_df = jobs.licence_scan(spark, corpus_dir)
    assert_rows_equal(
        report_df.select("doc_id", "canonical_sha256", "licences"), expected
    )
