"""Test the stored digests against the licence texts installed on Debian systems."""

from pathlib import Path

import pytest

from offerloom.llm.licence_digests import TERMS_ONLY_DIGESTS, FULL_TEXT_DIGESTS
from offerloom.llm.licences import scan_licences, standard_catalogue
from tests.llm.corpora import create_documents_df
from tests.support import assert_rows_equal

SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")
END_OF_TERMS_MARKER = "END OF TERMS AND CONDITIONS"


def read_system_licence(licence: str) -> str:
    filename = (
        licence.removesuffix(".0-only").removesuffix("-only").removesuffix("-1.0-Perl")
    )
    return (SYSTEM_LICENCES_DIR / filename).read_text()


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(), reason="no installed licence texts"
)
def test_long_licences_match_when_reformatted_but_not_when_reworded(spark):
    cases = [
        (
            read_system_licence(name).partition(END_OF_TERMS_MARKER)[0]
            + END_OF_TERMS_MARKER,
            name,
        )
        for name in TERMS_ONLY_DIGESTS
    ]
    for name in FULL_TEXT_DIGESTS:
        text = read_system_licence(name)
        # The copyright holder and the altered wording are fictional test data.
        commented_text = "Copyright (C) 2020 Some One\n" + text.replace("\n", "\r\n# ")
        cases += [(text, name), (commented_text.replace("License", "LICENCE"), name)]
        cases.append((text.replace(" not ", " "), None))
    texts, expected_licences = zip(*cases)
    scanned_df = scan_licences(
        create_documents_df(spark, enumerate(texts)), standard_catalogue(spark)
    )
    assert_rows_equal(
        scanned_df.select("doc_id", "licence"), enumerate(expected_licences)
    )


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(), reason="no installed licence texts"
)
def test_detects_long_licences_embedded_in_other_text(spark):
    cases = [
        (
            read_system_licence(name).partition(END_OF_TERMS_MARKER)[0]
            + END_OF_TERMS_MARKER,
            name,
        )
        for name in TERMS_ONLY_DIGESTS
    ]
    cases += [(read_system_licence(name), name) for name in FULL_TEXT_DIGESTS]
    texts = [f"Read me\n{text}\nThe end" for text, _ in cases]
    scanned_df = scan_licences(
        create_documents_df(spark, enumerate(texts)), standard_catalogue(spark)
    )
    # An MPL-2.0 exhibit contains a paragraph that also matches as a standalone notice.
    embedded_notices = {"MPL-2.0": ["MPL-2.0"]}
    expected = [[name, *embedded_notices.get(name, ())] for _, name in cases]
    assert_rows_equal(
        scanned_df.select("doc_id", "matches.licence"), enumerate(expected)
    )
