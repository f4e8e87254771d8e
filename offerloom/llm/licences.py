"""Licence detection by canonical digest.

Copies of a licence differ in layout, copyright notices, the holder's name and a few spellings.
After normalisation (see :mod:`offerloom.llm.licence_text`) they are identical, so detecting a
licence is a hash join on its digest.
"""

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from importlib import resources
from itertools import accumulate, groupby, product

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerloom.llm.frames import DIGEST_COLUMNS, digest, materialize, text_bytes
from offerloom.llm.licence_digests import (
    LICENCE_SIGNATURES,
    TERMS_ONLY_DIGESTS,
    FULL_TEXT_DIGESTS,
)
from offerloom.llm.licence_text import (
    RIGHTS_RESERVED_PHRASE,
    canonical_lines,
    canonical_text,
)
from offerloom.llm.tasks import with_computed_columns
from offerloom.operators.joins import broadcast_if_small
from offerloom.sources.storage import create_local_df

DOCUMENT = "document"
PARAGRAPH = "paragraph"
LINE = "line"
EXCERPT = "excerpt"
PREFIX_CHARS = 40
MAX_SIGNATURES = 100_000

# Shorter texts are notices that surrounding words could negate, so they must match whole lines.
MIN_EMBEDDED_CHARS = 200

# Licence names used in titles and one-line notices, and the prefixes of those notices.
LICENCE_NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International License",),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GPLv3"),
    "ISC": ("ISC License", "ISC License (ISC)"),
    "MIT": ("MIT License", "MIT License (MIT)"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0",),
}
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
    "SPDX-License-Identifier:",
)
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_END_OF_TERMS_MARKER = "END OF TERMS AND CONDITIONS"
_METADATA_SCHEMA = "canonical_sha256 string, opening string, lengths array<long>"
_CATALOGUE_SCHEMA = f"licence string, text string, {_METADATA_SCHEMA}"


def _broadcast_signatures(catalogue: DataFrame, max_outlines: int) -> Broadcast:
    """Broadcast an Aho-Corasick automaton of licence prefixes and lengths, for locating excerpts."""
    prefix = F.substring("opening", 1, PREFIX_CHARS)
    signatures = (
        catalogue.filter(prefix != "")
        .select(prefix, F.explode("lengths"))
        .dropna()
        .distinct()
    )
    rows = signatures.limit(max_outlines + 1).collect()
    if len(rows) > max_outlines:
        raise ValueError(
            f"The catalogue has over {max_outlines} different openings and lengths."
        )
    automaton = ahocorasick.Automaton()
    for prefix, length in rows:
        automaton.add_word(
            f" {prefix}", (*automaton.get(f" {prefix}", ()), (len(prefix), length))
        )
    automaton.make_automaton()
    return catalogue.sparkSession.sparkContext.broadcast(automaton)


def _find_excerpts(
    text: str, line_starts: list[int], outlines: ahocorasick.Automaton
) -> Iterator[tuple[int, int]]:
    """Yield the word-aligned spans of a canonical text that match a known prefix and length."""
    line_boundaries = set(line_starts)
    padded = f" {text} "
    for prefix_end, lengths in outlines.iter(padded) if len(outlines) else ():
        for prefix_length, length in lengths:
            start = prefix_end - prefix_length
            is_line_aligned = {start, start + length + 1} <= line_boundaries
            is_word_aligned = padded.startswith(" ", start + length + 1)
            if is_line_aligned or (is_word_aligned and length >= MIN_EMBEDDED_CHARS):
                yield start, start + length


def _extract_passages(spelled: bytes, outlines: Broadcast) -> tuple[list[tuple]]:
    """Return the line range, scope and digest of a text and its paragraphs, lines and excerpts."""
    raw = spelled.decode(errors="replace")
    (lines, rights_reserved_lines), is_blank = canonical_lines(raw), [
        not line.strip() for line in raw.splitlines()
    ]
    nonempty_line_nos = [line_no for line_no, line in enumerate(lines) if line]
    text = " ".join(filter(None, lines))
    starts = list(
        accumulate(
            (len(lines[line_no]) + 1 for line_no in nonempty_line_nos), initial=0
        )
    )
    line_spans = {
        line_no: (starts[i], starts[i + 1] - 1)
        for i, line_no in enumerate(nonempty_line_nos)
    }

    # If passages share a span, the scope assigned last takes precedence.
    scopes = dict.fromkeys(_find_excerpts(text, starts, outlines.value), EXCERPT)
    scopes |= dict.fromkeys(line_spans.values(), LINE)
    for _, block in groupby(range(len(is_blank)), key=is_blank.__getitem__):
        if block_spans := [
            line_spans[line_no] for line_no in block if line_no in line_spans
        ]:
            scopes[block_spans[0][0], block_spans[-1][1]] = PARAGRAPH
    extra_passages = [
        (line_no, line_no, LINE, RIGHTS_RESERVED_PHRASE)
        for line_no in rights_reserved_lines
    ]
    if text:
        scopes[0, len(text)] = DOCUMENT
    else:
        first, last = min(rights_reserved_lines, default=0), max(
            rights_reserved_lines, default=0
        )
        extra_passages = [
            (
                first,
                last,
                DOCUMENT,
                RIGHTS_RESERVED_PHRASE * bool(rights_reserved_lines),
            )
        ]

    def build_passage(first: int, last: int, scope: str, content: str) -> tuple:
        return first + 1, last + 1, scope, sha256(content.encode()).hexdigest()

    passages = [build_passage(*passage) for passage in extra_passages]
    for (start, end), scope in scopes.items():
        first, last = (
            nonempty_line_nos[bisect_right(starts, offset) - 1]
            for offset in (start, end)
        )
        passages.append(build_passage(first, last, scope, text[start:end]))
    return (passages,)


def _with_passages(docs: DataFrame, outlines: Broadcast) -> DataFrame:
    fields = "first_line: int, last_line: int, scope: string, canonical_sha256: string"
    extract = partial(_extract_passages, outlines=outlines)
    passages = with_computed_columns(
        docs, [text_bytes()], extract, f"passages array<struct<{fields}>>"
    )
    return passages.select("*", F.inline("passages")).drop("text", "passages")


def standard_catalogue(spark: SparkSession) -> DataFrame:
    """Return ``licence`` and ``text`` for common licences, their file headers and one-line notices.

    Long licences have a ``canonical_sha256``, an ``opening`` and ``lengths`` instead of a text.
    """
    titles = {
        licence: [
            f"{article} {name}"
            for article in ("", "the", "a")
            for name in (licence, *names)
        ]
        for licence, names in LICENCE_NAMES.items()
    }
    rows = [(RIGHTS_RESERVED, RIGHTS_RESERVED_PHRASE)]
    for licence in titles:
        notices = product(NOTICE_PREFIXES, titles[licence])
        rows += [(licence, " ".join(notice)) for notice in notices]
    for file in (resources.files(__package__) / "licence_texts").iterdir():
        licence, text = (
            file.name.removesuffix(".txt").removesuffix(".header"),
            file.read_text(),
        )
        family = f"{licence.partition('-')[0]} License"
        headings = "", family, f"The {family}", *titles.get(licence, ())
        bodies = dict.fromkeys([text, text.partition(_END_OF_TERMS_MARKER)[0]])
        rows += [(licence, "\n".join(parts)) for parts in product(headings, bodies)]
    entries = [(licence, text, None, None, None) for licence, text in rows]
    for digests in (FULL_TEXT_DIGESTS, TERMS_ONLY_DIGESTS):
        entries += [
            (name, None, hex_digest, *LICENCE_SIGNATURES[name])
            for name, hex_digest in digests.items()
        ]
    return create_local_df(spark, entries, StructType.fromDDL(_CATALOGUE_SCHEMA))


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder of ``IDENTIFIER.txt`` files, such as the SPDX licence list."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    licence = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(licence.alias("licence"), F.col("value").alias("text"))


def _compute_text_metadata(spelled: bytes) -> tuple[str, str, list[int]]:
    text = canonical_text(spelled.decode(errors="replace"))
    return sha256(text.encode()).hexdigest(), text[:PREFIX_CHARS], [len(text)]


def _prepare_catalogue(catalogue: DataFrame) -> DataFrame:
    """Return each licence's digests and signatures, whether supplied or computed from its text."""
    catalogue = catalogue.to(StructType.fromDDL(_CATALOGUE_SCHEMA))
    texts = catalogue.select("licence", "text").dropna()
    entries = with_computed_columns(
        texts, [text_bytes()], _compute_text_metadata, _METADATA_SCHEMA
    ).unionByName(catalogue)
    is_nonempty = F.col("canonical_sha256") != sha256(b"").hexdigest()
    return (
        entries.drop("text")
        .filter(F.col("licence").isNotNull() & is_nonempty)
        .distinct()
    )


def scan_licences(
    docs: DataFrame, catalogue: DataFrame, max_outlines: int = MAX_SIGNATURES
) -> DataFrame:
    """Match each document, and its paragraphs, lines and excerpts, against a licence catalogue.

    An excerpt is any other span of words with the signature (prefix and length) of a known text.
    Excerpts contained in a longer match, such as the sample header in a licence, are not reported.
    Nor is "all rights reserved" when a licence follows it, as it is part of the copyright notice.

    Each ``catalogue`` row has a ``licence`` with its ``text``, its ``canonical_sha256`` or both.
    To match as an excerpt, a digest-only row needs the canonical text's prefix (``opening``) and
    its possible ``lengths`` in characters. All signatures are broadcast, so a catalogue with more
    than ``max_outlines`` of them raises ``ValueError``.

    Returns one row per document: ``doc_id``; the ``canonical_sha256`` of the full text; the
    ``licence`` that matches the full text, or null; and all ``matches``, with their licence, scope
    and 1-based line range. Matching is exact: any changed, added or missing word prevents it. So a
    licence with extra terms before or after it appears in ``matches``, but not as the ``licence``.

    Null texts and texts without words get the digest of the empty string and match nothing. If
    several licences share a text, all are matches and the first by name is the ``licence``. Rows
    with the same id and text are deduplicated. Other columns are ignored.
    """
    is_document = F.col("scope") == DOCUMENT
    known_licences = materialize(_prepare_catalogue(catalogue))
    signatures = _broadcast_signatures(known_licences, max_outlines)
    is_match = F.col("licence").isNotNull()
    match = F.struct("first_line", "last_line", "scope", "licence")
    reported_matches_sql = f"""filter(matches, part -> CASE
        WHEN part.licence = '{RIGHTS_RESERVED}' THEN part.first_line > coalesce(last_licensed, 0)
        WHEN part.scope != '{EXCERPT}' THEN true
        ELSE NOT exists(matches, whole ->
            whole.first_line <= part.first_line AND part.last_line <= whole.last_line
            AND (whole.first_line < part.first_line OR part.last_line < whole.last_line
                 OR whole.scope != '{EXCERPT}')) END)"""
    return (
        _with_passages(
            docs.select("doc_id", "text", *digest(F.col("text"))), signatures
        )
        .join(
            broadcast_if_small(known_licences.drop("opening", "lengths")),
            "canonical_sha256",
            "left",
        )
        .filter(is_document | is_match)
        .groupBy("doc_id", *DIGEST_COLUMNS)
        .agg(
            F.min(F.when(is_document, F.col("canonical_sha256"))).alias(
                "canonical_sha256"
            ),
            F.min(F.when(is_document, F.col("licence"))).alias("licence"),
            F.sort_array(F.collect_set(F.when(is_match, match))).alias("matches"),
            F.expr(
                f"max(if(licence != '{RIGHTS_RESERVED}', last_line, NULL)) AS last_licensed"
            ),
        )
        .withColumn("matches", F.expr(reported_matches_sql))
        .drop(*DIGEST_COLUMNS, "last_licensed")
    )
