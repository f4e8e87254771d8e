"""Normalise licence text so that copies of a licence share one canonical form.

The rules follow the SPDX matching guidelines. Case, punctuation, layout, list markers, copyright
notices and some spelling variants are ignored, as is the holder's name where the terms have a
placeholder for it. A word that could state a licence term is never treated as part of a name.
"""

import re
import unicodedata

RIGHTS_RESERVED_PHRASE = "all rights reserved"

# Spelling variants mapped to their canonical form.
EQUIVALENT_WORDS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licencee": "licensee",
    "licencees": "licensees",
    "licences": "licenses",
    "licencing": "licensing",
    "licencor": "licensor",
    "offence": "offense",
    "organisation": "organization",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}
EQUIVALENT_PHRASES = {
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "expressed or implied": "express or implied",
    "modify and or distribute this software": "modify and distribute this software",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "notice including the next paragraph shall": "notice shall",
    "per cent": "percent",
    "sub license": "sublicense",
}

# Words that end a holder's name because they grant rights, restrict them or start a sentence.
TERM_WORDS = frozenset(
    """all are can cannot commercial confidential do everyone except forbidden granted if is license
    licensed may must never no noncommercial not only permission permitted prohibited proprietary
    redistribution released restricted shall these this under unless use used without you""".split()
)

# Lowercase words that are common in holder names.
NAME_WORDS = frozenset(
    """affiliates al and at authors by c contributors de der developers du et for individual its of
    or other others present project team the to van von""".split()
)

_NON_HOLDER_WORDS_PATTERN = "|".join(sorted(TERM_WORDS - {"this"}))
_HOLDER_PATTERN = rf"(?:(?!(?:{_NON_HOLDER_WORDS_PATTERN})\s)\S+ ){{1,16}}?"

# Patterns for clauses that name the holder, mapped to their canonical wording.
HOLDER_TEMPLATES = {
    f"neither {_HOLDER_PATTERN}nor {_HOLDER_PATTERN}may be used to endorse": "no name may be used to endorse",
    f"the names? {_HOLDER_PATTERN}may not be used to endorse": "no name may be used to endorse",
    f"software is provided by {_HOLDER_PATTERN}as is": "software is provided as is",
    f"as is and {_HOLDER_PATTERN}disclaims? all": "as is and the holder disclaims all",
    f"no event shall {_HOLDER_PATTERN}be liable": "no event shall the holder be liable",
}


def _compile_phrase_pattern(pattern: str) -> re.Pattern:
    """Compile a phrase to match across lines, with its first word as a literal prefix for speed."""
    first, rest = pattern.split(" ", 1)
    return re.compile(rf"{first}(?<!\S{first}) {rest}(?!\S)".replace(" ", r"\s+"))


_REWRITE_RULES = {
    _compile_phrase_pattern(pattern): replacement
    for pattern, replacement in (EQUIVALENT_PHRASES | HOLDER_TEMPLATES).items()
}
_RIGHTS_RESERVED_RE = _compile_phrase_pattern(RIGHTS_RESERVED_PHRASE)
_WORD_RE = re.compile(r"[^\W_]+|&")
_LIST_MARKER_RE = re.compile(
    r"([.:;]\W{0,500}?\s)(?:\(?(?:\d{1,2}|[a-zA-Z])\)|\d{1,2}\.)(?=\s)"
)

# To exclude prose about copyright, a notice must have a symbol or year, or start a line with a name.
_NOTICE_RE = re.compile(
    r"©|\([cC]\)(?= *\d{4})|(?i:(?:portions +)?copyright)(?=:? *(?:©|\([cC]\)|[\d<\[{]))"
    r"|^[^\w\n]{0,40}Copyright(?= +(?!Holder|Owner|Notice|Licen)(?:[A-Z]|\w+, Inc))",
    re.MULTILINE,
)
_NOTICE_HINTS = ("opyright", "OPYRIGHT", "©", "(c)", "(C)")
_TOKEN_RE = re.compile(r"(\s*)(\S{1,200})")
_ADDRESS_RE = re.compile(r"@|://|\w\.[a-z]{2}")
_SENTENCE_END_RE = re.compile(r"(?<!\b[A-Z])(?<!\b(?:Jr|St|Co))(?<!\d)[.!;][^\w,]*$")
_NAME_CONTINUATION_RE = re.compile(
    r"(?<=[,&])|(?<= and)|\s[\s#*/;%-]*(?:and |[<&]|\(?http)"
)
_MAX_PLAIN_WORDS = 1
_MAX_NOTICE_CHARS = 400


def _canonical_words(text: str) -> list[str]:
    words = _WORD_RE.findall(unicodedata.normalize("NFKC", text).casefold())
    return list(map(EQUIVALENT_WORDS.get, words, words))


def _find_notice_end(text: str, position: int) -> int:
    """Return the end offset of the years and names after a copyright mark ending at ``position``.

    A notice ends with its sentence, or with its line unless the list of names continues. If other
    text comes first, the notice ends before the line or capitalised word that starts that text.
    """
    fallback_end = None
    is_first_line = True
    n_plain_words = 0
    max_end = position + _MAX_NOTICE_CHARS
    while match := _TOKEN_RE.match(text, position):
        whitespace, token = match.groups()
        if whitespace.count("\n") > 1 or token == "Copyright":
            break
        if "\n" in whitespace:
            if not _NAME_CONTINUATION_RE.match(text, position):
                break
            fallback_end, is_first_line = position, False
        words = [] if _ADDRESS_RE.search(token) else _canonical_words(token)
        if is_first_line and (
            fallback_end is None or token.lstrip("(\"'")[:1].isupper()
        ):
            fallback_end = position
        is_plain = token.islower() and not NAME_WORDS.issuperset(words)
        n_plain_words += is_plain and not _is_placeholder(text, match.start(2))
        is_prose = n_plain_words > _MAX_PLAIN_WORDS or (is_plain and not is_first_line)
        if is_prose or TERM_WORDS.intersection(words) or match.end() > max_end:
            return fallback_end
        position = match.end()
        if _SENTENCE_END_RE.search(token) and not _NAME_CONTINUATION_RE.match(
            text, position
        ):
            break
    return position


def _is_placeholder(text: str, position: int) -> bool:
    """Return whether ``position`` is inside brackets, as in ``<name of author>``."""
    return bool(
        re.search(r"[<\[{][^>\]}]*\Z", text[max(position - 40, 0) : position + 1])
    )


def _strip_copyright_notices(text: str) -> str:
    """Replace each copyright notice with a full stop, preserving its line breaks."""
    parts, offset = [], 0
    if any(hint in text for hint in _NOTICE_HINTS):
        while notice := _NOTICE_RE.search(text, offset):
            end = _find_notice_end(text, notice.end())
            parts += (
                text[offset : notice.start()],
                ". ",
                "\n" * text.count("\n", notice.start(), end),
            )
            offset = end
    return "".join([*parts, text[offset:]])


def _apply_rewrite(text: str, pattern: re.Pattern, replacement: str) -> str:
    """Replace each match, keeping its line breaks before the last word of ``replacement``."""
    head, _, last_word = replacement.rpartition(" ")
    return pattern.sub(
        lambda match: head + " " + "\n" * match[0].count("\n") + last_word, text
    )


def canonical_lines(text: str) -> tuple[list[str], list[int]]:
    """Return the canonical lines and the indexes of lines that only say "all rights reserved".

    That phrase is the end of a copyright notice, so it is removed from the canonical lines.
    """
    text = _strip_copyright_notices("\n".join(text.splitlines()))
    lines = [
        " ".join(_canonical_words(line))
        for line in _LIST_MARKER_RE.sub(r"\1", f". {text}").split("\n")
    ]
    original = rewritten = "\n".join(lines)
    for pattern, replacement in (*_REWRITE_RULES.items(), (_RIGHTS_RESERVED_RE, "")):
        rewritten = _apply_rewrite(rewritten, pattern, replacement)
    if rewritten == original:
        return lines, []
    rights_reserved_lines = [
        line_no for line_no, line in enumerate(lines) if line == RIGHTS_RESERVED_PHRASE
    ]
    return [
        " ".join(line.split()) for line in rewritten.split("\n")
    ], rights_reserved_lines


def canonical_text(text: str) -> str:
    """Return the canonical form of a text, or "all rights reserved" if that is its only content."""
    lines, rights_reserved_lines = canonical_lines(text)
    return " ".join(filter(None, lines)) or RIGHTS_RESERVED_PHRASE * bool(
        rights_reserved_lines
    )
