"""Synthetic documents for the tests."""

import hashlib
import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

_SYLLABLES = (
    "ka lo mi ren tu sha vo ne dir ast que ña ül é bro fi gan zu pel owi".split()
)

# The operators' intermediate and output column names, plus two names that need quoting.
INTERNAL_COLUMNS = (
    *(
        "row",
        "count",
        "salt",
        "task",
        "number",
        "shift",
        "digest_high",
        "DIGEST_LOW",
        "first",
    ),
    *(
        "Kept",
        "n_words",
        "fingerprint",
        "root",
        "runs",
        "trigger",
        "shortened_text",
        "word",
    ),
    *(
        "contaminated",
        "item_ids",
        "token_ids",
        "n_tokens",
        "decoded",
        "score",
        "shard",
        "slot",
    ),
    *("licence", "scope", "file", "start", "row.text", "two words"),
)


def generate_prose(n_words: int, seed: int = 0) -> str:
    """Generate sentences and lines of pseudo-words that compress like real prose."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1], k=n_words)
    cased_words = [word.capitalize() if rng.random() < 0.1 else word for word in words]
    return "".join(
        word + separator for word, separator in zip(cased_words, separators)
    ).rstrip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge cases: null and duplicate IDs, duplicate rows, and null, blank, unusual and very long texts."""
    return [
        (1, generate_prose(120, 1)),
        (2, None),
        (3, ""),
        (4, " \t\r\n\v\f "),
        (5, "One"),
        (6, "ÉCOLE école naïve 漢字かな 🙂🙂 J̌ é \x00nul\x1f   �"),
        (
            7,
            "It's I'LL we've 'em 3.14 ... ?! a,b;c <|endoftext|> <|ENDOFTEXT|>  two   spaces ",
        ),
        (8, generate_prose(300, 2)),
        (8, generate_prose(300, 2)),
        (9, generate_prose(90, 3)),
        (9, generate_prose(80, 4)),
        (None, generate_prose(100, 5)),
        (None, None),
        (-(2**63), "lowest id"),
        (10, generate_prose(30_000, 6)),
        (11, "a" * 3000),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return table(spark, rows, "doc_id long, text string")


def with_extra_columns(df: DataFrame) -> DataFrame:
    """Add the :data:`INTERNAL_COLUMNS`, each filled with its own name."""
    return df.select("*", *(F.lit(name).alias(name) for name in INTERNAL_COLUMNS))


def sha256_hex(content: str | bytes) -> str:
    """Return the SHA-256 hex digest of the content, as used in the reports."""
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
