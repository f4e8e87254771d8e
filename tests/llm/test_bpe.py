"""Test byte-level BPE against tiktoken, for full encoding and incremental appends and edits."""

import base64
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerloom.llm import bpe, jobs
from offerloom.llm.prefix_encoder import SPLIT_PATTERN, PrefixEncoder, pretokenize
from tests.llm.corpora import create_documents_df, generate_prose, sha256_hex
from tests.support import assert_rows_equal, table

TRICKY_TEXT = st.text("ab e'lstrv \n\t.!019é漢🙂 \x1c\x85", max_size=30)
HYPOTHESIS_SETTINGS = settings(
    max_examples=500, deadline=None, database=None, derandomize=True
)


def build_tiktoken_encoding(encoder: PrefixEncoder) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks_path(tokenizer_dir):
    return str(tokenizer_dir / jobs.BYTE_RANKS_FILE)


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return PrefixEncoder((tokenizer_dir / jobs.BYTE_RANKS_FILE).read_text())


@pytest.fixture(scope="module")
def library(encoder):
    return build_tiktoken_encoding(encoder)


def test_report_matches_tiktoken(spark, corpus_dir, corpus_rows, library):
    expected = []
    for doc_id, text in corpus_rows:
        token_ids = library.encode_ordinary(text or "")
        digests = sha256_hex(" ".join(map(str, token_ids))), sha256_hex(text or "")
        expected.append((doc_id, len(token_ids), *digests))
    assert_rows_equal(jobs.byte_bpe_round_trip(spark, corpus_dir), expected)


@HYPOTHESIS_SETTINGS
@given(text=TRICKY_TEXT | st.text(max_size=30))
def test_encoding_matches_tiktoken_and_round_trips(encoder, library, text):
    token_ids = encoder.encode(text).tolist()
    assert (
        token_ids == library.encode_ordinary(text)
        and encoder.decode(token_ids) == text.encode()
    )


def test_code_point_classification_matches_tiktoken():
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for pattern, sample in ((r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n")):
        class_encoding = tiktoken.Encoding(
            "test", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        class_chars = [
            char for char in all_chars if len(pretokenize(sample + char)) == 1
        ]
        assert "".join(class_chars).encode() == bytes(
            class_encoding.encode_ordinary(all_chars)
        )


def test_prefix_table_encodes_every_prefix(encoder, library):
    word = "antidisestablishmentarianismaaaaaaaaathethethe"
    last_tokens = encoder.last_tokens(word.encode())
    for length in range(len(word) + 1):
        assert encoder.read_table(last_tokens[:length]) == library.encode_ordinary(
            word[:length]
        )


@pytest.mark.parametrize("seed", range(5))
def test_supports_vocabularies_with_arbitrary_rank_order(seed):
    rng = random.Random(seed)
    merged_tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 4))) for _ in range(40)
    )
    tokens = [bytes([byte]) for byte in range(256)] + list(merged_tokens)
    lines = [
        f"{base64.b64encode(token).decode()} {rank}"
        for rank, token in enumerate(tokens)
    ]
    encoder = PrefixEncoder("\n".join(lines))
    tiktoken_encoding = build_tiktoken_encoding(encoder)
    for _ in range(300):
        text = "".join(rng.choices("abc", k=rng.randint(1, 25)))
        assert encoder.encode(text).tolist() == tiktoken_encoding.encode_ordinary(text)


@HYPOTHESIS_SETTINGS
@given(before=TRICKY_TEXT, old=TRICKY_TEXT, after=TRICKY_TEXT, new=TRICKY_TEXT)
def test_incremental_edit_matches_full_encoding(
    encoder, library, before, old, after, new
):
    text, last_tokens, _ = encoder.edit("", [], 0, 0, before + old + after)
    text, last_tokens, _ = encoder.edit(
        text, last_tokens, len(before), len(before + old), new
    )
    assert (text, last_tokens) == encoder.edit("", [], 0, 0, before + new + after)[:2]
    assert encoder.read_table(last_tokens) == library.encode_ordinary(text)


def test_appends_and_edits_recompute_only_affected_region(spark, ranks_path, library):
    long_text = f"{generate_prose(2000)} unbeliev"
    encoded_df = bpe.with_prefix_tables(
        create_documents_df(spark, [(1, long_text), (2, None)]), ranks_path
    )
    appended_df = bpe.append_text(encoded_df, ranks_path, F.lit("able"))
    assert_rows_equal(
        appended_df.select("text", "token_ids", "n_recomputed"),
        [
            (text, library.encode_ordinary(text), 4)
            for text in (f"{long_text}able", "able")
        ],
    )
    for row in bpe.apply_edits(
        encoded_df, ranks_path, F.lit(500), F.lit(510), F.lit("x y")
    ).collect():
        assert row.text == (
            f"{long_text[:500]}x y{long_text[510:]}" if row.doc_id == 1 else "x y"
        )
        assert (
            row.token_ids == library.encode_ordinary(row.text) and row.n_recomputed < 30
        )


def test_decode_handles_empty_null_and_unknown_token_ids(spark, ranks_path, library):
    sequences = [library.encode_ordinary("né 🙂"), [], None, [10**6], [None]]
    sequences_df = table(spark, enumerate(sequences), "n int, token_ids array<int>")
    assert_rows_equal(
        bpe.decode(sequences_df, ranks_path).select("n", "decoded"),
        enumerate(["né 🙂".encode(), b"", b"", None, None]),
    )


def test_encode_handles_invalid_utf8_and_column_name_collisions(
    spark, ranks_path, library
):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.sql(
        "SELECT string(X'61FF62') AS text, 'old' AS token_ids, 'mine' AS decoded"
    )
    assert_rows_equal(
        bpe.encode(docs_df, ranks_path).select("token_ids", "decoded"),
        [(library.encode_ordinary("a�b"), "mine")],
    )
