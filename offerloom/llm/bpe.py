"""Byte-level BPE on DataFrames: encoding, decoding, and exact re-encoding after appends and edits.

Every operator runs row by row without a shuffle, using the prefix tables from
:mod:`offerloom.llm.prefix_encoder`. ``ranks_path`` points to a rank file in tiktoken's format.
Special tokens are not recognized and are encoded as ordinary text.
"""

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.llm.frames import text_bytes
from offerloom.llm.prefix_encoder import PrefixEncoder
from offerloom.llm.tasks import with_computed_columns
from offerloom.llm.vocabularies import broadcast_vocabulary


@lru_cache(maxsize=1)
def _get_cached_encoder(rank_file: str) -> PrefixEncoder:
    """Return the worker's shared encoder, so that its caches are reused across tasks."""
    return PrefixEncoder(rank_file)


def _make_encoder_factory(
    df: DataFrame, ranks_path: str
) -> Callable[[], PrefixEncoder]:
    ranks_broadcast = broadcast_vocabulary(df.sparkSession, ranks_path)
    cache = []

    def get_encoder() -> PrefixEncoder:
        if not cache:
            cache.append(_get_cached_encoder(ranks_broadcast.value))
        return cache[0]

    return get_encoder


def encode(docs: DataFrame, ranks_path: str, decode_again: bool = False) -> DataFrame:
    """Add ``token_ids`` and, if ``decode_again`` is set, the round-tripped bytes as ``decoded``.

    A null or empty text has no tokens. Invalid UTF-8 is encoded as U+FFFD. Runtime is linear in
    text length, even if the text is a single word. Duplicate rows are preserved.
    """
    get_encoder = _make_encoder_factory(docs, ranks_path)

    def encode_row(text: bytes) -> tuple:
        ids = get_encoder().encode(text.decode(errors="replace"))
        return (ids, get_encoder().decode(ids)) if decode_again else (ids,)

    schema = (
        "token_ids array<int>, decoded binary"
        if decode_again
        else "token_ids array<int>"
    )
    return with_computed_columns(docs, [text_bytes()], encode_row, schema)


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which may end mid-character.

    A null array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    """
    get_encoder = _make_encoder_factory(encoded_df, ranks_path)

    def decode_row(ids: list[int] | None) -> tuple:
        try:
            return (get_encoder().decode(ids or ()),)
        except IndexError:
            return (None,)

    return with_computed_columns(
        encoded_df, [F.col("token_ids")], decode_row, "decoded binary"
    )


def apply_edits(
    encoded_df: DataFrame,
    ranks_path: str,
    start: Column,
    end: Column,
    replacement: Column,
) -> DataFrame:
    """Replace the characters in ``[start, end)`` of each text and re-encode it incrementally.

    ``encoded_df`` comes from :func:`with_prefix_tables` or an earlier edit. ``text``,
    ``last_tokens`` and ``token_ids`` are updated to match a full encoding of the new text, and
    ``n_recomputed`` counts the recomputed bytes. Offsets are zero-based and clamped to the text.
    A null offset means the end of the text, a null replacement is treated as empty, and a null
    prefix table is rebuilt.
    """
    get_encoder = _make_encoder_factory(encoded_df, ranks_path)

    def edit_row(
        raw_text: bytes,
        table: list[int] | None,
        start_pos,
        end_pos,
        raw_insert: bytes | None,
    ) -> tuple:
        text = raw_text.decode(errors="replace")
        insert = (raw_insert or b"").decode(errors="replace")
        start_pos = (
            len(text) if start_pos is None else min(max(start_pos, 0), len(text))
        )
        end_pos = (
            len(text) if end_pos is None else min(max(end_pos, start_pos), len(text))
        )
        if table is None:
            text, table, start_pos, end_pos, insert = (
                "",
                [],
                0,
                0,
                text[:start_pos] + insert + text[end_pos:],
            )
        text, table, n_recomputed = get_encoder().edit(
            text, table, start_pos, end_pos, insert
        )
        return text, table, get_encoder().read_table(table), n_recomputed

    return with_computed_columns(
        encoded_df,
        [text_bytes(), F.col("last_tokens"), start, end, replacement.cast("binary")],
        edit_row,
        "text string, last_tokens array<int>, token_ids array<int>, n_recomputed long",
    )


def append_text(encoded_df: DataFrame, ranks_path: str, suffix: Column) -> DataFrame:
    """Append ``suffix`` to each text using :func:`apply_edits`."""
    null_offset = F.lit(None).cast("int")
    return apply_edits(encoded_df, ranks_path, null_offset, null_offset, suffix)


def with_prefix_tables(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``token_ids`` and ``last_tokens``, the last token of every byte prefix of the text."""
    unencoded_df = docs.withColumn("last_tokens", F.lit(None).cast("array<int>"))
    return append_text(unencoded_df, ranks_path, F.lit(""))
