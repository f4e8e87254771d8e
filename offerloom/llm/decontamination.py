"""Benchmark decontamination: find test set passages in the training corpus.

All word n-grams in the benchmark are indexed in one Aho-Corasick automaton, whose symbols are the
benchmark's word ids. Each document is scanned once, and matches are mapped back to offsets in the
original text. The corpus is never shuffled or joined.
"""

from collections.abc import Sequence
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.llm.automaton import UNKNOWN, Automaton
from offerloom.llm.frames import materialize, text_bytes
from offerloom.llm.tasks import with_batch_columns

WINDOW_WORDS = 10
MAX_BENCHMARK_WORDS = 2_500_000

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(range(0x80)).translate(None, (ascii_letters + digits).encode())
_IS_WORD_BYTE = bytes(byte not in _SEPARATORS for byte in range(256))

# Each word adds up to ten 16-byte states. The same budget is allowed for its text and item id.
_BYTES_PER_WORD = 160

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_CONTAMINATION_SCHEMA = (
    f"n_words long, hit_words {_SPANS_TYPE}, hit_spans {_SPANS_TYPE}, item_ids array<string>, "
    "n_hit long, contaminated boolean"
)


class _Words(NamedTuple):
    """The words of a batch of texts, stored in one buffer with a space around each text."""

    buffer: bytes
    spellings: pa.Array
    byte_spans: np.ndarray
    # Start offset of each text, followed by an end sentinel.
    first_bytes: np.ndarray
    first_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        buffer = b" ".join([b"", *texts.to_pylist(), b""])
        in_word = np.frombuffer(buffer.translate(_IS_WORD_BYTE), bool)
        spans = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2)
        offsets = np.r_[0, np.cumsum(spans[:, 1] - spans[:, 0])]
        word_bytes = buffer.translate(None, _SEPARATORS).lower()
        arrow_buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
        text_offsets = np.cumsum(np.r_[0, pc.binary_length(texts).to_numpy()] + 1)
        words = pa.Array.from_buffers(pa.large_binary(), len(spans), arrow_buffers)
        return cls(
            buffer,
            words,
            spans,
            text_offsets,
            np.searchsorted(spans[:, 0], text_offsets),
        )

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.first_words, word_idx, "right") - 1

    def in_characters(self, *byte_offsets: np.ndarray) -> list[np.ndarray]:
        """Convert byte offsets in the buffer to character offsets."""
        continuations = np.flatnonzero(
            np.frombuffer(self.buffer, np.uint8) & 0xC0 == 0x80
        )
        return [
            offsets - np.searchsorted(continuations, offsets)
            for offsets in byte_offsets
        ]


def _build_span_lists(
    n_texts: int, texts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.ListArray.from_arrays(
        np.searchsorted(texts, np.arange(n_texts + 1)), spans
    )


class BenchmarkIndex:
    """A benchmark's vocabulary, n-gram automaton, and inverted index from n-grams to items."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_words: int):
        words = _Words.of(texts)
        self._vocabulary = words.spellings.unique()
        positions = np.arange(len(words.spellings))
        text_idx = words.text_of(positions)
        remaining = words.first_words[text_idx + 1] - positions
        starts = positions[
            (remaining >= window_words) | (positions == words.first_words[text_idx])
        ]
        lengths = np.minimum(remaining[starts], window_words)
        self._automaton = Automaton(self._symbols(words), starts, lengths)

        self._item_ids = item_ids.drop_null().unique().sort()
        item_idx = (
            pc.index_in(item_ids, self._item_ids)
            .fill_null(-1)
            .to_numpy()[text_idx[starts]]
        )
        ngram_ids = self._automaton.pattern_of[item_idx >= 0]
        self._items = item_idx[item_idx >= 0][np.argsort(ngram_ids)]
        n_items = np.bincount(ngram_ids, minlength=len(self._automaton.lengths))
        self._first_item = np.r_[0, np.cumsum(n_items)].astype(np.int32)

    @classmethod
    def of(
        cls,
        benchmark: DataFrame,
        text_columns: Sequence[str] = ("text",),
        window_words: int = WINDOW_WORDS,
        max_words: int = MAX_BENCHMARK_WORDS,
    ) -> "BenchmarkIndex":
        """Validate the benchmark's size in Spark, then collect it to the driver and index it."""
        text_col = F.explode(F.array(*map(text_bytes, text_columns))).alias("text")
        texts = materialize(
            benchmark.select(F.col("item_id").cast("string"), text_col).distinct()
        )
        n_words = F.regexp_count(F.col("text").cast("string"), F.lit(_WORD_PATTERN))
        n_bytes = F.length("text") + F.length(text_bytes("item_id"))
        size = texts.agg(
            F.greatest(F.sum(n_words), F.sum(n_bytes) / _BYTES_PER_WORD)
        ).first()[0]
        if (size or 0) > max_words:
            raise ValueError(
                f"The benchmark amounts to {size:.0f} words, over the limit of {max_words}. Raise "
                "it if every process has the memory, or screen one suite at a time."
            )
        item_ids, texts = (
            column.combine_chunks() for column in texts.toArrow().columns
        )
        return cls(item_ids.cast(pa.string()), texts, window_words)

    def _symbols(self, words: _Words) -> np.ndarray:
        vocab_idx = pc.index_in(words.spellings, self._vocabulary)
        return vocab_idx.fill_null(UNKNOWN - 1).to_numpy() + 1

    def _items_of(self, ngram_ids: np.ndarray) -> np.ndarray:
        """Return the distinct indices of items containing any of the n-grams, sorted by item id."""
        ngram_ids = np.unique(ngram_ids)
        counts = self._first_item[ngram_ids + 1] - self._first_item[ngram_ids]
        shifts = np.repeat(self._first_item[ngram_ids + 1] - np.cumsum(counts), counts)
        return np.unique(self._items[shifts + np.arange(len(shifts))])

    def _item_lists(
        self, n_texts: int, texts: np.ndarray, ngram_ids: np.ndarray
    ) -> pa.Array:
        order = np.argsort(texts, kind="stable")
        matched_texts, group_starts = np.unique(texts[order], return_index=True)
        items = [
            self._items_of(group) for group in np.split(ngram_ids[order], group_starts)
        ]
        counts = np.zeros(n_texts + 1, np.int64)
        counts[matched_texts + 1] = list(map(len, items[1:]))
        return pa.ListArray.from_arrays(
            np.cumsum(counts), self._item_ids.take(np.hstack(items))
        )

    def scan(self, texts: pa.Array) -> list:
        """Compute the output columns of :func:`find_contamination` for a batch of binary texts."""
        words = _Words.of(texts)
        matches = [np.empty((4, 0), np.int64)]
        for ends, ngram_ids in self._automaton.matches(self._symbols(words)):
            starts = ends - self._automaton.lengths[ngram_ids]
            text_idx = words.text_of(ends - 1)
            within_text = starts >= words.first_words[text_idx]
            matches.append(
                np.stack([starts, ends, text_idx, ngram_ids])[:, within_text]
            )
        starts, ends, text_idx, ngram_ids = np.hstack(matches)
        item_ids = self._item_lists(len(texts), text_idx, ngram_ids)

        # Merge overlapping or adjacent matches within a text into a single span.
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        ends = np.maximum.accumulate(ends[order])
        text_idx = text_idx[order]
        is_new_span = (starts > np.r_[-1, ends][:-1]) | (
            np.diff(text_idx, prepend=-1) > 0
        )
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
        text_idx = text_idx[is_new_span]

        base_word = words.first_words[text_idx]
        base_char, *char_offsets = words.in_characters(
            words.first_bytes[text_idx],
            words.byte_spans[starts, 0],
            words.byte_spans[ends - 1, 1],
        )
        n_hit = np.bincount(text_idx, ends - starts, len(texts)).astype(np.int64)
        return [
            np.diff(words.first_words),
            _build_span_lists(
                len(texts), text_idx, starts - base_word, ends - base_word
            ),
            _build_span_lists(
                len(texts), text_idx, *(offsets - base_char for offsets in char_offsets)
            ),
            item_ids,
            n_hit,
            n_hit > 0,
        ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_benchmark_words: int = MAX_BENCHMARK_WORDS,
) -> DataFrame:
    """Annotate each document with the spans that match the benchmark and the matched item ids.

    ``benchmark`` has an ``item_id`` and ``text_columns``, such as a question and an answer. An
    n-gram is ``window_words`` consecutive words of one such text, or the whole text if shorter.
    Matching ignores ASCII case, punctuation and whitespace. The added columns are ``n_words``;
    ``hit_words`` and ``hit_spans``, the half-open ranges of matched words and original characters;
    ``item_ids``, sorted as strings; ``n_hit``, the matched word count; and ``contaminated``.

    Null texts are treated as empty in both inputs. Duplicate items are listed once, and all items
    that share a matched n-gram are listed. Items with a null id still match but are not listed.
    An empty benchmark matches nothing. Each document row is scanned independently and in full.

    The automaton is broadcast to every Python worker and uses up to 160 MB per million words. A
    benchmark larger than ``max_benchmark_words`` raises ``ValueError`` before it is collected.
    """
    index = BenchmarkIndex.of(
        benchmark, text_columns, window_words, max_benchmark_words
    )
    index_broadcast = docs.sparkSession.sparkContext.broadcast(index)
    return with_batch_columns(
        docs,
        [text_bytes()],
        lambda texts: index_broadcast.value.scan(texts),
        _CONTAMINATION_SCHEMA,
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    packed_df = docs.select("text", F.struct("*").alias("row"))
    annotated_df = find_contamination(packed_df, benchmark, **options)
    return annotated_df.filter(~F.col("contaminated")).select("row.*")
