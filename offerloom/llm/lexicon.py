"""Corpus word counts and the size-limited lexicon that is broadcast to every task.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. The most
frequent words get dedicated model symbols. Every other word is assigned to a class by its last
two bytes, with a within-class probability proportional to its smoothed count. This keeps the
model size fixed while giving each word of an open vocabulary its own probability.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.llm.tasks import map_slices

SMOOTHING = 0.1
END_TOKEN = b""
END_SYMBOL = 0
NUM_WORD_CLASSES = 1021
MAX_LEXICON_BYTES = 16_000_000

_FIRST_WORD_SYMBOL = 1 + NUM_WORD_CLASSES


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split binary texts into lowercase words, and return them with each word's row index."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    words = word_lists.flatten().view(pa.binary())
    is_non_empty = pc.not_equal(words, END_TOKEN)
    row_indices = pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy()
    return words.filter(is_non_empty).dictionary_encode(), row_indices


def _count_batch(batch: pa.RecordBatch) -> list:
    words, _ = split_words(batch["text"])
    counts = np.append(np.bincount(words.indices), batch.num_rows)
    return [pa.concat_arrays([words.dictionary, pa.array([END_TOKEN])]), counts]


def count_tokens(texts_df: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` in binary ``text``. The end token is the empty word."""
    partial_counts_df = map_slices(texts_df, _count_batch, "word binary, count long")
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def _classify_words(words: pa.BinaryArray) -> np.ndarray:
    """Return each word's class, based on its last two bytes. Words must be non-empty."""
    lengths = pc.binary_length(words).to_numpy()
    word_bytes = np.frombuffer(words.buffers()[2], np.uint8)
    last_indices = np.cumsum(lengths) - 1
    return (
        word_bytes[last_indices] + 256 * (lengths > 1) * word_bytes[last_indices - 1]
    ) % NUM_WORD_CLASSES


def _word_priority() -> Column:
    """Return a word's priority for the lexicon, on a log scale with fewer than 2,000 levels.

    Priority is based on the word's count, or its count per kilobyte if it exceeds one kilobyte.
    """
    kilobytes = F.greatest(F.length("word") / 1024, F.lit(1))
    return F.floor(16 * F.log2(F.col("count") / kilobytes))


class TokenBatch(NamedTuple):
    """A batch of texts encoded as model input."""

    symbols: np.ndarray
    lengths: np.ndarray
    words: pa.DictionaryArray
    rows: np.ndarray
    # Per distinct word: count (-1 if not in the lexicon) and smoothed class total (0 if no class).
    counts: np.ndarray
    class_totals: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """The most frequent words in descending count order, plus corpus-wide totals."""

    words: pa.BinaryArray
    counts: np.ndarray
    lowest_level: int
    own_symbols: int
    class_totals: np.ndarray
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def of(
        cls,
        token_counts: DataFrame,
        max_word_symbols: int,
        max_words: int,
        max_bytes: int = MAX_LEXICON_BYTES,
    ) -> "Lexicon":
        """Collect up to ``max_words`` words, giving up to ``max_word_symbols`` dedicated symbols.

        Individual words can be any length, but their total size is capped at ``max_bytes``.
        Cutoffs fall between counts, so equally frequent words are treated the same.
        """
        is_end = F.col("word") == F.lit(END_TOKEN)
        suffix_bucket = (
            F.conv(F.hex(F.substring("word", -2, 2)), 16, 10).try_cast("long")
            % NUM_WORD_CLASSES
        )
        word_class = F.when(~is_end, suffix_bucket).alias("class")
        histogram = token_counts.groupBy(_word_priority().alias("level"), word_class)
        agg_exprs = (
            "count(*) AS words",
            "sum(count) AS tokens",
            "sum(length(word)) AS bytes",
        )
        histogram = histogram.agg(*map(F.expr, agg_exprs)).toPandas()
        n_tokens = int(histogram["tokens"].sum())
        n_distinct = int(histogram["words"].sum())
        histogram = histogram.dropna()
        cumulative = histogram.groupby("level")[["words", "bytes"]].sum()[::-1].cumsum()

        def find_cutoff_level(word_limit: int) -> int:
            exceeds_limit = (cumulative["words"] > word_limit) | (
                cumulative["bytes"] > max_bytes
            )
            return int(
                max(
                    cumulative.index[exceeds_limit] + 1,
                    default=min(cumulative.index, default=0),
                )
            )

        in_class = histogram["level"] < find_cutoff_level(max_word_symbols)
        smoothed_counts = (
            histogram["tokens"] + SMOOTHING * histogram["words"]
        ) * in_class
        cutoff_level = find_cutoff_level(max(max_words, max_word_symbols))
        top_words = token_counts.withColumn("level", _word_priority()).where(
            ~is_end & (_word_priority() >= cutoff_level)
        )
        sort_keys = [
            ("level", "descending"),
            ("count", "descending"),
            ("word", "ascending"),
        ]
        top_words = top_words.toArrow().sort_by(sort_keys)
        return cls(
            words=top_words["word"].cast(pa.binary()).combine_chunks(),
            counts=top_words["count"].to_numpy(),
            lowest_level=cutoff_level,
            own_symbols=int(histogram["words"][~in_class].sum()),
            class_totals=np.bincount(
                histogram["class"].astype(int), smoothed_counts, NUM_WORD_CLASSES
            )
            + SMOOTHING,
            n_texts=n_tokens - int(histogram["tokens"].sum()),
            n_tokens=n_tokens,
            n_distinct=n_distinct,
        )

    def lacks(self) -> Column:
        """Return a predicate matching the token count rows not collected into the lexicon."""
        return _word_priority() < self.lowest_level

    def frequencies(self) -> np.ndarray:
        """Return symbol frequencies in order: end token, word classes, dedicated word symbols."""
        return np.concatenate(
            [[self.n_texts], self.class_totals, self.counts[: self.own_symbols]]
        )

    def read(self, texts: pa.Array) -> TokenBatch:
        """Encode binary texts as symbol sequences."""
        words, row_indices = split_words(texts)
        lexicon_indices = (
            pc.index_in(words.dictionary, self.words).fill_null(-1).to_numpy()
        )
        classes = _classify_words(words.dictionary)
        has_own_symbol = (lexicon_indices >= 0) & (lexicon_indices < self.own_symbols)
        symbol_ids = np.where(
            has_own_symbol, _FIRST_WORD_SYMBOL + lexicon_indices, 1 + classes
        ).astype(np.uint16)
        n_words = np.bincount(row_indices, minlength=len(texts))
        return TokenBatch(
            np.insert(
                symbol_ids[words.indices.to_numpy()], np.cumsum(n_words), END_SYMBOL
            ),
            n_words + 1,
            words,
            row_indices,
            np.append(self.counts, -1)[lexicon_indices],
            np.where(has_own_symbol, 0, self.class_totals[classes]),
        )
