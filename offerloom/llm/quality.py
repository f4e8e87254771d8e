"""Quality filters based on word statistics and compression ratio bands.

The compression ratio of prose falls in a narrow, length-dependent band. Text below the band is
repetitive, and text above it is noise such as encoded binary data. A document-level ratio can
mask either problem, so fixed-size chunks are also checked against the bands.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache
from itertools import pairwise

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.llm.band_fit import BAND_MARGIN, TAIL_FRACTION, fit_bands
from offerloom.llm.frames import prefilter_by_bitmap, text_bytes
from offerloom.llm.tasks import with_computed_columns
from offerloom.sources.storage import exists

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

# (text length in bytes, min ratio, max ratio) for prose. The ratio is compressed / original size.
PROSE_BANDS = (
    (64, 0.45, 1.25),
    (128, 0.40, 1.15),
    (256, 0.36, 0.97),
    (512, 0.32, 0.84),
    (1024, 0.28, 0.76),
    (4096, 0.22, 0.70),
    (16384, 0.18, 0.66),
    (65536, 0.15, 0.64),
    (1048576, 0.12, 0.62),
)

_WORD_STATS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_BAND_STATS_SCHEMA = (
    "compression_ratio double, repetitive_share double, incompressible_share double, "
    "band_failure string"
)
_SPACES_AND_CONTINUATIONS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@cache
def _get_compressor(level: int) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=level, write_content_size=False)


@dataclass(frozen=True)
class CompressionBands:
    """Thresholds on the zstandard compression ratio of a text and its chunks.

    Thresholds are interpolated on a log scale between the lengths in ``bands`` and are constant
    beyond the last. Texts shorter than the first length are too short to evaluate and always pass.
    """

    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_outlier_share: float = 0.3
    level: int = 3

    def limits(self, n_bytes: int) -> tuple[float, float]:
        """Return the inclusive minimum and maximum ratio for a text length."""
        if n_bytes < self.bands[0][0]:
            return 0.0, math.inf
        for (length, low, high), (next_length, next_low, next_high) in zip(
            self.bands, self.bands[1:]
        ):
            if n_bytes < next_length:
                weight = math.log(n_bytes / length, next_length / length)
                return low + weight * (next_low - low), high + weight * (
                    next_high - high
                )
        return self.bands[-1][1:]

    def judge(self, text: bytes) -> tuple[float | None, float, float, str | None]:
        """Return the ratio, the byte fractions in chunks below and above band, and any failure."""
        if not text:
            return None, 0.0, 0.0, None
        ratio, failure = self._measure(text)
        bytes_by_failure = Counter()
        for chunk in self._chunks(text):
            bytes_by_failure[self._measure(chunk)[1]] += len(chunk)
        share_below = bytes_by_failure["repetitive"] / len(text)
        share_above = bytes_by_failure["incompressible"] / len(text)
        if not failure and share_below + share_above > self.max_outlier_share:
            failure = (
                "repetitive chunks"
                if share_below >= share_above
                else "incompressible chunks"
            )
        return ratio, share_below, share_above, failure

    def measured(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_bytes`` and ``ratio``, dropping texts too short to evaluate."""
        return with_computed_columns(
            docs.filter(F.length(text_bytes()) >= max(self.bands[0][0], 1)),
            [text_bytes()],
            lambda text: (len(text), self._measure(text)[0]),
            "n_bytes long, ratio double",
        ).drop("text")

    def fitted(
        self, ratios: DataFrame, tail: float = TAIL_FRACTION, slack: float = BAND_MARGIN
    ) -> "CompressionBands":
        """The bands that :func:`~offerloom.llm.band_fit.fit_bands` gives for all of ``ratios``."""
        return replace(self, bands=fit_bands(ratios, self.bands, tail, slack))

    def calibrated(self, reference_docs: DataFrame, **options) -> "CompressionBands":
        """Return narrower, domain-specific bands :meth:`fitted` to all ``reference_docs``."""
        return self.fitted(self.measured(reference_docs.select("text")), **options)

    def _chunks(self, text: bytes) -> Iterator[bytes]:
        """Split text into chunks, merging a remainder too short to evaluate into the last chunk."""
        boundaries = range(
            self.chunk_bytes, len(text) - max(self.bands[0][0], 1) + 1, self.chunk_bytes
        )
        return (text[start:end] for start, end in pairwise([0, *boundaries, len(text)]))

    def _measure(self, text: bytes) -> tuple[float, str | None]:
        ratio = len(_get_compressor(self.level).compress(text)) / len(text)
        low, high = self.limits(len(text))
        return ratio, (
            "repetitive" if ratio < low else "incompressible" if ratio > high else None
        )


def labelled_ratios(
    docs: DataFrame, labels: DataFrame, bands: CompressionBands
) -> DataFrame:
    """Return the length and ratio of each row of ``docs`` that has ``quality`` 1 in ``labels``.

    Metrics are computed map-side, so the texts themselves never enter the join with the labels.
    """
    positive_ids = labels.filter(F.col("quality") == 1).select("doc_id")
    candidates = prefilter_by_bitmap(
        docs.select("doc_id", "text"), positive_ids, "doc_id"
    )
    return bands.measured(candidates).join(
        positive_ids.distinct(), "doc_id", "left_semi"
    )


def bands_from_labels(docs: DataFrame, data_dir: str) -> CompressionBands:
    """Fit bands to all ``docs`` that have ``quality`` 1 in the ``labels`` table in ``data_dir``.

    Labels are joined on ``doc_id``. Null ids and null labels never match, duplicate labels count
    once, and a positive label overrides negative ones. Falls back to the default bands if the
    table or the ``doc_id`` column is missing, or if no document matches.
    """
    spark = docs.sparkSession
    path = f"{data_dir}/labels.parquet"
    default_bands = CompressionBands()
    if "doc_id" not in docs.columns or not exists(spark, path):
        return default_bands
    return default_bands.fitted(
        labelled_ratios(docs, spark.read.parquet(path), default_bands)
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by an n-gram that occurs more than once in the text."""
    ngrams = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    is_repeated = (
        np.fromiter(map(counts.__getitem__, ngrams), np.int64, len(ngrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW))))


def _word_statistics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _SPACES_AND_CONTINUATIONS)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def assess_quality(
    docs: DataFrame,
    bands: CompressionBands = CompressionBands(),
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add per-document quality metrics and a ``kept`` flag in one pass without a shuffle.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    the characters in :data:`SYMBOLS`, ``n_dup_lines`` the non-blank lines that duplicate an earlier
    one, and ``n_repeat_words`` the words covered by repeated trigrams. ``base_failed`` flags too
    few words or too many repeated ones, and ``band_failure`` gives the reason the compression
    check failed. A document is kept if it passes both checks.

    Thresholds are inclusive. A null or empty text has zero counts and a null ratio, and fails the
    minimum word count. Each row is evaluated independently on its full text, regardless of other
    columns or duplicate rows.
    """
    with_metrics = with_computed_columns(
        docs,
        [text_bytes()],
        lambda text: (*_word_statistics(text), *bands.judge(text)),
        f"{_WORD_STATS_SCHEMA}, {_BAND_STATS_SCHEMA}",
    )
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return with_metrics.withColumns(
        {"base_failed": failed, "kept": ~failed & F.col("band_failure").isNull()}
    )


def drop_low_quality(docs: DataFrame, **rules) -> DataFrame:
    """Return the rows that pass :func:`assess_quality` under ``rules``, unchanged."""
    packed = docs.select("text", F.struct("*").alias("row"))
    return assess_quality(packed, **rules).filter("kept").select("row.*")
