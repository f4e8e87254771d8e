"""Detect periodic runs: spans of a document in which a word sequence repeats consecutively.

Under one of two opposite word orderings, every run has a period that is the longest Lyndon word at
its start (Bannai et al., "The 'runs' theorem", 2017). So each position gives just two candidate
periods. Each is extended to the right using the suffix tree of the document, and to the left using
that of the reversed document. This finds periods of any length and needs no shuffle.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.llm.frames import text_bytes
from offerloom.llm.suffix_tree import LongestCommonExtensions
from offerloom.llm.tasks import with_computed_columns

MIN_RUN_WORDS = 24
MIN_REPEATS = 3

_HASH_BASE = 0x2545F4914F6CDD1D
_RUNS_SCHEMA = (
    "n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "collapsed_text string"
)

Run = tuple[int, int, int]


def lyndon_roots(suffix_ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of the longest Lyndon word at each position.

    It ends where the next smaller suffix starts, and positions without one are omitted.
    ``suffix_ranks`` must sort in the same order as the suffixes.
    """
    ranks = suffix_ranks.tolist()
    ends = [0] * len(suffix_ranks)
    stack = []
    for position, rank in enumerate(ranks):
        while stack and ranks[stack[-1]] > rank:
            ends[stack.pop()] = position
        stack.append(position)
    ends = np.array(ends)
    return np.flatnonzero(ends), ends[ends > 0]


def maximal_runs(words: Sequence[bytes], min_words: int, min_repeats: int) -> list[Run]:
    """Return the start, length and smallest period of each run, sorted by start and then period."""
    word_ids: dict[bytes, int] = {}
    symbols = [word_ids.setdefault(word, len(word_ids)) for word in words]
    forward = LongestCommonExtensions(symbols)
    backward = LongestCommonExtensions(symbols[::-1])
    root_start, root_end = np.hstack(
        [lyndon_roots(forward.order), lyndon_roots(-forward.order)]
    )
    start = root_start - backward.between(
        len(words) - root_start, len(words) - root_end
    )
    length = root_end + forward.between(root_start, root_end) - start
    period = root_end - root_start
    # A run has a Lyndon root in each of its periods. Keep only the root in the first period.
    is_run = (length >= np.maximum(min_words, min_repeats * period)) & (
        root_start - start < period
    )
    runs = set(
        zip(start[is_run].tolist(), length[is_run].tolist(), period[is_run].tolist())
    )
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _could_have_runs(words: Sequence[bytes], min_words: int, min_repeats: int) -> bool:
    """Return False only if there is no run, so that most documents can skip the suffix trees.

    The first ``min_words / min_repeats`` words of a run occur ``min_repeats`` times within it.
    """
    if len(words) < max(min_words, min_repeats):
        return False
    weights = _HASH_BASE ** np.arange(-(-min_words // min_repeats))
    word_hashes = np.fromiter(map(hash, words), np.int64, len(words))
    window_hashes = np.sort(np.convolve(word_hashes, weights, "valid"))
    return bool(
        (window_hashes[min_repeats - 1 :] == window_hashes[: 1 - min_repeats]).any()
    )


def _collapse_runs(words: Sequence[bytes], runs: Sequence[Run]) -> list[bytes]:
    collapsed, offset = [], 0
    for repeat_start, end in sorted(
        (start + period, start + length) for start, length, period in runs
    ):
        collapsed += words[offset:repeat_start]
        offset = max(offset, end)
    return collapsed + words[offset:]


def _analyse_text(text: bytes, min_words: int, min_repeats: int, screen: bool) -> tuple:
    words = text.split()
    skip_search = screen and not _could_have_runs(words, min_words, min_repeats)
    runs = [] if skip_search else maximal_runs(words, min_words, min_repeats)
    return (
        len(words),
        runs,
        b" ".join(_collapse_runs(words, runs)).decode(errors="replace"),
    )


def find_periodic_runs(
    docs: DataFrame,
    min_words: int = MIN_RUN_WORDS,
    min_repeats: int = MIN_REPEATS,
    screen: bool = True,
) -> DataFrame:
    """Add ``n_words``, the ``runs`` of each text, and the ``collapsed_text`` with repeats removed.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a span of at
    least ``min_words`` that contains its smallest period ``min_repeats`` times or more and cannot
    be extended in either direction. Runs may nest and overlap, and are sorted by start and then
    period. The collapsed text drops every word after the first period of any run, and joins the
    remaining words with single spaces.

    Null, empty and blank texts have no words or runs, and collapse to the empty string. Each row is
    processed independently and in full, regardless of other columns or duplicates, using about a
    kilobyte of memory per word. ``screen=False`` disables the prefilter, so suffix trees are built
    even for texts that cannot have a run. This does not affect the result.
    """
    if min_repeats < 2 or min_words < 1:
        raise ValueError("A run needs at least one word and two repeats")
    analyse = partial(
        _analyse_text, min_words=min_words, min_repeats=min_repeats, screen=screen
    )
    return with_computed_columns(docs, [text_bytes()], analyse, _RUNS_SCHEMA)


def strongest_run(runs: Column) -> Column:
    """Return the first run with the highest exact ``length / period``, or null if there is none."""

    def pick_stronger(best: Column, run: Column) -> Column:
        has_higher_exponent = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_higher_exponent, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_stronger)


def summarise_runs(docs_with_runs: DataFrame) -> DataFrame:
    """Summarise each :func:`find_periodic_runs` row as its strongest run and comparison digests.

    ``runs_sha256`` is the digest of one ``start,length,period`` line per run.
    """
    lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    return docs_with_runs.withColumn("strongest", strongest_run(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length DIV strongest.period AS exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def collapse_periodic_runs(docs: DataFrame, **options) -> DataFrame:
    """Collapse each text that has a run, leaving all other texts and columns unchanged."""
    packed = docs.select(
        "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    text = F.when(F.size("runs") > 0, F.col("collapsed_text")).otherwise(F.col("text"))
    docs_with_runs = find_periodic_runs(packed, **options)
    return docs_with_runs.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")
