"""Test suffix trees and periodic run detection against brute-force references."""

from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerloom.llm import jobs
from offerloom.llm.periodic_runs import (
    _analyse_text,
    collapse_periodic_runs,
    find_periodic_runs,
    maximal_runs,
    summarise_runs,
)
from offerloom.llm.suffix_tree import LongestCommonExtensions
from tests.llm.corpora import (
    INTERNAL_COLUMNS,
    create_documents_df,
    generate_prose,
    sha256_hex,
    with_extra_columns,
)
from tests.support import assert_rows_equal

HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)
PERIODIC_SEQUENCES = st.builds(
    list.__mul__, st.lists(st.sampled_from("abc"), max_size=5), st.integers(1, 9)
)
NESTED_PERIODIC_SEQUENCES = st.builds(
    lambda parts, n: sum(parts, []) * n,
    st.lists(PERIODIC_SEQUENCES, max_size=4),
    st.integers(1, 3),
)


def brute_force_runs(
    words: list, min_words: int = 24, min_repeats: int = 3
) -> list[tuple]:
    """Find runs by trying periods in ascending order, so each run gets its smallest period."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = symbols[period:] == symbols[:-period]
        start = 0
        if match_mask.sum() >= (min_repeats - 1) * period:
            for is_match, group in groupby(match_mask.tolist()):
                group_size = len(list(group))
                if is_match and group_size + period >= max(
                    min_words, min_repeats * period
                ):
                    period_by_span.setdefault((start, group_size + period), period)
                start += group_size
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def brute_force_summary(doc_id: int | None, words: list[bytes]) -> tuple:
    runs = brute_force_runs(words)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    most_repeated = max(runs, key=lambda run: run[1] / run[2], default=None)
    return (
        doc_id,
        len(runs),
        *(
            (*most_repeated, 1000 * most_repeated[1] // most_repeated[2])
            if most_repeated
            else [None] * 4
        ),
        sha256_hex(
            "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        ),
        sha256_hex(
            b" ".join(word for i, word in enumerate(words) if i not in dropped_indices)
        ),
    )


@HYPOTHESIS_SETTINGS
@given(symbols=st.lists(st.integers(0, 2), max_size=30))
def test_suffix_tree_computes_longest_common_extensions_and_suffix_order(symbols):
    tree = LongestCommonExtensions(symbols)
    starts = range(len(symbols) + 1)
    left, right = np.array([(i, j) for i in starts for j in starts]).T
    expected = [
        len(commonprefix([symbols[i:], symbols[j:]])) for i, j in zip(left, right)
    ]
    assert tree.between(left, right).tolist() == expected
    assert np.argsort(tree.order).tolist() == sorted(
        starts, key=lambda start: symbols[start:]
    )


@HYPOTHESIS_SETTINGS
@given(
    words=NESTED_PERIODIC_SEQUENCES,
    min_words=st.integers(1, 24),
    min_repeats=st.integers(2, 4),
)
def test_runs_match_brute_force_with_and_without_prefilter(
    words, min_words, min_repeats
):
    expected = brute_force_runs(words, min_words, min_repeats)
    for use_prefilter in (True, False):
        assert (
            _analyse_text(
                " ".join(words).encode(), min_words, min_repeats, use_prefilter
            )[1]
            == expected
        )


def test_finds_overlapping_runs_in_fibonacci_word():
    previous, words = [b"a"], [b"a", b"b"]
    while len(words) < 1000:
        previous, words = words, words + previous
    assert maximal_runs(words, 24, 3) == brute_force_runs(words) != []


def test_report_matches_brute_force(spark, corpus_dir, corpus_rows):
    expected = [
        brute_force_summary(doc_id, (text or "").encode().split())
        for doc_id, text in corpus_rows
    ]
    assert_rows_equal(jobs.periodic_run_report(spark, corpus_dir), expected)


def test_summary_handles_thresholds_ties_and_nested_runs(spark):
    texts = ["a " * 23, "a " * 24, "a " * 24 + "b\n" * 24, ("x " * 24 + "y ") * 3 + "z"]
    nine_words = "1 2 3 4 5 6 7 8 9 "
    texts += [
        nine_words * 3,
        (nine_words * 3)[:-2],
        "é É " * 12,
        "p q " * 13 + nine_words * 13,
    ]
    summary_df = summarise_runs(
        find_periodic_runs(create_documents_df(spark, enumerate(texts)))
    )
    expected = [
        brute_force_summary(doc_id, text.encode().split())
        for doc_id, text in enumerate(texts)
    ]
    assert [row[1] for row in expected] == [0, 1, 2, 4, 1, 0, 1, 2]
    assert_rows_equal(summary_df, expected)


@pytest.mark.parametrize("period", [1, 40_000])
def test_detects_very_long_repetition_as_single_run(period):
    repeat_unit = [b"<", *generate_prose(period, 1).encode().split()][:period]
    words = [b"start", *repeat_unit * (120_000 // period), b"end"]
    assert maximal_runs(words, 24, 3) == [(1, 120_000, period)]


def test_collapse_modifies_only_texts_with_runs(spark):
    unchanged_rows = [(2, "two  spaces\n"), (2, "two  spaces\n"), (None, None), (3, "")]
    docs_df = with_extra_columns(
        create_documents_df(
            spark, [(1, "so\n" + "on and " * 20 + "on"), *unchanged_rows]
        )
    )
    expected = [(1, "so on and"), *unchanged_rows]
    assert_rows_equal(
        collapse_periodic_runs(docs_df), [(*row, *INTERNAL_COLUMNS) for row in expected]
    )
