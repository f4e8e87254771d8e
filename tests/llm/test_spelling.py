"""Test pivotal gram matching and spelling variant grouping against brute force."""

import random
import re
from collections import Counter
from itertools import combinations, product
from string import ascii_letters

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerloom.llm import jobs
from offerloom.llm.frames import materialize
from offerloom.llm.pivotal_grams import (
    Gram,
    candidate_pairs,
    choose_pivots,
    find_single_edit_pairs,
)
from offerloom.llm.spelling import group_variants, word_occurrences
from tests.llm.corpora import create_documents_df, with_extra_columns
from tests.support import assert_rows_equal, table


def find_one_edit_neighbours(words: set[str]) -> dict[str, set[str]]:
    letters = ["", *set("".join(words))]
    return {
        word: words
        & {
            word[:i] + letter + word[i + n_replaced :]
            for i, letter, n_replaced in product(range(len(word) + 1), letters, (0, 1))
        }
        - {word}
        for word in words
    }


def extract_words(text: str | None) -> list[str]:
    words = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [word.encode().lower().decode() for word in words]


def brute_force_variants(occurrences: list[str]) -> list[tuple]:
    counts = {
        word: count
        for word, count in Counter(occurrences).items()
        if len(word) > 6 and count > 1
    }
    neighbours = find_one_edit_neighbours(set(counts))
    forms = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        if best and counts[best] >= 10 * counts[word]:
            forms[word] = best

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (
            word,
            forms.get(word),
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(forms.get(word)),
        )
        for word in counts
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(0, 12), st.integers(1, 9), min_size=5),
    st.integers(1, 3),
)
def test_pivots_are_non_overlapping_grams_with_lowest_total_frequency(
    frequencies, count
):
    grams = [
        Gram(frequency, 0, position) for position, frequency in frequencies.items()
    ]
    candidates = [
        (sum(map(frequencies.get, positions)), positions)
        for positions in combinations(sorted(frequencies), count)
        if all(right - left >= 2 for left, right in zip(positions, positions[1:]))
    ]
    assert choose_pivots(grams, count) == min(candidates)[1]


@pytest.mark.parametrize("max_cell", [2, 32, 10**9])
def test_finds_all_single_edit_pairs_regardless_of_cell_size(spark, max_cell):
    rng = random.Random(max_cell)
    words = {
        "".join(word) for size in range(4, 10) for word in product("aé", repeat=size)
    }
    words |= {
        "".join(rng.choices("abÿ漢🙂\n", k=rng.randint(4, 6))) for _ in range(3000)
    }
    words |= {"ab" * 300, "ab" * 299 + "a", "b" + "ab" * 300, "a" * 500, "a" * 501}
    words_df = table(spark, zip([*words, *words, None, "abc"]), "word string")
    actual = [
        tuple(sorted(pair))
        for pair in find_single_edit_pairs(words_df, max_cell).collect()
    ]
    neighbours = find_one_edit_neighbours(words)
    assert sorted(actual) == sorted(
        (a, b) for a in neighbours for b in neighbours[a] if a < b
    )


@pytest.mark.parametrize(
    "stem, n_varying, most", [("wxyz", 40, 1), (ascii_letters * 3, 24, 32)]
)
def test_candidate_count_is_bounded_when_all_words_share_rare_grams(
    spark, stem, n_varying, most
):
    rng = random.Random(0)
    words = {stem + "".join(rng.choices("01", k=n_varying)) for _ in range(5000)}
    candidates = candidate_pairs(materialize(table(spark, zip(words), "word string")))
    assert candidates.count() < most * len(words)


def test_report_matches_brute_force(spark, corpus_dir, corpus_rows):
    expected = brute_force_variants(
        [word for _, text in corpus_rows for word in extract_words(text)]
    )
    assert any(form for _, form, *_ in expected)
    assert_rows_equal(jobs.spelling_variants(spark, corpus_dir), expected)


def test_grouping_requires_10x_frequency_breaks_ties_by_code_point_and_resolves_roots(
    spark,
):
    # The misspellings are intentional, synthetic test data.
    counts = {
        "Necessary": 2000,
        "necesary": 200,
        "necesery": 20,
        "nesesery": 2,
        "nesesory": 1,
    }
    counts |= {
        "marchéx": 20,
        "marchzx": 20,
        "marchax": 2,
        "tooclose": 19,
        "tooclos": 2,
        "tiny": 9,
    }
    rows = [(None, f"{word}, " * n) for word, n in counts.items()] + [
        (1, None),
        (2, ""),
    ]
    variants_df = group_variants(
        word_occurrences(with_extra_columns(create_documents_df(spark, rows)))
    )
    assert_rows_equal(
        variants_df,
        [
            ("necessary", None, "necessary", 2000, 1, None),
            ("necesary", "necessary", "necessary", 200, 2, 2000),
            ("necesery", "necesary", "necessary", 20, 2, 200),
            ("nesesery", "necesery", "necessary", 2, 1, 20),
            ("marchéx", None, "marchéx", 20, 2, None),
            ("marchzx", None, "marchzx", 20, 2, None),
            ("marchax", "marchzx", "marchzx", 2, 2, 20),
            ("tooclose", None, "tooclose", 19, 1, None),
            ("tooclos", None, "tooclos", 2, 1, None),
        ],
    )


def test_empty_input_produces_empty_report(spark, empty_corpus_dir):
    result = jobs.spelling_variants(spark, empty_corpus_dir)
    assert result.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert result.collect() == []
