"""Test prefix-free parsing against a naive suffix sort, and span removal against brute force."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerloom.llm import jobs
from offerloom.llm.frames import materialize
from offerloom.llm.prefix_free import (
    ParseSuffixArray,
    sort_corpus_suffixes,
    find_triggers,
)
from offerloom.llm.repeated_spans import (
    find_repeated_spans,
    remove_repeated_passages,
    remove_repeated_spans,
    find_shared_phrases,
    find_shared_starts,
)
from offerloom.llm.suffix_buckets import MAX_BUCKET_SIZE, bucket_distinct_entries
from tests import support
from tests.llm.corpora import create_documents_df, generate_prose, sha256_hex
from tests.support import assert_rows_equal

FRAGMENTS = st.sampled_from([b"a", b"b", b"\0", b"abab", b"aaaaaa"])
REPETITIVE_BYTES = st.lists(FRAGMENTS, min_size=15).map(b"".join)
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def brute_force_spans(
    texts: list[str | None], size: int
) -> list[tuple[list[tuple], bytes]]:
    """Return each text's repeated spans and kept bytes by counting all `size`-byte substrings."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(t[i : i + size]) for t in encoded for i in range(len(t) - size + 1)
    )
    results = []
    for text in encoded:
        covered = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if counts[hash(text[i : i + size])] > 1:
                covered[i : i + size] = b"x" * size
        kept_bytes = bytes(
            byte for byte, is_covered in zip(text, covered) if not is_covered
        )
        results.append(
            ([run.span() for run in re.finditer(b"x+", covered)], kept_bytes)
        )
    return results


@HYPOTHESIS_SETTINGS
@given(text=REPETITIVE_BYTES | st.binary(min_size=15), window=st.integers(2, 12))
def test_triggers_depend_only_on_window_and_have_bounded_gaps(text, window):
    triggers = find_triggers(text, window).tolist()
    n_starts = len(text) - window + 1
    expected = [
        i for i in range(n_starts) if len(find_triggers(text[i : i + window], window))
    ]
    assert triggers == expected and np.diff([-1, *triggers, n_starts]).max() <= window


def test_triggers_are_shift_invariant_in_long_text():
    text = random.Random(0).randbytes(2_500_000)
    offset = 777_777
    triggers = find_triggers(text, 200)
    assert np.array_equal(
        triggers[triggers >= offset], find_triggers(text[offset:], 200) + offset
    )


@HYPOTHESIS_SETTINGS
@given(
    texts=st.lists(REPETITIVE_BYTES, min_size=1, max_size=3), window=st.integers(2, 7)
)
def test_sort_corpus_suffixes_matches_naive_sort(texts, window):
    phrases, parses, suffixes = [], [], []
    for text in texts:
        triggers = find_triggers(text, window).tolist()
        for first, last in zip([0, *(i + 1 for i in triggers)], triggers):
            suffixes += [
                (len(phrases), i - first, text[i:]) for i in range(first, last + 1)
            ]
            phrases.append(text[first : last + window])
            parses.append(text[last:])
    phrase_ids, offsets, suffix_bytes = zip(*suffixes)
    parse = ParseSuffixArray(parses, window)
    order, _ = sort_corpus_suffixes(
        phrases, parse, np.array(phrase_ids), np.array(offsets)
    )
    assert [suffix_bytes[i] for i in order] == sorted(suffix_bytes)


def brute_force_passages(texts: list[str | None]) -> list[set[int]]:
    """Return each text's offsets in runs of 101-byte repeats of at least 51 words or 400 bytes."""
    encoded = [(text or "").encode() for text in texts]
    hashes_by_doc = [
        [hash(text[i : i + 101]) for i in range(len(text) - 100)] for text in encoded
    ]
    counts = Counter(h for hashes in hashes_by_doc for h in hashes)
    results = []
    for text, hashes in zip(encoded, hashes_by_doc):
        runs = re.finditer(b"\1+", bytes(counts[h] > 1 for h in hashes))
        passages = [(run.start(), run.end() + 100) for run in runs]
        long_passages = [
            (a, b) for a, b in passages if b - a >= 400 or len(text[a:b].split()) > 50
        ]
        results.append({i for passage in long_passages for i in range(*passage)})
    return results


def test_report_matches_brute_force(spark, corpus_dir, corpus_rows):
    expected = []
    texts = [text for _, text in corpus_rows]
    results = zip(
        corpus_rows, brute_force_spans(texts, 400), brute_force_passages(texts)
    )
    for (doc_id, text), (spans, kept_bytes), passage_offsets in results:
        size = len((text or "").encode())
        removal_stats = size, size - len(kept_bytes), len(spans), sha256_hex(kept_bytes)
        expected.append(
            (doc_id, *removal_stats, len(passage_offsets), bool(passage_offsets))
        )
    assert_rows_equal(jobs.repeated_span_removal(spark, corpus_dir), expected)


def test_passages_cover_all_51_word_repeats_even_below_400_bytes(spark, medium_data):
    docs = spark.read.parquet(f"{medium_data}/documents.parquet")
    rows, windows = find_repeated_spans(docs, min_words=51).collect(), []
    for row in rows:
        text = row.text.encode()
        word_spans = [word.span() for word in re.finditer(rb"\S+", text)]
        windows += [
            (hash(text[a:b]), row, a, b)
            for (a, _), (_, b) in zip(word_spans, word_spans[50:])
        ]
    counts = Counter(window_hash for window_hash, *_ in windows)
    repeats = [
        location for window_hash, *location in windows if counts[window_hash] > 1
    ]
    for row, start, end in repeats:
        assert any(
            span.start <= start and end <= span.end for span in row.passage_spans
        )
    assert any(not row.repeated_spans for row, _, _ in repeats)


@pytest.mark.parametrize("size", [101, 400])
def test_bucket_size_and_replication_are_bounded_for_many_near_duplicates(spark, size):
    rng = random.Random(size)
    original = generate_prose(size // 3, 7).split(" ")
    texts = []
    for _ in range(5000):
        words = original.copy()
        for i in rng.sample(range(len(words)), 2):
            words[i] = rng.randbytes(3).hex()
        texts.append(" ".join(words))
    docs = create_documents_df(spark, enumerate(texts))

    phrases = materialize(
        find_shared_phrases(docs, find_shared_starts(docs, size), size)
    )
    bucket_sizes = [
        entries.select("bucket", "lead", "ahead").distinct().groupBy("bucket").count()
        for entries in (
            phrases,
            bucket_distinct_entries(phrases, size, MAX_BUCKET_SIZE),
        )
    ]
    unsplit, split = (
        counts.agg(F.max("count"), F.sum("count")).first() for counts in bucket_sizes
    )
    assert unsplit[0] > 2 * MAX_BUCKET_SIZE and split[0] <= MAX_BUCKET_SIZE
    assert split[1] < 4 * unsplit[1]

    rows = sorted(find_repeated_spans(docs, size).collect())
    actual = [
        ([tuple(span) for span in row.repeated_spans], row.kept_bytes) for row in rows
    ]
    assert actual == brute_force_spans(texts, size)


@pytest.mark.parametrize("size, max_entries", [(14, 10**6), (14, 0), (21, 6), (400, 3)])
def test_split_and_unsplit_buckets_match_brute_force(spark, size, max_entries):
    rng = random.Random(size)
    passage = generate_prose(200, 1)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(200))) for _ in range(40)]
    texts += [
        f"{generate_prose(40, n)}{passage[n : n + 380 + 2 * n]}{generate_prose(30, -n)}"
        for n in range(2, 40)
    ]
    texts += ["xy" * size, "z" * size, "w" * (size + 1)]
    with support.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        spans_df = find_repeated_spans(
            create_documents_df(spark, enumerate(texts)), size, max_entries
        )
        rows = sorted(spans_df.collect())
    actual = [
        ([tuple(span) for span in row.repeated_spans], row.kept_bytes) for row in rows
    ]
    assert actual == brute_force_spans(texts, size)


def test_finds_thousands_of_repeats_in_multi_megabyte_texts(spark):
    rng = random.Random(5)
    passages = [rng.randbytes(200).hex() for _ in range(3000)]
    texts = [
        "".join(
            f"{rng.randbytes(299).hex()}{sep}{passage}{sep}" for passage in passages
        )
        for sep in "<>|"
    ]
    with support.settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        spans_df = find_repeated_spans(
            create_documents_df(spark, enumerate(texts)).coalesce(1), min_words=51
        )
        rows = spans_df.select(
            "repeated_spans", "passage_spans", F.length("kept_bytes")
        ).collect()
    spans = [(1000 * n + 599, 1000 * n + 999) for n in range(3000)]
    assert rows == [(spans, spans, 1_800_000)] * 3


def test_removal_preserves_utf8_boundaries_clean_rows_and_extra_columns(spark):
    rng = random.Random(1)
    shared = rng.randbytes(200).hex()
    too_short = rng.randbytes(200).hex()[1:]
    texts = [f"one{shared}é1", f"two{shared}è2", f" {shared}\n"]
    texts += [f"a{too_short}b", f"c{too_short}d", None, ""]
    extra_columns = {
        name: F.lit("mine") for name in ("row", "kept_bytes", "digest_high")
    }
    cleaned_df = remove_repeated_spans(
        create_documents_df(spark, enumerate(texts)).withColumns(extra_columns)
    )
    expected = [(0, "one1"), (1, "two2"), *list(enumerate(texts))[3:]]
    assert_rows_equal(cleaned_df, [(*row, "mine", "mine", "mine") for row in expected])


def test_removes_entire_multibyte_characters_at_span_boundaries(spark):
    shared = random.Random(4).randbytes(200).hex()
    # The characters on either side of the shared substring have all but one byte in common.
    texts = [f"a\U0001f600{shared}\U0001f600b", f"c\U0005f600{shared}\U0001f601d"]
    assert_rows_equal(
        remove_repeated_spans(create_documents_df(spark, enumerate(texts))),
        [(0, "ab"), (1, "cd")],
    )


def test_removes_passages_meeting_word_or_byte_threshold(spark):
    rng = random.Random(2)

    def random_words(count: int, length: int) -> str:
        return " ".join(
            "".join(rng.choices("abcdefghij", k=length)) for _ in range(count)
        )

    long = [random_words(51, 3), random_words(64, 5), random_words(1, 400)]
    short = [random_words(50, 6), random_words(1, 399)]
    texts, expected = [], []
    for passage in long + short:
        for opening, closing in ("<>", "[]"):
            texts.append(f"{opening}{passage}{closing}")
            expected.append(opening + closing if passage in long else texts[-1])
    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, enumerate([*texts, None, ""]))
    )
    assert_rows_equal(cleaned_df, enumerate([*expected, None, ""]))


def test_removes_short_word_passages_meeting_word_threshold(spark):
    rng = random.Random(3)

    def random_numbers(count: int, digits: int) -> str:
        return " ".join(
            "".join(rng.choices("0123456789", k=digits)) for _ in range(count)
        )

    long = [random_numbers(51, 1), random_numbers(51, 2), random_numbers(100, 1)]
    short = [random_numbers(50, 1), random_numbers(50, 2)]
    assert [len(passage) for passage in long] == [101, 152, 199]
    texts, expected = [], []
    for passage in long + short:
        for opening, closing in ("<>", "[]"):
            texts.append(f"{opening}{passage}{closing}")
            expected.append(opening + closing if passage in long else texts[-1])
    assert_rows_equal(
        remove_repeated_passages(create_documents_df(spark, enumerate(texts))),
        enumerate(expected),
    )
