"""Test the hidden Markov model against exhaustive state-path enumeration and on held-out text."""

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerloom.llm import jobs
from offerloom.llm.hmm import HiddenMarkovModel
from offerloom.llm.language_model import LanguageModel
from offerloom.llm.lexicon import NUM_WORD_CLASSES, Lexicon
from tests.llm.corpora import create_documents_df, generate_prose
from tests.support import assert_rows_equal, table

SEQUENCES = [[0], [1, 2, 3, 0], [3, 3, 1, 2, 2, 0], [2, 0], [1, 1, 3, 0]]


def reference_tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def compute_path_probabilities(
    model: HiddenMarkovModel, sequence: list[int]
) -> dict[tuple, float]:
    return {
        path: model.starts[path[0]]
        * math.prod(model.transitions[step] for step in zip(path, path[1:]))
        * math.prod(model.emissions[pair] for pair in zip(sequence, path))
        for path in product(range(len(model.starts)), repeat=len(sequence))
    }


@pytest.fixture(scope="module")
def rows():
    return [(doc_id, generate_prose(60, doc_id)) for doc_id in range(40)] + [
        (40, "x" * 100),
        (41, None),
    ]


@pytest.fixture(scope="module")
def trained(spark, rows):
    """Train a model with a lexicon small enough that most word lookups fall back to the join."""
    docs_df = create_documents_df(spark, rows).repartition(3)
    return LanguageModel.train(
        docs_df, states=3, iterations=2, word_symbols=30, max_lexicon_words=90
    )


def test_forward_backward_matches_path_enumeration():
    dirichlet = np.random.default_rng(0).dirichlet
    model = HiddenMarkovModel(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )
    starts = np.zeros(3)
    transitions = np.zeros((3, 3))
    emissions = np.zeros((4, 3))
    likelihoods = []
    for sequence in SEQUENCES:
        path_probabilities = compute_path_probabilities(model, sequence)
        likelihoods.append(sum(path_probabilities.values()))
        for path, probability in path_probabilities.items():
            starts[path[0]] += probability / likelihoods[-1]
            for step in zip(path, path[1:]):
                transitions[step] += probability / likelihoods[-1]
            for pair in zip(sequence, path):
                emissions[pair] += probability / likelihoods[-1]

    batch = np.concatenate(SEQUENCES), np.array(list(map(len, SEQUENCES)))
    assert model.log10_likelihoods(*batch) == pytest.approx(np.log10(likelihoods))
    expected_stats = (starts, transitions, emissions, np.log10(likelihoods).sum())
    for actual, expected in zip(
        model.expected_counts(*batch), expected_stats, strict=True
    ):
        assert actual == pytest.approx(expected)


def test_report_has_exact_counts_and_beats_unigram_baseline(
    spark, corpus_dir, corpus_rows
):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0

    train_texts = [text for doc_id, text in corpus_rows if not is_held_out(doc_id)]
    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in corpus_rows:
        token_frequencies = [counts[token] for token in reference_tokenize(text)]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_frequencies
        )
        token_stats = (
            len(token_frequencies),
            sum(map(bool, token_frequencies)),
            counts.total(),
        )
        expected.append((doc_id, is_held_out(doc_id), *token_stats, base_score))
    report_df = jobs.hidden_markov_scores(spark, corpus_dir)
    assert_rows_equal(report_df.drop("score"), expected)
    scored_rows = report_df.collect()
    assert all(-math.inf < row.score < 0 for row in scored_rows)
    assert (
        sum(row.score - row.base_score for row in scored_rows if not row.held_out) > 0
    )


def test_scores_match_reference_forward_algorithm(spark, rows, trained):
    counts = Counter(token for _, text in rows for token in reference_tokenize(text))
    symbol_words = trained.lexicon.words.to_pylist()[: trained.lexicon.own_symbols]

    def get_word_class(word: bytes) -> int:
        return int.from_bytes(word[-2:], "big") % NUM_WORD_CLASSES

    class_totals = Counter()
    for word in counts.keys() - {b"", *symbol_words}:
        class_totals[get_word_class(word)] += counts[word] + 0.1

    def get_emission_probs(word: bytes) -> np.ndarray:
        if not word or word in symbol_words:
            return trained.hmm.emissions[
                1 + NUM_WORD_CLASSES + symbol_words.index(word) if word else 0
            ]
        within_class_prob = (counts[word] + 0.1) / (
            class_totals[get_word_class(word)] + 0.1
        )
        return trained.hmm.emissions[1 + get_word_class(word)] * within_class_prob

    def compute_reference_score(text: str | None) -> float:
        forward_probs = trained.hmm.starts
        for token in reference_tokenize(text):
            forward_probs = (
                forward_probs * get_emission_probs(token)
            ) @ trained.hmm.transitions
        return math.log10(forward_probs.sum())

    eval_rows = [
        (1, generate_prose(30, 3)),
        (1, generate_prose(30, 99)),
        (None, "never seen"),
        (2, "x" * 100),
        (3, None),
    ]
    docs_df = create_documents_df(spark, eval_rows).withColumns(
        {"row": F.lit(0), "score": F.lit("mine")}
    )
    expected = [(doc_id, compute_reference_score(text)) for doc_id, text in eval_rows]
    assert_rows_equal(trained.score(docs_df).select("doc_id", "score"), expected)


def test_scores_are_unaffected_by_partitioning_lexicon_size_and_save_load(
    spark, rows, trained, tmp_path
):
    docs_df = create_documents_df(spark, rows)
    expected = trained.score(docs_df).collect()
    single_partition_model = LanguageModel.train(
        docs_df.coalesce(1), states=3, iterations=2, word_symbols=30
    )
    assert_rows_equal(single_partition_model.score(docs_df), expected)
    trained.save(str(tmp_path))
    assert_rows_equal(LanguageModel.load(spark, str(tmp_path)).score(docs_df), expected)


def test_training_learns_latent_topics_that_predict_held_out_text(spark):
    rng = random.Random(0)

    def generate_text(topics: str) -> str:
        return " ".join(f"{rng.choice(topics)}{rng.randrange(20)}" for _ in range(80))

    model = LanguageModel.train(
        create_documents_df(
            spark, [(n, generate_text("abc"[n % 3])) for n in range(90)]
        )
    )
    assert model.history == sorted(model.history)
    held_out_df = create_documents_df(
        spark,
        enumerate(
            [
                generate_text("a"),
                generate_text("b"),
                generate_text("c"),
                generate_text("abc"),
            ]
        ),
    )
    *single_topic_rows, mixed_topic_row = (
        model.score(held_out_df).orderBy("doc_id").collect()
    )
    assert all(
        row.score - row.base_score > 0.8 * 80 * math.log10(3)
        for row in single_topic_rows
    )
    assert mixed_topic_row.score < mixed_topic_row.base_score


def test_model_trained_on_empty_input_returns_finite_score(spark):
    model = LanguageModel.train(create_documents_df(spark, []), iterations=1)
    (row,) = model.score(create_documents_df(spark, [(1, "two words")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0


def test_lexicon_assigns_symbols_to_long_frequent_words_within_byte_limit(spark):
    counts = [
        (b"", 1),
        (b"x" * 100, 50),
        (b"common", 40),
        (b"rare", 2),
        (b"y" * 100_000, 60),
    ]
    token_counts_df = table(spark, counts, "word binary, count long")
    assert Lexicon.of(token_counts_df, 10, 10).own_symbols == 4
    byte_limited = Lexicon.of(token_counts_df, 10, 10, max_bytes=108)
    assert (
        byte_limited.words.to_pylist() == [b"x" * 100, b"common"]
        and byte_limited.own_symbols == 2
    )
    symbol_limited = Lexicon.of(token_counts_df, 1, 10)
    assert symbol_limited.words[: symbol_limited.own_symbols].to_pylist() == [
        b"x" * 100
    ]
