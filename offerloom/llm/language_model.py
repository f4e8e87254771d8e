"""Train a hidden Markov language model on a full corpus with Baum-Welch, and score documents.

In each iteration, every task runs forward-backward over its documents, Spark sums the expected
counts, and only the totals are collected to the driver. The word count table grows with the
corpus and stays distributed: counts for words outside the broadcast lexicon come from a join.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.llm.frames import materialize, text_bytes
from offerloom.llm.hmm import ExpectedCounts, HiddenMarkovModel
from offerloom.llm.lexicon import NUM_WORD_CLASSES, SMOOTHING, Lexicon, count_tokens
from offerloom.llm.salting import salted_join
from offerloom.llm.tasks import map_partitions, map_slices, slice_batch
from offerloom.sources import storage

NUM_STATES = 8
NUM_ITERATIONS = 6
NUM_WORD_SYMBOLS = 16_000
MAX_LEXICON_WORDS = 500_000

_SYMBOL_BATCH_BYTES = 1024 * 1024
_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, count_score double, score double, "
    "rare_words array<binary>"
)


def _encode_symbols(batch: pa.RecordBatch, lexicon: Broadcast) -> list:
    tokens = lexicon.value.read(batch["text"])
    return [
        [
            sequence.tobytes()
            for sequence in np.split(tokens.symbols, np.cumsum(tokens.lengths)[:-1])
        ]
    ]


def _run_partition_e_step(batches, model: Broadcast) -> Iterator[list]:
    """Yield a partition's E-step sums as matrix rows: likelihood, starts, transitions, emissions."""
    total = 0
    for batch in (
        chunk
        for input_batch in batches
        for chunk in slice_batch(input_batch, _SYMBOL_BATCH_BYTES)
    ):
        symbols = np.frombuffer(b"".join(batch["symbols"].to_pylist()), np.uint16)
        lengths = pc.binary_length(batch["symbols"]).to_numpy() // symbols.itemsize
        *count_tables, log_likelihood = model.value.expected_counts(symbols, lengths)
        total += np.vstack(
            [np.full_like(count_tables[0], log_likelihood), *count_tables]
        )
    if np.ndim(total):
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield [nonzero_rows, *total[nonzero_rows].T]


def _expected_counts(
    sequences_df: DataFrame, model: HiddenMarkovModel
) -> ExpectedCounts:
    n_symbols, n_states = model.emissions.shape
    broadcast_model = sequences_df.sparkSession.sparkContext.broadcast(model)
    state_columns = [f"state_{i}" for i in range(n_states)]
    schema = ", ".join(["row long", *(f"{name} double" for name in state_columns)])
    partial_counts_df = map_partitions(
        sequences_df, partial(_run_partition_e_step, model=broadcast_model), schema
    )
    row_indices, *sums = (
        partial_counts_df.groupBy("row").sum(*state_columns).toArrow().columns
    )
    broadcast_model.destroy()
    total = np.zeros((2 + n_states + n_symbols, n_states))
    total[row_indices.to_numpy()] = np.column_stack(sums)
    return ExpectedCounts(
        total[1], total[2:-n_symbols], total[-n_symbols:], float(total[0, 0])
    )


def _score_batch(batch: pa.RecordBatch, parts: Broadcast) -> list:
    """Score each text with its rare words treated as unseen, and list them for later correction."""
    lexicon, model = parts.value
    tokens = lexicon.read(batch["text"])
    word_indices = tokens.words.indices.to_numpy()
    is_rare = tokens.counts < 0

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(tokens.rows, word_values[word_indices], batch.num_rows)

    log_count = np.log10(np.maximum(tokens.counts, 0) + SMOOTHING)
    in_class = tokens.class_totals > 0
    log_prob_in_class = in_class * (
        log_count - np.log10(np.where(in_class, tokens.class_totals, 1))
    )
    rare_offsets = np.concatenate([[0], np.cumsum(sum_per_text(is_rare))]).astype(
        np.int32
    )
    return [
        batch["doc_id"],
        tokens.lengths,
        sum_per_text(~is_rare).astype(np.int64) + (lexicon.n_texts > 0),
        sum_per_text(log_count) + math.log10(lexicon.n_texts + SMOOTHING),
        sum_per_text(log_prob_in_class)
        + model.log10_likelihoods(tokens.symbols, tokens.lengths),
        pa.ListArray.from_arrays(
            rare_offsets,
            tokens.words.dictionary.take(word_indices[is_rare[word_indices]]),
        ),
    ]


def _sort_by_length(df: DataFrame, column: str) -> DataFrame:
    """Sort each partition by length so that one long text does not stall a batch of short ones."""
    return df.sortWithinPartitions(F.length(column))


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``history`` holds the training symbols' log10 likelihood before each update."""

    token_counts: DataFrame
    lexicon: Lexicon
    hmm: HiddenMarkovModel
    history: list[float]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        states: int = NUM_STATES,
        iterations: int = NUM_ITERATIONS,
        word_symbols: int = NUM_WORD_SYMBOLS,
        max_lexicon_words: int = MAX_LEXICON_WORDS,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on the full text of every row in ``docs`` in each iteration.

        A null or blank text is a single end token, and duplicate rows each count. Empty input
        yields only the priors. ``max_lexicon_words`` caps the broadcast without affecting scores.
        """
        if not 0 <= word_symbols < 2**16 - NUM_WORD_CLASSES:
            raise ValueError(f"word_symbols must be below {2**16 - NUM_WORD_CLASSES}")
        texts_df = docs.select(text_bytes().alias("text"))
        token_counts = materialize(count_tokens(texts_df))
        lexicon = Lexicon.of(token_counts, word_symbols, max_lexicon_words)
        encode_batch = partial(
            _encode_symbols, lexicon=docs.sparkSession.sparkContext.broadcast(lexicon)
        )
        sequences_df = materialize(
            _sort_by_length(
                map_slices(texts_df, encode_batch, "symbols binary"), "symbols"
            )
        )

        model = HiddenMarkovModel.initial(lexicon.frequencies(), states, seed)
        history = []
        for _ in range(iterations):
            counts = _expected_counts(sequences_df, model)
            model = HiddenMarkovModel.estimate(counts)
            history.append(counts.log10_likelihood)
        return cls(token_counts, lexicon, model, history)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the full text and its end token, summed over all
        state paths. Words unseen in training map to one unknown word per class. ``base_score``
        is the log10 probability under a smoothed unigram model, and ``n_known`` counts the tokens
        seen in training. A null or blank text is a single end token. Rows with null or duplicate
        ids are scored independently, and other columns are ignored.
        """
        lexicon = self.lexicon
        broadcast_parts = docs.sparkSession.sparkContext.broadcast((lexicon, self.hmm))
        texts_df = docs.select(text_bytes().alias("text"), F.col("doc_id").cast("long"))
        score_batch = partial(_score_batch, parts=broadcast_parts)
        scored_df = map_slices(
            _sort_by_length(texts_df, "text"), score_batch, _PARTIAL_SCORES_SCHEMA
        )
        scored_df = materialize(
            scored_df.withColumn("row", F.monotonically_increasing_id())
        )

        # Rare words were scored as unseen, so correct the scores of those seen in training.
        correction = F.log10(1 + F.col("count") / SMOOTHING)
        corrections_df = (
            self.with_rare_counts(
                scored_df.select("row", F.explode("rare_words").alias("word"))
            )
            .filter(F.col("count").isNotNull())
            .groupBy("row")
            .agg(F.count("*").alias("n_seen"), F.sum(correction).alias("gain"))
        )
        log_total = math.log10(lexicon.n_tokens + SMOOTHING * (lexicon.n_distinct + 1))
        return (
            scored_df.join(corrections_df, "row", "left")
            .fillna(0, ["n_seen", "gain"])
            .select(
                "doc_id",
                "n_tokens",
                F.expr("n_known + n_seen AS n_known"),
                (F.expr("count_score + gain") - F.col("n_tokens") * log_total).alias(
                    "base_score"
                ),
                F.expr("score + gain AS score"),
            )
        )

    def with_rare_counts(self, occurrences_df: DataFrame) -> DataFrame:
        """Add the training ``count`` of each ``word`` outside the lexicon, or null if unseen.

        Such a word, for example a long URL or a new term, can still be a hot key in the scored
        texts, so the join is salted based on ``occurrences_df``, which is read more than once.
        """
        rare_counts_df = self.token_counts.filter(self.lexicon.lacks())
        unit_counts_df = occurrences_df.select("word", F.lit(1).alias("count"))
        return salted_join(
            occurrences_df,
            rare_counts_df,
            ["word"],
            unit_counts_df,
            spread_by=occurrences_df.columns,
        )

    def save(self, model_dir: str) -> None:
        """Save the model to a new directory."""
        self.token_counts.write.parquet(f"{model_dir}/token_counts")
        hmm_params = {name: table.tolist() for name, table in vars(self.hmm).items()}
        model_data = {
            "hmm": hmm_params,
            "word_symbols": self.lexicon.own_symbols,
            "history": self.history,
        }
        spark = self.token_counts.sparkSession
        storage.write_text_file(
            spark, f"{model_dir}/model.json", json.dumps(model_data)
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        model_dir: str,
        max_lexicon_words: int = MAX_LEXICON_WORDS,
    ) -> "LanguageModel":
        """Load a model written by :meth:`save`."""
        token_counts = spark.read.parquet(f"{model_dir}/token_counts")
        model_data = json.loads(
            storage.read_text_file(spark, f"{model_dir}/model.json")
        )
        model = HiddenMarkovModel(
            **{name: np.array(table) for name, table in model_data["hmm"].items()}
        )
        lexicon = Lexicon.of(
            token_counts, model_data["word_symbols"], max_lexicon_words
        )
        return cls(token_counts, lexicon, model, model_data["history"])
