"""Detect spelling variants: rare words at edit distance 1 from a much more frequent word."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.llm.frames import materialize, materialize_with_cleanup
from offerloom.llm.pivotal_grams import (
    MAX_CELL_SIZE,
    MIN_SUPPORTED_WORD_LENGTH,
    find_single_edit_pairs,
)

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_WORD_LENGTH = 7
MIN_OCCURRENCES = 2
MIN_DOMINANCE = 10

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_occurrences(
    docs: DataFrame, min_length: int = MIN_WORD_LENGTH, letter_pattern: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    Only A-Z are lowercased. Null texts produce no rows, and duplicate rows are not deduplicated.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"{letter_pattern}{{{min_length},}}"), 0
    )
    word = F.col("word")
    lowercased = F.when(
        word.rlike("[A-Z]"), F.translate(word, _UPPER, _UPPER.lower())
    ).otherwise(word)
    return docs.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def _aggregate_neighbours(word_counts: DataFrame, max_cell_size: int) -> DataFrame:
    """Return each word's neighbour count, and its most frequent neighbour with that frequency.

    Ties are broken by code-point order. Words without neighbours are omitted.
    """
    symmetric_pairs_expr = (
        "inline(array(struct(word, other), struct(other AS word, word AS other)))"
    )
    pairs = find_single_edit_pairs(word_counts, max_cell_size).selectExpr(
        symmetric_pairs_expr
    )
    pairs_with_counts = pairs.join(
        word_counts.selectExpr("word AS other", "n"), "other"
    )
    return pairs_with_counts.groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.min_by("other", F.struct(-F.col("n"), "other")).alias("form"),
        F.max("n").alias("form_n"),
    )


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each ``word`` in ``edges`` to the root of its chain of ``form`` references.

    In each iteration a word inherits the root of its direct form, which bounds the rows per join
    key by one word's neighbour count. Frequencies grow geometrically along a chain, so few
    iterations are needed.
    """
    roots = edges.withColumn("root", F.col("form"))
    while True:
        parent_roots = roots.selectExpr("word AS form", "root AS further")
        updated_roots = materialize(
            roots.join(parent_roots, "form", "left").selectExpr(
                "word",
                "form",
                "coalesce(further, root) AS root",
                "further != root AS moved",
            )
        )
        roots = updated_roots.drop("moved")
        if updated_roots.filter("moved").isEmpty():
            return roots.drop("form")


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
    min_occurrences: int = MIN_OCCURRENCES,
    min_dominance: float = MIN_DOMINANCE,
    max_cell_size: int = MAX_CELL_SIZE,
) -> DataFrame:
    """Return ``form``, ``root``, count ``n``, ``n_near`` and ``form_n`` per distinct ``word``.

    ``occurrences`` has one ``word`` row per occurrence. Words need at least ``min_length`` code
    points and ``min_occurrences`` occurrences to be included. Two words are neighbours if they
    differ by one inserted, deleted or substituted code point. ``form`` is the most frequent
    neighbour (ties broken by code-point order) if it is at least ``min_dominance`` times as
    frequent as the word, and null otherwise. ``root`` is the end of the chain of forms, so words
    with the same root are variants of the same spelling.

    Null words are dropped, words are compared in full regardless of length, and other columns are
    ignored. Empty input produces an empty result. ``max_cell_size`` is passed to
    :func:`find_single_edit_pairs`.
    """
    if min_length < MIN_SUPPORTED_WORD_LENGTH or min_dominance <= 1:
        raise ValueError(
            f"min_length must be at least {MIN_SUPPORTED_WORD_LENGTH}, and min_dominance over 1"
        )
    spark = occurrences.sparkSession
    grouped_words = occurrences.filter(F.length("word") >= min_length).groupBy("word")
    word_counts = materialize(
        grouped_words.agg(F.count("*").alias("n")).filter(F.col("n") >= min_occurrences)
    )
    is_variant = F.col("form_n") >= min_dominance * F.col("n")

    def assign_forms() -> DataFrame:
        return word_counts.join(
            _aggregate_neighbours(word_counts, max_cell_size), "word", "left"
        ).withColumns(
            {name: F.when(is_variant, F.col(name)) for name in ("form", "form_n")}
        )

    words = materialize_with_cleanup(spark, assign_forms)
    roots = _resolve_roots(words.select("word", "form").dropna())
    return words.join(roots, "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        "form_n",
    )
