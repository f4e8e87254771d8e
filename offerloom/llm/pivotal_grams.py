"""Find all pairs of words at edit distance one using the pivotal prefix filter.

Bigrams are ordered by ascending frequency. A word's *prefix* is its three rarest bigrams, and its
*pivots* are two of those that do not overlap. A single edit cannot affect both pivots. So in a
matching pair, the word whose prefix ends earlier in the order has a pivot in the other's prefix, at
most one position away (Deng, Li and Feng, "A pivotal prefix based filtering algorithm for string
similarity search", 2014).

The number of bigrams is limited, so their posting lists grow with the vocabulary. Long lists are
partitioned by edit position: words are split into zones, and a matching pair is identical outside
one zone. Words that are identical outside a zone form a *cell*, and the zone of an oversized cell
is split again. This loses no pairs and bounds the candidates per pivot, however skewed the data.
"""

import heapq
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple
from zlib import crc32

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.llm.frames import materialize
from offerloom.llm.tasks import with_computed_columns
from offerloom.operators.joins import broadcast_if_small
from offerloom.session import shuffle_partitions

GRAM_SIZE = 2
NUM_PIVOTS = 2
PREFIX_SIZE = GRAM_SIZE * (NUM_PIVOTS - 1) + 1
MIN_SUPPORTED_WORD_LENGTH = PREFIX_SIZE + GRAM_SIZE - 1
MAX_CELL_SIZE = 32

# Bigrams are hashed into this many slots, which bounds the frequency table for any alphabet.
_NUM_SLOTS = 1 << 18
_POSTING_LIST_KEY = ["gram", "position", "length"]
_SIGNATURE_SCHEMA = "prefix array<int>, pivots array<int>, last_gram long"

# Possible effects of one edit, as (change in word length, position shift of an unaffected gram).
_SHIFTS = ((0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1))


class Gram(NamedTuple):
    """A positional bigram of a word. Grams sort by ascending frequency."""

    frequency: int
    slot: int
    position: int


def choose_pivots(grams: Sequence[Gram], n_pivots: int = NUM_PIVOTS) -> tuple[int, ...]:
    """Return the positions of ``n_pivots`` non-overlapping grams with the lowest total frequency.

    ``best[i][k]`` is the lowest-cost choice of k among the i leftmost grams. It either skips the
    i-th gram, or adds it to the best k - 1 of those that end before it starts.
    """
    grams = sorted(grams, key=lambda gram: gram.position)
    best, n_compatible = [[(0, ())] + [(float("inf"), ())] * n_pivots], 0
    for gram in grams:
        while grams[n_compatible].position + GRAM_SIZE <= gram.position:
            n_compatible += 1
        with_gram = [
            (cost + gram.frequency, (*chosen, gram.position))
            for cost, chosen in best[n_compatible]
        ]
        best.append([(0, ()), *map(min, best[-1][1:], with_gram)])
    return best[-1][n_pivots][1]


def _compute_signature(
    frequencies: Broadcast, word: str
) -> tuple[list[int], tuple[int, ...], int]:
    """Return a word's prefix positions, pivot positions and the sort key of its last prefix gram."""
    counts = frequencies.value
    slots = (
        crc32(word[i : i + GRAM_SIZE].encode()) % _NUM_SLOTS
        for i in range(len(word) - GRAM_SIZE + 1)
    )
    grams = ((counts[slot], slot, position) for position, slot in enumerate(slots))
    rarest = [Gram(*gram) for gram in heapq.nsmallest(PREFIX_SIZE + GRAM_SIZE, grams)]
    last = rarest[PREFIX_SIZE - 1]
    # Extend the prefix with repeats of its last gram, as far as one edit can shift a pivot's rank.
    prefix = rarest[:PREFIX_SIZE] + [
        gram for gram in rarest[PREFIX_SIZE:] if gram.slot == last.slot
    ]
    positions = [gram.position for gram in prefix]
    return (
        positions,
        choose_pivots(rarest[:PREFIX_SIZE]),
        last.frequency * _NUM_SLOTS + last.slot,
    )


def with_signatures(words: DataFrame) -> DataFrame:
    """Add the ``prefix``, ``pivots`` and ``last_gram`` columns for each ``word``."""
    bigrams = F.regexp_extract_all("word", F.lit(f"(?s)(?=(.{{{GRAM_SIZE}}}))."), 1)
    grams_by_slot = words.select(F.explode(bigrams).alias("gram")).groupBy(
        F.crc32("gram") % _NUM_SLOTS
    )
    frequencies = words.sparkSession.sparkContext.broadcast(
        dict(grams_by_slot.count().collect())
    )
    repartitioned = words.repartition(shuffle_partitions(words.sparkSession), "word")
    return with_computed_columns(
        repartitioned,
        [F.col("word")],
        partial(_compute_signature, frequencies),
        _SIGNATURE_SCHEMA,
    )


def _build_postings(signatures: DataFrame, positions_col: str) -> DataFrame:
    exploded = signatures.select(
        "word", "last_gram", F.explode(positions_col).alias("position")
    )
    gram = F.substring("word", F.col("position") + 1, GRAM_SIZE)
    return exploded.withColumns({"gram": gram, "length": F.length("word")})


def _assign_cells(postings: DataFrame, start_sql: str, end_sql: str) -> DataFrame:
    """Assign each posting a ``cell`` by hashing its list key, zone and characters outside the zone."""
    zone = {
        "zone_start": F.expr(f"int({start_sql})"),
        "zone_end": F.expr(f"int({end_sql})"),
    }
    outside_zone = F.expr("left(word, zone_start)"), F.expr(
        "right(word, length - zone_end)"
    )
    return postings.withColumns(zone).withColumn(
        "cell", F.xxhash64(*_POSTING_LIST_KEY, *zone, *outside_zone)
    )


def _find_oversized_cells(index: DataFrame, max_cell_size: int) -> DataFrame:
    """Return the cells to split and their number of ``zones``, which grows with the cell size."""
    target_zones = F.ceil(F.log(float(max_cell_size), F.count("*")))
    zones = F.least(target_zones, F.expr("min(zone_end - zone_start)")).alias("zones")
    return materialize(index.groupBy("cell").agg(zones).filter("zones > 1"))


def _split_oversized_cells(postings: DataFrame, oversized: DataFrame) -> DataFrame:
    """Explode postings in oversized cells into one row per sub-zone, leaving the rest unchanged."""
    joined = postings.join(oversized, "cell", "left").fillna(1, "zones")
    exploded = joined.withColumn("part", F.expr("explode(sequence(1, zones))"))
    boundary_sql = "zone_start + {} * (zone_end - zone_start) DIV zones".format
    return _assign_cells(
        exploded, boundary_sql("(part - 1)"), boundary_sql("part")
    ).drop("zones", "part")


def candidate_pairs(words: DataFrame, max_cell_size: int = MAX_CELL_SIZE) -> DataFrame:
    """Return pairs where a pivot of ``word`` is in the prefix of ``other`` at a compatible position.

    ``words`` must be materialized and deduplicated. Cells are split until they have at most
    ``max_cell_size`` words, or only words that differ in a single character.
    """
    signatures = materialize(with_signatures(words.select("word")))
    shifts = ", ".join(f"struct{shift}" for shift in _SHIFTS)
    pivots = _build_postings(signatures, "pivots").selectExpr(
        "*", f"inline(array({shifts})) (grown, moved)"
    )
    shifted_pivots = pivots.withColumns(
        {"length": F.expr("length + grown"), "position": F.expr("position + moved")}
    )
    # An edit that shifts the pivot comes before it. One that only changes the length comes after it.
    edit_fits_zone = f"""CASE WHEN moved != 0 THEN zone_start <= position
        WHEN grown != 0 THEN zone_end >= position + {GRAM_SIZE} ELSE true END"""

    probes = _assign_cells(shifted_pivots, "0", "length")
    index = pending = _assign_cells(
        _build_postings(signatures, "prefix"), "0", "length"
    )
    while not (
        oversized := broadcast_if_small(_find_oversized_cells(pending, max_cell_size))
    ).isEmpty():
        probes = _split_oversized_cells(probes, oversized).filter(edit_fits_zone)
        index = _split_oversized_cells(index, oversized)
        pending = _split_oversized_cells(
            materialize(pending.join(oversized, "cell", "left_semi")), oversized
        )

    others = index.selectExpr("cell", "word AS other", "last_gram AS other_last")
    prefix_ends_earlier = (
        "last_gram < other_last OR (last_gram = other_last AND word < other)"
    )
    return (
        probes.join(others, "cell").filter(prefix_ends_earlier).select("word", "other")
    )


def find_single_edit_pairs(
    words: DataFrame, max_cell_size: int = MAX_CELL_SIZE
) -> DataFrame:
    """Return (``word``, ``other``) pairs that differ by one inserted, deleted or replaced code point.

    Each pair appears once, in either order. The number of pairs per word is at most about twice its
    length times the alphabet size. Input words are deduplicated, and null words and those too short
    for two pivots are dropped. Other columns are ignored. ``max_cell_size`` must be at least 2 and
    does not affect the result.
    """
    distinct_words = materialize(
        words.select("word")
        .filter(F.length("word") >= MIN_SUPPORTED_WORD_LENGTH)
        .distinct()
    )
    candidates = candidate_pairs(distinct_words, max_cell_size)
    return candidates.filter(F.levenshtein("word", "other", 1) == 1).distinct()
