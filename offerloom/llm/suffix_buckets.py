"""Suffix sorting for a prefix-free parse, partitioned into buckets that each fit in one task.

An *entry* is a phrase plus the parse that follows it, and represents the substrings of length
``min_bytes`` that start in the phrase. ``lead`` holds the phrase up to its closing trigger, and
``ahead`` holds the parsed text from that trigger onward. A substring's *trigger distance* is the
number of bytes from its start to the trigger.

Equal substrings share a trigger, so the trigger is the initial ``bucket`` key. Boilerplate can skew
a large part of the corpus into one bucket. However, equal substrings also have the same trigger
distance, and all of an entry's substrings in a distance range cover a common span around the
trigger::

                       trigger
    max distance     [....=======..]
    min distance        [.=======.....]
    common span         [.=======..]

An oversized bucket can therefore be split by distance range and common span without separating
equal substrings. Entries are trimmed to the substrings in their range and deduplicated, and buckets
that are still oversized are split again. This terminates because a bucket for a single distance
contains only equal substrings. Every bucket, split or not, is then sorted using the suffix arrays
of its dictionary and its parse.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.llm.byte_ranges import START_SHIFT
from offerloom.llm.frames import DIGEST_COLUMNS, materialize
from offerloom.llm.prefix_free import ParseSuffixArray, sort_corpus_suffixes
from offerloom.llm.tasks import map_buckets
from offerloom.operators.joins import broadcast_if_few_rows

MAX_BUCKET_SIZE = 500

# Location of an entry's first substring. Only meaningful if the entry occurs exactly once.
_LOCATION_COLUMNS = [*DIGEST_COLUMNS, "start"]

_PARTS_PER_SPLIT = 4
_SUFFIXES_PER_SORT = 40_000


def _merged(entries: DataFrame) -> DataFrame:
    """Merge duplicate entries, so a passage's cost is independent of how many texts contain it."""
    return materialize(
        entries.groupBy("bucket", "lead", "ahead").agg(
            F.sum("occurrences").alias("occurrences"),
            *(F.min(name).alias(name) for name in _LOCATION_COLUMNS),
        )
    )


def _split_entries(entries: DataFrame, min_bytes: int, range_size: int) -> DataFrame:
    """Explode entries into trigger distance ranges of ``range_size``, then trim and rebucket."""
    ranges_expr = f"sequence(({min_bytes} - length(ahead)) DIV {range_size}, length(lead) DIV {range_size})"
    return (
        entries.selectExpr("*", f"explode({ranges_expr}) AS part")
        .selectExpr("*", f"int(part * {range_size}) AS shortest")
        .selectExpr(
            "*", f"least(shortest + {range_size}, {min_bytes // 2}) - 1 AS longest"
        )
        .selectExpr("*", "greatest(length(lead) - longest, 0) AS skipped")
        .selectExpr(
            f"""xxhash64(shortest, longest, substring(lead, length(lead) - shortest + 1),
                substring(ahead, 1, {min_bytes} - longest)) AS bucket""",
            "substring(lead, skipped + 1) AS lead",
            f"substring(ahead, 1, {min_bytes} - shortest) AS ahead",
            "occurrences",
            *DIGEST_COLUMNS,
            "start + skipped AS start",
        )
    )


def bucket_distinct_entries(
    occurrences: DataFrame, min_bytes: int, max_bucket: int
) -> DataFrame:
    """Return distinct entries with occurrence counts, in buckets of at most ``max_bucket`` rows."""
    entries = _merged(occurrences.withColumn("occurrences", F.lit(1)))
    completed_dfs = []
    range_size = 1
    while range_size < min_bytes // 2:
        range_size *= _PARTS_PER_SPLIT
    while range_size > 1:
        bucket_sizes = entries.groupBy("bucket").count()
        oversized_df = broadcast_if_few_rows(
            bucket_sizes.filter(F.col("count") > max_bucket)
        )
        if oversized_df.isEmpty():
            break
        range_size //= _PARTS_PER_SPLIT
        completed_dfs.append(entries.join(oversized_df, "bucket", "left_anti"))
        entries = _merged(
            _split_entries(
                entries.join(oversized_df, "bucket", "left_semi"), min_bytes, range_size
            )
        )
    return reduce(DataFrame.unionByName, completed_dfs, entries)


def _repeated_start_mask(
    prefixes: list[bytes], lookaheads: list[bytes], min_bytes: int
) -> np.ndarray:
    """Return an (entry, phrase offset) mask of the substrings that also occur in another entry."""
    window_size = min_bytes // 2
    is_repeated = np.zeros((len(prefixes), window_size), bool)
    parse = ParseSuffixArray(lookaheads, window_size)
    prefix_lengths = np.fromiter(map(len, prefixes), np.int64, len(prefixes))

    # Prune later offsets: they need a longer parse match than this entry has with any other.
    n_candidates = prefix_lengths + parse.longest_match - min_bytes + 1
    phrase_ids, offsets = np.nonzero(np.arange(window_size) < n_candidates[:, None])
    if len(phrase_ids):
        phrases = [
            prefix + lookahead[:window_size]
            for prefix, lookahead in zip(prefixes, lookaheads)
        ]
        order, same_suffix = sort_corpus_suffixes(phrases, parse, phrase_ids, offsets)
        left = order[:-1][same_suffix]
        right = order[1:][same_suffix]
        trigger_distances = prefix_lengths[phrase_ids[left]] - offsets[left]
        is_match = (
            trigger_distances + parse.common_prefix(phrase_ids[left], phrase_ids[right])
            >= min_bytes
        )
        match_indices = np.r_[left[is_match], right[is_match]]
        is_repeated[phrase_ids[match_indices], offsets[match_indices]] = True
    return is_repeated


def _find_unique_in_buckets(batch: pa.RecordBatch, min_bytes: int) -> list:
    # Skip buckets where every entry occurs more than once, as they have no unique substrings.
    occurs_once = pc.equal(batch["occurrences"], 1)
    batch = batch.filter(pc.is_in(batch["bucket"], batch["bucket"].filter(occurs_once)))
    if not batch.num_rows:
        return [[] for _ in _LOCATION_COLUMNS]
    n_bytes = pc.add(
        pc.binary_length(batch["lead"]), pc.binary_length(batch["ahead"])
    ).to_numpy()
    n_starts = n_bytes - min_bytes + 1
    buckets = batch["bucket"].to_numpy()
    same_bucket = buckets[1:] == buckets[:-1]
    shared_bucket_rows = np.flatnonzero(
        np.r_[False, same_bucket] | np.r_[same_bucket, False]
    )

    # Sort a few buckets at a time to bound the memory used by suffixes.
    bucket_starts = np.unique(buckets[shared_bucket_rows], return_index=True)[1]
    chunk_ids = (
        np.cumsum(n_starts[shared_bucket_rows])[bucket_starts] // _SUFFIXES_PER_SORT
    )
    is_repeated = np.zeros((batch.num_rows, min_bytes // 2), bool)
    for rows in np.split(
        shared_bucket_rows, bucket_starts[np.unique(chunk_ids, return_index=True)[1]]
    )[1:]:
        prefixes, lookaheads = (
            batch[name].take(rows).to_pylist() for name in ("lead", "ahead")
        )
        is_repeated[rows] = _repeated_start_mask(prefixes, lookaheads, min_bytes)

    is_unique = ~is_repeated & (np.arange(is_repeated.shape[1]) < n_starts[:, None])
    is_unique[batch["occurrences"].to_numpy() > 1] = False
    row_indices, boundaries = np.nonzero(
        np.diff(is_unique, axis=1, prepend=False, append=False)
    )
    boundaries = boundaries + batch["start"].to_numpy()[row_indices]
    packed_ranges = (boundaries[::2] << START_SHIFT) + boundaries[1::2]
    return [
        *(batch[name].take(row_indices[::2]) for name in DIGEST_COLUMNS),
        packed_ranges,
    ]


def find_unique_starts(entries: DataFrame, min_bytes: int) -> DataFrame:
    """Return the text digest and packed offset range (``starts``) of each run of unique substrings.

    A unique substring differs from both its neighbours in suffix order. It has exactly one
    location, so the locations of a frequent passage never need to be collected.
    """
    find_unique = partial(_find_unique_in_buckets, min_bytes=min_bytes)
    return map_buckets(
        entries,
        "bucket",
        find_unique,
        " long, ".join(DIGEST_COLUMNS) + " long, starts long",
    )
