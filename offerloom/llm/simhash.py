"""Near-duplicate document detection using SimHash fingerprints and pigeonring filtering."""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from offerloom.llm.components import connected_components
from offerloom.llm.frames import DIGEST_COLUMNS, digest, materialize, text_bytes
from offerloom.llm.pigeonring import MAX_BUCKET_SIZE, link_fingerprints
from offerloom.llm.salting import salted_join
from offerloom.llm.tasks import with_computed_columns

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the 64-bit SimHash of ``text`` as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A-Z are lowercased. Text with fewer than ``shingle_words`` words
    forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(hash_batch.view(np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            hash_batch
        )
    return int(np.packbits(bit_votes > 0).view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a column with the SimHash :func:`fingerprint` of each text."""
    return with_computed_columns(
        docs,
        [text_bytes()],
        lambda text: (fingerprint(text, shingle_words),),
        "fingerprint long",
    )


def _identity() -> list[Column]:
    return digest(F.col("doc_id"), F.col("text"))


def _with_roots(
    distinct_df: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Add ``root``, the minimum of its connected component, to each distinct ``fingerprint``."""
    distinct_df = materialize(distinct_df)
    components = connected_components(
        link_fingerprints(distinct_df, max_distance, max_bucket)
    )
    joined_df = distinct_df.join(components, F.expr("fingerprint = node"), "left")
    return joined_df.select(
        *distinct_df.columns, F.coalesce("parent", "fingerprint").alias("root")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each connected
    component is a group. Its ID is its minimum ``doc_id``, or null if all its IDs are null.
    Identical fingerprints are deduplicated before the search. Null and blank texts have
    fingerprint 0 and are matched like any other. Sharing a ``doc_id`` does not link rows,
    duplicate rows are preserved, and other columns are ignored.
    """
    fingerprints = materialize(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    distinct_df = fingerprints.groupBy("fingerprint").agg(
        F.count("*").alias("count"), F.min("doc_id").alias("first_id")
    )
    roots = materialize(_with_roots(distinct_df, max_distance, max_bucket))
    component_ids = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    key_counts = roots.withColumn("count", F.lit(1))
    labeled_df = salted_join(
        roots, component_ids, ["root"], key_counts, spread_by=["fingerprint"]
    )
    members = salted_join(
        fingerprints, labeled_df, ["fingerprint"], roots, spread_by=["doc_id"]
    )
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each group from :func:`near_duplicate_groups`.

    Rows are returned unchanged. Null IDs sort last, and ties on ID are broken by a hash of the
    text. Among rows with the same ID and text, an arbitrary one is kept.
    """
    fingerprints = with_fingerprints(
        docs.select("doc_id", "text", *_identity()), shingle_words
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", *DIGEST_COLUMNS
    )
    distinct_df = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first")
    )
    roots = _with_roots(distinct_df, max_distance, max_bucket)
    representatives = roots.groupBy("root").agg(F.min("first").alias("first"))
    deduplicated_df = docs.select(
        *_identity(), F.struct("*").alias("row")
    ).dropDuplicates(DIGEST_COLUMNS)
    retained_keys = representatives.select(
        *(f"first.{name}" for name in DIGEST_COLUMNS)
    )
    return deduplicated_df.join(retained_keys, DIGEST_COLUMNS, "left_semi").select(
        "row.*"
    )
