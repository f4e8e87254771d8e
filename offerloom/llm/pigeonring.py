"""Link 64-bit fingerprints within a Hamming distance using the pigeonring principle.

Arrange the bits as a ring of m segments. If two fingerprints differ in at most t bits, there is a
start segment from which every chain of l consecutive segments has at most l * t / m differing bits
(Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search", 2018).

Chains whose threshold rounds down to zero must match exactly, so they serve as bucket keys. Within
a bucket, longer chains prune the candidates, and the rest are verified by their full distance.
"""

from functools import cache, partial, reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.llm.components import compress_edges
from offerloom.llm.frames import materialize
from offerloom.llm.tasks import map_buckets, map_partitions
from offerloom.operators.joins import broadcast_if_small

FINGERPRINT_BITS = 64
MAX_BUCKET_SIZE = 512


@cache
def chain_masks(settled: int, max_distance: int) -> np.ndarray:
    """Return chain bitmasks, by start segment and length, for a ring of the bits not in ``settled``.

    With 2 * t + 1 segments, chains of length two have a threshold of zero.
    """
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not settled >> bit & 1]
    segments = np.array_split(free_bits, 2 * max_distance + 1)
    ring = [sum(1 << int(bit) for bit in segment) for segment in segments]
    chains = [
        list(accumulate(ring[start:] + ring[:start])) for start in range(len(ring))
    ]
    return np.array(chains, np.uint64)


def _as_uint64(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].to_numpy().view(np.uint64)


def _get_ring_masks(
    batch: pa.RecordBatch, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chain masks of each distinct ring in a batch, and the ring index of each row."""
    settled, ring_index = np.unique(_as_uint64(batch, "settled"), return_inverse=True)
    return (
        np.stack([chain_masks(int(bits), max_distance) for bits in settled]),
        ring_index,
    )


def _expand_chains(batches, max_distance: int):
    for batch in batches:
        masks, ring_index = _get_ring_masks(batch, max_distance)
        row, start = np.divmod(
            np.arange(len(ring_index) * masks.shape[1]), masks.shape[1]
        )
        equal_bits = (
            masks[ring_index[row], start, 1] | _as_uint64(batch, "settled")[row]
        )
        yield [*batch.take(row).columns, start, equal_bits.view(np.int64)]


def find_pairs_within_thresholds(
    differences: np.ndarray, chains: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indexes of pairs whose ``differences`` are within each partial chain's threshold."""
    candidates = np.arange(len(differences))
    n_segments = chains.shape[1]
    for length in range(2, n_segments):
        chain_distance = np.bitwise_count(
            differences[candidates] & chains[candidates, length - 1]
        )
        candidates = candidates[chain_distance <= length * max_distance // n_segments]
    return candidates


def _link_buckets(batch: pa.RecordBatch, max_distance: int) -> list[np.ndarray]:
    bucket = batch["bucket"].to_numpy()
    fingerprints = _as_uint64(batch, "fingerprint")
    masks, ring_index = _get_ring_masks(batch, max_distance)
    chains = masks[ring_index, batch["start"].to_numpy()]
    bucket_end = np.searchsorted(bucket, bucket, side="right")
    rows = np.arange(len(bucket))
    pairs = [np.empty((2, 0), np.int64)]
    for offset in count(1):
        rows = rows[rows + offset < bucket_end[rows]]
        if not len(rows):
            return compress_edges(
                *fingerprints.view(np.int64)[np.concatenate(pairs, axis=1)]
            )
        differences = fingerprints[rows] ^ fingerprints[rows + offset]
        candidates = find_pairs_within_thresholds(
            differences, chains[rows], max_distance
        )
        matched_rows = rows[
            candidates[np.bitwise_count(differences[candidates]) <= max_distance]
        ]
        pairs.append(np.stack([matched_rows, matched_rows + offset]))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (``node``, ``parent``) with the same connected components as all near pairs.

    ``fingerprints`` must have a long ``fingerprint`` column without duplicates. Buckets larger than
    ``max_bucket_size`` are split by reapplying the principle to the bits that their members are not
    yet known to share. This repeats until all buckets are small enough, and loses no links.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS // 4 - 1}")
    if max_distance == 0:
        return fingerprints.selectExpr(
            "fingerprint AS node", "fingerprint AS parent"
        ).limit(0)
    # A bucket above this size has a free bit for every segment, so splitting it makes progress.
    max_bucket_size = max(max_bucket_size, 4**max_distance)
    pending = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("settled"))
    edge_dfs = []
    link_buckets = partial(_link_buckets, max_distance=max_distance)
    while True:
        members = map_partitions(
            pending,
            partial(_expand_chains, max_distance=max_distance),
            "fingerprint long, settled long, start long, equal_bits long",
        ).withColumn(
            "bucket", F.expr("xxhash64(settled, start, fingerprint & equal_bits)")
        )
        bucket_sizes = members.groupBy("bucket").count()
        oversized = broadcast_if_small(
            materialize(bucket_sizes.filter(F.col("count") > max_bucket_size))
        )
        members_to_link = members.join(oversized, "bucket", "left_anti").drop(
            "equal_bits"
        )
        edge_dfs.append(
            map_buckets(
                members_to_link, "bucket", link_buckets, "node long, parent long"
            )
        )
        if oversized.isEmpty():
            return reduce(lambda acc, df: acc.unionByName(df), edge_dfs)
        members_to_split = members.join(oversized, "bucket", "left_semi")
        pending = materialize(
            members_to_split.selectExpr(
                "fingerprint", "equal_bits AS settled"
            ).distinct()
        )
