"""Test SimHash fingerprints, pigeonring edges and connected components against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from offerloom.llm import jobs
from offerloom.llm.components import connected_components
from offerloom.llm.pigeonring import (
    chain_masks,
    link_fingerprints,
    find_pairs_within_thresholds,
)
from offerloom.llm.simhash import drop_near_duplicates
from tests.llm.corpora import create_documents_df, generate_prose
from tests.support import assert_rows_equal, table


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1)) if words else ()
    hashes = [xxh64(b" ".join(words[i : i + 3]), seed=42).intdigest() for i in starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_near_pairs(fingerprints, max_distance: int):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def test_report_matches_brute_force(spark, corpus_dir, corpus_rows):
    fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in corpus_rows
    ]
    distinct = {fp for _, fp in fingerprints}
    roots = brute_force_components(distinct, brute_force_near_pairs(distinct, 2))

    def get_group_id(fingerprint: int) -> int | None:
        members = [
            doc_id for doc_id, fp in fingerprints if roots[fp] == roots[fingerprint]
        ]
        return min(set(members) - {None}, default=None)

    expected = [(doc_id, f"{fp:016x}", get_group_id(fp)) for doc_id, fp in fingerprints]
    assert_rows_equal(jobs.simhash_groups(spark, corpus_dir), expected)


def test_chain_filter_keeps_all_near_pairs_and_prunes_most_others():
    chains = chain_masks(0, 2)

    def find_candidates(differences: np.ndarray, start: int) -> set:
        return set(
            find_pairs_within_thresholds(
                differences, np.tile(chains[start], (len(differences), 1)), 2
            )
        )

    near_diffs = np.array(
        [1 << a | 1 << b for a in range(64) for b in range(64)], np.uint64
    )
    assert set().union(
        *(find_candidates(near_diffs, start) for start in range(5))
    ) == set(range(len(near_diffs)))
    same_bucket_diffs = (
        np.random.default_rng(0).integers(0, 2**64, 5000, np.uint64) & ~chains[0, 1]
    )
    assert len(find_candidates(same_bucket_diffs, 0)) < 5


@pytest.mark.parametrize(
    "distance, max_bucket", [(2, 10**6), (2, 16), (3, 64), (0, 16)]
)
def test_components_match_brute_force_with_oversized_buckets(
    spark, distance, max_bucket
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(3)] + [0]
    masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(900)
    )
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in masks}
    edges = link_fingerprints(
        table(spark, zip(fingerprints), "fingerprint long"), distance, max_bucket
    )
    roots = brute_force_components(
        fingerprints, brute_force_near_pairs(fingerprints, distance)
    )
    assert_rows_equal(
        connected_components(edges),
        [pair for pair in roots.items() if pair[0] != pair[1]],
    )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    pairs = [*zip(path, path[1:]), *((900, leaf) for leaf in range(300, 600))] * 2
    edges = table(
        spark, [(max(pair), min(pair)) for pair in pairs], "node long, parent long"
    )
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 300) for n in [*range(301, 600), 900]
    ]
    assert_rows_equal(connected_components(edges), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_prose(5000, 1)
    other_text = generate_prose(100, 2)
    null_id_text = generate_prose(100, 3)
    assert (
        0
        < (
            reference_fingerprint(text) ^ reference_fingerprint(f"{text} a b c d e")
        ).bit_count()
        <= 2
    )
    rows = [
        (7, text),
        (3, f"{text} a b c d e"),
        (None, text),
        (3, other_text),
        (3, other_text),
    ]
    rows += [(None, null_id_text), (11, None), (12, " ")]
    extra_columns = {
        name: F.lit("mine") for name in ("fingerprint", "row", "digest_low")
    }
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows).withColumns(extra_columns)
    )
    assert_rows_equal(
        deduplicated_df, [(*rows[i], "mine", "mine", "mine") for i in (1, 3, 5, 6)]
    )
