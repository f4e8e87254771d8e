"""Test rendezvous hashing: weighted distribution, minimal data movement and contiguous slots."""

import math
from collections import defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from offerloom.llm import jobs
from offerloom.llm.sharding import (
    assign_shards,
    plan_moves,
    rendezvous_shard,
    write_shards,
)
from tests.support import assert_rows_equal, settings

N_KEYS = 40_000


@pytest.fixture(scope="module")
def keys(spark):
    return spark.range(N_KEYS).toDF("doc_id")


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def reference_xxhash64(*values: str | int) -> int:
    """Hash strings and 32-bit integers with XXH64, seeding each with the previous hash."""
    seed = 42
    for value in values:
        encoded = (
            value.encode() if isinstance(value, str) else value.to_bytes(4, "little")
        )
        seed = xxh64_intdigest(encoded, seed)
    return seed


def reference_rendezvous_shard(key: int, weights: list[float]) -> int:
    uniforms = [
        ((reference_xxhash64(str(key), shard) >> 12) + 0.5) / 2**52
        for shard in range(len(weights))
    ]
    scores = [weight / -math.log(u) for weight, u in zip(weights, uniforms)]
    return scores.index(max(scores))


def test_shards_slots_and_moves_match_reference(spark):
    old_weights = [1, 0, 2.5, 4]
    new_weights = [1, 1, 2.5, 3, 2]
    ids = range(-300, 300)
    shards = {key: reference_rendezvous_shard(key, old_weights) for key in ids}
    sorted_ids = sorted(
        ids, key=lambda key: reference_xxhash64("digest_high", 0, str(key)) ^ 2**63
    )
    expected = [
        (key, shard, slot)
        for shard in range(len(old_weights))
        for slot, key in enumerate(key for key in sorted_ids if shards[key] == shard)
    ]
    records = spark.range(ids.start, ids.stop).toDF("doc_id")
    assert_rows_equal(assign_shards(records, old_weights), expected)
    moves = [
        (key, shards[key], reference_rendezvous_shard(key, new_weights)) for key in ids
    ]
    assert_rows_equal(
        plan_moves(records, old_weights, new_weights),
        [move for move in moves if move[1] != move[2]],
    )


def test_empty_input_produces_no_moves_or_shard_directories(keys, tmp_path):
    assert plan_moves(keys.limit(0), [1], [1, 1]).collect() == []
    write_shards(assign_shards(keys.limit(0), [1, 1]), str(tmp_path / "shards"))
    assert not list((tmp_path / "shards").glob("shard=*"))


def test_shard_sizes_are_proportional_to_weights(keys):
    shard = rendezvous_shard(F.col("doc_id"), [1, 0, 2, 5]).alias("shard")
    shares = {
        shard_id: count / N_KEYS
        for shard_id, count in keys.groupBy(shard).count().collect()
    }
    assert shares == pytest.approx({0: 1 / 8, 2: 2 / 8, 3: 5 / 8}, abs=0.01)


@pytest.mark.parametrize(
    "new, end, shard, share",
    [
        ([1, 1, 1, 1, 1], "to_shard", 4, 1 / 5),
        ([1, 3, 1, 1], "to_shard", 1, 1 / 4),
        ([1, 1, 0, 1], "from_shard", 2, 1 / 4),
    ],
)
def test_resharding_minimizes_key_movement(keys, new, end, shard, share):
    move_counts = dict(
        plan_moves(keys, [1, 1, 1, 1], new).groupBy(end).count().collect()
    )
    assert move_counts == {shard: pytest.approx(share * N_KEYS, rel=0.05)}


def test_slots_are_contiguous_and_partition_independent_with_hot_key(spark, tmp_path):
    columns = ["if(id < 1000, NULL, id) AS doc_id", "'x' AS slot", "7 AS row"]
    records = spark.range(3000).selectExpr(columns)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assigned_df = assign_shards(records, [1, 2, 1])
    assert assigned_df.columns == ["doc_id", "row", "shard", "slot"]
    rows = assigned_df.collect()
    assert_contiguous_slots(rows)
    assert_rows_equal(assign_shards(records.coalesce(1), [1, 2, 1]), rows)
    write_shards(assigned_df, str(tmp_path / "shards"))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(assigned_df.columns), rows
    )


def test_report_shards_every_row_by_doc_id(spark, corpus_dir, corpus_rows):
    report = jobs.rendezvous_shards(spark, corpus_dir)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in corpus_rows]
    expected = [(doc_id, len(text) + 1, crc32(text), "key") for doc_id, text in encoded]
    assert_rows_equal(report.select("doc_id", "size", "text_crc32", "law"), expected)
    rows = report.collect()
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard(F.col("doc_id"), weights)
