"""Test tree-merge deduplication against a brute-force reference, including hash collisions."""

import random
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from offerloom.llm import exact_duplicates, jobs
from offerloom.llm.exact_duplicates import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    merge_round,
)
from tests.llm.corpora import (
    INTERNAL_COLUMNS,
    create_documents_df,
    make_edge_case_rows,
    sha256_hex,
    with_extra_columns,
)
from tests.support import assert_rows_equal, table


def brute_force_duplicates(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for index, doc_id in enumerate(ids):
            expected.append((doc_id, ids[0], len(ids), index == 0, sha256_hex(text)))
    return expected


def make_skewed_rows(n_rows: int) -> list[tuple]:
    """Generate skewed rows where a third share one text and the rest have a few duplicates each."""
    rng = random.Random(n_rows)
    separators = [" ", "  ", "\t", " \r\n", "\v\f", " ", ""]
    texts = [
        f"text{rng.choice(separators)}{rng.randrange(n_rows // 8)}"
        for _ in range(n_rows)
    ]
    texts[::3] = ["the same"] * len(texts[::3])
    return list(zip(rng.sample(range(-n_rows, n_rows), n_rows), texts))


def test_report_matches_brute_force(spark, corpus_dir, corpus_rows):
    assert_rows_equal(
        jobs.exact_duplicate_groups(spark, corpus_dir),
        brute_force_duplicates(corpus_rows),
    )


def test_report_matches_reference_sql(spark, medium_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_data}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(jobs.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert_rows_equal(jobs.exact_duplicate_groups(spark, medium_data), expected)


@pytest.mark.parametrize(
    "ranks, fan_in, run_entries", [(1, 8, 10**6), (13, 2, 5), (65, 8, 100)]
)
def test_groups_are_independent_of_merge_tree_shape(spark, ranks, fan_in, run_entries):
    rows = make_skewed_rows(3000) + make_edge_case_rows()
    docs_df = create_documents_df(spark, rows).repartition(ranks)
    assert_rows_equal(
        exact_duplicate_groups(docs_df, fan_in, run_entries),
        brute_force_duplicates(rows),
    )


def test_merge_round_combines_adjacent_ranks_and_verifies_equal_digests(spark):
    def make_entry(digest: int, sha256: bytes, doc_id: int, size: int) -> tuple:
        return digest, 1, sha256, doc_id, size

    fields = "digest: long, n_bytes: int, sha256: binary, keeper: long, size: long"
    runs = [
        (0, 0, [make_entry(1, b"a", 9, 2), make_entry(5, b"b", 3, 1)]),
        (
            0,
            1,
            [
                make_entry(1, b"a", 4, 1),
                make_entry(2, b"c", 8, 1),
                make_entry(5, b"x", 1, 1),
            ],
        ),
        (0, 3, [make_entry(1, b"a", 2, 7)]),
    ]
    merged_df = merge_round(
        table(spark, runs, f"range int, rank int, run array<struct<{fields}>>"), 2
    )
    assert {row.rank: list(map(tuple, row.run)) for row in merged_df.collect()} == {
        0: [
            make_entry(1, b"a", 4, 3),
            make_entry(2, b"c", 8, 1),
            make_entry(5, b"b", 3, 1),
            make_entry(5, b"x", 1, 1),
        ],
        2: [make_entry(1, b"a", 2, 7)],
    }


def test_digest_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    original_identity = exact_duplicates._identity

    def build_colliding_identity(text):
        digest, *verification_columns = original_identity(text)
        return [(digest % 2).alias("digest"), *verification_columns]

    monkeypatch.setattr(exact_duplicates, "_identity", build_colliding_identity)
    rows = make_skewed_rows(400)
    assert_rows_equal(
        exact_duplicate_groups(create_documents_df(spark, rows).repartition(9)),
        brute_force_duplicates(rows),
    )


def test_collision_on_all_hashes_raises_instead_of_dropping_rows(spark, monkeypatch):
    column_values = zip(("digest", "n_bytes", "sha256"), (1 << 40, 1, b"same"))
    constant_columns = [F.lit(value).alias(name) for name, value in column_values]
    monkeypatch.setattr(exact_duplicates, "_identity", lambda text: constant_columns)
    with pytest.raises(ValueError, match="Different texts share"):
        exact_duplicate_groups(create_documents_df(spark, [(1, "a"), (2, "b")]))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a  b"),
        (2, "a\nb"),
        (2, "a\nb"),
        (None, "a b"),
        (2, " a b"),
        (5, ""),
        (4, None),
    ]
    rows += [(None, "nameless"), (None, "nameless")]
    deduplicated_df = drop_exact_duplicates(
        with_extra_columns(create_documents_df(spark, rows))
    )
    expected = [(2, "a\nb"), (2, " a b"), (4, None), (None, "nameless")]
    assert_rows_equal(deduplicated_df, [(*row, *INTERNAL_COLUMNS) for row in expected])
