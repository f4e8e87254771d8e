"""Test that salted joins match unsalted joins and distribute hot keys across partitions."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerloom.llm import repeated_spans, simhash
from offerloom.llm.components import with_min_parent
from offerloom.llm.frames import materialize
from offerloom.llm.language_model import LanguageModel
from offerloom.llm.salting import salted_join
from tests.llm.corpora import create_documents_df, generate_prose
from tests.support import assert_rows_equal, settings, table

N_ROWS = 3000


@pytest.fixture
def plain_shuffles(spark):
    """Disable AQE and automatic broadcast joins so only the join keys determine partitioning."""
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        yield


def collect_and_assert_no_skew(df: DataFrame) -> list:
    """Collect all rows, asserting that each partition holds less than a third of them."""
    rows = df.withColumn("task", F.spark_partition_id()).collect()
    assert (
        len(rows) == N_ROWS
        and max(Counter(row.task for row in rows).values()) < N_ROWS / 3
    )
    return rows


@pytest.mark.parametrize(
    "counted", [[(1, 30), (1, 20), (None, 40), (2, 1)], [(2, 99)], []]
)
def test_salted_join_matches_left_join_regardless_of_key_counts(spark, counted):
    keys = [1] * 50 + [None] * 40 + [2, 3]
    left_df = table(spark, enumerate(keys), "id long, key long")
    lookup_df = table(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key long, name string"
    )
    counts_df = table(spark, counted, "key long, count long")
    expected = left_df.join(lookup_df, "key", "left").collect()
    assert_rows_equal(
        salted_join(left_df, lookup_df, ["key"], counts_df, ["id"]), expected
    )


@pytest.mark.parametrize(
    "operator", [simhash.near_duplicate_groups, repeated_spans.find_repeated_spans]
)
@pytest.mark.parametrize("common", [generate_prose(80), None], ids=["copies", "nulls"])
def test_frequent_text_is_distributed_across_partitions(
    spark, plain_shuffles, operator, common
):
    text = F.when(F.col("id") % 2 == 0, F.lit(common)).otherwise(
        F.col("id").cast("string")
    )
    docs = (
        spark.range(N_ROWS, numPartitions=16)
        .withColumn("text", text)
        .toDF("doc_id", "text")
    )
    collect_and_assert_no_skew(operator(docs))


@pytest.mark.parametrize(
    "end, node, parent, smallest",
    [
        ("parent", "id + 1", "if(id % 2 = 0, id, 1)", 0),
        ("node", "if(id % 2 = 0, id, 1)", "-1 - id", -N_ROWS),
    ],
)
def test_high_degree_node_is_distributed_across_partitions(
    spark, plain_shuffles, end, node, parent, smallest
):
    edges = materialize(
        spark.range(N_ROWS).selectExpr(f"{node} AS node", f"{parent} AS parent")
    )
    rows = collect_and_assert_no_skew(with_min_parent(edges, end))
    assert [row.smallest for row in rows if row[end] == 1] == [smallest] * (N_ROWS // 2)


def test_frequent_out_of_vocabulary_word_is_distributed_across_partitions(
    spark, plain_shuffles
):
    long_word = "w" * 40
    training_df = create_documents_df(spark, [(1, f"a {long_word} a {long_word} a")])
    model = LanguageModel.train(
        training_df, iterations=0, word_symbols=1, max_lexicon_words=1
    )
    assert model.lexicon.words.to_pylist() == [b"a"]
    word = F.when(F.col("id") % 2 == 0, long_word).otherwise(F.col("id").cast("string"))
    occurrences = spark.range(N_ROWS).withColumn("word", word.cast("binary"))
    rows = collect_and_assert_no_skew(model.with_rare_counts(occurrences))
    assert Counter(row["count"] for row in rows) == {2: N_ROWS // 2, None: N_ROWS // 2}
