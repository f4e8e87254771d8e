"""Tests for input tables, output writers, scratch tables and versioned tables."""

import gzip
import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from offerloom.plans import evaluation
from offerloom.sources import storage
from offerloom.sources.outputs import TABLE_FORMAT_SETTING, OutputFolder
from offerloom.sources.revised_table import VersionedTable
from offerloom.sources.tables import InputTables, SchemaMismatchError
from tests.support import assert_rows_equal, settings, table, write_table


@pytest.mark.parametrize("table_format", ["csv", "parquet", "json"])
def test_table_round_trip_preserves_values(spark, tmp_path, table_format):
    texts = [
        "",
        None,
        " a ",
        'a"b',
        "a,b",
        "a\nb",
        "a\r\nb",
        "#x",
        "\\",
        '\\"',
        '""',
        "é😀",
    ]
    rows = [(text, [text, None], 0.1 + 0.2) for text in texts] + [
        ("x", [], 1e-300),
        (None,) * 3,
    ]
    df = table(spark, rows, "text string, items array<string>, x double")
    with settings(spark, {TABLE_FORMAT_SETTING: table_format}):
        output = OutputFolder(spark, str(tmp_path))
    output.write("t", df.limit(2))
    published_df = output.publish("t", df)
    assert sorted(map(repr, published_df.collect())) == sorted(map(repr, df.collect()))
    assert list(tmp_path.glob(f"t/part-*.{table_format}*"))


def test_report_writes_single_sorted_gzip_csv_with_header(spark, tmp_path):
    summary_df = table(
        spark, [("a", 0.5), ("b", None), ("c", 0.75)], "name string, accuracy double"
    )
    OutputFolder(spark, str(tmp_path)).report("r", summary_df, highest_first="accuracy")
    (report_path,) = tmp_path.glob("r/*.csv.gz")
    assert (
        gzip.decompress(report_path.read_bytes())
        == b"name,accuracy\nc,0.75\na,0.5\nb,\n"
    )


def test_prediction_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    output_dir = tmp_path / "out"
    write_table(
        first_dir,
        "prediction_log",
        [("c", "k1", 1, 1, 0.75), ("c", "k2", None, 0, 0.75)],
    )
    write_table(second_dir, "prediction_log", [("d", "k1", 0, 1, 0.5)])
    evaluation.partitioned_predictions(spark, str(first_dir), str(output_dir))
    predictions_df = evaluation.partitioned_predictions(
        spark, str(second_dir), str(output_dir)
    )
    assert_rows_equal(
        predictions_df, [("d", "k1", 0, 1, 0.5, 0.5), ("c", "k2", None, 0, 0.75, 0.25)]
    )

    for pruned_file in output_dir.glob("prediction_sets/offer_type_v2=k2/*.gz"):
        pruned_file.write_bytes(b"made-up damage, to show that this file is not opened")
    assert_rows_equal(
        predictions_df.filter("offer_type_v2 = 'k1'").select("customer_id"), [("d",)]
    )


def test_validation_reports_schema_mismatches_and_missing_tables(spark, tmp_path):
    pq.write_table(
        pa.table({"id": ["a"], "age": ["old"]}), tmp_path / "profiles.parquet"
    )
    (tmp_path / "model_specs.json").write_text('{"offer_type_v2": "k", "features": []}')
    tables = InputTables(spark, str(tmp_path))
    with pytest.raises(
        SchemaMismatchError, match="gender is missing; column age is string, not int"
    ):
        tables.validate("profiles")
    with pytest.raises(SchemaMismatchError, match="priority is missing"):
        tables.validate("model_specs")
    with pytest.raises(FileNotFoundError, match="offers"):
        tables.read("offers")


def test_materialize_writes_to_checkpoint_dir(spark):
    df = table(spark, [("a/b", 1), (None, 2), ("007", 3)], "key string, n int")
    materialized_df = storage.materialize(df, ["key"])
    assert_rows_equal(materialized_df, df.collect())
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_dirs_created_in_scope(spark):
    before_dir = storage.create_scratch_dir(spark, "before")
    with storage.scratch_scope():
        scoped_dir = storage.create_scratch_dir(spark, "inside")
        assert Path(scoped_dir).is_dir()
    after_dir = storage.create_scratch_dir(spark, "after")
    assert [Path(path).is_dir() for path in (before_dir, scoped_dir, after_dir)] == [
        True,
        False,
        True,
    ]


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_revisions_upsert_by_key_across_snapshots(spark, tmp_path):
    def make_df(*rows):
        return table(spark, rows, "key string, n int")

    versioned_table = VersionedTable(
        spark, str(tmp_path), make_df().schema, ["key"], revisions_per_snapshot=3
    )
    assert_rows_equal(versioned_table.read(), [])
    versioned_table.write(make_df(("a", 1), ("a", 2), ("b", 1), ("c", 1)), 0)
    versioned_table.write(make_df(("a", 3)), 2)
    assert_rows_equal(versioned_table.read(), [("a", 3), ("b", 1), ("c", 1)])
    versioned_table.write(make_df(), 9)
    versioned_table.write(make_df(("b", 4), ("d", 4)), 10)
    versioned_table.write(make_df(("b", 5), ("b", 6)), 11)
    assert (tmp_path / "snapshots" / "number=9").is_dir()
    assert not versioned_table.write(make_df(("a", 99)), 2)
    with pytest.raises(ValueError, match="too late"):
        versioned_table.write(make_df(("a", 99)), 1)
    assert_rows_equal(
        versioned_table.read(), [("a", 3), ("b", 5), ("b", 6), ("c", 1), ("d", 4)]
    )


def test_read_ignores_uncommitted_revision(spark, tmp_path):
    df = spark.range(3)
    versioned_table = VersionedTable(spark, str(tmp_path), df.schema)
    versioned_table.write(df, 0)
    spark.range(50, 60).write.parquet(str(tmp_path / "revisions" / "number=1"))
    assert versioned_table.read().count() == 3
    versioned_table.write(df.withColumn("id", F.col("id") + 3), 1)
    assert_rows_equal(versioned_table.read(), [(n,) for n in range(6)])


@pytest.mark.parametrize("key", [[], ["key"]], ids=["appending", "replacing"])
def test_compacts_snapshots_and_tolerates_missing_snapshot(spark, tmp_path, key):
    rows = [(revision % 5, revision) for revision in range(11)]
    schema = table(spark, [], "key int, n int").schema
    versioned_table = VersionedTable(
        spark, str(tmp_path), schema, key, 2, cluster_by=["key"]
    )
    for revision, row in enumerate(rows):
        versioned_table.write(table(spark, [row], "key int, n int"), revision)
    expected = rows[-5:] if key else rows
    input_dirs = {
        "/".join(path.split("/")[-3:-1]) for path in versioned_table.read().inputFiles()
    }
    assert input_dirs == {
        "snapshots/number=7",
        "snapshots/number=9",
        "revisions/number=10",
    }
    assert_rows_equal(versioned_table.read(), expected)
    (tmp_path / "finished" / "snapshots" / "7").unlink()
    assert_rows_equal(versioned_table.read(), expected)
