"""Helpers for building input tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerloom.plans import sql
from offerloom.sources.storage import create_local_df
from offerloom.sources.tables import INPUT_SCHEMAS


def write_table(
    data_dir: Path, name: str, rows: Iterable[Sequence], part: str = "0"
) -> None:
    """Write ``rows`` as a Parquet part file of the input table ``name``.

    The file is renamed into place atomically, so streaming readers never see a partial write.
    """
    schema = INPUT_SCHEMAS[name]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path = data_dir / f"{name}.parquet" / f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    staging_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), staging_path)
    staging_path.rename(path)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config within a ``with`` block and restore it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from ``rows`` and a DDL schema such as ``"x double, y int"``."""
    return create_local_df(spark, rows, StructType.fromDDL(schema_ddl))


def compute_pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(differences).mean() + 1) / 2)


def run_sql(data_dir: str | Path, name: str) -> pa.Table:
    """Run the library's named SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for view in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{view}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {view} AS FROM read_parquet('{files}')")
        return connection.sql(sql.build_statement(name)).to_arrow_table()


def _sort_key(row: Sequence) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected and type(actual) is type(expected)


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` contains the expected rows, counting duplicates and ignoring order."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, name: str) -> None:
    """Assert that ``df`` has the same columns and rows as the named SQL statement's result."""
    expected = run_sql(data_dir, name)
    assert (
        df.columns == expected.column_names
    ), f"{df.columns} != {expected.column_names}"
    assert_rows_equal(df, [row.values() for row in expected.to_pylist()])
