"""Read and write gzip CSV tables with a header, the export format for marts and reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from offerloom.sources.storage import conform_to_schema

# Gzip files are not splittable, so cap the rows per file to bound the work of each read task.
MAX_ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Nulls are written as empty fields and empty strings as "". Spark reads both as null unless
# nullValue is overridden, so set it to a Unicode non-character that is never written.
_UNUSED_NULL_MARKER = "\ufffe"


def _nested_fields(schema: StructType) -> dict[str, DataType]:
    nested_types = (ArrayType, MapType, StructType)
    return {f.name: f.dataType for f in schema if isinstance(f.dataType, nested_types)}


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    dynamic_overwrite: bool = False,
) -> None:
    """Overwrite the table at ``path``, serializing arrays, maps and structs as JSON strings.

    With ``dynamic_overwrite``, only the partitions present in ``df`` are overwritten.
    """
    serialized_df = df.withColumns(
        {name: F.to_json(name) for name in _nested_fields(df.schema)}
    )
    (
        serialized_df.write.partitionBy(*partition_by)
        .option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        .option("partitionOverwriteMode", "dynamic" if dynamic_overwrite else "static")
        .csv(path, mode="overwrite", compression="gzip", **_CSV_OPTIONS)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by :func:`write_csv`. A header or type mismatch fails the job."""
    nested_fields = _nested_fields(schema)
    csv_schema = StructType(
        [
            StructField(f.name, StringType() if f.name in nested_fields else f.dataType)
            for f in schema
        ]
    )
    raw_df = spark.read.csv(
        path,
        schema=csv_schema,
        mode="FAILFAST",
        enforceSchema=False,
        multiLine=True,
        nullValue=_UNUSED_NULL_MARKER,
        **_CSV_OPTIONS,
    )
    parsed_cols = {
        name: F.from_json(name, data_type) for name, data_type in nested_fields.items()
    }
    return conform_to_schema(raw_df.withColumns(parsed_cols), schema)
