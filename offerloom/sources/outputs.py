"""Read and write tables and reports in a job's output folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerloom.sources.csv_tables import read_csv, write_csv
from offerloom.sources.storage import conform_to_schema, create_scratch_dir

TABLE_FORMAT_SETTING = "spark.offerloom.tableFormat"
CSV, PARQUET, JSON = "csv", "parquet", "json"


class OutputFolder:
    """Named tables under one folder, or under a scratch folder if none is given.

    The default format is gzip CSV. Set ``spark.offerloom.tableFormat`` to ``parquet`` for better
    performance when Spark is the only consumer.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else create_scratch_dir(spark, "output")
        )
        self.default_format = spark.conf.get(TABLE_FORMAT_SETTING, CSV)

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}"

    def write(
        self,
        name: str,
        df: DataFrame,
        table_format: str | None = None,
        partition_by: Sequence[str] = (),
        keep_others: bool = False,
    ) -> None:
        """Overwrite a table, or only the partitions present in ``df`` if ``keep_others`` is set."""
        table_format = table_format or self.default_format
        if table_format == CSV:
            write_csv(df, self.path(name), partition_by, keep_others)
            return
        df.write.partitionBy(*partition_by).save(
            self.path(name),
            table_format,
            "overwrite",
            partitionOverwriteMode="dynamic" if keep_others else "static",
        )

    def read(
        self, name: str, schema: StructType, table_format: str | None = None
    ) -> DataFrame:
        """Read a table with its declared schema."""
        table_format = table_format or self.default_format
        if table_format == CSV:
            return read_csv(self.spark, self.path(name), schema)
        df = self.spark.read.load(
            self.path(name), table_format, schema, mode="FAILFAST"
        )
        return conform_to_schema(df, schema)

    def publish(
        self,
        name: str,
        df: DataFrame,
        table_format: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table and read it back from storage."""
        self.write(name, df, table_format, partition_by)
        return self.read(name, df.schema, table_format)

    def report(
        self,
        name: str,
        summary_df: DataFrame,
        table_format: str | None = None,
        highest_first: str | None = None,
    ) -> DataFrame:
        """Publish a small summary (a few rows per offer or model) as a single sorted file."""
        sort_cols = [F.desc(highest_first)] if highest_first else []
        sorted_df = summary_df.repartition(1).sortWithinPartitions(
            *sort_cols, *summary_df.columns
        )
        return self.publish(name, sorted_df, table_format)

    def hand_over(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate table as Parquet, so downstream stages scan only what they need."""
        return self.publish(f"stages/{name}", df, PARQUET)

    def take_over(self, name: str, schema: StructType) -> DataFrame:
        """Read an intermediate table written by :meth:`hand_over`."""
        return self.read(f"stages/{name}", schema, PARQUET)
