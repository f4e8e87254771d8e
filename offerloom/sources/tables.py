"""Batch and streaming readers for a campaign's input tables, using declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.sources import schemas, storage

INPUT_SCHEMAS = {
    "offers": schemas.OFFERS_SCHEMA,
    "profiles": schemas.PROFILES_SCHEMA,
    "campaign_events": schemas.EVENT_LOG_SCHEMA,
    "feed_lines": schemas.FEED_LINES_SCHEMA,
    "prediction_log": schemas.PREDICTION_LOG_SCHEMA,
    "model_specs": schemas.MODEL_SPECS_SCHEMA,
}
OPTIONAL_COLUMNS = {"batch_no"}

FILES_PER_BATCH_KEY = "spark.offerloom.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 10_000

# File extensions and their formats, in order of preference.
FORMATS = {"parquet": "parquet", "json": "json", "json.gz": "json"}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input table or has the wrong type."""


class InputTables:
    """An input directory with one file or subdirectory per table: ``NAME.parquet`` or ``NAME.json``.

    JSON input must be JSON Lines, and a malformed line fails the job. Deliveries that may contain
    malformed lines go through :mod:`offerloom.sources.feeds` first.
    """

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.folder = str(input_dir).rstrip("/")

    def read(self, name: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        path, file_format = self._find(name)
        reader = self.spark.read.schema(INPUT_SCHEMAS[name])
        return reader.load(path, file_format, mode="FAILFAST")

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream that picks up new files.

        Each micro-batch processes at most ``spark.offerloom.filesPerBatch`` files.
        """
        path, file_format = self._find(name)
        if storage.is_file(self.spark, path):
            # File streams require a directory or a glob, so convert the file path to a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        max_files = self.spark.conf.get(
            FILES_PER_BATCH_KEY, str(DEFAULT_FILES_PER_BATCH)
        )
        return reader.load(
            path, file_format, mode="FAILFAST", maxFilesPerTrigger=max_files
        )

    def validate(self, name: str) -> None:
        """Raise :class:`SchemaMismatchError` if the table does not match its declared schema."""
        path, file_format = self._find(name)
        if file_format == "json":
            errors = self._absent_json_fields(name)
        else:
            errors = self._mistyped_columns(
                name, dict(self.spark.read.parquet(path).dtypes)
            )
        if errors:
            raise SchemaMismatchError(f"{path}: {'; '.join(errors)}")

    def fingerprint(self, name: str) -> str:
        """Return a fingerprint for detecting changes to the stored table."""
        path, _ = self._find(name)
        return f"{storage.qualify_path(self.spark, path)}: {storage.fingerprint(self.spark, path)}"

    def _find(self, name: str) -> tuple[str, str]:
        for extension, file_format in FORMATS.items():
            path = f"{self.folder}/{name}.{extension}"
            if storage.exists(self.spark, path):
                return path, file_format
        raise FileNotFoundError(f"{self.folder} holds no {name}.parquet or {name}.json")

    @staticmethod
    def _mistyped_columns(name: str, actual_types: dict[str, str]) -> list[str]:
        errors = []
        for field in INPUT_SCHEMAS[name]:
            expected = field.dataType.simpleString()
            actual = actual_types.get(field.name)
            if actual is None and field.name not in OPTIONAL_COLUMNS:
                errors.append(f"column {field.name} is missing")
            elif actual is not None and actual != expected:
                errors.append(f"column {field.name} is {actual}, not {expected}")
        return errors

    def _absent_json_fields(self, name: str) -> list[str]:
        """Report required fields that are always null. JSON has no schema, so scan every line."""
        columns = [c for c in INPUT_SCHEMAS[name].names if c not in OPTIONAL_COLUMNS]
        n_rows, *non_null_counts = (
            self.read(name).agg(F.count("*"), *map(F.count, columns)).first()
        )
        return [
            f"field {c} is missing"
            for c, n in zip(columns, non_null_counts)
            if n_rows and not n
        ]
