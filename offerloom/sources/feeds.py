"""Land raw JSON Lines feeds as files and parse them, quarantining invalid lines."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from offerloom.sources import schemas
from offerloom.sources.schemas import STRING, schema_of

ACCEPTED = "accepted"
QUARANTINED = "quarantined"
BLANK = "blank"

_LANDING_SCHEMA = schema_of(value=STRING, feed=STRING, file_name=STRING)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misfit",
}
# Captures the text before the next number outside a JSON string (group 1) and the number (group 2).
_UNQUOTED_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'


@dataclass(frozen=True)
class Feed:
    """A feed definition: its target table, schema and required (non-null) fields."""

    name: str
    table: str
    schema: StructType
    required: tuple[str, ...]

    def lines_of(self, lines_df: DataFrame) -> DataFrame:
        """Return the lines that belong to this feed."""
        return lines_df.filter(F.col("feed") == self.name)


EVENTS = Feed(
    "events",
    "campaign_events",
    schemas.EVENT_RECORD_SCHEMA,
    (*schemas.EVENT_RECORD_SCHEMA.names,),
)
PROFILES = Feed("profiles", "profiles", schemas.PROFILES_SCHEMA, ("id",))
OFFERS = Feed(
    "offers", "offers", schemas.OFFERS_SCHEMA, (*schemas.OFFERS_SCHEMA.names,)
)
FEEDS = (EVENTS, PROFILES, OFFERS)


def land_lines(lines_df: DataFrame, landing_dir: str) -> None:
    """Write raw lines as text files partitioned by feed and file name.

    Embedded newlines become carriage returns, which JSON treats the same, so each record stays
    on one line. A leading byte-order mark (BOM) is prefixed with a space because the reader
    would otherwise strip it, but only from the first line of a file.
    """
    text = F.replace(F.coalesce("line", F.lit("")), F.lit("\n"), F.lit("\r"))
    text = F.regexp_replace(text, "^(?= *\ufeff)", " ")
    (
        lines_df.select("feed", "file_name", text.alias("value"))
        .write.partitionBy("feed", "file_name")
        .option("partitionOverwriteMode", "static")
        .mode("overwrite")
        .text(landing_dir)
    )


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the files written by :func:`land_lines` as ``(feed, file_name, line)`` rows."""
    landed_df = spark.read.schema(_LANDING_SCHEMA).text(landing_dir, lineSep="\n")
    line = F.regexp_replace("value", "^ (?= *\ufeff)", "")
    return landed_df.select("feed", "file_name", line.alias("line")).fillna("")


def _is_single_json_object(line: Column) -> Column:
    """Check that the line is exactly one JSON object.

    Spark's parser ignores trailing content, so wrap the line in an array and count its values.
    """
    n_values = F.json_array_length(F.concat(F.lit("["), line, F.lit(",0]"))) - 1
    trimmed = F.btrim(line, F.lit(" \t\r\n"))
    return trimmed.startswith("{") & trimmed.endswith("}") & n_values.eqNullSafe(1)


def _string_fields(feed: Feed) -> list[StructField]:
    """Return the fields that hold a string, or an array or map of strings."""
    return [
        f
        for f in feed.schema
        if isinstance(f.dataType, (type(STRING), ArrayType, MapType))
    ]


def _string_values(field: StructField, value: Column) -> Column:
    if isinstance(field.dataType, MapType):
        return F.map_values(value)
    return value if isinstance(field.dataType, ArrayType) else F.array(value)


def _looks_nested(text: Column) -> Column:
    return text.startswith("[") | text.startswith("{")


def _has_nested_text(field: StructField) -> Column:
    """Check whether the field has a JSON array or object where a string is expected.

    Spark coerces these to strings, so values that look nested are re-parsed as variants.
    """
    variant_type = field.dataType.simpleString().replace("string", "variant")
    variant_type = variant_type.replace("map<variant", "map<string")
    variant_col = F.try_variant_get(
        F.try_parse_json("line"), f"$.{field.name}", variant_type
    )
    return F.exists(_string_values(field, F.col(field.name)), _looks_nested) & F.exists(
        _string_values(field, variant_col),
        lambda value: F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)"),
    )


def _preserve_number_format(field: StructField) -> Column:
    """Restore the original formatting of unquoted numbers in a string field.

    Spark reformats them when parsing, so take them from a copy of the line with numbers quoted.
    """
    parsed = F.col(field.name)
    quoted = F.col("_quoted")[field.name]

    def restore_format(text: Column, original: Column) -> Column:
        return F.when(_looks_nested(text), text).otherwise(original)

    if isinstance(field.dataType, MapType):
        return F.transform_values(
            parsed, lambda key, text: restore_format(text, quoted[key])
        )
    if isinstance(field.dataType, ArrayType):
        return F.zip_with(parsed, quoted, restore_format)
    return restore_format(parsed, quoted)


def _with_validation_status(lines_df: DataFrame, reason: Column) -> DataFrame:
    is_blank = F.expr("coalesce(trim(line), '') = ''")
    status = (
        F.when(is_blank, BLANK)
        .when(F.col("reason").isNull(), ACCEPTED)
        .otherwise(QUARANTINED)
    )
    return lines_df.withColumn("reason", F.when(~is_blank, reason)).withColumn(
        "status", status
    )


def parse_feed(
    lines_df: DataFrame, feed: Feed, nested_as_text: bool = False
) -> DataFrame:
    """Parse one feed's lines, adding its fields, a ``status`` and, if quarantined, a ``reason``.

    Unknown fields are ignored, and numbers in string fields keep their original formatting. An
    array or object in a string field is a schema mismatch, unless ``nested_as_text`` keeps it as
    JSON. A byte-order mark makes a line invalid. Supports batch and streaming DataFrames.
    """
    string_fields = _string_fields(feed)
    nested_checks = (
        [] if nested_as_text else [_has_nested_text(field) for field in string_fields]
    )
    mismatch_checks = [F.col("_misfit").isNotNull(), *nested_checks]
    reason = F.coalesce(
        F.when(~_is_single_json_object(F.col("line")), "not one JSON object"),
        *[
            F.when(is_mismatch, "does not fit the schema")
            for is_mismatch in mismatch_checks
        ],
        *[F.when(F.col(name).isNull(), f"missing {name}") for name in feed.required],
    )
    schema = StructType([*feed.schema, *schema_of(_misfit=STRING)])
    typed = F.from_json("line", schema, _STRICT_JSON_OPTIONS)
    quoted = F.from_json(
        F.regexp_replace("line", _UNQUOTED_NUMBER_PATTERN, '$1"$2"'),
        StructType(string_fields),
    )
    # Use a generator to stop the optimizer from re-parsing the line for each field and filter.
    parsed_cols = F.inline_outer(
        F.array(F.struct(typed.alias("_typed"), quoted.alias("_quoted")))
    )
    parsed_df = feed.lines_of(lines_df).select("*", parsed_cols).select("*", "_typed.*")
    return (
        _with_validation_status(parsed_df, reason)
        .withColumns(
            {field.name: _preserve_number_format(field) for field in string_fields}
        )
        .drop("_typed", "_quoted", "_misfit")
    )


def find_unknown_feed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that match no known feed, adding ``status`` and ``reason`` columns."""
    unmatched_df = lines_df.filter(~F.col("feed").isin([feed.name for feed in FEEDS]))
    return _with_validation_status(unmatched_df, F.lit("unknown feed"))


def filter_by_status(parsed_df: DataFrame, status: str) -> DataFrame:
    """Return the parsed lines with the given status (accepted, quarantined or blank)."""
    return parsed_df.filter(F.col("status") == status)


def count_lines_by_file(parsed_df: DataFrame) -> DataFrame:
    """Count the lines in each feed file, in total and by status."""
    return parsed_df.groupBy("feed", "file_name").agg(
        F.count("*").alias("n_lines"),
        *[
            F.count_if(F.col("status") == status).alias(f"n_{status}")
            for status in (ACCEPTED, QUARANTINED, BLANK)
        ],
    )
