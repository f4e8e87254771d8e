"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the previous stage's output. All stages except the last preserve the schema of ``docs``.
Texts are never truncated, extra columns pass through regardless of their names or null values,
and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.llm import bpe, decontamination, quality, repeated_spans, simhash
from offerloom.llm.frames import freeing_shuffles, text_bytes, temp_column_name
from offerloom.llm.jobs import BYTE_RANKS_FILE
from offerloom.llm.vocabularies import vocabulary_path
from offerloom.session import build_session
from offerloom.sources.storage import create_scratch_dir, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible.

    Compression ratio thresholds are fitted on the documents that ``labels`` marks as good, if any.
    They apply to every row, regardless of id or duplicates. Null and empty texts are too short.
    """
    return quality.drop_low_quality(docs, bands=quality.bands_from_labels(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of near or exact duplicates.

    Null and blank texts form one group, as do identical rows. Null ids sort last, and ties on id
    are broken by a hash of the text.
    """
    return simhash.drop_near_duplicates(docs)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans of 400 bytes or over 50 words, and drop documents left empty.

    Every occurrence is removed, so all duplicates of such a text are dropped. ``n_chars`` is
    updated for shortened documents. Other rows are unchanged, including null and empty texts.
    """
    if "n_chars" not in docs.columns:
        return repeated_spans.remove_repeated_passages(docs)
    old_length_col = temp_column_name()
    length = F.length("text")
    deduped_df = repeated_spans.remove_repeated_passages(
        docs.withColumn(old_length_col, length)
    )
    new_length = F.when(
        length < F.col(old_length_col), length.cast(docs.schema["n_chars"].dataType)
    )
    return deduped_df.withColumn("n_chars", F.coalesce(new_length, "n_chars")).drop(
        old_length_col
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain passages from the ``benchmark`` table.

    Null and empty texts never match. Rows are checked independently of ids and duplicates.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.drop_contaminated(docs, benchmark)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids, and flag whether they decode back to the text.

    All rows are retained, and a null or empty text has no tokens. ``token_ids``, ``n_tokens`` and
    ``round_trip`` overwrite any existing columns with those names.
    """
    output_columns = {
        "token_ids": F.col("token_ids"),
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trip": F.col("decoded") == text_bytes(),
    }
    passthrough = (
        F.struct("*")
        .withField("text", F.lit(""))
        .dropFields(*output_columns)
        .alias("row")
    )
    packed_df = docs.select("text", passthrough)
    encoded_df = bpe.encode(
        packed_df, vocabulary_path(BYTE_RANKS_FILE), decode_again=True
    )
    output_exprs = (expr.alias(name) for name, expr in output_columns.items())
    return encoded_df.select("row.*", *output_exprs).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_spans),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final stage's output.

    Each stage writes a new Parquet table named after it to ``output_dir``, or to the shared scratch
    directory by default. Its intermediate tables are released as soon as the write completes.
    """
    base_dir = output_dir or create_scratch_dir(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        with scratch_scope(), freeing_shuffles(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="folder for the table of each stage")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir)
