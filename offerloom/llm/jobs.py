"""Report jobs that run the corpus operators on a data directory with production settings.

Each job reduces large outputs, such as token ids or remaining text, to counts and digests that
can be compared between runs. Call the operators directly for the full outputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.llm import (
    bpe,
    decontamination,
    exact_duplicates,
    licences,
    periodic_runs,
    quality,
    repeated_spans,
    revisits,
    sharding,
    simhash,
    spelling,
    token_records,
    warc,
)
from offerloom.llm.frames import text_bytes
from offerloom.llm.language_model import LanguageModel
from offerloom.llm.vocabularies import vocabulary_path
from offerloom.sources.storage import create_scratch_dir

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

# DuckDB SQL equivalent of exact_duplicate_groups, assuming unique ids.
EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
      FROM documents)
WINDOW copies AS (PARTITION BY text)
"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")


def _sha256_of_list(column: str, separator: str) -> Column:
    return F.sha2(F.concat_ws(separator, F.col(column).cast("array<string>")), 256)


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess each document's quality from its word statistics and compression ratio.

    Compression thresholds are learned from the documents that ``labels`` marks as good, if any.
    """
    docs = _read_documents(spark, data_dir)
    quality_df = quality.assess_quality(docs, quality.bands_from_labels(docs, data_dir))
    return quality_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "band_failure"),
        *("compression_ratio", "repetitive_share", "incompressible_share"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    ranks_path = vocabulary_path(BYTE_RANKS_FILE, tokenizer_dir)
    return bpe.encode(
        _read_documents(spark, data_dir), ranks_path, decode_again=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _sha256_of_list("token_ids", " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_record_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids as checksummed records and read them back via the index."""
    records_dir = output_dir or create_scratch_dir(spark, "tokens")
    tokenizer_path = vocabulary_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    token_records.write_token_records(
        _read_documents(spark, data_dir), records_dir, tokenizer_path, EOS_TOKEN_ID
    )
    return token_records.read_records(
        token_records.read_index(spark, records_dir), records_dir
    ).select(
        "doc_id",
        "start",
        F.expr("length(packed_ids) DIV 4 AS n_tokens"),
        F.crc32("packed_ids").alias("ids_crc32"),
    )


def hidden_markov_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a hidden Markov model with a 10% holdout, then score all documents."""
    docs = _read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 10).eqNullSafe(0)
    model = LanguageModel.train(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.lexicon.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once in the documents.

    A 50-word passage can be shorter than that, so ``n_passage_bytes`` and ``has_repeat`` report
    what the pipeline removes, which also includes every repeated span of over 50 words.
    """
    docs = _read_documents(spark, data_dir)
    n_bytes = F.length(text_bytes()).cast("long")
    spans_df = repeated_spans.find_repeated_spans(
        docs, min_words=repeated_spans.MIN_PASSAGE_WORDS
    )
    passage_bytes_sql = (
        "aggregate(passage_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return spans_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        F.expr(passage_bytes_sql).alias("n_passage_bytes"),
        (F.size("passage_spans") > 0).alias("has_repeat"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by SimHash fingerprints within Hamming distance 2."""
    groups_df = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archive_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the not-modified revisit records in a directory of WARC files."""
    resolved_df = revisits.resolve_revisits(warc.read_warc(spark, data_dir))
    return resolved_df.withColumn("payload_sha256", F.sha2("payload", 256)).drop(
        "payload"
    )


def licence_scan(
    spark: SparkSession, data_dir: str, catalogue_dir: str | None = None
) -> DataFrame:
    """Detect known licences and licence notices that match all or part of each document."""
    catalogue_df = licences.standard_catalogue(spark)
    if catalogue_dir:
        custom_catalogue_df = licences.read_catalogue(spark, catalogue_dir)
        catalogue_df = catalogue_df.unionByName(
            custom_catalogue_df, allowMissingColumns=True
        )
    return licences.scan_licences(
        _read_documents(spark, data_dir), catalogue_df
    ).select(
        "doc_id",
        "canonical_sha256",
        F.col("licence").alias("entire_text_licence"),
        F.array_join(F.sort_array(F.array_distinct("matches.licence")), ",").alias(
            "licences"
        ),
        F.size("matches").cast("long").alias("n_matches"),
        F.to_json("matches").alias("matches"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by word 10-grams from the benchmark."""
    benchmark_df = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark_df
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256_of_list("item_ids", ",").alias("items_sha256"),
        "contaminated",
        F.to_json("hit_spans").alias("hit_spans"),
    )


def rendezvous_shards(
    spark: SparkSession, data_dir: str, shards: int = 16
) -> DataFrame:
    """Assign documents to equally weighted shards by id, before and after adding one shard."""
    metadata_df = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assigned_df = sharding.assign_shards(
        metadata_df, [1] * shards, tie_breakers=["size", "text_crc32"]
    )
    shard_after_resize = sharding.rendezvous_shard(F.col("doc_id"), [1] * (shards + 1))
    return assigned_df.withColumn("grown_shard", shard_after_resize)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalised text and mark each group's smallest id as kept."""
    return exact_duplicates.exact_duplicate_groups(_read_documents(spark, data_dir))


def periodic_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutively repeated word sequences and collapse each run to a single period."""
    runs_df = periodic_runs.find_periodic_runs(_read_documents(spark, data_dir))
    return periodic_runs.summarise_runs(runs_df)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spelling variants of the corpus's long words under their frequent spellings."""
    return spelling.group_variants(
        spelling.word_occurrences(_read_documents(spark, data_dir))
    )
