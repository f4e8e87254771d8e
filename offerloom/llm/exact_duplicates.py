"""Exact deduplication by tree-merging sorted runs of digests, using only built-in functions.

Each input partition is a *rank*. It reduces its texts to a *run*: one entry per distinct text,
with the smallest id and the row count, sorted by a 64-bit digest. The ranks then form a
binomial tree of radix ``fan_in``. In round r, each rank sends its run to the rank obtained by
clearing its lowest r digits, which merges the runs it receives. A text therefore has at most
``fan_in`` entries in any merge, regardless of how many duplicates it has.

Digests are range-partitioned, with a separate tree per range. This bounds the run length and
keeps the last round as parallel as the first.

A matching digest only identifies a candidate. At every level, entries are merged only if their
lengths and SHA-256 hashes also match, and finally each group's texts are compared byte by byte.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.llm.frames import (
    DIGEST_COLUMNS,
    evaluate_once,
    digest,
    materialize,
    text_bytes,
    temp_column_name,
)
from offerloom.operators.joins import broadcast_if_small
from offerloom.session import shuffle_partitions

FAN_IN = 8
RUN_ENTRIES = 20_000

_RANGES_PER_TASK = 4
_DEDUP_KEY = ["digest", "n_bytes", "sha256"]

# Match any whitespace except a single space, which is already normalised.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def normalised_text(column: str = "text") -> Column:
    """Collapse consecutive ASCII whitespace to a single space, treating null as empty."""
    return F.regexp_replace(F.coalesce(column, F.lit("")), _WHITESPACE_PATTERN, " ")


def _identity(text: Column) -> list[Column]:
    """Return the dedup key: the digest to sort by, plus length and SHA-256 to verify a match."""
    values = F.xxhash64(text), F.octet_length(text), F.unhex(F.sha2(text, 256))
    return [value.alias(name) for value, name in zip(values, _DEDUP_KEY)]


def _build_row_metadata(docs: DataFrame) -> DataFrame:
    """Materialize row metadata without the text, so ranks and row ids are stable across retries."""
    texts_df = docs.select(
        "doc_id", *digest(text_bytes()), normalised_text().alias("text")
    )
    return materialize(
        texts_df.select(
            "doc_id",
            *DIGEST_COLUMNS,
            *_identity(F.col("text")),
            F.spark_partition_id().cast("long").alias("rank"),
            F.monotonically_increasing_id().alias("row"),
        )
    )


def _merge_sorted_runs(runs: Column) -> Column:
    """Merge an array of sorted runs into one run with a single entry per dedup key.

    The sort is a natural merge sort, so it detects and merges the presorted runs. The ``keeper``
    field follows the key, so the first entry for each key has the smallest id.
    """

    def merge_duplicates(entries: Column) -> Column:
        def is_group_start(index: Column) -> Column:
            current_key, previous_key = (
                F.struct(*(entries[i][name] for name in _DEDUP_KEY))
                for i in (index, index - 1)
            )
            return F.when(index == 0, True).otherwise(current_key != previous_key)

        def merge_group(start: Column, end: Column) -> Column:
            group_indices = F.sequence(start, F.coalesce(end, F.size(entries)) - 1)
            size = F.aggregate(
                group_indices,
                F.lit(0).cast("long"),
                lambda acc, i: acc + entries[i]["size"],
            )
            return entries[start].withField("size", size)

        return evaluate_once(
            F.filter(F.sequence(F.lit(0), F.size(entries) - 1), is_group_start),
            lambda starts: F.transform(
                starts, lambda start, i: merge_group(start, F.get(starts, i + 1))
            ),
        )

    return evaluate_once(F.sort_array(F.flatten(runs)), merge_duplicates)


def merge_round(runs_df: DataFrame, span: int) -> DataFrame:
    """Merge the runs of every ``span`` consecutive ranks into the first rank, per digest range."""
    target_rank = F.col("rank") - F.col("rank") % span
    return runs_df.groupBy("range", target_rank.alias("rank")).agg(
        _merge_sorted_runs(F.collect_list("run")).alias("run")
    )


def _tree_merge(leaves_df: DataFrame, fan_in: int, run_entries: int) -> DataFrame:
    """Reduce the materialized per-rank entries in ``leaves_df`` to one entry per distinct text."""
    n_entries, max_rank = leaves_df.agg(F.count("*"), F.max("rank")).first()
    n_ranges = max(
        n_entries // run_entries,
        _RANGES_PER_TASK * shuffle_partitions(leaves_df.sparkSession),
    )
    digest_range = F.shiftright("digest", 64 - n_ranges.bit_length())
    runs_df = leaves_df.groupBy(digest_range.alias("range"), "rank").agg(
        F.sort_array(F.collect_list(F.struct(*_DEDUP_KEY, "keeper", "size"))).alias(
            "run"
        )
    )
    span = 1
    while span <= (max_rank or 0):
        span *= fan_in
        runs_df = merge_round(runs_df, span)
    return runs_df.select(F.inline("run"))


def _verify_group_texts(docs: DataFrame, duplicates_df: DataFrame) -> None:
    """Raise if the normalised texts within any duplicate group are not byte-identical."""
    raw_texts_df = docs.select(*digest(text_bytes()), "text")
    candidates_df = broadcast_if_small(
        materialize(duplicates_df.select(DIGEST_COLUMNS).distinct())
    )
    texts_df = raw_texts_df.join(candidates_df, DIGEST_COLUMNS, "left_semi").select(
        normalised_text().alias("text")
    )
    distinct_counts_df = texts_df.distinct().groupBy(_identity(F.col("text"))).count()
    if collision := distinct_counts_df.filter(F.col("count") > 1).first():
        raise ValueError(f"Different texts share the SHA-256 {collision.sha256.hex()}")


def exact_duplicate_groups(
    docs: DataFrame,
    fan_in: int = FAN_IN,
    run_entries: int = RUN_ENTRIES,
    compare_texts: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Rows are grouped by their :func:`normalised_text`, regardless of length. Null and empty texts
    form one group, and whitespace-only texts another. Exactly one row per group is kept, even if
    that row is repeated: the one with the smallest id, with null ids last. Empty input produces
    no groups, and other columns are ignored.

    ``fan_in`` is the number of runs per merge, and ``run_entries`` is the approximate maximum run
    length. Neither affects the result. ``compare_texts`` scans the corpus a second time and raises
    on a SHA-256 collision. When it is disabled, no text is shuffled.
    """
    return _assign_duplicate_groups(docs, fan_in, run_entries, compare_texts).drop(
        *DIGEST_COLUMNS
    )


def _assign_duplicate_groups(
    docs: DataFrame, fan_in: int, run_entries: int, compare_texts: bool
) -> DataFrame:
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    metadata_df = _build_row_metadata(docs)
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "row")
    leaves_df = materialize(
        metadata_df.groupBy("rank", *_DEDUP_KEY).agg(
            F.min(sort_key).alias("keeper"), F.count("*").alias("size")
        )
    )
    duplicate_groups_df = _tree_merge(leaves_df, fan_in, run_entries).filter(
        F.col("size") > 1
    )

    # Replicate each group's result to every rank that has the text, so large groups avoid skew.
    groups_by_rank_df = materialize(
        leaves_df.select("rank", *_DEDUP_KEY).join(duplicate_groups_df, _DEDUP_KEY)
    )
    assigned_df = metadata_df.join(groups_by_rank_df, ["rank", *_DEDUP_KEY], "left")
    is_unique = F.isnull("keeper")
    if compare_texts:
        _verify_group_texts(docs, assigned_df.filter(~is_unique))
    return assigned_df.select(
        "doc_id",
        F.when(is_unique, F.col("doc_id"))
        .otherwise(F.col("keeper.doc_id"))
        .alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("keeper.row") == F.col("row"))).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        *DIGEST_COLUMNS,
    )


def drop_exact_duplicates(
    docs: DataFrame,
    fan_in: int = FAN_IN,
    run_entries: int = RUN_ENTRIES,
    compare_texts: bool = True,
) -> DataFrame:
    """Return the rows kept by :func:`exact_duplicate_groups`, with all columns unchanged.

    If rows share an id and text but differ in other columns, an arbitrary one is kept.
    """
    key_columns = [temp_column_name() for _ in DIGEST_COLUMNS]

    def build_join_key(*text_digest: Column) -> dict[str, Column]:
        return dict(zip(key_columns, digest(F.col("doc_id"), *text_digest)))

    assigned_df = _assign_duplicate_groups(docs, fan_in, run_entries, compare_texts)
    retained_keys_df = (
        assigned_df.filter("kept")
        .withColumns(build_join_key(*map(F.col, DIGEST_COLUMNS)))
        .select(key_columns)
    )
    distinct_df = docs.withColumns(
        build_join_key(*digest(text_bytes()))
    ).dropDuplicates(key_columns)
    return distinct_df.join(retained_keys_df, key_columns).drop(*key_columns)
