"""Suffix-array deduplication: remove every long string that the corpus has more than once.

The suffix order comes from prefix-free parsing (see :mod:`offerloom.llm.prefix_free`), and is
worked out only as deep as the shortest repeat and only where a repeat can be:

1. Every text is cut into phrases. A string of ``min_bytes`` holds the trigger that closes the
   phrase in which it starts, so nothing repeats from a phrase whose trigger occurs in one place.
2. The other phrases are listed with the parse that follows them.
3. Tasks combine the suffix arrays of their parts of the dictionary and of the parse, and report
   the strings that differ from their neighbours (see :mod:`offerloom.llm.suffix_buckets`).
4. All other strings are repeats, and are cut out of the texts by built-in functions.

A long repeat lies within shorter ones. So a search for a second, greater length skips the first
step, and parses only what the search before it has found.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerloom.llm import byte_ranges
from offerloom.llm.byte_ranges import (
    START_SHIFT,
    range_end,
    complement_ranges,
    pack_range,
    range_start,
)
from offerloom.llm.frames import (
    DIGEST_COLUMNS,
    evaluate_once,
    digest,
    materialize,
    materialize_with_cleanup,
    text_bytes,
    temp_column_name,
)
from offerloom.llm.prefix_free import Parse
from offerloom.llm.salting import join_on_text_digest
from offerloom.llm.suffix_buckets import (
    MAX_BUCKET_SIZE,
    bucket_distinct_entries,
    find_unique_starts,
)
from offerloom.llm.tasks import SLICE_BYTES, map_partitions, map_slices, slice_batch

MIN_REPEAT_BYTES = 400
MIN_PASSAGE_WORDS = 51

_DIGEST_SCHEMA = ", ".join(f"{name} long" for name in DIGEST_COLUMNS)


def _parse_batch(batch: pa.RecordBatch, min_bytes: int) -> list:
    parse = Parse.of(batch["text"].to_pylist(), min_bytes, min_bytes // 2)
    last_start = (
        np.minimum(parse.closing_trigger, parse.text_end - min_bytes) - parse.text_start
    )
    starts = ((parse.first_start - parse.text_start) << START_SHIFT) + last_start + 1
    identity = (batch[name].take(parse.text) for name in DIGEST_COLUMNS)
    return [parse.trigger_hashes(min_bytes // 2), *identity, starts]


def find_shared_starts(docs: DataFrame, min_bytes: int) -> DataFrame:
    """The texts that have copies or share a trigger: their ``count``, and the ``shared`` starts."""
    texts = docs.select(text_bytes().alias("text"), *digest(text_bytes()))
    place = [*DIGEST_COLUMNS, "starts"]
    phrases = map_slices(
        texts.filter(F.length("text") >= min_bytes),
        partial(_parse_batch, min_bytes=min_bytes),
        f"trigger long, {_DIGEST_SCHEMA}, starts long",
    )
    one_place = " AND ".join(f"min({name}) = max({name})" for name in place)
    triggers = phrases.groupBy("trigger").agg(
        F.expr(one_place).alias("private"), *(F.min(name).alias(name) for name in place)
    )
    rows = texts.select(*DIGEST_COLUMNS, F.length("text").alias("n_bytes"))
    per_text = (
        triggers.filter("private")
        .unionByName(rows, allowMissingColumns=True)
        .groupBy(DIGEST_COLUMNS)
    )
    return per_text.agg(
        F.count("n_bytes").alias("count"),
        F.max("n_bytes").alias("n_bytes"),
        complement_ranges(
            F.collect_list("starts"), _count_starts(F.max("n_bytes"), min_bytes)
        ).alias("shared"),
    ).filter("count > 1 OR size(shared) > 0")


def _count_starts(n_bytes: Column, min_bytes: int) -> Column:
    return F.greatest(n_bytes - min_bytes + 1, F.lit(0))


def _extract_ranges(joined: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of ranges that are in order, and may overlap."""
    lengths = ends - starts
    width = lengths.max() + 1
    stretch = joined[starts[0] : ends[-1]]
    rows = sliding_window_view(np.frombuffer(stretch + bytes(width), np.uint8), width)
    spelled = rows[starts - starts[0]][np.arange(width) < lengths[:, None]]
    buffers = [
        None,
        *map(pa.py_buffer, (np.cumsum(np.r_[0, lengths], dtype=np.int32), spelled)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _expand_phrase_entries(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[list]:
    """The entries of the ranges of ``shared`` starts. Only those stretches are parsed again."""
    for batch in (part for whole in batches for part in slice_batch(whole)):
        texts, row = (
            batch["text"].to_pylist(),
            batch["shared"].value_parent_indices().to_numpy(),
        )
        starts, ends = np.divmod(batch["shared"].flatten().to_numpy(), 1 << START_SHIFT)
        places = zip(row.tolist(), starts.tolist(), (ends + min_bytes - 1).tolist())
        parse = Parse.of(
            [texts[at][a:b] for at, a, b in places], min_bytes, min_bytes // 2
        )

        at_once = SLICE_BYTES // min_bytes + 1
        for done in range(0, len(parse.text), at_once):
            stretch, origin, end, first, closing = (
                own[done : done + at_once] for own in parse[1:]
            )
            yield [
                _extract_ranges(parse.joined, first, closing),
                _extract_ranges(
                    parse.joined, closing, np.minimum(closing + min_bytes, end)
                ),
                *(batch[name].take(row[stretch]) for name in DIGEST_COLUMNS),
                starts[stretch] + first - origin,
            ]


def find_shared_phrases(
    docs: DataFrame, shared: DataFrame, min_bytes: int
) -> DataFrame:
    """An entry for each phrase in the ``shared`` starts of each distinct text."""
    texts = docs.select(
        text_bytes().alias("text"), *digest(text_bytes())
    ).dropDuplicates(DIGEST_COLUMNS)
    sharing = texts.join(shared.filter("size(shared) > 0"), DIGEST_COLUMNS).select(
        "text", "shared", *DIGEST_COLUMNS
    )
    columns = f"lead binary, ahead binary, {_DIGEST_SCHEMA}, start long"
    entries = map_partitions(
        sharing, partial(_expand_phrase_entries, min_bytes=min_bytes), columns
    )
    return entries.withColumn(
        "bucket", F.xxhash64(F.substring("ahead", 1, min_bytes // 2))
    )


def _extend_ranges(ranges: Column, extra: int) -> Column:
    """Move the end of each range by ``extra``, and leave out those that become empty."""
    remaining = F.filter(
        ranges, lambda span: range_start(span) < range_end(span) + extra
    )
    return F.transform(remaining, lambda span: span + extra)


def _find_repeated_starts(
    docs: DataFrame, min_bytes: int, max_bucket: int, candidates: DataFrame | None
) -> DataFrame:
    """The :func:`shared_starts`, or other ``candidates``, without those of unique strings."""
    shared = (
        materialize(find_shared_starts(docs, min_bytes))
        if candidates is None
        else candidates
    )
    entries = bucket_distinct_entries(
        find_shared_phrases(docs, shared, min_bytes), min_bytes, max_bucket
    )
    unique = (
        find_unique_starts(entries, min_bytes)
        .groupBy(DIGEST_COLUMNS)
        .agg(F.collect_list("starts"))
    )
    judged = shared.join(unique.toDF(*DIGEST_COLUMNS, "unique"), DIGEST_COLUMNS, "left")

    n_starts = _count_starts(F.col("n_bytes"), min_bytes)
    own = F.concat(
        complement_ranges(F.col("shared"), n_starts), F.coalesce("unique", F.array())
    )
    return judged.withColumn("shared", complement_ranges(own, n_starts)).drop("unique")


def _with_repeats(
    docs: DataFrame, name: str, sizes: set[int], max_bucket: int
) -> DataFrame:
    """Add a struct of the longest ranges in which all strings are repeats, for each size."""
    if min(sizes) < 4:
        raise ValueError("A repeat must have at least 4 bytes")
    tables, found = [], None
    for shorter, size in pairwise([0, *sorted(sizes)]):
        if shorter:
            found = found.withColumn(
                "shared", _extend_ranges(F.col("shared"), shorter - size)
            )
        search = partial(_find_repeated_starts, docs, size, max_bucket, found)
        found = materialize_with_cleanup(docs.sparkSession, search)
        whole = _extend_ranges(
            F.array(pack_range(F.lit(0), F.col("n_bytes"))), 1 - size
        )
        starts = F.when(F.col("count") > 1, whole).otherwise(F.col("shared"))
        tables.append(
            found.select(
                *DIGEST_COLUMNS,
                _extend_ranges(starts, size - 1).alias(f"repeats_{size}"),
            )
        )
    combined = reduce(lambda one, other: one.join(other, DIGEST_COLUMNS), tables)
    return join_on_text_digest(docs, combined, found, name)


def _get_repeat_ranges(name: str, size: int) -> Column:
    return F.coalesce(F.col(name)[f"repeats_{size}"], F.array().cast("array<long>"))


def _min_passage_bytes(min_words: int, min_bytes: int) -> int:
    """The fewest bytes that a passage can take: one for each word and each gap."""
    return min(2 * min_words - 1, min_bytes)


def _get_passage_ranges(name: str, min_words: int, min_bytes: int) -> Column:
    def is_long(text: Column, repeat: Column) -> Column:
        passage = byte_ranges.slice_bytes(text, repeat).cast("string")
        n_words = F.regexp_count(passage, F.lit(r"[^\x20\x09-\x0D]+"))
        return (range_end(repeat) - range_start(repeat) >= min_bytes) | (
            n_words >= min_words
        )

    repeats = _get_repeat_ranges(name, _min_passage_bytes(min_words, min_bytes))
    return evaluate_once(
        text_bytes(), lambda text: F.filter(repeats, lambda at: is_long(text, at))
    )


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_bucket: int = MAX_BUCKET_SIZE,
    min_words: int | None = None,
) -> DataFrame:
    """Add ``repeated_spans``, as half-open ranges of UTF-8 bytes, and the other ``kept_bytes``.

    A byte is repeated if it lies in a string of ``min_bytes`` that also starts anywhere else in
    the input, be it in the same document or overlapping. Strings never cross documents. Every
    occurrence goes, so there are no ties, and rows that repeat a text lose all of it. Null, empty
    and shorter texts have no spans. No column but ``text`` is read.

    With ``min_words``, ``passage_spans`` is what :func:`remove_repeated_passages` would cut.
    ``max_bucket`` bounds how many phrases are sorted together. It changes no result.
    """
    found = temp_column_name()
    n_bytes = F.length(text_bytes())
    kept = complement_ranges(_get_repeat_ranges(found, min_bytes), n_bytes)
    sizes = {min_bytes}
    results = {
        "repeated_spans": byte_ranges.unpack_ranges(complement_ranges(kept, n_bytes)),
        "kept_bytes": byte_ranges.concat_slices(text_bytes(), kept),
    }
    if min_words is not None:
        outside = complement_ranges(
            _get_passage_ranges(found, min_words, min_bytes), n_bytes
        )
        results["passage_spans"] = byte_ranges.unpack_ranges(
            complement_ranges(outside, n_bytes)
        )
        sizes.add(_min_passage_bytes(min_words, min_bytes))
    return (
        _with_repeats(docs, found, sizes, max_bucket).withColumns(results).drop(found)
    )


def _remove_spans(docs: DataFrame, spans: Column) -> DataFrame:
    """Cut ``spans`` out of each text that has any, and drop it if only white space is left."""

    def remains(cuts: Column) -> Column:
        kept = complement_ranges(cuts, F.length(text_bytes()))
        rest = byte_ranges.concat_slices(
            text_bytes(), kept, whole_characters=True
        ).cast("string")
        worded = F.filter(F.array(rest), lambda text: text.rlike(r"\S"))
        return F.when(F.size(cuts) > 0, worded).otherwise(F.array("text"))

    return docs.withColumn("text", F.explode(evaluate_once(spans, remains)))


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """The documents with the spans of :func:`find_repeated_spans` cut out of ``text``.

    A character that a span cuts in two goes with it, and so does a document of which only white
    space is left. Documents without a span stay as they are, null texts included.
    """
    found = temp_column_name()
    searched = _with_repeats(docs, found, {min_bytes}, max_bucket)
    return _remove_spans(searched, _get_repeat_ranges(found, min_bytes)).drop(found)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_PASSAGE_WORDS,
    min_bytes: int = MIN_REPEAT_BYTES,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """:func:`remove_repeated_spans` for passages that are long in either words or bytes.

    Fifty short words take far less than 400 bytes, while text without spaces has hardly any
    words. So the search is for repeats of the fewest bytes that ``min_words`` can take, one for
    each word and each gap, and an unbroken run of them goes if it has ``min_words`` or
    ``min_bytes``. Words are split at ASCII white space, and one that is cut by the edge counts.
    """
    found = temp_column_name()
    searched = _with_repeats(
        docs, found, {_min_passage_bytes(min_words, min_bytes)}, max_bucket
    )
    return _remove_spans(
        searched, _get_passage_ranges(found, min_words, min_bytes)
    ).drop(found)
