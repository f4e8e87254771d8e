"""Store token IDs as length-delimited binary records, with a separate index for shuffled reads.

``records/*.tfrecord`` holds one :mod:`offerloom.llm.framing` frame per document, sorted by
``doc_id`` within and across files. The payload consists of a non-null ID flag (1 byte), the
document ID (8), the token ID width (1) and the token IDs, all little-endian. ``index`` is a Parquet
table of each record's ``file``, ``offset`` and ``length``. Spark commits it last, which marks the
dataset as complete.

Tasks read and write the files directly, on any file system that PyArrow supports. Each file is
written to a temporary path and renamed once complete. Writes are idempotent: a retried task writes
the same bytes to the same file name.
"""

import io
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerloom.llm import framing
from offerloom.llm.batch_tokenizer import BatchTokenizer
from offerloom.llm.frames import (
    DIGEST_COLUMNS,
    digest,
    freeing_shuffles,
    materialize,
    text_bytes,
)
from offerloom.llm.tasks import SLICE_BYTES, map_partitions, slice_batch
from offerloom.llm.vocabularies import broadcast_vocabulary
from offerloom.operators.joins import broadcast_if_small
from offerloom.sources import storage

TARGET_FILE_BYTES = 256 * 1024 * 1024

_RECORD_HEADER = struct.Struct("<?qB")
_INDEX_SCHEMA = "doc_id long, file string, offset long, length long, tokens_before long, n_tokens long"
_SEQUENCE_SCHEMA = "doc_id long, packed_ids binary"
_RECORD_BATCH_SIZE = 256


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> BatchTokenizer:
    """Return a tokenizer cached per worker, so that its word cache is reused across tasks."""
    return BatchTokenizer(definition)


def _encode_records(batches, definition: Broadcast, end_id: int) -> Iterator[tuple]:
    """Tokenize documents in small batches, yielding their IDs, frames and token counts."""
    for batch in (
        chunk for input_batch in batches for chunk in slice_batch(input_batch)
    ):
        tokenizer = _tokenizer(definition.value)
        end_token_bytes, id_width = (
            np.array(end_id, tokenizer.id_type).tobytes(),
            tokenizer.id_type.itemsize,
        )
        doc_ids, sequences = batch["doc_id"].to_pylist(), tokenizer.encode(
            batch["text"].to_pylist()
        )
        payloads = [
            _RECORD_HEADER.pack(doc_id is not None, doc_id or 0, id_width)
            + packed_ids
            + end_token_bytes
            for doc_id, packed_ids in zip(doc_ids, sequences)
        ]
        yield doc_ids, framing.encode_frames(payloads), [
            len(packed_ids) // id_width + 1 for packed_ids in sequences
        ]


def _write_files(
    encoded_batches: Iterator[tuple], uri: str, file_bytes: int
) -> Iterator[list]:
    """Write one partition's records and yield their index rows."""
    file_system, records_dir = FileSystem.from_uri(uri)
    for file_number, first_batch in enumerate(encoded_batches):
        file_name = (
            f"part-{TaskContext.get().partitionId():07d}-{file_number:05d}.tfrecord"
        )
        temp_path = f"{records_dir}/.{file_name}.{uuid.uuid4().hex}"
        file_system.create_dir(records_dir)
        byte_offsets, token_offsets = [0], [0]
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            for doc_ids, frames, n_tokens in chain([first_batch], encoded_batches):
                stream.write(b"".join(frames))
                byte_offsets = np.cumsum([byte_offsets[-1], *map(len, frames)])
                token_offsets = np.cumsum([token_offsets[-1], *n_tokens])
                file_names = [file_name] * len(frames)
                yield [
                    doc_ids,
                    file_names,
                    byte_offsets[:-1],
                    np.diff(byte_offsets),
                    token_offsets[:-1],
                    n_tokens,
                ]
                if byte_offsets[-1] >= file_bytes:
                    break
        file_system.move(temp_path, f"{records_dir}/{file_name}")


def write_token_records(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Tokenize each text, append ``end_id``, and write the records and index to a new directory.

    Null or empty text is encoded as ``end_id`` alone. Records are never split, so a file may exceed
    ``file_bytes``. Null IDs sort last, ties on ID are broken by a hash of the text, and duplicate
    rows each get a record. Other columns are ignored, and empty input produces an empty index.
    """
    spark = docs.sparkSession
    if storage.list_dir(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    definition = broadcast_vocabulary(spark, tokenizer_path)
    uri = storage.qualify_path(spark, f"{output_dir}/records")
    keyed_df = docs.select(
        text_bytes().alias("text"),
        F.col("doc_id").cast("long"),
        *digest(text_bytes()),
        F.spark_partition_id().alias("salt"),
    )
    sort_columns = [F.asc_nulls_last("doc_id"), *DIGEST_COLUMNS, "salt"]
    index_df = map_partitions(
        keyed_df.repartitionByRange(*sort_columns)
        .sortWithinPartitions(sort_columns)
        .select("text", "doc_id"),
        lambda batches: _write_files(
            _encode_records(batches, definition, end_id), uri, file_bytes
        ),
        _INDEX_SCHEMA,
    )
    with freeing_shuffles(spark):
        index_df.write.parquet(f"{output_dir}/index")


def read_index(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the index and add ``start``, the total token count of all preceding records."""
    index_df = spark.read.schema(_INDEX_SCHEMA).parquet(f"{dataset_dir}/index")
    file_totals = index_df.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    preceding_tokens = F.sum("total").over(Window.orderBy("file")) - F.col("total")
    file_offsets = broadcast_if_small(
        materialize(file_totals.select("file", preceding_tokens.alias("first")))
    )
    joined_df = index_df.join(file_offsets, "file").withColumn(
        "start", F.expr("first + tokens_before")
    )
    return joined_df.drop("first", "tokens_before")


def _decode_records(frames: list[bytes]) -> list[list]:
    doc_ids, sequences = [], []
    for payload in framing.decode_frames(frames):
        has_id, doc_id, id_width = _RECORD_HEADER.unpack_from(payload)
        token_ids = np.frombuffer(payload, f"<u{id_width}", offset=_RECORD_HEADER.size)
        doc_ids.append(doc_id if has_id else None)
        sequences.append(token_ids.astype("<u4").tobytes())
    return [doc_ids, sequences]


def _fetch(batches: Iterator[pa.RecordBatch], uri: str) -> Iterator[list]:
    file_system, records_dir = FileSystem.from_uri(uri)
    for batch in batches:
        chunk_ids = np.cumsum(batch["length"].to_numpy()) // SLICE_BYTES
        for chunk in (
            batch.filter(chunk_ids == chunk_id) for chunk_id in np.unique(chunk_ids)
        ):
            locations = list(
                zip(*(chunk[name].to_pylist() for name in ("file", "offset", "length")))
            )
            frames = {}
            for file_name, file_locations in groupby(
                sorted(locations), key=lambda location: location[0]
            ):
                with file_system.open_input_file(f"{records_dir}/{file_name}") as file:
                    frames |= {
                        location: file.read_at(location[2], location[1])
                        for location in file_locations
                    }
            yield [
                *_decode_records([frames[location] for location in locations]),
                chunk["start"],
            ]


def read_records(index_df: DataFrame, dataset_dir: str) -> DataFrame:
    """Read and verify the records referenced by rows from :func:`read_index`, preserving order.

    ``doc_id`` and ``packed_ids`` are decoded from the record. Token IDs are little-endian unsigned
    32-bit integers. A corrupt record fails the job.
    """
    fetch = partial(
        _fetch,
        uri=storage.qualify_path(index_df.sparkSession, f"{dataset_dir}/records"),
    )
    locations = index_df.select("file", "offset", "length", "start")
    return map_partitions(locations, fetch, f"{_SEQUENCE_SCHEMA}, start long")


def read_shuffled(
    spark: SparkSession, dataset_dir: str, seed: int, n_partitions: int
) -> DataFrame:
    """Read each record once into ``n_partitions`` partitions, in an order set only by ``seed``.

    Only the index is shuffled; the records are read directly from their offsets.
    """
    shuffle_key = F.xxhash64(F.lit(seed), "start")
    index_df = (
        read_index(spark, dataset_dir)
        .repartition(n_partitions, shuffle_key)
        .sortWithinPartitions(shuffle_key)
    )
    return read_records(index_df, dataset_dir)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        file_system, path = FileSystem.from_uri(uri)
        with file_system.open_input_file(path) as file:
            frames = framing.split_frames(
                io.BufferedReader(file, SLICE_BYTES), file.size()
            )
            while frame_batch := list(islice(frames, _RECORD_BATCH_SIZE)):
                yield _decode_records(frame_batch)


def scan_records(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read and verify each record file sequentially, without using the index."""
    files = spark.read.format("binaryFile").load(
        dataset_dir, recursiveFileLookup=True, pathGlobFilter="*.tfrecord"
    )
    return map_partitions(
        files.selectExpr("_metadata.file_path AS uri"), _scan, _SEQUENCE_SCHEMA
    )
