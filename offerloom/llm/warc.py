"""Read and write web archives (WARC 1.0 and 1.1) as DataFrames with one row per record."""

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.llm.frames import text_bytes
from offerloom.llm.gzip_members import GzipMember, iter_members
from offerloom.llm.tasks import SLICE_BYTES, map_partitions, with_computed_columns
from offerloom.sources import storage

TARGET_FILE_BYTES = 10**9

_COMPRESSION_LEVEL = 6
_VERSION_PREFIX = b"WARC/1."
_BLANK_LINE_RE = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE_RE = re.compile(r"\r?\n[ \t]+")
_STATUS_LINE_RE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})\b")

# Maps each output column to its WARC header field.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "captured_at": "warc-date",
    "profile": "warc-profile",
    "payload_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = (
    "".join(f"{name} string, " for name in _HEADER_FIELDS)
    + "is_whole boolean, http_status int, "
    + "http_headers array<struct<name: string, value: string>>, payload binary"
)


def _split_message(
    message: bytes, encoding: str
) -> tuple[list[tuple[str, str]], bytes]:
    """Split a message into headers and body, skipping the start line."""
    head, body = (*_BLANK_LINE_RE.split(message, maxsplit=1), b"")[:2]
    lines = _FOLDED_LINE_RE.sub(" ", head.decode(encoding, errors="replace")).split(
        "\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    return [
        (name.strip(), value.strip()) for name, colon, value in fields if colon
    ], body


def _parse_record_header(record: bytes) -> tuple[dict[str, str], int | None, bytes]:
    headers, body = _split_message(record, "utf-8")
    fields = {name.lower(): value for name, value in headers}
    length = fields.get("content-length", "")
    return (
        fields,
        int(length) if length.isdecimal() and len(length) < 19 else None,
        body,
    )


def _parse_record(record: bytes) -> tuple:
    if not record.startswith(_VERSION_PREFIX):
        return *[None] * len(_HEADER_FIELDS), False, None, None, None
    fields, length, body = _parse_record_header(record)
    block = body[:length]
    status = None
    http_headers = None
    is_complete = len(block) == length and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    if status_line := _STATUS_LINE_RE.match(block):
        status, (http_headers, block) = int(status_line[1]), _split_message(
            block, "latin-1"
        )
    return (
        *map(fields.get, _HEADER_FIELDS.values()),
        is_complete,
        status,
        http_headers,
        block,
    )


def _cast_capture_timestamp(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.withColumn(
        "captured_at", F.col("captured_at").try_cast("timestamp")
    )


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Replace the binary ``record`` column with its WARC headers, HTTP headers and ``payload``.

    ``is_whole`` is false for records that are incomplete, marked as truncated, or segmented.
    Null, empty and non-WARC values produce a row of nulls with ``is_whole`` false, and invalid
    dates become null. The payload keeps its transfer and content encodings.
    """
    return _cast_capture_timestamp(
        with_computed_columns(
            raw_df, [text_bytes("record")], _parse_record, _RECORD_SCHEMA
        ).drop("record")
    )


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield each WARC record, skipping any bytes between records up to the next version line."""
    for line in stream:
        if line.startswith(_VERSION_PREFIX):
            chunks = [line]
            while chunks[-1].strip():
                chunks.append(stream.readline())
            remaining_bytes = _parse_record_header(b"".join(chunks))[1] or 0
            while chunk := stream.read(min(remaining_bytes, SLICE_BYTES)):
                chunks.append(chunk)
                remaining_bytes -= len(chunk)
            yield b"".join(chunks)


def _iter_member_records(member: GzipMember) -> Iterator[tuple[bytes, str | None]]:
    """Yield ``(record, damage)`` for each record in a gzip member.

    Damage is only detected at the end of the member, so it is reported on the last record.
    """
    last_record = None
    for record in split_records(io.BufferedReader(member)):
        if last_record is not None:
            yield last_record, None
        last_record = record
    if last_record is not None or member.damage:
        yield last_record or member.opening(), member.damage


def iter_archive_records(file: BinaryIO, compressed: bool) -> Iterator[tuple]:
    """Yield each record in an archive with the damage status and offset of its gzip member."""
    if compressed:
        for member in iter_members(file, _VERSION_PREFIX):
            yield from (
                (*entry, member.offset) for entry in _iter_member_records(member)
            )
    else:
        yield from ((record, None, None) for record in split_records(file))


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        file_system, path = FileSystem.from_uri(uri)
        with io.BufferedReader(file_system.open_input_file(path), SLICE_BYTES) as file:
            for record, damage, offset in iter_archive_records(
                file, path.endswith(".gz")
            ):
                rows.append((uri, offset, damage, *_parse_record(record)))
                buffered_bytes += len(record)
                if buffered_bytes >= SLICE_BYTES:
                    yield zip(*rows)
                    rows, buffered_bytes = [], 0
    if rows:
        yield zip(*rows)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path``, parsed as in :func:`parse_records`.

    ``file`` and ``member_offset`` give each record's location. Each file is streamed by a single
    task instead of being loaded into memory.

    A "cut off" or "corrupt" gzip member produces one record with that ``damage`` value,
    ``is_whole`` false and any recoverable data. Reading resumes at the next member. Archives
    usually have one member per record. If a member has several, those read before the damage is
    detected are treated as valid. An empty file or directory produces no rows.
    """
    files_df = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}"
    )
    uris_df = files_df.selectExpr("_metadata.file_path AS uri")
    schema = f"file string, member_offset long, damage string, {_RECORD_SCHEMA}"
    records_df = _cast_capture_timestamp(map_partitions(uris_df, _read_files, schema))
    return records_df.withColumn("is_whole", F.expr("is_whole AND damage IS NULL"))


def _write_files(
    batches: Iterator[pa.RecordBatch], uri: str, file_bytes: int
) -> Iterator[list]:
    file_system, output_dir = FileSystem.from_uri(uri)
    records = (record for batch in batches for record in batch["record"].to_pylist())
    for file_index, first_record in enumerate(records):
        file_name = (
            f"part-{TaskContext.get().partitionId():07d}-{file_index:05d}.warc.gz"
        )
        temp_path = f"{output_dir}/.{file_name}.{uuid.uuid4().hex}"
        file_system.create_dir(output_dir)
        with file_system.open_output_stream(temp_path, None, SLICE_BYTES) as stream:
            for n_records, record in enumerate(chain([first_record], records), 1):
                stream.write(
                    gzip.compress(record + b"\r\n\r\n", _COMPRESSION_LEVEL, mtime=0)
                )
                if stream.tell() >= file_bytes:
                    break
        file_system.move(temp_path, f"{output_dir}/{file_name}")
        yield [[n_records]]


def write_warc(
    raw_df: DataFrame, output_dir: str, file_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Write the binary ``record`` column as ``.warc.gz`` files and return the record count.

    Each record is a gzip member, and a task rolls over to a new file after ``file_bytes``. Files
    become visible only when complete, and a retried task reuses the same file names. Null and
    empty records are dropped, duplicates are kept, and other columns are ignored. ``output_dir``
    must be new or empty.
    """
    spark = raw_df.sparkSession
    if storage.list_dir(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    write_partition = partial(
        _write_files, uri=storage.qualify_path(spark, output_dir), file_bytes=file_bytes
    )
    records_df = raw_df.select("record").filter(F.length("record") > 0)
    return (
        map_partitions(records_df, write_partition, "written long")
        .agg(F.sum("written"))
        .first()[0]
        or 0
    )
