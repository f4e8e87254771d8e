"""Test token record files: checksums, layout, exact round trips, shuffled reads and corruption."""

import random
import struct
import zlib
from contextlib import suppress
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from offerloom.llm import framing, jobs, token_records
from offerloom.llm.batch_tokenizer import BatchTokenizer
from tests import support
from tests.llm.corpora import create_documents_df, generate_prose
from tests.support import assert_rows_equal

FRAGMENTS = [*"aJsΣİé1'.,!? \n\t \x1č̸́᷀<=漢", "<|endoftext|>", "'LL", "the"]


def bitwise_crc32c(message: bytes) -> int:
    register = 0xFFFFFFFF
    for byte in message:
        register ^= byte
        for _ in range(8):
            register = register >> 1 ^ (register & 1) * 0x82F63B78
    return register ^ 0xFFFFFFFF


def encode_reference_record(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / jobs.WORD_TOKENIZER_FILE))


@pytest.fixture(scope="module", params=[jobs.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def both_tokenizers(request, tokenizer_dir):
    definition = (tokenizer_dir / request.param).read_text()
    return BatchTokenizer(definition), Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory, tokenizer_dir):
    """Write 60 documents with conflicting column names to many small record files."""
    rows = [(doc_id, generate_prose(doc_id, doc_id)) for doc_id in range(60)]
    docs = create_documents_df(spark, rows[::-1]).withColumns(
        {"salt": F.lit("x"), "file": F.lit(0)}
    )
    output_dir = tmp_path_factory.mktemp("token set")
    tokenizer_path = str(tokenizer_dir / jobs.WORD_TOKENIZER_FILE)
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        token_records.write_token_records(
            docs, str(output_dir), tokenizer_path, end_id=1, file_bytes=1500
        )
    return str(output_dir), rows


def test_crc32c_matches_reference():
    messages = [
        random.Random(n).randbytes(n) for n in (0, 1, 3, 8, 127, 128, 129, 1000, 5000)
    ]
    assert framing.crc32c([b"123456789"]).tolist() == [0xE3069283]
    assert framing.crc32c(messages).tolist() == list(map(bitwise_crc32c, messages))


def test_frame_matches_tfrecord_layout():
    def masked_crc(message: bytes) -> int:
        crc = bitwise_crc32c(message)
        return ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32

    expected = struct.pack(
        "<QI3sI", 3, masked_crc(struct.pack("<Q", 3)), b"abc", masked_crc(b"abc")
    )
    assert framing.encode_frames([b"abc"]) == [expected]


def test_detects_corruption_or_truncation_at_any_byte():
    (frame,) = framing.encode_frames([b"payload"])
    for i in range(len(frame)):
        for corrupt in (frame[:i], frame[:i] + bytes([frame[i] ^ 1]) + frame[i + 1 :]):
            with pytest.raises(framing.CorruptRecord):
                framing.decode_frames([corrupt])


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_batch_tokenizer_matches_reference(both_tokenizers, texts):
    batch_tokenizer, reference_tokenizer = both_tokenizers
    for text, ids in zip(
        texts, batch_tokenizer.encode([text.encode() for text in texts]), strict=True
    ):
        expected = reference_tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, batch_tokenizer.id_type).tolist() == expected


def test_report_reads_back_every_row_in_order(spark, corpus_dir, corpus_rows, library):
    report = jobs.token_record_files(spark, corpus_dir)
    records = [
        (doc_id, encode_reference_record(library, text)) for doc_id, text in corpus_rows
    ]
    assert_rows_equal(
        report.drop("start"),
        [
            (doc_id, len(payload) // 4, zlib.crc32(payload))
            for doc_id, payload in records
        ],
    )
    rows = report.orderBy("start").collect()
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    non_null_ids = sorted(doc_id for doc_id, _ in corpus_rows if doc_id is not None)
    assert [row.doc_id for row in rows] == [*non_null_ids, None, None]


def test_files_can_be_read_without_the_index(spark, written, library):
    output_dir, rows = written
    assert len(list(Path(output_dir).glob("records/*"))) > 3
    expected = [
        (doc_id, encode_reference_record(library, text)) for doc_id, text in rows
    ]
    assert_rows_equal(token_records.scan_records(spark, output_dir), expected)


def test_shuffled_read_is_complete_and_deterministic_per_seed(spark, written, library):
    output_dir, rows = written
    first, same_seed, other_seed = (
        [
            tuple(row[:2])
            for row in token_records.read_shuffled(spark, output_dir, seed, 2).collect()
        ]
        for seed in (1, 1, 2)
    )
    assert first == same_seed != other_seed
    assert (
        first
        != sorted(first)
        == [(doc_id, encode_reference_record(library, text)) for doc_id, text in rows]
    )


def test_read_fails_on_invalid_offset(spark, written):
    shifted_index = token_records.read_index(spark, written[0]).withColumn(
        "offset", F.col("offset") + 1
    )
    with pytest.raises(Exception, match="CorruptRecord"):
        token_records.read_records(shifted_index, written[0]).collect()


def test_failed_task_leaves_no_record_file_and_retries_are_idempotent(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 3)
    )
    batch = [1], framing.encode_frames([b"payload"]), [1]

    def yield_then_fail():
        yield batch
        raise InterruptedError

    def attempt_write(batches) -> list[bytes]:
        with suppress(InterruptedError):
            list(token_records._write_files(batches, tmp_path.as_uri(), 10**6))
        return [path.read_bytes() for path in tmp_path.glob("*.tfrecord")]

    assert attempt_write(yield_then_fail()) == []
    assert (
        attempt_write(iter([batch] * 2))
        == attempt_write(iter([batch] * 2))
        == [batch[1][0] * 2]
    )


def test_existing_dataset_is_not_overwritten(spark, written):
    with pytest.raises(FileExistsError):
        token_records.write_token_records(
            create_documents_df(spark, []), written[0], "unused.json", 1
        )
