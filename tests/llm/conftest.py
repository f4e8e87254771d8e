"""Shared fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_edge_case_rows


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpus_rows(small_data) -> list[tuple]:
    """Return the edge-case rows followed by the sample documents."""
    sample = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    return make_edge_case_rows() + [
        (100 + row["doc_id"], row["text"]) for row in sample
    ]


@pytest.fixture(scope="session")
def benchmark_rows(small_data) -> list[tuple]:
    items = pq.read_table(f"{small_data}/benchmark.parquet").to_pylist()
    return [(item["item_id"], item["text"]) for item in items]


def _write_corpus(
    directory: Path, documents: list[tuple], benchmark: list[tuple]
) -> str:
    for name, id_column, rows in (
        ("documents", "doc_id", documents),
        ("benchmark", "item_id", benchmark),
    ):
        schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), directory / f"{name}.parquet", 50
        )
    return str(directory)


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, corpus_rows, benchmark_rows) -> str:
    return _write_corpus(tmp_path_factory.mktemp("corpus"), corpus_rows, benchmark_rows)


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return _write_corpus(tmp_path_factory.mktemp("no_corpus"), [], [])
