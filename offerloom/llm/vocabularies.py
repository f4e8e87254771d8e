"""Helpers for locating and broadcasting tokenizer files."""

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

from offerloom.sources import storage

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_VOCABULARY_BYTES = 64 * 1024 * 1024


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path to a file in ``directory``, which defaults to the local ``TOKENIZER_DIR``."""
    if not directory and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Name the folder of {file_name}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return f"{directory or 'file://' + os.path.abspath(os.environ[TOKENIZER_DIR_ENV_VAR])}/{file_name}"


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's contents so that executors do not need access to the file."""
    text = storage.read_text_file(spark, path)
    if text is None:
        raise FileNotFoundError(path)
    if len(text.encode()) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return spark.sparkContext.broadcast(text)
