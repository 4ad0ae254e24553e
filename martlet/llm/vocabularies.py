"""Locate and read tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

from martlet.sources.files import HadoopFileSystem

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Limit the file size because the tokenizer is broadcast to executors.
MAX_TOKENIZER_BYTES = 128 << 20


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a Hadoop-compatible URI or a local path relative to ``TOKENIZER_DIR``."""
    if ":/" in path:
        content = HadoopFileSystem(spark, path).read_bytes(path)
    else:
        content = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_bytes()
    if len(content) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    return content
