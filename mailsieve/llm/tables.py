"""Helpers to read corpus tables, stored as ``<data_dir>/<name>.parquet``, and locate tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from mailsieve.runtime import ensure_min_partitions

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use every core for text processing."""
    return ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise ValueError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return Path(tokenizer_dir, filename)
