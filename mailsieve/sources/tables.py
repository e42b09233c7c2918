"""Schemas and readers for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from mailsieve.runtime import ensure_min_partitions
from mailsieve.sources.folders import Folder

SCHEMAS = {
    "emails": "email_id bigint, batch_id bigint, split_name string, subject string, message string, ham_spam string",
    "envelopes": "envelope_id bigint, batch_id bigint, received_at timestamp, payload string",
    "dataset_files": "file_id bigint, dataset string, split_name string, content string",
    "feature_rows": "row_id bigint, batch_id bigint, label double, features array<double>",
    "metric_logs": "experiment_id bigint, file_path string, line_no int, received_at timestamp, log_line string",
    "centroid_files": "snapshot_id bigint, experiment_id bigint, file_path string, content string",
    "flat_images": "image_id bigint, file_name string, pixels array<int>, label int",
    "nested_images": "image_id bigint, file_name string, img array<array<array<int>>>, label int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "stop_words": "word string",
    "bigram_vectors": "field_name string, bigram string, embedding array<double>",
    "saved_models": (
        "model_id bigint, learner string, counts array<bigint>, params array<array<double>>, intercept double"
    ),
}

# E-mail tables that reuse these schemas: a dataset whose classes differ by topic, its stream, and a large file dataset.
SCHEMAS |= {
    "topic_emails": SCHEMAS["emails"],
    "topic_envelopes": SCHEMAS["envelopes"],
    "study_files": SCHEMAS["dataset_files"],
}

# Dataset splits, in the order they are sent.
TRAIN_SPLIT = "train"
SPLITS = (TRAIN_SPLIT, "test")

# Names of the e-mail dataset and the plain text dataset (the only non-CSV one).
EMAIL_DATASET = "spam"
TEXT_DATASET = "text"

# Approximate bytes per core that a stream reads in each trigger when processing a backlog.
TRIGGER_BYTES_PER_CORE = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    # Spark rejects a single file as a streaming source, but accepts a glob pattern that matches it.
    return (
        rate_limited_reader(spark, files_per_trigger)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def rate_limited_reader(
    spark: SparkSession, files_per_trigger: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that limits each trigger by file count if given, otherwise by bytes."""
    if files_per_trigger:
        return spark.readStream.option("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.option(
        "maxBytesPerTrigger",
        TRIGGER_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )


def read_emails(spark: SparkSession, data_dir: str, table: str = "emails") -> DataFrame:
    """Read the e-mails with at least one partition per core, to parallelise text processing."""
    return ensure_min_partitions(read_table(spark, data_dir, table), "email_id")


def read_csv_files(
    spark: SparkSession,
    data_dir: str,
    dataset: str | None = None,
    table: str = "dataset_files",
) -> DataFrame:
    """Read the files of the given CSV dataset, or of all CSV datasets by default."""
    dataset_filter = (
        col("dataset") == dataset if dataset else col("dataset") != TEXT_DATASET
    )
    return ensure_min_partitions(
        read_table(spark, data_dir, table).filter(dataset_filter), "file_id"
    )


def read_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the plain text files from ``dataset_files``."""
    return ensure_min_partitions(
        read_table(spark, data_dir, "dataset_files").filter(
            col("dataset") == TEXT_DATASET
        ),
        "file_id",
    )


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Read the ``stop_words`` table. If it is missing, fall back to Spark's English stop words plus ``-``."""
    if not Folder(spark, f"{data_dir}/stop_words.parquet").exists():
        return sorted([*StopWordsRemover.loadDefaultStopWords("english"), "-"])
    return sorted(
        row.word for row in read_table(spark, data_dir, "stop_words").dropna().collect()
    )
