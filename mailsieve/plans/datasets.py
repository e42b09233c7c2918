"""Jobs that ingest CSV and text datasets and assign rows to ordered batches for publishing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, posexplode

from mailsieve.functions import text
from mailsieve.operators import csv_files
from mailsieve.operators.batching import BATCH_SIZE, Batching, batch_splits
from mailsieve.operators.envelopes import EMAIL_FIELDS
from mailsieve.runtime import cached, run_concurrently
from mailsieve.sources.folders import output_folder
from mailsieve.sources.tables import (
    EMAIL_DATASET,
    SPLITS,
    read_csv_files,
    read_table,
    read_text_files,
)
from mailsieve.sources.versioned import save


def read_email_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the e-mail CSV files into a typed table.

    The first three columns are subject, message and label, regardless of the header names. Writes
    ``emails``, partitioned by split, and ``quarantine`` for records with the wrong column count.
    """
    out_path = output_folder(spark, out_dir)
    with cached(
        csv_files.read_records(read_csv_files(spark, data_dir, EMAIL_DATASET))
    ) as records:
        emails = csv_files.accepted(records).select(
            "file_id",
            "record_no",
            "split_name",
            *(
                get("cells", index).alias(name)
                for index, name in enumerate(EMAIL_FIELDS)
            ),
            col("split_name").alias("split"),
        )
        saved_emails, _ = run_concurrently(
            spark,
            lambda: save(emails, out_path / "emails", partition_by=["split"]),
            lambda: save(csv_files.rejected(records), out_path / "quarantine"),
        )
    return saved_emails.drop("split")


def read_csv_positional_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot CSV datasets of any width to one row per cell, naming each source column by position."""
    records = csv_files.accepted(
        csv_files.read_records(read_csv_files(spark, data_dir))
    )
    feature_name = csv_files.feature_name(col("column_no")).alias("feature_name")
    return csv_files.explode_cells(records).select(
        "file_id", "record_no", feature_name, "dataset", "cell"
    )


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV dataset's column types from a full scan of its files."""
    records = csv_files.accepted(
        csv_files.read_records(read_csv_files(spark, data_dir))
    )
    return csv_files.infer_column_types(records, ["dataset"])


def split_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the text files into lines with zero-based line numbers, stripping line terminators."""
    lines = read_text_files(spark, data_dir).select(
        "file_id", posexplode(text.lines("content"))
    )
    return lines.selectExpr("file_id", "bigint(pos) AS line_no", "col AS line_text")


def batch_emails_in_file_order(
    spark: SparkSession,
    data_dir: str,
    *,
    splits: Sequence[str] = SPLITS,
    batch_size: int = BATCH_SIZE,
    tail: str = "near_full",
) -> DataFrame:
    """Assign each e-mail to a fixed-size batch and a position within it, processing splits in order."""
    emails = read_table(spark, data_dir, "emails").select("email_id", "split_name")
    return batch_splits(emails, "email_id", splits, Batching(batch_size, tail))
