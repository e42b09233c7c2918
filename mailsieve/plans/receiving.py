"""Jobs that validate, unpack, ingest and count incoming envelopes.

A redelivered envelope appears as an exact duplicate row, and every job here counts it only once.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from mailsieve.functions import json_text
from mailsieve.operators import envelopes
from mailsieve.runtime import cached, ensure_min_partitions, run_concurrently
from mailsieve.sources.folders import output_folder
from mailsieve.sources.streams import envelope_source, stream_envelopes
from mailsieve.sources.tables import read_table, stream_table
from mailsieve.sources.versioned import save
from mailsieve.streaming.ingest import EmailIngest
from mailsieve.streaming.progress import ArrivalMonitor, BatchCounter


def validate_envelopes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each envelope a status so that malformed and non-e-mail payloads can be filtered out.

    Writes the result to ``statuses`` and the malformed envelopes, unchanged, to ``quarantine``.
    Payloads are parsed map-side; only malformed payloads are shuffled.
    """
    out = output_folder(spark, out_dir)
    classified_df = envelopes.classify(
        ensure_min_partitions(read_table(spark, data_dir, "envelopes"))
    ).withColumns(
        {
            "n_emails": envelopes.count_emails(col("records")),
            "payload": when(col("status") == "malformed", col("payload")),
        }
    )
    source_cols = ["envelope_id", "batch_id", "received_at", "payload"]
    deduped_df = classified_df.groupBy(
        *source_cols, "status", "n_entries", "n_emails"
    ).agg(count("*").alias("n_deliveries"))
    with cached(deduped_df):
        statuses_df = deduped_df.select(
            "envelope_id", "batch_id", "n_deliveries", "status", "n_entries", "n_emails"
        )
        saved_df, _ = run_concurrently(
            spark,
            lambda: save(statuses_df, out / "statuses"),
            lambda: save(
                deduped_df.filter(col("status") == "malformed").select(*source_cols),
                out / "quarantine",
            ),
        )
    return saved_df


def unpack_envelope_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the record envelopes of any dataset into one row per field."""
    objects_df = _read_deduplicated_envelopes(
        spark, data_dir, json_text.starts_with_bracket(col("payload"), "{")
    )
    return envelopes.unpack_fields(objects_df).select(
        "envelope_id", "row_no", "field_name", "batch_id", "cell"
    )


def unpack_line_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract text lines from envelopes whose payload is a JSON array of strings."""
    arrays_df = _read_deduplicated_envelopes(
        spark, data_dir, json_text.starts_with_bracket(col("payload"), "[")
    )
    return envelopes.unpack_lines(arrays_df).select(
        "envelope_id", "line_no", "batch_id", "line_text"
    )


def unpack_image_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract labelled pixel arrays from flat and nested image envelopes."""
    candidates_df = _read_deduplicated_envelopes(
        spark, data_dir, envelopes.may_contain_images(col("payload"))
    )
    return envelopes.unpack_images(candidates_df).select(
        "envelope_id", "row_no", "batch_id", "layout", "label", "pixels"
    )


def stream_ingest_emails(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    source: str | None = None,
    follow: bool = False,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest the envelope stream into a typed e-mail table, writing each record exactly once."""
    job = EmailIngest(output_folder(spark, out_dir), by_batch=not source)
    return job.run(envelope_source(spark, data_dir, source, files_per_trigger), follow)


def receive_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest line-delimited envelope files from any producer, tracking each record by path and line.

    ``data_dir`` is the root folder of those files; file names and subfolders are arbitrary. Writes
    ``emails`` and ``quarantine``, and returns one row per record, whether or not it was ingested.
    """
    job = EmailIngest(output_folder(spark, out_dir), by_batch=False)
    job.run(stream_envelopes(spark, data_dir, files_per_trigger), follow)
    return job.records().drop("batch_id")


def stream_batch_counter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    source: str | None = None,
    follow: bool = False,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Count records per batch and number the non-empty batches, preserving state across restarts."""
    stream = envelope_source(spark, data_dir, source, files_per_trigger)
    return BatchCounter(output_folder(spark, out_dir)).run(stream, follow)


def stream_arrivals_per_second(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Report envelope and delivery counts, payload size and batch id range for each second."""
    stream = stream_table(spark, data_dir, "envelopes", files_per_trigger)
    return ArrivalMonitor(output_folder(spark, out_dir)).run(stream, follow)


def _read_deduplicated_envelopes(
    spark: SparkSession, data_dir: str, condition: Column
) -> DataFrame:
    filtered_df = (
        read_table(spark, data_dir, "envelopes").filter(condition).drop("received_at")
    )
    return filtered_df.dropDuplicates(["envelope_id"])
