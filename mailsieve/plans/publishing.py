"""Jobs that publish datasets as envelopes for streaming.

Each job returns all its envelopes and writes ``outbox`` (the stream's input lines) and ``withheld``
(partial final batches excluded by the ``tail`` policy). Reruns never publish a batch twice.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from mailsieve.operators import csv_files, packing
from mailsieve.operators.batching import BATCH_SIZE, Batching
from mailsieve.runtime import cached, run_concurrently
from mailsieve.sources.files import read_text_lines
from mailsieve.sources.folders import Folder, output_folder
from mailsieve.sources.outbox import publish
from mailsieve.sources.tables import SPLITS, read_csv_files, read_table, read_text_files
from mailsieve.sources.versioned import save


def publish_csv_datasets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    dataset: str | None = None,
    splits: Sequence[str] = SPLITS,
    batch_size: int = BATCH_SIZE,
    tail: str = "near_full",
) -> DataFrame:
    """Publish the records of one CSV dataset (all by default) in split order.

    Each dataset has its own subfolder in the outbox. Records with the wrong number of fields go to
    ``quarantine``.
    """
    out = output_folder(spark, out_dir)
    files_df = read_csv_files(spark, data_dir, dataset).filter(
        col("split_name").isin(*splits)
    )
    split_keys = ["dataset", "split_name"]
    order = [
        "dataset",
        array_position(lit(list(splits)), col("split_name")),
        "batch_no",
    ]
    with cached(csv_files.read_records(files_df)) as records_df:
        encoded_df = packing.encode_csv_records(
            csv_files.accepted(records_df), split_keys
        )
        envelopes_df = packing.pack_records(
            encoded_df, split_keys, "file_id", Batching(batch_size, tail)
        )
        published_df, _ = run_concurrently(
            spark,
            lambda: publish(
                envelopes_df,
                out,
                [*split_keys, "batch_no"],
                batch_size,
                channels=["dataset"],
                order=order,
            ),
            lambda: save(csv_files.rejected(records_df), out / "quarantine"),
        )
    return published_df


def publish_text_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    file_ids: Sequence[int] = (),
    batch_size: int = BATCH_SIZE,
    tail: str = "near_full",
    raw: bool = False,
) -> DataFrame:
    """Publish the lines of the given text files (all by default) as JSON arrays.

    With ``raw``, text files are read directly from ``data_dir``. They may be of any size and are
    keyed by ``path`` instead of ``file_id``, so files can be added between runs.
    """
    if raw and file_ids:
        raise ValueError("raw files have no ids; choose them by their folder")
    batching = Batching(batch_size, tail)
    if raw:
        envelopes_df = packing.pack_numbered_lines(
            read_text_lines(Folder(spark, data_dir)), batching
        )
    else:
        envelopes_df = packing.pack_lines(
            _filter_by_values(read_text_files(spark, data_dir), "file_id", file_ids),
            batching,
        )
    return publish(
        envelopes_df,
        output_folder(spark, out_dir),
        ["path" if raw else "file_id", "batch_no"],
        batch_size,
    )


def publish_flat_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    file_names: Sequence[str] = (),
    batch_size: int = BATCH_SIZE,
    tail: str = "near_full",
) -> DataFrame:
    """Publish labelled pixel arrays, with one field per pixel value.

    Images with no label, or with fewer values than the first image in their file, go to ``quarantine``.
    """
    images_df = packing.check_flat_images(
        _filter_by_values(
            read_table(spark, data_dir, "flat_images"), "file_name", file_names
        )
    )
    envelopes_df = packing.pack_flat_images(images_df, Batching(batch_size, tail))
    return _publish_images(
        images_df, envelopes_df, output_folder(spark, out_dir), batch_size
    )


def publish_nested_images(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    file_names: Sequence[str] = (),
    batch_size: int = BATCH_SIZE,
    tail: str = "near_full",
    flatten: bool = False,
) -> DataFrame:
    """Publish labelled image matrices, optionally flattening them.

    Rows without an image or a label go to ``quarantine``.
    """
    images_df = packing.check_nested_images(
        _filter_by_values(
            read_table(spark, data_dir, "nested_images"), "file_name", file_names
        )
    )
    envelopes_df = packing.pack_nested_images(
        images_df, Batching(batch_size, tail), flatten
    )
    return _publish_images(
        images_df, envelopes_df, output_folder(spark, out_dir), batch_size
    )


def _filter_by_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    return df.filter(col(column).isin(*values)) if values else df


def _publish_images(
    validated_df: DataFrame, envelopes_df: DataFrame, out: Folder, batch_size: int
) -> DataFrame:
    published_df, _ = run_concurrently(
        out.spark,
        lambda: publish(envelopes_df, out, ["file_name", "batch_no"], batch_size),
        lambda: save(
            validated_df.filter(col("reason").isNotNull()), out / "quarantine"
        ),
    )
    return published_df
