"""Readers that load raw files into the input table schemas.

A file's id is its rank by path, so ordering by id is equivalent to ordering by path.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    url_decode,
    when,
)

from mailsieve.functions.csv_text import MISSING_CELLS
from mailsieve.operators.csv_files import cut_into_parts
from mailsieve.operators.lookup import lookup
from mailsieve.operators.ordering import rank_rows, running_totals
from mailsieve.runtime import checkpoint_to_shared_folder
from mailsieve.sources.folders import Folder
from mailsieve.sources.tables import SPLITS, TEXT_DATASET, read_table

# Spark's defaults would split a record at a quoted newline, and treat backslashes as escapes.
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "columnNameOfCorruptRecord": "ragged_record",
}

# CSV files larger than WHOLE_FILE_BYTES are read in parallel and stored in chunks of about PART_LINES lines.
WHOLE_FILE_BYTES = 16 << 20
PART_LINES = 5_000

_CSV_PATH_PATTERN = r"\A([^/]+)/([^/]+?)(?:/[^/]+)?\.csv\z"
_EXPERIMENT_PATH_PATTERN = r"\A(?:(-?[0-9]{1,19})/)?(.*)\z"
_EXPORTED_PATH_PATTERN = r"\Aexperiment_id=([^/]+)/file_path=([^/]+)/part-[^/]+\z"


def read_dataset_files(
    folder: Folder, whole_bytes: int = WHOLE_FILE_BYTES, part_lines: int = PART_LINES
) -> DataFrame:
    """Read a folder of raw files as ``dataset_files`` rows.

    ``<dataset>/<split>.csv`` and ``<dataset>/<split>/<part>.csv`` are CSV; other files are text.
    A CSV file larger than ``whole_bytes`` is chunked into rows with consecutive ids, each with a copy
    of the header, which preserves the split's records and their order.
    """
    is_large_csv = relative_path(folder).rlike(_CSV_PATH_PATTERN) & (
        col("_metadata.file_size") > whole_bytes
    )
    files = _read_whole_files(folder, unless=is_large_csv).select(
        "path", lit(0).alias("part"), "content"
    )
    lines = _scan_lines(folder, is_large_csv)
    if not lines.isEmpty():
        files = files.unionByName(
            cut_into_parts(_restore_line_endings(lines), part_lines)
        )
    dataset, split = (
        nullif(regexp_extract("path", _CSV_PATH_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    # Drop the content before ranking, since even a few files may not fit in one task's memory.
    file_ids = checkpoint_to_shared_folder(
        rank_rows(
            checkpoint_to_shared_folder(files.drop("content")),
            [],
            ["path", "part"],
            "file_id",
        )
    )
    return lookup(files, file_ids, ["path", "part"]).select(
        "file_id",
        coalesce(dataset, lit(TEXT_DATASET)).alias("dataset"),
        split.alias("split_name"),
        "content",
    )


def read_text_lines(folder: Folder) -> DataFrame:
    """Return ``path``, 1-based ``line_no`` and ``line`` for the files that ``read_dataset_files`` treats as text.

    Files are never loaded whole, so a file of any size can be read in parallel. LF, CRLF and bare CR
    line endings are normalised to LF. A byte order mark is dropped, and an empty file yields no rows.
    """
    raw_lines = _scan_lines(folder, ~relative_path(folder).rlike(_CSV_PATH_PATTERN))
    lines = _restore_line_endings(
        raw_lines.withColumn("value", explode(F.split("value", r"\r(?!\z)")))
    )
    return lines.withColumn("line", regexp_replace("line", r"\r\n?", "\n"))


def read_metric_logs(folder: Folder) -> DataFrame:
    """Read ``metric_logs`` rows from the CSV files under ``[<experiment number>/]<file_path>``, or from an export."""
    lines = folder.spark.read.text(
        folder.path, recursiveFileLookup=True, pathGlobFilter="*.csv"
    ).select(
        relative_path(folder).alias("path"),
        *_file_metadata_columns(),
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("log_line"),
    )
    numbered_df = number_lines(
        checkpoint_to_shared_folder(_with_experiment_columns(lines)),
        ["experiment_id", "file_path"],
    )
    return numbered_df.select(
        "experiment_id",
        "file_path",
        col("line_no").cast("int"),
        "received_at",
        "log_line",
    )


def read_centroid_files(folder: Folder) -> DataFrame:
    """Read ``centroid_files`` rows from the text files under ``[<experiment number>/]<file_path>``."""
    files = rank_rows(
        _read_whole_files(folder, "*.txt"), [], ["modified_at", "path"], "snapshot_id"
    )
    return _with_experiment_columns(files).select(
        "snapshot_id", "experiment_id", "file_path", "content"
    )


def read_results(
    spark: SparkSession, data_dir: str, table: str, raw: bool
) -> DataFrame:
    """Read ``metric_logs`` or ``centroid_files`` from the input table or, if ``raw``, from files in ``data_dir``."""
    read_raw = {"metric_logs": read_metric_logs, "centroid_files": read_centroid_files}[
        table
    ]
    return (
        read_raw(Folder(spark, data_dir)) if raw else read_table(spark, data_dir, table)
    )


def read_csv_splits(
    folder: Folder, columns: Sequence[str], splits: Sequence[str] = SPLITS
) -> tuple[DataFrame, DataFrame]:
    """Return the valid and the malformed records of each ``<split>.csv``, for files too large to fit in one row.

    Columns are mapped by position, and missing values become null. ``record_id`` is a 0-based index
    over records with the expected column count, ordered by split and then by position in the file.
    """
    schema = ", ".join(f"{name} string" for name in [*columns, "ragged_record"])
    value_cols = [
        when(~col(name).isin(*MISSING_CELLS), col(name)).alias(name) for name in columns
    ]

    def read_split(split_index: int, split: str) -> DataFrame:
        records = (
            folder.spark.read.schema(schema)
            .options(**CSV_OPTIONS)
            .csv((folder / f"{split}.csv").path)
        )
        # Multi-line CSV files are not splittable, so this id increases monotonically within each file.
        position = struct(
            lit(split_index), "_metadata.file_path", monotonically_increasing_id()
        )
        return records.select(
            position.alias("position"),
            lit(split).alias("split_name"),
            *value_cols,
            "ragged_record",
        )

    records = checkpoint_to_shared_folder(
        reduce(
            DataFrame.union, (read_split(i, split) for i, split in enumerate(splits))
        )
    )
    valid_df = rank_rows(
        records.filter("ragged_record IS NULL"), [], ["position"], "record_id"
    )
    malformed_df = records.select("split_name", "ragged_record").dropna()
    return valid_df.select("record_id", "split_name", *columns), malformed_df


def relative_path(folder: Folder) -> Column:
    """Return each scanned file's path relative to ``folder``, or its full URI if ``folder`` is a glob pattern."""
    return _decode_path(
        regexp_replace(
            "_metadata.file_path", rf"\A.*?{re.escape(folder.uri_path)}/", ""
        )
    )


def number_lines(lines: DataFrame, document_keys: Sequence[str]) -> DataFrame:
    """Add 1-based line numbers: ``line_no`` within each document, and ``place`` across all documents.

    ``lines`` must include the file URI (``address``) and the offset of the block that the task read
    (``block_start``). It must be materialised or be a micro-batch, so that scan order is deterministic.
    A document may span several files, ordered by name. Only per-block line counts are shuffled.
    """
    block_keys = ["address", "block_start"]
    indexed_df = lines.withColumn("_scanned", monotonically_increasing_id())
    blocks = indexed_df.groupBy(*document_keys, *block_keys).agg(
        F.max("_scanned").alias("_last"), count("*").alias("line_no")
    )
    blocks = checkpoint_to_shared_folder(blocks.withColumn("place", col("line_no")))
    # Zero-pad numbers in paths for a natural sort, so that part 9 comes before part 10.
    natural_sort_key = regexp_replace(
        regexp_replace("address", "[0-9]+", "0" * 19 + "$0"), "0*([0-9]{20})", "$1"
    )
    ranked_df = rank_rows(blocks, [], [natural_sort_key, *block_keys], "_rank")
    n_blocks = blocks.count()
    totals = running_totals(ranked_df, document_keys, "_rank", ["line_no"], n_blocks)
    totals = running_totals(totals, [], "_rank", ["place"], n_blocks)
    remaining_in_block = col("_last") - col("_scanned")
    return (
        lookup(
            indexed_df,
            checkpoint_to_shared_folder(totals.drop(*document_keys, "_rank")),
            block_keys,
        )
        .withColumns(
            {name: col(name) - remaining_in_block for name in ("line_no", "place")}
        )
        .drop("_scanned", "_last", "block_start")
    )


def _file_metadata_columns() -> list[Column]:
    return [
        col("_metadata.file_path").alias("address"),
        col("_metadata.file_block_start").alias("block_start"),
    ]


def _scan_lines(folder: Folder, file_filter: Column) -> DataFrame:
    lines = folder.spark.read.text(
        folder.path, lineSep="\n", recursiveFileLookup=True
    ).filter(file_filter)
    return lines.select(
        relative_path(folder).alias("path"),
        *_file_metadata_columns(),
        "_metadata.file_size",
        "value",
    )


def _restore_line_endings(raw_lines: DataFrame) -> DataFrame:
    """Return ``path``, ``line_no`` and ``line``, restoring each stripped one-byte line terminator as LF.

    The file size determines whether the last line had one. The scan also drops any three-byte byte order mark.
    """
    lines = checkpoint_to_shared_folder(raw_lines)
    size_diff_sql = "sum(octet_length(value) + 1L) - max(file_size)"
    endings = lines.groupBy("path").agg(
        expr(f"if({size_diff_sql} IN (1, -2), count(*), NULL) AS unended_line")
    )
    numbered_df = lookup(
        number_lines(lines, ["path"]), checkpoint_to_shared_folder(endings), ["path"]
    )
    return numbered_df.selectExpr(
        "path", "line_no", r"if(line_no = unended_line, value, value || '\n') AS line"
    )


def _read_whole_files(
    folder: Folder, path_glob: str = "*", unless: Column | bool = False
) -> DataFrame:
    files = folder.spark.read.text(
        folder.path, wholetext=True, recursiveFileLookup=True, pathGlobFilter=path_glob
    )
    return files.filter(~lit(unless)).select(
        relative_path(folder).alias("path"),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("value").alias("content"),
    )


def _with_experiment_columns(files: DataFrame) -> DataFrame:
    original_path = _decode_path(
        regexp_replace("path", _EXPORTED_PATH_PATTERN, "$1/$2")
    )
    path = when(col("path").rlike(_EXPORTED_PATH_PATTERN), original_path).otherwise(
        col("path")
    )
    experiment_id, file_path = (
        regexp_extract(path, _EXPERIMENT_PATH_PATTERN, group) for group in (1, 2)
    )
    return files.withColumns(
        {
            "experiment_id": coalesce(experiment_id.try_cast("bigint"), lit(0)),
            "file_path": file_path,
        }
    )


def _decode_path(path: Column) -> Column:
    return url_decode(replace(path, lit("+"), lit("%2B")))
