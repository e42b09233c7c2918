"""Command-line interface with one subcommand per job and one argument per job parameter."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailsieve import catalogue
from mailsieve.operators.batching import BATCH_SIZE, Batching
from mailsieve.operators.envelopes import EMAIL_FIELDS
from mailsieve.sources import files
from mailsieve.sources.folders import Folder
from mailsieve.sources.tables import SPLITS, read_table
from mailsieve.sources.versioned import save

_RAW_READERS = {
    "dataset_files": files.read_dataset_files,
    "metric_logs": files.read_metric_logs,
    "centroid_files": files.read_centroid_files,
}


def load(
    spark: SparkSession,
    data_dir: str,
    table: str,
    raw_dir: str,
    *,
    splits: Sequence[str] = SPLITS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Create an input table from a directory of raw files.

    The table is dataset_files, metric_logs, centroid_files or emails, and must not exist yet. For
    emails, the directory contains one CSV file per split, rows are assigned to batches in order,
    and records with the wrong number of fields are written to the emails_quarantine table.
    """
    raw_folder = Folder(spark, raw_dir)
    if table == "emails":
        batch_id = Batching(batch_size).place("record_id")["batch_no"].alias("batch_id")
        valid_df, malformed_df = files.read_csv_splits(
            raw_folder, list(EMAIL_FIELDS), splits
        )
        save(malformed_df, Folder(spark, data_dir) / "emails_quarantine")
        df = valid_df.select(
            col("record_id").alias("email_id"), batch_id, "split_name", *EMAIL_FIELDS
        )
    elif table in _RAW_READERS:
        df = _RAW_READERS[table](raw_folder)
    else:
        raise ValueError(
            f"cannot load {table!r}; choose emails or one of {', '.join(_RAW_READERS)}"
        )
    df.write.parquet(f"{data_dir}/{table}.parquet")
    return read_table(spark, data_dir, table)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    job, show_limit, result_dir = (
        options.pop(name) for name in ("job", "show", "result_dir")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"mailsieve {job.__name__}")
    spark = builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()
    result_df = job(spark, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
        result_df = spark.read.parquet(result_dir)
    if show_limit:
        result_df.show(show_limit, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="mailsieve", description="Learn spam filters from batches of e-mail."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted({**catalogue.discover_jobs(), "load": load}.items()):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        subparser.add_argument(
            "--result-dir", help="a new folder to write the whole result to, as Parquet"
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
        if default is inspect.Parameter.empty:
            parser.add_argument(parameter.name, type=arg_type)
        elif arg_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            nargs = "+" if typing.get_origin(parameter.annotation) is Sequence else None
            help_text = None if default in (None, ()) else f"default: {default}"
            parser.add_argument(
                flag, type=arg_type, nargs=nargs, default=default, help=help_text
            )
