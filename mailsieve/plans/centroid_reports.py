"""Jobs that analyse past clustering runs from their centroid files and accuracy logs.

When a centroid file has been saved more than once, the latest valid snapshot is used.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailsieve.operators import centroids, metric_logs
from mailsieve.runtime import cached, run_concurrently
from mailsieve.sources.files import read_results
from mailsieve.sources.folders import output_folder
from mailsieve.sources.tables import read_table
from mailsieve.sources.versioned import KeyedTable, save

_CENTROID_SCHEMA = "experiment_id bigint, batch_no bigint, snapshot_id bigint, coordinates array<double>"


def clustering_run_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, raw: bool = False
) -> DataFrame:
    """Join each batch's centroids with its logged accuracy.

    Writes and returns ``centroids_by_batch``. Also writes ``accuracy_series``, ``rejected_files``
    and ``logs_without_accuracy``. With ``raw``, ``data_dir`` contains the raw result files, such
    as a version of ``logs/kmc`` written by ``stream_train``.
    """
    out_path = output_folder(spark, out_dir)
    with (
        cached(
            centroids.parse(read_results(spark, data_dir, "centroid_files", raw))
        ) as parsed_files,
        cached(
            metric_logs.parse_clustering_lines(
                read_results(spark, data_dir, "metric_logs", raw)
            )
        ) as log_lines,
    ):
        accuracy = metric_logs.parse_clustering_accuracy(log_lines)
        tables = {
            "centroids_by_batch": centroids.with_accuracy(
                centroids.newest(centroids.accepted(parsed_files)), accuracy
            ),
            "accuracy_series": _as_series(accuracy),
            "rejected_files": centroids.rejected(parsed_files),
            "logs_without_accuracy": metric_logs.parse_clustering_headers(
                log_lines
            ).filter(col("accuracy_column").isNull()),
        }
        centroids_by_batch, *_ = run_concurrently(
            spark, *(partial(save, df, out_path / name) for name, df in tables.items())
        )
    return centroids_by_batch


def clustering_accuracy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's logged clustering accuracy as a zero-indexed series."""
    log_lines = metric_logs.parse_clustering_lines(
        read_table(spark, data_dir, "metric_logs")
    )
    return _as_series(metric_logs.parse_clustering_accuracy(log_lines))


def import_centroid_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert centroid files into the ``centroids`` table and return it with one row per coordinate.

    Re-importing the same or older files is a no-op. Rejected files are written to ``quarantine``.
    """
    out_path = output_folder(spark, out_dir)
    table = KeyedTable(
        out_path / "centroids", _CENTROID_SCHEMA, centroids.SNAPSHOT_KEYS
    )
    with cached(
        centroids.parse(read_table(spark, data_dir, "centroid_files"))
    ) as parsed_files:
        updates = centroids.accepted(parsed_files)
        run_concurrently(
            spark,
            lambda: table.upsert(
                centroids.newest(
                    updates.unionByName(
                        table.matching(updates, centroids.SNAPSHOT_KEYS)
                    )
                )
            ),
            lambda: save(centroids.rejected(parsed_files), out_path / "quarantine"),
        )
    return centroids.by_coordinate(table.current())


def centroids_side_by_side(
    spark: SparkSession, data_dir: str, *, batches: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Pivot each experiment's centroid coordinates into one column per requested batch."""
    return centroids.pivot_by_batch(_read_latest_snapshots(spark, data_dir), batches)


def centroid_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance each centroid moves between batches, to assess convergence."""
    return centroids.compute_drift(_read_latest_snapshots(spark, data_dir))


def _read_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return centroids.newest(
        centroids.accepted(
            centroids.parse(read_table(spark, data_dir, "centroid_files"))
        )
    )


def _as_series(accuracy: DataFrame) -> DataFrame:
    return accuracy.selectExpr("experiment_id", "batch_no - 1 AS position", "accuracy")
