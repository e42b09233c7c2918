"""Tests for the outputs and rerun behaviour of the report and import jobs. All log lines are synthetic."""

from mailsieve.operators.metric_logs import RUN_KEYS, filter_valid_lines, parse
from mailsieve.plans import centroid_reports
from mailsieve.sources.files import read_metric_logs
from mailsieve.sources.versioned import load
from tests.support.awkward import START_TIME
from tests.support.compare import assert_same_rows
from tests.support.tables import write_tables


def logs(tmp_path, dir_name: str, lines: dict[int, str]) -> str:
    return write_tables(
        tmp_path / dir_name,
        metric_logs=[
            (1, "1k/mNB.csv", n, START_TIME, line) for n, line in lines.items()
        ],
    )


def write_centroid_snapshots(
    tmp_path, dir_name: str, *snapshots: tuple[int, int, float]
) -> str:
    rows = [
        (snapshot_id, 1, f"clusters/batch{batch_no}_kmeans.txt", f"{value} " * 20)
        for snapshot_id, batch_no, value in snapshots
    ]
    return write_tables(tmp_path / dir_name, centroid_files=rows)


def test_clustering_report_lists_rejected_inputs(spark, awkward_dir, out):
    centroid_reports.clustering_run_report(spark, awkward_dir, out.path)
    reason_counts_df = load(out / "rejected_files").groupBy("reason").count()
    assert_same_rows(reason_counts_df, [("wrong shape", 8), ("unknown path", 3)])
    assert_same_rows(
        load(out / "logs_without_accuracy").select("experiment_id", "log_line"),
        [(2, "n,spread")],
    )
    assert_same_rows(
        load(out / "accuracy_series"),
        centroid_reports.clustering_accuracy_series(spark, awkward_dir),
    )


def test_centroid_import_upserts_only_newer_valid_snapshots(spark, tmp_path, out):
    initial_dir = write_centroid_snapshots(
        tmp_path, "first", (5, 1, 0.5), (6, 2, 0.5), (7, 3, 0.5)
    )
    for _ in range(2):
        centroid_reports.import_centroid_files(spark, initial_dir, out.path)
    assert load(out / "centroids").isEmpty()

    updates_dir = write_centroid_snapshots(
        tmp_path, "later", (4, 1, 0.25), (8, 2, 0.75), (9, 3, float("nan"))
    )
    merged_df = centroid_reports.import_centroid_files(spark, updates_dir, out.path)

    expected = [(1, 5, 0.5), (2, 8, 0.75), (3, 7, 0.5)]
    assert_same_rows(
        merged_df.select("batch_no", "snapshot_id", "centre").distinct(), expected
    )
    assert load(out / "quarantine").count() == 1
