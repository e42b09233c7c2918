"""End-to-end CLI tests, from raw input files to job results. All input files are synthetic."""

import os
import random

import pytest

from mailsieve import catalogue
from mailsieve.cli import main
from mailsieve.sources.files import read_dataset_files
from tests.support import awkward
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows, write_files


def load_and_read_table(
    tmp_path, table: str, raw_dir: str, *options: str
) -> list[tuple]:
    main(["load", str(tmp_path / "data"), table, raw_dir, "--show", "0", *options])
    return [
        tuple(vars(row).values()) for row in read_rows(str(tmp_path / "data"), table)
    ]


@pytest.mark.parametrize("name", [*catalogue.discover_jobs(), "load"])
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert exc_info.value.code == 0 and "data_dir" in capsys.readouterr().out


def test_load_infers_dataset_and_split_from_path(spark, tmp_path):
    files = {
        "crime/test/2.csv": "b",
        "crime/test/1.csv": "a\r\n",
        "spam/train.csv": "c",
        "a note+.txt": "d",
    }
    assert_same_rows(
        load_and_read_table(
            tmp_path, "dataset_files", write_files(tmp_path / "raw files", files)
        ),
        [
            (0, "text", None, "d"),
            (1, "crime", "test", "a\r\n"),
            (2, "crime", "test", "b"),
            (3, "spam", "train", "c"),
        ],
    )


def test_large_csv_splits_are_read_in_file_order(spark, tmp_path):
    train_csv = 'Subject,Message,Spam/Ham\n a ,"two\nlines, ""quoted"" \\",ham\nNA,"",spam\n\nc,back\\slash,\n'
    test_csv = "s,m,l\r\ntoo,few\r\none,too,many,cells\r\nd,e,ham\r\n"
    raw_dir = write_files(
        tmp_path / "raw", {"train.csv": train_csv, "test.csv": test_csv}
    )
    assert_same_rows(
        load_and_read_table(tmp_path, "emails", raw_dir, "--batch-size", "2"),
        [
            (0, 0, "train", " a ", 'two\nlines, "quoted" \\', "ham"),
            (1, 0, "train", None, None, "spam"),
            (2, 1, "train", "c", "back\\slash", None),
            (3, 1, "test", "d", "e", "ham"),
        ],
    )
    quarantined_rows = spark.read.parquet(
        str(tmp_path / "data/emails_quarantine")
    ).collect()
    assert sorted(row.ragged_record.strip() for row in quarantined_rows) == [
        "one,too,many,cells",
        "too,few",
    ]


def test_log_files_are_split_into_numbered_lines(spark, tmp_path):
    raw_dir = write_files(
        tmp_path / "raw",
        {"7/10k/mNB.csv": "a\r\nb\r\n", "my runs/SGD.csv": "c", "notes.txt": "d"},
    )
    assert_same_rows(
        [
            (*row[:3], row[4])
            for row in load_and_read_table(tmp_path, "metric_logs", raw_dir)
        ],
        [
            (7, "10k/mNB.csv", 1, "a"),
            (7, "10k/mNB.csv", 2, "b"),
            (0, "my runs/SGD.csv", 1, "c"),
        ],
    )


def test_centroid_files_round_trip(spark, small_dir, tmp_path):
    out_dir, history_dir, imported_dir = (
        str(tmp_path / name) for name in ("out", "history", "imported")
    )
    main(
        [
            "kmeans_state_by_batch",
            small_dir,
            "--out-dir",
            out_dir,
            "--result-dir",
            history_dir,
        ]
    )
    load_and_read_table(
        tmp_path, "centroid_files", os.path.relpath(f"{out_dir}/centroids/version=0")
    )
    main(
        ["import_centroid_files", str(tmp_path / "data"), "--result-dir", imported_dir]
    )
    assert_same_rows(
        *(
            spark.read.parquet(path).select("cluster_no", "dim", "centre")
            for path in (history_dir, imported_dir)
        )
    )


def test_publishes_csv_and_trains_on_the_stream(spark, tmp_path, capsys):
    rng = random.Random(8)
    records = "".join(
        f"hello there,{awkward.message(rng, label, 30)},{label}\n"
        for label in ["ham", "spam"] * 225
    )
    data_dir, publish_dir, out_dir, result_dir = (
        str(tmp_path / name) for name in ("data", "sent", "out", "result")
    )
    load_and_read_table(
        tmp_path,
        "dataset_files",
        write_files(tmp_path / "raw", {"spam/train.csv": "s,m,l\n" + records}),
    )

    main(
        [
            "publish_csv_datasets",
            data_dir,
            "--out-dir",
            publish_dir,
            "--splits",
            "train",
            "--batch-size",
            "200",
        ]
    )
    path_args = [
        "--source",
        f"{publish_dir}/outbox",
        "--out-dir",
        out_dir,
        "--result-dir",
        result_dir,
    ]
    main(["stream_train", data_dir, "--learner", "sgd", *path_args])

    predictions = spark.read.parquet(result_dir).collect()
    holdout_correct = [
        row.prediction == row.label for row in predictions if row.held_out
    ]
    assert len(predictions) == 400 and sum(holdout_correct) > 0.9 * len(holdout_correct)
    assert "prediction" in capsys.readouterr().out
