"""Tests that envelopes decode to their source data and are published to the outbox exactly once, in order."""

import json
import random
import re
from collections import defaultdict
from decimal import Decimal
from itertools import batched
from pathlib import Path

import pytest

from mailsieve.plans import publishing
from mailsieve.sources.files import read_text_lines
from mailsieve.sources.folders import Folder
from mailsieve.sources.versioned import load
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.crashes import crash_before_commit
from tests.support.tables import append_rows, read_rows, write_tables


def read_published_lines(out) -> list[str]:
    part_files = sorted(
        Path(out.path, "outbox").glob("version=*/**/part-*"),
        key=lambda path: path.parts,
    )
    return [line for path in part_files for line in path.read_text().split("\n")[:-1]]


def make_emails_csv(n_rows: int) -> str:
    return "subject,message,label\n" + "".join(
        f"number {n},made up for the test,ham\n" for n in range(n_rows)
    )


def to_feature_fields(record: list[str | None], text_columns: set[int]) -> list[tuple]:
    return [
        (f"feature{n}", cell if not cell or n in text_columns else Decimal(cell))
        for n, cell in enumerate(record)
    ]


def test_csv_envelopes_preserve_records_and_order(spark, data_dir, out):
    rows_by_split = defaultdict(list)
    for file in sorted(
        read_rows(data_dir, "dataset_files"), key=lambda file: file.file_id
    ):
        if file.dataset != "text" and file.split_name in ("train", "test"):
            records, _ = brute_force.parse_csv_records(file.content)
            rows_by_split[file.dataset, file.split_name] += [
                (file.file_id, record) for record in records
            ]
    expected = []
    for split, rows in rows_by_split.items():
        text_columns = {
            n
            for _, row in rows
            for n, cell in enumerate(row)
            if cell and not brute_force.DECIMAL_PATTERN.fullmatch(cell)
        }
        for batch_no, batch in enumerate(batched(rows, 100)):
            payload = [
                (str(row_no), to_feature_fields(record, text_columns))
                for row_no, (_, record) in enumerate(batch)
            ]
            expected.append(
                (*split, batch_no, len(batch), batch[0][0], len(batch) >= 99, payload)
            )

    envelopes = publishing.publish_csv_datasets(spark, data_dir, out.path).collect()

    decoder = json.JSONDecoder(
        object_pairs_hook=list,
        parse_int=Decimal,
        parse_float=Decimal,
        parse_constant={}.get,
    )
    assert_same_rows(
        [(*row[:-1], decoder.decode(row.payload)) for row in envelopes], expected
    )
    sorted_envelopes = sorted(
        envelopes,
        key=lambda row: (row.dataset, row.split_name != "train", row.batch_no),
    )
    assert read_published_lines(out) == [
        row.payload for row in sorted_envelopes if row.published
    ]
    assert_same_rows(
        load(out / "withheld"), [row for row in envelopes if not row.published]
    )
    assert load(out / "quarantine").count() > 0


def line_batches(content: str) -> list[tuple]:
    lines = re.findall("[^\n]*\n|[^\n]+", re.sub("\r\n?", "\n", content))
    return [
        (n, len(batch), len("".join(batch)), len(batch) >= 99, batch)
        for n, batch in enumerate(batched(lines, 100))
    ]


def test_text_envelopes_decode_to_source_lines(spark, data_dir, out):
    files = [
        file for file in read_rows(data_dir, "dataset_files") if file.dataset == "text"
    ]
    expected = [
        (file.file_id, *batch)
        for file in files
        for batch in line_batches(file.content or "")
    ]

    envelopes = sorted(
        publishing.publish_text_files(spark, data_dir, out.path).collect()
    )

    assert_same_rows(
        [(*row[:-1], json.loads(row.payload)) for row in envelopes], expected
    )
    assert read_published_lines(out) == [
        row.payload for row in envelopes if row.published
    ]


@pytest.fixture
def raw_dir(spark, tmp_path):
    """Yield a raw input directory, with file scan partitions limited to 1 KiB."""
    config_key = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(config_key, "1024")
    (tmp_path / "raw" / "spam").mkdir(parents=True)
    yield tmp_path / "raw"
    spark.conf.unset(config_key)


def test_raw_text_envelopes_decode_to_source_lines(spark, raw_dir, out):
    random_text = "".join(
        random.Random(0).choices(["a", "é", "😀", '"', " ", "\n", "\r", "\r\n"], k=2000)
    )
    contents = {
        f"{n} é.txt": text
        for n, text in enumerate(
            [random_text, "", "\n", "\r", "\ra", "a\r\r\n", "a\n" * 199]
        )
    }
    contents |= {"marked.txt": "\ufeffa\rb", "spam/marked.txt": "\ufeffa\n"}
    for path, content in contents.items():
        (raw_dir / path).write_bytes(content.encode())
    (raw_dir / "spam" / "train.csv").write_text(make_emails_csv(3))

    envelopes = sorted(
        publishing.publish_text_files(spark, str(raw_dir), out.path, raw=True).collect()
    )

    expected = [
        (path, *batch)
        for path, text in contents.items()
        for batch in line_batches(text.lstrip("\ufeff"))
    ]
    assert_same_rows(
        [(*row[:-1], json.loads(row.payload)) for row in envelopes], expected
    )
    assert read_published_lines(out) == [
        row.payload for row in envelopes if row.published
    ]


def test_single_raw_text_file_is_split_across_partitions(spark, raw_dir):
    (raw_dir / "long.txt").write_text("".join(f"{n}\n" for n in range(1, 1501)))
    lines = (
        read_text_lines(Folder(spark, str(raw_dir)))
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row[:3] for row in lines) == [
        ("long.txt", n, f"{n}\n") for n in range(1, 1501)
    ]
    assert len({row.task for row in lines}) > 5


def test_raw_text_files_can_be_added_between_runs(spark, raw_dir, out):
    for name, content in [("empty", ""), ("b", "first\n"), ("a", "second")]:
        (raw_dir / name).write_text(content)
        publishing.publish_text_files(
            spark, str(raw_dir), out.path, tail="keep", raw=True
        )
    assert list(map(json.loads, read_published_lines(out))) == [["first\n"], ["second"]]


@pytest.mark.parametrize(
    ("tail", "expected"),
    [
        ("near_full", {10: [5, 5], 9: [5, 4], 8: [5], 3: []}),
        ("keep", {10: [5, 5], 9: [5, 4], 8: [5, 3], 3: [3]}),
        ("drop", {10: [5, 5], 9: [5], 8: [5], 3: []}),
    ],
)
def test_tail_policy_controls_publishing_of_final_partial_batch(
    spark, tmp_path, tail, expected
):
    data_dir = write_tables(
        tmp_path,
        dataset_files=[(size, "text", None, "line\n" * size) for size in expected],
    )
    published = sorted(
        publishing.publish_text_files(spark, data_dir, batch_size=5, tail=tail)
        .filter("published")
        .collect()
    )
    assert {
        size: [row.n_lines for row in published if row.file_id == size]
        for size in expected
    } == expected


@pytest.mark.parametrize(
    "settings",
    [{"batch_size": 0}, {"tail": "sometimes"}, {"raw": True, "file_ids": [1]}],
)
def test_invalid_publish_settings_raise_value_error(spark, awkward_dir, settings):
    with pytest.raises(ValueError):
        publishing.publish_text_files(spark, awkward_dir, **settings)


def test_rejected_images_are_quarantined_with_a_reason(spark, awkward_dir, out):
    envelopes_df = publishing.publish_flat_images(
        spark, awkward_dir, out.path, file_names=["a", "b"]
    )
    (envelope,) = envelopes_df.collect()
    assert (
        envelope.payload
        == '{"0":{"feature0":6,"feature1":null,"feature2":8,"label":2}}'
    )
    reason_counts_df = load(out / "quarantine").groupBy("reason").count()
    assert_same_rows(
        reason_counts_df, [("no pixels", 3), ("no label", 1), ("too few pixels", 1)]
    )


def test_nested_images_can_be_flattened(spark, awkward_dir):
    envelopes_df = publishing.publish_nested_images(
        spark, awkward_dir, file_names=["b"], flatten=True
    )
    assert json.loads(min(envelopes_df.collect()).payload)["1"] == {
        "img": [1, 0, 1, 2],
        "label": 1,
    }


@pytest.mark.parametrize("stopped_at", ["journal", "outbox", "withheld"])
def test_rerun_after_crash_publishes_each_batch_exactly_once(
    spark, awkward_dir, out, stopped_at
):
    with crash_before_commit(stopped_at):
        publishing.publish_nested_images(spark, awkward_dir, out.path, batch_size=10)
    for _ in range(2):
        envelopes = sorted(
            publishing.publish_nested_images(
                spark, awkward_dir, out.path, batch_size=10
            ).collect()
        )
        assert len(envelopes) == 21
        assert read_published_lines(out) == [
            row.payload for row in envelopes if row.published
        ]


def test_appends_new_records_and_rejects_changes_to_published_batches(
    spark, tmp_path, out
):
    data_dir = write_tables(
        tmp_path, dataset_files=[(1, "spam", "train", make_emails_csv(25))]
    )
    publishing.publish_csv_datasets(spark, data_dir, out.path, batch_size=10)
    append_rows(data_dir, "dataset_files", [(2, "spam", "train", make_emails_csv(15))])
    publishing.publish_csv_datasets(spark, data_dir, out.path, batch_size=10)
    with pytest.raises(Exception, match="already published"):
        publishing.publish_csv_datasets(spark, data_dir, out.path, batch_size=8)
    assert [len(json.loads(line)) for line in read_published_lines(out)] == [10] * 4
