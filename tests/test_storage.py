"""Tests for versioned tables and job working folders."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from mailsieve.sources import versioned
from mailsieve.sources.folders import (
    SHARED_FOLDER_SETTING,
    output_folder,
    scratch_folder,
    shared_folder,
)
from mailsieve.sources.versioned import KeyedTable, VersionedTable, load, save
from tests.support.compare import assert_same_rows


def test_commit_is_idempotent_per_version(spark, out):
    table = VersionedTable(out, "id bigint")
    assert table.read().isEmpty()
    table.commit(spark.range(2), version=4)
    assert_same_rows(table.commit(spark.range(9), version=4), [(0,), (1,)])
    table.commit(spark.range(5, 6))
    assert table.versions() == [4, 5]
    assert_same_rows(table.read(), [(0,), (1,), (5,)])
    assert_same_rows(table.latest(), [(5,)])
    assert_same_rows(table.latest(before=5), [(0,), (1,)])


def test_failed_write_leaves_table_unchanged(spark, out):
    save(spark.range(3), out)
    with pytest.raises(Exception, match="broken"):
        save(
            spark.range(100).filter(assert_true(col("id") < 99, "broken").isNull()), out
        )
    assert load(out).count() == spark.read.parquet(out.path).count() == 3


def test_empty_partitioned_version_preserves_schema(spark, out):
    empty_df = spark.range(0).selectExpr("id AS batch_id", "string(id) AS name")
    assert save(empty_df, out, partition_by=["batch_id"]).dtypes == empty_df.dtypes


def test_loading_missing_table_raises_file_not_found(out):
    with pytest.raises(FileNotFoundError):
        load(out)


def test_concurrent_write_to_same_version_is_rejected(spark, out):
    table = VersionedTable(out)
    with pytest.raises(OSError, match="another job"), table.new_version():
        table.commit(spark.range(1))
    assert table.read().count() == 1


def test_upsert_writes_only_new_and_changed_rows(spark, out):
    table = KeyedTable(out, "key int, value string", ["key"])
    table.upsert(spark.createDataFrame([(1, "a"), (2, None), (3, "c")], table.schema))
    table.upsert(spark.createDataFrame([(2, None), (3, None), (4, "d")], table.schema))
    assert_same_rows(table.current(), [(1, "a"), (2, None), (3, None), (4, "d")])
    assert_same_rows(table.latest(), [(3, None), (4, "d")])


def test_compaction_keeps_latest_row_per_key(spark, out, monkeypatch):
    monkeypatch.setattr(versioned, "FAN_IN", 2)
    table = KeyedTable(out, "key bigint, value int", ["key"])
    for version in range(7):
        table.commit(
            spark.range(version, version + 3).selectExpr(
                "id AS key", f"{version} AS value"
            )
        )
    assert_same_rows(table.current(), [(key, min(key, 6)) for key in range(9)])
    assert_same_rows(
        table.matching(spark.range(3, 9, 2).toDF("key"), ["key"], before=5),
        [(3, 3), (5, 4)],
    )
    assert spark.read.parquet(out.path).count() == 21


def test_default_output_folders_are_unique_and_under_shared_folder(spark):
    first_path, second_path = (output_folder(spark, None).path for _ in range(2))
    assert first_path != second_path and first_path.startswith(
        shared_folder(spark).path
    )
    assert spark.conf.get(SHARED_FOLDER_SETTING, "") in first_path


def test_scratch_folder_is_deleted_on_exit_without_affecting_other_folders(spark):
    persistent_folder = output_folder(spark, None)
    persistent_folder.write_file("note", b"kept")
    with scratch_folder(spark) as scratch:
        save(spark.range(1), scratch)
    assert not scratch.exists()
    assert (
        Path(persistent_folder.path.removeprefix("file:"), "note").read_text() == "kept"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_config(master):
    mock_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        shared_folder(mock_spark)
