"""Tests for training spam filters, saving them and applying them to a stream of raw emails."""

import numpy as np
import pytest
from mailsieve.plans import new_mail
from mailsieve.sources.tables import read_table
from mailsieve.sources.versioned import VersionedTable
from tests.support import awkward, brute_force
from tests.support.compare import assert_same_rows
from tests.support.crashes import crash_before_commit
from tests.support.tables import append_rows, read_rows, write_tables

FILTERS = ("hashed", "embedded")


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory) -> tuple[str, list]:
    """Train the filters and return their directory and their predictions for the sample stream."""
    out_dir = tmp_path_factory.mktemp("filtering")
    return (
        f"{out_dir}/filters",
        new_mail.train_and_filter_new_mail(spark, sample_dir, str(out_dir)).collect(),
    )


def read_records(data_dir: str, emails: bool = True) -> dict:
    records = brute_force.envelope_records(data_dir, "topic_envelopes")
    email_fields = {"feature0", "feature1", "feature2"}
    return {
        (envelope_id, row_no): record
        for envelope_id, row_no, _, record in records
        if (record.keys() == email_fields) == emails
    }


def test_both_filters_are_accurate_and_score_identical_texts_equally(
    sample_dir, trained
):
    records, scores = read_records(sample_dir), {}
    labels = {
        key: brute_force.encode_label(brute_force.cell_text(r["feature2"]))
        for key, r in records.items()
    }
    assert_same_rows(
        [row[:4] for row in trained[1]],
        [(name, *key, labels[key]) for name in FILTERS for key in labels],
    )
    for row in trained[1]:
        score_key = (
            row.filter_name,
            records[row[1:3]]["feature0"],
            records[row[1:3]]["feature1"],
        )
        assert scores.setdefault(
            score_key, row.score
        ) == row.score and row.prediction == (row.score > 0)
    for name in FILTERS:
        labelled_rows = [
            row
            for row in trained[1]
            if row.filter_name == name and row.label is not None
        ]
        assert np.mean([row.prediction == row.label for row in labelled_rows]) > 0.85


def test_reloaded_filters_reproduce_scores_after_relabelling_and_crash(
    spark, sample_dir, trained, tmp_path, out
):
    relabelled_rows = [
        (
            row.envelope_id,
            0,
            awkward.START_TIME,
            row.payload and row.payload.replace('"spam"}', '"ham"}'),
        )
        for row in read_rows(sample_dir, "topic_envelopes")
    ]
    data_dir = write_tables(tmp_path, topic_envelopes=relabelled_rows[::2])
    append_rows(data_dir, "topic_envelopes", relabelled_rows)
    append_rows(
        data_dir,
        "topic_envelopes",
        [(-n, 0, awkward.START_TIME, p) for n, p in enumerate(awkward.PAYLOADS, 1)],
    )
    with crash_before_commit("delivered/version=0"):
        new_mail.filter_new_mail(
            spark, data_dir, out.path, filters_dir=trained[0], files_per_trigger=1
        )

    predictions = (
        new_mail.filter_new_mail(spark, data_dir, out.path, filters_dir=trained[0])
        .drop("label")
        .collect()
    )

    assert_same_rows(
        [row for row in predictions if row.envelope_id >= 0],
        [(*row[:3], *row[4:]) for row in trained[1]],
    )
    assert {row[1:3] for row in predictions} == read_records(data_dir).keys()
    quarantined_df = (
        VersionedTable(out / "quarantine/records")
        .read()
        .select("envelope_id", "row_no")
        .distinct()
    )
    assert_same_rows(quarantined_df, read_records(data_dir, emails=False))


def test_single_class_training_data_yields_no_predictions(spark, tmp_path):
    tables = {
        "topic_emails": [(1, 0, "train", "a b", "c d", "ham")],
        "topic_envelopes": awkward.generate_tables()["envelopes"],
    }
    assert (
        new_mail.train_and_filter_new_mail(
            spark, write_tables(tmp_path, **tables)
        ).collect()
        == []
    )
