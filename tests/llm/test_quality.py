"""Test the quality classifier's held-out accuracy and compare it with the textbook formulas."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from mailsieve.llm import queries
from mailsieve.llm.quality import (
    document_statistics,
    drop_low_quality_documents,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    sample_rows,
    table,
    write_corpus,
)
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows

# Every third text is deliberately corrupted to provide low-quality examples.
EXAMPLES = [
    (n, generate_text(n, 40 + n).replace(" ", " " if n % 3 else "$$$ "))
    for n in range(60)
]
LABELS = [(n, int(n % 3 > 0)) for n in range(60)]


def make_labels_df(spark, rows):
    return spark.createDataFrame(table(rows, doc_id=pa.int64(), quality=pa.int32()))


def test_predicts_held_out_labels_without_training_on_them(spark, sample_dir, tmp_path):
    labels = {row.doc_id: row.quality for row in read_rows(sample_dir, "labels")}
    scored = queries.quality_scores(spark, sample_dir).collect()

    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    r.predicted == label
                    for r in scored
                    if r.held_out and labels.get(r.doc_id) == label
                ]
            )
            >= 0.95
        )

    flipped_rows = [
        (row.doc_id, labels[row.doc_id] ^ row.held_out)
        for row in scored
        if row.doc_id in labels
    ]
    flipped_labels = table(flipped_rows, doc_id=pa.int64(), quality=pa.int32())
    data_dir = write_corpus(
        tmp_path, documents=table(sample_rows(sample_dir)), labels=flipped_labels
    )
    assert_same_rows(queries.quality_scores(spark, data_dir), scored)


def test_fits_class_gaussians_with_covariance_shrinkage(spark):
    docs_df = documents(spark, EXAMPLES)
    invalid_labels = [(None, 0), (1, None), (2, 7), (999, 0)]
    model = fit_quality_model(
        docs_df,
        make_labels_df(spark, LABELS * 2 + invalid_labels),
        pooling=0.3,
        ridge=0.2,
    )

    features = np.array(
        [
            row[1]
            for row in sorted(
                docs_df.select("doc_id", document_statistics("text")).collect()
            )
        ]
    )
    features_by_class = [
        features[[label == class_label for _, label in LABELS]]
        for class_label in (0, 1)
    ]
    pooled_cov = sum(
        len(x) / len(features) * np.cov(x.T, bias=True) for x in features_by_class
    )
    for x, gaussian in zip(features_by_class, (model.poor, model.good)):
        covariance = 0.8 * (
            0.7 * np.cov(x.T, bias=True) + 0.3 * pooled_cov
        ) + 0.2 * np.diag(features.var(0).clip(1e-4))
        centered = features - x.mean(axis=0)
        mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        expected = (
            np.log(len(x) / len(features))
            - (np.linalg.slogdet(covariance)[1] + mahalanobis_sq) / 2
        )
        assert np.allclose(gaussian.log_density(features), expected)


def test_scores_edge_cases_and_penalizes_trailing_junk(spark):
    model = fit_quality_model(
        documents(spark, EXAMPLES), make_labels_df(spark, LABELS), max_examples=40
    )
    rows = [
        *edge_case_rows(),
        (1, generate_text(99, 80)),
        (2, generate_text(99, 80) + " junk$$$" * 200),
    ]
    scores = score_quality(documents(spark, rows), model).collect()
    scores_by_id = dict(scores)
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert (
        scores_by_id[10**6] == scores_by_id[10**6 + 1]
        and scores_by_id[1] > 0.9
        and scores_by_id[2] < 0.1
    )

    filtered_df = drop_low_quality_documents(documents(spark, rows), model)
    assert filtered_df.columns == table([]).column_names
    assert_same_rows(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id, score in scores if score >= 0.7],
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1.0), ([(1, 1)], 1.0), ([(1, 0), (1, 1)], 0.0)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, EXAMPLES[:3])
    model = fit_quality_model(docs_df, make_labels_df(spark, labels))
    assert {row.score for row in score_quality(docs_df, model).collect()} == {score}
