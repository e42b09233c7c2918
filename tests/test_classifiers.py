"""Test the classifiers and their metrics against worked examples and NumPy reference implementations."""

import numpy as np
import pytest

from mailsieve.learners import (
    BernoulliNaiveBayes,
    Model,
    MultinomialNaiveBayes,
    NewtonSvm,
    SubgradientSvm,
    learner_named,
)
from mailsieve.operators.metrics import METRICS, with_metrics
from mailsieve.plans import classifiers, hashed_filters, stream_training
from mailsieve.sources.models import get_latest_model
from mailsieve.sources.tables import read_table
from mailsieve.sources.versioned import load
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows, write_tables

TWO_BATCHES = (
    [([0.5, 0.0], 0), ([1.0, 0.5], 0), ([0.0, 1.0], 1)],
    [([1.0, 0.0], 0), ([0.25, 1.0], 1), ([0.0, 0.5], 1)],
)


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "features array<double>, label int")


def fit_incrementally(spark, learner) -> list[Model]:
    first_model = learner.update(
        learner.untrained(), make_labelled_df(spark, TWO_BATCHES[0])
    )
    return [
        first_model,
        learner.update(first_model, make_labelled_df(spark, TWO_BATCHES[1])),
    ]


@pytest.mark.parametrize(
    ("learner", "expected"),
    [
        (
            MultinomialNaiveBayes(width=2),
            [(-1.386294, -1.504077, 0), (-1.897120, -0.998529, 1)],
        ),
        (
            BernoulliNaiveBayes(width=2),
            [(-2.484907, -1.909543, 1), (-3.218876, -1.427116, 1)],
        ),
    ],
)
def test_naive_bayes_worked_example(spark, learner, expected):
    models = fit_incrementally(spark, learner)
    scored = [
        learner.predict(make_labelled_df(spark, [([0.0, 1.0], None)]), model).first()[
            2:
        ]
        for model in models
    ]
    assert np.allclose(scored, expected, atol=1e-6)
    assert models[1] == learner.update(
        learner.untrained(), make_labelled_df(spark, TWO_BATCHES[1] + TWO_BATCHES[0])
    )


def test_subgradient_svm_worked_example(spark):
    models = fit_incrementally(spark, SubgradientSvm(width=2, alpha=0.1, steps=1))
    coefficients = [[*model.params[0], model.intercept] for model in models]
    assert np.allclose(
        coefficients, [[-0.25, 0.083333, -0.166667], [-0.3625, 0.329167, 0]], atol=1e-6
    )


def test_metrics_worked_examples(spark):
    examples = {
        (2, 1, 2, 5): (-0.25, 0.7, 2 / 3, 0.5, 4 / 7),
        (0, 0, 2, 2): (-1, 0.5, 0, 0, None),
        (0, 0, 0, 4): (1, 1, 0, 0, None),
        (0, 1, 0, 3): (0, 0.75, 0, 0, None),
        (1, 0, 0, 0): (None, 1, 1, 1, 1),
        (0, 0, 0, 0): (None, None, 0, 0, None),
        (10**12, 10**12, 10**12, 10**12): (-1, 0.5, 0.5, 0.5, 0.5),
    }
    counts_df = spark.createDataFrame(list(examples), ["tp", "fp", "fn", "tn"])
    expected = [(*counts, *metrics) for counts, metrics in examples.items()]
    assert_same_rows(
        with_metrics(counts_df).select(*counts_df.columns, *METRICS), expected
    )


@pytest.mark.parametrize("name", ["bnb", "mnb", "sgd", "kmc"])
def test_empty_training_batch_leaves_model_unchanged_and_predicts_zero(spark, name):
    learner = learner_named(name, width=2)
    model = learner.update(learner.untrained(), make_labelled_df(spark, []))
    assert (model.counts, model.params) == (
        learner.untrained().counts,
        learner.untrained().params,
    )
    assert (
        learner.predict(make_labelled_df(spark, [([0.3, 1.0], 1)]), model)
        .first()
        .prediction
        == 0
    )


@pytest.mark.parametrize(
    ("name", "settings"),
    [
        ("tree", {}),
        ("mnb", {"alpha": 0}),
        ("sgd", {"alpha": -1}),
        ("kmc", {"alpha": 1}),
    ],
)
def test_rejects_invalid_learner_config(name, settings):
    with pytest.raises(ValueError):
        learner_named(name, **settings)


def test_subgradient_svm_versions_match_numpy_reference(spark, data_dir, out):
    rows, weights, intercept, expected = (
        brute_force.feature_rows(data_dir, need_label=True),
        np.zeros(10),
        0.0,
        [],
    )
    for batch_id, train, _ in rows.batches():
        x, y = rows.features[train], 2 * rows.label[train] - 1
        for _ in range(5 if len(y) else 0):
            violates_margin = y * (x @ weights + intercept) <= 1
            weights = (1 - 0.5 * 0.0001) * weights + 0.5 / len(y) * (
                y[violates_margin] @ x[violates_margin]
            )
            intercept += 0.5 / len(y) * y[violates_margin].sum()
        expected += [
            (batch_id, dim, len(y), weight, intercept)
            for dim, weight in enumerate(weights)
        ]

    assert_same_rows(
        classifiers.linear_svm_state_by_batch(spark, data_dir, out.path), expected
    )
    assert np.allclose(
        get_latest_model(load(out / "models"), SubgradientSvm()).model.params, [weights]
    )


def test_each_linear_svm_update_reduces_batch_objective(spark, data_dir):
    rows = brute_force.feature_rows(data_dir, need_label=True)
    curve = {
        row[:2]: row
        for row in classifiers.linear_svm_learning_curve(spark, data_dir).collect()
    }
    for alpha in (0.0001, 0.5):
        weights = np.zeros(10)
        scores = np.zeros(len(rows.label))
        for batch_id, train, test in rows.batches():
            row, previous_args = curve.pop((alpha, batch_id)), (
                scores[train],
                rows.label[train],
                weights,
                alpha,
            )
            weights = row.weights
            scores = rows.features @ row.weights + row.intercept
            assert (row.n_train, row.n_test) == (train.sum(), test.sum())
            assert list(row[-4:]) == brute_force.confusion_counts(
                rows.label[test], scores[test] > 0
            )
            if train.any():
                objective = brute_force.hinge_objective(
                    scores[train], rows.label[train], weights, alpha
                )
                assert objective < brute_force.hinge_objective(*previous_args)
    assert not curve


def test_linear_svm_is_accurate_and_regularization_shrinks_weights(spark, sample_dir):
    curve = sorted(classifiers.linear_svm_learning_curve(spark, sample_dir).collect())
    low_alpha_curve, high_alpha_curve = (
        [row for row in curve if row.alpha == alpha] for alpha in (0.0001, 0.5)
    )
    assert sum(row.tp + row.tn for row in low_alpha_curve[-3:]) >= 0.85 * sum(
        row.n_test for row in low_alpha_curve[-3:]
    )
    assert np.linalg.norm(high_alpha_curve[-1].weights) < np.linalg.norm(
        low_alpha_curve[-1].weights
    )


def test_converged_model_is_near_optimum(spark, data_dir, out):
    rows = brute_force.feature_rows(data_dir, need_label=True)
    (fit,) = classifiers.linear_svm_until_converged(spark, data_dir, out.path).collect()
    scores = rows.features @ fit.weights + fit.intercept
    assert fit.n_rows == len(scores)
    assert fit.objective == pytest.approx(
        brute_force.hinge_objective(scores, rows.label, fit.weights), abs=1e-12
    )
    assert (
        fit.objective
        <= 1.02 * brute_force.min_hinge_objective(rows.features, rows.label) + 0.0002
    )
    assert get_latest_model(load(out / "models"), NewtonSvm()).model.params == [
        fit.weights
    ]


@pytest.mark.parametrize(
    "case", ["separable", "rare spam", "two rows", "identical rows", "constant columns"]
)
def test_fit_converges_on_degenerate_data(spark, case):
    x = np.random.default_rng(0).random((400, 10))
    x, y = {
        "separable": (x, x[:, 0] > x[:, 1]),
        "rare spam": (x, x[:, 0] > 0.98),
        "two rows": (x[:2], np.arange(2)),
        "identical rows": (np.full((9, 10), 0.5), np.arange(9) < 3),
        "constant columns": (x * (np.arange(10) == 0), x[:, 0] + x[:, 1] > 1),
    }[case]
    fit = NewtonSvm().fit(
        make_labelled_df(spark, list(zip(x.tolist(), y.astype(int).tolist())))
        .coalesce(1)
        .cache()
    )
    min_objective = brute_force.min_hinge_objective(x, y.astype(int))
    assert fit.lower_bound <= min_objective + 1e-12
    assert fit.objective <= 1.02 * min_objective + 0.0002


def test_single_class_input_produces_no_converged_model(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, feature_rows=[(n, 0, 1.0, [n / 10] * 10) for n in range(5)]
    )
    assert classifiers.linear_svm_until_converged(spark, data_dir).collect() == []


def test_small_single_class_batches_do_not_cause_catastrophic_forgetting(
    spark, sample_dir, tmp_path
):
    rows = brute_force.feature_rows(sample_dir, need_label=True)
    batch_id = np.where(rows.is_train, 0, np.arange(len(rows.label)) % 4)
    batch_id[np.flatnonzero(rows.is_train & (rows.label == 1))[:60]] = (
        np.arange(60) // 20 + 1
    )
    rebatched_rows = zip(
        *(
            column.tolist()
            for column in (rows.row_id, batch_id, rows.label, rows.features)
        )
    )
    data_dir = write_tables(tmp_path, feature_rows=list(rebatched_rows))
    _, *later_batches = sorted(
        classifiers.linear_svm_learning_curve(
            spark, data_dir, alphas=[0.0001]
        ).collect()
    )
    assert [row.n_train for row in later_batches] == [20] * 3
    assert sum(row.tp + row.tn for row in later_batches) >= 0.88 * sum(
        row.n_test for row in later_batches
    )


def test_resumed_linear_svm_stays_near_optimum_on_cumulative_data(spark, data_dir):
    rows = brute_force.feature_rows(data_dir, need_label=True)
    base_id, base_model = get_latest_model(
        read_table(spark, data_dir, "saved_models"), NewtonSvm()
    )
    versions = sorted(
        stream_training.stream_resume_linear_svm(spark, data_dir).collect()
    )

    def compute_objective(
        mask: np.ndarray, weights: list[float], intercept: float
    ) -> float:
        return brute_force.hinge_objective(
            rows.features[mask] @ weights + intercept, rows.label[mask], weights
        )

    previous_params = (base_model.params[0], base_model.intercept)
    for version, (batch_id, train, _) in zip(versions, rows.batches(), strict=True):
        cumulative_train = rows.is_train & (rows.batch_id <= batch_id)
        params = version[3:]
        assert version[:3] == (batch_id, base_id, cumulative_train.sum())
        assert (
            compute_objective(train, *params)
            < compute_objective(train, *previous_params)
            if train.any()
            else params == previous_params
        )
        if cumulative_train.sum() >= 1000:
            min_objective = brute_force.min_hinge_objective(
                rows.features[cumulative_train], rows.label[cumulative_train]
            )
            assert compute_objective(cumulative_train, *params) <= 1.05 * min_objective
        previous_params = params


def test_rerun_overwrites_learning_curve(spark, awkward_dir, small_dir, out):
    classifiers.multinomial_nb_learning_curve(spark, awkward_dir, out.path)
    curve_df = classifiers.multinomial_nb_learning_curve(spark, small_dir, out.path)
    assert_same_rows(load(out / "metrics").select(*curve_df.columns), curve_df)


def test_invalid_feature_rows_are_quarantined_once(spark, awkward_dir, out):
    classifiers.multinomial_nb_state_by_batch(spark, awkward_dir, out.path)
    reason_counts_df = load(out / "quarantine").groupBy("reason").count()
    assert_same_rows(
        reason_counts_df, [("invalid features", 19), ("invalid label", 10)]
    )


def test_hashed_svm_is_accurate_without_test_label_leakage(
    spark, sample_dir, tmp_path, out
):
    emails = read_rows(sample_dir, "emails")
    label_swap = {"ham": "spam", "spam": "ham"}
    test_labels = {
        e.email_id: brute_force.encode_label(e.ham_spam)
        for e in emails
        if e.split_name == "test"
    }
    for email in emails:
        email.ham_spam = (
            label_swap.get(email.ham_spam, email.ham_spam)
            if email.split_name == "test"
            else email.ham_spam
        )
    stop_words = [(word,) for word in brute_force.stop_words(sample_dir)]
    tables = {
        "emails": [tuple(vars(email).values()) for email in emails],
        "stop_words": stop_words,
    }

    predictions_df = hashed_filters.hashed_svm_test_predictions(
        spark, sample_dir, out.path
    )
    swapped_labels_df = hashed_filters.hashed_svm_test_predictions(
        spark, write_tables(tmp_path, **tables)
    )

    expected = [
        (email_id, label)
        for email_id, label in test_labels.items()
        if label is not None
    ]
    assert_same_rows(predictions_df.select("email_id", "label"), expected)
    assert all(row.prediction == (row.score > 0) for row in predictions_df.collect())
    assert load(out / "metrics").first().accuracy >= 0.8
    assert_same_rows(predictions_df.drop("label"), swapped_labels_df.drop("label"))


def test_hashed_svm_gives_same_score_for_identical_bigrams(spark, awkward_dir):
    emails = {email.email_id: email for email in read_rows(awkward_dir, "emails")}
    stop_words = brute_force.stop_words(awkward_dir)
    scores = {}
    rows = hashed_filters.hashed_svm_test_predictions(spark, awkward_dir).collect()
    for row in rows:
        email = emails[row.email_id]
        bigram_key = str(
            [
                brute_force.bigrams(field, stop_words)
                for field in (email.subject, email.message)
            ]
        )
        assert (
            np.isfinite(row.score)
            and scores.setdefault(bigram_key, row.score) == row.score
        )
    assert len(scores) < len(rows)
