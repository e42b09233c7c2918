"""Test k-means against worked examples and NumPy reference implementations."""

from collections import Counter

import numpy as np
from mailsieve.plans import clustering, stream_training
from tests.support import brute_force
from tests.support.brute_force import RunningMeanCentres, nearest_centre_indices
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows, write_tables

INITIAL_CENTRES = [[0.25] * 10, [0.75] * 10]


def make_features_df(spark, *points):
    return spark.createDataFrame(
        [(point,) for point in points], "features array<double>"
    )


def coordinates(centres: RunningMeanCentres) -> list[tuple]:
    return [
        (cluster, dim, centres.counts[cluster], value)
        for (cluster, dim), value in np.ndenumerate(centres.values)
    ]


def test_versions_and_centroid_files_match_numpy_reference(spark, data_dir, out):
    rows = brute_force.feature_rows(data_dir, need_label=False)
    centres = RunningMeanCentres(INITIAL_CENTRES)
    expected = []
    history_df = clustering.kmeans_state_by_batch(spark, data_dir, out.path)
    for batch_no, (batch_id, train, _) in enumerate(rows.batches(), start=1):
        centres.join(rows.features[train])
        expected += [(batch_id, *entry) for entry in coordinates(centres)]
        saved_centres = np.loadtxt(
            f"{out.path}/centroids/version=0/clusters/batch{batch_no}_kmeans.txt"
        )
        assert np.allclose(saved_centres, centres.values)
    assert_same_rows(history_df, expected)


def test_learning_curve_matches_numpy_reference(spark, data_dir):
    rows = brute_force.feature_rows(data_dir, need_label=True)
    centres = RunningMeanCentres(INITIAL_CENTRES)
    expected = []
    cluster_label_counts = np.zeros((2, 2))
    for batch_id, train, test in rows.batches():
        np.add.at(
            cluster_label_counts,
            (centres.join(rows.features[train]), rows.label[train].astype(int)),
            1,
        )
        clusters, labels = (
            nearest_centre_indices(rows.features[test], centres.values),
            rows.label[test],
        )
        majority_labels = cluster_label_counts.argmax(axis=1)[clusters]
        accuracies = [
            (predicted == labels).mean() if test.any() else None
            for predicted in (clusters, majority_labels)
        ]
        expected.append(
            (batch_id, *brute_force.confusion_counts(labels, clusters), *accuracies)
        )
    assert_same_rows(clustering.kmeans_learning_curve(spark, data_dir), expected)


def test_pca_clusters_match_numpy_reference(spark, data_dir):
    rows = brute_force.feature_rows(data_dir, need_label=False)
    centres = RunningMeanCentres([[-1, 0, 0], [1, 0, 0]])
    expected = []
    for _, train, test in rows.batches():
        if train.sum() >= 4:
            projected = brute_force.principal_components(
                rows.features[train], rows.features
            )
            centres.join(projected[train])
            clusters = nearest_centre_indices(projected[test], centres.values)
            expected += zip(
                rows.row_id[test], rows.batch_id[test], *projected[test].T, clusters
            )
    assert_same_rows(clustering.pca_kmeans_clusters(spark, data_dir), expected)


def test_converged_centres_match_numpy_reference(spark, data_dir):
    rows, centres, previous_clusters = (
        brute_force.feature_rows(data_dir, need_label=False),
        RunningMeanCentres(INITIAL_CENTRES),
        None,
    )
    for _ in range(100):
        centres = RunningMeanCentres(centres.values)
        clusters = centres.join(rows.features)
        if np.array_equal(clusters, previous_clusters):
            break
        previous_clusters = clusters
    spam_counts = Counter(clusters[rows.label == 1])
    expected = [
        (cluster, dim, n_rows, spam_counts[cluster], value)
        for cluster, dim, n_rows, value in coordinates(centres)
    ]
    assert_same_rows(clustering.kmeans_until_converged(spark, data_dir), expected)


def test_empty_clusters_keep_initial_centres(spark, empty_dir):
    expected = [
        (cluster, dim, 0, 0, value)
        for cluster, dim, _, value in coordinates(RunningMeanCentres(INITIAL_CENTRES))
    ]
    assert_same_rows(clustering.kmeans_until_converged(spark, empty_dir), expected)


def test_resumed_model_matches_numpy_reference(spark, data_dir):
    base_model = max(
        (
            model
            for model in read_rows(data_dir, "saved_models")
            if model.learner == "kmc"
            and len(model.counts or []) == 2
            and all(model.counts)
            if np.shape(model.params) == (2, 10)
            and np.isfinite(np.array(model.params, float)).all()
        ),
        key=lambda model: model.model_id,
    )
    rows = brute_force.feature_rows(data_dir, need_label=False)
    centres = RunningMeanCentres(base_model.params, base_model.counts)
    for _, train, _ in rows.batches():
        centres.join(rows.features[train])
    expected = [
        (cluster, dim, base_model.model_id, n_rows, value)
        for cluster, dim, n_rows, value in coordinates(centres)
    ]
    assert_same_rows(stream_training.stream_resume_kmeans(spark, data_dir), expected)


def test_seeds_are_distinct_first_batch_rows_and_deterministic(spark, sample_dir):
    rows = brute_force.feature_rows(sample_dir, need_label=False)
    in_first_batch = rows.batch_id == rows.batch_id.min()
    seeds = clustering.kmeans_seed_centres(spark, sample_dir).collect()

    centres = np.array(
        [
            rows.features[in_first_batch & (rows.row_id == seed.row_id)][0]
            for seed in seeds
        ]
    )
    points_by_cluster = [
        rows.features[in_first_batch][
            nearest_centre_indices(rows.features[in_first_batch], centres) == cluster
        ]
        for cluster in (0, 1)
    ]
    expected = [
        (
            n,
            in_first_batch.sum(),
            seeds[n].row_id,
            centres[n].tolist(),
            len(points),
            ((points - centres[n]) ** 2).sum(),
        )
        for n, points in enumerate(points_by_cluster)
    ]
    assert seeds[0].centre != seeds[1].centre
    assert_same_rows(seeds, expected)
    assert_same_rows(clustering.kmeans_seed_centres(spark, sample_dir), expected)


def test_identical_candidates_produce_single_seed(spark, tmp_path):
    rows = [
        (1, 0, 1.0, None),
        *[(2, 1, None, [0.5] * 10)] * 2,
        (3, 1, 0.0, [0.5] * 10),
        (4, 2, 0.0, [1.0] * 10),
    ]
    seeds_df = clustering.kmeans_seed_centres(
        spark, write_tables(tmp_path, feature_rows=rows)
    )
    assert_same_rows(seeds_df.drop("row_id"), [(0, 2, [0.5] * 10, 2, 0.0)])
