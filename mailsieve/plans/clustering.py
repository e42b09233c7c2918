"""Jobs that run k-means with two clusters on the precomputed feature table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from mailsieve.functions.hashing import SEED
from mailsieve.learners import KMeans
from mailsieve.operators import pca
from mailsieve.operators.feature_rows import FEATURE_WIDTH, prepare_feature_rows, valid
from mailsieve.operators.metrics import (
    CONFUSION_COLUMNS,
    evaluate,
    majority_label_accuracy,
)
from mailsieve.runtime import (
    cached,
    checkpoint_to_shared_folder,
    coalesce_small_partitions,
    create_small_dataframe,
    stored_by_batch,
)
from mailsieve.sources.folders import output_folder
from mailsieve.sources.logs import write_centroids
from mailsieve.sources.models import save_versions
from mailsieve.sources.tables import read_table
from mailsieve.sources.versioned import VersionedTable, save

# Fixed initial centroids keep runs comparable: one pair for scaled features, one for PCA projections.
INITIAL_CENTROIDS = ([0.25] * FEATURE_WIDTH, [0.75] * FEATURE_WIDTH)
INITIAL_PCA_CENTROIDS = ([-1.0, 0.0, 0.0], [1.0, 0.0, 0.0])


def kmeans_state_by_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run one mini-batch k-means update per batch and return the history of both centroids.

    Writes each model version to ``models`` and exports it as a text file under ``centroids``.
    """
    out_path = output_folder(spark, out_dir)
    learner = KMeans(start=INITIAL_CENTROIDS)
    with stored_by_batch(
        _read_feature_rows(spark, data_dir).drop("row_id", "label")
    ) as df:
        models = save_versions(learner.versions(df), out_path / "models")
    with VersionedTable(out_path / "centroids").new_version() as staging_dir:
        write_centroids(models, staging_dir)
    return learner.by_coordinate(models, ["batch_id"])


def kmeans_learning_curve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the clusters against the spam/ham labels on each batch's holdout set and write ``metrics``.

    ``accuracy`` treats the cluster ID as the predicted label, although cluster IDs are arbitrary.
    ``mapped_accuracy`` maps each cluster to the majority label of the rows assigned to it so far.
    """
    learner = KMeans(start=INITIAL_CENTROIDS)
    with stored_by_batch(
        _read_feature_rows(spark, data_dir, need_label=True).drop("row_id")
    ) as df:
        assignments = learner.predict_each(df, learner.versions(df), ["batch_id"])
        curve = evaluate(assignments, ["batch_id"]).join(
            majority_label_accuracy(assignments), "batch_id"
        )
        saved_curve = save(curve, output_folder(spark, out_dir) / "metrics")
    return saved_curve.select(
        "batch_id", *CONFUSION_COLUMNS, "accuracy", "mapped_accuracy"
    )


def pca_kmeans_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run incremental k-means on each batch's top three principal components.

    Returns the holdout rows with their projections and assigned clusters, and writes them to ``clusters``.
    """
    learner = KMeans(width=pca.COMPONENTS, start=INITIAL_PCA_CENTROIDS)
    with (
        cached(_read_feature_rows(spark, data_dir).drop("label")) as df,
        stored_by_batch(
            pca.project_per_group(df, ["batch_id"], FEATURE_WIDTH)
        ) as projected,
    ):
        holdout = learner.predict_each(
            projected.filter("NOT is_train"), learner.versions(projected), ["batch_id"]
        )
        clusters = holdout.select(
            "row_id",
            "batch_id",
            *pca.as_columns(),
            col("prediction").alias("cluster_no"),
        )
        return save(clusters, output_folder(spark, out_dir) / "clusters")


def kmeans_seed_centres(
    spark: SparkSession, data_dir: str, *, clusters: int = 2, seed: int = SEED
) -> DataFrame:
    """Sample well-separated initial centroids from the first batch, with each cluster's size and cost."""
    feature_rows = read_table(spark, data_dir, "feature_rows")
    first_batch_id = (
        valid(feature_rows, need_label=False).agg(F.min("batch_id")).first()[0]
    )
    df = prepare_feature_rows(
        feature_rows.filter(col("batch_id") == first_batch_id), need_label=False
    ).select("row_id", "features")
    with cached(df) as candidates:
        sampled_rows = KMeans(clusters=clusters, seed=seed).draw_centres(candidates)
        learner = KMeans(
            clusters=clusters, start=[row.features for row in sampled_rows]
        )
        cluster_stats = (
            learner.predict(candidates, learner.untrained())
            .groupBy(col("prediction").alias("cluster_no"))
            .agg(count("*").alias("n_rows"), F.sum("squared_distance").alias("cost"))
            .collect()
        )
    n_candidates = sum(cluster.n_rows for cluster in cluster_stats)
    centroids = [
        {
            **cluster.asDict(),
            "n_candidates": n_candidates,
            "row_id": row.row_id,
            "centre": row.features,
        }
        for cluster, row in zip(sorted(cluster_stats), sampled_rows)
    ]
    schema = "cluster_no int, n_candidates bigint, row_id bigint, centre array<double>, n_rows bigint, cost double"
    return create_small_dataframe(spark, centroids, schema)


def kmeans_until_converged(
    spark: SparkSession, data_dir: str, *, max_passes: int = 100
) -> DataFrame:
    """Run k-means on all rows until convergence, as a baseline for single-pass training."""
    learner = KMeans(start=INITIAL_CENTROIDS)
    with cached(_read_feature_rows(spark, data_dir).select("label", "features")) as df:
        model = learner.settle(coalesce_small_partitions(df, df.count()), max_passes)
        assignments = learner.assign(df, model.joined, "cluster_no")
        spam_counts = assignments.groupBy("cluster_no").agg(
            F.sum("label").alias("n_spam")
        )
        centroids = learner.by_coordinate(model.to_frame(spark), []).join(
            checkpoint_to_shared_folder(spam_counts), "cluster_no", "left"
        )
    return centroids.fillna(0, "n_spam").select(
        "cluster_no", "dim", "n_rows", "n_spam", "centre"
    )


def _read_feature_rows(
    spark: SparkSession, data_dir: str, need_label: bool = False
) -> DataFrame:
    return prepare_feature_rows(read_table(spark, data_dir, "feature_rows"), need_label)
