"""Jobs that train classifiers on the precomputed feature table.

Rows are split 80/20 into training and holdout sets. Holdout rows are scored by the model as of the
end of their batch and are never used for training. Jobs write model versions to ``models`` or
learning curves to ``metrics``.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, posexplode

from mailsieve.learners import (
    BernoulliNaiveBayes,
    MultinomialNaiveBayes,
    NewtonSvm,
    SubgradientSvm,
)
from mailsieve.learners.linear import PENALTY
from mailsieve.operators.feature_rows import rejection_reason, prepare_feature_rows
from mailsieve.operators.metrics import CONFUSION_COLUMNS, METRICS, evaluate
from mailsieve.runtime import (
    cached,
    coalesce_small_partitions,
    create_small_dataframe,
    stored_by_batch,
    run_concurrently,
)
from mailsieve.sources.folders import output_folder
from mailsieve.sources.models import ModelStore, save_versions
from mailsieve.sources.tables import read_table
from mailsieve.sources.versioned import save


def bernoulli_nb_state_by_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    alpha: float = 1.0,
    threshold: float = 0.0,
) -> DataFrame:
    """Train Bernoulli naive Bayes incrementally and return the feature counts after each batch."""
    learner = BernoulliNaiveBayes(alpha=alpha, threshold=threshold)
    models = save_versions(
        learner.versions(_read_labelled_rows(spark, data_dir)),
        output_folder(spark, out_dir) / "models",
    )
    return learner.by_parameter(models, ["batch_id"]).selectExpr(
        "batch_id",
        "class_no",
        "dim",
        "n_rows",
        "bigint(total) AS n_present",
        "probability",
    )


def multinomial_nb_state_by_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    alpha: float = 1.0,
) -> DataFrame:
    """Train multinomial naive Bayes incrementally and return the feature totals after each batch.

    Invalid rows, such as those with negative features, are written to ``quarantine``.
    """
    out_path = output_folder(spark, out_dir)
    learner = MultinomialNaiveBayes(alpha=alpha)
    validated = read_table(spark, data_dir, "feature_rows").withColumn(
        "reason", rejection_reason(need_label=True)
    )
    models, _ = run_concurrently(
        spark,
        lambda: save_versions(
            learner.versions(_read_labelled_rows(spark, data_dir)), out_path / "models"
        ),
        lambda: save(
            validated.dropna(subset="reason").dropDuplicates(["row_id"]),
            out_path / "quarantine",
        ),
    )
    return learner.by_parameter(models, ["batch_id"])


def linear_svm_state_by_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    alpha: float = PENALTY,
    steps: int = 5,
    rate: float = 0.5,
) -> DataFrame:
    """Train a linear SVM with a fixed number of subgradient steps per batch and return each version's weights."""
    learner = SubgradientSvm(alpha=alpha, steps=steps, rate=rate)
    with stored_by_batch(_read_labelled_rows(spark, data_dir)) as df:
        train_counts = df.groupBy("batch_id").agg(count_if("is_train").alias("n_train"))
        models = save_versions(
            learner.versions(df).join(train_counts, "batch_id"),
            output_folder(spark, out_dir) / "models",
        )
    weights = models.select("*", posexplode(col("params")[0]).alias("dim", "weight"))
    return weights.select("batch_id", "dim", "n_train", "weight", "intercept")


def bernoulli_nb_learning_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    thresholds: Sequence[float] = (0.0, 0.5),
) -> DataFrame:
    """Evaluate Bernoulli naive Bayes on each batch's holdout set, for each binarisation threshold."""

    def compute_curve(df: DataFrame, threshold: float) -> DataFrame:
        metrics = BernoulliNaiveBayes(threshold=threshold).learning_curve(df)
        return metrics.select(
            lit(float(threshold)).alias("threshold"),
            "batch_id",
            *CONFUSION_COLUMNS,
            *METRICS,
        )

    with cached(_read_labelled_rows(spark, data_dir)) as df:
        curves = run_concurrently(
            spark, *(partial(compute_curve, df, threshold) for threshold in thresholds)
        )
        return save(
            reduce(DataFrame.union, curves), output_folder(spark, out_dir) / "metrics"
        )


def multinomial_nb_learning_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    alpha: float = 1.0,
) -> DataFrame:
    """Evaluate multinomial naive Bayes on each batch's holdout set."""
    with cached(_read_labelled_rows(spark, data_dir)) as df:
        curve = MultinomialNaiveBayes(alpha=alpha).learning_curve(df)
        saved_curve = save(curve, output_folder(spark, out_dir) / "metrics")
    return saved_curve.select("batch_id", "n_train", *CONFUSION_COLUMNS, *METRICS)


def linear_svm_learning_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    alphas: Sequence[float] = (PENALTY, 0.5),
) -> DataFrame:
    """Return a linear SVM's weights and holdout metrics per batch, for each regularisation strength."""

    def compute_curve(df: DataFrame, alpha: float) -> DataFrame:
        learner = NewtonSvm(alpha=alpha)
        models = learner.versions(df)
        metrics = evaluate(
            learner.predict_each(df, models, ["batch_id"]), ["batch_id"]
        ).join(models, "batch_id")
        return metrics.withColumns(
            {"alpha": lit(float(alpha)), "weights": col("params")[0]}
        )

    output_cols = [
        "alpha",
        "batch_id",
        "n_train",
        "n_test",
        "weights",
        "intercept",
        *CONFUSION_COLUMNS,
    ]
    with stored_by_batch(_read_labelled_rows(spark, data_dir)) as df:
        curves = reduce(
            DataFrame.union,
            run_concurrently(
                spark, *(partial(compute_curve, df, alpha) for alpha in alphas)
            ),
        )
        return save(
            curves.select(*output_cols, *METRICS),
            output_folder(spark, out_dir) / "metrics",
        ).select(*output_cols)


def linear_svm_until_converged(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    alpha: float = PENALTY,
) -> DataFrame:
    """Fit a linear SVM on all labelled rows, as a baseline for single-pass training.

    There is no holdout set. If either class is missing, no model is saved and the result is empty.
    """
    records = []
    with cached(_read_labelled_rows(spark, data_dir).select("label", "features")) as df:
        n_rows, n_spam = df.selectExpr("count(*)", "count_if(label = 1)").first()
        if 0 < n_spam < n_rows:
            result = NewtonSvm(alpha=alpha).fit(coalesce_small_partitions(df, n_rows))
            ModelStore(output_folder(spark, out_dir) / "models").save(result.model)
            weights = result.model.params[0]
            intercept = result.model.intercept
            records.append(
                {
                    "n_rows": result.n_rows,
                    "weights": weights,
                    "intercept": intercept,
                    "objective": result.objective,
                }
            )
    return create_small_dataframe(
        spark,
        records,
        "n_rows bigint, weights array<double>, intercept double, objective double",
    )


def _read_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_feature_rows(
        read_table(spark, data_dir, "feature_rows"), need_label=True
    ).drop("row_id")
