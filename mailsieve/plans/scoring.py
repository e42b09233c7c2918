"""Scoring jobs for saved models. Incomplete models are skipped; the result is empty if no model is available."""

from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType

from mailsieve.functions import vectors
from mailsieve.learners import (
    BernoulliNaiveBayes,
    KMeans,
    Learner,
    MultinomialNaiveBayes,
    NewtonSvm,
)
from mailsieve.operators.feature_rows import prepare_feature_rows, valid
from mailsieve.operators.metrics import CONFUSION_COLUMNS, METRICS, evaluate
from mailsieve.sources.folders import output_folder
from mailsieve.sources.models import complete_models, get_latest_model
from mailsieve.sources.tables import read_stop_words, read_table, stream_table
from mailsieve.streaming.filtering import EmailScoring

# Maximum number of saved models evaluated in one scan of the feature rows.
MODELS_PER_SCAN = 256


def predict_bernoulli_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the feature rows with the latest saved Bernoulli naive Bayes model."""
    return _predict(
        spark, data_dir, BernoulliNaiveBayes(), ["score_0", "score_1", "prediction"]
    )


def predict_multinomial_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the feature rows with the latest saved multinomial naive Bayes model."""
    return _predict(
        spark, data_dir, MultinomialNaiveBayes(), ["score_0", "score_1", "prediction"]
    )


def predict_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the feature rows with the latest saved linear model."""
    return _predict(spark, data_dir, NewtonSvm(), ["score", "prediction"])


def assign_nearest_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feature row to the nearest cluster centre of the latest saved k-means model."""
    assignments_df = _predict(
        spark, data_dir, KMeans(), ["prediction", "squared_distance"]
    )
    return assignments_df.withColumnRenamed("prediction", "cluster_no")


def evaluate_saved_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved version of the linear model on every batch of labelled feature rows.

    Models are embedded in the query plan as literals, at most ``MODELS_PER_SCAN`` per scan.
    Confusion counts are partially aggregated before the shuffle.
    """
    learner = NewtonSvm()
    features_df = prepare_feature_rows(
        read_table(spark, data_dir, "feature_rows"), need_label=True
    ).drop("is_train")
    models_df = complete_models(
        read_table(spark, data_dir, "saved_models"), learner
    ).withColumns(learner.coefficients())
    models_df = models_df.select("model_id", "weights", "bias")

    def score_with_models(models: tuple) -> DataFrame:
        literals = array(
            *(
                struct(lit(m.model_id), vectors.constant(m.weights), lit(m.bias))
                for m in models
            )
        )
        return learner.decide(
            features_df.select("*", inline(literals.cast(ArrayType(models_df.schema))))
        )

    scored_dfs = [
        score_with_models(chunk)
        for chunk in batched(models_df.toLocalIterator(), MODELS_PER_SCAN)
    ] or [score_with_models(())]
    metrics_df = evaluate(reduce(DataFrame.union, scored_dfs), ["model_id", "batch_id"])
    return metrics_df.select("model_id", "batch_id", *CONFUSION_COLUMNS, *METRICS)


def stream_score_emails(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Score incoming e-mails with the saved bigram vectors and the latest saved linear model."""
    job = EmailScoring(
        output_folder(spark, out_dir),
        read_table(spark, data_dir, "saved_models"),
        read_table(spark, data_dir, "bigram_vectors"),
        read_stop_words(spark, data_dir),
    )
    return job.run(stream_table(spark, data_dir, "emails", files_per_trigger), follow)


def _predict(
    spark: SparkSession, data_dir: str, learner: Learner, output_cols: list[str]
) -> DataFrame:
    """Score the feature rows with the learner's latest saved model.

    Duplicate rows get identical scores, so deduplication runs after scoring, when rows are narrow.
    """
    features_df = valid(read_table(spark, data_dir, "feature_rows"), need_label=False)
    latest = get_latest_model(read_table(spark, data_dir, "saved_models"), learner)
    model_id, model = latest or (None, learner.untrained())
    scored_df = learner.predict(
        features_df if latest else features_df.limit(0), model
    ).select("row_id", *output_cols)
    deduped_df = scored_df.dropDuplicates(["row_id"])
    return deduped_df.select(
        "row_id", lit(model_id).cast("bigint").alias("model_id"), *output_cols
    )
