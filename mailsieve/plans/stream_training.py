"""Streaming training jobs: train on e-mail envelopes, or resume saved models on feature rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from mailsieve.learners import MultinomialNaiveBayes, NewtonSvm, learner_named
from mailsieve.learners.linear import LinearSvm
from mailsieve.learners.naive_bayes import NaiveBayes
from mailsieve.operators.featuriser import Featuriser, SavedFeaturiser
from mailsieve.sources.folders import Folder, output_folder
from mailsieve.sources.logs import log_path
from mailsieve.sources.streams import envelope_source
from mailsieve.sources.tables import (
    TRAIN_SPLIT,
    read_emails,
    read_stop_words,
    read_table,
    stream_table,
)
from mailsieve.streaming.ingest import RECORD_KEY
from mailsieve.streaming.resume import ResumeKMeans, ResumeLinearSvm, ResumeNaiveBayes
from mailsieve.streaming.training import TrainingJob

_WIDE_PREDICTIONS_SCHEMA = (
    "envelope_id bigint, row_no int, batch_id bigint, label int, held_out boolean, features array<double>,"
    " mnb int, sgd int, score double"
)


def stream_train(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    learner: str = "kmc",
    alpha: float | None = None,
    threshold: float | None = None,
    batch_size: int | None = None,
    source: str | None = None,
    featuriser_dir: str | None = None,
    follow: bool = False,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Train incrementally on streamed e-mails, evaluate on each batch's holdout set, and save the model.

    ``learner`` is bnb, mnb, sgd or kmc. ``alpha`` is the classifier's smoothing or regularisation
    parameter, and ``threshold`` is the binarisation threshold for bnb. Envelopes are read from the
    ``envelopes`` table, or from ``source``: a folder of envelope lines, or ``socket://host:port``.
    Features are refitted on each batch, unless ``featuriser_dir`` points to a featuriser saved by
    ``featurise_emails``. A run cannot be resumed with a different featuriser.

    Writes ``emails``, ``quarantine`` and ``features``, plus the learner's ``models``, ``metrics``
    and ``logs``. The log path includes ``alpha`` and the producer's ``batch_size``, so that
    reports can compare runs. Returns the features and prediction for every e-mail.
    """
    hyperparams = {
        name: value
        for name, value in (("alpha", alpha), ("threshold", threshold))
        if value is not None
    }
    estimator = learner_named(learner, **hyperparams)
    stop_words = read_stop_words(spark, data_dir)
    featuriser = (
        SavedFeaturiser(Folder(spark, featuriser_dir)) if featuriser_dir else None
    )
    # Each envelope from ``source`` is a complete batch, so no batch needs to stay open for more rows.
    open_batches = (0 if source else 1) if follow else None
    log_file = log_path(learner, batch_size, alpha)
    job = TrainingJob(
        output_folder(spark, out_dir),
        estimator,
        stop_words,
        open_batches,
        featuriser,
        log_file,
    )
    stream_df = envelope_source(spark, data_dir, source, files_per_trigger)
    scored_df = job.run(stream_df, follow).withColumn("held_out", ~col("is_train"))
    if isinstance(estimator, NaiveBayes):
        scored_df = scored_df.withColumn(
            "prediction", when(col("held_out"), col("prediction"))
        )
    score_cols = ["score"] if isinstance(estimator, LinearSvm) else []
    return scored_df.select(
        *RECORD_KEY, "label", "held_out", "features", "prediction", *score_cols
    )


def stream_train_kmeans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train k-means (k=2) on the streamed e-mails. Training rows report their assigned cluster."""
    return stream_train(spark, data_dir, out_dir, learner="kmc")


def stream_train_bernoulli_nb(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a Bernoulli naive Bayes classifier on the streamed e-mails and predict on the holdout set."""
    return stream_train(spark, data_dir, out_dir, learner="bnb")


def stream_train_multinomial_nb(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a multinomial naive Bayes classifier on the streamed e-mails and predict on the holdout set."""
    return stream_train(spark, data_dir, out_dir, learner="mnb")


def stream_train_linear_svm(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a linear SVM on the streamed e-mails, scoring each e-mail after training on its batch."""
    return stream_train(spark, data_dir, out_dir, learner="sgd")


def stream_train_with_saved_featuriser(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    source: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Train naive Bayes and a linear SVM on ``topic_envelopes``, using the same fixed feature space.

    The ``featuriser`` is fitted once, on the train split of ``topic_emails``, and loaded by later runs.
    The stream is not read until that split has e-mails. Otherwise equivalent to ``stream_train`` with
    ``featuriser_dir`` for both learners. Returns one prediction column per learner.
    """
    out_folder = output_folder(spark, out_dir)
    if not SavedFeaturiser.exists(out_folder / "featuriser"):
        train_df = read_emails(spark, data_dir, "topic_emails").filter(
            col("split_name") == TRAIN_SPLIT
        )
        if train_df.isEmpty():
            return spark.createDataFrame([], _WIDE_PREDICTIONS_SCHEMA)
        Featuriser(
            out_folder / "featuriser", read_stop_words(spark, data_dir)
        ).fit_transform(train_df, ["email_id"])
    featuriser = SavedFeaturiser(out_folder / "featuriser")
    nb_job, svm_job = (
        TrainingJob(out_folder, learner, featuriser.stop_words, featuriser=featuriser)
        for learner in (MultinomialNaiveBayes(), NewtonSvm())
    )
    scored_df = nb_job.run(
        envelope_source(spark, data_dir, source, files_per_trigger, "topic_envelopes")
    )
    svm_job.export()
    return svm_job.predict(scored_df.withColumnRenamed("prediction", "mnb")).selectExpr(
        *RECORD_KEY,
        "label",
        "NOT is_train AS held_out",
        "features",
        "mnb",
        "prediction AS sgd",
        "score",
    )


def stream_resume_naive_bayes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Resume training both saved naive Bayes models on streamed feature rows, applying each row once."""
    job = ResumeNaiveBayes(
        output_folder(spark, out_dir), read_table(spark, data_dir, "saved_models")
    )
    return job.run(
        stream_table(spark, data_dir, "feature_rows", files_per_trigger), follow
    )


def stream_resume_kmeans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Resume training the saved k-means model on streamed feature rows, applying each batch once."""
    saved_models = read_table(spark, data_dir, "saved_models")
    job = ResumeKMeans(
        output_folder(spark, out_dir), saved_models, open_batches=1 if follow else None
    )
    return job.run(
        stream_table(spark, data_dir, "feature_rows", files_per_trigger), follow
    )


def stream_resume_linear_svm(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Resume training the saved linear SVM on streamed feature rows, and return its weights after each batch.

    Each saved version retains its accumulated training state, so a small or imbalanced batch has little effect.
    """
    saved_models = read_table(spark, data_dir, "saved_models")
    job = ResumeLinearSvm(
        output_folder(spark, out_dir), saved_models, open_batches=1 if follow else None
    )
    return job.run(
        stream_table(spark, data_dir, "feature_rows", files_per_trigger), follow
    )
