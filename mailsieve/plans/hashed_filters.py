"""Spam classifiers that use feature hashing on raw text bigrams, so no feature extractor needs fitting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailsieve.functions.hashing import is_train, quick_bucket
from mailsieve.functions.labels import decode_label
from mailsieve.learners import (
    BernoulliNaiveBayes,
    MultinomialNaiveBayes,
    sparse_bayes,
    sparse_svm,
)
from mailsieve.learners.linear import PENALTY
from mailsieve.learners.naive_bayes import NaiveBayes, verdict
from mailsieve.operators.emails import filter_labelled, filter_unlabelled
from mailsieve.operators.hashed import HASHED_WIDTH, hash_emails
from mailsieve.operators.metrics import CONFUSION_COLUMNS, evaluate, evaluate_variants
from mailsieve.runtime import cached
from mailsieve.sources.folders import output_folder
from mailsieve.sources.models import ModelStore
from mailsieve.sources.tables import SPLITS, read_emails, read_stop_words, stream_table
from mailsieve.sources.versioned import save
from mailsieve.streaming.filtering import HashedCounts


def hashed_nb_learning_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    alpha: float = 1.0,
) -> DataFrame:
    """Evaluate incremental multinomial naive Bayes on each batch's holdout set and write ``metrics``."""
    emails = filter_labelled(read_emails(spark, data_dir)).withColumn(
        "is_train", is_train("email_id")
    )
    hashed = hash_emails(
        emails,
        read_stop_words(spark, data_dir),
        ["email_id", "batch_id", "label", "is_train"],
    )
    with cached(hashed):
        curve = save(
            sparse_bayes.learning_curve(hashed, alpha),
            output_folder(spark, out_dir) / "metrics",
        )
    return curve.select(
        "batch_id", "n_train", "n_test", *CONFUSION_COLUMNS, "accuracy", "f1"
    )


def hashed_bernoulli_test_predictions(
    spark: SparkSession, data_dir: str, *, alpha: float = 1.0
) -> DataFrame:
    """Train Bernoulli naive Bayes on the train split and classify the test split."""
    train, test = _read_splits(spark, data_dir)
    learner = BernoulliNaiveBayes(width=HASHED_WIDTH, alpha=alpha)
    return _train_and_classify(
        learner, train, test, read_stop_words(spark, data_dir), ["email_id", "label"]
    )


def classify_unlabelled_emails(
    spark: SparkSession, data_dir: str, *, alpha: float = 1.0
) -> DataFrame:
    """Classify e-mails with a missing or invalid label, using naive Bayes trained on the labelled ones."""
    emails = read_emails(spark, data_dir)
    learner = MultinomialNaiveBayes(width=HASHED_WIDTH, alpha=alpha)
    scored = _train_and_classify(
        learner,
        filter_labelled(emails),
        filter_unlabelled(emails),
        read_stop_words(spark, data_dir),
        ["email_id"],
    )
    return scored.select(
        "email_id",
        col("score_0").alias("score_ham"),
        col("score_1").alias("score_spam"),
        decode_label(col("prediction")).alias("verdict"),
    )


def nb_alpha_sweep(
    spark: SparkSession, data_dir: str, *, alphas: Sequence[float] = (0.5, 1.0)
) -> DataFrame:
    """Compare smoothing values for Bernoulli and multinomial naive Bayes on the test split.

    Smoothing does not change the counts, so each split is read once for all the variants.
    """
    stop_words = read_stop_words(spark, data_dir)
    train, test = (
        hash_emails(split, stop_words, ["label"])
        for split in _read_splits(spark, data_dir)
    )
    models = sparse_bayes.fit(train)
    variants = [
        (
            {"model": learner_cls.name, "alpha": float(alpha)},
            verdict(
                *sparse_bayes.class_scores(
                    spark,
                    learner_cls(width=HASHED_WIDTH, alpha=alpha),
                    models[learner_cls.name],
                )
            ),
        )
        for learner_cls in (BernoulliNaiveBayes, MultinomialNaiveBayes)
        for alpha in alphas
    ]
    return evaluate_variants(test, variants).select(
        "model", "alpha", *CONFUSION_COLUMNS, "accuracy"
    )


def hashed_svm_test_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    alpha: float = PENALTY,
) -> DataFrame:
    """Train a linear SVM on the train split and classify the test split.

    Writes the model to ``models``, along with the ``predictions`` and ``metrics`` tables.
    """
    out_path = output_folder(spark, out_dir)
    stop_words = read_stop_words(spark, data_dir)
    keep_cols = ["email_id", "label"]
    train, test = (
        hash_emails(split, stop_words, keep_cols, quick_bucket)
        for split in _read_splits(spark, data_dir)
    )
    model = sparse_svm.fit(train, alpha)
    ModelStore(out_path / "models").save(model)
    scored = test.select("email_id", "label", sparse_svm.score(model).alias("score"))
    predictions = save(
        scored.withColumn("prediction", (col("score") > 0).cast("int")),
        out_path / "predictions",
    )
    save(evaluate(predictions), out_path / "metrics")
    return predictions


def stream_merge_hashed_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    follow: bool = False,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Incrementally update the counts for both naive Bayes models from a stream of labelled e-mails."""
    job = HashedCounts(output_folder(spark, out_dir), read_stop_words(spark, data_dir))
    return job.run(stream_table(spark, data_dir, "emails", files_per_trigger), follow)


def _read_splits(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    emails = filter_labelled(read_emails(spark, data_dir))
    return [emails.filter(col("split_name") == split) for split in SPLITS]


def _train_and_classify(
    learner: NaiveBayes,
    train: DataFrame,
    emails: DataFrame,
    stop_words: list[str],
    keep_cols: list[str],
) -> DataFrame:
    """Return class scores and predictions for ``emails``, or no rows if either class is missing from ``train``."""
    model = sparse_bayes.fit(hash_emails(train, stop_words, ["label"]))[learner.name]
    score_0, score_1 = sparse_bayes.class_scores(emails.sparkSession, learner, model)
    return (
        hash_emails(
            emails if all(model.counts) else emails.limit(0), stop_words, keep_cols
        )
        .select(*keep_cols, score_0.alias("score_0"), score_1.alias("score_1"))
        .withColumn("prediction", verdict(col("score_0"), col("score_1")))
    )
