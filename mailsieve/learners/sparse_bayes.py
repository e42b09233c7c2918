"""Naive Bayes on sparse hashed bigrams, where ``dims`` holds each row's active feature indices."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    lit,
    log,
)

from mailsieve.functions import vectors
from mailsieve.learners.base import Model
from mailsieve.learners.naive_bayes import (
    LABELS,
    BernoulliNaiveBayes,
    MultinomialNaiveBayes,
    NaiveBayes,
    log_prior,
    verdict,
)
from mailsieve.operators.hashed import CLASS_SIZE_DIM, HASHED_WIDTH, count_by_class
from mailsieve.operators.lookup import lookup
from mailsieve.operators.metrics import CONFUSION_COLUMNS, evaluate, with_metrics
from mailsieve.operators.ordering import key_span, running_totals
from mailsieve.runtime import checkpoint_to_shared_folder


def fit(train_df: DataFrame) -> dict[str, Model]:
    """Fit both naive Bayes models in one pass, keyed by learner name. Model size is bounded by the bucket count."""
    counts = count_by_class(train_df).toArrow()

    def build_model(name: str, count_col: str) -> Model:
        matrix = np.zeros((len(LABELS), HASHED_WIDTH + 1), np.int64)
        matrix[counts["label"].to_numpy(), counts["dim"].to_numpy()] = counts[
            count_col
        ].to_numpy()
        return Model(
            name,
            matrix[:, CLASS_SIZE_DIM].tolist(),
            matrix[:, :HASHED_WIDTH].astype(float).tolist(),
        )

    count_cols = {
        BernoulliNaiveBayes.name: "n_emails",
        MultinomialNaiveBayes.name: "occurrences",
    }
    return {
        name: build_model(name, count_col) for name, count_col in count_cols.items()
    }


def class_scores(
    spark: SparkSession, learner: NaiveBayes, model: Model
) -> list[Column]:
    """Return one log score column per class, summing the model weights over each row's ``dims``."""
    coefficients = learner.constants(spark, model)
    dims = (
        array_distinct("dims")
        if isinstance(learner, BernoulliNaiveBayes)
        else col("dims")
    )

    def score_class(label: int) -> Column:
        weights = vectors.constant(coefficients.weights[label])
        return aggregate(
            dims, lit(coefficients.biases[label]), lambda acc, dim: acc + weights[dim]
        )

    return [score_class(label) for label in LABELS]


def learning_curve(df: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Return holdout metrics for each batch, using the multinomial model trained through that batch.

    The per-batch models are running totals per dimension, so the input is scanned three times
    regardless of the number of batches. Cache ``df`` before calling.
    """
    train_filters = [f"is_train AND label = {label}" for label in LABELS]
    terms_df = df.select(
        "email_id", "batch_id", "label", "is_train", explode_outer("dims").alias("dim")
    )

    class_sizes = df.groupBy("batch_id").agg(
        *(
            expr(f"count_if({train_filters[label]}) AS rows_{label}")
            for label in LABELS
        ),
        *(
            expr(f"sum(if({train_filters[label]}, size(dims), 0)) AS terms_{label}")
            for label in LABELS
        ),
    )
    term_counts = (
        terms_df.dropna(subset="dim")
        .groupBy("dim", "batch_id")
        .agg(
            expr("bool_or(NOT is_train) AS is_needed"),
            *(
                expr(f"count_if({train_filters[label]}) AS count_{label}")
                for label in LABELS
            ),
        )
    )
    class_sizes = checkpoint_to_shared_folder(class_sizes)
    span = key_span(class_sizes, "batch_id")
    n_train = class_sizes.selectExpr("batch_id", "rows_0 + rows_1 AS n_train")
    class_sizes = running_totals(
        class_sizes, [], "batch_id", class_sizes.columns[1:], span
    )
    term_counts = running_totals(
        term_counts, ["dim"], "batch_id", ["count_0", "count_1"], span
    ).filter("is_needed")

    holdout_df = (
        lookup(
            terms_df.filter("NOT is_train"),
            checkpoint_to_shared_folder(term_counts),
            ["dim", "batch_id"],
        )
        .groupBy("email_id", "batch_id", "label", "is_train")
        .agg(
            count("dim").alias("n_terms"),
            *(
                F.sum(log(col(f"count_{label}") + alpha)).alias(f"log_counts_{label}")
                for label in LABELS
            ),
        )
    )
    scores = [
        log_prior(col(f"rows_{label}"), col("rows_0") + col("rows_1"))
        + coalesce(f"log_counts_{label}", lit(0.0))
        - col("n_terms") * log(col(f"terms_{label}") + alpha * HASHED_WIDTH)
        for label in LABELS
    ]
    scored_df = lookup(
        holdout_df, checkpoint_to_shared_folder(class_sizes), ["batch_id"]
    ).withColumn("prediction", verdict(*scores))
    confusion_counts = evaluate(scored_df, ["batch_id"]).select(
        "batch_id", *CONFUSION_COLUMNS
    )
    return with_metrics(
        n_train.join(confusion_counts, "batch_id", "left").fillna(
            0, list(CONFUSION_COLUMNS)
        )
    )
