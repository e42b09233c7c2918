"""Evaluate predictions against labels. Class 1 (spam) is the positive class."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from mailsieve.operators.ordering import running_totals
from mailsieve.runtime import checkpoint_to_shared_folder

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")

# Per-batch metrics, in log file column order.
METRICS = ("r2", "accuracy", "precision", "recall", "f1")

_OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def evaluate(predictions: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_train``, ``n_test``, the confusion counts and the five metrics for each group.

    Rows where ``is_train`` is true are counted but not evaluated. Without that column, all rows are evaluated.
    """
    train_condition = "is_train" if "is_train" in predictions.columns else "false"
    n_train = expr(f"count_if({train_condition}) AS n_train")
    return with_metrics(
        predictions.groupBy(*group_columns).agg(
            n_train, *_confusion_counts("prediction", f"NOT {train_condition}")
        )
    )


def evaluate_variants(
    df: DataFrame, variants: Sequence[tuple[Mapping[str, object], Column]]
) -> DataFrame:
    """Evaluate several model variants in one pass. Each variant is a (settings, prediction column) pair."""
    predictions = {
        f"prediction_{index}": prediction
        for index, (_, prediction) in enumerate(variants)
    }
    results = [
        struct(
            *(lit(value).alias(name) for name, value in settings.items()),
            *_confusion_counts(prediction),
        )
        for (settings, _), prediction in zip(variants, predictions)
    ]
    counts = df.withColumns(predictions).agg(array(*results).alias("results"))
    return with_metrics(counts.select(inline("results")))


def majority_label_accuracy(assignments: DataFrame) -> DataFrame:
    """Compute per-batch ``mapped_accuracy`` by mapping each of the two clusters to its majority label.

    ``prediction`` is a row's cluster. The majority label is taken over the training rows of the
    current and all earlier batches; ties resolve to 0.
    """
    train_counts = _confusion_counts("prediction", "is_train", prefix="joined_")
    counts = checkpoint_to_shared_folder(
        assignments.groupBy("batch_id").agg(
            *_confusion_counts("prediction", "NOT is_train"), *train_counts
        )
    )
    n_correct = "if(joined_tp > joined_fp, tp, fp) + if(joined_fn > joined_tn, fn, tn)"
    return running_totals(
        counts, [], "batch_id", [f"joined_{name}" for name in CONFUSION_COLUMNS]
    ).selectExpr(
        "batch_id", f"try_divide({n_correct}, tp + fp + fn + tn) AS mapped_accuracy"
    )


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add ``n_test`` and the five metrics to rows of confusion counts.

    Precision and recall are 0 when their denominator is 0, and f1 is null without a true positive. r2
    is the coefficient of determination of the 0/1 predictions. With a single true class it is 1 if
    all predictions are correct and 0 otherwise, and it is null for fewer than two rows.
    """
    return counts.selectExpr("*", "tp + fp + fn + tn AS n_test").selectExpr(
        "*",
        """CASE WHEN n_test < 2 THEN NULL
                WHEN tp + fn = 0 OR fp + tn = 0 THEN if(fp + fn = 0, 1D, 0D)
                ELSE 1 - double(fp + fn) * n_test / (double(tp + fn) * (fp + tn))
           END AS r2""",
        "try_divide(tp + tn, n_test) AS accuracy",
        "coalesce(try_divide(tp, tp + fp), 0D) AS precision",
        "coalesce(try_divide(tp, tp + fn), 0D) AS recall",
        "CASE WHEN tp > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1",
    )


def _confusion_counts(
    prediction_column: str, condition: str = "true", prefix: str = ""
) -> list[Column]:
    return [
        expr(
            f"count_if({condition} AND label = {label} AND {prediction_column} = {predicted}) AS {prefix}{name}"
        )
        for name, (label, predicted) in _OUTCOMES.items()
    ]
