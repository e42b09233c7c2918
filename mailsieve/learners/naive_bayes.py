"""Bernoulli and multinomial naive Bayes for binary classification (McCallum and Nigam, 1998).

A model consists of per-class sufficient statistics. These are additive, so the model is independent
of how the rows were batched, and the per-batch versions are cumulative sums computed without a loop.
"""

from abc import abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    lit,
    log,
    log1p,
    posexplode,
    transform,
    when,
)

from mailsieve.functions import vectors
from mailsieve.functions.binding import let
from mailsieve.learners.base import Learner, Model, has_positive_counts, has_shape
from mailsieve.operators.ordering import running_totals
from mailsieve.runtime import checkpoint_to_shared_folder

LABELS = (0, 1)

# Log scores within this tolerance are treated as a tie, which resolves to class 0.
TIE_TOLERANCE = 1e-9


def verdict(score_0: Column, score_1: Column) -> Column:
    """Return the class with the higher log score."""
    return (score_1 > score_0 + TIE_TOLERANCE).cast("int")


def log_prior(class_count: Column, total_count: Column) -> Column:
    """Return the unsmoothed log prior of a class, or -inf if the class has no training rows."""
    return when(class_count > 0, log(class_count / total_count)).otherwise(
        float("-inf")
    )


@dataclass(frozen=True, kw_only=True)
class NaiveBayes(Learner):
    """Base class for naive Bayes learners. ``alpha`` is the additive smoothing for feature probabilities."""

    alpha: float = 1.0

    def __post_init__(self):
        if self.alpha <= 0:
            raise ValueError("alpha must be above 0")

    @abstractmethod
    def evidence(self, feature: str) -> str:
        """Return the SQL expression for a feature value's contribution to its class total."""

    @abstractmethod
    def probabilities(self, label: int) -> Column:
        """Compute a class's smoothed feature probabilities from the model columns."""

    @abstractmethod
    def log_terms(self, probabilities: Column) -> tuple[Column, Column]:
        """Return the constant term and per-feature weights of a class's log-likelihood."""

    def untrained(self) -> Model:
        return Model(
            self.name, [0 for _ in LABELS], [[0.0] * self.width for _ in LABELS]
        )

    def update(self, model: Model, train_df: DataFrame) -> Model:
        return self._added(
            model, train_df.agg(*self._sums("true")).select(*self._as_model()).first()
        )

    def learn_in_order(
        self, df: DataFrame, initial_model: Model | None = None
    ) -> Iterator[tuple[int, Model]]:
        """Yield each batch id with the updated model, using a single aggregation for all batches."""
        model = initial_model or self.untrained()
        stats_df = (
            df.groupBy("batch_id")
            .agg(*self._sums("is_train"))
            .select("batch_id", *self._as_model())
        )
        for batch_stats in stats_df.orderBy("batch_id").toLocalIterator():
            model = self._added(model, batch_stats)
            yield batch_stats.batch_id, model

    def versions(self, df: DataFrame, run_cols: Sequence[str] = ()) -> DataFrame:
        """Return the model after each ``batch_id``, computed separately for each ``run_cols`` group."""
        stats_df = checkpoint_to_shared_folder(
            df.groupBy(*run_cols, "batch_id").agg(*self._sums("is_train"))
        )
        cumulative_df = running_totals(
            stats_df, run_cols, "batch_id", stats_df.columns[len(run_cols) + 1 :]
        )
        return checkpoint_to_shared_folder(
            cumulative_df.select(*run_cols, "batch_id", *self._as_model())
        )

    def can_resume(self) -> Column:
        """Check whether a saved model has valid statistics to resume training from."""
        return has_positive_counts(len(LABELS)) & has_shape(
            len(LABELS), self.width, low=0.0
        )

    def is_complete(self) -> Column:
        return self.can_resume()

    def coefficients(self) -> dict[str, Column]:
        counts = col("counts")
        base_scores, weights = zip(
            *(self.log_terms(self.probabilities(label)) for label in LABELS)
        )
        biases = [
            log_prior(counts[label], counts[0] + counts[1]) + base_scores[label]
            for label in LABELS
        ]
        return {"biases": array(*biases), "weights": array(*weights)}

    def decide(self, df: DataFrame) -> DataFrame:
        feature_exprs = [
            self.evidence(feature)
            for feature in vectors.element_exprs("features", self.width)
        ]

        def score_class(label: int) -> Column:
            weights = vectors.element_exprs(f"weights[{label}]", self.width)
            terms = (
                f"{value} * {weight}" for value, weight in zip(feature_exprs, weights)
            )
            return F.expr(" + ".join([f"biases[{label}]", *terms]))

        scored_df = df.withColumns(
            {f"score_{label}": score_class(label) for label in LABELS}
        )
        return scored_df.withColumn(
            "prediction", verdict(col("score_0"), col("score_1"))
        )

    def by_parameter(self, models_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return one row per model, ``class_no`` and ``dim``, with ``n_rows``, ``total`` and ``probability``."""
        return (
            models_df.select(
                "*",
                posexplode(array(*map(self.probabilities, LABELS))).alias(
                    "class_no", "of_class"
                ),
            )
            .select("*", posexplode("of_class").alias("dim", "probability"))
            .withColumns(
                {
                    "n_rows": F.expr("counts[class_no]"),
                    "total": F.expr("params[class_no][dim]"),
                }
            )
            .select(*keep_cols, "class_no", "dim", "n_rows", "total", "probability")
        )

    def _added(self, model: Model, batch_stats: Row) -> Model:
        counts = np.add(model.counts, batch_stats.counts)
        params = np.add(model.params, batch_stats.params)
        return Model(self.name, counts.tolist(), params.tolist())

    def _sums(self, train_filter: str) -> list[Column]:
        agg_exprs = []
        for label in LABELS:
            class_filter = f"{train_filter} AND label = {label}"
            agg_exprs.append(f"count_if({class_filter}) AS rows_{label}")
            for dim, feature in enumerate(
                vectors.element_exprs("features", self.width)
            ):
                sum_expr = (
                    f"sum({self.evidence(feature)}) FILTER (WHERE {class_filter})"
                )
                agg_exprs.append(f"coalesce({sum_expr}, 0D) AS total_{label}_{dim}")
        return [F.expr(expr) for expr in agg_exprs]

    def _as_model(self) -> list[Column]:
        totals = [
            vectors.array_of([f"total_{label}_{dim}" for dim in range(self.width)])
            for label in LABELS
        ]
        return [
            lit(self.name).alias("learner"),
            vectors.array_of([f"rows_{label}" for label in LABELS]).alias("counts"),
            array(*totals).alias("params"),
            lit(None).cast("double").alias("intercept"),
        ]


@dataclass(frozen=True, kw_only=True)
class BernoulliNaiveBayes(NaiveBayes):
    """Naive Bayes that treats values above ``threshold`` as present. Absent features also affect the score.

    Nearly every min-max scaled feature exceeds the default of 0, so prefer 0.5 for those.
    """

    name = "bnb"

    threshold: float = 0.0

    def evidence(self, feature: str) -> str:
        return f"if({feature} > double('{self.threshold!r}'), 1D, 0D)"

    def probabilities(self, label: int) -> Column:
        divisor = col("counts")[label] + 2 * self.alpha
        return transform(
            col("params")[label], lambda count: (count + self.alpha) / divisor
        )

    def log_terms(self, probabilities: Column) -> tuple[Column, Column]:
        all_absent_score = aggregate(
            probabilities, lit(0.0), lambda acc, prob: acc + log1p(-prob)
        )
        return all_absent_score, transform(
            probabilities, lambda prob: log(prob) - log1p(-prob)
        )

    def is_complete(self) -> Column:
        within_counts = F.expr(
            "array_min(zip_with(params, counts, (present, rows) -> array_max(present) <= rows))"
        )
        return self.can_resume() & within_counts


@dataclass(frozen=True, kw_only=True)
class MultinomialNaiveBayes(NaiveBayes):
    """Naive Bayes for count features, which may be fractional but must be non-negative."""

    name = "mnb"

    def evidence(self, feature: str) -> str:
        return feature

    def probabilities(self, label: int) -> Column:
        totals = col("params")[label]
        smoothed_sum = aggregate(
            totals, lit(float(self.alpha * self.width)), lambda acc, x: acc + x
        )
        return let(
            smoothed_sum,
            lambda divisor: transform(
                totals, lambda total: (total + self.alpha) / divisor
            ),
        )

    def log_terms(self, probabilities: Column) -> tuple[Column, Column]:
        return lit(0.0), transform(probabilities, lambda prob: log(prob))
