"""Linear classifiers with hinge loss.

All solvers minimise the same objective, the mean of ``max(0, 1 - y * score)`` plus ``alpha / 2``
times the squared norm of the weights, where y is -1 for ham and +1 for spam. The intercept is not
regularised. Per-row updates would limit a batch to one task, so each step uses only aggregates.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from mailsieve.functions import numbers, vectors
from mailsieve.functions.binding import optimizer_barrier
from mailsieve.learners import newton
from mailsieve.learners.base import Learner, Model, has_shape, iter_training_counts
from mailsieve.runtime import LEAST_ROWS_PER_TASK, coalesce_small_partitions

PENALTY = 0.0001

# Maximum number of training rows and batches that a single task processes sequentially.
STRETCH_ROWS = 200_000
STRETCH_BATCHES = 2_000


@dataclass(frozen=True, kw_only=True)
class LinearSvm(Learner):
    """Base linear SVM with L2 regularisation strength ``alpha``. Scores above ``cut_off`` are classified as spam."""

    name = "sgd"

    alpha: float = PENALTY
    cut_off: float = 0.0

    def __post_init__(self):
        if self.alpha <= 0:
            raise ValueError("alpha must be above 0")

    def untrained(self) -> Model:
        return self._as_model(np.zeros(self.width + 1))

    def is_complete(self) -> Column:
        return has_shape(1, self.width) & numbers.is_finite(col("intercept"))

    def coefficients(self) -> dict[str, Column]:
        return {"weights": col("params")[0], "bias": col("intercept")}

    def decide(self, df: DataFrame) -> DataFrame:
        scored_df = df.withColumn(
            "score", vectors.dot("features", "weights", self.width) + col("bias")
        )
        return scored_df.withColumn(
            "prediction", (col("score") > self.cut_off).cast("int")
        )

    def _as_model(self, params: np.ndarray, **state) -> Model:
        """Build a model from a parameter vector: the weights followed by the intercept."""
        return Model(
            self.name, None, [params[:-1].tolist()], float(params[-1]), **state
        )

    def _as_point(self, model: Model) -> np.ndarray:
        return np.append(model.params[0], model.intercept)

    def _signed(self, train_df: DataFrame, *keep_cols: str) -> DataFrame:
        """Append a constant 1 to the features and multiply by y. The dot product with the parameters is the margin."""
        exprs = [
            f"(2D * label - 1) * {expr}"
            for expr in [*vectors.element_exprs("features", self.width), "1"]
        ]
        return train_df.select(*keep_cols, vectors.array_of(exprs).alias("signed"))


@dataclass(frozen=True, kw_only=True)
class SubgradientSvm(LinearSvm):
    """Linear SVM that runs ``steps`` iterations of mean subgradient descent per batch with learning rate ``rate``."""

    steps: int = 5
    rate: float = 0.5

    def update(self, model: Model, train_df: DataFrame) -> Model:
        signed = self._signed(train_df)
        params = self._as_point(model)
        n_rows = 0
        agg_exprs = [
            count("*"),
            vectors.total("signed", self.width + 1, weight="if(margin <= 1, 1D, 0D)"),
        ]
        for _ in range(self.steps):
            n_rows, neg_grad_sum = (
                _with_margins(signed, margin=params).agg(*agg_exprs).first()
            )
            if n_rows == 0:
                break
            params = (
                1 - self.rate * newton.penalties(params, self.alpha)
            ) * params + self.rate / n_rows * np.array(neg_grad_sum)
        return self._as_model(params, rows_seen=model.rows_seen + n_rows)


@dataclass(frozen=True)
class FitResult:
    """A fitted model, its ``objective`` on ``n_rows`` rows, and a guaranteed lower bound on the optimal objective."""

    model: Model
    n_rows: int
    objective: float
    lower_bound: float


@dataclass(frozen=True, kw_only=True)
class NewtonSvm(LinearSvm):
    """Linear SVM trained by Newton's method on a smoothed hinge loss (Chapelle, 2007). Needs no learning rate.

    With ten features the Hessian needs no more passes than the gradient, and one step with a
    line search usually comes within a few percent of a batch's optimum.
    """

    def update(self, model: Model, train_df: DataFrame) -> Model:
        return self._from_memory(
            newton.update(
                _DistributedRows(self._signed(train_df)),
                self._memory(model),
                self.alpha,
            )
        )

    def learn_in_order(
        self, df: DataFrame, start: Model | None = None
    ) -> Iterator[tuple[int, Model]]:
        """Train in batch order, distributing large batches across tasks and running consecutive small ones in one job.

        Batches are read with a filter, so the input should be stored partitioned or sorted by batch.
        """
        model = start or self.untrained()
        for batch_sizes in _group_batches(iter_training_counts(df)):
            train_df = df.filter(
                f"batch_id BETWEEN {min(batch_sizes)} AND {max(batch_sizes)} AND is_train"
            )
            if (n_train := max(batch_sizes.values())) > LEAST_ROWS_PER_TASK:
                models = [
                    self.update(model, coalesce_small_partitions(train_df, n_train))
                ]
            else:
                models = self._learn_stretch(model, train_df, list(batch_sizes))
            yield from zip(batch_sizes, models)
            model = models[-1]

    def fit(
        self, train_df: DataFrame, tolerance: float = 0.02, max_steps: int = 100
    ) -> FitResult:
        """Iterate until the relative gap between the objective and its lower bound is within ``tolerance``.

        Smoothing is halved whenever smoothing error, rather than optimisation error, dominates the gap.
        """
        dataset = _DistributedRows(self._signed(train_df))
        params = np.zeros(self.width + 1)
        smoothing = newton.FIRST_SMOOTHING
        state = self._memory(self.untrained())
        for _ in range(max_steps):
            step = newton.step_from(dataset, params, smoothing, state, self.alpha)
            if step.n_rows == 0:
                return FitResult(self.untrained(), 0, 0.0, 0.0)
            allowed_gap = tolerance * max(step.lower_bound, 0.01)
            if step.objective - step.lower_bound <= allowed_gap:
                model = self._from_memory(
                    newton.Memory(params, step.stiffness, step.n_rows)
                )
                return FitResult(model, step.n_rows, step.objective, step.lower_bound)
            params = (
                params
                + newton.best_length(
                    dataset, params, step, smoothing, state, self.alpha
                )
                * step.direction
            )
            if step.blur > max(step.gain, allowed_gap / 2):
                smoothing /= 2
        raise ArithmeticError(f"the linear model did not converge in {max_steps} steps")

    def _learn_stretch(
        self, model: Model, train_df: DataFrame, batch_ids: Sequence[int]
    ) -> list[Model]:
        """Train on the batches sequentially in one task, collecting only the model after each batch to the driver."""
        train_partition = partial(
            newton.update_in_turn, batch_ids, self._memory(model), self.alpha
        )
        schema = "point array<double>, stiffness array<array<double>>, n_rows bigint"
        states = (
            self._signed(train_df, "batch_id")
            .coalesce(1)
            .mapInArrow(train_partition, schema)
            .collect()
        )
        return [
            self._as_model(
                np.array(row.point), rows_seen=row.n_rows, stiffness=row.stiffness
            )
            for row in states
        ]

    def _memory(self, model: Model) -> newton.Memory:
        curvature = np.array(model.stiffness or np.zeros((self.width + 1,) * 2))
        return newton.Memory(self._as_point(model), curvature, model.rows_seen)

    def _from_memory(self, state: newton.Memory) -> Model:
        return self._as_model(
            state.point, rows_seen=state.n_rows, stiffness=state.stiffness.tolist()
        )


class _DistributedRows(NamedTuple):
    """DataFrame-backed ``newton.Rows`` for datasets of any size. Each method runs one aggregation."""

    signed: DataFrame

    def sums(self, params: np.ndarray, smoothing: float) -> newton.Sums | None:
        label_sign = f"signed[{len(params) - 1}]"
        stats_by_dim = sorted(
            _with_margins(self.signed, margin=params)
            .selectExpr(
                "signed",
                "1 - margin AS slack",
                f"hypot(1 - margin, {smoothing!r}D) AS radius",
            )
            .selectExpr(
                "*",
                "(1 + slack / radius) / 2 AS slope",
                f"{smoothing**2 / 2!r}D / pow(radius, 3) AS bend",
            )
            .selectExpr(
                "*", f"0.5D / hypot(slack, {newton.FIRST_SMOOTHING}D) AS firmness"
            )
            .selectExpr("*", "posexplode(signed) AS (dim, value)")
            .groupBy("dim")
            .agg(
                F.expr("count(*) AS n_rows"),
                F.expr("avg(greatest(slack, 0D)) AS loss"),
                F.expr("avg(greatest(slack, 0D) - slope * slack) AS blur"),
                F.expr(f"avg(if({label_sign} < 0, slope * value, 0D)) AS ham_pull"),
                F.expr(f"avg(if({label_sign} > 0, slope * value, 0D)) AS spam_pull"),
                vectors.total("signed", len(params), weight="bend * value").alias(
                    "curvature"
                ),
                vectors.total("signed", len(params), weight="firmness * value").alias(
                    "stiffness"
                ),
            )
            .collect()
        )
        if not stats_by_dim:
            return None
        _, n_rows, loss, smoothing_error, *_ = stats_by_dim[0]
        return newton.Sums(
            n_rows,
            loss,
            smoothing_error,
            *map(np.array, zip(*(row[-4:] for row in stats_by_dim))),
        )

    def losses(
        self, params: np.ndarray, direction: np.ndarray, smoothing: float
    ) -> dict[float, float]:
        return dict(
            _with_margins(self.signed, margin=params, rise=direction)
            .withColumn("length", explode(vectors.constant(newton.STEP_LENGTHS)))
            .selectExpr("length", "1 - margin - length * rise AS slack")
            .groupBy("length")
            .agg(F.expr(f"avg(slack + sqrt(slack * slack + {smoothing**2!r}D)) / 2"))
            .collect()
        )


def _with_margins(signed: DataFrame, **param_vectors: np.ndarray) -> DataFrame:
    """Add a margin column for each parameter vector, named after its keyword argument."""
    constants = optimizer_barrier(
        **{
            name: vectors.constant(params.tolist())
            for name, params in param_vectors.items()
        }
    )
    margins = {
        name: vectors.dot("signed", name, len(params))
        for name, params in param_vectors.items()
    }
    return signed.select("signed", constants).withColumns(margins)


def _group_batches(batch_sizes: Iterable[tuple[int, int]]) -> Iterator[dict[int, int]]:
    """Yield bounded groups of consecutive batches as ``{batch_id: n_train}``. Each large batch gets its own group."""
    group, remaining_capacity = {}, STRETCH_ROWS
    for batch_id, n_train in batch_sizes:
        is_large = n_train > LEAST_ROWS_PER_TASK
        if group and (
            is_large or n_train > remaining_capacity or len(group) == STRETCH_BATCHES
        ):
            yield group
            group, remaining_capacity = {}, STRETCH_ROWS
        if is_large:
            yield {batch_id: n_train}
        else:
            group[batch_id], remaining_capacity = n_train, remaining_capacity - n_train
    if group:
        yield group
