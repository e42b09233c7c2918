"""A linear hinge-loss classifier on hashed bigrams, trained with parallel stochastic gradient descent.

Rows are hash-partitioned into shards of bounded size. In each epoch, every shard runs SGD on its own
rows starting from the shared model, and the resulting models are averaged (McDonald et al., 2010).

Each row's counts are normalized by the square root of their sum so that long messages do not dominate.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, avg, col, greatest, lit, pmod, size, sqrt

from mailsieve.functions import vectors
from mailsieve.functions.hashing import SEED
from mailsieve.learners.base import Model
from mailsieve.learners.linear import PENALTY, LinearSvm
from mailsieve.operators.hashed import HASHED_WIDTH
from mailsieve.runtime import cached, deal, register_module_by_value

register_module_by_value(__name__)

# Target rows per shard, and rows per SGD step.
SHARD_ROWS = 20_000
MINI_BATCH_SIZE = 16

# Every row updates the intercept but only a few weights, so the intercept uses a lower learning rate.
INTERCEPT_RATE = 0.02

# Stop early after this many consecutive epochs without sufficient improvement.
PATIENCE = 2

_POINT_SCHEMA = "dim bigint, value double"


def fit(
    train_df: DataFrame,
    alpha: float = PENALTY,
    tolerance: float = 0.05,
    max_epochs: int = 50,
) -> Model:
    """Fit on rows with ``label``, ``dims`` and a unique ``email_id``, and return the best epoch's model.

    An epoch is one pass over the rows. It counts as an improvement if it lowers the best objective
    so far by more than the relative ``tolerance``.
    """
    n_rows = train_df.count()
    n_shards = max(1, math.ceil(n_rows / SHARD_ROWS))
    sharded_df = deal(
        train_df.withColumn("shard", pmod(F.hash("email_id"), lit(n_shards))),
        col("shard"),
        n_shards,
    )
    best_params = params = np.zeros(HASHED_WIDTH + 1)
    best_objective, stalled_epochs = math.inf, 0
    with cached(sharded_df):
        for epoch in range(max_epochs):
            fit_shard = partial(_run_sgd_epoch, params, epoch, alpha)
            fitted_df = sharded_df.groupBy("task", "shard").applyInArrow(
                lambda shard: fit_shard(shard), _POINT_SCHEMA
            )
            means = fitted_df.groupBy("dim").agg(avg("value").alias("value")).toArrow()
            means = np.bincount(
                means["dim"].to_numpy(), means["value"].to_numpy(), len(params) + 1
            ).astype(float)
            objective = means[-1] + alpha / 2 * params[:-1] @ params[:-1]
            stalled_epochs = (
                0
                if objective < (1 - tolerance) * best_objective
                else stalled_epochs + 1
            )
            if objective < best_objective:
                best_params, best_objective = params, objective
            if stalled_epochs == PATIENCE:
                break
            params = means[:-1]
    return Model(
        LinearSvm.name,
        None,
        [best_params[:-1].tolist()],
        float(best_params[-1]),
        rows_seen=n_rows,
    )


def score(model: Model) -> Column:
    """Return each row's decision score: the normalized sum of its feature weights plus the intercept."""
    weights = vectors.constant(model.params[0])
    total = aggregate("dims", lit(0.0), lambda acc, dim: acc + weights[dim])
    return total / sqrt(greatest(size("dims"), lit(1))) + model.intercept


def _run_sgd_epoch(
    point: np.ndarray, epoch: int, alpha: float, shard: pa.Table
) -> pa.Table:
    """Run one SGD epoch from the weights and intercept in ``point``. The learning rate decays from 1 as 1/t.

    With this schedule the weights equal the accumulated updates times the current learning rate, so
    L2 regularization needs no pass over the weights. Returns the updated parameters, followed by the
    mean hinge loss of the input parameters.
    """
    order = np.random.default_rng([SEED, epoch]).permutation(len(shard))
    rows = shard.sort_by("email_id").take(order)
    dims = pc.list_flatten(rows["dims"]).to_numpy()
    signs = 2.0 * rows["label"].to_numpy() - 1
    sizes = pc.list_value_length(rows["dims"]).to_numpy()
    offsets = np.append(0, np.cumsum(sizes))
    scales = np.maximum(sizes, 1) ** -0.5

    def learning_rate(rows_seen: int) -> float:
        return 1 / (1 + alpha * (epoch * len(shard) + rows_seen))

    prefix_sums = np.append(0, np.cumsum(point[dims]))[offsets]
    loss = np.maximum(0, 1 - signs * (scales * np.diff(prefix_sums) + point[-1])).mean()
    raw_weights = point[:-1] / learning_rate(0)
    intercept = point[-1]
    for start in range(0, len(order), MINI_BATCH_SIZE):
        batch = slice(start, min(start + MINI_BATCH_SIZE, len(order)))
        batch_dims = dims[offsets[batch.start] : offsets[batch.stop]]
        row_ids = np.repeat(np.arange(batch.stop - start), sizes[batch])
        scores = (
            learning_rate(start)
            * scales[batch]
            * np.bincount(row_ids, raw_weights[batch_dims], batch.stop - start)
            + intercept
        )
        updates = signs[batch] * (signs[batch] * scores <= 1)
        np.add.at(raw_weights, batch_dims, (updates * scales[batch])[row_ids])
        intercept += INTERCEPT_RATE * learning_rate(start) * updates.sum()
    values = np.append(raw_weights * learning_rate(len(order)), [intercept, loss])
    return pa.table({"dim": np.arange(len(values)), "value": values})
