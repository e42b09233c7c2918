"""Model schema and base class for incremental training and prediction."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, fields
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array_min, array_size, count_if, forall, get

from mailsieve.functions import vectors
from mailsieve.operators.feature_rows import FEATURE_WIDTH
from mailsieve.operators.lookup import lookup
from mailsieve.operators.metrics import evaluate
from mailsieve.runtime import coalesce_small_partitions, create_small_dataframe

MODEL_SCHEMA = (
    "learner string, counts array<bigint>, params array<array<double>>, intercept double, joined array<array<double>>,"
    " rows_seen bigint, stiffness array<array<double>>"
)


@dataclass(frozen=True)
class Model:
    """A learner's trained state. Its size is independent of the amount of training data.

    ``counts`` holds the training row count per class or cluster, and ``params`` one row of feature
    totals per class or one centroid per cluster. A linear model has one row of weights, an
    ``intercept`` and no counts. ``joined`` holds the centroids used for the most recent cluster
    assignment. ``rows_seen`` is the total training row count, and a linear model's ``stiffness`` is
    a curvature matrix estimating how fast the loss on those rows rises as the parameters change.
    """

    learner: str
    counts: list[int] | None
    params: list[list[float]]
    intercept: float | None = None
    joined: list[list[float]] | None = None
    rows_seen: int | None = None
    stiffness: list[list[float]] | None = None

    def __post_init__(self):
        if self.rows_seen is None:
            object.__setattr__(self, "rows_seen", sum(filter(None, self.counts or ())))

    @classmethod
    def from_row(cls, row: Row) -> "Model":
        """Build a model from a row of a model table."""
        return cls(
            **{
                field.name: row[field.name]
                for field in fields(cls)
                if field.name in row
            }
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a single-row DataFrame."""
        return create_small_dataframe(spark, [asdict(self)], MODEL_SCHEMA)


@dataclass(frozen=True, kw_only=True)
class Learner(ABC):
    """Base class for learners trained on a ``features`` vector of length ``width`` and, usually, a ``label``.

    To add a learner, subclass this and implement the abstract methods. It can then be used in the
    learning curve and streaming jobs.
    """

    name: ClassVar[str]

    width: int = FEATURE_WIDTH

    @abstractmethod
    def untrained(self) -> Model:
        """Return the initial, untrained model."""

    @abstractmethod
    def update(self, model: Model, train_df: DataFrame) -> Model:
        """Return the model updated with one training batch, which may be empty."""

    @abstractmethod
    def is_complete(self) -> Column:
        """Return whether a row of a model table holds a valid model for this learner."""

    @abstractmethod
    def coefficients(self) -> dict[str, Column]:
        """Return expressions that derive the scalar or array prediction coefficients from the model columns."""

    @abstractmethod
    def decide(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and its underlying scores to a DataFrame that has the coefficient columns."""

    def constants(self, spark: SparkSession, model: Model) -> Row:
        """Compute one model's coefficients and collect them to the driver."""
        coefficients = self.coefficients()
        return (
            model.to_frame(spark)
            .withColumns(coefficients)
            .select(*coefficients)
            .first()
        )

    def predict(self, df: DataFrame, model: Model) -> DataFrame:
        """Score all rows with one model, embedding its coefficients in the query plan as literals."""
        constants = self.constants(df.sparkSession, model).asDict()
        with_coefficients_df = df.withColumns(
            {name: vectors.constant(value) for name, value in constants.items()}
        )
        return self.decide(with_coefficients_df).drop(*constants)

    def predict_each(
        self, df: DataFrame, models_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Score each row with the model that matches on ``join_keys``, in a single pass."""
        coefficients = self.coefficients()
        coefficients_df = models_df.withColumns(coefficients).select(
            *join_keys, *coefficients
        )
        return self.decide(lookup(df, coefficients_df, join_keys)).drop(*coefficients)

    def learn_in_order(
        self, df: DataFrame, start: Model | None = None
    ) -> Iterator[tuple[int, Model]]:
        """Train on the ``is_train`` rows in ``batch_id`` order, yielding the model version after each batch.

        Each batch is read with a filter, so the input should be stored partitioned by batch.
        """
        model = start or self.untrained()
        for batch_id, n_train in iter_training_counts(df):
            model = self.update(
                model,
                coalesce_small_partitions(
                    df.filter(f"batch_id = {batch_id} AND is_train"), n_train
                ),
            )
            yield batch_id, model

    def versions(self, df: DataFrame) -> DataFrame:
        """Train incrementally and return a DataFrame with one model version per ``batch_id``."""
        versions = [
            {"batch_id": batch_id, **asdict(model)}
            for batch_id, model in self.learn_in_order(df)
        ]
        return create_small_dataframe(
            df.sparkSession, versions, f"batch_id bigint, {MODEL_SCHEMA}"
        )

    def learning_curve(self, df: DataFrame) -> DataFrame:
        """Train on each batch and evaluate on its holdout rows, returning one row of metrics per batch."""
        return evaluate(
            self.predict_each(df, self.versions(df), ["batch_id"]), ["batch_id"]
        )


def iter_training_counts(df: DataFrame) -> Iterator[tuple[int, int]]:
    """Iterate over each ``batch_id`` and its ``is_train`` row count, in batch order."""
    return (
        df.groupBy("batch_id")
        .agg(count_if("is_train"))
        .orderBy("batch_id")
        .toLocalIterator()
    )


def has_shape(n_rows: int, width: int, low: float = float("-inf")) -> Column:
    """Return whether ``params`` is an ``n_rows`` by ``width`` matrix of finite numbers, all at least ``low``."""
    is_valid = array_size("params") == n_rows
    for i in range(n_rows):
        is_valid &= vectors.is_finite(f"get(params, {i})", width) & (
            array_min(get("params", i)) >= low
        )
    return is_valid


def has_positive_counts(size: int) -> Column:
    """Return whether a saved model has exactly ``size`` counts, all positive."""
    return (array_size("counts") == size) & forall("counts", lambda count: count > 0)
