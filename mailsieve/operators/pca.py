"""Principal component analysis (PCA) of the ``features`` column, globally or per group.

A single aggregation computes the first and second moments. Only the small covariance matrix is
decomposed, and the projection is applied as a column expression.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, get
from pyspark.sql.types import StructType

from mailsieve.functions import vectors
from mailsieve.operators.lookup import lookup
from mailsieve.runtime import checkpoint_to_shared_folder, register_module_by_value

register_module_by_value(__name__)

COMPONENTS = 3


def project(
    df: DataFrame, n_features: int, n_components: int = COMPONENTS
) -> DataFrame:
    """Fit PCA on the ``is_train`` rows and replace ``features`` with its projection in every row.

    Returns an empty DataFrame unless there are more training rows than components.
    """
    moments = _moments(df, [], n_features, n_components).first()
    if moments is None:
        return df.limit(0)
    axes = _leading_axes(moments.n_rows, moments.mean, moments.products, n_components)
    return df.withColumn("features", _coordinates(moments.mean, axes, n_features))


def project_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    n_features: int,
    n_components: int = COMPONENTS,
) -> DataFrame:
    """Like ``project``, but fit PCA per group. Groups with too few training rows are dropped."""
    moments = _moments(df, group_cols, n_features, n_components)

    def compute_principal_axes(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            axes = [
                _leading_axes(row.n_rows, row.mean, row.products, n_components)
                for row in pdf.itertuples()
            ]
            yield pdf[[*group_cols, "mean"]].assign(axes=axes)

    schema = StructType(
        [
            *moments.select(*group_cols, "mean").schema,
            *StructType.fromDDL("axes array<array<double>>"),
        ]
    )
    models = checkpoint_to_shared_folder(
        moments.mapInPandas(compute_principal_axes, schema)
    )
    projection = _coordinates(
        "mean", [f"axes[{axis}]" for axis in range(n_components)], n_features
    )
    return (
        lookup(df, models, group_cols, "inner")
        .withColumn("features", projection)
        .drop("mean", "axes")
    )


def as_columns(n_components: int = COMPONENTS) -> list[Column]:
    """Return the projected ``features`` as separate columns named ``pc1``, ``pc2`` and so on."""
    return [
        get("features", axis).alias(f"pc{axis + 1}") for axis in range(n_components)
    ]


def _moments(
    df: DataFrame, group_cols: Sequence[str], n_features: int, n_components: int
) -> DataFrame:
    return (
        df.where("is_train")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_rows"),
            vectors.array_of(
                [
                    f"avg({expr})"
                    for expr in vectors.element_exprs("features", n_features)
                ]
            ).alias("mean"),
            vectors.sum_outer_products("features", n_features).alias("products"),
        )
        .where(col("n_rows") > n_components)
    )


def _leading_axes(
    n_rows: int, mean: Sequence[float], products: Sequence[float], n_components: int
) -> list[list[float]]:
    """Return the top unit covariance eigenvectors, each with its largest-magnitude entry made positive."""
    second_moments = np.zeros((len(mean), len(mean)))
    second_moments[np.triu_indices(len(mean))] = np.asarray(products) / n_rows
    _, eigenvectors = np.linalg.eigh(second_moments - np.outer(mean, mean), UPLO="U")
    axes = eigenvectors.T[::-1][:n_components]
    return [
        (axis * np.sign(axis[np.abs(axis).round(12).argmax()])).tolist()
        for axis in axes
    ]


def _coordinates(
    mean: vectors.Vector, axes: Sequence[vectors.Vector], n_features: int
) -> Column:
    return array(
        *(
            vectors.dot("features", axis, n_features)
            - vectors.dot(mean, axis, n_features)
            for axis in axes
        )
    )
