"""Validate, deduplicate and split rows of precomputed features for the models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from mailsieve.functions import vectors
from mailsieve.functions.hashing import is_train

# Five features for the subject, then five for the message.
FEATURE_WIDTH = 10


def rejection_reason(need_label: bool) -> Column:
    """Return the reason a row fails validation, or null if it is valid."""
    reason = when(~_has_valid_features(), "invalid features")
    return reason.when(~_has_valid_label(), "invalid label") if need_label else reason


def valid(df: DataFrame, need_label: bool) -> DataFrame:
    """Return the rows whose features are ten numbers in [0, 1], with ``label`` as 0, 1 or null."""
    df = df.filter(
        _has_valid_features() & _has_valid_label()
        if need_label
        else _has_valid_features()
    )
    return df.withColumn("label", when(_has_valid_label(), col("label").cast("int")))


def prepare_feature_rows(df: DataFrame, need_label: bool) -> DataFrame:
    """Keep the valid rows, deduplicate by ``row_id`` and add ``is_train``.

    Rows with the same id are duplicates. Aggregating their features element-wise lets Spark use
    hash aggregation; keeping the first array would make it sort the table twice.
    """
    feature_exprs = vectors.element_exprs("features", FEATURE_WIDTH)
    deduplicated = (
        valid(df, need_label)
        .groupBy("row_id")
        .agg(
            F.max("batch_id").alias("batch_id"),
            F.max("label").alias("label"),
            vectors.array_of([f"max({expr})" for expr in feature_exprs]).alias(
                "features"
            ),
        )
    )
    return with_split(deduplicated)


def with_split(df: DataFrame) -> DataFrame:
    """Add ``is_train`` for an 80/20 train/test split."""
    return df.withColumn("is_train", is_train("row_id"))


def _has_valid_features() -> Column:
    return vectors.is_within("features", FEATURE_WIDTH, 0.0, 1.0)


def _has_valid_label() -> Column:
    return col("label").isNotNull() & col("label").isin(0.0, 1.0)
