"""Row numbers and running totals that scale to arbitrarily large groups.

A standard window shuffles an entire group to a single task. This module instead buckets the order
key into contiguous ranges, runs a window within each bucket, and joins in the totals of preceding
buckets as offsets. Bucket totals are accumulated recursively, so window partition size stays
bounded regardless of group size or key distribution.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from mailsieve.runtime import checkpoint_to_shared_folder

# A window partition holds at most 2**10 input rows, which may be wide, or 2**18 bucket totals.
ROW_BITS = 10
TOTAL_BITS = 18


def key_span(df: DataFrame, order_col: str) -> int:
    """Return the size of an integer column's value range (max - min + 1), or 0 if it is empty."""
    min_key, max_key = df.agg(F.min(order_col), F.max(order_col)).first()
    return 0 if min_key is None else max_key - min_key + 1


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    span: int | None = None,
) -> DataFrame:
    """Replace each value column with its cumulative sum per group, including the current row.

    ``order_col`` must be an integer column that is unique within each group. The order, group and
    value columns must be non-null. The input is scanned up to three times, so cache or checkpoint
    it if it is expensive to compute. Passing the source table's ``key_span`` saves one scan.
    """
    span = key_span(df, order_col) if span is None else span
    return _accumulate(
        df, list(group_cols), order_col, list(value_cols), span, ROW_BITS
    )


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    output_col: str,
    start: int = 0,
    span: int | None = None,
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers per group, beginning at ``start``."""
    numbered = running_totals(
        df.withColumn(output_col, lit(1)), group_cols, order_col, [output_col], span
    )
    return numbered.withColumn(output_col, col(output_col) + (start - 1))


def rank_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add zero-based row numbers per group, ordered by arbitrary ``order_cols`` that have no ties.

    Inputs too large for a single window are range-partitioned, sorted and given an integer
    surrogate key. The key depends on the partition boundaries, so it is checkpointed before use.
    """
    if df.count() <= 1 << ROW_BITS:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_cols)
        )
        return df.withColumn(output_col, row_number.cast("bigint") - 1)
    keyed = checkpoint_to_shared_folder(
        df.orderBy(*group_cols, *order_cols).withColumn(
            "_key", monotonically_increasing_id()
        )
    )
    return number_rows(keyed, group_cols, "_key", output_col).drop("_key")


def _accumulate(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_cols: list[str],
    span: int,
    bits: int,
) -> DataFrame:
    if span <= 1 << bits:
        return _window_totals(df, group_cols, order_col, value_cols)

    bucket_col = f"_{order_col}_block"
    bucketed = df.withColumn(bucket_col, shiftright(order_col, bits))
    totals = bucketed.groupBy(*group_cols, bucket_col).agg(
        *(expr(f"sum({name}) AS {name}") for name in value_cols)
    )
    totals = totals.selectExpr("*", *(f"{name} AS _own_{name}" for name in value_cols))
    offsets = _accumulate(
        totals, group_cols, bucket_col, value_cols, (span >> bits) + 2, TOTAL_BITS
    ).selectExpr(
        *group_cols,
        bucket_col,
        *(f"{name} - _own_{name} AS _earlier_{name}" for name in value_cols),
    )
    return (
        _window_totals(bucketed, [*group_cols, bucket_col], order_col, value_cols)
        .join(offsets, [*group_cols, bucket_col])
        .selectExpr(
            *(
                f"{name} + _earlier_{name} AS {name}" if name in value_cols else name
                for name in df.columns
            )
        )
    )


def _window_totals(
    df: DataFrame, group_cols: list[str], order_col: str, value_cols: list[str]
) -> DataFrame:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumns({name: F.sum(name).over(window) for name in value_cols})
