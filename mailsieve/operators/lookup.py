"""Join a large DataFrame to a lookup table of unknown size on a key that may be heavily skewed."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, floor, lit, log2
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from mailsieve.runtime import checkpoint_to_shared_folder, ensure_shuffle_partitions

BROADCAST_CONFIG_KEY = "spark.mailsieve.broadcastBytes"
BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024

# Maximum fraction of rows sampled to detect hot keys.
KEY_SAMPLE_FRACTION = 0.05


def lookup(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    costly: bool = False,
    tasks: int = 0,
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with one row per join key; ``how`` is left or inner.

    The table's size is estimated first, so it should be stored, cached or checkpointed. A small table
    is broadcast to avoid a shuffle. For a larger table, only the entries for hot keys are broadcast,
    up to the same threshold. Only rows with rare keys are then shuffled, and those are distributed
    evenly over at least ``tasks`` tasks. This strategy scans ``df`` three times, so set ``costly``
    to checkpoint it first if it is expensive to recompute.
    """
    table_bytes, threshold = _get_size_and_threshold(table)
    if table_bytes <= threshold:
        return df.join(broadcast(table), list(join_keys), how)

    df = checkpoint_to_shared_folder(df) if costly else df
    # Sampling affects only a row's join strategy. The fraction shrinks as the table grows.
    sample = df.sample(min(KEY_SAMPLE_FRACTION, 4 * threshold / table_bytes), seed=0)
    broadcast_joined = df.join(
        broadcast(_find_hot_key_entries(sample, table, list(join_keys), threshold)),
        list(join_keys),
        "left",
    )
    is_rare = expr(
        " AND ".join(["_heat IS NULL", *(f"{key} IS NOT NULL" for key in join_keys)])
    )
    resolved_df = broadcast_joined.filter(
        col("_found") if how == "inner" else ~is_rare
    ).drop("_heat", "_found")
    rare_df, table = (
        ensure_shuffle_partitions(side, tasks, *join_keys)
        for side in (broadcast_joined.filter(is_rare).select(*df.columns), table)
    )
    return resolved_df.unionByName(
        rare_df.join(table.hint("merge"), list(join_keys), how)
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if a stored table fits the threshold, else a sort-merge join. Use for unskewed keys."""
    table_bytes, threshold = _get_size_and_threshold(table)
    return broadcast(table) if table_bytes <= threshold else table.hint("merge")


def _get_size_and_threshold(table: DataFrame) -> tuple[int, int]:
    threshold = int(
        table.sparkSession.conf.get(
            BROADCAST_CONFIG_KEY, str(BROADCAST_THRESHOLD_BYTES)
        )
    )
    return table.agg(_estimate_total_bytes(table)).first()[0], threshold


def _find_hot_key_entries(
    sample: DataFrame, table: DataFrame, join_keys: list[str], max_bytes: int
) -> DataFrame:
    """Return the most frequent keys with their table entries, including keys that have no match."""
    hot_keys = _select_hottest_entries(
        sample.groupBy(*join_keys).agg(floor(2 * log2(count("*"))).alias("_heat")),
        max_bytes,
    )
    matched = table.join(broadcast(hot_keys), join_keys, "left_semi").withColumn(
        "_found", lit(True)
    )
    return _select_hottest_entries(hot_keys.join(matched, join_keys, "left"), max_bytes)


def _select_hottest_entries(entries: DataFrame, max_bytes: int) -> DataFrame:
    """Keep the highest frequency levels (``_heat``) that fit in ``max_bytes``. There are fewer than 128 levels."""
    entries = checkpoint_to_shared_folder(entries)
    level_sizes = sorted(
        entries.groupBy("_heat").agg(_estimate_total_bytes(entries)).collect(),
        reverse=True,
    )
    selected_levels = [
        level
        for (level, _), cumulative_size in zip(
            level_sizes, accumulate(size for _, size in level_sizes)
        )
        if cumulative_size <= max_bytes
    ]
    return entries.filter(col("_heat").isin(selected_levels))


def _estimate_total_bytes(table: DataFrame) -> Column:
    """Build an aggregate that estimates the in-memory size of rows of numbers, strings, structs and arrays."""
    row_size = " + ".join(
        _value_size_expr(f"`{field.name}`", field.dataType) for field in table.schema
    )
    return expr(f"coalesce(sum({row_size}), 0)")


def _value_size_expr(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return f"16L + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _value_size_expr(f"{value}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if not isinstance(data_type, ArrayType):
        return "8L"
    if isinstance(data_type.elementType, (StringType, ArrayType, StructType)):
        element_size = _value_size_expr("element", data_type.elementType)
        return f"coalesce(aggregate({value}, 24L, (size, element) -> size + {element_size}), 8)"
    return f"24L + 8L * coalesce(array_size({value}), 0)"
