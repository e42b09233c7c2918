"""Caching, checkpointing, partitioning and concurrency helpers.

All helpers tolerate executor loss: cached DataFrames keep their lineage, and lineage is
only truncated by writing to the shared folder.
"""

import math
import sys
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailsieve.sources.folders import scratch_folder, shared_folder
from mailsieve.sources.versioned import save

# Below this many feature rows per task, startup overhead exceeds compute time.
LEAST_ROWS_PER_TASK = 25_000

MAX_SHARDS_PER_TASK = 16

_CACHED_PLAN_PARTITIONING_SETTING = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_SETTINGS_LOCK = threading.Lock()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache the DataFrame for the duration of the block, and unpersist it on exit.

    By default Spark does not coalesce small shuffle partitions in a cached plan, so every write
    from it would produce many small files. Coalescing is enabled for this plan only.
    """
    conf = rows.sparkSession.conf
    with _SETTINGS_LOCK:
        previous_value = conf.get(_CACHED_PLAN_PARTITIONING_SETTING)
        conf.set(_CACHED_PLAN_PARTITIONING_SETTING, "true")
        try:
            rows.persist()
        finally:
            conf.set(_CACHED_PLAN_PARTITIONING_SETTING, previous_value)
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def stored_by_batch(rows: DataFrame) -> Iterator[DataFrame]:
    """Write the rows to a temporary table partitioned by ``batch_id``, so per-batch reads can prune partitions."""
    with scratch_folder(rows.sparkSession) as scratch:
        yield save(rows, scratch, partition_by=["batch_id"])


def checkpoint_to_shared_folder(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder for later reuse."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession).path)
    return rows.checkpoint()


def ensure_min_partitions(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that has fewer partitions than there are cores. Larger scans are unchanged.

    Pass ``keys`` only if they are unique. Grouping by them downstream then needs no extra shuffle.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores, *keys)
        if rows.rdd.getNumPartitions() < n_cores
        else rows
    )


def repartition_if_oversized(
    rows: DataFrame, row_size: Column, target_size: int, *keys: str
) -> DataFrame:
    """Repartition by the unique ``keys`` if any partition's total ``row_size`` exceeds twice ``target_size``.

    Spark splits a scan by compressed size, which is a poor estimate of in-memory size.
    """
    partition_sizes = rows.groupBy(spark_partition_id()).agg(
        F.sum(row_size).alias("size")
    )
    max_size, total_size = partition_sizes.agg(F.max("size"), F.sum("size")).first()
    if not total_size or max_size <= 2 * target_size:
        return rows
    return rows.repartition(
        max(
            math.ceil(total_size / target_size),
            rows.sparkSession.sparkContext.defaultParallelism,
        ),
        *keys,
    )


def ensure_shuffle_partitions(
    rows: DataFrame, n_partitions: int, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` ahead of a join or aggregation if ``n_partitions`` exceeds the session default."""
    return (
        rows.repartition(n_partitions, *keys)
        if n_partitions > get_shuffle_partitions(rows.sparkSession)
        else rows
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, before adaptive coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def deal(rows: DataFrame, shard: Column, n_shards: int = 0) -> DataFrame:
    """Assign shards to partitions round-robin, adding the partition id as a ``task`` column.

    Shards can be few and large, so hash partitioning would cause skew. The partition count scales
    with ``n_shards``, the expected number of shards.
    """
    n_partitions = max(
        get_shuffle_partitions(rows.sparkSession),
        math.ceil(n_shards / MAX_SHARDS_PER_TASK),
    )
    return rows.withColumn(
        "task", pmod(shard, lit(n_partitions)).cast("int")
    ).repartitionById(n_partitions, "task")


def coalesce_small_partitions(rows: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce small partitions to reduce task overhead per training iteration. No-op if they are large enough."""
    return rows.coalesce(max(1, math.ceil(n_rows / LEAST_ROWS_PER_TASK)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as models, using Arrow so that reads need no Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
