"""Exact top-k inner product search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Candidates are indexed in one sorted list per dimension. A query scans the lists in lockstep, descending
for its positive components and ascending for its negative ones, and scores every vector it encounters.
The query's inner product with the last values read is an upper bound on the score of any unseen vector,
so the search stops once that bound falls below the k-th best score.

Spark partitions candidates into shards and queries into blocks, both of bounded size. Each task searches
one shard for one block, and the per-shard results are then merged into each query's top k.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, forall, row_number, transform, when

from mailsieve.runtime import checkpoint_to_shared_folder, deal

# Maximum number of vector components per task, for candidates (shard) and queries (block).
SHARD_VALUES = 1 << 22
BLOCK_VALUES = 1 << 20

_LONG = np.iinfo(np.int64)
_RESULT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component to floor(scale * x). Return null for a null vector or a null or non-finite component."""
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


class SortedLists:
    """Index over the rows of an integer matrix, with one sorted list per dimension."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._ascending = np.argsort(vectors.T, axis=1).astype(np.int32)
        self._largest = np.abs(vectors.astype(float)).max(axis=0, initial=0)

    def top(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` row indices, their scores and the number of rows scored. Ties go to the lower index."""
        if np.abs(query.astype(float)) @ self._largest >= _LONG.max / 2:
            query = query.astype(object)
        indices = np.empty(0, np.int64)
        scores = np.empty(0, query.dtype)
        n_scored = 0
        for new_indices, upper_bound in self._sorted_access(query, k):
            n_scored += len(new_indices)
            indices = np.append(indices, new_indices)
            scores = np.append(scores, self._vectors[new_indices] @ query)
            scores = scores.clip(-_LONG.max, _LONG.max)
            top_k = np.lexsort((indices, -scores.astype(np.int64)))[:k]
            indices, scores = indices[top_k], scores[top_k]
            # Compare strictly: at equality, an unseen row could still win the tie-break.
            if len(indices) == k and scores[-1] > upper_bound:
                break
        return indices, scores.astype(np.int64), n_scored

    def _sorted_access(
        self, query: np.ndarray, initial_batch_size: int
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Scan the lists in growing batches, yielding newly seen row indices and an upper bound on unseen scores."""
        n_rows = len(self._vectors)
        negative_dims = np.flatnonzero(query < 0)
        positive_dims = np.flatnonzero(query > 0)
        dims = np.append(negative_dims, positive_dims)
        if not len(dims):
            yield np.arange(min(initial_batch_size, n_rows)), 0
            return
        unseen, depth = np.ones(n_rows, bool), 0
        while unseen.any():
            batch = slice(depth, depth := 2 * depth + initial_batch_size)
            indices = np.vstack(
                [
                    self._ascending[negative_dims, batch],
                    self._ascending[:, ::-1][positive_dims, batch],
                ]
            )
            in_batch = np.zeros(n_rows, bool)
            in_batch[indices] = True
            yield np.flatnonzero(in_batch & unseen), self._vectors[
                indices[:, -1], dims
            ] @ query[dims]
            unseen &= ~in_batch


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, shard_values: int = SHARD_VALUES
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. A query never matches its own id, and ties
    go to the smaller id. Rows with a null id, vector or component are dropped, and rows that share an
    id are deduplicated to the vector that sorts first. Shorter vectors are zero-padded. Scores are
    exact, but clamped to plus or minus the maximum bigint.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = _prepare_vectors(queries), _prepare_vectors(candidates)
    (n_queries, n_query_dims), (n_candidates, n_dims) = (
        df.selectExpr("count(*)", "nvl(max(size(vector)), 0)").first()
        for df in (queries, candidates)
    )
    n_dims = min(n_dims, n_query_dims)
    n_shards = max(math.ceil(n_candidates * max(n_dims, 1) / shard_values), 1)
    cores_per_shard = math.ceil(
        queries.sparkSession.sparkContext.defaultParallelism / n_shards
    )
    n_blocks = max(
        math.ceil(n_queries * max(n_dims, k) / BLOCK_VALUES), cores_per_shard
    )

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        return df.selectExpr(
            "vec_id",
            f"slice(concat(vector, array_repeat(0L, {n_dims} - size(vector))), 1, {n_dims}) AS vector",
            f"{bucket_col == 'block'} AS is_query",
            f"pmod(xxhash64(vec_id), {n_buckets}) AS {bucket_col}",
            f"explode(sequence(0L, {n_replicas - 1}L)) AS {replica_col}",
        )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile.sort_by("vec_id"), n_dims, k)

    tiles = assign_tiles(queries, "block", n_blocks, "shard", n_shards).unionByName(
        assign_tiles(candidates, "shard", n_shards, "block", n_blocks)
    )
    partitioned = deal(
        tiles, col("shard") * n_blocks + col("block"), n_shards * n_blocks
    )
    matches = partitioned.groupBy("task", "shard", "block").applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(col("vec_id").cast("bigint"), col("vector").cast("array<bigint>"))
    valid_vectors = typed.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return checkpoint_to_shared_folder(
        valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )


def _search_tile(tile: pa.Table, n_dims: int, k: int) -> pa.Table:
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    vectors = (
        tile["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), n_dims)
    )
    candidate_ids = ids[~is_query]
    sorted_lists = SortedLists(vectors[~is_query])
    results = [np.empty((3, 0), np.int64)]
    for query_id, query in zip(ids[is_query], vectors[is_query]):
        indices, scores, _ = sorted_lists.top(query, k + 1)
        columns = np.stack(
            [np.full(len(indices), query_id), candidate_ids[indices], scores]
        )
        results.append(columns[:, candidate_ids[indices] != query_id][:, :k])
    return pa.table(list(np.hstack(results)), _RESULT_SCHEMA)
