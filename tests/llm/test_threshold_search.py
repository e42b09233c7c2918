"""Test the threshold algorithm against brute-force top-k search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from mailsieve.llm import queries
from mailsieve.llm.threshold_search import SortedLists, top_inner_products
from tests.llm.corpus import table, write_corpus
from tests.support.compare import assert_same_rows
from tests.support.tables import read_rows

INT64_MAX = 2**63 - 1


def brute_force_top_k(query_ids, vectors: dict[int, list[int]], k: int) -> list[tuple]:
    def score(left_id: int, right_id: int) -> int:
        return max(
            -INT64_MAX,
            min(
                sum(a * b for a, b in zip(vectors[left_id], vectors[right_id])),
                INT64_MAX,
            ),
        )

    return [
        (query_id, rank, neighbor_id, -neg_score)
        for query_id in query_ids
        for rank, (neg_score, neighbor_id) in enumerate(
            sorted((-score(query_id, n), n) for n in vectors if n != query_id)[:k], 1
        )
    ]


def test_matches_brute_force_on_sample_and_edge_case_vectors(
    spark, sample_dir, tmp_path
):
    rows = [(row.vec_id, row.embedding) for row in read_rows(sample_dir, "embeddings")]
    rows += [
        (-100, [0.0] * 64),
        (-200, rows[0][1]),
        (-1, rows[0][1]),
        (-2, []),
        (-300, [0.5, -0.25]),
        rows[100],
    ]
    invalid_rows = [
        (-400, None),
        (-500, [1.0, None]),
        (-3, [math.nan] * 64),
        (-4, [9.0, -math.inf]),
        (None, [9.0] * 64),
    ]
    embeddings = table(
        rows + invalid_rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32())
    )
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows
    }
    result_df = queries.nearest_embeddings(
        spark, write_corpus(tmp_path, embeddings=embeddings)
    )
    assert_same_rows(
        result_df,
        brute_force_top_k(
            [vec_id for vec_id in vectors if vec_id % 100 == 0], vectors, 10
        ),
    )


@pytest.mark.parametrize(("n_rows", "scale"), [(300, 1), (4, 1), (60, 2**31)])
def test_sharded_search_handles_ties_small_inputs_and_overflow(spark, n_rows, scale):
    vectors = dict(
        enumerate(
            (
                np.random.default_rng(n_rows).integers(-2, 3, (n_rows, 3)) * scale
            ).tolist()
        )
    )
    vectors_df = spark.createDataFrame(
        table(list(vectors.items()), vec_id=pa.int64(), vector=pa.list_(pa.int64()))
    )
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 5, shard_values=100),
        brute_force_top_k(vectors, vectors, 5),
    )


def test_components_outside_bigint_range_saturate(spark, tmp_path):
    embeddings = table(
        [(0, [1e30]), (1, [-1e30]), (2, [2**-10])],
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
    )
    result_df = queries.nearest_embeddings(
        spark, write_corpus(tmp_path, embeddings=embeddings)
    )
    assert_same_rows(result_df, [(0, 1, 2, INT64_MAX), (0, 2, 1, -INT64_MAX)])


def test_score_bound_terminates_search_early():
    rng = np.random.default_rng(0)
    vectors = np.rint(rng.normal(0, 100, (50_000, 3))).astype(np.int64)
    sorted_lists = SortedLists(vectors)
    for query in [
        *rng.integers(-9, 10, (20, 3)),
        np.array([0, 0, -1]),
        np.zeros(3, np.int64),
    ]:
        indices, scores, n_scored = sorted_lists.top(query, 10)
        assert (
            indices.tolist()
            == np.argsort(-vectors @ query, kind="stable")[:10].tolist()
        )
        assert (scores == vectors[indices] @ query).all() and n_scored < len(
            vectors
        ) / 5
