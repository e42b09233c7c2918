"""Tests that text processing scales by partition count, not size, with identical results. All emails are synthetic."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from mailsieve.operators import emails
from mailsieve.operators.lookup import lookup
from tests.support import awkward
from tests.support.compare import assert_same_rows

N_EMAILS = 1200


@pytest.fixture(scope="module")
def mail() -> list[tuple]:
    rng = random.Random(3)
    labels = ["ham", "spam"] * (N_EMAILS // 2)
    return [
        (n, n // 600, "train", None, awkward.message(rng, label, 10), label)
        for n, label in enumerate(labels)
    ]


def test_large_table_lookup_uses_requested_partition_count(
    spark, nothing_fits_in_a_broadcast
):
    df = spark.range(3000)
    lookup_df = spark.range(0, 3000, 2).selectExpr("id", "-id AS value")
    joined_rows = (
        lookup(df, lookup_df, ["id"], tasks=20)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len({row.task for row in joined_rows}) == 20
    assert_same_rows([row[:2] for row in joined_rows], df.join(lookup_df, "id", "left"))
