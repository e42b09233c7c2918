"""Exact and approximate bigram counts. The input has one ``bigrams`` array per document."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
)

from mailsieve.functions.hashing import HASH_BUCKETS, bucket
from mailsieve.operators.lookup import lookup

# With 2**15 registers, HyperLogLog distinct counts have a standard error of about 0.6%.
SKETCH_REGISTER_BITS = 15


def explode_terms(
    docs: DataFrame, terms: Column | str, output_col: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode ``terms`` into ``output_col``, setting ``is_last`` once per distinct term in a document.

    Counting the ``is_last`` rows gives a term's document frequency without shuffling by document.
    """
    return (
        docs.select(*keep_cols, sort_array(terms).alias("ordered"))
        .selectExpr(
            *keep_cols,
            f"inline(arrays_zip(ordered, slice(ordered, 2, size(ordered)))) AS ({output_col}, following)",
        )
        .selectExpr(
            *keep_cols,
            output_col,
            f"{output_col} IS DISTINCT FROM following AS is_last",
        )
    )


def count_bigrams(docs: DataFrame) -> DataFrame:
    """Return the occurrence count, e-mail count and first batch ID for each field and bigram."""
    return (
        explode_terms(docs, "bigrams", "bigram", ["field_name", "batch_id"])
        .groupBy("bigram", "field_name")
        .agg(
            count("*").alias("occurrences"),
            count_if("is_last").alias("n_emails"),
            F.min("batch_id").alias("first_batch_id"),
        )
        .select("field_name", "bigram", "occurrences", "n_emails", "first_batch_id")
    )


def compute_bucket_load(docs: DataFrame, n_buckets: int = HASH_BUCKETS) -> DataFrame:
    """Return distinct and total bigram counts and the most frequent bigram for each hash bucket.

    Bigrams are aggregated before hashing, so each distinct bigram is hashed only once.
    """
    counts = (
        docs.select(explode_outer("bigrams").alias("bigram"))
        .dropna()
        .groupBy("bigram")
        .count()
    )
    most_frequent = F.min(struct((-col("count")).alias("negated"), "bigram"))
    return counts.groupBy(bucket("bigram", n_buckets).alias("bucket")).agg(
        count("*").alias("n_bigrams"),
        F.sum("count").alias("occurrences"),
        most_frequent["bigram"].alias("top_bigram"),
        (-most_frequent["negated"]).alias("top_occurrences"),
    )


def coverage(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Compute vocabulary coverage and count e-mails with no in-vocabulary bigrams, per batch and field."""
    join_keys = ["bigram", "field_name"]
    bigrams = docs.select(
        "email_id", "batch_id", "field_name", explode_outer("bigrams").alias("bigram")
    )
    return (
        lookup(
            bigrams, vocabulary.select(*join_keys, lit(True).alias("known")), join_keys
        )
        .groupBy("email_id", "batch_id", "field_name")
        .agg(count("bigram").alias("size"), count("known").alias("hits"))
        .groupBy("batch_id", "field_name")
        .agg(
            count("*").alias("n_emails"),
            F.sum("size").alias("n_bigrams"),
            F.sum("hits").alias("n_known"),
            try_divide(F.sum("hits"), F.sum("size")).alias("coverage"),
            count_if(col("hits") == 0).alias("n_uncovered"),
        )
    )


def estimate_vocabulary_growth(docs: DataFrame) -> DataFrame:
    """Count bigrams per batch and field, with approximate per-batch and cumulative distinct counts.

    Only fixed-size HyperLogLog sketches are shuffled, not the bigrams themselves.
    """
    window = (
        Window.partitionBy("field_name")
        .orderBy("batch_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        docs.select("batch_id", "field_name", explode_outer("bigrams").alias("bigram"))
        .groupBy("batch_id", "field_name")
        .agg(
            count("bigram").alias("occurrences"),
            hll_sketch_agg("bigram", SKETCH_REGISTER_BITS).alias("sketch"),
        )
        .select(
            "batch_id",
            "field_name",
            "occurrences",
            hll_sketch_estimate("sketch").alias("distinct_in_batch"),
            hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias(
                "distinct_so_far"
            ),
        )
    )


def estimate_frequent_bigrams(
    docs: DataFrame, group_cols: Sequence[str], min_support: float
) -> DataFrame:
    """Find heavy hitters: all bigrams whose share of their group's ``total`` is at least ``min_support``.

    Bigrams below half of ``min_support`` are never returned. A frequent-items sketch tracking n
    items has an error bound of 3.5 / n of the total. It is sized to keep the error under a quarter
    of ``min_support``, so a threshold of ``0.75 * min_support`` satisfies both guarantees.
    """
    sketch = expr(
        f"approx_top_k(bigram, {math.ceil(2 / min_support)}, {math.ceil(15 / min_support)})"
    )
    return (
        docs.select(*group_cols, explode_outer("bigrams").alias("bigram"))
        .dropna(subset="bigram")
        .groupBy(*group_cols)
        .agg(count("*").alias("total"), sketch.alias("frequent"))
        .select(*group_cols, "total", inline("frequent").alias("bigram", "estimate"))
        .filter(col("estimate") >= 0.75 * min_support * col("total"))
        .select(*group_cols, "bigram", "total", "estimate")
    )
