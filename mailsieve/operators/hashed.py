"""Feature hashing: sparse bigram counts in a fixed number of hash buckets, with no vocabulary."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    count,
    count_if,
    flatten,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
)

from mailsieve.functions import text
from mailsieve.functions.binding import let
from mailsieve.functions.hashing import HASH_BUCKETS, bucket
from mailsieve.operators.emails import TEXT_FIELDS
from mailsieve.operators.vocabulary import explode_terms

HASHED_WIDTH = len(TEXT_FIELDS) * HASH_BUCKETS

# Sentinel dimension added once per e-mail, so that its count is the class size.
CLASS_SIZE_DIM = HASHED_WIDTH


def hash_emails(
    emails: DataFrame,
    stop_words: Sequence[str],
    keep_columns: Sequence[str],
    bucket_fn: Callable[[Column], Column] = bucket,
) -> DataFrame:
    """Return ``keep_columns`` and ``dims``, an array with one feature index per bigram in the e-mail.

    Each field has its own index range, starting with the subject.
    """
    dims_by_field = transform(
        array(*TEXT_FIELDS),
        lambda field, field_index: transform(
            text.bigrams(field, stop_words),
            lambda bigram: bucket_fn(bigram) + field_index * HASH_BUCKETS,
        ),
    )
    return emails.select(*keep_columns, flatten(dims_by_field).alias("dims"))


def count_buckets(texts: DataFrame, n_buckets: int = HASH_BUCKETS) -> DataFrame:
    """Replace ``bigrams`` with one row per non-empty ``bucket`` of each text, with its ``occurrences``.

    Buckets are sorted and run-length encoded within each row to avoid a shuffle.
    """

    def run_length_encode(sorted_values: Column) -> Column:
        indices = transform(sorted_values, lambda _, index: index)
        run_ends = F.filter(
            indices,
            lambda index: ~sorted_values[index].eqNullSafe(
                get(sorted_values, index + 1)
            ),
        )
        return let(
            run_ends,
            lambda ends: transform(
                ends,
                lambda end, run_index: struct(
                    sorted_values[end].alias("bucket"),
                    (end - coalesce(get(ends, run_index - 1), lit(-1)))
                    .cast("bigint")
                    .alias("occurrences"),
                ),
            ),
        )

    sorted_buckets = sort_array(
        transform("bigrams", lambda bigram: bucket(bigram, n_buckets))
    )
    return texts.select("*", inline(let(sorted_buckets, run_length_encode))).drop(
        "bigrams"
    )


def count_by_class(hashed_emails: DataFrame) -> DataFrame:
    """Count total ``occurrences`` and document frequency (``n_emails``) per ``label`` and ``dim``.

    The result includes ``CLASS_SIZE_DIM``. Its size is bounded by the number of dimensions.
    """
    return (
        explode_terms(
            hashed_emails, array_append("dims", CLASS_SIZE_DIM), "dim", ["label"]
        )
        .groupBy("label", "dim")
        .agg(count("*").alias("occurrences"), count_if("is_last").alias("n_emails"))
    )
