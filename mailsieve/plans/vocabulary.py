"""Bigram vocabulary jobs: frequencies, growth, hash collisions and coverage by the saved embeddings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mailsieve.functions import text
from mailsieve.functions.hashing import HASH_BUCKETS
from mailsieve.operators import vocabulary
from mailsieve.operators.emails import extract_field_bigrams, filter_labelled
from mailsieve.operators.hashed import count_buckets
from mailsieve.sources.tables import read_emails, read_stop_words, read_table


def bigram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all subject and message bigrams, with no minimum frequency."""
    return vocabulary.count_bigrams(_read_field_bigrams(spark, data_dir, ["batch_id"]))


def hashed_bigram_counts(
    spark: SparkSession, data_dir: str, *, buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Encode each message as sparse bigram counts using feature hashing."""
    return count_buckets(
        _extract_message_bigrams(read_emails(spark, data_dir), data_dir, ["email_id"]),
        buckets,
    )


def hash_bucket_load(
    spark: SparkSession, data_dir: str, *, buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Report how many message bigrams collide in each hash bucket, and which is the most frequent."""
    return vocabulary.compute_bucket_load(
        _extract_message_bigrams(read_emails(spark, data_dir), data_dir, []), buckets
    )


def vocabulary_coverage_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved vocabulary's coverage of each batch, to help decide when to refit it."""
    bigrams_df = _read_field_bigrams(spark, data_dir, ["email_id", "batch_id"])
    return vocabulary.coverage(
        bigrams_df, read_table(spark, data_dir, "bigram_vectors")
    )


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vocabulary growth across batches, to size an embedding before fitting it."""
    return vocabulary.estimate_vocabulary_growth(
        _read_field_bigrams(spark, data_dir, ["batch_id"])
    )


def approx_frequent_bigrams(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find the bigrams with a relative frequency of at least ``share`` in ham or in spam messages."""
    bigrams_df = _extract_message_bigrams(
        filter_labelled(read_emails(spark, data_dir)), data_dir, ["label"]
    )
    return vocabulary.estimate_frequent_bigrams(bigrams_df, ["label"], share)


def _read_field_bigrams(
    spark: SparkSession, data_dir: str, keep_cols: Sequence[str]
) -> DataFrame:
    return extract_field_bigrams(
        read_emails(spark, data_dir), read_stop_words(spark, data_dir), keep_cols
    )


def _extract_message_bigrams(
    emails: DataFrame, data_dir: str, keep_cols: Sequence[str]
) -> DataFrame:
    stop_words = read_stop_words(emails.sparkSession, data_dir)
    return emails.select(
        *keep_cols, text.bigrams("message", stop_words).alias("bigrams")
    )
