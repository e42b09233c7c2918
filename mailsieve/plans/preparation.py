"""E-mail preprocessing jobs: cleaning, train/test splitting, label indexing and bigram extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, size, trim

from mailsieve.functions import text
from mailsieve.functions.hashing import SEED, TRAIN_PERCENT, is_train
from mailsieve.operators import classes
from mailsieve.operators.batching import first_rows_per_batch
from mailsieve.operators.emails import TEXT_FIELDS, filter_labelled, normalise
from mailsieve.operators.lookup import lookup
from mailsieve.runtime import checkpoint_to_shared_folder
from mailsieve.sources.tables import read_emails, read_stop_words, read_table

LENGTH_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000


def normalise_emails(
    spark: SparkSession, data_dir: str, *, missing_text: str = text.MISSING_TEXT
) -> DataFrame:
    """Normalise raw e-mails into typed rows with the message length and three trimmed text columns."""
    return normalise(
        read_table(spark, data_dir, "emails"), ["email_id", "batch_id"], missing_text
    )


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = SEED,
    train_percent: int = TRAIN_PERCENT,
) -> DataFrame:
    """Split the e-mails into training and test rows by a hash of their id."""
    is_train_col = is_train("email_id", seed=seed, percent=train_percent).alias(
        "is_train"
    )
    return read_table(spark, data_dir, "emails").select(
        "email_id", "batch_id", is_train_col
    )


def index_labels_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index labels by frequency, both per batch and across all e-mails.

    Where the two differ, per-batch indexing would swap a model's classes between batches. The
    learners therefore use fixed class indices.
    """
    emails_df = read_table(spark, data_dir, "emails")
    labels_df = emails_df.select(
        "email_id", "batch_id", text.clean_text("ham_spam").alias("label_text")
    )
    return classes.index_by_frequency(labels_df).select(
        *labels_df.columns, "label", "overall_label"
    )


def discover_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the classes inferred from the first batch's training rows, plus any labels absent from those rows."""
    emails_df = read_table(spark, data_dir, "emails").filter(
        col("ham_spam").isNotNull()
    )
    return classes.discover(
        emails_df.withColumns(
            {"label_text": trim("ham_spam"), "is_train": is_train("email_id")}
        )
    )


def tokenise_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split subjects and messages into lower-case tokens."""
    token_cols = (text.tokens(field).alias(f"{field}_tokens") for field in TEXT_FIELDS)
    return read_emails(spark, data_dir).select("email_id", *token_cols)


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from subject and message tokens, and count the tokens removed."""
    stop_words = read_stop_words(spark, data_dir)
    token_cols = [f"{field}_tokens" for field in TEXT_FIELDS]
    n_tokens = size(token_cols[0]) + size(token_cols[1])
    return (
        tokenise_emails(spark, data_dir)
        .withColumn("n_before", n_tokens)
        .withColumns(
            {name: text.without_stop_words(name, stop_words) for name in token_cols}
        )
        .select(
            "email_id", *token_cols, (col("n_before") - n_tokens).alias("n_removed")
        )
    )


def email_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the subject and message bigrams from which all features are derived."""
    stop_words = read_stop_words(spark, data_dir)
    bigram_cols = (
        text.bigrams(field, stop_words).alias(f"{field}_bigrams")
        for field in TEXT_FIELDS
    )
    return read_emails(spark, data_dir).select("email_id", *bigram_cols)


def preview_batches(
    spark: SparkSession, data_dir: str, *, rows_per_batch: int = 20
) -> DataFrame:
    """Return the first preprocessed rows of each batch. Only those rows are tokenised."""
    emails_df = read_table(spark, data_dir, "emails")
    preview_df = checkpoint_to_shared_folder(
        first_rows_per_batch(emails_df, "email_id", rows_per_batch).drop("batch_id")
    )
    return lookup(emails_df, preview_df, ["email_id"], "inner").select(
        "batch_id",
        "place",
        "email_id",
        "batch_rows",
        text.clean_text("ham_spam").alias("label_text"),
        text.bigrams("message", read_stop_words(spark, data_dir)).alias(
            "message_bigrams"
        ),
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 message lengths per batch and label."""
    quantiles = percentile_approx(
        "length", list(LENGTH_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        normalise(
            filter_labelled(read_table(spark, data_dir, "emails")),
            ["batch_id", "label"],
        )
        .groupBy("batch_id", "label")
        .agg(
            count("*").alias("n_emails"),
            F.max("length").alias("max_length"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LENGTH_QUANTILES)
            ),
        )
    )
