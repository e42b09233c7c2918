"""Preprocess e-mails with raw ``subject``, ``message`` and ``ham_spam`` columns."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    octet_length,
    struct,
)

from mailsieve.functions import text
from mailsieve.functions.labels import encode_label
from mailsieve.runtime import repartition_if_oversized, cached

# Text fields, in feature vector order.
TEXT_FIELDS = ("subject", "message")

# Column names of the text fields in the typed e-mail table.
TYPED_COLUMN_NAMES = {"subject": "subject_of_message", "message": "content_of_message"}

# Approximate input text size per cached partition. The resulting bigrams are about three times as large.
TEXT_BYTES_PER_TASK = 8 << 20

# Estimated overhead per e-mail, excluding its text fields.
_ROW_BYTES = 32


def normalise(
    emails: DataFrame,
    keep_columns: Sequence[str],
    missing_text: str = text.MISSING_TEXT,
) -> DataFrame:
    """Build the typed e-mail table: the untrimmed message ``length`` and the three cleaned text columns."""
    return emails.select(
        *keep_columns,
        length(text.fill_missing("message", missing_text))
        .cast("bigint")
        .alias("length"),
        *(
            text.clean_text(field, missing_text).alias(TYPED_COLUMN_NAMES[field])
            for field in TEXT_FIELDS
        ),
        text.clean_text("ham_spam", missing_text).alias("ham_spam"),
    )


def with_label(emails: DataFrame) -> DataFrame:
    """Add ``label``: 0 for ham, 1 for spam and null for anything else."""
    return emails.withColumn("label", encode_label("ham_spam"))


def filter_labelled(emails: DataFrame) -> DataFrame:
    """Return the e-mails labelled ham or spam, with their ``label``."""
    return with_label(emails).filter(col("label").isNotNull())


def filter_unlabelled(emails: DataFrame) -> DataFrame:
    """Return the e-mails whose label is missing or unknown."""
    return emails.filter(encode_label("ham_spam").isNull())


def extract_field_bigrams(
    emails: DataFrame, stop_words: Sequence[str], keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per e-mail and text field, with ``field_name`` and the field's ``bigrams``."""
    fields = array(
        *(
            struct(lit(field).alias("field_name"), col(field).alias("text"))
            for field in TEXT_FIELDS
        )
    )
    return emails.select(*keep_columns, inline(fields)).select(
        *keep_columns, "field_name", text.bigrams("text", stop_words).alias("bigrams")
    )


def cached_bigrams(
    emails: DataFrame, stop_words: Sequence[str], keep_columns: Sequence[str]
) -> AbstractContextManager[DataFrame]:
    """Cache ``extract_field_bigrams`` in size-bounded partitions. ``keep_columns`` must identify an e-mail."""
    row_bytes = sum(
        (coalesce(octet_length(field), lit(0)) for field in TEXT_FIELDS),
        lit(_ROW_BYTES).cast("bigint"),
    )
    return cached(
        extract_field_bigrams(
            repartition_if_oversized(
                emails, row_bytes, TEXT_BYTES_PER_TASK, *keep_columns
            ),
            stop_words,
            keep_columns,
        )
    )
