"""Streaming jobs that classify e-mails and maintain a filter's feature counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_filter

from mailsieve.functions import vectors
from mailsieve.functions.hashing import HASH_BUCKETS
from mailsieve.learners import NewtonSvm
from mailsieve.learners.filters import SavedFilters
from mailsieve.operators import envelopes
from mailsieve.operators.emails import (
    TEXT_FIELDS,
    extract_field_bigrams,
    filter_labelled,
    with_label,
)
from mailsieve.operators.embedding import embed_fields
from mailsieve.operators.hashed import CLASS_SIZE_DIM, count_by_class, hash_emails
from mailsieve.operators.scaling import rescale
from mailsieve.runtime import ensure_min_partitions
from mailsieve.sources.folders import Folder
from mailsieve.sources.models import get_latest_model
from mailsieve.sources.versioned import VersionedTable
from mailsieve.streaming.ingest import EnvelopeJob
from mailsieve.streaming.job import StreamJob

# A single e-mail has no batch min and max to scale by, so this fixed range is mapped to [0, 1].
VECTOR_RANGE = (-0.25, 0.25)

# Decision threshold: a score this close to zero is not evidence of spam.
MIN_SPAM_SCORE = 1e-9


class EmailScoring(StreamJob):
    """Appends a prediction for each e-mail, using saved bigram vectors and the latest linear model."""

    def __init__(
        self,
        folder: Folder,
        saved_models: DataFrame,
        vocabulary: DataFrame,
        stop_words: list[str],
    ):
        super().__init__(folder)
        self._learner = NewtonSvm(cut_off=MIN_SPAM_SCORE)
        self._saved = get_latest_model(saved_models, self._learner)
        self._vocabulary = vocabulary
        self._stop_words = stop_words
        schema = "email_id bigint, model_id bigint, score double, prediction int"
        self._verdicts = VersionedTable(folder / "verdicts", schema)

    def run(self, stream_df: DataFrame, follow: bool = False) -> DataFrame:
        """Run the job. Without a model, leave the stream unread so that a later run misses no e-mails."""
        return super().run(stream_df, follow) if self._saved else self.result()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("email_id", *TEXT_FIELDS)

    def process(self, df: DataFrame, trigger_id: int) -> None:
        bigrams_df = extract_field_bigrams(
            ensure_min_partitions(df, "email_id"), self._stop_words, ["email_id"]
        )
        lower_bounds, upper_bounds = (
            vectors.constant([bound] * self._learner.width) for bound in VECTOR_RANGE
        )
        features_df = rescale(
            embed_fields(bigrams_df, self._vocabulary), lower_bounds, upper_bounds
        )
        model_id = lit(self._saved.model_id).cast("bigint").alias("model_id")
        scored_df = self._learner.predict(features_df, self._saved.model)
        self._verdicts.commit(
            scored_df.select("email_id", model_id, "score", "prediction"), trigger_id
        )

    def result(self) -> DataFrame:
        return self._verdicts.read()


class MailFiltering(EnvelopeJob):
    """Appends each saved filter's prediction for every e-mail in the envelopes, labelled or not.

    Records that do not match the e-mail schema go to ``quarantine/records``, one row per field.
    """

    def __init__(self, folder: Folder, filters_folder: Folder):
        super().__init__(folder)
        self._filters = (
            SavedFilters(filters_folder) if SavedFilters.exist(filters_folder) else None
        )
        schema = "filter_name string, envelope_id bigint, row_no int, label int, score double, prediction int"
        self._verdicts = VersionedTable(folder / "verdicts", schema)

    def run(self, stream_df: DataFrame, follow: bool = False) -> DataFrame:
        """Run the job. Without filters, leave the stream unread so that a later run misses no e-mails."""
        return super().run(stream_df, follow) if self._filters else self.result()

    def outputs(self, parsed_df: DataFrame) -> dict[VersionedTable, DataFrame]:
        def filter_records(is_email: bool) -> DataFrame:
            return parsed_df.withColumn(
                "records",
                map_filter("records", lambda _, x: envelopes.is_email(x) == is_email),
            )

        emails_df = with_label(envelopes.unpack_emails(filter_records(is_email=True)))
        passthrough_cols = [
            name for name in emails_df.columns if name not in envelopes.EMAIL_FIELDS
        ]
        return {
            self._verdicts: self._filters.verdicts(emails_df, passthrough_cols),
            self.rejected_records: envelopes.unpack_fields(
                filter_records(is_email=False), keep_empty=True
            ),
        }

    def result(self) -> DataFrame:
        return self._verdicts.read()


class HashedCounts(StreamJob):
    """Maintains counts per class and hash bucket. The size is bounded, so each version is a full snapshot."""

    def __init__(self, folder: Folder, stop_words: list[str]):
        super().__init__(folder)
        self._stop_words = stop_words
        self._counts = VersionedTable(
            folder / "counts", "label int, dim int, occurrences bigint, n_emails bigint"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_labelled(stream_df).select("email_id", "label", *TEXT_FIELDS)

    def process(self, df: DataFrame, trigger_id: int) -> None:
        new_counts_df = count_by_class(
            hash_emails(
                ensure_min_partitions(df, "email_id"), self._stop_words, ["label"]
            )
        )
        agg_exprs = (F.sum(name).alias(name) for name in ("occurrences", "n_emails"))
        merged_df = (
            self._counts.latest(before=trigger_id)
            .unionByName(new_counts_df)
            .groupBy("label", "dim")
            .agg(*agg_exprs)
        )
        self._counts.commit(merged_df, trigger_id)

    def result(self) -> DataFrame:
        counts_df = self._counts.latest()
        is_class_size = col("dim") == CLASS_SIZE_DIM
        class_sizes_df = counts_df.filter(is_class_size).selectExpr(
            "label", "n_emails AS class_emails"
        )
        return (
            counts_df.filter(~is_class_size)
            .join(class_sizes_df, "label")
            .select(
                "label",
                lit(list(TEXT_FIELDS))[(col("dim") / HASH_BUCKETS).cast("int")].alias(
                    "field_name"
                ),
                (col("dim") % HASH_BUCKETS).alias("bucket"),
                "occurrences",
                "n_emails",
                "class_emails",
            )
        )
