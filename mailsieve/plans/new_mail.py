"""Jobs that train spam filters on labelled e-mails and apply the saved filters to incoming mail."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from mailsieve.learners.filters import FILTERS, SavedFilters, fit_filters
from mailsieve.learners.linear import PENALTY
from mailsieve.sources.folders import Folder, output_folder
from mailsieve.sources.models import ModelStore
from mailsieve.sources.streams import envelope_source
from mailsieve.sources.tables import TRAIN_SPLIT, read_emails, read_stop_words
from mailsieve.streaming.filtering import MailFiltering


def train_filters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    table: str = "topic_emails",
    alpha: float = PENALTY,
) -> DataFrame:
    """Train two linear filters, on hashed features and on embeddings, using an e-mail table's train split.

    Saves the ``featuriser`` and both ``models``, and returns their metadata. Nothing is saved unless
    the split contains both ham and spam.
    """
    out = output_folder(spark, out_dir)
    train_df = read_emails(spark, data_dir, table).filter(
        col("split_name") == TRAIN_SPLIT
    )
    fit_filters(train_df, read_stop_words(spark, data_dir), out, alpha)
    model_dfs = (
        ModelStore(out / "models" / name).latest().withColumn("filter_name", lit(name))
        for name in FILTERS
    )
    return reduce(DataFrame.union, model_dfs).select(
        "filter_name", "model_id", "rows_seen", "featuriser"
    )


def filter_new_mail(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    filters_dir: str | None = None,
    source: str | None = None,
    follow: bool = False,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Classify every e-mail from ``topic_envelopes`` or ``source`` with each saved filter.

    ``filters_dir`` is the output of ``train_filters`` and defaults to ``filters`` in the output folder.
    Appends to ``verdicts`` and ``quarantine``. Labels are included in the output but do not affect scores.
    """
    out = output_folder(spark, out_dir)
    job = MailFiltering(
        out, Folder(spark, filters_dir) if filters_dir else out / "filters"
    )
    return job.run(
        envelope_source(spark, data_dir, source, files_per_trigger, "topic_envelopes"),
        follow,
    )


def train_and_filter_new_mail(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Train and save the filters if they do not exist yet, then load them to classify new mail."""
    out = output_folder(spark, out_dir)
    if not SavedFilters.exist(out / "filters"):
        train_filters(spark, data_dir, (out / "filters").path)
    return filter_new_mail(
        spark, data_dir, out.path, files_per_trigger=files_per_trigger
    )
