"""Spam filters for raw e-mails: two linear models saved in one directory with their featuriser."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from mailsieve.functions.hashing import HASH_BUCKETS, quick_bucket
from mailsieve.learners import sparse_svm
from mailsieve.learners.base import Model
from mailsieve.learners.linear import PENALTY, NewtonSvm
from mailsieve.operators.emails import filter_labelled, with_label
from mailsieve.operators.featuriser import Featuriser, SavedFeaturiser
from mailsieve.operators.hashed import hash_emails
from mailsieve.runtime import cached, coalesce_small_partitions, run_concurrently
from mailsieve.sources.folders import Folder
from mailsieve.sources.models import ModelStore

# Maps each filter name to a description of how it encodes the featuriser's bigrams as features.
FILTERS = {
    "hashed": f"Murmur3 into {HASH_BUCKETS} buckets per field",
    "embedded": "scaled mean vectors",
}


def fit_filters(
    emails_df: DataFrame, stop_words: list[str], folder: Folder, alpha: float = PENALTY
) -> None:
    """Fit and save the featuriser (all e-mails) and both filters (labelled e-mails). No-op if a class is missing."""
    train_df = filter_labelled(emails_df)
    keep_cols = ["email_id", "label"]
    n_rows, n_spam = train_df.selectExpr("count(*)", "count_if(label = 1)").first()
    if not 0 < n_spam < n_rows:
        return

    def fit_hashed() -> Model:
        return sparse_svm.fit(
            hash_emails(train_df, stop_words, keep_cols, quick_bucket), alpha
        )

    def fit_embedded() -> Model:
        features_df = Featuriser(folder / "featuriser", stop_words).fit_transform(
            with_label(emails_df), keep_cols
        )
        with cached(features_df.select("label", "features").dropna()) as labelled_df:
            return (
                NewtonSvm(alpha=alpha)
                .fit(coalesce_small_partitions(labelled_df, n_rows))
                .model
            )

    models = run_concurrently(folder.spark, fit_hashed, fit_embedded)
    featuriser_id = SavedFeaturiser(folder / "featuriser").identity
    for (name, feature_settings), model in zip(FILTERS.items(), models):
        ModelStore(folder / "models" / name).save(
            model, settings=feature_settings, featuriser=featuriser_id
        )


class SavedFilters:
    """The latest filters saved in a directory. Rejects models whose featuriser or feature settings do not match."""

    def __init__(self, folder: Folder):
        self._featuriser = SavedFeaturiser(folder / "featuriser")
        self._models = {}
        for name, feature_settings in FILTERS.items():
            row = ModelStore(folder / "models" / name).latest().first()
            if (row.settings, row.featuriser) != (
                feature_settings,
                self._featuriser.identity,
            ):
                raise ValueError(
                    f"the {name} filter in {folder.path} was saved with another featuriser; train again"
                )
            self._models[name] = Model.from_row(row)

    @staticmethod
    def exist(folder: Folder) -> bool:
        """Return whether every filter has a saved model."""
        return all(ModelStore(folder / "models" / name).versions() for name in FILTERS)

    def verdicts(self, emails_df: DataFrame, key_cols: list[str]) -> DataFrame:
        """Return ``score`` and ``prediction`` per e-mail and ``filter_name``. ``key_cols`` identifies an e-mail."""
        hashed_df = hash_emails(
            emails_df, self._featuriser.stop_words, key_cols, quick_bucket
        )
        scored_dfs = {
            "hashed": hashed_df.withColumn(
                "score", sparse_svm.score(self._models["hashed"])
            ),
            "embedded": NewtonSvm().predict(
                self._featuriser.transform(emails_df, key_cols),
                self._models["embedded"],
            ),
        }
        first_df, second_df = (
            df.select(lit(name).alias("filter_name"), *key_cols, "score")
            for name, df in scored_dfs.items()
        )
        return first_df.union(second_df).withColumn(
            "prediction", (col("score") > 0).cast("int")
        )
