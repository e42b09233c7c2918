"""Jobs that resume training an earlier run's models on a stream of precomputed feature rows."""

from functools import partial, reduce
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from mailsieve.learners import (
    BernoulliNaiveBayes,
    KMeans,
    Learner,
    Model,
    MultinomialNaiveBayes,
    NewtonSvm,
)
from mailsieve.learners.naive_bayes import NaiveBayes
from mailsieve.operators import feature_rows
from mailsieve.runtime import cached, run_concurrently
from mailsieve.sources.folders import Folder
from mailsieve.sources.models import ModelStore, SavedModel, get_latest_model
from mailsieve.sources.tables import SCHEMAS
from mailsieve.sources.versioned import VersionedTable
from mailsieve.streaming.job import DeduplicationStore, StreamJob
from mailsieve.streaming.revisions import (
    LandingTable,
    BatchModelHistory,
    cumulative_revisions,
)


class _ResumingJob(StreamJob):
    """Snapshots the saved models on first start, so that restarts use the same base models."""

    def __init__(self, folder: Folder, saved_models: DataFrame):
        super().__init__(folder)
        self.rejected = VersionedTable(folder / "quarantine")
        self._saved = VersionedTable(
            folder / "base_models", SCHEMAS["saved_models"]
        ).commit(saved_models, version=0)
        self._ledger = DeduplicationStore(folder / "delivered", "row_id bigint")

    def _quarantine(self, df: DataFrame, trigger_id: int, need_label: bool) -> None:
        flagged_df = df.withColumn("reason", feature_rows.rejection_reason(need_label))
        self.rejected.commit(flagged_df.filter(col("reason").isNotNull()), trigger_id)


class ResumeNaiveBayes(_ResumingJob):
    """Updates both naive Bayes models with each trigger's new training rows, saving a new version of each."""

    def __init__(self, folder: Folder, saved_models: DataFrame):
        super().__init__(folder, saved_models)
        self._learners = (BernoulliNaiveBayes(), MultinomialNaiveBayes())
        self._bases = {
            learner: get_latest_model(self._saved, learner, learner.can_resume())
            for learner in self._learners
        }
        self._stores = {
            learner: ModelStore(folder / "models" / learner.name)
            for learner in self._learners
        }

    def process(self, df: DataFrame, trigger_id: int) -> None:
        def update_model(learner: NaiveBayes, train_df: DataFrame) -> None:
            self._stores[learner].save(
                learner.update(self._model(learner, before=trigger_id), train_df),
                trigger_id,
            )

        with cached(self._ledger.first_deliveries(df, trigger_id)) as new_df:
            train_df = feature_rows.with_split(
                feature_rows.valid(new_df, need_label=True)
            ).filter("is_train")
            run_concurrently(
                df.sparkSession,
                *(
                    partial(update_model, learner, train_df)
                    for learner in self._learners
                ),
                lambda: self._quarantine(new_df, trigger_id, need_label=True),
                lambda: self._ledger.record(new_df, trigger_id),
            )

    def result(self) -> DataFrame:
        """Return the latest models, with one row per learner, class and dimension."""

        def get_parameters(learner: NaiveBayes) -> DataFrame:
            model_df = self._model(learner).to_frame(self.folder.spark)
            return _with_base_id(
                learner.by_parameter(model_df, ["learner"]), self._bases[learner]
            )

        parameters_df = reduce(DataFrame.union, map(get_parameters, self._learners))
        return parameters_df.select(
            "learner", "class_no", "dim", "base_model_id", "n_rows", "total"
        )

    def _model(self, learner: NaiveBayes, before: int | None = None) -> Model:
        store = self._stores[learner]
        base_model = self._bases[learner]
        if next_version := store.next_version() if before is None else before:
            return store.load(next_version - 1)
        return base_model.model if base_model else learner.untrained()


class _OrderedResumingJob(_ResumingJob):
    """Trains on whole batches in order and saves a model after each. See ``TrainingJob`` for ``open_batches``."""

    learner: ClassVar[Learner]
    needs_label: ClassVar[bool]

    def __init__(
        self, folder: Folder, saved_models: DataFrame, open_batches: int | None = None
    ):
        super().__init__(folder, saved_models)
        self.open_batches = open_batches
        self._base = get_latest_model(self._saved, self.learner)
        self._learning = BatchModelHistory(
            folder / "models" / self.learner.name,
            self.learner,
            self._base and self._base.model,
        )
        schema = "batch_id bigint, is_train boolean, label int, features array<double>"
        self._landed = LandingTable(
            VersionedTable(folder / "rows", schema, partition_by=["batch_id"])
        )

    def process(self, df: DataFrame, trigger_id: int) -> None:
        with cached(self._ledger.first_deliveries(df, trigger_id)) as new_df:
            valid_df = feature_rows.with_split(
                feature_rows.valid(new_df, self.needs_label)
            )
            run_concurrently(
                df.sparkSession,
                lambda: self._landed.table.commit(valid_df.drop("row_id"), trigger_id),
                lambda: self._quarantine(new_df, trigger_id, self.needs_label),
                lambda: self._ledger.record(new_df, trigger_id),
            )
        if self.open_batches is not None:
            self._learning.catch_up(
                self._landed, self._landed.arrivals(self.open_batches)
            )

    def settle(self) -> None:
        self._learning.catch_up(self._landed, self._landed.arrivals())


class ResumeKMeans(_OrderedResumingJob):
    """Resumes k-means training from the saved centroids."""

    learner = KMeans()
    needs_label = False

    def run(self, stream_df: DataFrame, follow: bool = False) -> DataFrame:
        """Run the job only if there are saved centroids to resume from."""
        return super().run(stream_df, follow) if self._base else self.result()

    def result(self) -> DataFrame:
        """Return the latest model, with one row per cluster and dimension."""
        if model_ids := self._learning.model_ids(
            cumulative_revisions(self._landed.arrivals())
        ):
            model = self._learning.store.load(model_ids[-1])
        else:
            model = self._base.model if self._base else self.learner.untrained()
        centroids_df = _with_base_id(
            self.learner.by_coordinate(model.to_frame(self.folder.spark), []),
            self._base,
        )
        return centroids_df.select(
            "cluster_no", "dim", "base_model_id", "n_rows", "centre"
        )


class ResumeLinearSvm(_OrderedResumingJob):
    """Resumes linear SVM training from the saved weights, or from zeros if there are none."""

    learner = NewtonSvm()
    needs_label = True

    def result(self) -> DataFrame:
        """Return the model saved after each batch."""
        models_df = _with_base_id(
            self._learning.models(cumulative_revisions(self._landed.arrivals())),
            self._base,
        )
        return models_df.selectExpr(
            "batch_id",
            "base_model_id",
            "rows_seen",
            "params[0] AS weights",
            "intercept",
        )


def _with_base_id(model_df: DataFrame, base_model: SavedModel | None) -> DataFrame:
    return model_df.withColumn(
        "base_model_id", lit(base_model.model_id if base_model else None).cast("bigint")
    )
