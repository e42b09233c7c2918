"""The main job: train on a stream of e-mails batch by batch, and evaluate on each batch's holdout set."""

import logging

from pyspark.sql import DataFrame

from mailsieve.functions.hashing import is_train
from mailsieve.learners import KMeans, Learner
from mailsieve.operators.featuriser import Featuriser, SavedFeaturiser
from mailsieve.operators.metrics import evaluate
from mailsieve.sources import logs
from mailsieve.sources.folders import Folder, scratch_folder
from mailsieve.sources.versioned import VersionedTable
from mailsieve.streaming.ingest import RECORD_KEY, EmailIngest, as_raw_emails
from mailsieve.streaming.revisions import (
    BatchTable,
    LandingTable,
    BatchModelHistory,
    Revisions,
    cumulative_revisions,
)

logger = logging.getLogger(__name__)

# Featuriser id used when no saved featuriser is given.
PER_BATCH_FEATURISER_ID = "refitted on every batch"

_FEATURE_SCHEMA = "envelope_id bigint, row_no int, batch_id bigint, label int, is_train boolean, features array<double>"
_METRIC_SCHEMA = (
    "batch_id bigint, n_train bigint, n_test bigint, tp bigint, fp bigint, fn bigint, tn bigint,"
    " r2 double, accuracy double, precision double, recall double, f1 double"
)


class TrainingJob(EmailIngest):
    """Ingests and featurises e-mails, updates the model and logs the metrics.

    Unless a saved ``featuriser`` is given, a new one is fitted on every batch. Learners run
    sequentially in the same folder share its e-mails and features, so a folder is pinned to the
    featuriser of its first run.

    With ``open_batches`` set, each trigger trains on all but the latest ``open_batches`` batches and
    writes only the new log lines under ``live_logs``. Otherwise, training is deferred until
    ``settle``, which suits draining a backlog. Both modes produce the same result.
    """

    def __init__(
        self,
        folder: Folder,
        learner: Learner,
        stop_words: list[str],
        open_batches: int | None = None,
        featuriser: SavedFeaturiser | None = None,
        log_path: str | None = None,
    ):
        super().__init__(folder)
        self.learner = learner
        self.stop_words = stop_words
        self.open_batches = open_batches
        self.featuriser = featuriser
        self.log_path = log_path or logs.log_path(learner.name)
        featuriser_id = _pin_featuriser_identity(
            folder, featuriser.identity if featuriser else PER_BATCH_FEATURISER_ID
        )
        self._landed = LandingTable(self.emails)
        self._features = BatchTable(folder / "features", _FEATURE_SCHEMA)
        self._learning = BatchModelHistory(
            folder / "models" / learner.name, learner, featuriser=featuriser_id
        )
        self._metrics = BatchTable(folder / "metrics" / learner.name, _METRIC_SCHEMA)
        self._live_logs = VersionedTable(folder / "live_logs" / learner.name)

    def process(self, df: DataFrame, trigger_id: int) -> None:
        super().process(df, trigger_id)
        if self.open_batches is not None:
            self._catch_up(self._landed.arrivals(self.open_batches))

    def settle(self) -> None:
        self._catch_up(self._landed.arrivals())

    def result(self) -> DataFrame:
        """Train on pending batches, export the logs, and return every e-mail's features and prediction."""
        self.export()
        return self.predict(self._features.read(self._landed.arrivals()))

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Score feature rows from trained batches, using the model saved after each row's batch."""
        return self._predict(features_df, cumulative_revisions(self._landed.arrivals()))

    def metrics(self) -> DataFrame:
        """Return one row of metrics per trained batch, excluding any made stale by late rows."""
        revisions = cumulative_revisions(self._landed.arrivals())
        missing = self._metrics.missing(revisions)
        return self._metrics.read(
            {
                batch_id: revisions[batch_id]
                for batch_id in revisions
                if batch_id not in missing
            }
        )

    def export(self) -> Folder:
        """Train on pending batches and return a folder with the full run's results, formatted for the reports."""
        self.settle()
        revisions = cumulative_revisions(self._landed.arrivals())
        metrics_version = self._metrics.table.next_version() - 1
        export_folder = VersionedTable(
            self.folder / "logs" / self.learner.name
        ).location(metrics_version)
        if not export_folder.exists():
            with export_folder.drafted() as staging_folder:
                logs.write_learner_log(
                    self._metrics.read(revisions), staging_folder, self.log_path
                )
                if isinstance(self.learner, KMeans):
                    logs.write_clustering_log(
                        self._metrics.read(revisions), staging_folder
                    )
                    logs.write_centroids(
                        self._learning.models(revisions), staging_folder
                    )
        return export_folder

    def _catch_up(self, batch_revisions: Revisions) -> None:
        if changed_batches := self._features.missing(batch_revisions):
            self._featurise(changed_batches)
        self._learning.catch_up(self._features, batch_revisions)
        if unscored_batches := self._metrics.missing(
            cumulative_revisions(batch_revisions)
        ):
            features_df = self._features.read(
                {batch_id: batch_revisions[batch_id] for batch_id in unscored_batches}
            )
            self._metrics.add(
                evaluate(self._predict(features_df, unscored_batches), ["batch_id"]),
                unscored_batches,
            )
            self._report(
                self._metrics.read(unscored_batches), completed=len(batch_revisions)
            )

    def _predict(self, features_df: DataFrame, revisions: Revisions) -> DataFrame:
        return self.learner.predict_each(
            features_df, self._learning.models(revisions), ["batch_id"]
        )

    def _report(self, metrics_df: DataFrame, completed: int) -> None:
        if self.open_batches is not None:
            with self._live_logs.new_version() as staging_folder:
                logs.write_learner_log(metrics_df, staging_folder, self.log_path)
        if logger.isEnabledFor(logging.INFO):
            for row in metrics_df.orderBy("batch_id").toLocalIterator():
                logger.info("%s: %s", self.learner.name, row.asDict())
            logger.info("%s: %d batches completed", self.learner.name, completed)

    def _featurise(self, revisions: Revisions) -> None:
        """Featurise the given batches in a single pass, since their features are independent."""
        emails_df = as_raw_emails(self._landed.read(revisions)).withColumn(
            "is_train", is_train("envelope_id", "row_no")
        )
        passthrough_cols = [*RECORD_KEY, "label", "is_train"]
        if self.featuriser:
            self._features.add(
                self.featuriser.transform(emails_df, passthrough_cols), revisions
            )
            return
        with scratch_folder(self.folder.spark) as scratch:
            featuriser = Featuriser(scratch, self.stop_words, per=["batch_id"])
            self._features.add(
                featuriser.fit_transform(emails_df, passthrough_cols), revisions
            )


def _pin_featuriser_identity(folder: Folder, featuriser_id: str) -> str:
    """Record the folder's featuriser id on first use, and raise ``ValueError`` on a later mismatch."""
    metadata_folder = folder / "feature_space"
    if not metadata_folder.exists():
        with metadata_folder.drafted() as staging_folder:
            staging_folder.write_file("identity.txt", featuriser_id.encode())
    if (stored_id := metadata_folder.read_text("identity.txt")) != featuriser_id:
        raise ValueError(
            f"{folder.path} holds features of another featuriser ({stored_id}); use another output folder"
        )
    return featuriser_id
