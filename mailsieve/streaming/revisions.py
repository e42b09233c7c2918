"""Incremental training on whole batches in ``batch_id`` order, from rows that arrive out of order.

Rows are first written to a landing table, by trigger and batch. The *revision* of a derived output
is the last trigger that delivered rows it depends on: a batch's features depend on that batch, and
its model on that batch and all earlier ones. Any output missing at its current revision is
computed. This lets jobs resume after a stop, makes replays idempotent, and limits retraining after
a late envelope to its batch and later ones.

Committed versions are immutable, so a job inspects each one once and caches its metadata. A
trigger then lists and reads only its own batches, however long the stream has run.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property
from itertools import accumulate, takewhile

from pyspark.sql import DataFrame

from mailsieve.learners import Learner, Model
from mailsieve.operators.lookup import lookup
from mailsieve.runtime import create_small_dataframe
from mailsieve.sources.folders import Folder
from mailsieve.sources.models import ModelStore
from mailsieve.sources.versioned import VersionedTable

# Maps batch id to revision, in batch order.
Revisions = Mapping[int, int]


class _BatchPartitionedTable:
    """A table partitioned by batch, with contiguous versions starting at 0."""

    def __init__(self, table: VersionedTable):
        self.table = table
        self._n_listed = 0

    def _new_folders(self) -> Iterator[tuple[int, int, Folder]]:
        """Yield the version, batch id and folder of each newly discovered partition."""
        for version in range(self._n_listed, self.table.next_version()):
            location = self.table.location(version)
            yield from (
                (version, batch_id, location / f"batch_id={batch_id}")
                for batch_id in location.numbered("batch_id")
            )
            self._n_listed = version + 1


class LandingTable(_BatchPartitionedTable):
    """Stores rows as they arrive, with one version per trigger."""

    def __init__(self, table: VersionedTable):
        super().__init__(table)
        self._folders: dict[int, dict[int, Folder]] = defaultdict(dict)

    def arrivals(self, open_batches: int = 0) -> Revisions:
        """Return the last trigger that delivered rows for each batch, excluding the highest ``open_batches``."""
        for trigger_id, batch_id, folder in self._new_folders():
            self._folders[batch_id][trigger_id] = folder
        closed_batch_ids = sorted(self._folders)[
            : max(len(self._folders) - open_batches, 0)
        ]
        return {batch_id: max(self._folders[batch_id]) for batch_id in closed_batch_ids}

    def read(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, which must have been returned by ``arrivals``."""
        return self.table.read_folders(
            folder
            for batch_id in batch_ids
            for folder in self._folders[batch_id].values()
        )


class BatchTable(_BatchPartitionedTable):
    """Stores rows that are derived per batch and recomputed when the batch's revision changes."""

    def __init__(self, folder: Folder, schema: str):
        super().__init__(
            VersionedTable(
                folder,
                f"{schema}, revision bigint",
                partition_by=["batch_id", "revision"],
            )
        )
        self._folders: dict[tuple[int, int], Folder] = {}

    def missing(self, revisions: Revisions) -> Revisions:
        """Return the batches that are not stored at the requested revision."""
        partitions = self._stored()
        return dict(entry for entry in revisions.items() if entry not in partitions)

    def add(self, df: DataFrame, revisions: Revisions) -> None:
        """Write all rows of the given batches in one commit, rebalanced into evenly sized files."""
        entries = [
            {"batch_id": batch_id, "revision": revision}
            for batch_id, revision in revisions.items()
        ]
        df = lookup(
            df,
            create_small_dataframe(
                df.sparkSession, entries, "batch_id bigint, revision bigint"
            ),
            ["batch_id"],
        )
        self.table.commit(
            df.select(*self.table.schema.names).hint("rebalance", "batch_id")
        )

    def read(self, revisions: Revisions) -> DataFrame:
        """Read the given batches at the requested revisions."""
        partitions = self._stored()
        return self.table.read_folders(
            partitions[entry] for entry in revisions.items()
        ).drop("revision")

    def _stored(self) -> dict[tuple[int, int], Folder]:
        for _, batch_id, folder in self._new_folders():
            self._folders |= {
                (batch_id, n): folder / f"revision={n}"
                for n in folder.numbered("revision")
            }
        return self._folders


def cumulative_revisions(batch_revisions: Revisions) -> Revisions:
    """Return the running maximum revision, for outputs that depend on a batch and all earlier ones."""
    return dict(zip(batch_revisions, accumulate(batch_revisions.values(), max)))


class BatchModelHistory:
    """Stores a learner's models, one per batch and revision. ``featuriser`` identifies the feature space.

    Raises ``ValueError`` if the folder holds models with different settings or a different featuriser.
    """

    def __init__(
        self,
        folder: Folder,
        learner: Learner,
        start: Model | None = None,
        featuriser: str | None = None,
    ):
        self.store = ModelStore(folder)
        self._learner = learner
        self._start = start
        self._origin = {"settings": repr(learner), "featuriser": featuriser}

    def catch_up(
        self, source_table: LandingTable | BatchTable, batch_revisions: Revisions
    ) -> None:
        """Train and save any missing or stale batch models, resuming from the last up-to-date one."""
        model_revisions = cumulative_revisions(batch_revisions)
        model_ids = self.model_ids(
            dict(takewhile(self._stored.__contains__, model_revisions.items()))
        )
        if pending_batches := dict(list(batch_revisions.items())[len(model_ids) :]):
            initial_model = self.store.load(model_ids[-1]) if model_ids else self._start
            trained_models = self._learner.learn_in_order(
                source_table.read(pending_batches), initial_model
            )
            for n_completed, (batch_id, model) in enumerate(
                trained_models, len(model_ids) + 1
            ):
                progress = {
                    "batch_id": batch_id,
                    "batches_completed": n_completed,
                    "revision": model_revisions[batch_id],
                }
                self._stored[batch_id, model_revisions[batch_id]] = self.store.save(
                    model, **self._origin, **progress
                )

    def model_ids(self, revisions: Revisions) -> list[int]:
        """Return the model ids for the given batches, which must already be trained."""
        return [self._stored[entry] for entry in revisions.items()]

    def models(self, revisions: Revisions) -> DataFrame:
        """Read the models for the given batches, which must already be trained."""
        return self.store.read(self.model_ids(revisions))

    @cached_property
    def _stored(self) -> dict[tuple[int, int], int]:
        model_index = {}
        for row in (
            self.store.read()
            .select("batch_id", "revision", "model_id", *self._origin)
            .toLocalIterator()
        ):
            if any(row[name] != value for name, value in self._origin.items()):
                stored_config = f"{row.settings} on the features {row.featuriser}"
                raise ValueError(
                    f"{self.store.folder.path} holds models of {stored_config}; use another output folder"
                )
            model_index[row.batch_id, row.revision] = row.model_id
        return model_index
