"""Model persistence: save models as table rows and look up saved versions."""

from dataclasses import asdict
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc
from pyspark.sql.pandas.types import to_arrow_schema

from mailsieve.learners import Learner, Model
from mailsieve.learners.base import MODEL_SCHEMA
from mailsieve.sources.folders import Folder
from mailsieve.sources.versioned import VersionedTable, save


class SavedModel(NamedTuple):
    """A model and its id. A higher id is newer."""

    model_id: int
    model: Model


def complete_models(
    models: DataFrame, learner: Learner, is_valid: Column | None = None
) -> DataFrame:
    """Return the learner's models, excluding incomplete saves."""
    is_valid = learner.is_complete() if is_valid is None else is_valid
    return models.where((col("learner") == learner.name) & is_valid)


def get_latest_model(
    models: DataFrame, learner: Learner, is_valid: Column | None = None
) -> SavedModel | None:
    """Return the learner's complete model with the highest id, or None if there is none."""
    row = complete_models(models, learner, is_valid).orderBy(desc("model_id")).first()
    return SavedModel(row.model_id, Model.from_row(row)) if row else None


def save_versions(versions: DataFrame, folder: Folder) -> DataFrame:
    """Save all per-batch model versions in a single write, using ``batch_id`` as the ``model_id``."""
    return save(versions.withColumn("model_id", col("batch_id")), folder)


class ModelStore(VersionedTable):
    """Versioned storage for one job's model, with the columns of the ``saved_models`` input table.

    The version number is the ``model_id``. ``settings`` describes the learner and ``featuriser``
    identifies its features. ``batch_id`` is the last batch trained on, ``batches_completed`` is the
    batch count, and ``revision`` distinguishes versions of a batch retrained for late-arriving rows.
    """

    def __init__(self, folder: Folder):
        metadata_ddl = "settings string, featuriser string, batch_id bigint, batches_completed bigint, revision bigint"
        super().__init__(folder, f"model_id bigint, {MODEL_SCHEMA}, {metadata_ddl}")

    def save(
        self, model: Model, model_id: int | None = None, **metadata: int | str | None
    ) -> int:
        """Save the model under the given or next id, and return the id. Skips the write if that version exists.

        A model is a single row, so the file is written directly instead of by a Spark job.
        """
        model_id = self.next_version() if model_id is None else model_id
        if not self.location(model_id).exists():
            row = {"model_id": model_id, **asdict(model), **metadata}
            buffer = pa.BufferOutputStream()
            pq.write_table(
                pa.Table.from_pylist([row], to_arrow_schema(self.schema)), buffer
            )
            with self.new_version(model_id) as staging:
                staging.write_file("model.parquet", buffer.getvalue().to_pybytes())
        return model_id

    def load(self, model_id: int) -> Model:
        """Load a model by id. Raises on a corrupt file, so training never silently restarts from scratch."""
        row = self.read([model_id]).first()
        if row is None or row.params is None:
            raise ValueError(f"the model in {self.location(model_id).path} is damaged")
        return Model.from_row(row)
