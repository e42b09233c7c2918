"""Streaming jobs that maintain one summary row per batch, second or run.

Each trigger is aggregated by key and merged with the stored rows for those keys, and only the
changed rows are written. The summaries are therefore independent of trigger boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, try_divide

from mailsieve.functions import json_text
from mailsieve.operators import envelopes, metric_logs
from mailsieve.operators.ordering import number_rows
from mailsieve.runtime import cached, ensure_min_partitions, run_concurrently
from mailsieve.sources.folders import Folder
from mailsieve.sources.streams import as_envelopes
from mailsieve.sources.versioned import KeyedTable
from mailsieve.streaming.job import DeduplicationStore, StreamJob


class BatchCounter(StreamJob):
    """Counts envelopes and records per batch, and numbers the non-empty batches."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        schema = "batch_id bigint, n_envelopes bigint, n_rows bigint"
        self._progress = KeyedTable(folder / "progress", schema, ["batch_id"])
        self._ledger = DeduplicationStore(folder / "delivered", "envelope_id bigint")

    def process(self, df: DataFrame, trigger_id: int) -> None:
        def update_counts(new_df: DataFrame) -> None:
            _upsert_aggregates(
                self._progress, new_df, _sums("n_envelopes", "n_rows"), trigger_id
            )

        if "envelope_id" not in df.columns:
            with cached(_envelope_sizes(as_envelopes(df, trigger_id))) as new_df:
                update_counts(new_df)
            return
        with cached(
            self._ledger.first_deliveries(
                df, trigger_id, reduced=_envelope_sizes(ensure_min_partitions(df))
            )
        ) as new_df:
            run_concurrently(
                df.sparkSession,
                lambda: update_counts(new_df),
                lambda: self._ledger.record(new_df, trigger_id),
            )

    def result(self) -> DataFrame:
        return number_rows(
            self._progress.current(), [], "batch_id", "batches_completed", start=1
        )


class ArrivalMonitor(StreamJob):
    """Aggregates arrival statistics per second, using each envelope's ``received_at`` as event time."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._seconds = KeyedTable(
            folder / "arrivals",
            "epoch_second bigint, n_deliveries bigint, n_envelopes bigint, n_chars bigint,"
            " lowest_batch_id bigint, highest_batch_id bigint",
            ["epoch_second"],
        )
        self._ledger = DeduplicationStore(folder / "delivered", "envelope_id bigint")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(
            "envelope_id",
            "batch_id",
            "unix_seconds(received_at) AS epoch_second",
            "coalesce(length(payload), 0) AS size",
        )

    def process(self, df: DataFrame, trigger_id: int) -> None:
        seen_keys_df = self._ledger.earlier(df, trigger_id).withColumn(
            "is_repeat", lit(True)
        )
        deliveries_df = (
            df.groupBy(*df.columns).count().join(seen_keys_df, "envelope_id", "left")
        )
        agg_exprs = [
            *_sums("n_deliveries", "n_envelopes", "n_chars"),
            F.min("lowest_batch_id").alias("lowest_batch_id"),
            F.max("highest_batch_id").alias("highest_batch_id"),
        ]
        with cached(deliveries_df):
            updates_df = deliveries_df.selectExpr(
                "epoch_second",
                "count AS n_deliveries",
                "if(is_repeat, 0, 1) AS n_envelopes",
                "if(is_repeat, 0, size) AS n_chars",
                "batch_id AS lowest_batch_id",
                "batch_id AS highest_batch_id",
            )
            run_concurrently(
                df.sparkSession,
                lambda: _upsert_aggregates(
                    self._seconds, updates_df, agg_exprs, trigger_id
                ),
                lambda: self._ledger.record(
                    deliveries_df.filter("is_repeat IS NULL"), trigger_id
                ),
            )

    def result(self) -> DataFrame:
        return self._seconds.current()


class RunStatus(StreamJob):
    """Tracks each run's batch count, latest metrics and mean accuracy from its metric logs."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._status = KeyedTable(
            folder / "status",
            "experiment_id bigint, file_path string, model string, n_batches bigint, last_line_no int,"
            " last_accuracy double, last_f1 double, accuracy_sum double, n_accuracies bigint",
            metric_logs.RUN_KEYS,
        )
        self._ledger = DeduplicationStore(
            folder / "delivered", "experiment_id bigint, file_path string, line_no int"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("received_at")

    def process(self, df: DataFrame, trigger_id: int) -> None:
        agg_exprs = [
            *_sums("n_batches", "accuracy_sum", "n_accuracies"),
            F.max("model").alias("model"),
            *(
                max_by(name, "last_line_no").alias(name)
                for name in ("last_line_no", "last_accuracy", "last_f1")
            ),
        ]
        lines_df = metric_logs.filter_valid_lines(
            metric_logs.parse(ensure_min_partitions(df))
        )
        lines_df = lines_df.select(
            *metric_logs.RUN_KEYS, "line_no", "model", "accuracy", "f1"
        )
        with cached(
            self._ledger.first_deliveries(df, trigger_id, reduced=lines_df)
        ) as new_df:
            updates_df = new_df.selectExpr(
                *metric_logs.RUN_KEYS,
                "model",
                "1L AS n_batches",
                "line_no AS last_line_no",
                "accuracy AS last_accuracy",
                "f1 AS last_f1",
                "accuracy AS accuracy_sum",
                "if(accuracy IS NULL, 0, 1) AS n_accuracies",
            )
            run_concurrently(
                df.sparkSession,
                lambda: _upsert_aggregates(
                    self._status, updates_df, agg_exprs, trigger_id
                ),
                lambda: self._ledger.record(new_df, trigger_id),
            )

    def result(self) -> DataFrame:
        status_df = self._status.current().withColumn(
            "mean_accuracy", try_divide("accuracy_sum", "n_accuracies")
        )
        return status_df.drop("accuracy_sum", "n_accuracies")


def _envelope_sizes(df: DataFrame) -> DataFrame:
    valid_df = envelopes.classify(
        df.filter(json_text.starts_with_bracket(col("payload"), "{"))
    ).filter("status = 'records'")
    return valid_df.selectExpr(
        "envelope_id", "batch_id", "1L AS n_envelopes", "n_entries AS n_rows"
    )


def _sums(*col_names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in col_names]


def _upsert_aggregates(
    table: KeyedTable,
    updates_df: DataFrame,
    agg_exprs: Sequence[Column],
    trigger_id: int,
) -> None:
    """Merge ``updates_df``, which must have the table's columns, into the table using ``agg_exprs``."""
    columns = table.schema.names
    combined_df = table.matching(updates_df, table.keys, before=trigger_id).unionByName(
        updates_df.select(*columns)
    )
    table.commit(
        combined_df.groupBy(*table.keys).agg(*agg_exprs).select(*columns), trigger_id
    )
