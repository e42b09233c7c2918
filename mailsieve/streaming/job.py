"""Base class for streaming jobs, and a key store for deduplicating across triggers."""

import math
import threading
import time
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from mailsieve.operators.lookup import lookup
from mailsieve.runtime import checkpoint_to_shared_folder
from mailsieve.sources.folders import Folder
from mailsieve.sources.versioned import GrowingTable

TRIGGER_INTERVAL = "1 second"

# In follow mode, work that was waiting for more rows is flushed after this long without a trigger.
IDLE_SECONDS = 10

# PySpark initialises the foreachBatch callback on first use, which is not thread-safe.
_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and all its tables in one folder.

    After a failure, Spark replays the trigger with the same id and rows. To be idempotent,
    ``process`` must read only what earlier triggers wrote and commit under the trigger id.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._busy = threading.Lock()
        self._unsettled_since = math.inf

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply row-level transformations. They are planned with the source, so they can prune its scan."""
        return stream_df

    @abstractmethod
    def process(self, df: DataFrame, trigger_id: int) -> None:
        """Process the prepared rows of one trigger."""

    def settle(self) -> None:
        """Flush work deferred by earlier triggers. Never runs concurrently with ``process``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all triggers processed so far."""

    def start(self, stream_df: DataFrame, follow: bool = False) -> StreamingQuery:
        """Start or resume the query. It drains the source or, with ``follow``, polls every second."""
        trigger_options = (
            {"processingTime": TRIGGER_INTERVAL} if follow else {"availableNow": True}
        )
        writer = self.prepare(stream_df).writeStream.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        with _START_LOCK:
            return (
                writer.foreachBatch(self._take_trigger)
                .trigger(**trigger_options)
                .start()
            )

    def run(self, stream_df: DataFrame, follow: bool = False) -> DataFrame:
        """Run until drained or, with ``follow``, until stopped or interrupted, then flush deferred work."""
        query = self.start(stream_df, follow)
        try:
            while not query.awaitTermination(1):
                if follow:
                    self._settle_if_idle()
        except KeyboardInterrupt:
            if not follow:
                raise
        finally:
            query.stop()
        with self._busy:
            self.settle()
        return self.result()

    def _take_trigger(self, df: DataFrame, trigger_id: int) -> None:
        with self._busy:
            self.process(df, trigger_id)
            self._unsettled_since = time.monotonic()

    def _settle_if_idle(self) -> None:
        with self._busy:
            if time.monotonic() - self._unsettled_since >= IDLE_SECONDS:
                self.settle()
                self._unsettled_since = math.inf


class DeduplicationStore:
    """Tracks the keys seen in a stream, to drop duplicates however late they arrive.

    Without a watermark, ``dropDuplicates`` would keep every key in executor state indefinitely.
    This store uses a table instead, and each trigger scans only the ranges that cover its keys.
    """

    def __init__(self, folder: Folder, key_schema: str):
        self._keys = GrowingTable(folder, key_schema)
        self._names = self._keys.schema.names

    def earlier(self, df: DataFrame, trigger_id: int) -> DataFrame:
        """Return the keys from earlier triggers that ``df`` might duplicate."""
        return self._keys.near(df, trigger_id).drop("version")

    def first_deliveries(
        self, df: DataFrame, trigger_id: int, reduced: DataFrame | None = None
    ) -> DataFrame:
        """Return one row for each key not seen in an earlier trigger.

        To shuffle less data, pass a narrower DataFrame derived from ``df`` as ``reduced``.
        """
        deduplicated_df = (df if reduced is None else reduced).dropDuplicates(
            self._names
        )
        return deduplicated_df.join(
            self.earlier(df, trigger_id), self._names, "left_anti"
        )

    def without_repeats(self, df: DataFrame, trigger_id: int) -> DataFrame:
        """Deduplicate a trigger's own wide rows like ``first_deliveries``, but shuffle only their keys."""
        indexed_df = df.withColumn("_place", monotonically_increasing_id())
        keys_df = indexed_df.select(*self._names, "_place").union(
            self.earlier(df, trigger_id).select("*", lit(-1))
        )
        counts_df = keys_df.groupBy(*self._names).agg(
            F.min("_place").alias("_first"), count("*").alias("_deliveries")
        )
        flagged_df = lookup(
            indexed_df,
            checkpoint_to_shared_folder(counts_df.filter("_deliveries > 1")),
            self._names,
        )
        return flagged_df.filter("nvl(_first, _place) = _place").select(*df.columns)

    def record(self, new_df: DataFrame, trigger_id: int) -> None:
        """Commit a trigger's new keys."""
        self._keys.commit(new_df.select(*self._names), trigger_id)
