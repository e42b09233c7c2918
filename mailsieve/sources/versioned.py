"""Versioned output tables.

Each version is an immutable Parquet directory, ``<table>/version=<n>``, that is committed
atomically. This gives jobs exactly-once output: a stream uses the trigger id as the version, so a
replayed trigger skips the write, and a rerun of a batch job supersedes the previous version
without modifying it.
"""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct
from pyspark.sql.types import StructType

from mailsieve.sources.folders import Folder

# Number of versions merged into one at each compaction level.
FAN_IN = 8

# Maximum number of key ranges used to filter a scan of a table's history.
KEY_RANGES = 32


class VersionedTable:
    """A versioned Parquet table. Use ``latest`` for full snapshots and ``read`` for appended versions."""

    def __init__(
        self,
        folder: Folder,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if schema else None
        self.partition_by = list(partition_by)
        self._next: int | None = None

    def versions(self, before: int | None = None) -> list[int]:
        """List the committed versions, oldest first."""
        return [
            version
            for version in self.folder.numbered("version")
            if before is None or version < before
        ]

    def next_version(self) -> int:
        """Return the next version number. Only the first call lists the table directory."""
        if self._next is None:
            self._next = max(self.versions(), default=-1) + 1
        while self.location(self._next).exists():
            self._next += 1
        return self._next

    def location(self, version: int) -> Folder:
        """Return the folder for the given version."""
        return self.folder / f"version={version}"

    def new_version(self, version: int | None = None) -> AbstractContextManager[Folder]:
        """Open a staging folder for files of any format, to be committed as the given or next version."""
        version = self.next_version() if version is None else version
        if self._next is not None:
            self._next = max(self._next, version)
        return self.location(version).drafted()

    def commit(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Write the rows as the given or next version, unless it already exists, and read it back."""
        version = self.next_version() if version is None else version
        self.schema = self.schema or rows.schema
        if not self.location(version).exists():
            with self.new_version(version) as staging_folder:
                rows.write.partitionBy(*self.partition_by).parquet(staging_folder.path)
        return self.read([version])

    def read(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the given versions, or all by default. Single-version reads support any column names."""
        folders = [
            self.location(version)
            for version in (self.versions() if versions is None else versions)
        ]
        if len(folders) == 1:
            return self._in_order(
                self.folder.spark.read.load(folders[0].path, "parquet", self.schema)
            )
        return self.read_folders(folders)

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest version."""
        if before and self.location(before - 1).exists():
            return self.read([before - 1])
        return self.read(self.versions(before)[-1:])

    def read_folders(self, folders: Iterable[Folder]) -> DataFrame:
        """Read the given version or partition folders of this table."""
        return self._in_order(self._scan(folders).drop("version"))

    def _in_order(self, rows: DataFrame) -> DataFrame:
        return (
            rows.select(*(f"`{name.replace('`', '``')}`" for name in self.schema.names))
            if self.schema
            else rows
        )

    def _scan(self, folders: Iterable[Folder]) -> DataFrame:
        spark = self.folder.spark
        paths = [folder.path for folder in folders]
        schema = (
            StructType(list(self.schema)).add("version", "long")
            if self.schema
            else None
        )
        if paths:
            return spark.read.load(paths, "parquet", schema, basePath=self.folder.path)
        if schema is None:
            raise FileNotFoundError(f"nothing has been saved under {self.folder.path}")
        # limit(0) lets the optimiser detect the empty relation and eliminate joins against it.
        return spark.createDataFrame([], schema).limit(0)


class GrowingTable(VersionedTable):
    """An append-only table for key lookups from a stream. Versions must be contiguous from 0.

    Every ``FAN_IN`` consecutive versions are compacted into a copy sorted by the first column, an
    integer, and those copies are compacted in turn. A million triggers therefore span at most a
    few dozen folders, which are located without a directory listing.
    """

    def __init__(self, folder: Folder, schema: str):
        super().__init__(folder, schema)
        self._merged = VersionedTable(folder / "_merged" / "runs", schema)

    def near(self, rows: DataFrame, before: int) -> DataFrame:
        """Return the stored rows that may match ``rows`` on the first column, with their ``version``.

        Old and new keys fall into separate ranges, so the scan skips the files between them.
        """
        if not before:
            return self._history(0, 0)
        key_col = self.schema.names[0]
        min_key, max_key = rows.agg(F.min(key_col), F.max(key_col)).first()
        bucket_width = 1 if min_key is None else (max_key - min_key) // KEY_RANGES + 1
        key_ranges = (
            rows.groupBy(expr(f"{key_col} div {bucket_width}"))
            .agg(F.min(key_col), F.max(key_col))
            .collect()
        )
        range_filter = reduce(
            or_,
            (col(key_col).between(low, high) for _, low, high in key_ranges),
            lit(False),
        )
        return self._history(0, before).filter(range_filter)

    def _history(self, start: int, stop: int) -> DataFrame:
        """Read versions in ``[start, stop)``, compacting lazily. A compacted copy takes its last version's number."""
        uncompacted, compacted = [], []
        while stop > start:
            last_version, span = stop - 1, 1
            while stop % (span * FAN_IN) == 0:
                span *= FAN_IN
            stop -= span
            if span == 1:
                uncompacted.append(self.location(last_version))
                continue
            compacted.append(self._merged.location(last_version))
            if not compacted[-1].exists():
                span_df = self._history(stop, last_version).unionByName(
                    self._scan([self.location(last_version)])
                )
                self._merged.commit(
                    self._condensed(span_df).orderBy(self.schema.names[0]), last_version
                )
        return (
            self._scan(uncompacted).unionByName(self._merged._scan(compacted))
            if compacted
            else self._scan(uncompacted)
        )

    def _condensed(self, history_df: DataFrame) -> DataFrame:
        return history_df.drop("version")


class KeyedTable(GrowingTable):
    """A table with one current row per key. Each version stores only the changed rows.

    The first column must be the first key column.
    """

    def __init__(self, folder: Folder, schema: str, keys: Sequence[str]):
        super().__init__(folder, schema)
        self.keys = list(keys)

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        stop = self.next_version()
        return (
            self.read(range(stop))
            if stop <= 1
            else self._condensed(self._history(0, stop))
        )

    def matching(
        self, rows: DataFrame, join_keys: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Return the current rows that match ``rows`` on ``join_keys``, which must include the first column."""
        before = self.next_version() if before is None else before
        if not before:
            return self.read([])
        return self._condensed(
            self.near(rows, before).join(
                rows.select(*join_keys).distinct(), list(join_keys), "left_semi"
            )
        )

    def upsert(self, rows: DataFrame) -> None:
        """Commit the rows that are new or differ from the current row for their key."""
        rows = rows.select(*self.schema.names)
        self.commit(rows.subtract(self.current()) if self.next_version() else rows)

    def _condensed(self, history_df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self.schema.names), "version")
        return (
            history_df.groupBy(*self.keys)
            .agg(latest_row.alias("newest"))
            .select("newest.*")
        )


def save(
    rows: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write the rows as a new version of the table in ``folder`` and read them back."""
    return VersionedTable(folder, partition_by=partition_by).commit(rows)


def load(folder: Folder) -> DataFrame:
    """Read the latest version of the table in ``folder``."""
    return VersionedTable(folder).latest()
