"""Folder utilities for Hadoop-compatible file systems, including the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Folder:
    """A path, accessed through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def uri_path(self) -> str:
        """The absolute path without scheme and host, URL-encoded like the file paths that Spark reports."""
        return (
            self._file_system.makeQualified(self._location)
            .toUri()
            .getRawPath()
            .rstrip("/")
        )

    @property
    def is_local(self) -> bool:
        """Whether the path is on a local disk or mount, rather than HDFS or an object store."""
        return self._file_system.getUri().getScheme() == "file"

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._location)

    def numbered(self, name: str) -> list[int]:
        """Return the sorted partition values of the subfolders named ``<name>=<number>``."""
        if not self.exists():
            return []
        children = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._location)
        )
        return sorted(
            int(child.partition("=")[2])
            for child in children
            if child.startswith(f"{name}=")
        )

    def write_file(self, name: str, content: bytes) -> None:
        """Write a small file to this folder. Fails if the file already exists."""
        stream = self._file_system.create((self / name)._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small file in this folder as text."""
        stream = self._file_system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def drafted(self) -> Iterator[Folder]:
        """Create this folder atomically: yield a hidden staging folder, then commit it with a rename.

        Readers never see partial output, and a failed job leaves only the hidden staging folder.
        """
        staging = (
            Folder(self.spark, self.path.rpartition("/")[0])
            / "_drafts"
            / uuid.uuid4().hex
        )
        yield staging
        self._file_system.mkdirs(staging._location)
        if self.exists() or not self._file_system.rename(
            staging._location, self._location
        ):
            raise OSError(
                f"could not commit {self.path}; is another job writing there?"
            )

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


def shared_folder(spark: SparkSession) -> Folder:
    """Return the working folder under ``spark.checkpoint.dir``, which must be accessible to all executors.

    The setting is optional only in local mode.
    """
    if checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None):
        return Folder(spark, checkpoint_dir) / "mailsieve"
    sc = spark.sparkContext
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="mailsieve-"))
    return Folder(spark, sc.getCheckpointDir())


def output_folder(spark: SparkSession, out_dir: str | None) -> Folder:
    """Return the folder at ``out_dir``, defaulting to a unique path under the shared folder."""
    if out_dir is not None:
        return Folder(spark, str(out_dir))
    return shared_folder(spark) / f"output-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Create a uniquely named temporary folder for intermediate tables, and delete it on exit."""
    folder = shared_folder(spark) / f"scratch-{uuid.uuid4().hex}"
    folder._file_system.mkdirs(folder._location)
    try:
        yield folder
    finally:
        folder._file_system.delete(folder._location, True)
