"""Shared file system utilities: folders, scratch space and staged commits."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Spark defaults to the deprecated INT96 type, which lacks the statistics needed for data skipping.
TIMESTAMP_STATS_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
_PENDING = "_pending"


class Folder:
    """A folder on any Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it for files."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def _visible_entries(self) -> Iterator[tuple[str, JavaObject]]:
        statuses = self._files.listStatus(self._path) if self.exists() else ()
        entries = ((status.getPath().getName(), status) for status in statuses)
        return (
            (name, status)
            for name, status in entries
            if not name.startswith((".", "_"))
        )

    def names(self) -> list[str]:
        """List the names of non-hidden direct children. Empty if the folder does not exist."""
        return sorted(name for name, _ in self._visible_entries())

    def file_sizes(self) -> list[int]:
        return [status.getLen() for _, status in self._visible_entries()]

    def is_empty(self) -> bool:
        return not any(self._visible_entries())

    def move_to(self, target: Folder) -> None:
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")


class OwnedFolder(Folder):
    """A uniquely named folder created by this run. Only these folders can be removed."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def shared_root(spark: SparkSession) -> str:
    """This application's folder inside `spark.checkpoint.dir`.

    Only a local session may leave the setting out, as only there do all tasks share one disk.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if configured_dir is None and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="chattergauge-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = OwnedFolder(Folder(spark, shared_root(spark)), prefix)
    folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet on shared storage, for plans that use them several times.

    The table survives executor loss, supports column pruning, and gives Spark accurate size
    statistics for deciding whether to broadcast it.
    """
    spark = rows.sparkSession
    table_path = create_scratch_folder(spark, "intermediate")
    rows.write.parquet(table_path, mode="append")
    return spark.read.schema(rows.schema).parquet(table_path)


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage to truncate lineage between iterations."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context, unless they are already cached."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def replacing_entries(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a staging path whose entries replace the same-named entries in `root` on success.

    A single rename commits all entries, and no change is visible before it. If the job crashes
    while moving them into place, readers find the rest through `list_pending_entries` and the next
    writer completes the moves. Other entries are unaffected. Replaced entries are retained under
    `_replaced/<time>` so that a bad model or rebuild can be rolled back.
    """
    target = Folder(spark, root)
    apply_pending_commits(target)
    staging = OwnedFolder(target / "_staging", f"{datetime.now(UTC):%Y%m%dT%H%M%S}")
    try:
        yield staging.path
        staging.move_to(target / f"{_PENDING}/{staging.name}")
    finally:
        staging.remove()
    apply_pending_commits(target)


def list_pending_entries(root: Folder) -> dict[str, Folder]:
    """Return committed entries not yet moved into `root`. They supersede same-named entries."""
    commits = (root / f"{_PENDING}/{commit}" for commit in (root / _PENDING).names())
    return {name: commit / name for commit in commits for name in commit.names()}


def list_current_entries(root: Folder) -> dict[str, Folder]:
    return {name: root / name for name in root.names()} | list_pending_entries(root)


def apply_pending_commits(root: Folder) -> None:
    for commit in (root / _PENDING).names():
        pending_folder = root / f"{_PENDING}/{commit}"
        backup_folder = root / f"_replaced/{commit}"
        for name in pending_folder.names():
            if (root / name).exists():
                (root / name).move_to(backup_folder / name)
            (pending_folder / name).move_to(root / name)
        pending_folder.move_to(backup_folder / "_finished")
