"""Shared folders and file-system steps.

Jobs that write (loads, exports, archives, stream checkpoints) put their
files under a fresh folder inside the cluster's shared checkpoint folder,
named by the session setting ``spark.checkpoint.dir``.  File-system steps
(completion markers, listings, renames and removal of a failed load's own
files) go through the Hadoop FileSystem of the session, so they work on
HDFS, object stores and local disks alike.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own,
    since there every task runs on this machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set("spark.checkpoint.dir", base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/stowage/{name}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, root: str, name: str = "loads") -> str:
    """Create a catalog database for one run's tables, stored under ``root``."""
    db = f"{name}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{root}/catalog/{db}'")
    return db


def list_in_few_tasks(spark: SparkSession) -> None:
    """For the rest of the session, list many folders or files in a few tasks for each core.

    Spark would start a task for each of them, up to 10,000, which takes far
    longer than the listing itself.  A setting of the user's own stays.
    """
    if not spark.conf.get(LISTING_TASKS, None):
        spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))


class Files:
    """File-system steps through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def stamp(self, p: str) -> tuple[int, int]:
        """(length, modification time) of a file or folder; (-1, -1) when it does not exist."""
        if not self.exists(p):
            return (-1, -1)
        status = self._fs(p).getFileStatus(self._path(p))
        return (int(status.getLen()), int(status.getModificationTime()))

    def list(self, p: str) -> list[tuple[str, bool, int]]:
        """(name, is_directory, length) of the entries directly inside ``p``."""
        if not self.exists(p):
            return []
        return [
            (s.getPath().getName(), bool(s.isDirectory()), int(s.getLen()))
            for s in self._fs(p).listStatus(self._path(p))
        ]

    def remove_tree(self, p: str) -> None:
        """Remove a folder that the calling job created in this run."""
        self._fs(p).delete(self._path(p), True)

    def remove_file(self, p: str) -> None:
        self._fs(p).delete(self._path(p), False)

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs(src).rename(self._path(src), self._path(dst)))

    def mkdirs(self, p: str) -> None:
        self._fs(p).mkdirs(self._path(p))

    def touch(self, p: str) -> None:
        self._fs(p).create(self._path(p), True).close()

    def write_text(self, p: str, text: str) -> None:
        """Write a small new file under a temporary name and rename it, so that no reader sees half of it."""
        temporary = f"{p}.{uuid.uuid4().hex}.tmp"
        out = self._fs(p).create(self._path(temporary), False)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()
        if not self.rename(temporary, p):
            raise FileExistsError(p)

    def read_text(self, p: str) -> str:
        """The content of a small file."""
        source = self._fs(p).open(self._path(p))
        try:
            return bytes(source.readAllBytes()).decode()
        finally:
            source.close()
