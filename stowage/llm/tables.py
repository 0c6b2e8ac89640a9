"""Reading the text tables and storing intermediate results where every executor can reach them."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.session import work_dir

# Characters that separate words: the space and the five ASCII controls from tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]"
MIN_SPLITS = "spark.sql.files.minPartitionNum"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared storage and read it back.

    The result no longer depends on the executors that computed it, and both
    sides of a later join start from a plain scan, so that adaptive execution
    can split a hot key.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str = "_row") -> DataFrame:
    """Give every row a number of its own, so that null or repeated ids cannot mix documents.

    The number follows from a row's place in its scan task.  ``df`` must come
    straight from stored files, which give the same places on every reading.
    """
    keep_splits(df.sparkSession)
    return df.withColumn(name, F.monotonically_increasing_id())


def keep_splits(spark: SparkSession) -> None:
    """Cut files into the same scan tasks for the rest of the session.

    Spark sizes the tasks by the cores it has when a scan is planned, so an
    executor lost or added between two scans would otherwise change them.
    """
    if not spark.conf.get(MIN_SPLITS, None):
        cores = spark.conf.get("spark.sql.leafNodeDefaultParallelism", None) or spark.sparkContext.defaultParallelism
        spark.conf.set(MIN_SPLITS, str(cores))


def place_in_files() -> Column:
    """Where a row stands in the stored files it is read from: sorting by this gives the order in which they were written.

    Spark reads large files first, whatever their names.  The names tell the
    writing task and, if it wrote several, the number of the file.
    """
    name = F.col("_metadata.file_name")
    part, file = (F.regexp_extract(name, pattern, 1).try_cast("bigint") for pattern in (r"^part-(\d+)", r"[-.]c(\d+)\."))
    return F.struct(part.alias("part"), file.alias("file"), F.col("_metadata.row_index").alias("row"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def only_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose numbers are in the column ``_row`` of ``kept``."""
    row = free_name(docs, "_row")
    return numbered(docs, row).join(kept.select(F.col("_row").alias(row)), row, "left_semi").drop(row)


def text_of(column: str) -> Column:
    """The text of a column, a null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def shipped(spark: SparkSession) -> SparkSession:
    """The session, after making this package importable in its Python workers, once per application."""
    package = Path(__file__).resolve().parents[1]
    if package.is_dir() and spark.conf.get("stowage.shipped", None) != spark.sparkContext.applicationId:
        archive = Path(tempfile.mkdtemp(prefix="package-")) / f"{package.name}.zip"
        with zipfile.ZipFile(archive, "w") as z:
            for source in sorted(package.rglob("*.py")):
                z.write(source, source.relative_to(package.parent))
        spark.sparkContext.addPyFile(str(archive))
        spark.conf.set("stowage.shipped", spark.sparkContext.applicationId)
    return spark


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path for a storage URI or a plain path."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def for_tasks(df: DataFrame, name: str) -> str:
    """Store rows for the tasks that scan a table, by ``task``; returns the folder for ``task_rows``.

    The task of a row numbered by ``numbered`` is ``task_of("_row")``.  This
    brings to each task what concerns its own rows, without shuffling texts.
    """
    folder = work_dir(df.sparkSession, name)
    df.repartition("task").write.partitionBy("task").parquet(folder)
    return folder


def task_of(row: str) -> Column:
    return F.shiftright(F.col(row), 33)


def task_rows(folder: str, task: int, columns: list[str]) -> pa.Table:
    """In a task: its own rows of what ``for_tasks`` stored."""
    system, root = file_system(f"{folder}/task={task}")
    files = [f.path for f in system.get_file_info(fs.FileSelector(root, allow_not_found=True)) if f.path.endswith(".parquet")]
    found = []
    for path in files:
        with system.open_input_file(path) as f:
            found.append(pq.ParquetFile(f).read(columns))
    return pa.concat_tables(found) if found else pa.table({c: [] for c in columns})
