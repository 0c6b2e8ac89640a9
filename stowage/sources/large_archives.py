"""Restoring part archives of any size.

An archive is read where it lies, a piece at a time: the unpacked data is cut
into records at line ends outside quotes, and what is open at the end of a
piece is carried into the next one.  A task therefore holds a piece and a batch
of records, never an archive.  Each archive is read through once to check it,
so that no row of a damaged one is ever seen, and once more for its records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions.decode import csv_field_value, csv_raw_fields
from stowage.operators.conform import BAD_COLUMNS, cast_to_target
from stowage.operators.staging import archive_name_parts, file_name
from stowage.sources.archives import REQUIRED_ENTRIES, spec_of_layout
from stowage.sources.csv import PIECE_BYTES, record_splitter
from stowage.spec import TableSpec

BATCH_BYTES = 8 << 20
TASK_BYTES = 64 << 20
CHECKED = "path string, reason string, layout string, row_count bigint"
RECORDS = "path string, record string"


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Path, length, prefix and part name of the archive files under ``path``; none is opened, and empty ones are passed over."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", True).load(path)
    valid, prefix, part = archive_name_parts(file_name(F.col("path")))
    return listed.select("path", "length", valid.alias("valid"), prefix.alias("prefix"), part.alias("part_name"))


def _readers() -> tuple[Callable, Callable]:
    """Functions for the tasks that check archives and read their records; shipped by value, they need only pyarrow."""
    required, piece_bytes, batch_bytes, split = REQUIRED_ENTRIES, PIECE_BYTES, BATCH_BYTES, record_splitter()

    def opened(uri):
        import zipfile

        import pyarrow.fs as pafs

        if uri.startswith("file:"):
            uri = "/" + uri.removeprefix("file:").lstrip("/")
        system, path = pafs.FileSystem.from_uri(uri) if "://" in uri else (pafs.LocalFileSystem(), uri)
        return zipfile.ZipFile(system.open_input_file(path))

    def records(archive):
        with archive.open("data.csv") as data:
            yield from split(iter(lambda: data.read(piece_bytes), b""))

    def checked(path):
        import zipfile
        import zlib

        try:
            with opened(path) as archive:
                names = archive.namelist()
                if any("/" in n for n in names):
                    return "nested_entry", None, None
                if any(n not in names for n in required):
                    return "unreadable", None, None
                stated = archive.read("count.txt").strip()
                found = sum(1 for _ in records(archive))  # reading an entry to its end also checks its checksum
                layout = archive.read("columns.txt").decode()
                if not stated.isdigit():
                    return "unreadable", layout, None
                return (None if int(stated) == found else "count_mismatch"), layout, found
        except (zipfile.BadZipFile, zlib.error, EOFError, OSError, NotImplementedError, RuntimeError):
            return "damaged", None, None
        except ValueError:
            return "unreadable", None, None

    def check(batches):
        import pandas as pd

        for batch in batches:
            found = [(path, *checked(path)) for path in batch["path"]]
            frame = pd.DataFrame(found, columns=["path", "reason", "layout", "row_count"])
            yield frame.astype({"row_count": "Int64"})

    def read(batches):
        import pandas as pd

        paths, some, size = [], [], 0  # a batch holds the records of many small archives, or some of a large one
        for batch in batches:
            for path in batch["path"]:
                with opened(path) as archive:
                    for record in records(archive):
                        paths.append(path)
                        some.append(record.decode("utf-8", "replace"))
                        size += len(record) + 1
                        if size >= batch_bytes:
                            yield pd.DataFrame({"path": paths, "record": some})
                            paths, some, size = [], [], 0
        yield pd.DataFrame({"path": paths, "record": some}, dtype="object")

    return check, read


def _spread(files: DataFrame) -> DataFrame:
    """Archives dealt out to tasks of about ``TASK_BYTES``, so that many small ones share a task; each core gets a few tasks."""
    count, size = files.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    tasks = max(4 * files.sparkSession.sparkContext.defaultParallelism, size // TASK_BYTES)
    return files.repartitionByRange(max(min(count, tasks), 1), "path")


def _converted(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Records as typed rows with their archive's path; ``_good`` says whether all of a record converts."""
    fields, well_formed = csv_raw_fields(F.col("record"))
    raw = records.select("path", fields.alias("fields"), well_formed.alias("whole"))
    whole = F.col("whole") & (F.size("fields") == len(spec.columns))
    values = [csv_field_value(F.get("fields", F.lit(i))).alias(c.name) for i, c in enumerate(spec.columns)]
    cast = cast_to_target(raw.select("path", whole.alias("_whole"), *values), spec, keep=("path", "_whole"))
    return cast.withColumn("_good", F.col("_whole") & (F.size(BAD_COLUMNS) == 0)).drop("_whole", BAD_COLUMNS)


def restore_large_archives(spark: SparkSession, path: str, work: str, table: str = "archived") -> tuple[DataFrame, DataFrame]:
    """The rows of the good archives under ``path``, and the others with the reason they are refused.

    Rows have the columns that the archives declare, with ``prefix`` and
    ``part_name``; a column that one archive lacks is null there.  An archive is
    refused whole if its name, its zip, its count or its column list is wrong,
    or if one value does not convert.  What was checked and converted is kept in
    the new folder ``work``, so no archive is read more than twice.
    """
    check, read = _readers()
    list_archives(spark, path).write.parquet(f"{work}/listed")  # once: each look at a file's status takes time
    files = spark.read.parquet(f"{work}/listed")
    _spread(files.where("valid")).select("path").mapInPandas(check, CHECKED).write.parquet(f"{work}/checked")
    checked = spark.read.parquet(f"{work}/checked")
    good = checked.where("reason IS NULL")
    layouts = {r.layout: spec_of_layout(spark, r.layout, table) for r in good.select("layout").distinct().collect()}  # one a table version
    converted = None
    for n, (layout, spec) in enumerate((x for x in layouts.items() if x[1])):
        own = files.join(good.where(F.col("layout") == layout), "path", "left_semi")
        records = _spread(own).select("path").mapInPandas(read, RECORDS)
        _converted(records, spec).write.parquet(f"{work}/converted-{n}")
        rows = spark.read.parquet(f"{work}/converted-{n}")
        converted = converted.unionByName(rows, allowMissingColumns=True) if converted else rows
    if converted is None:
        converted = spark.createDataFrame([], "path string, _good boolean")
    bad = converted.where("NOT _good").select("path").distinct()
    rows = files.select("path", "prefix", "part_name").join(converted.join(bad, "path", "left_anti"), "path").drop("path", "_good")
    nameless = F.col("layout").isin([text for text, spec in layouts.items() if not spec])
    refused = files.where("NOT valid").select("path", F.lit("bad_name").alias("reason"))
    refused = refused.unionByName(checked.where("reason IS NOT NULL").select("path", "reason"))
    refused = refused.unionByName(good.where(nameless).select("path", F.lit("columns_mismatch").alias("reason")))
    return rows, refused.unionByName(bad.select("path", F.lit("unreadable").alias("reason")))
