"""Moving the parts of a live table from one storage volume to others.

Volumes may be different file systems, where nothing can be renamed across.
Tasks copy the files, read each copy back and compare its checksum with the
original's, and only then give it its name.  A part changes over in the catalog
in one step, after all its files have arrived: readers see the old or the new
files, never both, and a job killed at any moment is simply run again.

The original files stay on the old volume and are returned, so that whoever
retires it can remove them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators.layout import PARTITION_ID
from stowage.operators.staging import volume_number
from stowage.sinks import parts as P

COPIES = "source string, target string, length bigint, checksum string"


@dataclass(frozen=True)
class Move:
    """A part and the folders that hold its files before and after."""

    load_id: str
    partition: str
    source: str
    target: str


def _local(uri: str) -> str:
    return "/" + uri.removeprefix("file:").lstrip("/") if uri.startswith("file:") else uri


def part_folders(spark: SparkSession, table: str) -> list[tuple[str, str, str]]:
    """(load id, partition id, folder) of every live part that has files, from a scan that reads no data columns."""
    # File paths come URL-encoded.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    folder = F.regexp_replace(path, "/[^/]+$", "").alias("folder")
    return [tuple(r) for r in spark.table(table).select(P.LOAD_ID, PARTITION_ID, folder).distinct().collect()]


def _make_copier():
    """Copies files in a task; shipped by value, it needs only pyarrow."""

    def opened(uri):
        import pyarrow.fs as pafs

        if uri.startswith("file:"):
            uri = "/" + uri.removeprefix("file:").lstrip("/")
        return pafs.FileSystem.from_uri(uri) if "://" in uri else (pafs.LocalFileSystem(), uri)

    def checksum(system, path, out=None):
        import hashlib

        digest = hashlib.sha256()
        with system.open_input_stream(path, compression=None) as stream:
            while piece := stream.read(8 << 20):
                digest.update(piece)
                if out:
                    out.write(piece)
        return digest.hexdigest()

    def copy(source, target):
        import uuid

        import pyarrow.fs as pafs

        (here, original), (there, final) = opened(source), opened(target)
        if there.get_file_info(final).type == pafs.FileType.File and checksum(there, final) == (known := checksum(here, original)):
            return known  # an earlier run got this far
        folder, _, name = final.rpartition("/")
        there.create_dir(folder, recursive=True)
        temporary = f"{folder}/_copying-{uuid.uuid4().hex}-{name}"  # readers pass over such names
        with there.open_output_stream(temporary, compression=None) as out:
            expected = checksum(here, original, out)
        if checksum(there, temporary) != expected:
            raise OSError(f"the copy of {source} at {temporary} differs from it")
        there.move(temporary, final)
        return expected

    def run(batches):
        for batch in batches:
            yield batch.assign(checksum=[copy(s, t) for s, t in zip(batch["source"], batch["target"], strict=True)])

    return run


def copy_parts(spark: SparkSession, moves: list[Move]) -> DataFrame:
    """Copy the files of parts to their target folders; one row per file, computed as it is read."""
    folders = spark.createDataFrame([(_local(m.source), m.target) for m in moves], "folder string, to string")
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load([m.source for m in moves])
    path = F.regexp_replace("path", "^file:/+", "/")
    files = listed.select(F.col("path").alias("source"), F.regexp_replace(path, "/[^/]+$", "").alias("folder"), F.regexp_extract("path", "[^/]+$", 0).alias("name"), "length")
    files = files.join(folders, "folder").select("source", F.concat_ws("/", "to", "name").alias("target"), "length")
    return files.repartition(spark.sparkContext.defaultParallelism).mapInPandas(_make_copier(), COPIES)


def drain_volume(spark: SparkSession, table: str, volumes: list[str], retired: str, report: str) -> list[Move]:
    """Move every live part that lies on the volume ``retired`` to one of the other ``volumes``.

    A part's new volume follows from its name, so a run that follows a killed
    one takes the same.  The copied files with their checksums are listed in
    the new folder ``report``; their originals are no longer read by the table.
    Returns the parts moved: none if the volume holds no live part.
    """
    others = [v.rstrip("/") for v in volumes if v.rstrip("/") != retired.rstrip("/")]
    old = _local(retired).rstrip("/")
    moves = []
    for load_id, partition, folder in sorted(part_folders(spark, table)):
        if _local(folder).startswith(f"{old}/"):
            volume = others[volume_number(f"{load_id}__{partition}", len(others))]
            moves.append(Move(load_id, partition, folder, volume + _local(folder).removeprefix(old)))
    if moves:
        copy_parts(spark, moves).write.parquet(report)
        for m in moves:
            P.set_folder(spark, table, m.load_id, m.partition, m.target)
    return moves
