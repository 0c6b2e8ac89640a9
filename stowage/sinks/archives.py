"""Packing the parts of a load into flat zip archives, one per partition.

Archives are named ``<load id>__<partition id>.zip``.  The task that packs a
partition receives only the list of its files and streams each file into the
archive through pyarrow's file system layer, so memory stays bounded by a
copy buffer, whatever the part size.  An archive is written under a
temporary name and renamed into place, so readers never see half an archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators.layout import PARTITION_ID
from stowage.sinks.parts import load_folder

MAX_ENTRY_BYTES = 2_147_483_647
RESULT = "archive_name string, partition_id string, entry_count bigint, row_count bigint"


def _make_packer(dst: str, load_id: str):
    """The per-partition packing function, a closure over the standard library and pyarrow only."""
    limit = MAX_ENTRY_BYTES

    def local(uri: str) -> str:
        if uri.startswith("file:"):
            rest = uri[len("file:") :]
            while rest.startswith("//"):
                rest = rest[1:]
            return rest
        return uri

    def pack(group):
        import uuid
        import zipfile

        import pandas as pd
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        partition = group["partition_id"].iloc[0]
        name = f"{load_id}__{partition}.zip"
        too_big = group[group["length"] >= limit]
        if len(too_big):
            raise ValueError(f"{name}: entries of {limit} bytes or more: {list(too_big['path'])}")
        fs, root = pafs.FileSystem.from_uri(dst) if "://" in dst else (pafs.LocalFileSystem(), local(dst))
        fs.create_dir(f"{root}/_tmp", recursive=True)
        tmp = f"{root}/_tmp/{name}.{uuid.uuid4().hex}"
        rows = 0
        with fs.open_output_stream(tmp) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
            for path in sorted(group["path"]):
                src_fs, src = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), local(path))
                entry = src.rsplit("/", 1)[-1]
                with src_fs.open_input_file(src) as f:
                    rows += pq.ParquetFile(f).metadata.num_rows
                with src_fs.open_input_stream(src) as f, archive.open(entry, "w", force_zip64=True) as target:
                    while True:
                        chunk = f.read(8 << 20)
                        if not chunk:
                            break
                        target.write(chunk)
        fs.move(tmp, f"{root}/{name}")
        return pd.DataFrame([{"archive_name": name, "partition_id": partition, "entry_count": len(group), "row_count": rows}])

    return pack


def archive_parts(spark: SparkSession, root: str, load_id: str, dst: str) -> DataFrame:
    """Pack each partition of a published load into ``dst/<load id>__<partition id>.zip``.

    Returns one row per archive with its entry and row counts.  Only file
    paths and sizes are shuffled (grouped by partition); file contents never
    pass through Spark rows.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", True)
        .load(load_folder(spark, root, load_id))
        .select("path", "length")
        .withColumn(PARTITION_ID, F.regexp_extract("path", rf"/{PARTITION_ID}=([^/]+)/[^/]+$", 1))
    )
    return files.groupBy(PARTITION_ID).applyInPandas(_make_packer(dst, load_id), RESULT)
