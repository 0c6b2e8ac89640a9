"""Building, publishing and attaching parts.

Layout on storage::

    <root>/load_id=<id>/partition_id=<p>/part-*.parquet
    <root>/load_id=<id>/_SUCCESS

A load is written through Spark's commit protocol: tasks write under a
temporary folder and the job commit moves the files into place, then writes
``_SUCCESS``.  A load id is published at most once: a repeat of a complete
load is skipped, so a retried job adds no duplicates, other rows under its id
are refused, and distinct load ids never share files.  If the write fails, the folder this run created is
removed and the error is raised again.  A folder without ``_SUCCESS``, left by
a job that was killed, is neither attached nor touched: the load is written
anew under ``<root>/retry-<n>/``.  Attaching registers each partition
folder of a complete load with the live table; rows are never re-inserted.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.functions.fingerprint import rows_fingerprint
from stowage.operators.layout import PARTITION_ID, lay_out
from stowage.operators.staging import SIZE_LIMIT, volume_number
from stowage.session import Files
from stowage.spec import TableSpec, definition_text

LOAD_ID = "load_id"
COMPLETE_MARKER = "_SUCCESS"
FINGERPRINT = "_ROWS"
CATALOG_BATCH = 500
DEFAULT_CODEC = "lz4_raw"
DEFAULT_MAX_ROWS_PER_FILE = 5_000_000


class LoadNotPublishedError(RuntimeError):
    """A load without its completion marker."""


class LoadIdUsedError(ValueError):
    """A load id that an earlier load of other rows has."""


def load_path(root: str, load_id: str) -> str:
    return f"{root.rstrip('/')}/{LOAD_ID}={load_id}"


def load_folder(spark: SparkSession, root: str, load_id: str) -> str:
    """The folder of a load's complete attempt or, before there is one, of its next."""
    files = Files(spark)
    for attempt in count():
        path = load_path(f"{root.rstrip('/')}/retry-{attempt}" if attempt else root, load_id)
        if files.exists(f"{path}/{COMPLETE_MARKER}") or not files.exists(path):
            return path


def new_load_id(spark: SparkSession, root: str, name: str) -> str:
    """``name``, or the first of ``name-2``, ``name-3`` and so on, that no attempt at a load has had."""
    files, n, load_id = Files(spark), 1, name
    while files.exists(load_path(root, load_id)):
        n += 1
        load_id = f"{name}-{n}"
    return load_id


def load_roots(spark: SparkSession, root: str) -> list[str]:
    """The folders whose entries are loads: ``root`` and those of repeated attempts."""
    return [root, *[f"{root}/{name}" for name, is_dir, _ in Files(spark).list(root) if is_dir and name.startswith("retry-")]]


def complete_loads(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of every complete load under ``root``, by load id."""
    files = Files(spark)
    found = {}
    for base in load_roots(spark, root):
        for name, is_dir, _ in files.list(base):
            if is_dir and name.startswith(f"{LOAD_ID}=") and files.exists(f"{base}/{name}/{COMPLETE_MARKER}"):
                found[name[len(LOAD_ID) + 1 :]] = f"{base}/{name}"
    return found


def is_complete(spark: SparkSession, root: str, load_id: str) -> bool:
    return Files(spark).exists(f"{load_folder(spark, root, load_id)}/{COMPLETE_MARKER}")


def publish(
    df: DataFrame,
    root: str,
    load_id: str,
    *,
    codec: str = DEFAULT_CODEC,
    max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE,
    partitioned: bool = True,
    fmt: str = "parquet",
) -> bool:
    """Write ``df`` as load ``load_id`` under ``root``, once.

    Returns True after a successful write, and False when the load is already
    complete with the same rows, each as often, in whatever order: nothing is
    written then.  Other rows under a used id are refused.  The fingerprint
    that tells is taken while the rows are written.  What a killed attempt left
    behind is passed over.  On failure the folder created by this call is
    removed and the original error is raised again; other loads are untouched.
    """
    spark = df.sparkSession
    files = Files(spark)
    path = load_folder(spark, root, load_id)
    if files.exists(f"{path}/{COMPLETE_MARKER}"):
        if df.select(rows_fingerprint(df)).head()[0] != load_fingerprint(spark, path, df.schema, fmt):
            raise LoadIdUsedError(f"load {load_id} under {root} is complete with other rows, nothing is written")
        return False
    seen = Observation()
    writer = df.observe(seen, rows_fingerprint(df).alias("rows")).write
    writer = writer.mode("errorifexists").option("compression", codec).option("maxRecordsPerFile", max_rows_per_file)
    if partitioned:
        writer = writer.partitionBy(PARTITION_ID)
    try:
        writer.format(fmt).save(path)
    except BaseException:
        if files.exists(path):
            files.remove_tree(path)
        raise
    files.write_text(f"{path}/{FINGERPRINT}", seen.get["rows"])
    return True


def load_fingerprint(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> str:
    """The fingerprint of a complete load's rows; read from the rows themselves if the job was killed before it kept one."""
    files = Files(spark)
    if files.exists(f"{path}/{FINGERPRINT}"):
        return files.read_text(f"{path}/{FINGERPRINT}")
    rows = spark.read.schema(schema).format(fmt).load(path)
    return rows.select(rows_fingerprint(rows)).head()[0]


publish_or_rollback = publish


def write_compressed(df: DataFrame, path: str, codec: str = DEFAULT_CODEC, mode: str = "errorifexists") -> None:
    """Write Parquet with every column chunk compressed by ``codec`` (LZ4 without framing by default)."""
    df.write.mode(mode).option("compression", codec).parquet(path)


def publish_many(
    df: DataFrame,
    root: str,
    load_column: str = LOAD_ID,
    *,
    order_by: tuple[str, ...] = (),
    codec: str = DEFAULT_CODEC,
    max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE,
) -> list[str]:
    """Publish several loads, named by ``load_column``, in one write job.

    Every file holds the rows of one load and partition, sorted by
    ``order_by``.  Loads that are already complete are left out; the rest are
    written together and each gets its completion marker only after the job
    commit.  A load that a killed job left incomplete is written again on its
    own.  Returns the load ids written now.  The list of load ids is small (one
    entry per load), so it is fetched to the driver.
    """
    spark = df.sparkSession
    files = Files(spark)
    ids = sorted(r[0] for r in df.select(load_column).distinct().collect())
    done = [i for i in ids if is_complete(spark, root, i)]
    again = [i for i in ids if i not in done and files.exists(load_path(root, i))]
    todo = [i for i in ids if i not in done and i not in again]
    rows = df.withColumnRenamed(load_column, LOAD_ID)
    # The sort starts with the columns that split the files, so the writer has no need to sort again.
    order = [F.col(LOAD_ID), F.col(PARTITION_ID), *[F.expr(k) for k in order_by]]
    for i in again:
        one = rows.where(F.col(LOAD_ID) == i).sortWithinPartitions(*order).drop(LOAD_ID)
        publish(one, root, i, codec=codec, max_rows_per_file=max_rows_per_file)
    if not todo:
        return again
    if done or again:
        rows = rows.where(~F.col(LOAD_ID).isin(done + again))
    try:
        (
            rows.sortWithinPartitions(*order)
            .write.mode("append")
            .option("compression", codec)
            .option("maxRecordsPerFile", max_rows_per_file)
            .partitionBy(LOAD_ID, PARTITION_ID)
            .parquet(root)
        )
    except BaseException:
        for i in todo:
            if files.exists(load_path(root, i)):
                files.remove_tree(load_path(root, i))
        raise
    for i in todo:
        files.mkdirs(load_path(root, i))
        files.touch(f"{load_path(root, i)}/{COMPLETE_MARKER}")
    return sorted(todo + again)


@dataclass
class BuildResult:
    """What a build wrote: the load folder, whether it was written now, and row counts seen while writing."""

    path: str
    written: bool
    rows_written: int | None


def build_parts(
    rows: DataFrame,
    spec: TableSpec,
    root: str,
    load_id: str,
    *,
    codec: str = DEFAULT_CODEC,
    max_rows_per_file: int = DEFAULT_MAX_ROWS_PER_FILE,
) -> BuildResult:
    """Lay conformed rows out as parts of ``spec`` and publish them as one load.

    Rows are counted by an observation on the write itself, after the
    exchange, so the count needs no second pass over the data.
    """
    laid_out = lay_out(rows, spec)
    seen = Observation(f"build_{load_id}")
    laid_out = laid_out.observe(seen, F.count(F.lit(1)).alias("rows"))
    written = publish(laid_out, root, load_id, codec=codec, max_rows_per_file=max_rows_per_file)
    n_rows = seen.get.get("rows") if written else None
    return BuildResult(path=load_folder(spark=rows.sparkSession, root=root, load_id=load_id), written=written, rows_written=n_rows)


def parts_schema(spec: TableSpec) -> T.StructType:
    return T.StructType(list(spec.schema.fields) + [T.StructField(PARTITION_ID, T.StringType(), True)])


def read_load(spark: SparkSession, spec: TableSpec, root: str, load_id: str) -> DataFrame:
    """The rows of one published load, with ``partition_id`` (always read with the target's schema)."""
    path = load_folder(spark, root, load_id)
    return spark.read.schema(parts_schema(spec)).option("basePath", path).parquet(path)


def part_manifest(spark: SparkSession, spec: TableSpec, root: str, load_id: str, range_column: str) -> DataFrame:
    """One row per partition of a load: rows, key range, files and bytes.

    Two partial aggregations: per file (row count, key range, file size from
    the file's metadata), then per partition.  Only ``range_column`` is read.
    """
    rows = read_load(spark, spec, root, load_id).select(
        PARTITION_ID,
        F.col(range_column).alias("_key"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_size").alias("_bytes"),
    )
    per_file = rows.groupBy(PARTITION_ID, "_file").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_key").alias("_lo"), F.max("_key").alias("_hi"), F.max("_bytes").alias("_bytes")
    )
    return per_file.groupBy(PARTITION_ID).agg(
        F.sum("_rows").cast("bigint").alias("row_count"),
        F.min("_lo").alias(f"min_{range_column}"),
        F.max("_hi").alias(f"max_{range_column}"),
        F.count(F.lit(1)).cast("bigint").alias("file_count"),
        F.sum("_bytes").cast("bigint").alias("total_bytes"),
    )


def file_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per written file, answered from Parquet metadata (no column is decoded)."""
    return (
        spark.read.parquet(path)
        .select(F.col("_metadata.file_path").alias("file_path"))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def refuse_oversize_files(spark: SparkSession, path: str, limit: int = SIZE_LIMIT) -> None:
    """Fail when a file of a load reaches the size limit, naming every such file."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "length")
    bad = [r.path for r in listed.where(F.col("length") >= limit).orderBy("path").collect()]
    if bad:
        raise ValueError(f"files of {limit} bytes or more: {', '.join(bad)}")


def audit_loads(spark: SparkSession, audit_path: str, spec: TableSpec, root: str, load_ids) -> None:
    """Record complete loads in the audit table, all in one job: rows per load and partition."""
    folders = complete_loads(spark, root)
    paths = [folders[i] for i in load_ids]
    if not paths:
        return
    rows = spark.read.schema(parts_schema(spec)).option("recursiveFileLookup", True).parquet(*paths)
    path = F.col("_metadata.file_path")
    entry = rows.groupBy(
        F.regexp_extract(path, rf"/{LOAD_ID}=([^/]+)/", 1).alias(LOAD_ID),
        F.regexp_extract(path, rf"/{PARTITION_ID}=([^/]+)/", 1).alias(PARTITION_ID),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    entry = entry.select(LOAD_ID, PARTITION_ID, "rows", F.lit(True).alias("complete"), F.current_timestamp().alias("recorded_at"))
    entry.write.mode("append").parquet(audit_path)


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_live_table(spark: SparkSession, table: str, spec: TableSpec, location: str) -> str:
    """Create (if missing) the live table of ``spec``: partitioned by load id and partition id.

    The table carries its definition as its comment, so that a load needs only its name.

    The table's own folder is made up front: its partitions live in the load
    folders, so without it every scan would look for a folder that is not there.
    """
    Files(spark).mkdirs(location)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(spec.schema)}, `{LOAD_ID}` string, `{PARTITION_ID}` string) "
        f"USING parquet PARTITIONED BY (`{LOAD_ID}`, `{PARTITION_ID}`) LOCATION '{location}' "
        f"COMMENT {_sql_text(definition_text(spec))}"
    )
    return table


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def partition_folders(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(partition id, folder) of every partition folder in a load's folder."""
    found = [name for name, is_dir, _ in Files(spark).list(path) if is_dir and name.startswith(f"{PARTITION_ID}=")]
    return sorted((unquote(name[len(PARTITION_ID) + 1 :]), f"{path}/{name}") for name in found)


def load_partitions(spark: SparkSession, root: str, load_id: str) -> list[tuple[str, str]]:
    """(partition id, folder) of every partition folder of a load."""
    return partition_folders(spark, load_folder(spark, root, load_id))


def _part(load_id: str, partition: str) -> str:
    return f"PARTITION (`{LOAD_ID}` = {_sql_text(load_id)}, `{PARTITION_ID}` = {_sql_text(partition)})"


def add_parts(spark: SparkSession, table: str, parts: list[tuple[str, str, str]]) -> None:
    """Register parts (load id, partition id, folder) with a live table; those it has already stay as they are."""
    for low in range(0, len(parts), CATALOG_BATCH):
        clauses = " ".join(f"{_part(i, p)} LOCATION {_sql_text(folder)}" for i, p, folder in parts[low : low + CATALOG_BATCH])
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {clauses}")


def set_folder(spark: SparkSession, table: str, load_id: str, partition: str, folder: str) -> None:
    """Let a live part be read from another folder, in one step."""
    spark.sql(f"ALTER TABLE {table} {_part(load_id, partition)} SET LOCATION {_sql_text(folder)}")


def drop_parts(spark: SparkSession, table: str, parts: list[tuple[str, str]]) -> None:
    """Unregister parts (load id, partition id) from a live table; their files stay where they are."""
    for low in range(0, len(parts), CATALOG_BATCH):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(_part(i, p) for i, p in parts[low : low + CATALOG_BATCH])}")


def attach_load(spark: SparkSession, table: str, root: str, load_id: str) -> list[str]:
    """Register every partition of a complete load with the live table.

    Refuses a load without its completion marker.  Attaching the same load
    again adds nothing (IF NOT EXISTS).  Returns the attached partition ids.
    """
    return [p for _, p in attach_loads(spark, table, root, [load_id])]


def attach_loads(spark: SparkSession, table: str, root: str, load_ids) -> list[tuple[str, str]]:
    """Attach several complete loads; refuses all of them if any lacks its marker."""
    missing = [i for i in load_ids if not is_complete(spark, root, i)]
    if missing:
        raise LoadNotPublishedError(f"loads under {root} without {COMPLETE_MARKER}, not attached: {missing}")
    parts = [(i, p, loc) for i in load_ids for p, loc in load_partitions(spark, root, i)]
    add_parts(spark, table, parts)
    return [(i, p) for i, p, _ in parts]


def detach_load(spark: SparkSession, table: str, load_id: str) -> list[str]:
    """Unregister every partition of one load from the live table; its files stay where they are.

    The partitions come from the catalog, so a load can be detached even if
    its folder has moved.  Returns the detached partition ids.
    """
    listed = spark.sql(f"SHOW PARTITIONS {table} PARTITION (`{LOAD_ID}` = {_sql_text(load_id)})").collect()
    parts = []
    for row in listed:
        values = dict(item.split("=", 1) for item in row[0].split("/"))
        parts.append(unquote(values[PARTITION_ID]))
    drop_parts(spark, table, [(load_id, p) for p in parts])
    return parts


def stage_like(spark: SparkSession, rows: DataFrame, spec: TableSpec, table: str, location: str) -> str:
    """Write rows to a staging table with the target's columns and layout, but its own location.

    The staging table is created in the catalog, partitioned by partition id,
    and the rows are inserted by name, split and sorted as the target's parts
    are.  Storage placement (volumes, storage policy) is not copied.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(spec.schema)}, `{PARTITION_ID}` string) "
        f"USING parquet PARTITIONED BY (`{PARTITION_ID}`) LOCATION '{location}' "
        f"OPTIONS ('compression' '{DEFAULT_CODEC}')"
    )
    view = f"_stage_rows_{abs(hash((table, location))) % 10**12}"
    lay_out(rows, spec).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {table} BY NAME SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    return table


def live_parts(spark: SparkSession, table: str) -> list[tuple[str, str]]:
    """(load id, partition id) of every part attached to a live table, as the catalog lists them."""
    listed = [dict(item.split("=", 1) for item in r[0].split("/")) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    return sorted((unquote(v[LOAD_ID]), unquote(v[PARTITION_ID])) for v in listed)


def attach_on_volumes(spark: SparkSession, table: str, root: str, load_ids, volumes: list[str]) -> list[tuple[str, str, int]]:
    """Move every part of complete loads to its volume and attach it from there.

    ``volumes`` are folders of the file system that holds ``root``.  A part
    moves by renaming its folder, so a volume never holds half a part, and
    its volume follows from its name, so a repeated call finds it where the
    first one put it.  Returns load id, partition id and the volume's number
    for every part.
    """
    files = Files(spark)
    placed = []
    for load_id in load_ids:
        if not is_complete(spark, root, load_id):
            raise LoadNotPublishedError(f"load {load_id} under {root} is not complete, not attached")
        for partition, folder in load_partitions(spark, root, load_id):
            volume = volumes[volume_number(f"{load_id}__{partition}", len(volumes))]
            files.mkdirs(load_path(volume, load_id))
            if not files.rename(folder, f"{load_path(volume, load_id)}/{folder.rsplit('/', 1)[1]}"):
                raise OSError(f"{folder} cannot be moved to {volume}")
        for n, volume in enumerate(volumes):
            for name, is_dir, _ in files.list(load_path(volume, load_id)):
                if is_dir and name.startswith(f"{PARTITION_ID}="):
                    placed.append((load_id, unquote(name[len(PARTITION_ID) + 1 :]), n, f"{load_path(volume, load_id)}/{name}"))
    add_parts(spark, table, [(i, p, folder) for i, p, _, folder in placed])
    return [(i, p, n) for i, p, n, _ in placed]
