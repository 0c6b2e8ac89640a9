"""Load jobs: rows or drop files into a live table, once each.

A load converts every row once, sets the unconvertible ones aside, writes the
others as parts away from the live table, attaches them and compares the rows
of both sides.  Drop files are matched to the target by their own
headers.  For a folder that keeps growing, a ``FileLedger`` records which files
a run takes before it loads them, so a run that follows a failure first ends
what was begun, under the same load id, and nothing is lost or doubled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators import conform as C
from stowage.operators.audit import compare_partition_rows
from stowage.operators.layout import partition_rows
from stowage.session import list_in_few_tasks
from stowage.sinks import parts as P
from stowage.sources.csv import read_headers, read_with_header
from stowage.spec import TableSpec, definition_of

FILE = "file"


class LoadCountError(RuntimeError):
    """A load whose rows in the live table are not those that were converted."""


@dataclass(frozen=True)
class LiveTarget:
    """A live table, its columns and layout, and the folders of its loads and of their refused rows."""

    spec: TableSpec
    table: str
    staging: str
    quarantine: str


def load_rows(spark: SparkSession, target: LiveTarget, load_id: str, rows: DataFrame, quarantine: DataFrame | None = None) -> None:
    """Publish and attach conformed rows as one load, and their unconvertible companions beside it.

    The load is refused, before it is attached, if one of its files is too
    large for the store.  If a partition's rows then differ from the source in
    any value, the load is detached again.  A repeated call adds nothing.
    """
    if quarantine is not None:
        P.publish(quarantine, target.quarantine, load_id, partitioned=False)
    built = P.build_parts(rows.select(*target.spec.column_names), target.spec, target.staging, load_id)
    P.refuse_oversize_files(spark, built.path)
    P.attach_load(spark, target.table, target.staging, load_id)
    live = spark.table(target.table).where(F.col(P.LOAD_ID) == load_id)
    wrong = compare_partition_rows(partition_rows(rows, target.spec), live, target.spec.column_names).where("NOT matched").collect()
    if wrong:
        P.detach_load(spark, target.table, load_id)
        raise LoadCountError(f"load {load_id} differs from its source: {[r.asDict() for r in wrong]}")


class UnconvertibleRowsError(ValueError):
    """Rows with values that do not convert to the columns of their table."""


def load_into_table(spark: SparkSession, table: str, rows: DataFrame, load_id: str, root: str, as_of: str | None = None) -> LiveTarget:
    """Load a feed into a live table of which only the name is known.

    Columns, types, defaults, partition key, sort key and expiry rule are those
    that the table carries.  Input columns without a namesake in it are left
    out, omitted ones get their defaults.  A value that does not convert fails
    the load before anything is written.  With ``as_of``, rows that have expired
    by then are dropped.  Loads are staged under ``root``.
    """
    spec = definition_of(spark, table)
    if spec is None:
        raise ValueError(f"{table} carries no definition: it was not made by create_live_table")
    target = LiveTarget(spec, table, f"{root}/staging", f"{root}/quarantine")
    conformed = C.conform_once(rows.select(*[f"`{c}`" for c in rows.columns if c in spec.column_names]), spec)
    try:
        if not conformed.quarantine.isEmpty():
            raise UnconvertibleRowsError(f"load {load_id} has values that do not convert to {table}")
        load_rows(spark, target, load_id, conformed.rows if as_of is None else C.expire_rows(conformed.rows, spec.ttl, as_of))
    finally:
        conformed.release()
    return target


def _listed_path(path: Column) -> Column:
    """A row's file path, which comes URL-encoded, as a listing of the folder spells it."""
    return F.regexp_replace(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), "^file:/+", "file:/")


def load_drop_files(
    spark: SparkSession,
    target: LiveTarget,
    load_id: str,
    files: DataFrame,
    report_root: str,
    defaults: dict[str, str] | None = None,
    ignore=(),
    count_nulls=(),
) -> DataFrame:
    """Load CSV drops, each matched to the target by the exact names of its own header, in any order.

    ``files`` has one row per file, its path in ``file``.  All headers are
    read before any row.  A file with a name that neither the target has nor
    ``ignore`` lists is refused whole; the others load together, and a column
    that a file lacks is filled as an omitted one.  Returns, and keeps under
    ``report_root``, one row per file: ``file``, ``status`` (loaded or refused),
    ``unknown_names``, ``loaded_rows``, ``quarantined_rows`` and, for each column
    of ``count_nulls``, the loaded rows in which it is null (``null_<column>``).
    """
    known = [*target.spec.column_names, *ignore]
    headers = read_headers(spark, files.select(FILE)).select(
        FILE, "header", F.filter("header", lambda n: ~n.isin(known)).alias("unknown_names")
    )
    # Written once, so that the files are opened for their headers only once.
    P.publish(headers, f"{report_root}/headers", load_id, partitioned=False)
    headers = spark.read.parquet(P.load_folder(spark, f"{report_root}/headers", load_id))
    accepted: dict[tuple, list[str]] = {}
    for r in headers.where(F.size("unknown_names") == 0).collect():
        accepted.setdefault(tuple(r.header), []).append(r[FILE])
    conformed = []
    for header, paths in sorted(accepted.items()):
        raw = read_with_header(spark, sorted(paths), header).withColumn(FILE, _listed_path(F.col("_metadata.file_path")))
        names = [c for c in target.spec.column_names if c in header]
        conformed.append(C.conform_once(raw.select(FILE, *names), target.spec, defaults, keep=(FILE,)))
    nulls = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in count_nulls]
    counts = None
    if conformed:
        rows = reduce(DataFrame.unionByName, [c.rows for c in conformed])
        quarantine = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [c.quarantine for c in conformed])
        load_rows(spark, target, load_id, rows, quarantine)
        counts = rows.groupBy(FILE).agg(F.count(F.lit(1)).alias("loaded_rows"), *nulls)
        counts = counts.join(quarantine.groupBy(FILE).agg(F.count(F.lit(1)).alias("quarantined_rows")), FILE, "full")
    report = headers.select(FILE, F.when(F.size("unknown_names") == 0, "loaded").otherwise("refused").alias("status"), "unknown_names")
    figures = ["loaded_rows", "quarantined_rows", *[f"null_{c}" for c in count_nulls]]
    if counts is None:
        report = report.select("*", *[F.lit(0).cast("bigint").alias(n) for n in figures])
    else:
        report = report.join(counts, FILE, "left").select(*report.columns, *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in figures])
    P.publish(report, f"{report_root}/reports", load_id, partitioned=False)
    for c in conformed:
        c.release()
    return spark.read.parquet(P.load_folder(spark, f"{report_root}/reports", load_id))


class FileLedger:
    """Which files were taken by which load, and what each of them contributed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.taken = f"{root}/taken"
        self.done = f"{root}/done"

    def _read(self, root: str) -> DataFrame | None:
        folders = P.complete_loads(self.spark, root)
        if not folders:
            return None
        load_id = F.regexp_extract("_metadata.file_path", rf"/{P.LOAD_ID}=([^/]+)/", 1)
        return self.spark.read.parquet(*folders.values()).withColumn(P.LOAD_ID, load_id)

    def entries(self) -> DataFrame | None:
        """What every loaded file contributed, and by which load (``load_id``); None before the first load."""
        return self._read(self.done)

    def files(self, load_id: str) -> DataFrame:
        return self.spark.read.parquet(P.load_folder(self.spark, self.taken, load_id))

    def load_new(self, seen: DataFrame, load: Callable[[str, DataFrame], DataFrame]) -> list[str]:
        """Load the files in ``seen`` that no earlier run took, after those whose run did not end.

        ``load`` gets a load id and the files, has the effect of loading them
        once however often it is called with that id, and returns the ledger
        entries.  Returns the ids of the loads done now: none if no file is new.
        """
        before = self._read(self.taken)
        new = seen.select(FILE).where(F.col(FILE).isNotNull()).distinct()
        if before is not None:
            new = new.join(before, FILE, "left_anti")
        if not new.isEmpty():
            P.publish(new, self.taken, f"files-{len(P.complete_loads(self.spark, self.taken)) + 1}", partitioned=False)
        done = P.complete_loads(self.spark, self.done)
        now = sorted((i for i in P.complete_loads(self.spark, self.taken) if i not in done), key=lambda i: int(i.rsplit("-", 1)[1]))
        for load_id in now:
            P.publish(load(load_id, self.files(load_id)), self.done, load_id, partitioned=False)
        return now


def drop_files(spark: SparkSession, folder: str, pattern: str = "*.csv*") -> DataFrame:
    """The drop files in a folder and the folders below it, one row each; no file is opened."""
    list_in_few_tasks(spark)
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern).load(folder)
    return listed.select(F.col("path").alias(FILE))


__all__ = ["FILE", "FileLedger", "LiveTarget", "LoadCountError", "UnconvertibleRowsError", "drop_files", "load_drop_files", "load_into_table", "load_rows"]
