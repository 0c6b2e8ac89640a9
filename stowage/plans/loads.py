"""Loading conformed legs into the monthly table: build, publish, attach, report.

Every job writes into a fresh folder under the session's shared folder and
keeps its own catalog database, so runs never see each other's loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stowage.loading import LiveTarget
from stowage.operators.conform import conform_once
from stowage.operators.layout import PARTITION_ID, partition_rows
from stowage.operators.ranges import lay_out_in_ranges
from stowage.plans.conforming import conformed_legs, monthly_legs
from stowage.plans.tables import MONTHLY, target, target_inputs
from stowage.session import new_database, work_dir
from stowage.sinks import parts as P


class TargetLoad:
    """A run's staging root, live table and catalog database for one target table."""

    def __init__(self, spark: SparkSession, tables_dir: str, name: str, table: str = MONTHLY, root: str | None = None, spec=None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.root = root or work_dir(spark, name)
        self.spec = spec or target(spark, tables_dir, table)
        self.staging = f"{self.root}/staging/{table}"
        self.database = new_database(spark, self.root)
        self.table = f"{self.database}.{table}"
        P.create_live_table(spark, self.table, self.spec, f"{self.root}/live/{table}")

        self.target = LiveTarget(self.spec, self.table, self.staging, f"{self.root}/quarantine")

    def rows(self) -> DataFrame:
        return conformed_legs(self.spark, self.tables_dir)

    def build(self, load_id: str, rows: DataFrame | None = None, **options) -> P.BuildResult:
        return P.build_parts(rows if rows is not None else self.rows(), self.spec, self.staging, load_id, **options)

    def attach(self, load_id: str) -> list[str]:
        return P.attach_load(self.spark, self.table, self.staging, load_id)

    def live(self) -> DataFrame:
        return self.spark.table(self.table)

    def loaded(self, load_id: str) -> DataFrame:
        return P.read_load(self.spark, self.spec, self.staging, load_id)

    def manifest(self, load_id: str) -> DataFrame:
        return P.part_manifest(self.spark, self.spec, self.staging, load_id, "flight_date")


def build_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: conform raw legs, write them as parts of load 'b1', return the part manifest."""
    load = TargetLoad(spark, tables_dir, "build_parts")
    load.build("b1")
    return load.manifest("b1")


def partition_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct carriers per partition, read from the written parts."""
    load = TargetLoad(spark, tables_dir, "partition_rows")
    load.build("p1")
    written = P.read_load(spark, load.spec, load.staging, "p1")
    return written.groupBy(PARTITION_ID).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"), F.countDistinct("carrier").cast("bigint").alias("carrier_count")
    )


def files_sorted(rows: DataFrame, key) -> DataFrame:
    """Per partition: rows, and whether every file is in non-decreasing key order.

    The order of rows inside a file is its read order (``_metadata.row_index``);
    each row is compared with its predecessor in the same file.
    """
    key_struct = F.struct(*[F.col(f"`{k}`") for k in key])
    w = Window.partitionBy("_file").orderBy("_row")
    framed = rows.select(
        PARTITION_ID,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
        key_struct.alias("_key"),
    )
    compared = framed.withColumn("_prev", F.lag("_key").over(w))
    return compared.groupBy(PARTITION_ID).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.coalesce(F.min(F.col("_prev").isNull() | (F.col("_prev") <= F.col("_key"))), F.lit(True)).alias("sorted"),
    )


def sort_parts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: rows and whether each written file ascends by the sort key."""
    load = TargetLoad(spark, tables_dir, "sort_parts")
    load.build("s1")
    return files_sorted(P.read_load(spark, load.spec, load.staging, "s1"), load.spec.order_by)


def count_built_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows counted while the build writes them, plus files written and the largest file's rows."""
    load = TargetLoad(spark, tables_dir, "count_built_rows")
    result = load.build("c1")
    per_file = P.file_row_counts(spark, result.path)
    return per_file.agg(
        F.lit(result.rows_written).cast("bigint").alias("rows_written"),
        F.count(F.lit(1)).cast("bigint").alias("files_written"),
        F.max("rows").cast("bigint").alias("max_rows_per_file"),
    )


def write_compressed_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The build layout written with LZ4 column compression, read back."""
    load = TargetLoad(spark, tables_dir, "write_compressed_parts")
    load.build("z1", codec="lz4_raw")
    return P.read_load(spark, load.spec, load.staging, "z1").select(PARTITION_ID, *load.spec.column_names)


def stage_like_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed legs inserted by name into a staging table shaped like legs_by_month."""
    root = work_dir(spark, "stage_like_target")
    spec = target(spark, tables_dir, MONTHLY)
    db = new_database(spark, root, "staging")
    table = P.stage_like(spark, conformed_legs(spark, tables_dir), spec, f"{db}.{MONTHLY}_staging", f"{root}/staging_table")
    return spark.table(table).select(PARTITION_ID, *spec.column_names)


def monthly_rows_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, publish and attach the conformed legs, then report what landed per month."""
    load = TargetLoad(spark, tables_dir, "monthly_rows_after_load")
    load.build("m1")
    load.attach("m1")
    return monthly_totals(load.live())


def monthly_totals(live: DataFrame) -> DataFrame:
    return live.groupBy(PARTITION_ID).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.sum("distance").cast("decimal(18,2)").alias("distance_total"),
        F.sum(F.col("arr_delay").cast("bigint")).alias("arr_delay_total"),
        F.count_if(F.col("cancelled") == 1).cast("bigint").alias("cancelled_count"),
    )


def publish_load_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a load twice under one id and once under another; count what the live table shows."""
    load = TargetLoad(spark, tables_dir, "publish_load_once")
    rows = load.rows()
    load.build("r1", rows)
    load.build("r1", rows)
    load.build("r2", rows)
    for load_id in ("r1", "r2"):
        load.attach(load_id)
    return load.live().groupBy(PARTITION_ID).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def detach_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back out a load: attach loads 'd1' and 'd2' of the conformed legs, detach 'd2', count what stays visible."""
    load = TargetLoad(spark, tables_dir, "detach_load")
    rows = load.rows()
    for load_id in ("d1", "d2"):
        load.build(load_id, rows)
        load.attach(load_id)
    P.detach_load(spark, load.table, "d2")
    return load.live().groupBy(PARTITION_ID).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


__all__ = [
    "detach_load",
    "TargetLoad",
    "build_parts",
    "count_built_rows",
    "files_sorted",
    "monthly_rows_after_load",
    "partition_rows_report",
    "publish_load_once",
    "sort_parts_report",
    "stage_like_target",
    "write_compressed_parts",
]


def split_hot_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month of the monthly table loaded as eight files or fewer with separate key ranges; the range of every file."""
    load = TargetLoad(spark, tables_dir, "split_hot_partitions")
    key = list(load.spec.order_by)
    legs, spec, nulls = monthly_legs(spark, tables_dir)
    conformed = conform_once(target_inputs(legs, spec), spec, nulls)
    laid_out = lay_out_in_ranges(partition_rows(conformed.rows, spec), key, ranges=8)
    P.publish(laid_out, load.staging, "r1", max_rows_per_file=0)
    conformed.release()
    load.attach("r1")
    return file_ranges(load.live(), key)


def file_ranges(live: DataFrame, key: list[str]) -> DataFrame:
    """Each file's first and last key and its rows; files are numbered in key order within their partition."""
    ends = F.struct(*[F.col(f"`{k}`") for k in key])
    files = live.groupBy(PARTITION_ID, F.col("_metadata.file_path").alias("file")).agg(
        F.min(ends).alias("first"), F.max(ends).alias("last"), F.count(F.lit(1)).alias("row_count")
    )
    number = F.row_number().over(Window.partitionBy(PARTITION_ID).orderBy("first", "file")) - 1
    names = [F.col(f"{end}.{k}").alias(f"{end}_{k}") for end in ("first", "last") for k in key]
    return files.select(PARTITION_ID, number.cast("bigint").alias("file_no"), *names, "row_count")
