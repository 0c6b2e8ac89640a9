"""Checking and loading drops: header check, typed loads and the file ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.loading import FILE, FileLedger, load_rows
from stowage.operators import conform as C
from stowage.plans.conforming import ROW_ID
from stowage.plans.loads import TargetLoad
from stowage.plans.tables import MONTHLY, MONTHLY_DEFAULTS, defaults, read, target, target_inputs


def header_status(input_names, target_columns: DataFrame) -> DataFrame:
    """Per target table, the status of every name in the drop header or in the table.

    matched: in both exactly; case_mismatch: an input name that equals a
    target column only if case is ignored (listed with the input's
    spelling); unknown: other input-only names; omitted_default: a
    target-only column with a default expression; omitted: other target-only
    columns.  One grouped pass over the column list; the header is a
    constant array.
    """
    names = F.array(*[F.lit(n) for n in input_names]) if input_names else F.array().cast("array<string>")
    per_table = target_columns.dropDuplicates(["table_name", "column_name"]).groupBy("table_name").agg(
        F.collect_list(F.struct("column_name", F.col("default_expression").isNotNull().alias("has_default"))).alias("cols")
    )
    col_names = F.transform("cols", lambda c: c["column_name"])
    lower_names = F.transform(col_names, F.lower)
    input_rows = F.transform(
        names,
        lambda n: F.struct(
            n.alias("column_name"),
            F.when(F.array_contains(col_names, n), "matched")
            .when(F.array_contains(lower_names, F.lower(n)), "case_mismatch")
            .otherwise("unknown")
            .alias("status"),
        ),
    )
    target_rows = F.transform(
        F.filter("cols", lambda c: ~F.array_contains(names, c["column_name"])),
        lambda c: F.struct(
            c["column_name"].alias("column_name"), F.when(c["has_default"], "omitted_default").otherwise("omitted").alias("status")
        ),
    )
    return per_table.select("table_name", F.inline(F.concat(input_rows, target_rows)))


def header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw drop's column names checked against every target table."""
    legs = read(spark, tables_dir, "flight_legs")
    return header_status(legs.columns, read(spark, tables_dir, "target_columns"))


def load_typed_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed legs loaded into the monthly target by name; a value out of range fails the load."""
    spec = target(spark, tables_dir, MONTHLY)
    legs = read(spark, tables_dir, "flight_facts")
    inputs = legs.select("leg_id", *target_inputs(legs.drop("leg_id"), spec).columns)
    return C.conform(inputs, spec, None, on_error="fail", keep=("leg_id",)).rows


def load_new_lines(load: TargetLoad, ledger: FileLedger, legs: DataFrame, load_defaults: dict[str, str]) -> DataFrame:
    """Load the lines of the drop files that the ledger does not have, each once, and return the ledger's entries.

    A file is known by ``source_file``, a line by that and ``line_no``.  Where
    copies of a line differ, the greatest one counts, taken as a whole.
    """
    spark = load.spark
    values = target_inputs(legs.drop(*ROW_ID), load.spec).columns

    def load_files(load_id: str, files: DataFrame) -> DataFrame:
        new = legs.join(files.withColumnRenamed(FILE, "source_file"), "source_file", "left_semi")
        line = F.max(F.struct(*values)).alias("_line")
        lines = new.groupBy(*ROW_ID).agg(F.count(F.lit(1)).alias("_copies"), line).select(*ROW_ID, "_copies", "_line.*")
        conformed = C.conform_once(lines, load.spec, load_defaults, keep=(*ROW_ID, "_copies"))
        load_rows(spark, load.target, load_id, conformed.rows, conformed.quarantine)
        good = conformed.rows.select("source_file", "_copies", F.lit(1).alias("_good"))
        both = good.unionByName(conformed.quarantine.select("source_file", "_copies", F.lit(0).alias("_good")))
        return both.groupBy("source_file").agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.sum("_good").cast("bigint").alias("loaded"),
            F.sum(1 - F.col("_good")).cast("bigint").alias("quarantined"),
            F.max("_copies").cast("bigint").alias("deliveries"),
        )

    ledger.load_new(legs.select(F.col("source_file").alias(FILE)), load_files)
    return ledger.entries()


def load_new_drop_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load drop files once each, keeping a ledger of what every file contributed; the ledger is the result."""
    load = TargetLoad(spark, tables_dir, "load_new_drop_files")
    ledger = FileLedger(spark, f"{load.root}/ledger")
    legs = read(spark, tables_dir, "flight_legs")
    return load_new_lines(load, ledger, legs, defaults(spark, tables_dir, MONTHLY_DEFAULTS)).drop("load_id")


__all__ = ["header_check", "header_status", "load_new_drop_files", "load_new_lines", "load_typed_legs"]
