"""Conforming raw flight legs to the monthly target table.

The raw legs are CSV rows read with a header: every field is text exactly as
sent.  These jobs convert them to the target's types, fill nulls and omitted
columns, and set aside the rows that do not convert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators import conform as C
from stowage.plans.tables import MONTHLY, MONTHLY_DEFAULTS, defaults, read, target, target_inputs
from stowage.session import work_dir
from stowage.spec import target_schema

ROW_ID = ("source_file", "line_no")


def monthly_legs(spark: SparkSession, tables_dir: str):
    """Raw legs restricted to the monthly target's columns, its spec and its load defaults."""
    spec = target(spark, tables_dir, MONTHLY)
    legs = read(spark, tables_dir, "flight_legs")
    return legs, spec, defaults(spark, tables_dir, MONTHLY_DEFAULTS)


def conformed_legs(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    legs, spec, dflt = monthly_legs(spark, tables_dir)
    inputs = legs.select(*keep, *target_inputs(legs.drop(*keep), spec).columns)
    return C.conform(inputs, spec, dflt, keep=keep).rows


def conform_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw legs conformed to legs_by_month: every convertible row, repeats kept."""
    return conformed_legs(spark, tables_dir)


def cast_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw leg with its values converted and the unconvertible columns listed."""
    legs, spec, _ = monthly_legs(spark, tables_dir)
    inputs = legs.select(*ROW_ID, *target_inputs(legs.drop(*ROW_ID), spec).columns)
    return C.cast_to_target(inputs, spec, keep=ROW_ID)


def quarantine_bad_legs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw legs that cannot be converted, with the offending columns.

    The rows are written with their raw values to a side table, which is
    what the result reads back.
    """
    legs, spec, _ = monthly_legs(spark, tables_dir)
    inputs = legs.select(*ROW_ID, *target_inputs(legs.drop(*ROW_ID), spec).columns)
    bad = C.quarantine_rows(inputs, spec, keep=ROW_ID)
    path = f"{out_dir or work_dir(spark, 'quarantine')}/quarantine"
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*ROW_ID, C.BAD_COLUMNS)


def fill_nulls_of_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convertible raw legs after the monthly load defaults replaced their nulls."""
    legs, spec, dflt = monthly_legs(spark, tables_dir)
    cast = C.keep_where(cast_legs(spark, tables_dir), F.size(C.BAD_COLUMNS) == 0).drop(C.BAD_COLUMNS)
    in_cols = [c for c in cast.columns if c not in ROW_ID]
    filled = C.fill_nulls(cast, spec, C.converted_defaults(spec, dflt, in_cols))
    return filled


def fill_nulls_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_nulls_of_legs(spark, tables_dir).select(
        *ROW_ID, "tail_number", "origin_city", "dep_delay", "distance", "delay_codes"
    )


def fill_type_defaults_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = target(spark, tables_dir, MONTHLY)
    filled = C.fill_type_defaults(fill_nulls_of_legs(spark, tables_dir), spec)
    return filled.select(*ROW_ID, "flight_date", "carrier", "flight_number", "origin", "dest", "cancelled")


def fill_omitted_columns_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    spec = target(spark, tables_dir, MONTHLY)
    filled = C.fill_type_defaults(fill_nulls_of_legs(spark, tables_dir), spec)
    return C.fill_omitted_columns(filled, spec, keep=ROW_ID).select(*ROW_ID, "flight_year", "route", "load_note")


def project_legs_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The target's columns of the raw legs, given in reverse order, put in target order."""
    legs, spec, _ = monthly_legs(spark, tables_dir)
    reversed_inputs = target_inputs(legs, spec)
    reversed_inputs = reversed_inputs.select(*reversed(reversed_inputs.columns))
    return C.project_by_name(reversed_inputs, spec)


def target_schema_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each target column with its Spark type, nullability and encoding class."""
    return target_schema(read(spark, tables_dir, "target_columns").dropDuplicates(["table_name", "column_name"]))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input column: nulls that arrived and how each was resolved while conforming.

    One aggregation over the convertible rows computes all columns' counts
    together; the single result row is then unpivoted.
    """
    legs, spec, dflt = monthly_legs(spark, tables_dir)
    cast = C.keep_where(cast_legs(spark, tables_dir), F.size(C.BAD_COLUMNS) == 0)
    names = [c.name for c in C.input_columns(cast.drop(*ROW_ID, C.BAD_COLUMNS), spec)]
    aggs, entries = [], []
    for i, n in enumerate(names):
        col = spec.column(n)
        nulls = F.count_if(F.col(f"`{n}`").isNull())
        aggs.append(nulls.alias(f"n{i}"))
        by_default = f"n{i}" if n in dflt else None
        by_zero = f"n{i}" if (n not in dflt and not col.nullable) else None
        left = f"n{i}" if (n not in dflt and col.nullable) else None
        zero = F.lit(0).cast("long")
        entries.append(
            F.struct(
                F.lit(n).alias("column_name"),
                F.col(f"n{i}").alias("null_inputs"),
                (F.col(by_default) if by_default else zero).alias("by_load_default"),
                (F.col(by_zero) if by_zero else zero).alias("by_type_zero"),
                (F.col(left) if left else zero).alias("left_null"),
            )
        )
    return cast.agg(*aggs).select(F.inline(F.array(*entries)))
