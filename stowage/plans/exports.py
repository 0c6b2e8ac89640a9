"""CSV encoding of the typed legs, and exports in the load dialect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions import encode as E
from stowage.functions.decode import decode_string_array
from stowage.plans.conforming import conformed_legs
from stowage.plans.tables import read
from stowage.session import work_dir
from stowage.sinks.csv import write_csv
from stowage.sources.csv import read_records


def facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "flight_facts")


def encode_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = facts(spark, tables_dir)
    return f.select("leg_id", E.encode_string(F.col("origin_city")).alias("field"), E.encode_string(F.col("tail_number")).alias("tail_field"))


def encode_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts(spark, tables_dir).select("leg_id", E.encode_decimal(F.col("distance")).alias("field"))


def encode_string_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts(spark, tables_dir).select("leg_id", E.encode_string_array(F.col("delay_codes")).alias("field"))


def encode_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = facts(spark, tables_dir)
    types = {x.name: x.dataType for x in f.schema.fields}
    return f.select(
        "leg_id",
        E.encode_array(F.col("leg_minutes"), types["leg_minutes"]).alias("leg_minutes_field"),
        E.encode_array(F.col("gate_holds"), types["gate_holds"]).alias("gate_holds_field"),
    )


def encode_scalar(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = facts(spark, tables_dir)
    types = {x.name: x.dataType for x in f.schema.fields}
    return f.select(
        "leg_id",
        *[
            E.encode_scalar(F.col(n), types[n]).alias(f"{n}_field")
            for n in ["flight_number", "arr_delay", "cancelled", "flight_date", "reported_at"]
        ],
    )


def decode_delay_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw delay-code literals of the drops read back into string arrays."""
    legs = read(spark, tables_dir, "flight_legs")
    codes, ok = decode_string_array(F.col("delay_codes"))
    return legs.select("source_file", "line_no", codes.alias("codes"), ok.alias("ok"))


def leading_bigint(record) -> F.Column:
    return F.substring_index(record, ",", 1).cast("bigint")


def export_legs_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed legs written as headerless CSV; the records read back from the files, with leg_id."""
    path = f"{work_dir(spark, 'export_legs_csv')}/csv"
    write_csv(facts(spark, tables_dir), path)
    return read_records(spark, path).select(leading_bigint(F.col("record")).alias("leg_id"), "record")


def export_conformed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed legs written as headerless CSV in target column order; the records read back."""
    path = f"{work_dir(spark, 'export_conformed_csv')}/csv"
    write_csv(conformed_legs(spark, tables_dir), path)
    return read_records(spark, path)


