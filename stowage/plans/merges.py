"""What the replacing and summing table engines keep, computed on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.operators import conform as C
from stowage.operators.layout import PARTITION_ID, merge_replacing, merge_summing, partition_rows
from stowage.plans.conforming import conformed_legs
from stowage.plans.loads import TargetLoad
from stowage.spec import ColumnSpec, TableSpec
from stowage.plans.tables import DAILY_TOTALS, DAILY_TOTALS_DEFAULTS, LATEST, defaults, read, target, target_inputs

FLIGHT_KEY = ["flight_date", "carrier", "flight_number", "origin"]
DAILY_KEY = ["flight_date", "carrier", "origin"]


def merge_replacing_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """legs_latest over the typed legs: per partition and key the row with the greatest version."""
    spec = target(spark, tables_dir, LATEST)
    facts = partition_rows(read(spark, tables_dir, "flight_facts"), spec)
    kept = merge_replacing(
        facts, [PARTITION_ID, *spec.order_by], spec.version_column, tie_break=["leg_id"], payload=["arr_delay"]
    )
    return kept.select(*spec.order_by, "leg_id", "arr_delay", spec.version_column)


def daily_totals_rows(spark: SparkSession, tables_dir: str, rows: DataFrame) -> C.Conformed:
    spec = target(spark, tables_dir, DAILY_TOTALS)
    return C.conform(target_inputs(rows, spec), spec, defaults(spark, tables_dir, DAILY_TOTALS_DEFAULTS))


def merged_daily_totals(rows: DataFrame, spec) -> DataFrame:
    keyed = partition_rows(rows, spec)
    merged = merge_summing(keyed, [PARTITION_ID, *spec.order_by], list(spec.sum_columns))
    return merged.select(*spec.order_by, *spec.sum_columns)


def merge_summing_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """legs_daily_totals over the typed legs: measures summed per partition and key."""
    spec = target(spark, tables_dir, DAILY_TOTALS)
    rows = daily_totals_rows(spark, tables_dir, read(spark, tables_dir, "flight_facts")).rows
    return merged_daily_totals(rows, spec)


def load_daily_totals_from_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw drops conformed, published and attached to legs_daily_totals, read back merged."""
    load = TargetLoad(spark, tables_dir, "load_daily_totals", table=DAILY_TOTALS)
    conformed = daily_totals_rows(spark, tables_dir, read(spark, tables_dir, "flight_legs"))
    conformed.quarantine.write.parquet(f"{load.root}/quarantine")
    load.build("d1", conformed.rows)
    load.attach("d1")
    return merged_daily_totals(load.live(), load.spec)


def latest_reports(rows: DataFrame) -> DataFrame:
    """Per flight key the latest report: greatest reported_at, then source_file, then line_no."""
    return merge_replacing(
        rows, FLIGHT_KEY, "reported_at", tie_break=["source_file", "line_no"], payload=["arr_delay"]
    ).select(*FLIGHT_KEY, "source_file", "line_no", "arr_delay", "reported_at")


PROVENANCE = (
    ColumnSpec(name="source_file", store_type="Nullable(String)", data_type=T.StringType(), nullable=True),
    ColumnSpec(name="line_no", store_type="Nullable(Int64)", data_type=T.LongType(), nullable=True),
)


def latest_with_provenance(spark: SparkSession, tables_dir: str) -> TableSpec:
    """legs_latest's columns and layout plus the drop file and line of each row, the version's tie-break."""
    return target(spark, tables_dir, LATEST).with_columns(PROVENANCE)


def latest_leg_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert raw corrections: keep each flight's latest convertible report, load it into legs_latest.

    The kept rows are published as a new load of legs_latest (with their
    drop file and line) and attached; the result is read from the live table.
    """
    rows = conformed_legs(spark, tables_dir, keep=("source_file", "line_no"))
    load = TargetLoad(spark, tables_dir, "latest_leg_reports", table=LATEST, spec=latest_with_provenance(spark, tables_dir))
    kept = merge_replacing(rows, FLIGHT_KEY, "reported_at", tie_break=["source_file", "line_no"])
    load.build("u1", kept.select(*load.spec.column_names))
    load.attach("u1")
    return load.live().select(*FLIGHT_KEY, "source_file", "line_no", "arr_delay", "reported_at")


def hot_partition_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly partition, the carrier with most rows (ties to the smallest) and its share."""
    spec = target(spark, tables_dir, "legs_by_month")
    rows = partition_rows(conformed_legs(spark, tables_dir), spec)
    per_carrier = rows.groupBy(PARTITION_ID, "carrier").agg(F.count(F.lit(1)).alias("n"))
    top = per_carrier.groupBy(PARTITION_ID).agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("carrier"))).alias("top"), F.sum("n").cast("bigint").alias("row_count")
    )
    return top.select(
        PARTITION_ID,
        F.col("top.carrier").alias("top_carrier"),
        (-F.col("top.neg")).cast("bigint").alias("top_rows"),
        "row_count",
        ((-F.col("top.neg")) / F.col("row_count")).cast("double").alias("top_share"),
    )


def late_rows_by_partition(spark: SparkSession, tables_dir: str, late_after_days: int = 7) -> DataFrame:
    """Per monthly partition: rows, rows reported more than a week after their flight, and the worst lateness."""
    spec = target(spark, tables_dir, "legs_by_month")
    rows = partition_rows(conformed_legs(spark, tables_dir), spec)
    lateness = F.timestamp_diff("MICROSECOND", F.col("flight_date").cast("timestamp_ntz"), F.col("reported_at"))
    day = 86_400_000_000
    late = lateness > F.lit(late_after_days * day)
    return rows.groupBy(PARTITION_ID).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_if(late).cast("bigint").alias("late_rows"),
        F.max(F.when(late, F.floor(lateness / F.lit(day)))).cast("bigint").alias("max_late_days"),
    )


def approx_flight_number_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of flight number per monthly partition."""
    spec = target(spark, tables_dir, "legs_by_month")
    rows = partition_rows(conformed_legs(spark, tables_dir), spec)
    q = F.percentile_approx("flight_number", [0.1, 0.5, 0.9], 10000)
    return rows.groupBy(PARTITION_ID).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"), q.alias("q")).select(
        PARTITION_ID, "row_count", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["q10", "q50", "q90"])]
    )


def approx_distinct_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct (carrier, flight number, date) per monthly partition."""
    spec = target(spark, tables_dir, "legs_by_month")
    rows = partition_rows(conformed_legs(spark, tables_dir), spec)
    flight = F.struct("carrier", "flight_number", "flight_date")
    return rows.groupBy(PARTITION_ID).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.approx_count_distinct(flight, 0.01).cast("double").alias("distinct_flights_est"),
    )
