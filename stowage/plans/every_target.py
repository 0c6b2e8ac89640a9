"""One feed of raw legs loaded into every target table, each by its own definition."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.loading import UnconvertibleRowsError, load_into_table, load_rows
from stowage.operators import conform as C
from stowage.operators.layout import PARTITION_ID, merge_replacing, merge_summing
from stowage.plans.loads import TargetLoad, files_sorted
from stowage.plans.tables import read, target_inputs
from stowage.session import work_dir

EXPIRY_CLOCK = "2024-06-30 00:00:00"
REPORT = (
    "table_name string, status string, quarantined_rows bigint, loaded_rows bigint, arr_delay_total bigint, "
    "merged_rows bigint, partitions bigint"
)


def merged(rows: DataFrame, spec, engine: str) -> DataFrame:
    """The keys and partitions a table's engine keeps: one row a key for the replacing and summing engines, else all rows."""
    if engine == "ReplacingMergeTree":
        return merge_replacing(rows, spec.order_by, spec.version_column, payload=[PARTITION_ID])
    if engine == "SummingMergeTree":
        return merge_summing(rows, [PARTITION_ID, *spec.order_by], list(spec.sum_columns))
    return rows


def load_every_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw legs into each target table; a table one of whose checks a row breaks is refused whole.

    The tables are few and fixed, so they are loaded one after the other;
    every load converts its rows once.  The report has one row per table.
    """
    legs = read(spark, tables_dir, "flight_legs")
    tables = read(spark, tables_dir, "target_tables").select("table_name", "engine").collect()
    replacements: dict[str, dict[str, str]] = {}
    for r in read(spark, tables_dir, "load_defaults").collect():
        replacements.setdefault(r.table_name, {})[r.column_name] = r.default_value
    report = []
    for name, engine in sorted((r.table_name, r.engine) for r in tables):
        load = TargetLoad(spark, tables_dir, f"load_every_target-{name}", table=name)
        spec = load.spec
        conformed = C.conform_once(target_inputs(legs, spec), spec, replacements.get(name))
        quarantined = conformed.quarantine.count()
        broken = [F.coalesce(~F.expr(c), F.lit(False)) for c in spec.checks]
        if any(not conformed.rows.where(b).isEmpty() for b in broken):
            report.append((name, "refused", quarantined, 0, 0, 0, 0))
        else:
            load_rows(spark, load.target, "every-1", conformed.rows, conformed.quarantine)
            live = load.live()
            loaded, delay = live.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("arr_delay").cast("bigint")), F.lit(0))).first()
            kept = C.expire_rows(merged(live, spec, engine), spec.ttl, EXPIRY_CLOCK)
            rows, partitions = kept.agg(F.count(F.lit(1)), F.countDistinct(PARTITION_ID)).first()
            report.append((name, "loaded", quarantined, loaded, delay, rows, partitions))
        conformed.release()
    path = f"{work_dir(spark, 'load_every_target')}/report"
    spark.createDataFrame(report, REPORT).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def load_by_table_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed legs loaded into each target by its name alone; rows, sort key and order of its files, per partition.

    A table whose load is refused for a value that does not convert has no rows in the report.
    """
    legs = read(spark, tables_dir, "flight_facts")
    reports = []
    for (name,) in read(spark, tables_dir, "target_tables").select("table_name").orderBy("table_name").collect():
        made = TargetLoad(spark, tables_dir, f"load_by_table_name-{name}", table=name)
        try:
            load_into_table(spark, made.table, legs, "named-1", made.root, EXPIRY_CLOCK)
        except UnconvertibleRowsError:
            pass  # the table stays empty
        key = made.spec.order_by
        key_names = F.array(*[F.lit(k) for k in key])
        found = files_sorted(made.live(), key)
        reports.append(found.select(F.lit(name).alias("table_name"), PARTITION_ID, "row_count", key_names.alias("sort_key"), "sorted"))
    return reduce(DataFrame.unionByName, reports)
