"""Reading the flight-leg tables and their target definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.session import Files
from stowage.spec import TableSpec, load_defaults, table_spec

MONTHLY = "legs_by_month"
DAILY_TOTALS = "legs_daily_totals"
LATEST = "legs_latest"
RECENT = "legs_recent"

# Load configurations of each target in the defaults table.
MONTHLY_DEFAULTS = "monthly_drop"
DAILY_TOTALS_DEFAULTS = "daily_totals"
LATEST_DEFAULTS = "latest_drop"
RECENT_DEFAULTS = "recent_stream"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table, spread over the session's cores when the scan alone would not be.

    A table of a few splits scans in as many tasks, and the per-row conversion
    after it would keep to them.  Only such a table, a few hundred megabytes at
    most, is dealt out over the session's default parallelism, round-robin,
    which names no column, so the scan still reads only the columns a job uses.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if name in DEFINITION_TABLES or df.rdd.getNumPartitions() > FEW_SPLITS:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


DEFINITION_TABLES = ("target_columns", "target_tables", "load_defaults")
FEW_SPLITS = 4


_LOOKUPS: dict = {}


def _stamp(spark: SparkSession, tables_dir: str, names) -> tuple:
    files = Files(spark)
    return tuple(files.stamp(f"{tables_dir}/{n}.parquet") for n in names)


def target(spark: SparkSession, tables_dir: str, name: str) -> TableSpec:
    """The TableSpec of target ``name``, looked up once per version of the definition tables."""
    tables_dir = tables_dir.rstrip("/")
    key = ("target", tables_dir, name, _stamp(spark, tables_dir, ("target_columns", "target_tables")))
    if key not in _LOOKUPS:
        _LOOKUPS[key] = table_spec(read(spark, tables_dir, "target_columns"), read(spark, tables_dir, "target_tables"), name)
    return _LOOKUPS[key]


def defaults(spark: SparkSession, tables_dir: str, config_name: str) -> dict[str, str]:
    """The load defaults of one configuration, looked up once per version of the defaults table."""
    tables_dir = tables_dir.rstrip("/")
    key = ("defaults", tables_dir, config_name, _stamp(spark, tables_dir, ("load_defaults",)))
    if key not in _LOOKUPS:
        _LOOKUPS[key] = load_defaults(read(spark, tables_dir, "load_defaults"), config_name)
    return dict(_LOOKUPS[key])


def target_inputs(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The input columns whose names equal a target column."""
    names = set(spec.column_names)
    return df.select(*[f"`{c}`" for c in df.columns if c in names])
