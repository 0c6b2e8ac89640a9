"""Row conditions and expiry of the recent-legs table over the typed legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.operators import conform as C
from stowage.plans.tables import RECENT, read, target

EXPIRY_CLOCK = "2024-06-30 00:00:00"


def enforce_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of each legs_recent condition over the typed legs, with the first violating leg."""
    spec = target(spark, tables_dir, RECENT)
    facts = read(spark, tables_dir, "flight_facts")
    return C.check_report(facts, list(spec.checks), "leg_id").withColumnRenamed("first_id", "first_leg_id")


def expire_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed legs that survive legs_recent's expiry rule at the fixed clock."""
    spec = target(spark, tables_dir, RECENT)
    facts = read(spark, tables_dir, "flight_facts")
    return C.expire_rows(facts, spec.ttl, EXPIRY_CLOCK).select("leg_id", F.col("reported_at"))
