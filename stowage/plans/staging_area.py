"""Reports over the listing of the upload area where part archives are staged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.operators import staging as S
from stowage.plans.tables import read

STAGING_ROOT = "/staging/build/flights"
ORPHAN_CLOCK = "2024-07-01 00:00:00"


def listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read(spark, tables_dir, "staged_files")


def part_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.part_manifest(listing(spark, tables_dir), STAGING_ROOT)


def oversize_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.oversize_parts(listing(spark, tables_dir), STAGING_ROOT)


def orphan_staged_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.orphan_files(listing(spark, tables_dir), ORPHAN_CLOCK)


def retry_duplicate_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.retried_parts(listing(spark, tables_dir), STAGING_ROOT)


def compaction_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.compaction_candidates(listing(spark, tables_dir), STAGING_ROOT)


def place_parts_on_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    placed = S.place_parts(listing(spark, tables_dir), STAGING_ROOT, read(spark, tables_dir, "target_tables"))
    return placed.select("path", "table_name", "part_name", "volume")


def volume_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.volume_balance(S.place_parts(listing(spark, tables_dir), STAGING_ROOT, read(spark, tables_dir, "target_tables")))
