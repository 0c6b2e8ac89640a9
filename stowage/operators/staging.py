"""Reports over a listing of the upload area.

A listing has one row per file: ``path``, ``length`` and
``modification_time``.  A finished part archive lies directly in its
table's folder and is named ``<prefix>__<part>.zip``, where the prefix is
one build attempt and the part name starts with its partition id.  Files
under ``tmp/``, ``detached`` entries, checksum files and half-copied files
(part name ``detached``) are not finished parts.  A listing may repeat a row; every report counts a
path once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE_LIMIT = 2_147_483_647
SMALL_PART_BYTES = 134_217_728


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def archive_name_parts(name: Column) -> tuple[Column, Column, Column]:
    """(valid, prefix, part) of a file name ``<prefix>__<part>.zip``, split at the first '__'."""
    at = F.instr(name, "__")
    prefix = F.substring(name, F.lit(1), at - 1)
    rest = F.substring(name, at + 2, 1 << 30)
    part = F.substring(rest, F.lit(1), F.length(rest) - 4)
    valid = (at > 1) & rest.endswith(".zip") & (F.length(rest) > 4)
    return valid, F.when(valid, prefix), F.when(valid, part)


def finished_parts(listing: DataFrame, root: str) -> DataFrame:
    """Distinct finished part archives: path, table_name, prefix, part_name, partition_id, length."""
    root = root.rstrip("/")
    located = listing.select(
        "path",
        "length",
        "modification_time",
        F.regexp_extract("path", rf"^{_regex_quote(root)}/([^/]+)/[^/]+$", 1).alias("table_name"),
        file_name(F.col("path")).alias("_name"),
    ).where(F.col("table_name") != "")
    valid, prefix, part = archive_name_parts(F.col("_name"))
    parts = located.select(
        "path",
        "table_name",
        prefix.alias("prefix"),
        part.alias("part_name"),
        F.substring_index(part, "_", 1).alias("partition_id"),
        "length",
        "modification_time",
        valid.alias("_valid"),
    ).where("_valid AND part_name != 'detached'")
    return parts.drop("_valid").dropDuplicates(["path"])


def _regex_quote(text: str) -> str:
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def part_manifest(listing: DataFrame, root: str) -> DataFrame:
    """Per table and partition: parts, build attempts, total and largest bytes."""
    return finished_parts(listing, root).groupBy("table_name", "partition_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("parts"),
        F.countDistinct("prefix").cast("bigint").alias("attempts"),
        F.sum("length").cast("bigint").alias("total_bytes"),
        F.max("length").cast("bigint").alias("max_bytes"),
    )


def oversize_parts(listing: DataFrame, root: str, limit: int = SIZE_LIMIT) -> DataFrame:
    """Finished parts whose file reaches the size limit."""
    return finished_parts(listing, root).where(F.col("length") >= limit).select("path", "table_name", "part_name", "length")


def check_part_sizes(listing: DataFrame, root: str, limit: int = SIZE_LIMIT) -> None:
    """Refuse a load when any finished part reaches the size limit, naming the files."""
    bad = oversize_parts(listing, root, limit).select("path").orderBy("path").collect()
    if bad:
        raise ValueError(f"files of {limit} bytes or more: {', '.join(r.path for r in bad)}")


def orphan_files(listing: DataFrame, as_of, min_age_days: int = 1) -> DataFrame:
    """Leftovers of failed or unfinished uploads older than ``min_age_days`` before ``as_of``."""
    path = F.col("path")
    reason = (
        F.when(path.contains("/tmp/") | path.startswith("tmp/"), "in_flight")
        .when(path.endswith(".crc"), "checksum")
        .when(path.endswith("._COPYING_"), "copying")
    )
    cutoff = F.lit(str(as_of)).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(min_age_days)} DAYS")
    return (
        listing.dropDuplicates(["path"])
        .select("path", reason.alias("reason"), "length", "modification_time")
        .where(F.col("reason").isNotNull() & (F.col("modification_time").cast("timestamp_ntz") < cutoff))
        .select("path", "reason", "length")
    )


def retried_parts(listing: DataFrame, root: str) -> DataFrame:
    """Part names staged by more than one build attempt, which would load the same rows twice."""
    return (
        finished_parts(listing, root)
        .groupBy("table_name", "part_name")
        .agg(
            F.countDistinct("prefix").cast("bigint").alias("attempts"),
            F.array_sort(F.collect_set("prefix")).alias("prefixes"),
            F.sum("length").cast("bigint").alias("total_bytes"),
        )
        .where(F.col("attempts") > 1)
    )


def compaction_candidates(listing: DataFrame, root: str, small_bytes: int = SMALL_PART_BYTES) -> DataFrame:
    """Partitions with two or more finished parts, with how many of them are small."""
    return (
        finished_parts(listing, root)
        .groupBy("table_name", "partition_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("parts"),
            F.sum("length").cast("bigint").alias("total_bytes"),
            F.count_if(F.col("length") < small_bytes).cast("bigint").alias("small_parts"),
        )
        .where(F.col("parts") >= 2)
    )


def volume_index(part_name: Column, volumes: Column) -> Column:
    """0-based volume of a part: first 8 hex digits of MD5(part name) as an unsigned number, mod the volume count."""
    number = F.conv(F.substring(F.md5(part_name), 1, 8), 16, 10).cast("bigint")
    return F.pmod(number, F.size(volumes))


def volume_number(part_name: str, volumes: int) -> int:
    """The same choice as ``volume_index``, for one part name."""
    return int(hashlib.md5(part_name.encode()).hexdigest()[:8], 16) % volumes


def place_parts(listing: DataFrame, root: str, tables: DataFrame) -> DataFrame:
    """Assign every finished part of a known table to one of its volumes, the same way on every retry.

    ``tables`` holds ``table_name`` and ``data_paths``; it is one row per
    target table, so the join is planned as a broadcast by the optimizer's
    size estimate.
    """
    parts = finished_parts(listing, root).join(tables.select("table_name", "data_paths"), "table_name")
    idx = volume_index(F.col("part_name"), F.col("data_paths"))
    return parts.select(
        "path", "table_name", "part_name", F.element_at("data_paths", (idx + 1).cast("int")).alias("volume"), "length"
    )


def volume_balance(placed: DataFrame) -> DataFrame:
    """Parts and bytes per table and volume."""
    return placed.groupBy("table_name", "volume").agg(
        F.count(F.lit(1)).cast("bigint").alias("parts"), F.sum("length").cast("bigint").alias("total_bytes")
    )
