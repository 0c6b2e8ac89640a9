"""Keeping a live table in order: few files, the latest rows, no copies.

Every job here writes new files beside the old ones and exchanges them through
``Swaps``, so that it can be killed at any moment: the next job first finishes
what was begun.  Loads attached while a job runs are left alone.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions.fingerprint import row_hashes
from stowage.operators.layout import PARTITION_ID, lay_out, merge_replacing
from stowage.sinks import parts as P
from stowage.sinks.swaps import Part, Swaps
from stowage.spec import TableSpec


def rows_of_parts(live: DataFrame, parts: list[Part]) -> DataFrame:
    """The rows of exactly the given (load id, partition id) pairs of a live table, read from their folders alone."""
    loads: dict[str, list[str]] = {}
    for load_id, partition in parts:
        loads.setdefault(partition, []).append(load_id)
    chosen = [(F.col(PARTITION_ID) == p) & F.col(P.LOAD_ID).isin(ids) for p, ids in loads.items()]
    return live.where(reduce(or_, chosen, F.lit(False)))


def merge_parts(swaps: Swaps, spec: TableSpec, name: str, merged: list[Part], codec: str = P.DEFAULT_CODEC, **facts) -> str:
    """Rewrite the given parts as one sorted file a partition and exchange them; returns the new load's id.

    One file a partition means one task a partition; a task may write several.
    """
    rows = rows_of_parts(swaps.spark.table(swaps.table), merged).select(*spec.column_names, PARTITION_ID).repartition(PARTITION_ID)
    ordered = rows.sortWithinPartitions(PARTITION_ID, *[F.expr(k) for k in spec.order_by])
    return swaps.replace(name, merged, lambda load_id: P.publish(ordered, swaps.root, load_id, codec=codec, max_rows_per_file=0), **facts)


def files_per_part(spark: SparkSession, table: str) -> dict[Part, int]:
    """How many files each part of a live table has, from a scan that reads no data columns."""
    found = spark.table(table).groupBy(P.LOAD_ID, PARTITION_ID).agg(F.countDistinct("_metadata.file_path").alias("files"))
    return {(r[P.LOAD_ID], r[PARTITION_ID]): r["files"] for r in found.collect()}


def compact_fragmented(
    spark: SparkSession, table: str, spec: TableSpec, root: str, name: str, *, min_files: int = 2, codec: str = P.DEFAULT_CODEC, log=None
) -> DataFrame:
    """Compact only the partitions of a live table spread over ``min_files`` or more files.

    Untouched partitions are neither read nor rewritten.  ``name`` may be used
    again: each run writes a load of its own.  Returns, per partition id, the
    files before and after, the rows after and whether it was compacted.
    """
    swaps = Swaps(spark, table, root, log)
    swaps.recover()
    per_part = files_per_part(spark, table)
    before: dict[str, int] = {}
    for (_, partition), files in per_part.items():
        before[partition] = before.get(partition, 0) + files
    picked = {p for p, n in before.items() if n >= min_files}
    if picked:
        merge_parts(swaps, spec, name, [part for part in per_part if part[1] in picked], codec)
    listed = spark.createDataFrame([(p, n, p in picked) for p, n in sorted(before.items())], f"{PARTITION_ID} string, files_before long, compacted boolean")
    after = spark.table(table).groupBy(PARTITION_ID).agg(
        F.countDistinct("_metadata.file_path").alias("files_after"), F.count(F.lit(1)).alias("row_count")
    )
    return listed.join(after, PARTITION_ID, "left").select(PARTITION_ID, "files_before", "files_after", "row_count", "compacted")


def smallest_tier(weights: dict[Part, int]) -> list[Part]:
    """Which parts of one partition to merge so that each remaining one outweighs all lighter ones together.

    Merging at least doubles the weight of what a row lies in, so after n loads
    of weight one a row was rewritten at most log2(n) times, and at most
    log2(n) + 2 parts remain.
    """
    ordered = sorted(weights, key=lambda part: (weights[part], part))
    taken, total = 0, 0
    for part in ordered:
        if taken and weights[part] > total:
            break
        taken, total = taken + 1, total + weights[part]
    return ordered[:taken] if taken > 1 else []


def merge_small_loads(spark: SparkSession, table: str, spec: TableSpec, root: str, name: str) -> list[Part]:
    """Merge a partition's newest parts with others that hold no more loads; to be called after every load.

    A part's weight is the number of loads merged into it, kept with the
    exchange that made it.  Returns the parts that were merged away.
    """
    swaps = Swaps(spark, table, root)
    swaps.recover()
    partitions: dict[str, dict[Part, int]] = {}
    known: dict[str, dict[str, int]] = {}
    for load_id, partition in P.live_parts(spark, table):
        if load_id not in known:
            known[load_id] = swaps.intent(load_id).get("loads", {})
        partitions.setdefault(partition, {})[load_id, partition] = known[load_id].get(partition, 1)
    merged, loads = [], {}
    for partition, weights in partitions.items():
        if tier := smallest_tier(weights):
            merged += tier
            loads[partition] = sum(weights[part] for part in tier)
    if merged:
        merge_parts(swaps, spec, name, merged, loads=loads)
    return merged


def replace_corrected(
    spark: SparkSession, table: str, spec: TableSpec, root: str, name: str, corrections: DataFrame, key, version: str, tie_break=()
) -> list[str]:
    """Rebuild the partitions that ``corrections`` touch and put them in the place of the old ones.

    A rebuilt partition keeps, of its live rows and its corrections, the
    latest row of each ``key``: the greatest ``version``, then ``tie_break``.
    ``corrections`` has the target's columns and ``partition_id``.  Other
    partitions keep their files.  Returns the ids of the partitions replaced.
    """
    swaps = Swaps(spark, table, root)
    swaps.recover()
    touched = {r[0] for r in corrections.select(PARTITION_ID).distinct().collect()}
    replaced = [(i, p) for i, p in P.live_parts(spark, table) if p in touched]
    columns = [*spec.column_names, PARTITION_ID]
    rows = rows_of_parts(spark.table(table), replaced).select(*columns).unionByName(corrections.select(*columns))
    latest = lay_out(merge_replacing(rows, [PARTITION_ID, *key], version, tie_break).select(*columns), spec)
    swaps.replace(name, replaced, lambda load_id: P.publish(latest, root, load_id))
    return sorted(touched)


def find_copies(live: DataFrame, values: list[str], row_id: str) -> DataFrame:
    """The rows that agree with one of a smaller ``row_id`` in their partition and all ``values``, with that id in ``_kept``.

    Only fingerprints are compared at first.  Whole rows are shuffled and
    compared, exactly, only where two have the same one.
    """
    names = ("_hash_1", "_hash_2")
    hashed = live.withColumns(dict(zip(names, row_hashes(live, values), strict=True)))
    repeated = hashed.groupBy(PARTITION_ID, *names).count().where("count > 1").drop("count")
    alike = hashed.join(repeated, [PARTITION_ID, *names], "left_semi")
    keys = [PARTITION_ID, *values]
    groups = alike.groupBy(*keys).agg(F.min(row_id).alias("_kept"), F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    groups = groups.select("_kept", *[F.col(f"`{c}`").alias(f"_{n}") for n, c in enumerate(keys)])
    same = reduce(and_, [F.col(f"`{c}`").eqNullSafe(F.col(f"_{n}")) for n, c in enumerate(keys)])
    return alike.join(groups, same).where(F.col(row_id) != F.col("_kept"))


def remove_copies(spark: SparkSession, table: str, spec: TableSpec, root: str, name: str, row_id: str) -> DataFrame:
    """Leave one of all live rows that agree in every column but ``row_id`` and the load: the one with the smallest id.

    ``row_id`` is unique and not null.  Nulls are equal to each other, and text
    and arrays compare exactly.  Partitions without copies are not rewritten.
    Returns the removed rows: their id, load and partition and the id of the
    copy that stays, stored beside the loads.
    """
    swaps = Swaps(spark, table, root)
    swaps.recover()
    parts = P.live_parts(spark, table)
    live = rows_of_parts(spark.table(table), parts)
    removed = find_copies(live, [c for c in spec.column_names if c != row_id], row_id)
    report = P.new_load_id(spark, f"{root}/removed", name)
    P.publish(removed.select(row_id, P.LOAD_ID, PARTITION_ID, F.col("_kept").alias(f"kept_{row_id}")), f"{root}/removed", report, partitioned=False)
    removed = spark.read.parquet(P.load_folder(spark, f"{root}/removed", report))
    touched = {r[0] for r in removed.select(PARTITION_ID).distinct().collect()}
    replaced = [(i, p) for i, p in parts if p in touched]
    if replaced:
        rest = rows_of_parts(live, replaced).join(removed.select(row_id), row_id, "left_anti")
        rest = lay_out(rest.select(*spec.column_names, PARTITION_ID), spec)
        swaps.replace(name, replaced, lambda load_id: P.publish(rest, root, load_id))
    return removed
