"""Laying rows out as parts, and the merges a table engine applies to them.

A part is the set of files of one partition of one load.  Rows are split by
the target's partition expression (so no file spans two partitions) and
sorted inside every file by the target's sort key.  The split uses a
rebalancing exchange on the partition id: adaptive execution cuts a large
or skewed partition into several tasks and packs small ones together, so
task size stays even without a sampling pass, and every task writes one
sorted file per partition it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.spec import TableSpec

PARTITION_ID = "partition_id"
UNPARTITIONED = "all"


def partition_id(spec: TableSpec) -> Column:
    """The partition expression of the target as text; 'all' when there is none."""
    if not spec.partition_by:
        return F.lit(UNPARTITIONED)
    return F.coalesce(F.expr(spec.partition_by).cast("string"), F.lit("null"))


def partition_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``partition_id``, computed from the target's partition expression."""
    return df.withColumn(PARTITION_ID, partition_id(spec))


def sort_key(spec: TableSpec) -> list[Column]:
    return [F.col(PARTITION_ID)] + [F.expr(k) for k in spec.order_by]


def lay_out(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows ready for a partitioned write: split by partition id, sorted by the sort key in each task."""
    if PARTITION_ID not in df.columns:
        df = partition_rows(df, spec)
    return df.hint("rebalance", PARTITION_ID).sortWithinPartitions(*sort_key(spec))


def merge_replacing(df: DataFrame, key, version, tie_break=(), payload=None) -> DataFrame:
    """Keep one row per key: the greatest ``version``, then the greatest ``tie_break`` columns.

    Computed as a ``max`` over a struct ordered by version, tie-breaks and
    payload, which aggregates partially on the map side: a key that holds a
    large share of the rows is reduced in every task before the shuffle, so
    no single task receives all of its rows.
    """
    key = list(key)
    order = [version, *tie_break]
    payload = [c for c in (payload if payload is not None else df.columns) if c not in key and c not in order]
    best = F.max(F.struct(*[F.col(f"`{c}`") for c in order + payload])).alias("_best")
    merged = df.groupBy(*[F.col(f"`{k}`") for k in key]).agg(best)
    return merged.select(*[F.col(f"`{k}`") for k in key], *[F.col(f"_best.`{c}`").alias(c) for c in order + payload])


def merge_summing(df: DataFrame, key, columns) -> DataFrame:
    """Sum the measure ``columns`` of rows that share the key (partial aggregation first)."""
    return df.groupBy(*[F.col(f"`{k}`") for k in key]).agg(
        *[F.sum(F.col(f"`{c}`")).cast("bigint").alias(c) for c in columns]
    )


def engine_key(spec: TableSpec) -> list[str]:
    """The merge key of a table engine: the partition id plus the sort key."""
    return [PARTITION_ID, *spec.order_by]
