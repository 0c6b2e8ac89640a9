"""Splitting large partitions into files with separate key ranges.

Hashing the rows of a hot partition over several files would leave every key
in every file.  Here each partition is cut at quantiles of its sort key, so a
lookup by key needs one file of it.  The quantiles come from a bounded random
sample of each partition's keys; equal keys always share a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stowage.operators.layout import PARTITION_ID
from stowage.session import work_dir

SAMPLED_KEYS = 5000


def split_points(rows: DataFrame, keys: list[str], ranges: int, sampled: int = SAMPLED_KEYS) -> DataFrame:
    """Where to cut each partition of ``rows``: one row with ``partition_id``, ``splits`` and ``first_slot``.

    ``splits`` are up to ``ranges - 1`` keys, each the first of a new range.
    Ranges are numbered over all partitions, from ``first_slot`` on in each.  A
    partition of up to ``sampled`` rows is cut at its exact quantiles; of a
    larger one, about as many keys are looked at.
    """
    spark = rows.sparkSession
    keyed = rows.select(PARTITION_ID, F.struct(*[F.col(f"`{k}`") for k in keys]).alias("key"))
    # Stored, so that the join knows how small they are.
    path = work_dir(spark, "partition-sizes")
    rows.groupBy(PARTITION_ID).agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    sample = keyed.join(spark.read.parquet(path), PARTITION_ID).where(F.rand(7) * F.col("n") < sampled)
    quantile = F.transform(
        F.sequence(F.lit(1), F.lit(ranges - 1)), lambda i: F.get("sample", F.floor(i * F.size("sample") / ranges).cast("int"))
    )
    splits = sample.groupBy(PARTITION_ID).agg(F.sort_array(F.collect_list("key")).alias("sample"))
    splits = splits.select(PARTITION_ID, F.array_distinct(quantile if ranges > 1 else F.slice("sample", 1, 0)).alias("splits"))
    # The least key begins no new range.
    before = W.orderBy(PARTITION_ID).rowsBetween(W.unboundedPreceding, -1)  # one row a partition
    path = work_dir(spark, "split-points")
    splits.withColumn("first_slot", F.coalesce(F.sum(F.size("splits") + 1).over(before), F.lit(0)).cast("int")).write.parquet(path)
    return spark.read.parquet(path)


def lay_out_in_ranges(rows: DataFrame, keys: list[str], ranges: int, sampled: int = SAMPLED_KEYS) -> DataFrame:
    """Rows with ``partition_id`` dealt out so that each task holds one key range of one partition, sorted by key.

    Written by partition without a limit of rows per file, they give up to
    ``ranges`` files a partition whose keys do not overlap.  A file has about
    one part in ``ranges`` of the partition's rows, and on top of that all rows
    of its first key.
    """
    splits = split_points(rows, keys, ranges, sampled)
    slots = splits.agg(F.max(F.col("first_slot") + F.size("splits") + 1)).head()[0] or 1
    key = F.struct(*[F.col(f"`{k}`") for k in keys])
    placed = rows.join(splits, PARTITION_ID, "left")
    slot = F.coalesce(F.col("first_slot") + F.size(F.filter("splits", lambda s: s <= key)), F.lit(0))
    placed = placed.withColumn("_slot", slot).drop("splits", "first_slot")
    order = [F.col(f"`{k}`") for k in keys]
    return placed.repartitionById(slots, F.col("_slot").cast("int")).sortWithinPartitions(PARTITION_ID, *order).drop("_slot")
