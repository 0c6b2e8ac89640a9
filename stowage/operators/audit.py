"""Load audits: whether two sides hold the same rows, counts per partition, and the load history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.functions.fingerprint import row_hashes, rows_fingerprint
from stowage.operators.layout import PARTITION_ID, partition_rows
from stowage.spec import TableSpec


def compare_partition_counts(source: DataFrame, live: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows per partition in the conformed source and in the live table, and whether they match.

    Both sides are reduced to one row per partition before the full outer
    join, so only those counts are shuffled.
    """
    src = partition_rows(source, spec).groupBy(PARTITION_ID).agg(F.count(F.lit(1)).cast("bigint").alias("source_rows"))
    dst = live.groupBy(PARTITION_ID).agg(F.count(F.lit(1)).cast("bigint").alias("target_rows"))
    both = src.join(dst, PARTITION_ID, "full")
    return both.select(
        PARTITION_ID,
        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"),
    ).withColumn("matched", F.col("source_rows") == F.col("target_rows"))


def compare_partition_rows(source: DataFrame, live: DataFrame, columns) -> DataFrame:
    """Per partition on either side: its rows in the source and in the live table, and whether they are the same rows.

    Both sides have ``partition_id``.  Rows are compared in ``columns``, each as
    often as it occurs, by a fingerprint that does not depend on their order,
    so one changed value shows although the counts agree.
    """
    both = [
        df.groupBy(PARTITION_ID).agg(F.count(F.lit(1)).alias(f"{side}_rows"), rows_fingerprint(df, columns).alias(f"_{side}"))
        for df, side in ((source, "source"), (live, "target"))
    ]
    return both[0].join(both[1], PARTITION_ID, "full").select(
        PARTITION_ID,
        *[F.coalesce(f"{side}_rows", F.lit(0)).alias(f"{side}_rows") for side in ("source", "target")],
        F.col("_source").eqNullSafe(F.col("_target")).alias("matched"),
    )


def row_differences(source: DataFrame, live: DataFrame, columns) -> DataFrame:
    """The rows that one side has more often than the other, with ``surplus``: how much more often the source has them.

    A negative surplus means rows that only the live table has, or has too
    often.  Only fingerprints are compared; whole rows are read again only for
    those that differ.
    """
    names = ("_hash_1", "_hash_2")
    keys = [PARTITION_ID, *names]
    sides = [df.select(PARTITION_ID, *columns, *[h.alias(n) for h, n in zip(row_hashes(df, columns), names, strict=True)]) for df in (source, live)]
    signed = sides[0].select(*keys, F.lit(1).alias("n")).unionByName(sides[1].select(*keys, F.lit(-1).alias("n")))
    surplus = signed.groupBy(*keys).agg(F.sum("n").alias("surplus")).where("surplus <> 0")
    found = [
        side.join(surplus.where(sign), keys).groupBy(*keys).agg(F.first("surplus").alias("surplus"), *[F.first(F.col(f"`{c}`")).alias(c) for c in columns])
        for side, sign in zip(sides, ("surplus > 0", "surplus < 0"), strict=True)
    ]
    return found[0].unionByName(found[1]).select(PARTITION_ID, *columns, "surplus")


def reconcile(source: DataFrame, live: DataFrame, columns, report: str) -> DataFrame:
    """Compare a live table with what was delivered and write the differing rows to the folder ``report``.

    Returns per partition on either side: ``source_rows``, ``live_rows``,
    ``missing_rows`` and ``extra_rows`` (occurrences that only the source or
    only the live table has) and ``accepted`` (there are none).  Rows are
    looked for only in partitions whose fingerprints differ.
    """
    compared = compare_partition_rows(source, live, columns)
    wrong = [r[0] for r in compared.where("NOT matched").select(PARTITION_ID).collect()]
    of_these = F.col(PARTITION_ID).isin(wrong)
    row_differences(source.where(of_these), live.where(of_these), columns).write.parquet(report)
    count = [F.sum(F.greatest(F.lit(0), sign * F.col("surplus"))).alias(n) for n, sign in (("missing_rows", 1), ("extra_rows", -1))]
    differing = source.sparkSession.read.parquet(report).groupBy(PARTITION_ID).agg(*count)
    return compared.join(differing, PARTITION_ID, "left").select(
        PARTITION_ID,
        "source_rows",
        F.col("target_rows").alias("live_rows"),
        *[F.coalesce(n, F.lit(0)).alias(n) for n in ("missing_rows", "extra_rows")],
        F.col("matched").alias("accepted"),
    )


def load_history(audit: DataFrame) -> DataFrame:
    """One row per load from the audit table: partitions, rows, first and last partition, completeness."""
    return audit.groupBy("load_id").agg(
        F.countDistinct(PARTITION_ID).cast("bigint").alias("partitions"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.min(PARTITION_ID).alias("first_partition"),
        F.max(PARTITION_ID).alias("last_partition"),
        F.min("complete").alias("complete"),
    )
