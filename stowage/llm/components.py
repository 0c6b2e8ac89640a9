"""Connected components of links between rows, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.tables import stored


def _to_least(pairs: DataFrame, moved: str) -> DataFrame:
    """Link each neighbour ``b`` of an ``a`` that meets ``moved`` to the least among all neighbours and ``a``."""
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    pairs = pairs.where(moved).join(stored(least, "least-neighbours"), "a")
    return pairs.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for every linked node but the roots.

    ``links`` has two columns of numbers, in either order and with repeats.
    Each round links first the greater and then the smaller neighbours of every
    node to the least of them, until every component is a star around its root.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    before = None
    while True:
        links = stored(links, "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).head()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = stored(_to_least(both, "b > a").distinct(), "links")
        # Here all neighbours are smaller than the node, which is linked to the least of them as well.
        own = links.select("a", F.col("a").alias("b"))
        links = _to_least(links.unionByName(own.distinct()), "true").distinct()
