"""Mixing sources to target weights by release times and deadlines.

Each source is cut into blocks of equal text size, and the mixture is a row of
slots for one block each.  A source's weight is a whole number of slots in a
cycle, its share.  Its k-th block may come as soon as the source's part of the
slots so far exceeds k blocks, and must have come before that part exceeds k + 1.
Each slot takes, of the blocks that may come, the one with the earliest deadline.
No deadline is missed, so a source is always less than one block off its weight.
After a cycle every source has had exactly its share, and the same order starts again:
one cycle, whose length does not depend on the documents, gives every block's slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stowage.llm.tables import free_name, numbered, read, stored, text_of

BLOCK_BYTES = 1 << 18
# Slots in a cycle, and so how finely weights are told apart; more where there are many sources.
CYCLE = 1 << 17
CYCLE_PER_SOURCE = 16
# Slots are filled in runs of this many, so that the list of all filled slots is seldom copied.
RUN = 512
# Room for the number of a source in the name of a block.
NUMBER_BITS = 24
# In each slot the blocks released there join those waiting, and the one with the earliest deadline goes.
FILL_SLOT = """transform(array(concat(s.waiting, released.blocks)), w -> named_struct(
    'waiting', array_remove(w, array_min(w)), 'filled', concat(s.filled, array(array_min(w)))))[0]"""
FILL_RUN = f"""transform(
    array(aggregate(run.slots, named_struct('waiting', r.waiting, 'filled', cast(array() as array<bigint>)), (s, released) -> {FILL_SLOT})),
    f -> named_struct('waiting', f.waiting, 'filled', concat(r.filled, f.filled)))[0]"""
FILL = f"""aggregate(runs, named_struct('waiting', cast(array() as array<bigint>), 'filled', cast(array() as array<bigint>)),
    (r, run) -> {FILL_RUN}, r -> r.filled)"""


def shares(sources: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``source`` and ``share``, its slots in a cycle, for each row of ``sources`` (``source``, ``bytes``).

    Without ``weights``, a source weighs the square root of its size, which
    lifts small sources.  A source that ``weights`` does not name, or with a
    weight of nought, gets one slot in a cycle: mixing leaves nothing out.
    """
    if weights is None:
        weighed = sources.select("source", F.sqrt(F.greatest("bytes", F.lit(1))).alias("weight"))
    else:
        given = sources.sparkSession.createDataFrame([(s, float(w or 0)) for s, w in weights.items()], "source string, weight double")
        weighed = sources.select("source").join(given, "source", "left").select("source", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    # Running totals are rounded, not weights, so that the shares add up to the cycle.
    slots = F.greatest(F.lit(CYCLE), CYCLE_PER_SOURCE * F.count("*").over(W.partitionBy()))
    running = F.sum("weight").over(W.orderBy("source").rowsBetween(W.unboundedPreceding, 0))
    part = F.coalesce(F.try_divide(running, F.sum("weight").over(W.partitionBy())), F.lit(0.0))
    ends = weighed.select("source", F.round(slots * part).cast("bigint").alias("end"))
    share = F.col("end") - F.lag("end", 1, 0).over(W.orderBy("source"))
    return ends.select("source", F.greatest(share, F.lit(1)).alias("share"))


def cycle(shares: DataFrame) -> DataFrame:
    """The order of a cycle, for whole-number shares (``source``, ``share``): ``source``, ``k`` (its k-th block, from 0), ``slot``."""
    whole = W.partitionBy()
    known = shares.select(
        "source",
        F.col("share").cast("bigint").alias("share"),
        (F.row_number().over(W.orderBy("source")) - 1).alias("number"),
        F.sum("share").over(whole).alias("slots"),
    )
    blocks = known.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("share") - 1)).alias("k")).selectExpr(
        "k * slots div share as slot",
        # A block is named by its deadline and its source: the least name has the earliest deadline.
        f"shiftleft(((k + 1) * slots + share - 1) div share, {NUMBER_BITS}) + number as block",
    )
    released = blocks.groupBy("slot").agg(F.collect_list("block").alias("blocks"))
    slots = known.where("number = 0").select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slots") - 1)).alias("slot"))
    slots = slots.join(released, "slot", "left").selectExpr("slot", "coalesce(blocks, cast(array() as array<bigint>)) as blocks")
    runs = slots.groupBy(F.expr(f"slot div {RUN}").alias("run")).agg(F.sort_array(F.collect_list(F.struct("slot", "blocks"))).alias("slots"))
    filled = runs.agg(F.sort_array(F.collect_list(F.struct("run", "slots"))).alias("runs")).select(F.posexplode(F.expr(FILL)).alias("slot", "block"))
    filled = filled.withColumn("number", F.col("block").bitwiseAND((1 << NUMBER_BITS) - 1)).join(known.select("number", "source"), "number")
    k = F.row_number().over(W.partitionBy("source").orderBy("slot")) - 1
    return filled.select("source", k.cast("bigint").alias("k"), F.col("slot").cast("bigint").alias("slot"))


def schedule(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Place every document in the mixture.

    Per row of ``docs``: the id, the source, ``n_bytes``, its ``block`` within
    the source, the ``slot`` of that block in the mixture, and ``start``, where
    in its source the document starts.  Reading by ``slot`` and ``start`` keeps
    every source within a block of its share until the first runs out; the
    slots of a source without blocks stay empty, and the others keep their
    proportions.  Documents of a source are in a fixed random order.  All rows
    are placed; a null source is the source with the empty name, a null text has
    no bytes, and repeated rows are placed one by one.
    """
    rows = numbered(docs.select(F.col(id).alias("_id"), text_of(source).alias("source"), F.octet_length(text_of(text)).cast("bigint").alias("n_bytes")))
    rows = rows.withColumn("_order", F.xxhash64("_id", "_row"))
    sources = stored(rows.groupBy("source").agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("n")), "sources")
    sources = sources.join(shares(sources, weights), "source")
    sources = stored(sources.select("source", "share", F.sum("share").over(W.partitionBy()).alias("_slots"), "n"), "shares")
    order = stored(cycle(sources), "cycle")
    # Sizes are summed up within pieces of a source, as many as the root of its rows: no task holds a whole source.
    rows = rows.join(sources.select("source", "share", "_slots", F.ceil(F.sqrt("n")).alias("_pieces")), "source")
    rows = rows.withColumn("_piece", F.pmod("_order", F.col("_pieces"))).drop("_pieces")
    pieces = rows.groupBy("source", "_piece").agg(F.sum("n_bytes").alias("_size"))
    before = W.partitionBy("source").orderBy("_piece").rowsBetween(W.unboundedPreceding, -1)
    pieces = stored(pieces.select("source", "_piece", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before")), "pieces")
    before = W.partitionBy("source", "_piece").orderBy("_order", "_row").rowsBetween(W.unboundedPreceding, -1)
    # Named here, since Spark would else keep rows dealt by source alone, if the join above did so.
    rows = rows.repartition("source", "_piece")
    rows = rows.withColumn("_within", F.coalesce(F.sum("n_bytes").over(before), F.lit(0))).join(pieces, ["source", "_piece"])
    rows = rows.withColumn("start", F.col("_before") + F.col("_within"))
    rows = rows.withColumn("block", F.floor(F.col("start") / block_bytes))
    rows = rows.withColumn("k", F.col("block") % F.col("share")).join(order, ["source", "k"])
    rows = rows.withColumn("slot", F.expr("block div share * _slots + slot"))
    return rows.select("_row", F.col("_id").alias(id), F.col("source").alias(source), "n_bytes", "block", "slot", "start")


def mixed(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """All rows and columns of ``docs`` in the order of the mixture, also across the files it is written to."""
    row, slot, start = (free_name(docs, name) for name in ("_row", "_slot", "_start"))
    places = schedule(docs, weights).select(F.col("_row").alias(row), F.col("slot").alias(slot), F.col("start").alias(start))
    ordered = numbered(docs, row).join(stored(places, "places"), row).repartitionByRange(slot, start, row)
    return ordered.sortWithinPartitions(slot, start, row).drop(slot, start, row)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in a mixture that weighs sources by the root of their size."""
    return schedule(read(spark, folder, "documents")).drop("_row")
