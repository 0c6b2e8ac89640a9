"""Exact deduplication by deterministic block naming.

Texts are cut into fixed-size blocks and every distinct block gets an integer
name.  Adjacent names are then paired and the pairs named in turn, halving a
document's names at each level, until one name is left.  Two documents of the
same number of blocks have the same last name exactly when their texts are
equal.

A name is a 64-bit hash of the named value plus the value's place in the sorted
order of the values that share this hash.  That place is 1 unless two different
values really collide, which each level looks for over all its distinct values;
so names are free of collisions, and long texts are shuffled only once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from stowage.llm.tables import BLANKS, numbered, only_rows, read, stored, text_of

BLOCK_CHARS = 4096
_hash = F.xxhash64


def without_blanks(text: Column) -> Column:
    """The text under which documents are compared: all ASCII white space deleted."""
    return F.regexp_replace(text, f"{BLANKS}+", "")


def _named(values: DataFrame, keys: list[str], kept: list[str]) -> DataFrame:
    """The ``kept`` columns with the integer name (``hash``, ``place``) of each row's ``keys``."""
    values = values.withColumn("hash", _hash(*keys))
    distinct = values.select("hash", *keys).distinct()
    shared = stored(distinct.groupBy("hash").count().where("count > 1").select("hash"), "shared-hashes")
    if shared.isEmpty():
        return values.select(*kept, "hash", F.lit(1).alias("place"))
    order = W.partitionBy("hash").orderBy(*keys)
    places = distinct.join(shared, "hash", "left_semi").withColumn("place", F.row_number().over(order))
    places = stored(places, "places").alias("p")
    same = [F.col(f"v.{k}").eqNullSafe(F.col(f"p.{k}")) for k in ["hash", *keys]]
    found = values.alias("v").join(places, same, "left")
    return found.select(*[f"v.{c}" for c in [*kept, "hash"]], F.coalesce("p.place", F.lit(1)).alias("place"))


def identities(rows: DataFrame, text: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per ``_row`` with ``n_blocks``, ``hash`` and ``place``, together equal for equal texts only.

    ``rows`` has a unique ``_row`` and a text column without nulls.
    """
    # One pass of the pattern cuts a text of any length; an empty text is one empty block.
    blocks = F.regexp_extract_all(F.col(text), F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = rows.select("_row", F.when(F.col(text) == "", F.array(F.lit(""))).otherwise(blocks).alias("blocks"))
    blocks = blocks.withColumn("n_blocks", F.size("blocks"))
    blocks = blocks.select("_row", "n_blocks", F.posexplode("blocks").alias("pos", "block"))
    level = _named(blocks.withColumn("names", F.col("n_blocks")), ["block"], ["_row", "n_blocks", "names", "pos"])
    level = stored(level, "block-names")
    finished = [level.where("names = 1")]
    while not (level := level.where("names > 1")).isEmpty():
        name = F.struct("hash", "place")
        pairs = level.groupBy("_row", "n_blocks", "names", F.floor(F.col("pos") / 2).alias("pos")).agg(
            F.min_by(name, "pos").alias("left"), F.when(F.count("*") == 2, F.max_by(name, "pos")).alias("right")
        )
        pairs = stored(pairs.withColumn("names", F.ceil(F.col("names") / 2)), "name-pairs")
        level = _named(pairs, ["left", "right"], ["_row", "n_blocks", "names", "pos"])
        finished.append(level.where("names = 1"))
    return reduce(DataFrame.unionByName, finished).select("_row", "n_blocks", "hash", "place")


def exact_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group documents of equal text and choose the one that stays.

    Texts are equal when they are identical without ASCII white space; a null
    text is an empty one.  Of a group, the row with the most code points stays,
    then the smallest id, a null id last; of rows that repeat even these, one
    stays.  Every row of ``docs`` is returned, with ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` beside the id (and ``_row``, the row's number
    in the scan of ``docs``).  Other columns of ``docs`` are not read.
    """
    rows = numbered(docs.select(F.col(id).alias("_id"), text_of(text).alias("_text")))
    texts = rows.select("_row", "_id", F.length("_text").alias("size"), without_blanks(F.col("_text")).alias("_text"))
    facts = texts.select("_row", "_id", "size", F.sha2("_text", 256).alias("text_sha256"))
    members = stored(facts.join(identities(texts.select("_row", "_text"), "_text", block_chars), "_row"), "members")
    name = ["n_blocks", "hash", "place"]
    first = F.min(F.struct((-F.col("size")).alias("s"), F.col("_id").isNull().alias("n"), F.col("_id").alias("i"), F.col("_row").alias("r")))
    groups = stored(members.groupBy(*name).agg(F.count("*").alias("group_size"), first.alias("first")), "groups")
    return members.join(groups, name).select(
        "_row",
        F.col("_id").alias(id),
        F.col("first.i").alias("keep_id"),
        "group_size",
        (F.col("_row") == F.col("first.r")).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns."""
    return only_rows(docs, exact_duplicates(docs, id, text).where("kept"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of another, and which copy stays."""
    return exact_duplicates(read(spark, folder, "documents")).drop("_row")
