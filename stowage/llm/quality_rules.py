"""Line-first cleaning of documents by quality rules.

Lines that hold no prose are taken out first: separators without letters,
navigation menus, and notices that pages repeat.  A document is then rejected
if it lost too much of its text, or if the text as a whole is too short or
repeats itself.  All rules are built-in column functions on the row itself, so
nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.tables import BLANKS, read, text_of

WORD_BREAK = f"{BLANKS}+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_PERCENT = 30
# Phrases of notices, menus and licence lines that are not part of a page's own text.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie (policy|settings)|accept (all )?cookies"
    r"|enable javascript|click here|sign in|log in|subscribe to our|follow us on|share this|lorem ipsum"
    r"|licensed under|copyright \(?c\)?)\b"
)


def _word_chars(text: Column) -> Column:
    return F.length(F.regexp_replace(text, WORD_BREAK, "")).cast("bigint")


def line_fails(line: Column) -> Column:
    """Whether a line that has words is no prose: symbols after most words, a menu, a notice, or no letter at all."""
    words = F.size(F.split(F.trim(line), WORD_BREAK))
    marks = F.length(F.regexp_replace(line, rf"[^{SYMBOLS}]+", ""))
    punctuation = (marks >= words) | (F.regexp_count(line, F.lit(r"!!")) * 2 >= words) & (words > 3)
    navigation = F.regexp_count(line, F.lit(r" [|>»·] ")) * 3 >= words
    boilerplate = (words <= 30) & line.rlike(BOILERPLATE)
    return punctuation | navigation | boilerplate | ~line.rlike(r"\p{L}")


def _covered(starts: Column) -> Column:
    """Positions covered by three-word windows that start at the sorted places ``starts``."""
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(
        starts,
        start,
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")),
        lambda a: a["n"],
    )


def apply_rules(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Measure every text and decide whether its document stays.

    Per row of ``docs``: the id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in three-word windows found twice or more),
    ``base_failed`` (fewer than 50 words, or more than half of them repeated),
    ``kept``, and ``clean_text``, the text without the lines that failed.  A
    document is kept if the base rules hold and at most 30 percent of its word
    characters were in failing lines.  A null text has no words and fails.
    """
    rows = docs.select(F.col(id).alias("_id"), text_of(text).alias("t"))
    rows = rows.select("_id", "t", F.filter(F.split("t", WORD_BREAK), lambda w: w != "").alias("w"), F.split("t", "\n").alias("lines"))
    rows = rows.withColumn("n_words", F.size("w").cast("bigint"))
    windows = F.transform(
        F.slice("w", 1, F.greatest(F.size("w") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get("w", i + 1), F.get("w", i + 2)),
    )
    rows = rows.withColumn("h", windows).withColumn("worded", F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    rows = rows.withColumn("some", F.size(F.array_distinct("h")) < F.size("h"))
    # Sorted by hash, a window that occurs again stands beside an equal one.  Each step is a column of its own, so
    # that no lambda holds, and repeats for every element, the expression of the array it looks into.
    places = F.array_sort(F.transform("h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("places", F.when(F.col("some"), places))
    repeated = F.filter(
        "places", lambda p, k: (F.get("places", k - 1)["h"] == p["h"]) | (F.get("places", k + 1)["h"] == p["h"])
    )
    rows = rows.withColumn("starts", F.array_sort(F.transform(repeated, lambda p: p["i"])))
    rows = rows.withColumn("bad", F.filter("worded", line_fails))
    rows = rows.select(
        "_id",
        "n_words",
        _word_chars(F.col("t")).alias("word_chars"),
        F.length(F.regexp_replace("t", rf"[^{SYMBOLS}]+", "")).cast("bigint").alias("n_symbols"),
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("bigint").alias("n_dup_lines"),
        F.when(F.col("some"), _covered(F.col("starts"))).otherwise(0).cast("bigint").alias("n_repeat_words"),
        _word_chars(F.array_join("bad", "")).alias("lost"),
        F.when(F.size("bad") == 0, F.col("t")).otherwise(F.array_join(F.filter("lines", lambda x: ~line_fails(x)), "\n")).alias("clean_text"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    kept = ~F.col("base_failed") & (100 * F.col("lost") <= MAX_LOST_PERCENT * F.col("word_chars"))
    return rows.withColumn("kept", kept).drop("lost").withColumnRenamed("_id", id)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return apply_rules(read(spark, folder, "documents")).drop("clean_text")
