"""Quality classification by the perplexity of a Kneser-Ney language model.

The model is an interpolated modified Kneser-Ney model of character 6-grams,
counted over trusted texts.  Six characters reach across the ends of words, so that
well-spelled words in senseless order score worse than prose.  Counts, continuation counts, discounts and the
recursion over orders are joins and aggregations on n-grams, so the model is
never in one place and may grow with the corpus.  Each task that reads
documents gets the log probabilities of just those n-grams that occur in its
documents; it reads many, since texts share most of their n-grams.  A document is rejected if its perplexity is above nearly all of the
trusted texts in its language that were not counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.tables import for_tasks, numbered, read, shipped, stored, task_of, task_rows, text_of

ORDER = 6
CODE_POINTS = 0x110000
PART_CHARS = 1 << 20
# So many scan tasks share one table of probabilities at most; it is held in memory by the task that reads their texts.
GROUP_TASKS = 16
# A quarter of the trusted texts is not counted: it tells how the model does on good text that it has not seen.
HELD_OUT = 4
TRUSTED_QUANTILE = 0.995


def _parts(texts) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in groups of about ``PART_CHARS``, as their numbers and parts; a later part starts with the context it needs."""
    rows, group, chars = [], [], 0
    for row, text in enumerate(texts):
        text = "\0" * (ORDER - 1) + text.replace("\0", "\1")
        for start in range(0, len(text) - ORDER + 1, PART_CHARS):
            part = text[start : start + PART_CHARS + ORDER - 1]
            rows.append(row)
            group.append(part)
            chars += len(part)
            if chars >= PART_CHARS:
                yield rows, group
                rows, group, chars = [], [], 0
    if rows:
        yield rows, group


def _keys(symbols: list[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each n-gram, from the arrays of its first, second and further code points; used within a task only."""
    keys = np.zeros(len(symbols[0]), np.uint64)
    for column in symbols:
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + column
    return keys


def _grams(group: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The key of the n-gram that ends at each character of each part, where it starts, the windows to read it from, and how many each part has."""
    points = np.frombuffer("".join(group).encode("utf-32-le", "replace"), np.uint32)
    windows = np.lib.stride_tricks.sliding_window_view(points, ORDER)
    sizes = np.array([len(part) for part in group])
    starts = np.cumsum(sizes) - sizes
    inside = np.ones(len(points), bool)
    for i in range(ORDER - 1):  # n-grams that would begin in one part and end in the next
        inside[starts + sizes - 1 - i] = False
    at = np.flatnonzero(inside[: len(windows)])
    return _keys([windows[:, i] for i in range(ORDER)])[at], at, windows, sizes - ORDER + 1


class _Counts:
    """Counts of n-grams by key, sorted, and their texts; new n-grams wait until there are enough of them to be sorted in."""

    def __init__(self) -> None:
        self.keys, self.grams, self.n = np.zeros(0, np.uint64), np.zeros(0, f"<U{ORDER}"), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, group: list[str], trusted: np.ndarray) -> None:
        """Count the n-grams of parts of texts; those of parts that are not trusted count nothing, but are there."""
        found, at, windows, sizes = _grams(group)
        place, keys = pd.factorize(found)
        n = np.bincount(place, np.repeat(trusted, sizes), len(keys)).astype(np.int64)
        start = np.empty(len(keys), np.int64)
        start[place] = at
        order = np.argsort(keys)
        keys, n, start = keys[order], n[order], start[order]
        slot = np.searchsorted(self.keys, keys)
        old = slot < len(self.keys)
        old[old] = self.keys[slot[old]] == keys[old]
        self.n[slot[old]] += n[old]
        self.waiting.append((keys[~old], windows[start[~old]].view(f"<U{ORDER}").ravel(), n[~old]))
        if sum(len(w[0]) for w in self.waiting) > max(len(self.keys) // 4, PART_CHARS // 4):
            self.settle()

    def settle(self) -> None:
        if self.waiting:
            keys, grams, n = (np.concatenate(column) for column in zip(*self.waiting, strict=True))
            self.waiting = []
            keys, first, place = np.unique(keys, return_index=True, return_inverse=True)
            slot = np.searchsorted(self.keys, keys)
            self.keys, self.grams = np.insert(self.keys, slot, keys), np.insert(self.grams, slot, grams[first])
            self.n = np.insert(self.n, slot, np.bincount(place, n, len(keys)).astype(np.int64))


@dataclass(frozen=True)
class _Groups:
    """Neighbouring scan tasks that share one task here.

    Their texts have most n-grams in common, so together they ask for far fewer
    than each on its own.  Where Spark joins other tasks than neighbours, an
    n-gram may be asked for twice by a group, which changes no result.
    """

    tasks: int
    groups: int

    @classmethod
    def of(cls, rows: DataFrame) -> _Groups:
        tasks = max(1, rows.rdd.getNumPartitions())
        return cls(tasks, min(tasks, max(rows.sparkSession.sparkContext.defaultParallelism, -(-tasks // GROUP_TASKS))))

    def column(self) -> Column:
        return F.floor(((task_of("_row") + 1) * self.groups - 1) / self.tasks).cast("bigint")

    def split(self, batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame]]:
        """The batches of a task, each cut where the group changes."""
        for batch in batches:
            group = (((batch["_row"].to_numpy() >> 33) + 1) * self.groups - 1) // self.tasks
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(batch)]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                if end > start:
                    yield int(group[start]), batch.iloc[start:end]


def _count_grams(rows: DataFrame, trusted: str, groups: _Groups) -> DataFrame:
    """``task`` (a group), ``gram`` and ``n``, its occurrences in trusted texts, for all n-grams of each group's texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group, part in groupby(groups.split(batches), lambda x: x[0]):
            known = task_rows(trusted, group, ["_row"])["_row"].to_numpy()
            counts = _Counts()
            for _, batch in part:
                trust = np.isin(batch["_row"].to_numpy(), known)
                for texts, parts in _parts(batch["text"]):
                    counts.add(parts, trust[texts])
            counts.settle()
            for i in range(0, len(counts.grams), 1 << 17):
                piece = slice(i, i + (1 << 17))
                yield pd.DataFrame({"task": group, "gram": counts.grams[piece].tolist(), "n": counts.n[piece]})

    return rows.coalesce(groups.groups).mapInPandas(count, "task bigint, gram string, n bigint")


def _discounts(counts: DataFrame) -> tuple[float, float, float]:
    """What modified Kneser-Ney smoothing takes off counts of one, two and more, from how many n-grams have each count."""
    n = dict(counts.where("c <= 4").groupBy("c").count().collect())
    n1, n2, n3, n4 = (n.get(i, 0) for i in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    found = (1 - 2 * y * n2 / n1 if n1 else 0.5, 2 - 3 * y * n3 / n2 if n2 else 1.0, 3 - 4 * y * n4 / n3 if n3 else 1.5)
    return tuple(min(max(d, 0.05), i + 0.95) for i, d in enumerate(found))


def probabilities(grams: DataFrame, counts: DataFrame, order: int = ORDER) -> DataFrame:
    """``gram`` and ``p``: the probability of each n-gram's last symbol after the others.

    ``counts`` (``gram``, ``c``) are the occurrences in training text or, below
    the highest order, in how many contexts an n-gram was seen; ``grams`` are
    the distinct n-grams asked for, seen or not.
    """
    counts = stored(counts, f"counts-{order}")
    ones, twos, more = _discounts(counts)
    off = F.when(F.col("c") == 1, ones).when(F.col("c") == 2, twos).otherwise(more)
    context = F.substring("gram", 1, order - 1)
    contexts = counts.groupBy(context.alias("context")).agg(F.sum("c").alias("total"), F.sum(off).alias("off"))
    if order > 1:
        suffix = F.substring("gram", 2, order - 1)
        lower = probabilities(
            grams.select(suffix.alias("gram")).distinct(), counts.groupBy(suffix.alias("gram")).agg(F.count("*").alias("c")), order - 1
        )
        grams = grams.withColumn("suffix", suffix).join(lower.select(F.col("gram").alias("suffix"), F.col("p").alias("lower")), "suffix")
    else:
        grams = grams.withColumn("lower", F.lit(1.0 / CODE_POINTS))
    found = grams.join(counts, "gram", "left").withColumn("context", context).join(contexts, "context", "left")
    p = F.coalesce((F.col("c") - off) / F.col("total"), F.lit(0.0)) + F.coalesce(F.col("off") / F.col("total"), F.lit(1.0)) * F.col("lower")
    return stored(found.select("gram", p.alias("p")), f"probabilities-{order}")


def _table(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys of n-grams, and their log probabilities."""
    texts = "".join("".join(chunk.to_pylist()) for batch in rows.select(["gram"]).to_batches(1 << 17) for chunk in batch.columns)
    keys = _keys(list(np.frombuffer(texts.encode("utf-32-le"), np.uint32).reshape(-1, ORDER).T))
    order = np.argsort(keys)
    return keys[order], rows["log_p"].to_numpy()[order]


def score(docs: DataFrame, trusted: DataFrame, id: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Perplexity of every document under a model of the trusted ones, and whether it is kept.

    ``trusted`` has the ids of trusted documents; null ids are not trusted.
    Returns per row of ``docs``: the id, ``language``, ``perplexity`` per
    character, ``threshold`` and ``kept``.  The threshold is the 99.5th
    percentile of trusted texts of the same language that the model has not seen;
    a language without any has none, and its documents are kept.  Null languages count as one.  An
    empty or null text has no perplexity and is not kept.
    """
    shipped(docs.sparkSession)
    rows = numbered(docs.select(F.col(id).alias("_id"), F.col(language).alias("_language"), text_of(text).alias("text")))
    trusted = trusted.select(F.col(trusted.columns[0]).alias("_id")).distinct()
    held_out = F.crc32(F.col("_id").cast("string").cast("binary")) % HELD_OUT == 0
    groups = _Groups.of(rows)
    known = rows.select("_row", "_id").join(trusted, "_id").select(groups.column().alias("task"), "_row", held_out.alias("held_out"))
    known = stored(known, "trusted")
    counted = for_tasks(known.where("not held_out").drop("held_out"), "trusted-rows")
    grams = stored(_count_grams(rows.select("_row", "text"), counted, groups), "grams")
    totals = stored(grams.groupBy("gram").agg(F.sum("n").alias("c")), "gram-totals")
    model = probabilities(totals.select("gram"), totals.where("c > 0"))
    needed = grams.select("task", "gram").join(model.select("gram", F.log("p").cast("float").alias("log_p")), "gram")
    logs = for_tasks(needed, "log-probabilities")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, keys, values = None, None, None
        for at_group, batch in groups.split(batches):
            if at_group != group:
                group = at_group
                keys, values = _table(task_rows(logs, group, ["gram", "log_p"]))
            sums, sizes = np.zeros(len(batch)), np.zeros(len(batch))
            for texts, parts in _parts(batch["text"]):
                found, _, _, n = _grams(parts)
                place, distinct = pd.factorize(found)
                order = np.argsort(distinct)
                log_p = np.empty(len(distinct))
                if len(distinct):
                    log_p[order] = values[np.searchsorted(keys, distinct[order])]
                held = n > 0
                at = (np.cumsum(n) - n)[held]
                if len(at):
                    np.add.at(sums, np.array(texts)[held], np.add.reduceat(log_p[place], at))
                np.add.at(sizes, texts, n)
            with np.errstate(invalid="ignore", divide="ignore"):
                result = pd.DataFrame({"_row": batch["_row"].to_numpy(), "perplexity": np.exp(-sums / sizes)})
            yield result

    measured = rows.select("_row", "text").coalesce(groups.groups).mapInPandas(measure, "_row bigint, perplexity double")
    measured = measured.withColumn("perplexity", F.nanvl("perplexity", F.lit(None).cast("double")))
    found = stored(rows.select("_row", "_id", "_language").join(measured, "_row"), "perplexities")
    name = F.coalesce(F.col("_language").cast("string"), F.lit("")).alias("_name")
    limits = found.join(known.where("held_out").select("_row"), "_row", "left_semi").groupBy(name)
    limits = stored(limits.agg(F.percentile_approx("perplexity", TRUSTED_QUANTILE, 10000).alias("threshold")), "thresholds")
    kept = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return found.withColumn("_name", name).join(limits, "_name", "left").select(
        F.col("_id").alias(id), F.col("_language").alias(language), "perplexity", "threshold", kept.alias("kept")
    )


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and verdict of every document, trusting those labelled as good and not toxic."""
    trusted = read(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return score(read(spark, folder, "documents"), trusted)
