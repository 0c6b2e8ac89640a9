"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per labelled language, in the tasks that read the
texts; only a matrix of languages by hash buckets reaches the driver.  Its log
probabilities are broadcast, and each batch of texts is scored in numpy by
adding up the matrix rows of the n-grams it holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.tables import free_name, read, shipped, text_of

BUCKETS = 1 << 15
GRAMS = (1, 2, 3)
SMOOTHING = 0.5
PART_CHARS = 1 << 19
UNKNOWN = "und"
MAX_LANGUAGES = 1000
COUNTS = "language string, counts array<bigint>"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, the point itself if it is a letter, else a blank."""
    points = np.arange(0x110000, dtype=np.uint32)
    isalpha = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return np.where(isalpha, points, np.uint32(32))


def parts(texts: Iterable[str], size: int = PART_CHARS) -> Iterator[tuple[list[int], list[str]]]:
    """The texts in groups of about ``size`` characters, as their numbers and parts; long texts take several groups."""
    rows, group, chars = [], [], 0
    for row, text in enumerate(texts):
        for start in range(0, max(len(text), 1), size):
            part = text[start : start + size]
            rows.append(row)
            group.append(part)
            chars += len(part)
            if chars >= size:
                yield rows, group
                rows, group, chars = [], [], 0
    if rows:
        yield rows, group


def _grams(group: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams in a group of texts, by order; where each text starts; its number of letters."""
    # So many blanks that no n-gram of a text reaches a letter of the next one.
    before = " " * (max(GRAMS) - 1)
    lowered = [f"{before}{t.lower()} " for t in group]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    starts = np.cumsum([0, *map(len, lowered)])[:-1]
    points = _letters()[points]
    letters = np.add.reduceat(points != 32, starts, dtype=np.int64)
    hashes = np.zeros((len(GRAMS), len(points)), np.uint32)
    for k, n in enumerate(GRAMS):
        mixed = np.full(len(points), n, np.uint32)
        for i in range(n):
            mixed = (mixed ^ np.roll(points, -i)) * np.uint32(0x9E3779B1)
        hashes[k] = mixed >> np.uint32(32 - BUCKETS.bit_length() + 1)
    return hashes, starts, letters


def train(docs: DataFrame, text: str = "text", language: str = "lang") -> dict[str, np.ndarray]:
    """Count n-grams per language over all rows with a language; nulls in either column are left out.

    Returns log probabilities by language: at most ``MAX_LANGUAGES`` arrays of
    ``BUCKETS`` numbers, which is what the driver holds and broadcasts.
    """
    shipped(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, texts in batch.groupby("language", sort=False)["text"]:
                total = totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                for _, group in parts(texts):
                    total += np.bincount(_grams(group)[0].ravel(), minlength=BUCKETS)
        if totals:
            yield pd.DataFrame({"language": list(totals), "counts": list(totals.values())})

    labelled = docs.select(F.col(language).cast("string").alias("language"), F.col(text).alias("text")).dropna()
    counts = labelled.mapInPandas(count, COUNTS).select("language", F.posexplode("counts").alias("bucket", "n"))
    counts = counts.where("n > 0").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    rows = counts.groupBy("language").agg(F.collect_list(F.struct("bucket", "n")).alias("counts"))
    rows = rows.limit(MAX_LANGUAGES + 1).collect()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"column {language} has more than {MAX_LANGUAGES} languages")
    model = {}
    for row in sorted(rows, key=lambda r: r["language"]):
        total = np.full(BUCKETS, SMOOTHING)
        for bucket, n in row["counts"]:
            total[bucket] += n
        model[row["language"]] = np.log(total / total.sum()).astype(np.float32)
    return model


def predict(model: dict[str, np.ndarray], text: Column, spark: SparkSession) -> Column:
    """A struct of ``lang_pred`` and ``score``: the likeliest language of a text and its posterior probability.

    All languages are as likely beforehand.  A text without letters, and every
    text under a model without languages, gets ``und`` and 0.
    """
    names = sorted(model)
    shared = shipped(spark).sparkContext.broadcast(np.stack([model[n] for n in names], axis=1) if names else None)

    @F.pandas_udf("lang_pred string, score double")
    def classify(texts: pd.Series) -> pd.DataFrame:
        matrix = shared.value
        found = pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
        if matrix is None:
            return found
        sums, letters = np.zeros((len(texts), len(names))), np.zeros(len(texts), np.int64)
        for rows, group in parts(texts):
            hashes, starts, n_letters = _grams(group)
            np.add.at(letters, rows, n_letters)
            for k in range(len(names)):
                column = np.ascontiguousarray(matrix[:, k])
                logs = column[hashes[0]]
                for more in hashes[1:]:
                    logs += column[more]
                np.add.at(sums[:, k], rows, np.add.reduceat(logs, starts, dtype=np.float64))
        best = sums.argmax(axis=1)
        odds = np.exp(sums - sums.max(axis=1, keepdims=True))
        known = letters > 0
        found.loc[known, "lang_pred"] = np.array(names, object)[best[known]]
        found.loc[known, "score"] = (1 / odds.sum(axis=1))[known]
        return found

    return classify(text)


def held_out(id: str) -> Column:
    """Whether a document is kept out of training: a third of all ids, by their checksum."""
    return F.crc32(F.coalesce(F.col(id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def identify(docs: DataFrame, id: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Learn languages from two thirds of ``docs`` and predict that of every row.

    Returns the id, ``held_out`` (not learned from), ``lang_pred`` and ``score``.
    A null id is not held out; a null text is without letters.
    """
    model = train(docs.where(~held_out(id)), text, language)
    found = docs.select(F.col(id), held_out(id).alias("held_out"), predict(model, text_of(text), docs.sparkSession).alias("_found"))
    return found.select(id, "held_out", "_found.*")


def with_known_language(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The rows whose text has letters and one language likelier than ``min_score``, with all their columns."""
    model = train(docs.where(~held_out("doc_id")))
    name = free_name(docs, "_found")
    found = docs.withColumn(name, predict(model, text_of("text"), docs.sparkSession))
    return found.where((F.col(name)["lang_pred"] != UNKNOWN) & (F.col(name)["score"] >= min_score)).drop(name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return identify(read(spark, folder, "documents"))
