"""Near-duplicate documents by DartMinHash signatures and banded joining.

Every word shingle of a document owns a region as wide as its weight, into
which hashed darts fall at random times.  A dart hits one of the signature's
coordinates, and each coordinate keeps the earliest dart that hit it.  Two
documents share that dart with the probability of their weighted Jaccard
similarity.  Only the darts up to a time at which all coordinates are likely
hit are thrown, a number that does not depend on the document's length.

Documents that agree in a whole band of coordinates meet in a bucket, where the
similarity of their shingle sets is computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.components import components
from stowage.llm.tables import numbered, only_rows, read, shipped, stored, text_of
from stowage.llm.words import mix, shingles, words_of

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# At a similarity of 0.8, one in 2,800 pairs shares no band of this shape.
BANDS = 20
BAND_ROWS = 5
# Documents of a bucket are compared in blocks of about this many.
BLOCK = 128
SIGNED = "_row bigint, n int, digest bigint, bands array<bigint>, shingles binary"


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers between 0 and 1, without 0, from hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def dart_signatures(elements: np.ndarray, weights: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """For each set, the time of the earliest dart at each of ``size`` coordinates.

    ``elements`` and their positive ``weights`` stand in order of set, ``counts``
    tells how many each set has.  Sets without elements get infinite times.
    """
    sets = np.repeat(np.arange(len(counts)), counts)
    total = np.bincount(sets, weights, len(counts))
    earliest = np.full((len(counts), size), np.inf)
    until = (size * (np.log(size) + 2)) / np.maximum(total, 1e-300)
    # An element's region in strips [0, 1), [1, 2), [2, 4) ...: darts in a strip do not depend on the weight.
    strips = [(0.0, 1.0)]
    while strips[-1][1] < weights.max(initial=0):
        strips.append((strips[-1][1], 2 * strips[-1][1]))
    while len(missing := np.flatnonzero(np.isinf(earliest).any(axis=1) & (counts > 0))):
        open_sets = np.zeros(len(counts), bool)
        open_sets[missing] = True
        for strip, (low, high) in enumerate(strips):
            at = np.flatnonzero(open_sets[sets] & (weights > low))
            keys = mix(elements[at].astype(np.uint64) + np.uint64((strip + 1) << 40))
            times, thrown, wave = np.zeros(len(at)), 0, 1
            while len(at):
                # The next darts of all strips that are still in time: twice as many in each wave.
                darts = mix(keys[:, None] + np.arange(thrown + 1, thrown + wave + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
                when = times[:, None] + np.cumsum(-np.log(_uniform(darts)) / (high - low), axis=1)
                row, k = np.nonzero(when <= until[sets[at]][:, None])
                hit = mix(darts[row, k])
                inside = low + (hit >> np.uint64(32)).astype(np.float64) * 2.0**-32 * (high - low) < weights[at[row]]
                row, k, hit = row[inside], k[inside], hit[inside]
                np.minimum.at(earliest, (sets[at[row]], (hit & np.uint64(0xFFFFFFFF)) % np.uint64(size)), when[row, k])
                on = when[:, -1] <= until[sets[at]]
                at, keys, times = at[on], keys[on], when[on, -1]
                thrown, wave = thrown + wave, min(2 * wave, 64)
        until[missing] *= 2
    return earliest


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Shingle set, its digest, and band hashes of each text."""
    for batch in batches:
        for first, hashes, counts in words_of(batch["text"]):
            found, sizes, whole = shingles(hashes, counts, SHINGLE_WORDS)
            times = dart_signatures(found, np.ones(len(found)), sizes, BANDS * BAND_ROWS)
            bands = np.zeros((len(sizes), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for i in range(BAND_ROWS):
                bands = mix(bands + times.view(np.uint64)[:, i::BAND_ROWS])
            ends = np.cumsum(sizes)
            totals = np.concatenate([[np.uint64(0)], np.cumsum(mix(found.astype(np.uint64) + np.uint64(1)))])
            digests = np.where(sizes == 1, whole, totals[ends] - totals[ends - sizes])
            yield pd.DataFrame(
                {
                    "_row": batch["_row"].to_numpy()[first : first + len(sizes)],
                    "n": sizes.astype(np.int32),
                    "digest": digests.view(np.int64),
                    "bands": list(bands.view(np.int64)),
                    "shingles": [found[e - n : e].tobytes() for e, n in zip(ends, sizes, strict=True)],
                }
            )


def _links(rows: np.ndarray, sets: list[np.ndarray], least: float) -> Iterator[tuple[int, int]]:
    """Links that join all rows whose sets are similar, directly or through others: each to the least row it reaches."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    owner = owner[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = max(256, (1 << 22) // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        present = np.zeros((len(sets), width), np.float32)
        present[owner[a:b], column[a:b] - start] = 1
        common += present @ present.T
    similar = common >= least * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    # Equal sets are represented by one row, so two sets of one shingle differ, even if their short hashes do not.
    similar[np.ix_(sizes == 1, sizes == 1)] = False
    left = np.argsort(rows, kind="stable")
    while len(left):
        reached = np.zeros(len(sets), bool)
        edge = np.zeros(len(sets), bool)
        edge[left[0]] = True
        while edge.any():
            reached |= edge
            edge = similar[edge].any(axis=0) & ~reached
        for i in np.flatnonzero(reached):
            if i != left[0]:
                yield int(rows[left[0]]), int(rows[i])
        left = left[~reached[left]]


def _compare(least: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links within the groups of a task's sorted rows; a group may go on in the next batch."""
        group, rows, sets, found = None, [], [], []
        for batch in batches:
            for key, row, data in zip(batch["group"], batch["_row"], batch["shingles"], strict=True):
                if key != group:
                    found.extend(_links(np.array(rows), sets, least) if len(rows) > 1 else ())
                    group, rows, sets = key, [], []
                rows.append(row)
                sets.append(np.frombuffer(data, np.uint32))
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")
            found = []
        if len(rows) > 1:
            yield pd.DataFrame(list(_links(np.array(rows), sets, least)), columns=["a", "b"], dtype="int64")

    return compare


def similar_pairs(signed: DataFrame, least: float = MIN_SIMILARITY) -> DataFrame:
    """Links ``a``, ``b`` between the rows of ``signed`` whose sets are at least ``least`` similar.

    No two rows may have the same ``n`` and ``digest``.
    All rows of a bucket are compared with each other, a large bucket block by
    block, each pair of blocks on its own.  Of the pairs found similar, as many
    are returned as hold them together.  Buckets with the same rows in them are
    compared once.
    """
    places = stored(signed.where("n > 0").select("_row", F.explode("bands").alias("bucket")), "buckets")
    members = [F.bit_xor(F.xxhash64("_row", F.lit(i))).alias(f"members{i}") for i in (1, 2)]
    buckets = places.groupBy("bucket").agg(F.count("*").alias("size"), *members).where("size > 1")
    buckets = stored(buckets.groupBy("size", "members1", "members2").agg(F.min("bucket").alias("bucket")), "full-buckets")
    rows = places.join(buckets.select("bucket", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")), "bucket")
    own = F.pmod(F.xxhash64("_row", "bucket"), F.col("blocks"))
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    group = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    rows = stored(rows.select("_row", group.alias("group")), "groups")
    rows = rows.join(signed.select("_row", "shingles"), "_row").repartition("group").sortWithinPartitions("group", "_row")
    return rows.mapInPandas(_compare(least), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", least: float = MIN_SIMILARITY) -> DataFrame:
    """Put documents into classes of near duplicates.

    Two documents are near duplicates if the sets of their five-word shingles
    have a Jaccard similarity of at least ``least``; a class holds all that are
    linked, directly or through others.  Returns every row of ``docs`` with the
    id, ``class_id`` (the smallest id of its class), ``class_size`` and ``kept``
    (one row of each class: that with the smallest id, a null id last).  A text
    of fewer than five words is one shingle.  Texts without words, nulls among
    them, are equal to each other.  Repeated rows are copies.
    """
    shipped(docs.sparkSession)
    rows = numbered(docs.select(F.col(id).alias("_id"), text_of(text).alias("text")))
    signed = stored(rows.select("_row", "text").mapInPandas(_sign, SIGNED), "signatures")
    # Of documents with the same set, one stands for all.
    first = stored(signed.groupBy("n", "digest").agg(F.min("_row").alias("_first")), "distinct-sets")
    alone = signed.join(first.select(F.col("_first").alias("_row")), "_row", "left_semi")
    roots = components(similar_pairs(alone, least))
    ids = rows.select("_row", "_id").join(signed.select("_row", "n", "digest"), "_row").join(first, ["n", "digest"])
    ids = ids.join(roots, ids["_first"] == roots["node"], "left")
    ids = stored(ids.select("_row", "_id", F.coalesce("root", "_first").alias("_class")), "classes")
    best = F.min(F.struct(F.col("_id").isNull().alias("n"), F.col("_id").alias("i"), F.col("_row").alias("r"))).alias("best")
    classes = stored(ids.groupBy("_class").agg(F.count("*").alias("class_size"), best), "class-sizes")
    return ids.join(classes, "_class").select(
        "_row", F.col("_id").alias(id), F.col("best.i").alias("class_id"), "class_size", (F.col("_row") == F.col("best.r")).alias("kept")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class of near duplicates, with all its columns."""
    return only_rows(docs, near_duplicates(docs).where("kept"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read(spark, folder, "documents")).drop("_row")
