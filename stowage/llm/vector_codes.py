"""Codes for vectors: each part of a vector is replaced by the number of its nearest codebook entry.

The codebooks are refined by rounds of assignment and averaging.  So that a
round need not look at every vector, the parts are held in metric trees, a few
thousand vectors each, made middle-out: some anchors take the points nearest
to them and are then joined upwards into larger balls and divided downwards
into smaller ones.  A ball keeps the sum and number of its points.  Going down
a tree, a ball inherits the entries that can still be nearest to any point of
its parent and drops those that another entry beats throughout the ball.  Once
one entry is left it owns the whole ball, whose sum and number are then added
at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.llm.tables import read, shipped, stored

SCALE = 4096
LIMIT = 1 << 26  # whole numbers beyond this are cut to it, which keeps squared distances within 64 bits
TREE_VECTORS = 4096
LEAF = 64
NODES = {"part": "<i4", "low": "<i4", "high": "<i4", "left": "<i4", "right": "<i4", "radius": "<f8", "centre": "<f8", "sums": "<i8"}


class _Builder:
    """The balls of one part position; ``order`` is filled so that each ball's points stand together."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.order = np.empty(len(points), np.int64)
        self.nodes: list[tuple] = []  # low, high, left, right, radius, centre, sums
        self.root = self._tree(np.arange(len(points)), 0)

    def _anchors(self, rows: np.ndarray) -> list[np.ndarray]:
        """The rows in groups around anchors, each new one the point furthest from its own anchor."""
        points = self.points[rows].astype(float)
        owner = np.zeros(len(rows), np.int64)
        far = np.sqrt(((points - points[0]) ** 2).sum(1))
        pivots = [points[0]]
        for n in range(1, int(len(rows) ** 0.5) + 1):
            new = int(far.argmax())
            if far[new] == 0:
                break
            between = np.sqrt(((np.array(pivots) - points[new]) ** 2).sum(1))
            # A point closer to its anchor than half the way to the new one stays.
            asked = np.flatnonzero(far > between[owner] / 2)
            distance = np.sqrt(((points[asked] - points[new]) ** 2).sum(1))
            won = distance < far[asked]
            owner[asked[won]], far[asked[won]] = n, distance[won]
            pivots.append(points[new])
        return [rows[owner == n] for n in range(len(pivots))]

    def _ball(self, low: int, high: int, left: int, right: int, centre, radius, sums) -> int:
        self.nodes.append((low, high, left, right, radius, centre, sums))
        return len(self.nodes) - 1

    def _tree(self, rows: np.ndarray, low: int) -> int:
        """A tree over ``rows``, whose points take the places from ``low`` on; returns its root."""
        groups = self._anchors(rows) if len(rows) > LEAF else [rows]
        sums = np.array([self.points[g].sum(0) for g in groups])
        counts = np.array([len(g) for g in groups])
        centres = sums / counts[:, None]
        radii = np.array([np.sqrt(((self.points[g] - c) ** 2).sum(1).max()) for g, c in zip(groups, centres, strict=True)])
        # Upwards: the two balls that fit into the smallest one are joined, until one is left.
        joined: list = [*groups]
        facts = [(c, r, s, n) for c, r, s, n in zip(centres.copy(), radii, sums, counts, strict=True)]
        size = len(groups)
        across = np.sqrt(((centres[:, None] - centres) ** 2).sum(2)) + radii[:, None] + radii
        across[np.arange(size), np.arange(size)] = np.inf
        for _ in range(size - 1):
            a, b = divmod(int(across.argmin()), size)
            (ca, ra, sa, na), (cb, rb, sb, nb) = facts[a], facts[b]
            centre = (sa + sb) / (na + nb)
            radius = max(np.sqrt(((centre - ca) ** 2).sum()) + ra, np.sqrt(((centre - cb) ** 2).sum()) + rb)
            joined[a] = ((joined[a], facts[a]), (joined[b], facts[b]))
            facts[a] = (centre, radius, sa + sb, na + nb)
            centres[a], radii[a] = centre, radius
            across[b], across[:, b] = np.inf, np.inf
            alive = np.isfinite(across[a])
            across[a, alive] = across[alive, a] = np.sqrt(((centres[alive] - centre) ** 2).sum(1)) + radii[alive] + radius
            top = a
        return self._placed((joined[top], facts[top]) if size > 1 else (groups[0], facts[0]), low, len(rows))

    def _placed(self, ball, low: int, whole: int) -> int:
        """Downwards: give the points of a ball their places and divide large groups further."""
        content, (centre, radius, sums, count) = ball
        if isinstance(content, tuple):
            left = self._placed(content[0], low, whole)
            right = self._placed(content[1], low + int(content[0][1][3]), whole)
            return self._ball(low, low + int(count), left, right, centre, radius, sums)
        if LEAF < len(content) < whole and radius > 0:
            return self._tree(content, low)
        self.order[low : low + len(content)] = content
        return self._ball(low, low + len(content), -1, -1, centre, radius, sums)


def _tree_row(vectors: np.ndarray, parts: int) -> dict[str, bytes]:
    """The trees of all parts of some vectors, as packed arrays: their balls, points and the points' places."""
    width = vectors.shape[1] // parts
    points, places, nodes, roots = [], [], [], []
    for part in range(parts):
        own = vectors[:, part * width : (part + 1) * width]
        built = _Builder(own)
        before = len(nodes)
        roots.append(before + built.root)
        shift = part * len(vectors)
        for low, high, left, right, radius, centre, sums in built.nodes:
            children = (left + before, right + before) if left >= 0 else (-1, -1)
            nodes.append((part, low + shift, high + shift, *children, radius, centre, sums))
        points.append(own[built.order])
        places.append(built.order)
    columns = dict(zip(NODES, zip(*nodes, strict=True), strict=True))
    packed = {name: np.array(columns[name], kind).tobytes() for name, kind in NODES.items()}
    return packed | {
        "points": np.concatenate(points).astype("<i4").tobytes(),
        "places": np.concatenate(places).astype("<i4").tobytes(),
        "roots": np.array(roots, "<i4").tobytes(),
    }


class Trees:
    """The trees of one stored row."""

    def __init__(self, row: dict[str, bytes], width: int):
        for name, kind in NODES.items():
            setattr(self, name, np.frombuffer(row[name], kind))
        self.centre, self.sums = self.centre.reshape(-1, width), self.sums.reshape(-1, width)
        self.points = np.frombuffer(row["points"], "<i4").reshape(-1, width)
        self.places, self.roots = np.frombuffer(row["places"], "<i4"), np.frombuffer(row["roots"], "<i4")

    def owners(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Which entry of ``books`` (by part, entry and position) is nearest to every point, the lowest of equals.

        Returns balls that one entry owns as a whole and that entry, then all other points and their entries.
        """
        real = books.astype(float)
        apart = np.sqrt(((real[:, :, None] - real[:, None]) ** 2).sum(3))
        n = books.shape[1]
        # An entry equal to an earlier one is never chosen.
        first = ~(np.tril(apart == 0, -1)).any(2)
        nodes, open_ = self.roots, first[self.part[self.roots]]
        owned, by, points, entries = [], [], [], []
        while len(nodes):
            part, rows = self.part[nodes], np.arange(len(nodes))
            squares = ((self.centre[nodes][:, None] - real[part]) ** 2).sum(2)
            squares[~open_] = np.inf
            nearest = squares.argmin(1)
            lead = squares - squares[rows, nearest][:, None]
            # Beyond this lead the ball lies wholly on the nearest entry's side; the small surplus covers rounding.
            needed = 2 * self.radius[nodes][:, None] * apart[part, nearest] * (1 + 1e-9) + 1e-9 * (1 + squares[rows, nearest][:, None])
            open_ = open_ & (lead <= needed)
            single = open_.sum(1) == 1
            owned.append(nodes[single])
            by.append(nearest[single])
            leaf = ~single & (self.left[nodes] < 0)
            for p in np.unique(part[leaf]):
                here = leaf & (part == p)
                sizes = self.high[nodes[here]] - self.low[nodes[here]]
                at = np.arange(sizes.sum()) + np.repeat(self.low[nodes[here]] - np.cumsum(sizes) + sizes, sizes)
                points.append(at)
                entries.append(nearest_entries(self.points[at], books[p], np.repeat(open_[here], sizes, 0)))
            inner = ~single & ~leaf
            nodes = np.concatenate([self.left[nodes[inner]], self.right[nodes[inner]]])
            open_ = np.concatenate([open_[inner], open_[inner]])
        empty = [np.zeros(0, np.int64)]
        return tuple(np.concatenate(x or empty) for x in (owned, by, points, entries))

    def totals(self, books: np.ndarray) -> np.ndarray:
        """For each part and entry the sum of its points, and in the last column their number."""
        balls, by, points, entries = self.owners(books)
        n = books.shape[1]
        found = np.zeros((books.shape[0] * n, books.shape[2] + 1), np.int64)
        np.add.at(found, self.part[balls] * n + by, np.column_stack([self.sums[balls], self.high[balls] - self.low[balls]]))
        key = points // (len(self.points) // books.shape[0]) * n + entries
        order = np.argsort(key, kind="stable")
        keys, starts, counts = np.unique(key[order], return_index=True, return_counts=True)
        if len(keys):
            found[keys] += np.column_stack([np.add.reduceat(self.points[points[order]].astype(np.int64), starts, axis=0), counts])
        return found.reshape(books.shape[0], n, -1)

    def codes(self, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector its entry in each part, and its squared distance to them."""
        balls, by, points, entries = self.owners(books)
        parts, vectors = books.shape[0], len(self.points) // books.shape[0]
        entry = np.zeros(len(self.points), np.int64)
        sizes = self.high[balls] - self.low[balls]
        entry[np.arange(sizes.sum()) + np.repeat(self.low[balls] - np.cumsum(sizes) + sizes, sizes)] = np.repeat(by, sizes)
        entry[points] = entries
        part = np.repeat(np.arange(parts), vectors)
        errors = ((self.points - books[part, entry]) ** 2).sum(1)
        codes, error = np.zeros((vectors, parts), np.int64), np.zeros(vectors, np.int64)
        codes[self.places, part] = entry
        np.add.at(error, self.places, errors)
        return codes, error


def nearest_entries(points: np.ndarray, book: np.ndarray, open_: np.ndarray) -> np.ndarray:
    """The nearest of each point's open entries, the lowest of equals, in whole numbers."""
    # The point's own square is the same for all entries.  Products up to 2**53 are exact as floats, and faster.
    bound = max(int(np.abs(points).max(initial=0)), int(np.abs(book).max())) ** 2 * book.shape[1] * 3
    points, book = (x.astype(float if bound < 1 << 53 else np.int64) for x in (points, book))
    distances = (book**2).sum(1) - 2 * (points @ book.T)
    distances[~open_] = np.inf if bound < 1 << 53 else np.iinfo(np.int64).max
    return distances.argmin(1)


def _usable(vectors: DataFrame, vector: str, id: str, label: str) -> DataFrame:
    """Rows whose vector has only finite numbers and the most common length."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id).alias("_id"), F.col(label).alias("_label"), values.alias("_vector")).where(finite & (F.size("_vector") > 0))
    lengths = rows.groupBy(F.size("_vector").alias("n")).count().orderBy(F.desc("count"), "n").head(1)
    return rows.where(F.size("_vector") == (lengths[0].n if lengths else 0))


def _whole(values: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(values * SCALE), -LIMIT, LIMIT).astype(np.int64)


def compress_vectors(
    vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = 8, entries: int = 16, rounds: int = 6
) -> DataFrame:
    """Give each vector a code of one codebook entry per part, and say how far the entries are from it.

    Components become whole numbers, ``floor(4096 * x)``, cut to 2**26 either
    way.  Each part's codebook starts with that part of the ``entries`` vectors
    of the smallest ids (nulls last, then by their values), and every round
    moves an entry to the mean of the parts nearest to it, rounded down; an
    entry that no part is nearest to stays.  Of equally near entries the first
    counts.  Vectors that are null or empty, hold a null or a number that is
    not finite, or have another length than most are left out.  Returns per
    remaining row: the id, ``code`` (two hex digits a part), ``error``,
    ``label_error`` (the sum of errors over rows with the same label, nulls
    together) and ``codebooks_sha256``.  The length must be a multiple of ``parts``.
    """
    spark = shipped(vectors.sparkSession)
    rows = _usable(vectors, vector, id, label)
    first = rows.orderBy(F.col("_id").asc_nulls_last(), "_vector").select("_vector").limit(entries).collect()
    own = [T.StructField("_id", vectors.schema[id].dataType), T.StructField("_label", vectors.schema[label].dataType)]
    if not first:
        columns = [F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error"), F.lit(0).cast("bigint").alias("label_error"), F.lit("").alias("codebooks_sha256")]
        return rows.select(F.col("_id").alias(id), *columns)
    start = _whole(np.array([r[0] for r in first]))
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components cannot be cut into {parts} equal parts")
    width = start.shape[1] // parts
    books = start.reshape(len(start), parts, width).transpose(1, 0, 2)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), TREE_VECTORS):
                some = batch.slice(low, TREE_VECTORS)
                values = some["_vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(some), -1)
                row = {k: pa.array([v], pa.binary()) for k, v in _tree_row(_whole(values), parts).items()}
                whole = pa.array([0, len(some)], pa.int32())
                yield pa.RecordBatch.from_pydict({name: pa.ListArray.from_arrays(whole, some[name]) for name in ("_id", "_label")} | row)

    packed = [T.StructField(n, T.BinaryType()) for n in [*NODES, "points", "places", "roots"]]
    trees = stored(rows.mapInArrow(plant, T.StructType([*(T.StructField(f.name, T.ArrayType(f.dataType)) for f in own), *packed])), "metric-trees")

    def totals(books: np.ndarray):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros((*books.shape[:2], width + 1), np.int64)
            for batch in batches:
                for row in batch.to_pylist():
                    found += Trees(row, width).totals(books)
            place = np.flatnonzero(np.repeat(found[:, :, -1].ravel() > 0, width + 1))
            yield pa.RecordBatch.from_pydict({"place": place, "total": found.ravel()[place]})

        return add

    only_trees = trees.select(*[f.name for f in packed])
    for _ in range(rounds):
        # One row for each number of the codebooks, whatever the number of vectors.
        sums = only_trees.mapInArrow(totals(books), "place bigint, total bigint").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        found = {r.place: int(r.total) for r in sums.collect()}
        moved = books.copy()
        for part, entry in np.ndindex(*books.shape[:2]):
            at = (part * books.shape[1] + entry) * (width + 1)
            if count := found.get(at + width):
                moved[part, entry] = [found[at + k] // count for k in range(width)]
        books = moved
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select([f.name for f in packed]).to_pylist()):
                codes, error = Trees(row, width).codes(books)
                text = codes.astype(np.uint8).tobytes().hex()
                names = {name: batch[name].slice(i, 1).flatten() for name in ("_id", "_label")}
                yield pa.RecordBatch.from_pydict(names | {"code": [text[k : k + 2 * parts] for k in range(0, len(text), 2 * parts)], "error": error})

    coded = T.StructType([*own, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    coded = stored(trees.mapInArrow(encode, coded), "vector-codes")
    labels = coded.groupBy(F.col("_label").alias("_same")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("_label").eqNullSafe(F.col("_same"))).select(
        F.col("_id").alias(id), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, eight parts of sixteen entries each."""
    return compress_vectors(read(spark, folder, "embeddings"))
