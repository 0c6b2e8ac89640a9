"""Removal of long repeated byte strings, within and across documents.

Where a string of the minimum length may repeat is narrowed down by hashes that
are counted over all documents.  Every such string is told apart by the least
of the short hashes inside it, its anchor, and is looked at only where that
anchor occurs again.  There, the possible starts are taken in runs of 32 that
share a core.  Runs that are equal as a whole repeat as a whole.  Where runs
share their core but differ around it, a Burrows-Wheeler transform of their
texts decides: intervals of equal strings are extended backwards, breadth
first, which finds all common prefixes by increasing length, up to the minimum.
What is still undivided then begins with a repeated string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.llm.tables import for_tasks, numbered, read, shipped, stored, task_of, task_rows, text_of
from stowage.llm.words import mix

MIN_BYTES = 200
ANCHOR_BYTES = 40
RUN = 32
PART_BYTES = 1 << 20
MARGIN = 2 * RUN
# Cores with more different surroundings than this are settled by counting their strings instead.
MAX_TEXTS = 1000
TEXTS_AT_ONCE = 500
FOUND = "_row bigint, start bigint, starts bigint"

_BASE = 0xD6E8FEB86659FD93
_UNBASE = pow(_BASE, -1, 1 << 64)
_BYTES = mix(np.arange(1001, 1257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < n:
        powers = np.full(max(n, 2 * PART_BYTES), base, np.uint64)
        powers[0] = 1
        _powers[base] = np.multiply.accumulate(powers)
    return _powers[base][:n]


class Part:
    """Texts, or parts of long ones, side by side in one array, with hashes of any of their stretches."""

    def __init__(self, pieces: list[tuple[int, int, int, int, int, bytes]]):
        """Of each piece: the text's number, its length, where the piece begins in it, its own starts from and to, its bytes."""
        self.data = np.frombuffer(b"".join(p[-1] for p in pieces), np.uint8)
        self.text, self.length, self.begin, own, to = (np.array(x, np.int64) for x in list(zip(*pieces, strict=True))[:5])
        sizes = np.array([len(p[-1]) for p in pieces])
        self.at = np.cumsum(sizes) - sizes
        self.sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTES[self.data] * _power(_BASE, len(self.data)), out=self.sums[1:])
        self.piece = np.repeat(np.arange(len(pieces)), to - own)
        first = np.cumsum(to - own) - (to - own)
        self.starts = np.arange(len(self.piece)) - np.repeat(first - own + self.begin - self.at, to - own)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _power(_UNBASE, len(self.data))[start])

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """For each start of a string of ``MIN_BYTES``: where its anchor is; and the anchors' hashes by place."""
        last = len(self.data) - ANCHOR_BYTES + 1
        short = (self.sums[ANCHOR_BYTES:] - self.sums[:last]) * _power(_UNBASE, last)
        short = mix(short)
        # The place in the low bits makes the leftmost of equal hashes the least.
        least = (short & ~np.uint64(0xFFFFFF)) | np.arange(last, dtype=np.uint64)
        width, wanted = 1, MIN_BYTES - ANCHOR_BYTES + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        return (least[self.starts] & np.uint64(0xFFFFFF)).astype(np.int64), short


def _parts(texts) -> Iterator[Part]:
    pieces, held = [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace")
        for own in range(0, len(data) - MIN_BYTES + 1, PART_BYTES):
            to = min(own + PART_BYTES, len(data) - MIN_BYTES + 1)
            begin = max(0, own - MARGIN)
            piece = data[begin : to + MIN_BYTES + MARGIN]
            pieces.append((i, len(data), begin, own, to, piece))
            held += len(piece)
            if held >= PART_BYTES:
                yield Part(pieces)
                pieces, held = [], 0
    if pieces:
        yield Part(pieces)


def _count_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        task = int(batch["_row"].iloc[0]) >> 33 if len(batch) else 0
        for part in _parts(batch["text"]):
            places, hashes = part.anchors()
            found, n = np.unique(hashes[np.unique(places)].view(np.int64), return_counts=True)
            yield pd.DataFrame({"task": task, "anchor": found, "n": n})


def _find_runs(anchors: str):
    """Runs of possible starts around repeated anchors: text row, first start, and hashes of core and whole."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, repeated = None, None
        before = np.zeros((2, 0), np.int64)  # the runs of the part before, which may reach into this one
        for batch in batches:
            if task is None and len(batch):
                task = int(batch["_row"].iloc[0]) >> 33
                repeated = np.sort(task_rows(anchors, task, ["anchor"])["anchor"].to_numpy())
            rows = batch["_row"].to_numpy()
            for part in _parts(batch["text"]):
                places, hashes = part.anchors()
                asked, back = np.unique(places, return_inverse=True)
                own = hashes[asked].view(np.int64)
                at = np.minimum(np.searchsorted(repeated, own), max(len(repeated) - 1, 0))
                there = (repeated[at] == own)[back] if len(repeated) else np.zeros(len(places), bool)
                starts, piece = part.starts[there], part.piece[there]
                last = starts + (places[there] - starts) % RUN  # runs are counted back from the anchor
                last, once = np.unique(last, return_index=True)
                piece = piece[once]
                first = last - RUN + 1
                low = np.maximum(first, part.at[piece] - part.begin[piece])
                high = np.minimum(last + MIN_BYTES, part.at[piece] - part.begin[piece] + part.length[piece])
                row, start = rows[part.text[piece]], first - part.at[piece] + part.begin[piece]
                new = np.ones(len(row), bool)
                if before.shape[1] and len(row) and before[0, -1] == row[0]:
                    new = (row != row[0]) | ~np.isin(start, before[1, before[0] == row[0]])
                before = np.stack([row, start])
                whole = part.hash(low, high) + (low - first).astype(np.uint64) * np.uint64(_BASE) + (high - low).astype(np.uint64)
                yield pd.DataFrame(
                    {
                        "_row": row,
                        "start": start,
                        "core": part.hash(last, first + MIN_BYTES).view(np.int64),
                        "whole": mix(whole).view(np.int64),
                    }
                )[new]

    return find


def _fetch(wanted: str):
    """The texts of wanted runs; ``skip`` is how many of a run's starts lie before the document."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, asked = None, None
        for batch in batches:
            if task is None and len(batch):
                task = int(batch["_row"].iloc[0]) >> 33
                asked = task_rows(wanted, task, ["_row", "start", "core", "many"]).to_pandas().sort_values("_row", kind="stable")
            rows = batch["_row"].to_numpy()
            own = asked.iloc[np.searchsorted(asked["_row"], rows[0]) : np.searchsorted(asked["_row"], rows[-1], "right")] if len(rows) else asked[:0]
            texts, held, row = [], b"", None
            lookup = dict(zip(rows, batch["text"], strict=True)) if len(own) else {}
            for r, start in zip(own["_row"], own["start"], strict=True):
                if r != row:
                    row, held = r, lookup[r].encode("utf-8", "replace")
                texts.append(held[max(start, 0) : start + RUN - 1 + MIN_BYTES])
            yield own.assign(skip=np.maximum(-own["start"], 0), text=texts)[["_row", "start", "core", "many", "skip", "text"]]

    return fetch


def repeated_strings(texts: list[bytes], least: int) -> np.ndarray:
    """For each place in the joined texts, a number that is equal for equal strings of ``least`` bytes from there.

    Strings that go on past their text's end have a number of their own or one
    that they share with others of this kind.
    """
    symbols = np.frombuffer(b"".join(t + b"\0" for t in texts), np.uint8).astype(np.int64) + 1
    n = len(symbols)
    if n >= 1 << 21:
        raise ValueError("at most two million bytes at a time")
    symbols[np.cumsum([len(t) + 1 for t in texts]) - 1] = 0
    # Suffixes in order of their first ``least`` symbols or more: of four at first, then of twice as many each time.
    # A key holds the ranks of both halves and the suffix's place, 21 bits each.
    place, length = np.arange(n), 4
    keys = np.zeros(n, np.int64)
    for i in range(4):
        keys[: max(n - i, 0)] += symbols[i:] << (9 * (3 - i))
    order = np.argsort(keys)
    keys = keys[order]
    while True:
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], keys[1:] != keys[:-1]]))
        if length >= least + 1:
            break
        keys = (rank << 42) | place
        keys[: max(n - length, 0)] |= rank[length:] << 21
        keys.sort()
        order = keys & 0x1FFFFF
        keys >>= 21
        length *= 2
    before = symbols[order - 1]  # the transform: the symbol before each suffix
    steps = np.sort((before << 32) | place) & 0xFFFFFFFF
    to = np.empty(n, np.int64)  # where the suffix that is longer by that symbol stands
    to[steps] = np.arange(n)
    first = before[steps]
    divided = np.zeros(n + 1, bool)  # whether suffix i and the one before it differ within the length reached
    divided[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(least):
        sizes = high - low
        interval = np.repeat(np.arange(len(low)), sizes)
        inside = np.arange(len(interval)) - np.repeat(np.cumsum(sizes) - sizes - low, sizes)
        keys = np.sort((interval << 32) | to[inside])
        stands = keys & 0xFFFFFFFF
        new = np.flatnonzero((keys[1:] >> 32 != keys[:-1] >> 32) | (first[stands[1:]] != first[stands[:-1]])) + 1
        low, high = stands[np.concatenate([[0], new])], stands[np.concatenate([new - 1, [len(stands) - 1]])] + 1
        fresh = ~divided[high]
        low, high = low[fresh], high[fresh]
        if not len(low):
            break
        divided[high] = True
    numbers = np.empty(n, np.int64)
    numbers[order] = np.cumsum(divided[:-1])
    return numbers


def _settle(runs: list[tuple[int, int, int, bytes]]) -> pd.DataFrame:
    """Which starts of runs, given as row, first start, skipped starts and text, begin a string that repeats among them."""
    row, first, skip, texts = zip(*runs, strict=True)
    numbers = repeated_strings(texts, MIN_BYTES)
    sizes = np.array([len(t) for t in texts])
    n = np.maximum(sizes - MIN_BYTES + 1, 0)
    run = np.repeat(np.arange(len(runs)), n)
    k = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
    string = numbers[np.repeat(np.cumsum(sizes + 1) - sizes - 1, n) + k]
    k += np.array(skip)[run]
    # Equal strings stand at the same place of their runs; one that overlapping runs share does not count.
    _, back, times = np.unique(string * RUN + k, return_inverse=True, return_counts=True)
    again = times[back] > 1
    starts = np.bincount(run[again], 2.0 ** k[again], len(runs)).astype(np.int64)
    return pd.DataFrame({"_row": row, "start": first, "starts": starts})[starts > 0]


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Settle the groups of runs in a task's rows, which are sorted by core, many groups at a time."""
    core, runs, held = None, [], 0
    for batch in batches:
        for key, *run in zip(batch["core"], batch["_row"], batch["start"], batch["skip"], batch["text"], strict=True):
            if key != core and held > PART_BYTES:
                yield _settle(runs)
                runs, held = [], 0
            core = key
            runs.append(run)
            held += len(run[-1])
    if runs:
        yield _settle(runs)


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digests of all strings of ``MIN_BYTES`` in the given runs."""
    for batch in batches:
        found = [
            (row, start, k + skip, hashlib.blake2b(text[k : k + MIN_BYTES], digest_size=16).digest())
            for row, start, skip, text in zip(batch["_row"], batch["start"], batch["skip"], batch["text"], strict=True)
            for k in range(len(text) - MIN_BYTES + 1)
        ]
        yield pd.DataFrame(found, columns=["_row", "start", "k", "string"])


def repeated_starts(rows: DataFrame) -> DataFrame:
    """Where repeated strings start: runs of 32 bytes from ``start`` in ``_row``, with a bit in ``starts`` for each that does.

    ``rows`` has ``_row`` and ``text``.
    """
    anchors = stored(rows.mapInPandas(_count_anchors, "task bigint, anchor bigint, n bigint"), "anchors")
    again = stored(anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"), "repeated-anchors")
    near = for_tasks(anchors.select("task", "anchor").join(again, "anchor", "left_semi"), "task-anchors")
    runs = rows.mapInPandas(_find_runs(near), "_row bigint, start bigint, core bigint, whole bigint")
    runs = stored(runs, "runs")
    one = [F.min("_row").alias("_row"), F.min_by("start", "_row").alias("start")]
    wholes = stored(runs.groupBy("whole").agg(F.count("*").alias("n"), F.min("core").alias("core"), *one), "wholes")
    copies = runs.select("_row", "start", "whole").join(wholes.where("n > 1").select("whole"), "whole", "left_semi")
    cores = stored(wholes.groupBy("core").agg(F.count("*").alias("wholes")).where("wholes > 1"), "divided-cores")
    wanted = wholes.join(cores, "core").select(
        task_of("_row").alias("task"), "_row", "start", "core", (F.col("wholes") > MAX_TEXTS).alias("many")
    )
    schema = "_row bigint, start bigint, core bigint, many boolean, skip bigint, text binary"
    texts = stored(rows.mapInPandas(_fetch(for_tasks(wanted, "wanted-runs")), schema), "run-texts")
    few = texts.where("not many").repartition("core").sortWithinPartitions("core").mapInPandas(_expand, FOUND)
    strings = texts.where("many").mapInPandas(_strings, "_row bigint, start bigint, k bigint, string binary")
    strings = stored(strings, "strings")
    # Overlapping runs hold the same string of the same place more than once.
    place = F.struct("_row", (F.col("start") + F.col("k")).alias("at"))
    twice = strings.groupBy("string").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    twice = stored(twice.select("string"), "repeated-strings")
    many = strings.join(twice, "string", "left_semi").groupBy("_row", "start")
    many = many.agg(F.bit_or(F.expr("shiftleft(1L, cast(k as int))")).alias("starts"))
    whole = copies.select("_row", "start", F.lit((1 << RUN) - 1).alias("starts"))
    return whole.unionByName(few).unionByName(many)


def _spans(first: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches that marked runs cover: each one's run, where it begins and where it ends."""
    full = starts == (1 << RUN) - 1  # every string of the run repeats: one stretch
    some = np.flatnonzero(~full)
    bits = starts[some].astype("<u4").view(np.uint8).reshape(-1, 4)
    run, k = np.nonzero(np.unpackbits(bits, axis=1, bitorder="little"))
    # One stretch for each row of neighbouring starts in a run.
    low = np.concatenate([[True], (run[1:] != run[:-1]) | (k[1:] != k[:-1] + 1)])[: len(run)]
    high = np.concatenate([low[1:], [True]])[: len(run)]
    full = np.flatnonzero(full)
    runs = np.concatenate([full, some[run[low]]])
    begin = np.concatenate([first[full], first[some[run[low]]] + k[low]])
    end = np.concatenate([first[full] + RUN - 1, first[some[run[high]]] + k[high]]) + MIN_BYTES
    return runs, begin, end


def _without_spans(text: str, begin: np.ndarray, end: np.ndarray) -> tuple[int, int, int, bytes]:
    """A text's bytes, how many of them the stretches cover, how many stretches that makes, and what is left."""
    data = text.encode("utf-8", "replace")
    order = np.argsort(begin, kind="stable")
    begin, end = np.maximum(begin[order], 0), np.maximum.accumulate(np.minimum(end[order], len(data)))
    new = np.flatnonzero(np.concatenate([[True], begin[1:] > end[:-1]])[: len(begin)])
    begin, end = begin[new], end[np.append(new[1:], len(end)) - 1] if len(new) else end
    kept = [data[a:b] for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(data)], strict=True)]
    return len(data), int((end - begin).sum()), len(begin), b"".join(kept)


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", with_kept: bool = True) -> DataFrame:
    """Take out every byte that a repeated string of 200 bytes covers.

    A string is repeated if it also starts at another byte of any document, the
    same one included.  All occurrences go; strings are judged on the input,
    and never reach from one document into the next.  Returns per row of
    ``docs``: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches taken
    out), ``kept_sha256`` (digest of the bytes left) and, if asked for,
    ``kept``, the bytes themselves.  Null texts are empty; repeated rows repeat
    each other.
    """
    shipped(docs.sparkSession)
    rows = numbered(docs.select(F.col(id).alias("_id"), text_of(text).alias("text")))
    starts = repeated_starts(rows.select("_row", "text"))
    marked = for_tasks(starts.select(task_of("_row").alias("task"), "*"), "repeated-starts")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = None
        for batch in batches:
            numbers = batch["_row"].to_numpy()
            if marks is None and len(batch):
                table = task_rows(marked, int(numbers[0]) >> 33, ["_row", "start", "starts"]).sort_by("_row")
                marks = [table[c].to_numpy() for c in ("_row", "start", "starts")]
            # A few texts at a time, so that neither runs nor texts of a whole batch are expanded at once.
            for low in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(low, TEXTS_AT_ONCE)
                own = numbers[low : low + TEXTS_AT_ONCE]
                here = slice(*np.searchsorted(marks[0], [own[0], own[-1] + 1]))
                run, begin, end = _spans(marks[1][here], marks[2][here])
                row = marks[0][here][run]
                order = np.argsort(row, kind="stable")
                cuts = np.searchsorted(row[order], own[1:])
                spans = zip(np.split(begin[order], cuts), np.split(end[order], cuts), strict=True)
                found = [_without_spans(t.as_py(), *s) for t, s in zip(some["text"], spans, strict=True)]
                n_bytes, n_removed, n_spans, kept = zip(*found, strict=True)
                columns = {"_id": some["_id"], "n_bytes": n_bytes, "n_removed": n_removed, "n_spans": n_spans}
                columns["kept_sha256"] = [hashlib.sha256(k).hexdigest() for k in kept]
                yield pa.RecordBatch.from_pydict(columns | ({"kept": pa.array(kept, pa.binary())} if with_kept else {}))

    fields = [T.StructField("_id", docs.schema[id].dataType)]
    fields += [T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")]
    fields += [T.StructField("kept_sha256", T.StringType())] + [T.StructField("kept", T.BinaryType())] * with_kept
    return rows.mapInArrow(remove, T.StructType(fields)).withColumnRenamed("_id", id)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur again."""
    return remove_repeats(read(spark, folder, "documents"), with_kept=False)
