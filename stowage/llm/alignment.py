"""Aligning the tokens of two tokenizers over the same bytes.

Both token sequences of a text are reduced to arrays of byte offsets at which
tokens end.  Where both arrays agree, both sequences have one token for the
same bytes.  Such stretches lie on a diagonal, at a constant shift between the
two arrays, and are skipped by comparing blocks that double in length.  Where
the arrays part, the group up to their next common offset is walked token by
token, which gives its links and the shift for the next stretch.

How many documents hold a linked pair of token ids is counted in two steps:
within each task, then over all of them.  The counts then return to the tasks
that asked for them, so neither texts nor tokens are shuffled.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.llm.tables import for_tasks, read, shipped, stored, task_rows, text_of
from stowage.llm.word_ids import BYTE_SYMBOLS, LibraryTokenizer, WordIds

BATCH_CHARS = 1 << 20
FACTS = ("n_a", "n_b", "n_groups", "n_links")
UNSPELLED = (1 << 32) - 1
_BETWEEN_WORDS = re.compile(r" (?<=\S )(?=\S)")


class Tokens:
    """A tokenizer that sees a space before every text.

    ``entries`` are the bytes that each id stands for.  Where none has a space
    after a visible character, no token reaches over the single space between
    two words, and texts are encoded word by word, which gives the same ids.
    A word that its tokens do not spell out has the id ``UNSPELLED`` instead.
    """

    def __init__(self, entries: list[bytes], encode: Callable[[str], list[int]]):
        self.entries = entries
        self.sizes = np.array([len(e) for e in entries], np.int64)
        self.by_word = not any(re.search(r"\S ", e.decode("utf-8", "replace")) for e in entries)
        self.known = WordIds(lambda word: self._spelled(word, encode(word)), 4)

    def _spelled(self, word: str, ids: list[int]) -> list[int]:
        return ids if b"".join([self.entries[i] for i in ids]) == f" {word}".encode() else [UNSPELLED]

    def encode(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The ids of each text, given as its words."""
        words = texts if self.by_word else [[" ".join(t)] for t in texts]
        return [np.frombuffer(self.known.of(w), "<u4").astype(np.int64) for w in words]


def byte_level_tokens(model: bytes) -> Tokens:
    """A byte-level BPE tokenizer of the tokenizers library, from the content of its JSON file."""
    library = LibraryTokenizer(model, plain_specials=True, lead=" ")
    symbols = {c: b for b, c in BYTE_SYMBOLS.items()}
    entries = [library.tokenizer.id_to_token(i) or "" for i in range(library.tokenizer.get_vocab_size())]
    return Tokens([bytes(symbols[c] for c in e) if all(c in symbols for c in e) else e.encode() for e in entries], library.word)


def piece_tokens(model: bytes) -> Tokens:
    """A tokenizer of the sentencepiece library that puts a space before every text, from the content of its model file."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    entries = []
    for i in range(pieces.vocab_size()):
        piece = pieces.id_to_piece(i)
        entries.append(bytes([int(piece[1:-1], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode())
    return Tokens(entries, pieces.encode_as_ids)


@functools.lru_cache(maxsize=2)
def tokens_of(kind: str, model: bytes) -> Tokens:
    """One for all tasks of a Python worker."""
    if kind not in (".json", ".model"):
        raise ValueError(f"no tokenizer library for {kind} files")
    return (byte_level_tokens if kind == ".json" else piece_tokens)(model)


def irregular_groups(a: list[int], b: list[int]) -> tuple[list[int], list[int], list[tuple[int, int, int, int]]]:
    """Where two increasing lists of token ends, equal in their last entry, are not one to one.

    Returns the links inside such groups, as places in ``a`` and in ``b``, and
    each group's first and next place in ``a`` and in ``b``.  All other tokens
    are linked one to one, in order.
    """
    from_a, from_b, groups = [], [], []
    link_a, link_b = from_a.append, from_b.append
    i = j = 0
    n = len(a)
    while i < n:
        size = 4
        while i < n and a[i : i + size] == b[j : j + size]:
            i += size
            j += size
            size *= 2
        # The next difference is among the next ``size`` entries.
        while size > 1:
            size >>= 1
            if a[i : i + size] == b[j : j + size]:
                i += size
                j += size
        if i >= n:
            break
        first_a, first_b = i, j
        end_a, end_b = a[i], b[j]
        while end_a != end_b:
            link_a(i)
            link_b(j)
            if end_a < end_b:
                i += 1
                end_a = a[i]
            else:
                j += 1
                end_b = b[j]
        link_a(i)
        link_b(j)
        i += 1
        j += 1
        groups.append((first_a, i, first_b, j))
    return from_a, from_b, groups


@functools.lru_cache(maxsize=16)
def _numbers(count: int, mark: str) -> np.ndarray:
    """The numbers below ``count`` as text, each with ``mark`` behind it."""
    return np.array([f"{i}{mark}" for i in range(count)], object)


class Aligned:
    """The tokens of several texts side by side, aligned; ``a`` and ``b`` hold each text's ids."""

    def __init__(self, a: list[np.ndarray], b: list[np.ndarray], sizes_a: np.ndarray, sizes_b: np.ndarray):
        self.a, self.b = np.concatenate(a), np.concatenate(b)
        self.n_a, self.n_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
        # Both sequences end together with each text, so no group reaches into the next one.
        ends_a, ends_b = np.cumsum(sizes_a[self.a]), np.cumsum(sizes_b[self.b])
        from_a, from_b, groups = irregular_groups(ends_a.tolist(), ends_b.tolist())
        single_a, single_b = np.ones(len(self.a), bool), np.ones(len(self.b), bool)
        single_a[from_a], single_b[from_b] = False, False
        self.link_a = np.concatenate([np.flatnonzero(single_a), np.array(from_a, np.int64)])
        self.link_b = np.concatenate([np.flatnonzero(single_b), np.array(from_b, np.int64)])
        self.last_a, self.last_b = single_a, single_b  # whether a token is the last of its group
        if groups:
            _, next_a, _, next_b = np.array(groups).T
            self.last_a[next_a - 1] = self.last_b[next_b - 1] = True
        self.text_of_a = np.repeat(np.arange(len(a)), self.n_a)
        self.n_groups = np.bincount(self.text_of_a[self.last_a], minlength=len(a))
        self.n_links = np.bincount(self.text_of_a[self.link_a], minlength=len(a))

    def groups_text(self) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        numbers = [_numbers(1 << int(ids.max()).bit_length(), mark) for ids, mark in ((self.a, ","), (self.a, "|"), (self.b, ","), (self.b, ";"))]
        next_a, next_b = np.flatnonzero(self.last_a) + 1, np.flatnonzero(self.last_b) + 1
        group_a, group_b = np.cumsum(self.last_a) - self.last_a, np.cumsum(self.last_b) - self.last_b
        written = np.empty(len(self.a) + len(self.b), object)
        written[np.arange(len(self.a)) + np.concatenate([[0], next_b])[group_a]] = np.where(self.last_a, numbers[1][self.a], numbers[0][self.a])
        written[np.arange(len(self.b)) + next_a[group_b]] = np.where(self.last_b, numbers[3][self.b], numbers[2][self.b])
        ends = np.cumsum(self.n_a + self.n_b)
        return ["".join(written[end - n : end].tolist())[:-1] for end, n in zip(ends, self.n_a + self.n_b, strict=True)]

    def linked_pairs(self, n_b: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each text's different pairs of linked ids, as ``a * n_b + b``, and how often each is linked."""
        pair = self.a[self.link_a] * n_b + self.b[self.link_b]
        room = int(pair.max()) + 1
        keys, times = np.unique(self.text_of_a[self.link_a] * room + pair, return_counts=True)
        cuts = np.searchsorted(keys, np.arange(1, len(self.n_a)) * room)
        return list(zip(np.split(keys % room, cuts), np.split(times, cuts), strict=True))


def _aligned(tokens_a: Tokens, tokens_b: Tokens, texts: list[str]) -> tuple[np.ndarray, Aligned | None]:
    """Which texts both tokenizers spell out in full, and the aligned tokens of these."""
    words = [_BETWEEN_WORDS.split(text) for text in texts]
    a, b = tokens_a.encode(words), tokens_b.encode(words)
    spelled = [text != "" and UNSPELLED not in x and UNSPELLED not in y for text, x, y in zip(texts, a, b, strict=True)]
    kept = np.flatnonzero(spelled)
    return kept, Aligned([a[i] for i in kept], [b[i] for i in kept], tokens_a.sizes, tokens_b.sizes) if len(kept) else None


def _groups_of(texts: list[str]) -> Iterator[tuple[int, int]]:
    """First and next places of groups of texts of about ``BATCH_CHARS``."""
    start = size = 0
    for i, text in enumerate(texts, 1):
        size += len(text)
        if size >= BATCH_CHARS or i == len(texts):
            yield start, i
            start, size = i, 0


def align_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens that two tokenizers give for each text and weigh the links by how common they are.

    The tokenizers are paths on the driver of a byte-level BPE ``.json`` file or
    a sentencepiece ``.model`` file; each sees a space before the text, and the
    strings of special tokens are plain text.  A group is a shortest stretch of
    bytes at whose end both sequences end a token; a link is a pair of tokens
    that share bytes.  The count of a pair of ids is the number of rows of
    ``docs`` that have it linked.

    Returns per row of ``docs``: the id, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links whose count is the highest of their first
    id), ``count_sum`` (over links) and ``groups_sha256``.  A text that is null,
    empty or not spelled out by both token sequences has nought everywhere and
    an empty digest.  Null and repeated ids are returned as they are.
    """
    spark = shipped(docs.sparkSession)
    models = []
    for path in (tokenizer_a, tokenizer_b):
        with open(path, "rb") as f:
            models.append((os.path.splitext(path)[1], f.read()))
    shared = spark.sparkContext.broadcast(models)
    size_b = len(tokens_of(*models[1]).entries)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = (tokens_of(*model) for model in shared.value)
        task = TaskContext.get().partitionId()
        for batch in batches:
            texts = batch["text"].to_pylist()
            for start, end in _groups_of(texts):
                n = end - start
                found, digests, pairs, times = np.zeros((len(FACTS), n), np.int64), [""] * n, [b""] * n, [b""] * n
                kept, x = _aligned(a, b, texts[start:end])
                if x:
                    found[:, kept] = x.n_a, x.n_b, x.n_groups, x.n_links
                    for i, groups, (own_pairs, own_times) in zip(kept, x.groups_text(), x.linked_pairs(len(b.entries)), strict=True):
                        digests[i] = hashlib.sha256(groups.encode()).hexdigest()
                        pairs[i], times[i] = own_pairs.astype("<i8").tobytes(), own_times.astype("<u4").tobytes()
                columns = {"_id": batch["_id"].slice(start, n), **dict(zip(FACTS, found, strict=True)), "groups_sha256": digests}
                yield pa.RecordBatch.from_pydict(columns | {"task": np.full(n, task), "pairs": pa.array(pairs, pa.binary()), "times": pa.array(times, pa.binary())})

    own = T.StructField("_id", docs.schema[id].dataType)
    facts = [T.StructField(n, T.LongType()) for n in FACTS]
    digest = T.StructField("groups_sha256", T.StringType())
    links = [T.StructField("task", T.LongType()), T.StructField("pairs", T.BinaryType()), T.StructField("times", T.BinaryType())]
    rows = docs.select(F.col(id).alias("_id"), text_of(text).alias("text"))
    aligned = stored(rows.mapInArrow(align, T.StructType([own, *facts, digest, *links])), "aligned-tokens")

    weights = for_tasks(pair_weights(aligned.select("task", "pairs"), size_b), "pair-weights")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = known = None
        for batch in batches:
            best, total = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for i, (own_task, pairs, times) in enumerate(zip(*(batch[c].to_pylist() for c in ("task", "pairs", "times")), strict=True)):
                if not pairs:
                    continue
                if own_task != task:
                    task, known = own_task, task_rows(weights, own_task, ["pair", "docs", "best"]).sort_by("pair")
                    known = [known[c].to_numpy().astype(np.int64) for c in ("pair", "docs", "best")]
                at, times = np.searchsorted(known[0], np.frombuffer(pairs, "<i8")), np.frombuffer(times, "<u4").astype(np.int64)
                total[i], best[i] = np.dot(known[1][at], times), np.dot(known[2][at], times)
            columns = {c: batch[c] for c in ("_id", *FACTS)} | {"n_best": best, "count_sum": total, "groups_sha256": batch["groups_sha256"]}
            yield pa.RecordBatch.from_pydict(columns)

    sums = [T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())]
    return aligned.mapInArrow(weigh, T.StructType([own, *facts, *sums, digest])).withColumnRenamed("_id", id)


def pair_weights(aligned: DataFrame, n_b: int) -> DataFrame:
    """For each ``task`` and linked ``pair`` in its rows: how many rows of all have the pair, and whether no other pair of its first id has more."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for task, rows in batch.groupby("task"):
                pairs, docs = np.unique(np.frombuffer(b"".join(rows["pairs"]), "<i8"), return_counts=True)
                yield pd.DataFrame({"task": task, "pair": pairs, "docs": docs})

    held = stored(aligned.mapInPandas(count, "task bigint, pair bigint, docs bigint").groupBy("task", "pair").agg(F.sum("docs").alias("docs")), "task-pairs")
    first = F.expr(f"pair div {n_b}")
    counts = held.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("a", first)
    counts = stored(counts, "pair-counts")
    highest = counts.groupBy("a").agg(F.max("docs").alias("highest"))
    counts = counts.join(highest, "a").select("pair", "docs", (F.col("docs") == F.col("highest")).alias("best"))
    return held.select("task", "pair").join(counts, "pair")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens under a byte-level and a piece vocabulary, aligned."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(read(spark, folder, "documents"), *files)
