"""Byte-level BPE: encoding and decoding by a table of ranked tokens.

A pre-token's bytes form a linked list.  Every adjacent pair that the table
knows waits in the bucket of its rank, and a hierarchical bitmap over the
ranks tells by find-first-set which bucket comes next.  A merge changes two
neighbouring pairs; what waited for them is left in place and skipped when it
comes up.  Each merge costs the same for a pre-token of any length.
"""

from __future__ import annotations

import base64
import hashlib
import os
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.tables import read, shipped, text_of

# How the rank files of this vocabulary expect a text to be split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# About 200 bytes each, in every Python worker.
CACHED_PRETOKENS = 1_500_000
PART_CHARS = 1 << 18


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from the lines of a rank file: base64 text, blank, number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


# Ranks per word of the bitmap's lower level, as a power of two.
WORD_SHIFT = 8
IN_WORD = (1 << WORD_SHIFT) - 1


def merge(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one pre-token."""
    rank_of = ranks.get
    if (whole := rank_of(data)) is not None:
        return [whole]
    n = len(data)
    end = list(range(1, n + 1))  # where the token that starts here ends; 0 once it is merged into its left neighbour
    before = list(range(-1, n))
    # Waiting positions by rank, a bit for every rank that has some, and a bit for every word that has bits.
    buckets: dict[int, list[int]] = {}
    words: dict[int, int] = {}
    summary = 0
    waiting = [(rank_of(data[i : i + 2]), i) for i in range(n - 1)]
    while True:
        for rank, i in waiting:
            if rank in buckets:
                heappush(buckets[rank], i)
            elif rank is not None:
                buckets[rank] = [i]
                word = rank >> WORD_SHIFT
                words[word] = words.get(word, 0) | 1 << (rank & IN_WORD)
                summary |= 1 << word
        while summary:  # the leftmost position of the lowest rank whose pair is still there
            low = summary & -summary
            word = low.bit_length() - 1
            bits = words[word]
            bit = bits & -bits
            rank = (word << WORD_SHIFT) + bit.bit_length() - 1
            bucket = buckets[rank]
            if len(bucket) > 1:
                i = heappop(bucket)
            else:
                i = bucket[0]
                del buckets[rank]
                words[word] = bits = bits ^ bit
                if not bits:
                    summary ^= low
            middle = end[i]
            if middle and middle < n and rank_of(data[i : end[middle]]) == rank:
                break
        else:
            break
        stop = end[i] = end[middle]
        end[middle] = 0
        before[stop] = i
        left = before[i]
        waiting = [(rank_of(data[left:stop]), left)] if left >= 0 else []
        if stop < n:
            waiting.append((rank_of(data[i : end[stop]]), i))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[data[i : end[i]]])
        i = end[i]
    return ids


class Spelling:
    """Byte strings by number, written out for whole arrays of numbers at once."""

    def __init__(self, strings: dict[int, bytes]):
        size = max(strings, default=-1) + 1
        self.lengths = np.zeros(size, np.int64)
        for i, s in strings.items():
            self.lengths[i] = len(s)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(strings[i] for i in sorted(strings)), np.uint8)

    def write(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ends) or not ends[-1]:
            return b""
        at = np.repeat(self.starts[ids] - (ends - lengths), lengths)
        at += np.arange(ends[-1])
        return self.letters[at].tobytes()


class Encoding:
    """Encodes texts to ids and ids back to bytes.

    Pre-tokens that were merged before are remembered, up to a fixed number of
    them, as the packed bytes of their ids.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.split = regex.compile(pattern)
        self.cut = regex.compile(r"(?<=\S)\s")
        self.spelling = Spelling({i: token for token, i in ranks.items()})
        self.decimals = Spelling({i: b" %d" % i for i in ranks.values()})
        self.known: dict[str, bytes] = {}

    def _packed(self, pretoken: str) -> bytes:
        if len(self.known) >= CACHED_PRETOKENS:
            self.known.clear()
        ids = array("i", merge(pretoken.encode(), self.ranks)).tobytes()
        if len(pretoken) <= 64:
            self.known[pretoken] = ids
        return ids

    def _parts(self, text: str) -> Iterator[str]:
        """The text in parts of bounded length, cut where a pre-token ends: before a blank that follows a word."""
        start = 0
        while len(text) - start > PART_CHARS and (cut := self.cut.search(text, start + PART_CHARS)):
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:]

    def pieces(self, text: str) -> Iterator[np.ndarray]:
        """Ids of the text, part by part."""
        get = self.known.get
        for part in self._parts(text):
            yield np.frombuffer(b"".join([get(p) or self._packed(p) for p in self.split.findall(part)]), np.int32)

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate([np.empty(0, np.int32), *self.pieces(text)])

    def decode(self, ids: np.ndarray) -> bytes:
        return self.spelling.write(np.asarray(ids, np.int64))


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> Encoding:
    """This worker's encoding for the content of a rank file, built once."""
    return Encoding(read_ranks(ranks))


def _broadcast(spark: SparkSession, ranks: str):
    with open(ranks, "rb") as f:
        return shipped(spark).sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, ranks: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in the new array column ``ids``; a null text has none.

    ``ranks`` is the path of a rank file on the driver, which is sent along.
    """
    shared = _broadcast(docs.sparkSession, ranks)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        encoding = _encoding(shared.value)
        return pd.Series([encoding.encode(t) for t in texts])

    return docs.withColumn(ids, encode(text_of(text)))


def decode_texts(docs: DataFrame, ranks: str, ids: str = "ids", data: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the array column ``ids`` stands for in the new column ``data``; null ids give none."""
    shared = _broadcast(docs.sparkSession, ranks)

    @F.pandas_udf("binary")
    def decode(rows: pd.Series) -> pd.Series:
        encoding = _encoding(shared.value)
        return pd.Series([encoding.decode(r) for r in rows])

    return docs.withColumn(data, decode(F.coalesce(F.col(ids), F.array().cast("array<int>"))))


def round_trip(
    docs: DataFrame, ranks: str, id: str = "doc_id", text: str = "text", with_ids: bool = False, beside: Sequence[Column] = ()
) -> DataFrame:
    """Encode every text, decode its ids again and return digests of both.

    Per row of ``docs``: the id, ``n_tokens``, ``ids_sha256`` (of the ids in
    decimal, joined by one space) and ``decoded_sha256`` (of the decoded bytes,
    equal to the digest of the text itself).  A text passes through in parts, so
    ids and bytes of a very long one are never held whole.  A null text counts
    as empty; null and repeated ids are returned as they are.  ``with_ids`` adds
    the ids themselves as the array ``ids``, and ``beside`` further columns of ``docs``.
    """
    shared = _broadcast(docs.sparkSession, ranks)

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids)
    def digests(texts: pd.Series) -> pd.DataFrame:
        encoding = _encoding(shared.value)
        rows = []
        for text in texts:
            n, ids_hash, text_hash, separator = 0, hashlib.sha256(), hashlib.sha256(), 1
            held = [np.empty(0, np.int32)]
            for ids in encoding.pieces(text):
                ids_hash.update(encoding.decimals.write(ids)[separator:])
                text_hash.update(encoding.decode(ids))
                n += len(ids)
                separator = 0 if n else 1
                if with_ids:
                    held.append(ids)
            rows.append((n, ids_hash.hexdigest(), text_hash.hexdigest(), np.concatenate(held)))
        found = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256", "ids"])
        return found if with_ids else found.drop(columns="ids")

    found = docs.select(F.col(id).alias("_id"), digests(text_of(text)).alias("_found"), *beside)
    return found.select(F.col("_id").alias(id), "_found.*", *found.columns[2:])


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip of every document through the 50k byte-level vocabulary."""
    return round_trip(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
