"""Hashes of words and of word shingles for whole batches of texts, in numpy."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

PART_CHARS = 1 << 20
_BLANK = re.compile(r"[\x20\x09-\x0D]")
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of every number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of a text, in order; words stand between ASCII blanks and are compared in lower case."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    # The sum of byte values times powers of the base, up to each place; a word's share, moved to power 0, is its hash.
    sums = np.cumsum(_BYTES[data] * _powers(_BASE, len(data)))
    return mix((sums[ends - 1] - sums[starts - 1]) * _powers(_UNBASE, len(data))[starts])


def _slices(text: str) -> Iterator[str]:
    """The text in parts of bounded length, cut at blanks."""
    start = 0
    while len(text) - start > PART_CHARS and (cut := _BLANK.search(text, start + PART_CHARS)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def words_of(texts: Iterable[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of texts, some hundred thousand words of whole texts at a time.

    Yields the number of the group's first text, the hashes, and how many words each of its texts has.
    """
    held, chars, first, counts, hashes = [], 0, 0, [], []

    def flush():
        if held:
            # A word of its own marks where one text ends and the next begins.
            found = word_hashes(f" {MARK} ".join(held))
            marks = np.flatnonzero(found == MARK_HASH)
            counts.extend(np.diff([-1, *marks, len(found)]) - 1)
            hashes.append(found[found != MARK_HASH])
            held.clear()

    for i, text in enumerate(texts):
        text = text.replace("\0", "\1")
        if len(text) > PART_CHARS:
            flush()
            parts = [word_hashes(part) for part in _slices(text)]
            hashes.extend(parts)
            counts.append(sum(map(len, parts)))
        else:
            held.append(text)
        chars += len(text)
        if chars >= PART_CHARS:
            flush()
            yield first, np.concatenate(hashes), np.array(counts)
            chars, first, counts, hashes = 0, i + 1, [], []
    flush()
    if counts:
        yield first, np.concatenate(hashes), np.array(counts)


MARK = "\x00end-of-text\x00"
MARK_HASH = word_hashes(MARK)[0]


def shingles(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The set of word shingles of each text: 32-bit hashes in order of text and value, and how many each text has.

    Third comes the 64-bit hash of each text's first shingle, nought for a text without any: where a set
    has only one, 32 bits do not tell it from all others.
    A text of fewer words than ``size`` has one shingle of all its words, a text without words none.
    """
    texts = np.repeat(np.arange(len(counts)), counts)
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(len(hashes))  # words from here to the end of the text
    whole = (left >= size) | ((counts < size)[texts] & (left == counts[texts]))
    mixed = np.zeros(len(hashes), np.uint64)
    for i in range(size):
        there = np.flatnonzero(left > i)
        mixed[there] += hashes[there + i] * np.uint64(2 * i + 3)
        mixed = mix(mixed)
    keys = np.unique((texts[whole].astype(np.uint64) << np.uint64(32)) | (mixed[whole] >> np.uint64(32)))
    first = np.zeros(len(counts), np.uint64)
    first[counts > 0] = mixed[(ends - counts)[counts > 0]]
    return keys.astype(np.uint32), np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=len(counts)), first
