"""Token ids word by word, for tokenizers whose tokens never span two words.

Text repeats its words, so the ids of common ones are kept, and a new word
costs one call to the library.  What is kept outlives a task, as Spark uses its
Python workers again.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable, Hashable
from unicodedata import is_normalized

KEPT_WORDS = 400_000
LONGEST_KEPT = 64
ENDINGS = string.punctuation.replace("'", "")
# The characters by which byte-level tokenizers write bytes: printable ones as themselves, the others from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_SYMBOLS = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + n) for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordIds(dict):
    """Packed ids by word; a word not in it is encoded when asked for, and words not asked for lately are forgotten."""

    def __init__(self, encode: Callable[[Hashable], list[int]], width: int, kept: int = KEPT_WORDS):
        self.encode, self.kind, self.kept = encode, {2: "H", 4: "I"}[width], kept
        self.older: dict[Hashable, bytes] = {}

    def __missing__(self, word: Hashable) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = array(self.kind, self.encode(word)).tobytes()
            if len(word) > LONGEST_KEPT:
                return ids
        if len(self) >= self.kept:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def of(self, words: list) -> bytes:
        """The packed ids of a text, given as its words."""
        return b"".join(map(self.__getitem__, words))


def _symbols(text: str) -> str:
    return text.encode().decode("latin-1").translate(BYTE_SYMBOLS)


class LibraryTokenizer:
    """A tokenizer of the tokenizers library, from the content of its JSON file, that encodes words quickly.

    A word of letters is one unit to most byte-level tokenizers.  Where this one
    is found to agree, such words go straight to its model, and full stops and
    the like at their end are looked up.  Everything else takes the usual way.
    """

    def __init__(self, model: bytes, plain_specials: bool = False, lead: str = ""):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = plain_specials
        self.lead = lead
        normal, divide = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        sample = "Größe"
        self.folds = bool(normal) and normal.normalize_str(sample) == sample.lower()
        pieces = [p for p, _ in divide.pre_tokenize_str(f"{lead}{sample}{ENDINGS}")] if divide else []
        self.marker = _symbols(lead)
        same = not normal or self.folds or normal.normalize_str(sample) == sample
        self.direct = same and pieces == [self.marker + _symbols(sample), ENDINGS]
        self.endings: dict[str, list[int]] = {}
        self.tokenize = self.tokenizer.model.tokenize

    def whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def word(self, word: str) -> list[int]:
        """The ids of one word, with the lead before it."""
        stem = word.rstrip(ENDINGS)
        unit = stem.lower() if self.folds else stem
        if not (self.direct and stem.isalpha() and (stem.isascii() or unit.isalpha() and "Σ" not in stem and is_normalized("NFC", stem))):
            return self.whole([self.lead + word])[0]
        ids = [t.id for t in self.tokenize(self.marker + (unit if unit.isascii() else _symbols(unit)))]
        if len(stem) < len(word):
            end = word[len(stem) :]
            if end not in self.endings:
                if len(self.endings) > 1000:
                    self.endings.clear()
                self.endings[end] = self.whole([end])[0]
            ids += self.endings[end]
        return ids
