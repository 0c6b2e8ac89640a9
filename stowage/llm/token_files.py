"""Token ids of a whole corpus in binary files, with succinct document boundaries.

A file holds the ids of many documents one after the other, in ascending order
of document id, and then an index: the document ids, and where each document
ends as an Elias-Fano sequence.  Of every end, the low bits are stored as they
are and the high bits as marks in a bit string of at most three bits a
document.  A sparse list of marks answers "where does document i end" by
looking at one short stretch of that string, so no table of 64-bit offsets is
written or built.  Files are written front to back and read by ranges.
"""

from __future__ import annotations

import functools
import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.llm.tables import file_system, numbered, read, shipped, stored, text_of
from stowage.llm.word_ids import LibraryTokenizer, WordIds
from stowage.session import work_dir

MAGIC = b"TOKENIDS"
MARK_EVERY = 512
FILE_IDS = 1 << 26
READ_IDS = 1 << 20
BATCH_CHARS = 1 << 20
FILES = "path string, task bigint, number bigint, documents bigint, ids bigint"


class Boundaries:
    """An increasing sequence of ends in Elias-Fano form."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, marks: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.marks = count, low_bits, low, high, marks

    @classmethod
    def of(cls, ends: np.ndarray) -> Boundaries:
        n = len(ends)
        low_bits = max(int(ends[-1]) // n, 1).bit_length() - 1 if n else 0
        low = np.packbits(((ends[:, None] >> np.arange(low_bits)) & 1).astype(bool).ravel(), bitorder="little")
        places = (ends >> low_bits) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, bool)
        high[places] = True
        return cls(n, low_bits, low, np.packbits(high, bitorder="little"), np.append(places[::MARK_EVERY], len(high)).astype("<u4"))

    def ends(self, first: int, last: int) -> np.ndarray:
        """Where the documents from ``first`` up to, not with, ``last`` end."""
        if first >= last:
            return np.zeros(0, np.int64)
        mark = first // MARK_EVERY
        begin, end = int(self.marks[mark]), int(self.marks[(last - 1) // MARK_EVERY + 1])
        bits = np.unpackbits(self.high[begin // 8 : -(-end // 8)], bitorder="little")[begin % 8 :]
        skipped = first - mark * MARK_EVERY
        places = np.flatnonzero(bits)[skipped : skipped + last - first] + begin
        wanted = np.arange(first * self.low_bits, last * self.low_bits)
        low = np.unpackbits(self.low[first * self.low_bits // 8 : -(-last * self.low_bits // 8)], bitorder="little")
        low = low[wanted - first * self.low_bits // 8 * 8].reshape(last - first, self.low_bits).astype(np.int64)
        return ((places - np.arange(first, last)) << self.low_bits) | (low << np.arange(self.low_bits)).sum(axis=1)


class TokenFileWriter:
    """Writes one file front to back, holding only its index."""

    def __init__(self, out, id_type: pa.DataType, width: int):
        self.out, self.id_type, self.width = out, id_type, width
        self.names: list[pa.Array] = []
        self.sizes: list[np.ndarray] = []
        self.ids = 0
        out.write(MAGIC)

    def add(self, names: pa.Array, ids: list[bytes]) -> None:
        """Documents with their packed ids, at least one each."""
        self.out.write(b"".join(ids))
        self.names.append(names)
        self.sizes.append(np.array([len(x) // self.width for x in ids], np.int64))
        self.ids += int(self.sizes[-1].sum())

    def close(self) -> int:
        """Write the index and close the file; returns the number of documents."""
        names = pa.chunked_array(self.names, self.id_type)
        found = Boundaries.of(np.cumsum(np.concatenate(self.sizes)))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, pa.schema([("id", self.id_type)]), options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(pa.table({"id": names}))
        sections = [sink.getvalue().to_pybytes(), found.low.tobytes(), found.high.tobytes(), found.marks.tobytes()]
        facts = {"documents": len(names), "ids": self.ids, "width": self.width, "low_bits": found.low_bits, "sections": [len(s) for s in sections]}
        header = json.dumps(facts).encode()
        self.out.write(b"".join(sections) + header + len(header).to_bytes(4, "little") + MAGIC)
        self.out.close()
        return len(names)


class TokenFile:
    """Reads documents from one file; ``source`` can be read at any place."""

    def __init__(self, source):
        self.source, size = source, source.size()
        tail = self._at(max(size - 12, 0), 12)
        if size < 20 or tail[4:] != MAGIC or self._at(0, 8) != MAGIC:
            raise ValueError("not a complete file of token ids")
        length = int.from_bytes(tail[:4], "little")
        facts = json.loads(self._at(size - 12 - length, length))
        self.width, self.ids = facts["width"], facts["ids"]
        place = len(MAGIC) + self.ids * self.width
        sections = []
        for n in facts["sections"]:
            sections.append(self._at(place, n))
            place += n
        self.names = pa.ipc.open_stream(sections[0]).read_all()["id"]
        low, high = (np.frombuffer(s, np.uint8) for s in sections[1:3])
        self.boundaries = Boundaries(facts["documents"], facts["low_bits"], low, high, np.frombuffer(sections[3], "<u4"))

    def _at(self, place: int, size: int) -> bytes:
        self.source.seek(place)
        return self.source.read(size)

    def __len__(self) -> int:
        return self.boundaries.count

    def start(self, document: int) -> int:
        return int(self.boundaries.ends(document - 1, document)[0]) if document else 0

    def documents(self, first: int, last: int) -> list[np.ndarray]:
        """The ids of documents from ``first`` up to, not with, ``last``, read in one piece."""
        start, ends = self.start(first), self.boundaries.ends(first, last)
        if not len(ends):
            return []
        ids = np.frombuffer(self._at(len(MAGIC) + start * self.width, (int(ends[-1]) - start) * self.width), f"<u{self.width}")
        return np.split(ids, ends[:-1] - start)


class PackedTokens:
    """Packed token ids of texts, from the content of a tokenizers JSON file.

    If the tokenizer drops white space, as one with word ends does, each word's
    ids do not depend on its neighbours.  Otherwise texts are encoded whole.
    """

    def __init__(self, model: bytes):
        self.library = LibraryTokenizer(model)
        self.width = 2 if self.library.tokenizer.get_vocab_size() <= 1 << 16 else 4
        apart, together = sum(self.library.whole(["a", "b", "."]), []), self.library.whole(["\ta\n b  .\r\n"])[0]
        added = self.library.tokenizer.get_added_tokens_decoder().values()
        self.by_word = apart == together and not any(t.lstrip or t.rstrip or len(t.content.split()) != 1 for t in added)
        self.known = WordIds(lambda word: self.library.word(word.decode()), self.width)

    def pack(self, ids: list[int]) -> bytes:
        return np.array(ids, f"<u{self.width}").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.by_word:
            return [self.known.of(text.encode().split()) for text in texts]
        return [self.pack(ids) for ids in self.library.whole(texts)]


@functools.lru_cache(maxsize=1)
def packed_tokens(model: bytes) -> PackedTokens:
    """One for all tasks of a Python worker."""
    return PackedTokens(model)


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str, end_id: int, id: str = "doc_id", text: str = "text", file_ids: int = FILE_IDS
) -> DataFrame:
    """Encode every text, add ``end_id`` to each and write all ids to files in ``folder`` in ascending order of ``id``.

    ``tokenizer`` is the path of a ``.json`` file on the driver; no special
    tokens are added, and a null text is empty.  Null ids come last; rows that
    share an id follow each other.  Each task writes files of about ``file_ids``
    ids under names of their own: what a lost task leaves behind is not in the
    result.  Returns one row per file with its ``path``, how many ``documents``
    and ``ids`` it has, and ``start``, the number of ids in the files before it.
    """
    spark = shipped(docs.sparkSession)
    with open(tokenizer, "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, writer, path, number = None, None, None, 0

        def finished() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "path": f"{folder}/{path}", "task": TaskContext.get().partitionId(), "number": number, "ids": writer.ids, "documents": writer.close(),
            }]).select(["path", "task", "number", "documents", "ids"])

        for batch in batches:
            tokens = tokens or packed_tokens(shared.value)
            end, start = tokens.pack([end_id]), 0
            while start < len(batch):
                if writer is None:
                    system, root = file_system(folder)
                    system.create_dir(root, recursive=True)
                    path = f"{uuid.uuid4().hex}.tokens"
                    writer = TokenFileWriter(system.open_output_stream(f"{root}/{path}", compression=None), batch["_id"].type, tokens.width)
                texts, held, last = [], 0, start
                while last < len(batch) and held < BATCH_CHARS:
                    texts.append(batch["text"][last].as_py())
                    held += len(texts[-1])
                    last += 1
                writer.add(batch["_id"].slice(start, last - start), [ids + end for ids in tokens.encode(texts)])
                start = last
                if writer.ids >= file_ids:
                    yield finished()
                    writer, number = None, number + 1
        if writer:
            yield finished()

    rows = numbered(docs.select(F.col(id).alias("_id"), text_of(text).alias("text")))
    key = [F.col("_id").asc_nulls_last(), F.col("_row")]
    rows = rows.repartitionByRange(*key).sortWithinPartitions(*key).select("_id", "text")
    files = stored(rows.mapInArrow(write, FILES), "token-files")
    before = W.orderBy("task", "number").rowsBetween(W.unboundedPreceding, -1)  # one row a file
    return files.select("path", "documents", "ids", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame, id_type: T.DataType, id: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """The documents of the files that ``write_token_files`` lists.

    One row per document: its id, ``start`` (ids of all documents before it),
    ``n_tokens`` with the end id, ``ids_crc32`` of the ids as little-endian
    32-bit numbers and, if asked for, ``ids``.  A damaged file fails the job.
    """
    shipped(files.sparkSession)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                system, name = file_system(path)
                with system.open_input_file(name) as source:
                    file, first = TokenFile(source), 0
                    while first < len(file):
                        # As many documents as about READ_IDS ids hold, one at least.
                        ends = file.boundaries.ends(first, min(first + 10_000, len(file)))
                        last = first + max(1, int(np.searchsorted(ends, file.start(first) + READ_IDS)))
                        ids = [x.astype("<u4") for x in file.documents(first, last)]
                        sizes = np.array([len(x) for x in ids])
                        columns = {
                            "_id": file.names.slice(first, last - first).combine_chunks(),
                            "start": pa.array(before + ends[: last - first] - sizes),
                            "n_tokens": pa.array(sizes),
                            "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                        }
                        if with_ids:
                            columns["ids"] = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), np.concatenate(ids).astype(np.int32))
                        yield pa.RecordBatch.from_pydict(columns)
                        first = last

    fields = [T.StructField("_id", id_type), *(T.StructField(n, T.LongType()) for n in ("start", "n_tokens", "ids_crc32"))]
    schema = T.StructType(fields + ([T.StructField("ids", T.ArrayType(T.IntegerType()))] if with_ids else []))
    # Each file is a task's work of its own, however little its row weighs.
    spread = files.select("path", "start").repartitionByRange(max(files.count(), 1), "start")
    return spread.mapInArrow(scan, schema).withColumnRenamed("_id", id)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files and return what reading them back gives."""
    docs = read(spark, folder, "documents")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(docs, tokenizer, work_dir(spark, "token-ids"), end_id=2)
    return read_token_files(stored(files, "token-file-list"), docs.schema["doc_id"].dataType)
