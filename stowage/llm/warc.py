"""Web archives: pages written as WARC records and read back, payloads in chunks.

A payload travels as rows of record id and chunk number, so neither the writer
nor the reader holds a large record whole.  The reader gives with each chunk
the digest of the payload up to its end; that of the last chunk is checked
against the record's header.  Pages that repeat an earlier payload are stored
as revisits, which refer to it.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.llm.tables import file_system, numbered, read, shipped, stored, text_of
from stowage.session import work_dir

CHUNK_BYTES = 1 << 16
MIN_REVISIT_BYTES = 100
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = "path string, records bigint"
CHUNKS = (
    "record_id string, record_type string, uri string, refers_to string, payload_bytes bigint, payload_digest string, "
    "chunk int, last boolean, digest string, data binary"
)


def _header(row) -> bytes:
    """A record's header and its HTTP header; a revisit keeps the length its payload had."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n".encode()
    length = len(http) + (0 if row.refers_to else row.payload_bytes)
    fields = {
        "WARC-Type": "revisit" if row.refers_to else "response",
        "WARC-Record-ID": f"<{row.record_id}>",
        "WARC-Date": row.date,
        "WARC-Target-URI": "".join(f"%{ord(c):02X}" if c <= " " else c for c in row.uri),
        "WARC-Payload-Digest": f"sha256:{row.payload_digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": length,
    }
    if row.refers_to:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{row.refers_to}>"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + http


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", uri: str = "url", payload: str = "html") -> DataFrame:
    """Write a record for every row of ``pages`` to gzipped WARC files in ``folder``; returns their paths and counts.

    Of records with equal payloads of at least 100 bytes, the one with the
    smallest id, a null id last, is a response, and the others are revisits
    that refer to it.  The record id is ``urn:page:<id>:<row>``, so null and
    repeated ids make separate records.  A null payload is empty, a null address
    an empty one.  Each task writes one file, under a name of its own: what a
    lost task leaves behind is not in the returned list.
    """
    shipped(pages.sparkSession)
    text = text_of(payload)
    rows = numbered(pages.select(F.col(id).alias("_id"), text_of(uri).alias("uri"), text.alias("_payload")))
    name = F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col("_id").cast("string"), F.lit("")), F.col("_row"))
    rows = rows.select(
        "_row",
        "_id",
        name.alias("record_id"),
        "uri",
        F.octet_length("_payload").cast("bigint").alias("payload_bytes"),
        F.sha2("_payload", 256).alias("payload_digest"),
        "_payload",
    )
    first = F.min(F.struct(F.col("_id").isNull().alias("n"), F.col("_id").alias("i"), F.col("_row").alias("r"), F.col("record_id").alias("first")))
    repeated = rows.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("payload_digest").agg(F.count("*").alias("n"), first.alias("f"))
    repeated = stored(repeated.where("n > 1").select("payload_digest", "f.first"), "repeated-payloads")
    rows = rows.join(repeated, "payload_digest", "left")
    rows = rows.withColumn("refers_to", F.when(F.col("first") != F.col("record_id"), F.col("first")))
    n_chunks = F.when(F.col("refers_to").isNotNull(), 1).otherwise(F.greatest(F.lit(1), F.ceil(F.col("payload_bytes") / CHUNK_BYTES)))
    chunks = rows.select("*", F.explode(F.sequence(F.lit(0), n_chunks.cast("int") - 1)).alias("chunk"))
    data = F.when(F.col("refers_to").isNull(), F.substring(F.col("_payload").cast("binary"), F.col("chunk") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    chunks = chunks.select("record_id", "uri", "payload_bytes", "payload_digest", "refers_to", F.lit(date).alias("date"), "chunk", data.alias("data"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = file_system(folder)
        path, out, packer, records = f"{root}/{uuid.uuid4().hex}.warc.gz", None, None, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    system.create_dir(root, recursive=True)
                    out = system.open_output_stream(path, compression=None)
                if row.chunk == 0:
                    if packer:
                        out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    packer = zlib.compressobj(1, wbits=31)  # each record is a gzip member of its own
                    out.write(packer.compress(_header(row)))
                    records += 1
                if row.data:
                    out.write(packer.compress(row.data))
        if out:
            out.write(packer.compress(b"\r\n\r\n") + packer.flush())
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{path.rpartition('/')[2]}"], "records": [records]})

    return stored(chunks.mapInPandas(write, ARCHIVES), "archives")


def _unpacked(stream, size: int = 1 << 20) -> Iterator[bytes]:
    """The plain bytes of concatenated gzip members, about ``size`` at a time."""
    packed, unpacker = b"", zlib.decompressobj(wbits=31)
    while packed or (packed := stream.read(size)):
        yield unpacker.decompress(packed, size)
        packed = unpacker.unconsumed_tail
        if unpacker.eof:
            packed, unpacker = unpacker.unused_data, zlib.decompressobj(wbits=31)
    if unpacker.decompress(b"") or not unpacker.eof and unpacker.unused_data:
        raise ValueError("the archive ends within a record")


class _Reader:
    """Lines and byte counts from a stream of byte strings."""

    def __init__(self, source: Iterator[bytes]):
        self.source, self.held = source, b""

    def more(self) -> bool:
        part = next(self.source, None)
        self.held += part or b""
        return part is not None

    def fields(self) -> dict[str, str] | None:
        """The first line and fields of a header, up to its empty line; None at the end of the stream."""
        while (end := self.held.find(b"\r\n\r\n")) < 0:
            if not self.more():
                if self.held:
                    raise ValueError("the archive ends within a header")
                return None
        lines = self.held[:end].decode().split("\r\n")
        self.held = self.held[end + 4 :]
        return {"": lines[0]} | {k.lower(): v for k, _, v in (line.partition(": ") for line in lines[1:])}

    def take(self, size: int) -> bytes:
        while len(self.held) < size:
            if not self.more():
                raise ValueError("the archive ends within a payload")
        data, self.held = self.held[:size], self.held[size:]
        return data


def _records(stream, chunk_bytes: int) -> Iterator[tuple]:
    """The chunks of all records in a stream, as in ``CHUNKS``."""
    reader = _Reader(_unpacked(stream))
    while (warc := reader.fields()) is not None:
        left = int(warc["content-length"])
        http = reader.fields()
        left -= sum(len(f"{k}: {v}\r\n".encode()) for k, v in http.items() if k) + len(http[""].encode()) + 4
        digest, stated = hashlib.sha256(), warc["warc-payload-digest"].removeprefix("sha256:")
        facts = [warc["warc-record-id"][1:-1], warc["warc-type"], warc["warc-target-uri"]]
        facts += [warc.get("warc-refers-to", "")[1:-1] or None, int(http["content-length"]), stated]
        chunk = 0
        while left or not chunk:
            data = reader.take(min(left, chunk_bytes))
            left -= len(data)
            digest.update(data)
            yield (*facts, chunk, not left, digest.hexdigest(), data)
            chunk += 1
        if facts[1] == "response" and digest.hexdigest() != stated:
            raise ValueError(f"record {facts[0]} does not have the payload its digest states")
        if reader.take(4) != b"\r\n\r\n":
            raise ValueError(f"record {facts[0]} is longer than its header states")


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunks of all records in the files that column ``path`` names.

    One row per ``record_id`` and ``chunk``, with the record's header fields,
    the chunk's ``data`` and the ``digest`` of the payload up to its end.  An
    empty payload and a revisit are one chunk without data.  A damaged file
    fails the job with the record's id.
    """
    shipped(archives.sparkSession)
    names = [c.split()[0] for c in CHUNKS.split(", ")]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                system, name = file_system(path)
                with system.open_input_stream(name, compression=None) as stream:
                    rows, size = [], 0
                    for row in _records(stream, chunk_bytes):
                        rows.append(row)
                        size += len(row[-1]) + 500
                        if size > 1 << 24:
                            yield pd.DataFrame(rows, columns=names)
                            rows, size = [], 0
                    yield pd.DataFrame(rows, columns=names)

    # Each file is a task's work of its own, however little its row weighs.
    return archives.select("path").repartitionByRange(max(archives.count(), 1), "path").mapInPandas(scan, CHUNKS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives and return what reading them back gives."""
    archives = write_archives(read(spark, folder, "pages"), work_dir(spark, "warc"))
    page = F.split("record_id", ":")[2].cast("bigint")
    return read_archives(archives).where("last").select(
        page.alias("page_id"),
        "payload_bytes",
        F.when(F.col("record_type") == "response", F.col("digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        F.split("refers_to", ":")[2].cast("bigint").alias("refers_to"),
    )
