"""Reading CSV: drop files with a header, and headerless load-dialect exports."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.operators.conform import BAD_COLUMNS, cast_to_target, check_names, keep_where
from stowage.session import list_in_few_tasks
from stowage.spec import TableSpec

# Stands for null while reading load-dialect CSV, so that an unquoted empty
# field (null) and a quoted "" (empty string) stay apart.
NULL_SENTINEL = "\u0000null\u0000"

PIECE_BYTES = 1 << 20


def read_csv(spark: SparkSession, path: str, header: bool = True, view: str | None = None) -> DataFrame:
    """Scan plain or gzipped CSV with a header line; every field is text.

    Quoted fields may hold commas, doubled quotes and newlines.  Every file's
    header is checked against the first one's, and an empty field reads as
    null.  With ``view`` the result is registered under that name.
    """
    df = (
        spark.read.option("header", header)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    if view:
        df.createOrReplaceTempView(view)
    return df


def read_headers(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The header of every CSV file whose path is in ``file``: ``file`` and ``header``, its names in order.

    Only the first bytes of a file are read, by the task that holds its path.
    """

    def first_records(batches):
        import csv
        import io

        import pandas as pd
        import pyarrow.fs as pafs

        for batch in batches:
            headers = []
            for path in batch["file"]:
                if "://" in path:
                    fs, name = pafs.FileSystem.from_uri(path)
                else:
                    fs, name = pafs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
                with fs.open_input_stream(name, compression="gzip" if name.endswith(".gz") else None) as f:
                    headers.append(next(csv.reader(io.TextIOWrapper(f, "utf-8", newline="")), []))
            yield pd.DataFrame({"file": batch["file"], "header": headers})

    spread = files.repartition(spark.sparkContext.defaultParallelism)
    return spread.mapInPandas(first_records, "file string, header array<string>")


def read_with_header(spark: SparkSession, paths: list[str], header) -> DataFrame:
    """Scan CSV files that all have the given header; every field is text, an empty one null."""
    list_in_few_tasks(spark)
    return (
        spark.read.schema(T.StructType([T.StructField(n, T.StringType()) for n in header]))
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(paths)
    )


def check_header(df: DataFrame, spec: TableSpec, ignore=()) -> None:
    """Refuse a drop whose header names a column the target lacks (or spells it in another case)."""
    check_names([c for c in df.columns if c not in set(ignore)], spec)


def read_typed_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read headerless load-dialect CSV by position with the target's types.

    A record with the wrong number of fields, or a value that does not
    convert, fails the whole read with an error naming the file.
    """
    text_schema = T.StructType([T.StructField(c.name, T.StringType(), True) for c in spec.columns])
    raw = (
        spark.read.schema(text_schema)
        .option("header", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_SENTINEL)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
        .select("*", F.col("_metadata.file_path").alias("_file"))
    )
    cast = cast_to_target(raw, spec, keep=("_file",))
    message = F.concat(F.lit("malformed record in "), F.col("_file"), F.lit(": "), F.array_join(BAD_COLUMNS, ", "))
    checked = keep_where(cast, F.size(BAD_COLUMNS) == 0, F.raise_error(message))
    return checked.select(*spec.column_names)


def record_splitter() -> Callable[[Iterator[bytes]], Iterator[bytes]]:
    """A function that gives the records of load-dialect CSV from its pieces; a quoted field may span lines and pieces."""

    def split(pieces):
        rest, held, quotes = b"", [], 0
        for piece in pieces:
            *lines, rest = (rest + piece).split(b"\n")
            for line in lines:
                odd = line.count(b'"') % 2
                if not held and not odd:
                    yield line
                    continue
                held.append(line)
                quotes += odd
                if quotes % 2 == 0:
                    yield b"\n".join(held)
                    held, quotes = [], 0
        if rest or held:
            if (quotes + rest.count(b'"')) % 2:
                raise ValueError("a quote is never closed")
            yield b"\n".join([*held, rest])

    return split


def _record_reader() -> Callable:
    """The function for the tasks that read records; shipped by value, it needs only pyarrow."""
    split, piece_bytes = record_splitter(), PIECE_BYTES

    def read(batches):
        import pyarrow as pa
        import pyarrow.fs as pafs

        def batch_of(records):
            return pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

        for batch in batches:
            for uri in batch.column("path").to_pylist():
                if "://" in uri:
                    system, name = pafs.FileSystem.from_uri(uri)
                else:
                    system, name = pafs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
                some, size = [], 0
                with system.open_input_stream(name) as data:
                    try:
                        for record in split(iter(lambda: data.read(piece_bytes), b"")):
                            some.append(record)
                            size += len(record) + 1
                            if size >= piece_bytes:
                                yield batch_of(some)
                                some, size = [], 0
                    except ValueError as e:
                        raise ValueError(f"unterminated record in {uri}") from e
                yield batch_of(some)

    return read


def read_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The records of load-dialect text files, each without its line end.

    Records are split at line ends outside quotes, so a quoted field may span
    lines.  Each file is read by one task, a piece at a time, so a task holds a
    piece and a batch of records, however large its file is.
    """
    # The scan lists the files and deals them out by their sizes; their content is not read here.
    files = spark.read.format("binaryFile").load(path).select("path")
    return files.mapInArrow(_record_reader(), "record binary").select(F.col("record").cast("string").alias("record"))
