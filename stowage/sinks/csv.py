"""Writing rows as headerless CSV in the load dialect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.functions.encode import encode_record

DEFAULT_MAX_RECORDS_PER_FILE = 1_000_000


def records(df: DataFrame, columns=None) -> Column:
    """The CSV record of each row: ``columns`` (default: all) in order, encoded by their Spark type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    names = list(columns) if columns is not None else list(df.columns)
    for n in names:
        if isinstance(types[n], (T.MapType, T.StructType, T.BinaryType)):
            raise TypeError(f"column {n} of type {types[n].simpleString()} has no CSV encoding")
    return encode_record([(F.col(f"`{n}`"), types[n]) for n in names])


def write_csv(df: DataFrame, path: str, columns=None, *, max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE, mode: str = "errorifexists") -> None:
    """Write one record per row, '\\n' after each, no header."""
    df.select(records(df, columns).alias("value")).write.mode(mode).option("maxRecordsPerFile", max_records_per_file).text(path)
