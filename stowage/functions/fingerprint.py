"""Fingerprints of rows and of whole sets of rows, whatever their order.

A row's fingerprint is two 64-bit hashes of all its values.  Nulls count: each
value's null flag is hashed too, and arrays are hashed by their JSON text, so
neither moving a null nor moving an element between two arrays goes unnoticed.

A set's fingerprint is its number of rows and the sums of their hashes, so it
does not depend on order or on how the rows are spread, but on how often each
row occurs.  Hashes are summed in pieces of 21 bits, which keeps the sums of
four million million rows within 64 bits, inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECE_BITS = 21


def row_hashes(df: DataFrame, columns=None) -> tuple[Column, Column]:
    """Two 64-bit hashes of the values of ``columns`` (all of ``df``'s by default), in the order given."""
    names = list(columns if columns is not None else df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    nested = (T.ArrayType, T.StructType)
    values = [F.to_json(F.struct(F.col(f"`{n}`"))) if isinstance(types[n], nested) else F.col(f"`{n}`") for n in names]
    nulls = [F.col(f"`{n}`").isNull() for n in names]
    return F.xxhash64(F.lit(1), *values, *nulls), F.xxhash64(F.lit(2), *nulls, *values)


def rows_fingerprint(df: DataFrame, columns=None) -> Column:
    """An aggregate over rows of ``df``: text that is equal for the same rows, each as often, in any order."""
    mask = (1 << PIECE_BITS) - 1
    sums = [
        F.sum(F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(mask)))
        for h in row_hashes(df, columns)
        for shift in (0, PIECE_BITS, 2 * PIECE_BITS)
    ]
    return F.concat_ws("-", F.count(F.lit(1)), *[F.coalesce(s, F.lit(0)) for s in sums])
