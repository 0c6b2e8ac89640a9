r"""Decoding of array literals and of CSV text in the load dialect.

Array literals are '[' elements ']' separated by ','.  A string element is
quoted with ' in which \\' stands for ' and \\\\ for \; the bare word NULL is a
null element, while 'NULL' in quotes is the text NULL.  A literal is accepted
only if re-encoding the decoded array gives back exactly the input text, so
no malformed literal is half-read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.functions.encode import array_literal

QUOTED_TOKEN = r"'(?:[^'\\]++|\\.)*+'|NULL"
RECORD = r'((?:[^"\n]++|"(?:[^"]++|"")*+")*+)\n'
FIELD = r',("(?:[^"]++|"")*+"|[^,"]*+)'


def _unquote_element(token: Column) -> Column:
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    return F.when(token != "NULL", F.regexp_replace(inner, r"\\(.)", "$1"))


def decode_array_text(text: Column, element) -> tuple[Column, Column]:
    """Decode literal ``text`` into an array of ``element`` (a ColumnSpec); returns (value, ok)."""
    from stowage.functions.convert import convert_value

    dt = T.ArrayType(element.data_type, True)
    et = element.data_type
    if isinstance(et, (T.StringType, T.DateType, T.TimestampNTZType, T.TimestampType)):
        tokens = F.regexp_extract_all(text, F.lit(QUOTED_TOKEN), F.lit(0))
        strings = F.transform(tokens, _unquote_element)
        shape_ok = array_literal(strings, T.ArrayType(T.StringType())) == text
        value = F.transform(strings, lambda x: convert_value(x, T.StringType(), element)[0])
        elements_ok = F.forall(strings, lambda x: convert_value(x, T.StringType(), element)[1])
    elif isinstance(et, T.ArrayType) and isinstance(_innermost(et), (T.StringType, T.DateType, T.TimestampNTZType, T.TimestampType)):
        raise TypeError("nested arrays of quoted elements are not supported")
    else:
        parsed = F.from_json(F.regexp_replace(text, r"\bNULL\b", "null"), dt)
        shape_ok = array_literal(parsed, dt) == text
        value = parsed
        elements_ok = F.forall(parsed, lambda x: convert_value(x, et, element)[1])
    ok = text.isNull() | F.coalesce(shape_ok & elements_ok, F.lit(False))
    return F.when(ok & text.isNotNull(), value.cast(dt)), ok


def _innermost(dt: T.DataType) -> T.DataType:
    while isinstance(dt, T.ArrayType):
        dt = dt.elementType
    return dt


def decode_string_array(text: Column) -> tuple[Column, Column]:
    """Literal of a string array into array<string>; returns (value, ok)."""
    from stowage.spec import ColumnSpec

    element = ColumnSpec(name="element", store_type="Nullable(String)", data_type=T.StringType(), nullable=True)
    return decode_array_text(text, element)


def csv_records(text: Column) -> tuple[Column, Column]:
    """Split CSV text into records; a quoted field may span lines.

    Returns (records, complete): ``complete`` is false when some text is left
    over, such as an unclosed quote.
    """
    body = F.when(text.endswith("\n") | (text == ""), text).otherwise(F.concat(text, F.lit("\n")))
    records = F.regexp_extract_all(body, F.lit(RECORD), F.lit(1))
    used = F.aggregate(records, F.lit(0).cast("long"), lambda acc, r: acc + F.length(r) + 1)
    return records, used == F.length(body)


def csv_raw_fields(record: Column) -> tuple[Column, Column]:
    """Split one record into raw field texts; returns (fields, well_formed)."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), F.lit(1))
    return fields, F.array_join(fields, ",") == record


def csv_field_value(raw: Column) -> Column:
    """Value of a raw field: unquoted and undoubled, or null when empty and unquoted."""
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    return F.when(raw.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).when(raw != "", raw)
