r"""Conversion of values to a target column's type through their text form.

Rules, by target type:

* string types keep the text unchanged; FixedString(n) holds at most n
  bytes, Enum only its names, UUID only the canonical form;
* for every other type, white space around the text is ignored and empty
  text is null;
* integers are an optional sign and digits within the type's range;
* decimals are digits with at most the declared number of fraction digits;
* dates are yyyy-MM-dd, timestamps yyyy-MM-dd HH:mm:ss with up to six
  fraction digits;
* arrays are literals such as ['a',NULL,'it\\'s'] or [1,2] and [[1],[2,3]].

Each converter returns ``(value, ok)``: ``value`` is the typed value or null,
``ok`` is false exactly when a non-null input does not convert.  Everything
is a native Spark expression, so conversion runs inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.functions.decode import decode_array_text
from stowage.spec import INTEGER_RANGES, ColumnSpec

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
FLOAT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(inf|nan|Infinity|NaN)$"
UUID_TEXT = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
BOOLEAN_TRUE = ["true", "1"]
BOOLEAN_FALSE = ["false", "0"]



WHITE_SPACE = " \t\n\r\f\u000b"


def strip_space(text: Column) -> Column:
    """Text without surrounding white space (space, tab, line breaks, form feed); empty text becomes null."""
    s = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(s != "", s)


def _as_text(c: Column, source: T.DataType) -> Column:
    if isinstance(source, T.StringType):
        return c
    return c.cast("string")


def _enum_names(store_type: str) -> list[str]:
    return re.findall(r"'((?:[^'\\]|\\.)*)'\s*=", store_type)


def _unchanged(text: Column) -> Column:
    return text


def type_zero(target: ColumnSpec) -> Column:
    """Zero value of a type, given to a null in a non-nullable column."""
    dt = target.data_type
    if isinstance(dt, T.StringType):
        return F.lit("")
    if isinstance(dt, T.ArrayType):
        return F.array().cast(dt)
    if isinstance(dt, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dt, T.TimestampNTZType):
        return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    if isinstance(dt, T.TimestampType):
        return F.lit("1970-01-01 00:00:00").cast("timestamp")
    if isinstance(dt, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(dt)


def convert_value(c: Column, source: T.DataType, target: ColumnSpec, stripped: bool = False) -> tuple[Column, Column]:
    """Convert column ``c`` of type ``source`` to ``target``; returns (value, ok).

    With ``stripped`` the text has already been through :func:`strip_space`
    (useful inside array lambdas, where Spark does not share repeated
    subexpressions).
    """
    dt = target.data_type
    base = target.base_type
    strip = _unchanged if stripped else strip_space

    if isinstance(dt, T.ArrayType):
        return _convert_array(c, source, target, strip)

    if isinstance(dt, T.StringType):
        text = _as_text(c, source)
        if base.startswith("FixedString("):
            n = int(re.findall(r"\d+", base)[0])
            ok = text.isNull() | (F.octet_length(text) <= n)
        elif base.startswith("Enum"):
            ok = text.isNull() | text.isin(_enum_names(base))
        elif base == "UUID":
            ok = text.isNull() | text.rlike(UUID_TEXT)
        else:
            ok = F.lit(True)
        return F.when(ok, text), ok

    if base in INTEGER_RANGES:
        lo, hi = INTEGER_RANGES[base]
        if isinstance(source, T.BooleanType):
            return F.when(c, 1).when(~c, 0).cast(dt), F.lit(True)
        if isinstance(source, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            ok = c.isNull() | c.between(lo, hi)
            return F.when(ok, c.cast(dt)), ok
        text = strip(_as_text(c, source))
        # Only types beyond 64 bits need decimals, which take several times as long.
        exact = "bigint" if -(2**63) <= lo and hi < 2**63 else "decimal(38,0)"
        number = text.try_cast(exact)
        fits = text.rlike(INTEGER_TEXT) & number.between(F.lit(lo).cast(exact), F.lit(hi).cast(exact))
        return F.when(fits, number.cast(dt)), text.isNull() | F.coalesce(fits, F.lit(False))

    if isinstance(dt, T.DecimalType):
        if isinstance(source, T.DecimalType) and source.scale <= dt.scale:
            value = c.try_cast(dt)
            ok = c.isNull() | value.isNotNull()
            return value, ok
        text = strip(_as_text(c, source))
        fraction = rf"(\.[0-9]{{1,{dt.scale}}})?" if dt.scale > 0 else ""
        pattern = rf"^[+-]?[0-9]+{fraction}$"
        value = F.when(text.rlike(pattern), text).try_cast(dt)
        ok = text.isNull() | value.isNotNull()
        return value, ok

    if isinstance(dt, T.DateType):
        if isinstance(source, T.DateType):
            return c, F.lit(True)
        text = strip(_as_text(c, source))
        value = F.when(text.rlike(DATE_TEXT), text).try_cast("date")
        ok = text.isNull() | value.isNotNull()
        return value, ok

    if isinstance(dt, (T.TimestampNTZType, T.TimestampType)):
        if isinstance(source, (T.TimestampNTZType, T.TimestampType)):
            return c.cast(dt), F.lit(True)
        text = strip(_as_text(c, source))
        value = F.when(text.rlike(TIMESTAMP_TEXT), text).try_cast(dt)
        ok = text.isNull() | value.isNotNull()
        return value, ok

    if isinstance(dt, (T.FloatType, T.DoubleType)):
        text = strip(_as_text(c, source))
        value = F.when(text.rlike(FLOAT_TEXT), text).try_cast(dt)
        ok = text.isNull() | value.isNotNull()
        return value, ok

    if isinstance(dt, T.BooleanType):
        if isinstance(source, T.BooleanType):
            return c, F.lit(True)
        text = F.lower(strip(_as_text(c, source)))
        value = F.when(text.isin(BOOLEAN_TRUE), True).when(text.isin(BOOLEAN_FALSE), False)
        ok = text.isNull() | value.isNotNull()
        return value, ok

    raise TypeError(f"no conversion to {target.store_type} for column {target.name}")


def _convert_array(c: Column, source: T.DataType, target: ColumnSpec, strip) -> tuple[Column, Column]:
    element = target.element
    dt = target.data_type
    if isinstance(source, T.ArrayType):
        if source == dt or source.elementType == dt.elementType:
            return c.cast(dt), F.lit(True)
        value = F.transform(c, lambda x: convert_value(x, source.elementType, element)[0])
        ok = c.isNull() | F.forall(c, lambda x: convert_value(x, source.elementType, element)[1])
        return F.when(ok, value.cast(dt)), ok
    text = strip(_as_text(c, source))
    return decode_array_text(text, element)
