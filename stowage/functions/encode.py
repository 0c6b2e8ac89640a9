r"""CSV field encoders of the load dialect.

The dialect: fields joined by ',', one record per line ending in '\\n', no
header.  A null is an empty field.  Strings are wrapped in '"' with inner '"'
doubled; commas, newlines, backslashes and spaces stay as they are, so "" is
the empty string and an empty field is null.  Decimals are plain text with
their declared scale, integers and booleans plain, dates yyyy-MM-dd,
timestamps yyyy-MM-dd HH:mm:ss with .ffffff only when the fraction is not
zero.  Arrays become bracketed literals (['a','it\\'s',NULL], [1,2],
[[1],[2,3]]) that are then quoted like a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUOTE = '"'


def encode_string(c: Column) -> Column:
    """'"' + text with every '"' doubled + '"'; null stays null."""
    return F.concat(F.lit(QUOTE), F.replace(c, F.lit(QUOTE), F.lit(QUOTE * 2)), F.lit(QUOTE))


def encode_decimal(c: Column) -> Column:
    """Plain notation with the declared scale, unquoted."""
    return c.try_cast("string")


def encode_timestamp(c: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss, plus .ffffff when the sub-second part is not zero.

    Built from the text of the wall-clock value rather than ``date_format``,
    which passes through the session time zone and would move times that
    fall into a daylight-saving gap.
    """
    text = c.cast("timestamp_ntz").cast("string")
    whole = F.substring(text, 1, 19)
    fraction = F.regexp_extract(text, r"\.([0-9]+)$", 1)
    return F.when(fraction == "", whole).otherwise(F.concat(whole, F.lit("."), F.rpad(fraction, 6, "0")))


def encode_scalar(c: Column, dt: T.DataType) -> Column:
    """Unquoted text of an integer, float, boolean, date or timestamp."""
    if isinstance(dt, (T.TimestampNTZType, T.TimestampType)):
        return encode_timestamp(c)
    if isinstance(dt, T.DateType):
        return c.cast("string")
    if isinstance(dt, T.DecimalType):
        return encode_decimal(c)
    if isinstance(dt, (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)):
        return c.cast("string")
    raise TypeError(f"no CSV encoding for {dt.simpleString()}")


def quoted_element(c: Column) -> Column:
    """An array element in single quotes, with '\\' written \\\\ and ' written \\'."""
    escaped = F.regexp_replace(c, r"(['\\])", r"\\$1")
    return F.concat(F.lit("'"), escaped, F.lit("'"))


def _quotes_elements(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.DateType, T.TimestampNTZType, T.TimestampType))


def array_literal(c: Column, dt: T.ArrayType) -> Column:
    """Bracketed literal of an array; a null element is the bare word NULL."""
    element = dt.elementType
    if isinstance(element, T.ArrayType):
        items = F.transform(c, lambda x: array_literal(x, element))
    elif isinstance(element, T.StringType):
        items = F.transform(c, quoted_element)
    elif _quotes_elements(element):
        items = F.transform(c, lambda x: quoted_element(encode_scalar(x, element)))
    else:
        items = F.transform(c, lambda x: encode_scalar(x, element))
    return F.concat(F.lit("["), F.array_join(items, ",", "NULL"), F.lit("]"))


def encode_string_array(c: Column) -> Column:
    """String array as a quoted CSV field: ["it's", null] gives "['it\\'s',NULL]"."""
    return encode_string(array_literal(c, T.ArrayType(T.StringType())))


def encode_array(c: Column, dt: T.ArrayType) -> Column:
    """Any array as a quoted CSV field: [[1],[2,3]] gives "[[1],[2,3]]"."""
    return encode_string(array_literal(c, dt))


def encode_field(c: Column, dt: T.DataType) -> Column:
    """CSV field text of one value of type ``dt``; null stays null."""
    if isinstance(dt, T.StringType):
        return encode_string(c)
    if isinstance(dt, T.ArrayType):
        return encode_array(c, dt)
    return encode_scalar(c, dt)


def encode_record(fields: list[tuple[Column, T.DataType]]) -> Column:
    """One CSV record: encoded fields joined by ',', a null as an empty field."""
    return F.concat_ws(",", *[F.coalesce(encode_field(c, dt), F.lit("")) for c, dt in fields])
