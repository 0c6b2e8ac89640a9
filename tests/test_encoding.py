"""Golden cases of the CSV field encoders and the array-literal decoder."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.functions import encode as E
from stowage.functions.decode import csv_field_value, csv_raw_fields, csv_records, decode_string_array

SCHEMA = (
    "id int, s string, d decimal(18,10), tags array<string>, nums array<int>, grid array<array<int>>, "
    "ok boolean, day date, ts timestamp_ntz"
)


def encoded(spark, rows, column, dtype):
    df = spark.createDataFrame(rows, SCHEMA)
    return [r[0] for r in df.orderBy("id").select(E.encode_field(F.col(column), dtype)).collect()]


def row(i, **kw):
    base = dict(id=i, s=None, d=None, tags=None, nums=None, grid=None, ok=None, day=None, ts=None)
    base.update(kw)
    return tuple(base[k] for k in ["id", "s", "d", "tags", "nums", "grid", "ok", "day", "ts"])


def test_strings_are_quoted_with_doubled_quotes(spark):
    rows = [row(1, s=""), row(2, s=" p "), row(3, s="x,y"), row(4, s='q"r'), row(5, s="b\\s"), row(6, s="l1\nl2"), row(7)]
    assert encoded(spark, rows, "s", T.StringType()) == ['""', '" p "', '"x,y"', '"q""r"', '"b\\s"', '"l1\nl2"', None]


def test_decimal_keeps_scale_in_plain_notation(spark):
    rows = [row(1, d=Decimal("0.00000001")), row(2, d=Decimal("-12.5"))]
    assert encoded(spark, rows, "d", T.DecimalType(18, 10)) == ["0.0000000100", "-12.5000000000"]


def test_string_arrays(spark):
    rows = [row(1, tags=["a", "it's", None]), row(2, tags=['q"r', "NULL"]), row(3, tags=[]), row(4, tags=["b\\s"])]
    assert encoded(spark, rows, "tags", T.ArrayType(T.StringType())) == [
        "\"['a','it\\'s',NULL]\"",
        "\"['q\"\"r','NULL']\"",
        '"[]"',
        "\"['b\\\\s']\"",
    ]


def test_numeric_and_nested_arrays(spark):
    rows = [row(1, nums=[], grid=[[1], [2, 3]]), row(2, nums=[1, 2], grid=[]), row(3, nums=[None, 4], grid=[None, [5]])]
    assert encoded(spark, rows, "nums", T.ArrayType(T.IntegerType())) == ['"[]"', '"[1,2]"', '"[NULL,4]"']
    assert encoded(spark, rows, "grid", T.ArrayType(T.ArrayType(T.IntegerType()))) == ['"[[1],[2,3]]"', '"[]"', '"[NULL,[5]]"']


def test_scalars(spark):
    rows = [
        row(1, ok=True, day=dt.date(2024, 1, 2), ts=dt.datetime(2024, 1, 2, 3, 4, 5)),
        row(2, ok=False, day=dt.date(1970, 1, 1), ts=dt.datetime(2024, 1, 2, 3, 4, 5, 120)),
    ]
    assert encoded(spark, rows, "ok", T.BooleanType()) == ["true", "false"]
    assert encoded(spark, rows, "day", T.DateType()) == ["2024-01-02", "1970-01-01"]
    assert encoded(spark, rows, "ts", T.TimestampNTZType()) == ["2024-01-02 03:04:05", "2024-01-02 03:04:05.000120"]


def test_record_joins_fields_and_leaves_nulls_empty(spark):
    df = spark.createDataFrame([(1, None, "a,b"), (2, "", None)], "id int, x string, y string")
    rec = E.encode_record([(F.col(c), df.schema[c].dataType) for c in df.columns])
    assert [r[0] for r in df.orderBy("id").select(rec).collect()] == ['1,,"a,b"', '2,"",']


def test_decoding_string_array_literals(spark):
    # Made-up literals, odd ones included: escapes, the quoted word NULL, and broken shapes.
    texts = ["['WX',NULL]", "[]", "['OPS\\'X']", "['CAR','NULL']", "['a\\\\b']", "['x'", "[WX]", None, "['a', 'b']"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    codes, ok = decode_string_array(F.col("t"))
    got = [(r[0], r[1]) for r in df.orderBy("i").select(codes, ok).collect()]
    assert got == [
        (["WX", None], True),
        ([], True),
        (["OPS'X"], True),
        (["CAR", "NULL"], True),
        (["a\\b"], True),
        (None, False),
        (None, False),
        (None, True),
        (None, False),
    ]


def test_csv_records_and_fields(spark):
    text = 'a,"x\ny",,"q""r"\n"",b,c,\n'
    df = spark.createDataFrame([(text,)], "t string")
    records, complete = csv_records(F.col("t"))
    out = df.select(records.alias("r"), complete.alias("c")).first()
    assert out.c is True
    assert out.r == ['a,"x\ny",,"q""r"', '"",b,c,']
    rec = spark.createDataFrame([(r,) for r in out.r], "r string")
    raw, well = csv_raw_fields(F.col("r"))
    vals = rec.select(F.transform(raw, csv_field_value).alias("v"), well.alias("w")).collect()
    assert [v.v for v in vals] == [["a", "x\ny", None, 'q"r'], ["", "b", "c", None]]
    assert all(v.w for v in vals)


def test_unclosed_quote_is_incomplete(spark):
    df = spark.createDataFrame([('a,"open\nb,c\n',)], "t string")
    _, complete = csv_records(F.col("t"))
    assert df.select(complete).first()[0] is False


def test_timestamps_keep_wall_clock_in_any_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 0, 5),)], "ts timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert df.select(E.encode_timestamp(F.col("ts"))).first()[0] == "2024-03-10 02:30:00.000005"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
