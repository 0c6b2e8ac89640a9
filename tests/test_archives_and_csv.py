"""Archives and load-dialect CSV round trips on small made-up data."""

import datetime as dt
import io
import tracemalloc
import zipfile
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stowage.operators.conform import spec_from_schema
from stowage.sinks.csv import write_csv
from stowage.sinks import parts as P
from stowage.sources import csv
from stowage.sources.csv import read_records, read_typed_csv

FACTS = (
    "leg_id bigint, city string, delay int, distance decimal(8,2), ok boolean, day date, ts timestamp_ntz, "
    "codes array<string>, mins array<int>, holds array<array<int>>"
)


def facts(spark):
    # Made-up rows with awkward texts: quotes, commas, newlines, backslashes, empty and null values.
    rows = [
        (1, 'Port "Vell", TR', -5, Decimal("12.50"), True, dt.date(2024, 1, 2), dt.datetime(2024, 1, 2, 3, 4, 5), ["WX", None], [1, 2], [[1], [2, 3]]),
        (2, "Twin,\nLakes", None, None, False, dt.date(2024, 2, 3), dt.datetime(2024, 1, 2, 3, 4, 5, 7), ["it's", 'q"r', "NULL"], [], []),
        (3, "", 0, Decimal("0.00"), None, None, None, [], None, None),
        (4, None, 1800, Decimal("-1.00"), True, dt.date(2024, 3, 4), dt.datetime(2024, 3, 4), None, [None], [None, [4]]),
        (5, "Back\\slash  ", 7, Decimal("999999.99"), False, dt.date(2024, 5, 6), dt.datetime(2024, 5, 6, 7, 8, 9), ["a\\b"], [3], [[]]),
    ]
    return spark.createDataFrame(rows, FACTS)


def test_csv_export_reads_back_exactly(spark, scratch):
    df = facts(spark)
    path = f"{scratch}/csv"
    write_csv(df, path)
    back = read_typed_csv(spark, path, spec_from_schema("facts", df.schema))
    assert sorted(back.collect()) == sorted(df.collect())
    records = sorted(r.record for r in read_records(spark, path).collect())
    assert len(records) == 5
    assert records[1].startswith('2,"Twin,\nLakes",,,false,2024-02-03,2024-01-02 03:04:05.000007,')


def test_a_large_export_is_never_held_whole(spark, tmp_path):
    """100 MB of records pass through in a few pieces' room."""
    with open(tmp_path / "large.csv", "wb") as out:
        for n in range(100):
            out.write(b'7,"a\n' + b"x" * 994 + b'"\n' if n == 0 else b"")
            out.write((b'7,"' + b"x" * 996 + b'"\n') * 1000)
    paths = pa.RecordBatch.from_pydict({"path": [str(tmp_path / "large.csv")]})
    tracemalloc.start()
    n = sum(batch.num_rows for batch in csv._record_reader()(iter([paths])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 100_001 and peak < 20 << 20
    assert read_records(spark, str(tmp_path)).count() == n


def test_an_unclosed_quote_fails_the_read_of_records(spark, scratch):
    spark.createDataFrame([('1,"x',)], "value string").write.text(f"{scratch}/open")
    with pytest.raises(Exception, match="unterminated record in"):
        read_records(spark, f"{scratch}/open").collect()


def test_a_malformed_record_fails_the_read(spark, scratch):
    path = f"{scratch}/bad"
    spark.createDataFrame([("1,x",)], "value string").write.text(path)
    schema = spark.createDataFrame([], "a int, b int").schema
    with pytest.raises(Exception, match="malformed"):
        read_typed_csv(spark, path, spec_from_schema("t", schema)).collect()


def zip_bytes(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in entries:
            z.writestr(name, data)
    return buf.getvalue()


LAYOUT = "columns format version: 1\n3 columns:\n`day` Date\n`carrier` LowCardinality(String)\n`codes` Array(String)\n"


def archives(spark):
    good = zip_bytes([("columns.txt", LAYOUT), ("count.txt", "2"), ("data.csv", '2024-01-02,"A9","[\'WX\']"\n2024-01-03,"B,\n8","[]"\n')])
    short = zip_bytes([("columns.txt", LAYOUT), ("count.txt", "3"), ("data.csv", '2024-01-02,"A9","[]"\n')])
    broken_value = zip_bytes([("columns.txt", LAYOUT), ("count.txt", "1"), ("data.csv", '2024/01/02,"A9","[]"\n')])
    missing = zip_bytes([("columns.txt", LAYOUT), ("data.csv", "")])
    # Made-up damaged archives: cut short, not a zip at all, and empty.
    rows = [
        ("/s/t/p1__202401_1_1_0.zip", good),
        ("/s/t/p2__202401_1_1_0.zip", good),
        ("/s/t/p1__202401_2_2_0.zip", short),
        ("/s/t/p1__202401_3_3_0.zip", broken_value),
        ("/s/t/p1__202401_4_4_0.zip", missing),
        ("/s/t/p1__202401_5_5_0.zip", good[: len(good) // 2]),
        ("/s/t/p1__202401_6_6_0.zip", b"hello"),
        ("/s/t/p1__202401_7_7_0.zip", b""),
        ("/s/t/p1_202401_8_8_0.zip", good),
    ]
    return spark.createDataFrame(rows, "path string, content binary")
