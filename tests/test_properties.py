"""Properties: CSV import inverts CSV export; every column chunk of a build is LZ4-compressed."""

import datetime as dt
import glob
from decimal import Decimal

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stowage.operators.conform import conform_to_table, spec_from_schema
from stowage.session import new_database
from stowage.sinks import parts as P
from stowage.sinks.csv import write_csv
from stowage.sources.csv import read_typed_csv
from stowage.spec import TableSpec

SCHEMA = "id bigint, s string, n int, d decimal(8,2), codes array<string>, grid array<array<int>>, ts timestamp_ntz"

texts = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("ab ,'\"\\\n\tNULé")), max_size=12))
ints = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
decimals = st.one_of(st.none(), st.decimals(min_value=-999999, max_value=999999, places=2, allow_nan=False))
codes = st.one_of(st.none(), st.lists(texts, max_size=4))
grids = st.one_of(st.none(), st.lists(st.one_of(st.none(), st.lists(ints, max_size=3)), max_size=3))
stamps = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 1, 1)))
rows = st.lists(st.tuples(texts, ints, decimals, codes, grids, stamps), min_size=1, max_size=40)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_typed_csv_import_inverts_export(spark, scratch, batch):
    data = [(i, *r) for i, r in enumerate(batch)]
    data = [(i, s, n, Decimal(d) if d is not None else None, c, g, t) for i, s, n, d, c, g, t in data]
    df = spark.createDataFrame(data, SCHEMA)
    path = f"{scratch}/csv-{abs(hash(str(batch))) % 10**9}"
    write_csv(df, path)
    back = read_typed_csv(spark, path, spec_from_schema("t", df.schema))
    assert sorted(back.collect()) == sorted(df.collect())


def test_every_column_chunk_is_lz4(spark, scratch):
    base = spec_from_schema("t", spark.createDataFrame([], "day date, s string, v int").schema)
    spec = TableSpec(name="t", columns=base.columns, partition_by="date_format(day, 'yyyyMM')", order_by=("s",))
    df = spark.createDataFrame([(dt.date(2024, 1 + i % 2, 1), f"x{i}", i) for i in range(100)], "day date, s string, v int")
    P.build_parts(df, spec, scratch, "z1")
    files = glob.glob(f"{scratch.replace('file:', '')}/load_id=z1/*/*.parquet")
    assert files
    for f in files:
        meta = pq.ParquetFile(f).metadata
        for g in range(meta.num_row_groups):
            for c in range(meta.num_columns):
                assert meta.row_group(g).column(c).compression in ("LZ4", "LZ4_RAW")


def test_conform_to_a_catalog_table(spark, scratch):
    db = new_database(spark, scratch)
    spark.sql(f"CREATE TABLE {db}.live (id bigint, day date, amount decimal(8,2)) USING parquet LOCATION '{scratch}/live'")
    raw = spark.createDataFrame([("1", " 2024-01-02 ", "3.5"), ("2", "2024/01/02", "1"), ("x", None, None)], "id string, day string, amount string")
    result = conform_to_table(raw, f"{db}.live")
    assert [tuple(r) for r in result.rows.collect()] == [(1, dt.date(2024, 1, 2), Decimal("3.50"))]
    assert sorted(tuple(r.bad_columns) for r in result.quarantine.collect()) == [("day",), ("id",)]


def test_conform_to_a_jdbc_table(spark, scratch):
    import uuid

    url = f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"
    driver = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    spark.createDataFrame([(1, "a")], "id int, name string").write.jdbc(url, "LIVE", properties=driver)
    from stowage.operators.conform import conform_to_jdbc_table

    raw = spark.createDataFrame([(" 7 ", "x"), ("7.5", "y")], "id string, name string")
    result = conform_to_jdbc_table(raw, url, "LIVE", driver)
    assert [tuple(r) for r in result.rows.collect()] == [(7, "x")]
