"""Conforming small made-up rows to the monthly target."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stowage.operators import conform as C

TEXT_COLUMNS = [
    "flight_date", "carrier", "flight_number", "tail_number", "origin", "dest", "origin_city", "dep_delay",
    "arr_delay", "distance", "cancelled", "cancellation_code", "delay_codes",
]
DEFAULTS = {"tail_number": "UNKNOWN", "dep_delay": "0", "distance": "1", "origin_city": "none, given",
            "delay_codes": "['NONE']", "load_note": "x", "Carrier": "ZZ"}


def raw(spark, rows):
    schema = ", ".join(["id int"] + [f"{c} string" for c in TEXT_COLUMNS] + ["reported_at timestamp_ntz"])
    return spark.createDataFrame(rows, schema)


def leg(i, **kw):
    base = dict(flight_date="2024-03-05", carrier="Q7", flight_number="12", tail_number="T1", origin="AAA", dest="BBB",
                origin_city="Town, ST", dep_delay="-5", arr_delay="7", distance="1234.00", cancelled="0",
                cancellation_code=None, delay_codes="[]")
    base.update(kw)
    return (i, *[base[c] for c in TEXT_COLUMNS], dt.datetime(2024, 3, 6, 1, 2, 3))


def test_values_convert_by_the_text_rules(spark, monthly_spec):
    rows = [
        leg(1, flight_date=" 2024-03-05 ", arr_delay="", carrier="q7"),
        leg(2, flight_date="2024/03/05"),
        leg(3, flight_number="12A"),
        leg(4, dep_delay="12.5"),
        leg(5, dep_delay="n/a"),
        leg(6, cancelled="1.00"),
        leg(7, origin="ABCD"),
        leg(8, flight_number="70000"),
        leg(9, distance="1.005"),
        leg(10, delay_codes="['WX',NULL]", cancellation_code=""),
    ]
    cast = C.cast_to_target(raw(spark, rows), monthly_spec, keep=("id",))
    got = {r.id: r for r in cast.collect()}
    assert got[1].flight_date == dt.date(2024, 3, 5) and got[1].arr_delay is None and got[1].carrier == "q7"
    assert got[1].bad_columns == []
    assert got[2].bad_columns == ["flight_date"]
    assert got[3].bad_columns == ["flight_number"]
    assert got[4].bad_columns == ["dep_delay"] and got[5].bad_columns == ["dep_delay"]
    assert got[6].bad_columns == ["cancelled"]
    assert got[7].bad_columns == ["origin"]
    assert got[8].bad_columns == ["flight_number"]
    assert got[9].bad_columns == ["distance"]
    assert got[10].delay_codes == ["WX", None] and got[10].cancellation_code == "" and got[10].bad_columns == []


def test_integers_of_up_to_64_bits_convert_exactly_without_decimals(spark, monthly_spec):
    texts = {"65535": 65535, "65536": None, "+12": 12, "-0": 0, "-1": None, "0" * 40 + "7": 7, "9" * 19: None, "9" * 45: None, "1e3": None, "+": None}
    cast = C.cast_to_target(raw(spark, [leg(i, flight_number=t) for i, t in enumerate(texts)]), monthly_spec, keep=("id",))
    got = cast.select("id", "flight_number", C.BAD_COLUMNS).orderBy("id").collect()
    assert [r.flight_number for r in got] == list(texts.values())
    assert all((r.flight_number is None) == (r.bad_columns == ["flight_number"]) for r in got)
    assert "decimal(38,0)" not in cast._jdf.queryExecution().optimizedPlan().toString()


def test_nulls_defaults_zeros_and_omitted_columns(spark, monthly_spec):
    rows = [leg(1, flight_date=None, carrier=None, tail_number=None, dep_delay=None, arr_delay=None, distance=None,
                origin_city=None, delay_codes=None, cancelled=None)]
    out = C.conform(raw(spark, rows).drop("id"), monthly_spec, DEFAULTS).rows.first()
    assert out.flight_date == dt.date(1970, 1, 1)
    assert out.carrier == ""
    assert out.tail_number == "UNKNOWN"
    assert out.dep_delay == 0 and out.arr_delay is None
    assert out.distance == Decimal("1.00")
    assert out.origin_city == "none, given"
    assert out.delay_codes == ["NONE"]
    assert out.cancelled == 0
    assert out.flight_year == 1970 and out.route == "AAA-BBB" and out.load_note == "bulk"


def test_bad_rows_are_dropped_and_quarantined(spark, monthly_spec):
    df = raw(spark, [leg(1), leg(2, flight_number="12A"), leg(2, flight_number="12A")])
    result = C.conform(df, monthly_spec, DEFAULTS, keep=("id",))
    assert [r.id for r in result.rows.collect()] == [1]
    assert sorted((r.id, tuple(r.bad_columns)) for r in result.quarantine.collect()) == [(2, ("flight_number",))] * 2


def test_fail_mode_fails_the_job(spark, monthly_spec):
    df = raw(spark, [leg(1), leg(2, flight_date="2024/01/01")]).drop("id")
    rows = C.conform(df, monthly_spec, None, on_error="fail").rows
    with pytest.raises(Exception, match="do not convert"):
        rows.collect()


def test_unknown_or_differently_cased_names_fail_before_any_task(spark, monthly_spec):
    df = raw(spark, [leg(1)])
    with pytest.raises(C.UnknownColumnError, match="id"):
        C.project_by_name(df, monthly_spec)
    renamed = df.drop("id").withColumnRenamed("carrier", "Carrier")
    with pytest.raises(C.UnknownColumnError, match="Carrier"):
        C.conform(renamed, monthly_spec)


def test_checks_report_and_guard(spark):
    df = spark.createDataFrame([(1, 5), (2, 2000), (3, None), (4, 3000)], "leg_id int, v int")
    checks = ["v IS NULL OR v < 1800", "v > 0"]
    report = {r.check_text: (r.violations, r.first_id) for r in C.check_report(df, checks, "leg_id").collect()}
    assert report == {"v IS NULL OR v < 1800": (2, 2), "v > 0": (0, None)}
    with pytest.raises(Exception, match="breaks check"):
        C.enforce_checks(df, checks).collect()
    assert C.enforce_checks(df, checks, mode="drop").count() == 2


def test_expiry_keeps_rows_later_than_the_clock(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 5, 31)), (2, dt.datetime(2024, 5, 31, 0, 0, 1)), (3, None)], "id int, reported_at timestamp_ntz"
    )
    kept = C.expire_rows(df, "reported_at + INTERVAL 30 DAYS", "2024-06-30 00:00:00")
    assert sorted(r.id for r in kept.collect()) == [2, 3]
    assert kept.where(F.col("id") == 1).count() == 0
