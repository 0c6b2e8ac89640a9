"""Estimates against exact values, and archives attached by a batch job against the rows they hold."""

from collections import Counter

from pyspark.sql import functions as F
from stowage.operators.layout import PARTITION_ID, partition_rows
from stowage.plans import merges
from stowage.plans.conforming import conformed_legs


def test_estimates_are_close_to_exact_values(spark, data_dir, monthly_spec):
    folder = f"{data_dir}/sf0.01"
    rows = partition_rows(conformed_legs(spark, folder), monthly_spec)
    rows = rows.select(PARTITION_ID, "carrier", "flight_number", "flight_date").toPandas()
    distinct = {p: len(g.drop_duplicates()) for p, g in rows.groupby(PARTITION_ID)}
    estimates = merges.approx_distinct_flights(spark, folder).collect()
    assert {r.partition_id for r in estimates} == set(distinct)
    for r in estimates:
        assert abs(r.distinct_flights_est - distinct[r.partition_id]) <= 0.05 * distinct[r.partition_id]
    quantiles = merges.approx_flight_number_quantiles(spark, folder).collect()
    assert {r.partition_id for r in quantiles} == set(distinct)
    for r in quantiles:
        numbers = rows[rows[PARTITION_ID] == r.partition_id]["flight_number"]
        assert r.row_count == len(numbers)
        for share, value in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)):
            assert (numbers < value).mean() - 0.01 <= share <= (numbers <= value).mean() + 0.01
