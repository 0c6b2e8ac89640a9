"""Building, publishing, attaching and compacting parts of small made-up loads."""

import datetime as dt
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.operators.conform import spec_from_schema
from stowage.operators.layout import PARTITION_ID, lay_out, merge_replacing, merge_summing
from stowage.plans.loads import files_sorted
from stowage.session import Files, new_database
from stowage.sinks import parts as P
from stowage.sinks import upkeep as U
from stowage.sinks.swaps import Swaps
from stowage.spec import TableSpec

SCHEMA = "day date, carrier string, num int, v int"


def spec_for(spark):
    base = spec_from_schema("t", spark.createDataFrame([], SCHEMA).schema)
    return TableSpec(name="t", columns=base.columns, partition_by="date_format(day, 'yyyyMM')", order_by=("carrier", "day", "num"))


def data(n=200):
    out = [(dt.date(2024, 1 + i % 3, 1 + i % 28), ["b", "a", "B", "a "][i % 4], (7 * i) % 50, i) for i in range(n)]
    return out + out[:10]


def rows(spark, n=200):
    return spark.createDataFrame(data(n), SCHEMA)


def test_each_file_holds_one_partition_sorted_by_the_key(spark, scratch):
    spec = spec_for(spark)
    result = P.build_parts(rows(spark).repartition(5), spec, scratch, "l1")
    assert result.written and result.rows_written == 210
    back = P.read_load(spark, spec, scratch, "l1")
    per_file = back.groupBy(F.col("_metadata.file_path")).agg(F.countDistinct(PARTITION_ID).alias("n"))
    assert per_file.where("n > 1").count() == 0
    assert all(r.sorted for r in files_sorted(back, spec.order_by).collect())
    assert back.count() == 210
    manifest = {r.partition_id: r.row_count for r in P.part_manifest(spark, spec, scratch, "l1", "day").collect()}
    expected = Counter(d.strftime("%Y%m") for d, _, _, _ in data())
    assert manifest == dict(expected)


def test_a_repeated_load_id_is_skipped_and_a_new_one_is_not(spark, scratch):
    spec = spec_for(spark)
    df = rows(spark)
    assert P.build_parts(df, spec, scratch, "r1").written
    before = sorted(n for n, _, _ in Files(spark).list(P.load_path(scratch, "r1")))
    assert not P.build_parts(df, spec, scratch, "r1").written
    assert sorted(n for n, _, _ in Files(spark).list(P.load_path(scratch, "r1"))) == before
    assert P.build_parts(df, spec, scratch, "r2").written
    db = new_database(spark, scratch)
    table = P.create_live_table(spark, f"{db}.t", spec, f"{scratch}/live")
    for load_id in ("r1", "r2", "r1"):
        P.attach_load(spark, table, scratch, load_id)
    assert spark.table(table).count() == 2 * 210


def test_a_failed_write_leaves_no_files_and_other_loads_stand(spark, scratch):
    spec = spec_for(spark)
    P.build_parts(rows(spark), spec, scratch, "good")
    # Made up for the test: one row raises while the load is being written.
    failing = rows(spark).where(F.when(F.col("v") == 150, F.raise_error(F.lit("boom"))).otherwise(F.lit(True)))
    with pytest.raises(Exception, match="boom"):
        P.build_parts(failing, spec, scratch, "bad")
    assert not Files(spark).exists(P.load_path(scratch, "bad"))
    assert P.read_load(spark, spec, scratch, "good").count() == 210


def test_attach_refuses_a_load_without_its_marker(spark, scratch):
    spec = spec_for(spark)
    P.build_parts(rows(spark), spec, scratch, "m1")
    Files(spark).remove_file(f"{P.load_path(scratch, 'm1')}/{P.COMPLETE_MARKER}")
    db = new_database(spark, scratch)
    table = P.create_live_table(spark, f"{db}.t", spec, f"{scratch}/live")
    with pytest.raises(P.LoadNotPublishedError):
        P.attach_load(spark, table, scratch, "m1")
    assert spark.table(table).count() == 0
    # What looks like a killed attempt is passed over: the load is written again and attached once.
    expected = rows(spark).count()
    assert P.build_parts(rows(spark), spec, scratch, "m1").written
    assert not P.build_parts(rows(spark), spec, scratch, "m1").written
    P.attach_load(spark, table, scratch, "m1")
    P.attach_load(spark, table, scratch, "m1")
    assert spark.table(table).count() == expected


def test_many_loads_are_sorted_and_survive_a_killed_job(spark, scratch):
    spec = spec_for(spark)
    both = reduce(DataFrame.unionByName, [lay_out(rows(spark), spec).withColumn(P.LOAD_ID, F.lit(i)) for i in ("a", "b")])
    assert P.publish_many(both, scratch, order_by=spec.order_by) == ["a", "b"]
    Files(spark).remove_file(f"{P.load_path(scratch, 'b')}/{P.COMPLETE_MARKER}")
    assert P.publish_many(both, scratch, order_by=spec.order_by) == ["b"]
    for load in ("a", "b"):
        found = P.read_load(spark, spec, scratch, load)
        assert found.count() == rows(spark).count()
        assert all(r.sorted for r in files_sorted(found, spec.order_by).collect())


def test_compaction_reads_only_listed_parts_and_is_done_once(spark, scratch):
    spec = spec_for(spark)
    db = new_database(spark, scratch)
    table = P.create_live_table(spark, f"{db}.c", spec, f"{scratch}/live")
    for load in ("a", "b"):
        P.build_parts(rows(spark), spec, scratch, load)
        P.attach_load(spark, table, scratch, load)
    expected = spark.table(table).count()
    listed = [("a", p) for p, _ in P.load_partitions(spark, scratch, "a")]
    assert U.rows_of_parts(spark.table(table), listed).count() == rows(spark).count()
    first = U.compact_fragmented(spark, table, spec, scratch, "c1").collect()
    assert all(r.compacted and r.files_after == 1 for r in first)
    again = U.compact_fragmented(spark, table, spec, scratch, "c2").collect()
    assert not any(r.compacted for r in again)
    assert spark.table(table).count() == expected


def test_empty_input_gives_an_empty_load(spark, scratch):
    spec = spec_for(spark)
    P.build_parts(rows(spark).limit(0), spec, scratch, "e1")
    assert P.is_complete(spark, scratch, "e1")
    assert P.part_manifest(spark, spec, scratch, "e1", "day").count() == 0
    db = new_database(spark, scratch)
    table = P.create_live_table(spark, f"{db}.t", spec, f"{scratch}/live")
    assert P.attach_load(spark, table, scratch, "e1") == []


def test_compaction_keeps_every_row_in_one_sorted_file_per_partition(spark, scratch):
    spec = spec_for(spark)
    df = rows(spark)
    for i in range(3):
        P.build_parts(df.repartition(4), spec, scratch, f"c{i}")
    db = new_database(spark, scratch)
    table = P.create_live_table(spark, f"{db}.t", spec, f"{scratch}/live")
    P.attach_loads(spark, table, scratch, ["c0", "c1", "c2"])
    U.merge_parts(Swaps(spark, table, scratch), spec, "compacted", P.live_parts(spark, table))
    after = spark.table(table)
    assert after.count() == 3 * 210
    assert {r[0] for r in after.select(P.LOAD_ID).distinct().collect()} == {"compacted"}
    back = P.read_load(spark, spec, scratch, "compacted")
    files = back.groupBy(PARTITION_ID).agg(F.countDistinct(F.col("_metadata.file_path")).alias("n")).collect()
    assert all(r.n == 1 for r in files)
    assert all(r.sorted for r in files_sorted(back, spec.order_by).collect())


def test_merges_keep_latest_and_sum_measures(spark):
    df = spark.createDataFrame(
        [("k", 1, 10, "a"), ("k", 3, 20, "b"), ("k", 3, 30, "c"), ("j", 1, None, "d")], "key string, version int, tie int, note string"
    )
    kept = {r.key: (r.version, r.tie, r.note) for r in merge_replacing(df, ["key"], "version", ["tie"]).collect()}
    assert kept == {"k": (3, 30, "c"), "j": (1, None, "d")}
    sums = {r.key: r.tie for r in merge_summing(df, ["key"], ["tie"]).collect()}
    assert sums == {"k": 60, "j": None}


def test_layout_uses_one_exchange(spark):
    spec = spec_for(spark)
    plan = lay_out(rows(spark), spec)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_detach_removes_one_load_and_keeps_its_files(spark, scratch):
    spec = spec_for(spark)
    db = new_database(spark, scratch)
    table = P.create_live_table(spark, f"{db}.t", spec, f"{scratch}/live")
    for load_id in ("a", "b"):
        P.build_parts(rows(spark), spec, scratch, load_id)
        P.attach_load(spark, table, scratch, load_id)
    assert sorted(P.detach_load(spark, table, "b")) == ["202401", "202402", "202403"]
    assert spark.table(table).count() == 210
    assert P.is_complete(spark, scratch, "b")
    assert P.detach_load(spark, table, "b") == []


def test_fragmented_compaction_rewrites_only_partitions_with_many_files(spark, scratch):
    spec = spec_for(spark)
    df = rows(spark)
    P.build_parts(df.where("month(day) <= 2"), spec, scratch, "f0")
    P.build_parts(df.where("month(day) = 1"), spec, scratch, "f1")
    P.build_parts(df.where("month(day) = 3").coalesce(1), spec, scratch, "f2")
    db = new_database(spark, scratch)
    table = P.create_live_table(spark, f"{db}.t", spec, f"{scratch}/live")
    P.attach_loads(spark, table, scratch, ["f0", "f1", "f2"])
    files = F.col("_metadata.file_path")
    before = {
        r[0]: (r[1], set(r[2]), r[3])
        for r in spark.table(table).groupBy(PARTITION_ID).agg(F.countDistinct(files), F.collect_set(files), F.count(F.lit(1))).collect()
    }
    assert before["202401"][0] >= 2
    report = {r.partition_id: r for r in U.compact_fragmented(spark, table, spec, scratch, "fc").collect()}
    assert set(report) == set(before)
    after = {
        r[0]: set(r[1]) for r in spark.table(table).groupBy(PARTITION_ID).agg(F.collect_set(files)).collect()
    }
    for part, (n, paths, count) in before.items():
        got = report[part]
        assert got.files_before == n and got.row_count == count
        assert got.compacted == (n >= 2)
        if got.compacted:
            assert got.files_after == 1 and not (after[part] & paths)
        else:
            assert after[part] == paths
    assert spark.table(table).count() == sum(count for _, _, count in before.values())
