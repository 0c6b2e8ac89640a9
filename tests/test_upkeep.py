"""Maintenance of small made-up live tables, killed between any two steps and repeated."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from stowage.functions.fingerprint import rows_fingerprint
from stowage.loading import LiveTarget, LoadCountError, load_rows
from stowage.operators.audit import reconcile
from stowage.operators.conform import spec_from_schema
from stowage.operators.layout import PARTITION_ID, lay_out, partition_rows
from stowage.operators.ranges import lay_out_in_ranges
from stowage.plans.loads import file_ranges
from stowage.session import Files, new_database
from stowage.sinks import parts as P
from stowage.sinks import upkeep as U
from stowage.sinks.swaps import Swaps
from stowage.spec import TableSpec

SCHEMA = "id int, day date, note string"


class Killed(BaseException):
    """Made up for the test: the end of the job's process."""


def a_target(spark, scratch) -> LiveTarget:
    base = spec_from_schema("t", spark.createDataFrame([], SCHEMA).schema)
    spec = TableSpec(name="t", columns=base.columns, partition_by="date_format(day, 'yyyyMM')", order_by=("id",))
    table = P.create_live_table(spark, f"{new_database(spark, scratch)}.t", spec, f"{scratch}/live")
    return LiveTarget(spec, table, f"{scratch}/staging", f"{scratch}/quarantine")


def rows(spark, *values):
    return spark.createDataFrame([(i, dt.date(2024, m, 1), n) for i, m, n in values], SCHEMA)


def attach(spark, target, load_id, *values):
    P.publish(lay_out(rows(spark, *values), target.spec), target.staging, load_id)
    P.attach_load(spark, target.table, target.staging, load_id)


def live(spark, target):
    return sorted((r.id, r.day.month, r.note) for r in spark.table(target.table).collect())


def jobs(spark, target):
    """Each job under a fixed name, and the rows live after it if rows 1 to 5 were before."""
    where = (spark, target.table, target.spec, target.staging)
    corrections = partition_rows(rows(spark, (1, 1, "z new"), (9, 3, "c")), target.spec)
    return {
        "compaction": (lambda: U.compact_fragmented(*where, "job"), lambda r: r),
        "small loads": (lambda: U.merge_small_loads(*where, "job"), lambda r: r),
        "corrections": (
            lambda: U.replace_corrected(*where, "job", corrections, ["id"], "note"),
            lambda r: [x for x in r if x[0] != 1] + [(1, 1, "z new"), (9, 3, "c")],
        ),
        "copies": (lambda: U.remove_copies(*where, "job", "id"), lambda r: [x for x in r if x[0] != 4]),
    }


@pytest.mark.parametrize("name", ["compaction", "small loads", "corrections", "copies"])
def test_a_job_killed_at_any_step_leaves_each_row_once(spark, scratch, monkeypatch, name):
    """Every change to the catalog or to the journal is where the job dies once; a load comes in before the next run."""
    step, alive = 0, False
    while not alive:
        target = a_target(spark, f"{scratch}/{step}")
        before = [(1, 1, "a"), (2, 2, "b"), (3, 1, None), (4, 1, None), (5, 2, "c")]
        attach(spark, target, "l1", *before[:3])
        attach(spark, target, "l2", *before[3:])
        job, after = jobs(spark, target)[name]
        left = [step]

        def dying(call, left=left):
            def wrapped(*args):
                if not left[0]:
                    raise Killed
                left[0] -= 1
                return call(*args)

            return wrapped

        with monkeypatch.context() as patched:
            for module, function in ((P, "add_parts"), (P, "drop_parts"), (Files, "write_text")):
                patched.setattr(module, function, dying(getattr(module, function)))
            try:
                job()
                alive = True
            except Killed:
                pass
        attach(spark, target, "l3", (7, 1, "late"))
        job()
        assert live(spark, target) == sorted([*after(before), (7, 1, "late")])
        assert Swaps(spark, target.table, target.staging).recover() == []
        step += 1
    assert step > 5


def test_compaction_under_a_used_name_keeps_later_loads(spark, scratch):
    target = a_target(spark, scratch)
    where = (spark, target.table, target.spec, target.staging)
    attach(spark, target, "l1", (1, 1, "a"))
    attach(spark, target, "l2", (2, 1, "b"))
    U.compact_fragmented(*where, "c")
    attach(spark, target, "l3", (3, 1, "c"))
    report = U.compact_fragmented(*where, "c").collect()
    assert live(spark, target) == [(1, 1, "a"), (2, 1, "b"), (3, 1, "c")]
    assert [(r.files_before, r.files_after, r.row_count) for r in report] == [(2, 1, 3)]
    unused = Swaps(spark, target.table, target.staging).unused_folders()
    read = {r[0] for r in spark.table(target.table).select("_metadata.file_path").distinct().collect()}
    assert len(unused) == 4 and not any(folder in file for folder in unused for file in read)


def test_tiers_bound_files_and_rewrites():
    parts, rewrites = {}, {}
    for n in range(1, 400):
        parts["l", str(n)], rewrites["l", str(n)] = 1, 0
        if tier := U.smallest_tier(parts):
            parts["m", str(n)] = sum(parts.pop(p) for p in tier)
            rewrites["m", str(n)] = 1 + max(rewrites.pop(p) for p in tier)
        assert sum(parts.values()) == n and len(parts) <= 2 + math.log2(n) and max(rewrites.values()) <= math.log2(n)


def test_a_load_id_stands_for_its_rows(spark, scratch):
    spec = a_target(spark, scratch).spec
    first = rows(spark, (1, 1, None), (2, 1, "b"), (2, 1, "b"))
    assert P.build_parts(first, spec, scratch, "x").written
    assert not P.build_parts(first.orderBy(F.desc("id")).repartition(3), spec, scratch, "x").written
    for other in (first.limit(2), first.union(first.limit(1)), rows(spark, (1, 1, ""), (2, 1, "b"), (2, 1, "b"))):
        with pytest.raises(P.LoadIdUsedError):
            P.build_parts(other, spec, scratch, "x")
    # A job killed before it kept the fingerprint leaves a load whose rows still tell.
    Files(spark).remove_file(f"{P.load_path(scratch, 'x')}/{P.FINGERPRINT}")
    assert not P.build_parts(first, spec, scratch, "x").written
    with pytest.raises(P.LoadIdUsedError):
        P.build_parts(first.limit(1), spec, scratch, "x")


def test_fingerprints_see_moved_nulls_and_elements(spark):
    schema = "a string, b string, c array<string>, d array<string>"
    tables = [
        [("x", None, [], ["p"])], [(None, "x", [], ["p"])], [("x", None, ["p"], [])], [("x", None, None, ["p"])], [("x", None, [], [None, "p"])],
        [("x", None, [], ["p"])] * 2, [("x ", None, [], ["p"])], [("x", None, [], ["p", None])], [],
    ]
    found = [df.select(rows_fingerprint(df)).head()[0] for df in (spark.createDataFrame(t, schema) for t in tables)]
    assert len(set(found)) == len(tables)


def test_a_load_with_the_right_count_and_a_changed_value_is_refused(spark, scratch, monkeypatch):
    target = a_target(spark, scratch)
    good = rows(spark, (1, 1, "a"), (2, 2, "b"))
    build = P.build_parts

    def damaging(df, *args, **kwargs):
        return build(df.replace("b", "B", ["note"]), *args, **kwargs)

    monkeypatch.setattr(P, "build_parts", damaging)
    with pytest.raises(LoadCountError):
        load_rows(spark, target, "bad", good)
    assert live(spark, target) == []
    monkeypatch.undo()
    load_rows(spark, target, "good", good)
    assert live(spark, target) == [(1, 1, "a"), (2, 2, "b")]


def test_reconciling_counts_each_row_as_often_as_it_occurs(spark, scratch):
    target = a_target(spark, scratch)
    source = partition_rows(rows(spark, (1, 1, "a"), (1, 1, "a"), (2, 1, None), (3, 2, "c"), (4, 3, "d")), target.spec)
    there = partition_rows(rows(spark, (1, 1, "a"), (2, 1, ""), (2, 1, None), (3, 2, "c"), (5, 4, "e"), (5, 4, "e")), target.spec)
    found = reconcile(source, there, ["id", "day", "note"], f"{scratch}/differences")
    assert sorted(tuple(r) for r in found.collect()) == [
        ("202401", 3, 3, 1, 1, False), ("202402", 1, 1, 0, 0, True), ("202403", 1, 0, 1, 0, False), ("202404", 0, 2, 0, 2, False),
    ]
    differing = spark.read.parquet(f"{scratch}/differences").select("id", "note", "surplus").collect()
    assert sorted((r.id, r.note or "", r.surplus) for r in differing) == [(1, "a", 1), (2, "", -1), (4, "d", 1), (5, "e", -2)]


def test_a_lookup_by_key_needs_one_file_of_a_hot_partition(spark, scratch):
    target = a_target(spark, scratch)
    r = random.Random(4)
    values = [(r.choice([5, r.randrange(3000)]), 1, None) for _ in range(4000)] + [(None, 2, "a"), (3, 2, "b"), (3, 2, "c")]
    laid_out = lay_out_in_ranges(partition_rows(rows(spark, *values), target.spec), ["id"], ranges=6, sampled=1000)
    P.publish(laid_out, target.staging, "r", max_rows_per_file=0)
    P.attach_load(spark, target.table, target.staging, "r")
    table = spark.table(target.table)
    files = [f for f in file_ranges(table, ["id"]).orderBy("file_no").collect() if f[PARTITION_ID] == "202401"]
    assert 3 <= len(files) <= 6 and all(a.last_id < b.first_id for a, b in zip(files, files[1:], strict=False))
    assert all(f.row_count < 4000 / 5 for f in files if not f.first_id <= 5 <= f.last_id)
    for key in (5, 2000):
        assert table.where((F.col(PARTITION_ID) == "202401") & (F.col("id") == key)).select("_metadata.file_path").distinct().count() <= 1
    assert table.where(f"{PARTITION_ID} = '202402'").count() == 3
