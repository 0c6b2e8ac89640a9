"""Load jobs over small made-up files and rows: headers, ledgers, replacement, copies, volumes and rollback."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stowage.loading import FILE, FileLedger, LiveTarget, UnconvertibleRowsError, drop_files, load_drop_files, load_into_table
from stowage.operators.conform import conform, conform_once, spec_from_schema
from stowage.operators.layout import PARTITION_ID, lay_out, partition_rows
from stowage.plans.drops import load_new_lines
from stowage.plans.loads import TargetLoad
from stowage.session import Files, new_database
from stowage.sinks import parts as P
from stowage.sinks import upkeep as U
from stowage.spec import TableSpec, definition_of

SCHEMA = "id int, day date, note string"


def a_target(spark, scratch) -> LiveTarget:
    base = spec_from_schema("t", spark.createDataFrame([], SCHEMA).schema)
    spec = TableSpec(name="t", columns=base.columns, partition_by="date_format(day, 'yyyyMM')", order_by=("id",))
    table = P.create_live_table(spark, f"{new_database(spark, scratch)}.t", spec, f"{scratch}/live")
    return LiveTarget(spec, table, f"{scratch}/staging", f"{scratch}/quarantine")


def write_file(spark, folder, header, *lines):
    spark.createDataFrame([("\n".join([header, *lines]),)], "value string").coalesce(1).write.mode("append").text(folder)


def rows(spark, *values):
    return partition_rows(spark.createDataFrame([(i, dt.date(2024, m, 1), n) for i, m, n in values], SCHEMA), a_spec())


def a_spec():
    return TableSpec(name="t", columns=(), partition_by="date_format(day, 'yyyyMM')")


def live(spark, target):
    return sorted(tuple(r) for r in spark.table(target.table).select("id", F.month("day"), "note").collect())


def test_one_conversion_gives_the_same_rows_and_refusals_as_two(spark, scratch):
    spec = a_target(spark, scratch).spec
    raw = spark.createDataFrame([("1", "2024-01-01", "a"), ("x", "2024-01-02", None), (None, "no day", "c")], "id string, day string, note string")
    once, twice = conform_once(raw, spec, {"note": "none"}), conform(raw, spec, {"note": "none"})
    assert once.rows.collect() == twice.rows.collect() and once.rows.count() == 1
    assert once.quarantine.collect() == twice.quarantine.collect() and once.quarantine.count() == 2
    once.release()


def test_files_load_by_their_own_headers_and_only_once(spark, scratch):
    target = a_target(spark, scratch)
    inbox = f"{scratch}/in+box 100%"
    write_file(spark, inbox, "note,day,id", '"a, ""b""",2024-01-05,1', "c,2024-02-05,no number")
    write_file(spark, inbox, "id,Day", "7,2024-01-01")
    ledger = FileLedger(spark, f"{scratch}/ledger")

    def load(load_id, files):
        return load_drop_files(spark, target, load_id, files, f"{scratch}/reports", count_nulls=("note",))

    assert ledger.load_new(drop_files(spark, inbox, "*.txt"), load) == ["files-1"]
    got = sorted((r.status, r.unknown_names, r.loaded_rows, r.quarantined_rows, r.null_note) for r in ledger.entries().collect())
    assert got == [("loaded", [], 1, 1, 0), ("refused", ["Day"], 0, 0, 0)]
    assert ledger.load_new(drop_files(spark, inbox, "*.txt"), load) == []
    write_file(spark, inbox, "day,id", "2024-03-01,3")

    # Made up for the test: the job dies once the rows are live, before the ledger has the file.
    def dying(load_id, files):
        load(load_id, files).count()
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        ledger.load_new(drop_files(spark, inbox, "*.txt"), dying)
    write_file(spark, inbox, "day,id", "2024-03-02,4")
    assert ledger.load_new(drop_files(spark, inbox, "*.txt"), load) == ["files-2", "files-3"]
    assert live(spark, target) == [(1, 1, 'a, "b"'), (3, 3, None), (4, 3, None)]


def test_a_second_call_loads_only_the_new_file(spark, data_dir, scratch):
    load = TargetLoad(spark, f"{data_dir}/sf0.001", "ledger_test")
    ledger = FileLedger(spark, f"{scratch}/ledger")
    columns = "source_file string, line_no bigint, flight_number string"
    old = spark.createDataFrame([("a", 2, "1"), ("a", 2, "1"), ("a", 3, "x")], columns)
    new = spark.createDataFrame([("b", 2, "5")], columns)
    first = load_new_lines(load, ledger, old, {}).drop("load_id").collect()
    assert [tuple(r) for r in first] == [("a", 2, 1, 1, 2)]
    both = load_new_lines(load, ledger, old.unionByName(new), {}).drop("load_id").collect()
    assert sorted(tuple(r) for r in both) == [("a", 2, 1, 1, 2), ("b", 1, 1, 0, 1)]
    assert sorted(r[0] for r in load.live().select("flight_number").collect()) == [1, 5]


def test_corrected_partitions_replace_the_old_ones(spark, scratch):
    target = a_target(spark, scratch)
    for load_id, found in (("a", rows(spark, (1, 1, "old"), (2, 2, "kept"))), ("b", rows(spark, (3, 1, "other")))):
        P.publish(lay_out(found, target.spec), target.staging, load_id)
        P.attach_load(spark, target.table, target.staging, load_id)
    corrections = rows(spark, (1, 1, "zz new"), (9, 3, "new month"))
    for _ in range(2):
        replaced = U.replace_corrected(spark, target.table, target.spec, target.staging, "c1", corrections, ["id"], "note")
        assert replaced == ["202401", "202403"]
        assert live(spark, target) == [(1, 1, "zz new"), (2, 2, "kept"), (3, 1, "other"), (9, 3, "new month")]


def test_copies_are_removed_once_and_other_partitions_stay(spark, scratch):
    target = a_target(spark, scratch)
    found = {"a": [(1, 1, None), (2, 1, "x"), (3, 2, "x")], "b": [(4, 1, None), (5, 1, "x "), (6, 1, None)]}
    for load_id, values in found.items():
        P.publish(lay_out(rows(spark, *values), target.spec), target.staging, load_id)
        P.attach_load(spark, target.table, target.staging, load_id)
    untouched = spark.table(target.table).where(F.col(PARTITION_ID) == "202402").select("_metadata.file_path").first()[0]
    removed = U.remove_copies(spark, target.table, target.spec, target.staging, "r1", "id")
    assert sorted(tuple(r) for r in removed.collect()) == [(4, "b", "202401", 1), (6, "b", "202401", 1)]
    assert U.remove_copies(spark, target.table, target.spec, target.staging, "r2", "id").count() == 0
    assert live(spark, target) == [(1, 1, None), (2, 1, "x"), (3, 2, "x"), (5, 1, "x ")]
    assert spark.table(target.table).where(F.col(PARTITION_ID) == "202402").select("_metadata.file_path").first()[0] == untouched


def test_parts_move_to_their_volume_and_stay_there(spark, scratch):
    target = a_target(spark, scratch)
    P.publish(lay_out(rows(spark, *[(i, 1 + i % 6, "n") for i in range(12)]), target.spec), target.staging, "v1")
    volumes = [f"{scratch}/volume-{n}" for n in range(3)]
    first = P.attach_on_volumes(spark, target.table, target.staging, ["v1"], volumes)
    assert len(first) == 6 and len({n for _, _, n in first}) > 1
    assert sorted(P.attach_on_volumes(spark, target.table, target.staging, ["v1"], volumes)) == sorted(first)
    assert spark.table(target.table).count() == 12
    for _, partition, n in first:
        assert Files(spark).exists(f"{volumes[n]}/load_id=v1/{PARTITION_ID}={partition}")


def test_a_file_at_the_size_limit_refuses_the_load(spark, scratch):
    target = a_target(spark, scratch)
    P.publish(lay_out(rows(spark, (1, 1, "a"), (2, 2, "b")), target.spec), target.staging, "big")
    with pytest.raises(ValueError, match="202401.*202402"):
        P.refuse_oversize_files(spark, P.load_path(target.staging, "big"), limit=100)


def test_a_write_that_fails_after_files_were_written_leaves_none(spark, scratch):
    target = a_target(spark, scratch)
    folder = P.load_path(target.staging, "bad").removeprefix("file:")

    # Made up for the test: the task fails at its last rows, as soon as files of the earlier ones are there.
    def fail_late(batches):
        import time
        from pathlib import Path

        for batch in batches:
            if batch["id"].max() >= 180:
                for _ in range(300):
                    written = [f for f in Path(folder).rglob("*.parquet") if f.stat().st_size]
                    if written:
                        break
                    time.sleep(0.1)
                raise ValueError(f"boom after {len(written)} files")
            yield batch

    values = [(i, dt.date(2024, 1 + i // 50, 1), "n" * 20_000) for i in range(200)]
    many = spark.createDataFrame(values, SCHEMA).coalesce(1).sortWithinPartitions("id")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "10")
    try:
        with pytest.raises(Exception, match="boom after [1-9]"):
            P.publish(many.mapInPandas(fail_late, many.schema), target.staging, "bad", max_rows_per_file=10, partitioned=False)
    finally:
        spark.conf.set(setting, usual)
    assert not Files(spark).exists(P.load_path(target.staging, "bad"))


def test_a_table_name_is_enough_to_load(spark, scratch):
    made = a_target(spark, scratch)
    assert definition_of(spark, made.table) == made.spec
    feed = spark.createDataFrame([("2", "2024-01-01", "it's"), ("1", "2024-02-01", None)], "id string, day string, other string")
    for _ in range(2):
        load_into_table(spark, made.table, feed, "a", scratch)
    assert live(spark, made) == [(1, 2, None), (2, 1, None)]
    assert {p for _, p in P.live_parts(spark, made.table)} == {"202401", "202402"}
    with pytest.raises(UnconvertibleRowsError):
        load_into_table(spark, made.table, feed.withColumn("id", F.lit("x")), "b", scratch)
    assert len(live(spark, made)) == 2


def test_many_folders_are_listed_in_few_tasks(spark, tmp_path):
    for n in range(100):
        (tmp_path / f"day={n}").mkdir()
        (tmp_path / f"day={n}" / "drop.csv").write_text("carrier\nAA\n")
    context = spark.sparkContext
    context.setJobGroup("listing", "list the drops")
    try:
        assert drop_files(spark, str(tmp_path)).count() == 100
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(i) for job in tracker.getJobIdsForGroup("listing") for i in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages if s) <= 4 * context.defaultParallelism
