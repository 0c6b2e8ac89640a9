"""Reports over a made-up listing of the upload area."""

import datetime as dt

import pytest

from stowage.operators import staging as S

ROOT = "/staging/build/flights"
T0 = dt.datetime(2024, 6, 1)


def listing(spark):
    # Made-up listing: finished parts, retries, leftovers, a detached entry and a repeated row.
    rows = [
        (f"{ROOT}/t1/aaa__202401_1_1_0.zip", 10, T0),
        (f"{ROOT}/t1/bbb__202401_1_1_0.zip", 20, T0),
        (f"{ROOT}/t1/bbb__202401_2_2_0.zip", 2_147_483_647, T0),
        (f"{ROOT}/t1/bbb__202401_2_2_0.zip", 2_147_483_647, T0),
        (f"{ROOT}/t1/ccc__202402_3_3_0.zip", 0, T0),
        (f"{ROOT}/t1/tmp/ddd__202402_4_4_0.zip", 5, T0),
        (f"{ROOT}/t1/.eee__202402_5_5_0.zip.crc", 5, T0),
        (f"{ROOT}/t1/fff__202402_6_6_0.zip._COPYING_", 5, dt.datetime(2024, 6, 30, 12)),
        (f"{ROOT}/t1/ggg__detached.zip", 5, T0),
        (f"{ROOT}/t1/hhh_202402_7_7_0.zip", 5, T0),
        (f"{ROOT}/t2/iii__all_1_1_0.zip", 7, T0),
    ]
    return spark.createDataFrame(rows, "path string, length bigint, modification_time timestamp_ntz")


def test_finished_parts_and_manifest(spark):
    parts = {r.path for r in S.finished_parts(listing(spark), ROOT).collect()}
    assert parts == {
        f"{ROOT}/t1/aaa__202401_1_1_0.zip",
        f"{ROOT}/t1/bbb__202401_1_1_0.zip",
        f"{ROOT}/t1/bbb__202401_2_2_0.zip",
        f"{ROOT}/t1/ccc__202402_3_3_0.zip",
        f"{ROOT}/t2/iii__all_1_1_0.zip",
    }
    manifest = {(r.table_name, r.partition_id): (r.parts, r.attempts, r.total_bytes) for r in S.part_manifest(listing(spark), ROOT).collect()}
    assert manifest == {("t1", "202401"): (3, 2, 30 + 2_147_483_647), ("t1", "202402"): (1, 1, 0), ("t2", "all"): (1, 1, 7)}


def test_size_limit_orphans_retries_candidates(spark):
    df = listing(spark)
    assert [r.path for r in S.oversize_parts(df, ROOT).collect()] == [f"{ROOT}/t1/bbb__202401_2_2_0.zip"]
    orphans = {r.path.rsplit("/", 1)[-1]: r.reason for r in S.orphan_files(df, "2024-07-01 00:00:00").collect()}
    assert orphans == {"ddd__202402_4_4_0.zip": "in_flight", ".eee__202402_5_5_0.zip.crc": "checksum"}
    retried = [(r.part_name, r.prefixes) for r in S.retried_parts(df, ROOT).collect()]
    assert retried == [("202401_1_1_0", ["aaa", "bbb"])]
    candidates = [(r.partition_id, r.parts, r.small_parts) for r in S.compaction_candidates(df, ROOT).collect()]
    assert candidates == [("202401", 3, 2)]


def test_volume_placement_is_stable(spark):
    tables = spark.createDataFrame([("t1", ["/v0/", "/v1/", "/v2/"])], "table_name string, data_paths array<string>")
    first = {r.path: r.volume for r in S.place_parts(listing(spark), ROOT, tables).collect()}
    again = {r.path: r.volume for r in S.place_parts(listing(spark), ROOT, tables).collect()}
    assert first == again and len(first) == 4
    import hashlib

    for path, volume in first.items():
        part = path.rsplit("__", 1)[1][: -len(".zip")]
        index = int(hashlib.md5(part.encode()).hexdigest()[:8], 16) % 3
        assert volume == f"/v{index}/"


def test_every_oversize_file_is_named(spark):
    rows = [(f"{ROOT}/t1/p{i:02}__202401_{i}_{i}_0.zip", 2_147_483_647, T0) for i in range(21)]
    with pytest.raises(ValueError) as refused:
        S.check_part_sizes(spark.createDataFrame(rows, "path string, length bigint, modification_time timestamp_ntz"), ROOT)
    assert all(path in str(refused.value) for path, _, _ in rows)
