"""Parts that move between volumes, and archives larger than what a task may hold, all made up here."""

import tracemalloc
import zipfile

import pytest

from stowage.session import Files
from stowage.sinks import parts as P
from stowage.sinks import volumes as V
from stowage.sources import large_archives as L
from test_upkeep import a_target, attach, live


def test_a_drained_volume_is_no_longer_read(spark, scratch):
    target = a_target(spark, scratch)
    volumes = [f"{scratch}/disk {n}%" for n in range(3)]
    for load_id in "abcd":
        attach(spark, target, load_id, *[(i, 1 + i % 3, load_id) for i in range(9)])
    before = live(spark, target)
    P.drop_parts(spark, target.table, P.live_parts(spark, target.table))
    P.attach_on_volumes(spark, target.table, target.staging, "abcd", volumes)
    folders = {(i, p): f for i, p, f in V.part_folders(spark, target.table)}
    moves = V.drain_volume(spark, target.table, volumes, volumes[1], f"{scratch}/moved")
    assert moves and live(spark, target) == before
    after = {(i, p): f for i, p, f in V.part_folders(spark, target.table)}
    assert {part for part in folders if folders[part] != after[part]} == {(m.load_id, m.partition) for m in moves}
    assert not any("/disk 1%/" in f for f in after.values())
    assert V.drain_volume(spark, target.table, volumes, volumes[1], f"{scratch}/again") == []


def test_a_damaged_copy_is_written_again(spark, scratch):
    """What an earlier, killed run left under a file's final name does not count unless its checksum agrees."""
    target = a_target(spark, scratch)
    attach(spark, target, "a", (1, 1, "x"))
    (load_id, partition, folder), = V.part_folders(spark, target.table)
    name = next(n for n, _, _ in Files(spark).list(folder) if n.endswith(".parquet"))
    Files(spark).mkdirs(f"{scratch}/new")
    Files(spark).write_text(f"{scratch}/new/{name}", "half")
    for _ in range(2):
        (copied,) = V.copy_parts(spark, [V.Move(load_id, partition, folder, f"{scratch}/new")]).collect()
        assert Files(spark).stamp(copied.target)[0] == copied.length


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_records_are_the_same_however_they_are_cut(size):
    data = '1,"a\nb ""c""\n",2\n\n"",\nlast,"x\ny"'.encode()
    pieces = [data[i : i + size] for i in range(0, len(data), size)]
    assert list(L.record_splitter()(iter(pieces))) == [b'1,"a\nb ""c""\n",2', b"", b'"",', b'last,"x\ny"']
    with pytest.raises(ValueError):
        list(L.record_splitter()(iter([b'a,"b\n', b"c\n"])))


def archive(path, records, count, columns="`id` Int32\n`note` Nullable(String)\n"):
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("columns.txt", f"columns format version: 1\n2 columns:\n{columns}")
        z.writestr("count.txt", str(count))
        with z.open("data.csv", "w", force_zip64=True) as out:
            for record in records:
                out.write(record)


def test_archives_are_restored_whole_or_refused(spark, tmp_path):
    archive(tmp_path / "p__good.zip", [b'1,"a\nb"\n', b"2,\n"], 2)
    archive(tmp_path / "p__short.zip", [b"1,\n"], 2)
    archive(tmp_path / "p__text.zip", [b"1,\n", b'x,"y"\n'], 2)
    archive(tmp_path / "p__other.zip", [b"1,\n"], 1, columns="none")
    archive(tmp_path / "nameless.zip", [b"1,\n"], 1)
    whole = (tmp_path / "p__good.zip").read_bytes()
    (tmp_path / "p__cut.zip").write_bytes(whole[:-30])
    rows, refused = L.restore_large_archives(spark, str(tmp_path), str(tmp_path / "work"))
    assert sorted(tuple(r) for r in rows.select("prefix", "part_name", "id", "note").collect()) == [("p", "good", 1, "a\nb"), ("p", "good", 2, None)]
    found = {r.path.rsplit("/", 1)[1]: r.reason for r in refused.collect()}
    assert found == {
        "p__short.zip": "count_mismatch", "p__text.zip": "unreadable", "p__other.zip": "columns_mismatch",
        "nameless.zip": "bad_name", "p__cut.zip": "damaged",
    }


def test_many_small_archives_share_tasks(spark, tmp_path):
    for n in range(300):
        archive(tmp_path / f"p__{n}.zip", [b"%d,\n" % n], 1)
    spread = L._spread(L.list_archives(spark, str(tmp_path)))
    assert spread.rdd.getNumPartitions() == 4 * spark.sparkContext.defaultParallelism
    rows, refused = L.restore_large_archives(spark, str(tmp_path), str(tmp_path / "work"))
    assert sorted((r.part_name, r.id) for r in rows.collect()) == sorted((str(n), n) for n in range(300)) and refused.isEmpty()


def test_a_large_archive_is_never_held_whole(tmp_path):
    """200 MB of records pass through in a few pieces' room."""
    import pandas as pd

    record = b'7,"' + b"x" * 997 + b'"\n'
    archive(tmp_path / "p__big.zip", (record * 1000 for _ in range(200)), 200_000)
    check, read = L._readers()
    path = str(tmp_path / "p__big.zip")
    tracemalloc.start()
    (checked,) = check(iter([pd.DataFrame({"path": [path]})]))
    n = sum(len(batch) for batch in read(iter([pd.DataFrame({"path": [path]})])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert checked["row_count"][0] == n == 200_000 and checked["reason"][0] is None and peak < 60 << 20
