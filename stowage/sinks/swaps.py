"""Exchanging the files behind a live table's rows, so that a killed job can be finished.

Maintenance writes new files for some parts of a live table and then puts them
in the place of the old ones.  The catalog cannot exchange several parts in one
step, so every exchange is written down first, in ``<root>/swaps``:

* ``<load id>.intent``: which parts the new load is to replace, before its files are written;
* ``<load id>.end``: that the exchange is over, or was given up before anything changed.

A job that finds an intent without an end finishes it if the new files are
complete, and gives it up if they are not: until then the old parts are
untouched.  Each run writes under a load id of its own, so using a name again
never takes old files for new ones.  Maintenance jobs of one table run one at a
time; loads may be attached to it meanwhile and are left alone.

Replaced files stay where they are and are listed by ``unused_folders``: what
removes them is the storage's own retention, never a job that did not write them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession

from stowage.session import Files
from stowage.sinks import parts as P

Part = tuple[str, str]  # load id, partition id


class Swaps:
    """The exchanges of one live table whose loads lie under ``root``.

    ``log`` is told of each step before the next one begins: ``begun``,
    ``written``, ``removed`` and ``placed`` with the partition, and ``ended``.
    """

    def __init__(self, spark: SparkSession, table: str, root: str, log: Callable[..., None] | None = None):
        self.spark, self.table, self.root = spark, table, root.rstrip("/")
        self.files = Files(spark)
        self.folder = f"{self.root}/swaps"
        self.log = log or (lambda *step: None)

    def _named(self, ending: str) -> set[str]:
        return {name.removesuffix(ending) for name, _, _ in self.files.list(self.folder) if name.endswith(ending)}

    def intent(self, load_id: str) -> dict:
        """What was written down for a maintenance load; empty for any other load."""
        path = f"{self.folder}/{load_id}.intent"
        return json.loads(self.files.read_text(path)) if self.files.exists(path) else {}

    def recover(self) -> list[str]:
        """Finish or give up every exchange that a killed job left open; returns the load ids of those finished."""
        finished = []
        for load_id in sorted(self._named(".intent") - self._named(".end")):
            if P.is_complete(self.spark, self.root, load_id):
                self._exchange(load_id, [tuple(p) for p in self.intent(load_id)["replaced"]])
                finished.append(load_id)
            else:
                self.files.write_text(f"{self.folder}/{load_id}.end", "given up")
        return finished

    def replace(self, name: str, replaced: Iterable[Part], write: Callable[[str], object], **facts) -> str:
        """Put a new load in the place of the ``replaced`` parts; returns its load id.

        ``write`` gets the load id and publishes the load.  Rows of a replaced
        part that it leaves out are gone from the table.  ``facts`` are kept
        with the intent.
        """
        replaced = sorted(set(replaced))
        load_id = self._free_id(name)
        self.files.write_text(f"{self.folder}/{load_id}.intent", json.dumps({"replaced": replaced, **facts}))
        self.log("begun", load_id)
        write(load_id)
        self.log("written", load_id)
        self._exchange(load_id, replaced)
        return load_id

    def _free_id(self, name: str) -> str:
        """An id that neither a load nor an intent has had."""
        used, n, load_id = self._named(".intent"), 1, name
        while load_id in used or self.files.exists(P.load_path(self.root, load_id)):
            n += 1
            load_id = f"{name}-{n}"
        return load_id

    def _exchange(self, load_id: str, replaced: list[Part]) -> None:
        """One partition after the other: readers may miss its rows for a moment, but never see them twice."""
        new = dict(P.load_partitions(self.spark, self.root, load_id))
        for partition in sorted({p for _, p in replaced} | set(new)):
            P.drop_parts(self.spark, self.table, [(i, p) for i, p in replaced if p == partition])
            self.log("removed", partition)
            if partition in new:
                P.add_parts(self.spark, self.table, [(load_id, partition, new[partition])])
            self.log("placed", partition)
        self.files.write_text(f"{self.folder}/{load_id}.end", "finished")
        self.log("ended", load_id)

    def unused_folders(self) -> list[str]:
        """Part folders under ``root`` that nothing will read again: replaced parts and what killed attempts left."""
        live = set(P.live_parts(self.spark, self.table))
        ended = self._named(".end")
        replaced = {tuple(p) for i in ended for p in self.intent(i)["replaced"]} - live
        found = []
        for base in P.load_roots(self.spark, self.root):
            for name, is_dir, _ in self.files.list(base):
                load_id = name.removeprefix(f"{P.LOAD_ID}=")
                if not is_dir or load_id == name:
                    continue
                passed_over = P.load_folder(self.spark, self.root, load_id) != f"{base}/{name}"
                for partition, path in P.partition_folders(self.spark, f"{base}/{name}"):
                    part = (load_id, partition)
                    if passed_over or part in replaced or load_id in ended and part not in live:
                        found.append(path)
        return sorted(found)
