"""Micro-batch loads with exactly-once effect.

A stream is read with ``readStream`` and handed to ``foreachBatch``.  Each
batch is conformed, published as load ``<stream name>-<batch id>`` and
attached.  The checkpoint records which batches are done; a batch that is
replayed after a failure gets the same load id, so its publish is skipped
and its attach adds nothing.  Rows of one key may sit in several loads;
merging engines merge at read time or by compaction.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stowage.operators import conform as C
from stowage.sinks import parts as P
from stowage.sinks.csv import records
from stowage.spec import TableSpec


@dataclass
class BatchLoad:
    """What to do with each micro-batch: conform to ``spec`` and load into ``table``."""

    spec: TableSpec
    staging: str
    table: str
    name: str
    defaults: dict = field(default_factory=dict)
    quarantine_root: str | None = None
    keep: tuple = ()
    enforce_checks: bool = False
    expire_as_of: str | None = None

    def load_id(self, batch_id: int) -> str:
        return f"{self.name}-{batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        load_id = self.load_id(batch_id)
        conformed = C.conform_once(batch, self.spec, self.defaults, keep=self.keep)
        if self.quarantine_root:
            P.publish(conformed.quarantine, self.quarantine_root, load_id, partitioned=False)
        rows = conformed.rows
        if self.enforce_checks:
            rows = C.enforce_checks(rows, list(self.spec.checks), mode="fail")
        if self.expire_as_of:
            rows = C.expire_rows(rows, self.spec.ttl, self.expire_as_of)
        P.build_parts(rows, self.spec, self.staging, load_id)
        conformed.release()
        P.attach_load(spark, self.table, self.staging, load_id)


@dataclass
class BatchExport:
    """Write each micro-batch as load-dialect CSV text, published once per batch id."""

    root: str
    name: str
    columns: list | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        text = batch.select(records(batch, self.columns).alias("value"))
        P.publish(text, self.root, f"{self.name}-{batch_id}", codec="none", partitioned=False, fmt="text")


def run_stream(stream: DataFrame, handler, checkpoint: str, name: str) -> StreamingQuery:
    """Process everything available now through ``handler``, batch by batch, and wait for the end."""
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def stream_load(
    stream: DataFrame,
    spec: TableSpec,
    staging: str,
    table: str,
    checkpoint: str,
    name: str,
    defaults: dict | None = None,
    quarantine_root: str | None = None,
) -> StreamingQuery:
    """Conform, publish and attach every micro-batch of ``stream`` as load ``<name>-<batch id>``."""
    handler = BatchLoad(spec, staging, table, name, defaults or {}, quarantine_root)
    return run_stream(stream, handler, checkpoint, name)


def complete_batches(spark, root: str) -> list[str]:
    """Folders of the batches published under ``root`` (each with its completion marker)."""
    return sorted(P.complete_loads(spark, root).values())
