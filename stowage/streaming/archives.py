"""Attaching part archives as they arrive in the upload area."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.plans.archives import attach_archives
from stowage.plans.loads import TargetLoad
from stowage.sinks import parts as P
from stowage.streaming.loads import run_stream

BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"
BATCH_BYTES = 1 << 30


@dataclass
class ArchiveBatches:
    """Attach the good archives of each micro-batch to a live table (see ``archive_target``), once each, and list the refused ones.

    Both lists are published once a batch, so a replayed batch adds nothing.  ``area``
    is the part of the paths before the upload area, which the lists leave out.
    """

    load: TargetLoad
    area: str = ""

    @property
    def attached(self) -> str:
        return f"{self.load.root}/attached"

    @property
    def refused(self) -> str:
        return f"{self.load.root}/refused"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = f"batch-{batch_id}"
        if P.is_complete(spark, self.attached, name):
            return
        path = F.regexp_replace("path", rf"^.*?\Q{self.area}\E(?=/)", "") if self.area else F.col("path")
        work = f"{self.load.root}/batches/{batch_id}-{uuid.uuid4().hex[:8]}"
        attach_archives(spark, self.load, batch.select(path.alias("path"), "content"), work)
        P.publish(spark.read.parquet(f"{work}/refused"), self.refused, name, partitioned=False)
        counts = spark.read.parquet(f"{work}/restored").groupBy("path", "prefix", "part_name").agg(F.count(F.lit(1)).alias("rows"))
        P.publish(counts, self.attached, name, partitioned=False)


def watch(spark: SparkSession, folder: str, handler: ArchiveBatches, checkpoint: str, name: str, bytes_per_batch: int = BATCH_BYTES) -> None:
    """Attach the archives that arrived in ``folder`` since the last call with this checkpoint.

    A batch is bounded by the bytes of its archives, not by their number, so
    that many small ones do not take many batches.
    """
    stream = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE)
        .option("pathGlobFilter", "*.zip").option("maxBytesPerTrigger", bytes_per_batch).load(folder)
    )
    run_stream(stream, handler, checkpoint, name)
