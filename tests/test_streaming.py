"""A micro-batch load over made-up deliveries, with a replayed batch and a restart."""

import datetime as dt

from pyspark.sql import functions as F

from stowage.operators.conform import spec_from_schema
from stowage.session import Files, new_database
from stowage.sinks import parts as P
from stowage.spec import TableSpec
from stowage.streaming.loads import BatchExport, BatchLoad, complete_batches, run_stream
from stowage.sources.csv import read_records

SCHEMA = "day date, carrier string, v int"


def deliver(spark, inbox, start, n):
    rows = [(dt.date(2024, 1 + i % 2, 1 + i % 20), "c" + str(i % 3), i) for i in range(start, start + n)]
    spark.createDataFrame(rows, SCHEMA).repartition(2).write.mode("append").parquet(inbox)


def test_replayed_batch_adds_nothing(spark, scratch):
    base = spec_from_schema("t", spark.createDataFrame([], SCHEMA).schema)
    spec = TableSpec(name="t", columns=base.columns, partition_by="date_format(day, 'yyyyMM')", order_by=("carrier", "day"))
    db = new_database(spark, scratch)
    table = P.create_live_table(spark, f"{db}.t", spec, f"{scratch}/live")
    inbox, checkpoint = f"{scratch}/inbox", f"{scratch}/checkpoint"
    handler = BatchLoad(spec, f"{scratch}/staging", table, "s")
    schema = spark.createDataFrame([], SCHEMA).schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)
        run_stream(stream, handler, checkpoint, "replay_test")

    deliver(spark, inbox, 0, 40)
    run()
    deliver(spark, inbox, 40, 40)
    commits = [n for n, d, _ in Files(spark).list(f"{checkpoint}/commits") if n.isdigit()]
    Files(spark).remove_file(f"{checkpoint}/commits/{max(commits, key=int)}")
    run()
    live = spark.table(table)
    assert live.count() == 80
    assert sorted(r.v for r in live.select("v").collect()) == list(range(80))
    assert live.select(P.LOAD_ID).distinct().count() == 4


def test_stream_export_publishes_each_batch_once(spark, scratch):
    inbox, checkpoint, out = f"{scratch}/inbox", f"{scratch}/checkpoint", f"{scratch}/csv"
    deliver(spark, inbox, 0, 30)
    schema = spark.createDataFrame([], SCHEMA).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)
    run_stream(stream, BatchExport(out, "e"), checkpoint, "export_test")
    records = read_records(spark, complete_batches(spark, out))
    assert sorted(int(r.record.split(",")[2]) for r in records.collect()) == list(range(30))
    assert records.where(F.col("record").startswith("2024-")).count() == 30
