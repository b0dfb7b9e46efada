"""The streaming load: a stopped query resumes from its checkpoint and ends where a batch load ends."""

import datetime as dt

from cuadre.operators import batches as B
from cuadre.plans import load as L
from cuadre.streaming import report_stream as S

from test_loader import ROW_SCHEMA, dims, row


def test_stream_resumes_and_matches_a_batch_load(spark, scratch):
    landing = f"{scratch}/landing"
    first = [row(), row(code=6, seq=2)]
    # a later delivery: a resubmission of entity 5's file and a new period
    second = [row(sub="S3", seq=1, c2="7.5"), row(sub="S2", date=dt.date(2024, 2, 29), seq=3)]
    d = dims(spark)
    registry = B.BatchRegistry(spark, f"{scratch}/registry")
    status = B.StatusLog(spark, f"{scratch}/status")

    def run():
        stream = spark.readStream.schema(ROW_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        S.start_report_load(stream, d, registry, f"{scratch}/facts", status, f"{scratch}/arrived", f"{scratch}/ckpt").awaitTermination()

    spark.createDataFrame(first, ROW_SCHEMA).coalesce(1).write.parquet(landing)
    run()
    spark.createDataFrame(second, ROW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    run()  # restarted query: only the new file is processed
    streamed = L.read_facts(spark, f"{scratch}/facts").drop("batch_id").collect()

    batch_registry = B.BatchRegistry(spark, f"{scratch}/registry_batch")
    L.load_report(
        spark, spark.createDataFrame(first + second, ROW_SCHEMA), d, batch_registry, f"{scratch}/facts_batch",
        B.StatusLog(spark, f"{scratch}/status_batch"),
    )
    expected = L.read_facts(spark, f"{scratch}/facts_batch").drop("batch_id").collect()
    assert sorted(map(tuple, streamed), key=repr) == sorted(map(tuple, expected), key=repr)
    ids = registry.read().groupBy("cutoff_date", "entity_type", "entity_code", "submission_id").count()
    assert ids.where("count > 1").count() == 0  # every file registered once
