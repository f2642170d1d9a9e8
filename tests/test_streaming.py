"""Streams survive restarts: the final result equals one batch pass, with no duplicates."""

from pyspark.sql import functions as F
from payspark.sources.store import read_store
from payspark.streaming.inserts import start_insert_ingest


def _split_into_files(spark, table, folder, key):
    """Write a table as two arrival files, the second holding redelivered copies too."""
    df = spark.read.parquet(table)
    first = df.filter(F.pmod(F.xxhash64(key), F.lit(2)) == 0)
    second = df.filter(F.pmod(F.xxhash64(key), F.lit(2)) == 1).unionByName(first.limit(5))
    first.coalesce(1).write.parquet(f"{folder}/part-1")
    return second


def test_insert_ingest_restart(spark, sf001, scratch):
    source = f"{scratch}/source"
    second = _split_into_files(spark, f"{sf001}/employment_inserts.parquet", source, "event_id")
    args = (spark, f"{source}/*", f"{scratch}/store", f"{scratch}/ckpt")
    start_insert_ingest(*args, max_files_per_trigger=1).awaitTermination()
    second.coalesce(1).write.parquet(f"{source}/part-2")
    start_insert_ingest(*args, max_files_per_trigger=1).awaitTermination()
    store = read_store(spark, f"{scratch}/store")
    expected = spark.read.parquet(f"{sf001}/employment_inserts.parquet").distinct()
    assert store.count() == expected.count()
    assert store.exceptAll(expected.select(*store.columns)).count() == 0
