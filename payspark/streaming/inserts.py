"""Ingesting the employment insert stream into the employment store, once per event."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..schema import INSERT_SCHEMA
from ..session import new_work_dir, table_path
from ..sources.store import read_store, write_stream_batch
from .common import (
    FILES_PER_BATCH,
    STATE_PARTITIONS,
    as_stream_path,
    file_stream,
    start,
    use_rocksdb_state,
)


def start_insert_ingest(spark: SparkSession, source: str, store: str, checkpoint: str,
                        available_now: bool = True,
                        max_files_per_trigger: int | None = FILES_PER_BATCH,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Append each distinct event_id to the store, which batches may be appended to as well.

    No watermark: an event is kept however late it arrives, and its id stays in the state so a
    redelivery, even days later or after a restart, is skipped.
    """
    use_rocksdb_state(spark)
    stream = file_stream(spark, source, INSERT_SCHEMA, max_files_per_trigger).dropDuplicates(
        ["event_id"]
    )
    name = f"stream-{zlib.crc32(checkpoint.encode()):08x}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_stream_batch(batch, store, name, batch_id)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start(writer, spark, state_partitions)


def ingest_employment_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the inserts into a fresh store and return the store's content."""
    work = new_work_dir(spark, "insert-ingest")
    query = start_insert_ingest(
        spark, as_stream_path(table_path(tables_dir, "employment_inserts")),
        f"{work}/store", f"{work}/checkpoint",
        state_partitions=STATE_PARTITIONS,
    )
    query.awaitTermination()
    return read_store(spark, f"{work}/store")
