"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: A new checkpoint's state partitions in the jobs over table folders; it keeps them for life.
STATE_PARTITIONS = 16
#: Files that a micro-batch takes at most, so that a waiting backlog is worked off in pieces.
FILES_PER_BATCH = 1000


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep de-duplication state in RocksDB (on local disk, checkpointed to the shared folder)
    instead of executor memory; the set of seen keys grows with the stream. A checkpoint keeps
    the provider it was started with, so restarts are unaffected."""
    spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under `path` (a folder or a glob), in arrival order."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def as_stream_path(path: str) -> str:
    """A single Parquet file cannot be a stream's base path; a one-file glob can."""
    if path.endswith(".parquet") and not any(ch in path for ch in "*?["):
        return path[:-1] + "[t]"
    return path


def read_batches(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """What the micro-batches wrote under `path` so far; no rows before the first one."""
    try:
        return spark.read.parquet(path).drop("batch")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], columns)


@contextmanager
def _shuffle_partitions(spark: SparkSession, n: int | None):
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start(writer: DataStreamWriter, spark: SparkSession, state_partitions: int | None = None,
          path: str | None = None) -> StreamingQuery:
    """Start a stream, fixing the number of state partitions for a new checkpoint.

    A stateful stream takes its partition count from the session when its checkpoint is first
    created and keeps it for life; each partition holds one state store. The setting is applied
    only while the stream starts (the stream runs on its own copy of the session), and an
    existing checkpoint keeps the count it was created with.
    """
    with _shuffle_partitions(spark, state_partitions):
        return writer.start(path) if path else writer.start()
