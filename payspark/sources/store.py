"""The employment store: a table that streams and batches add to, and that never loses or doubles a row.

Every write goes to a folder of its own and counts from the moment it is listed in the table `commits`.
A write that fails half-way is never listed, and of several attempts of one micro-batch only the first
listed one counts. Readers therefore see whole writes only, and no stored file is ever changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.domains import Domains
from ..operators.quality import annotate_employments
from ..schema import INSERT_SCHEMA


def append_employments(batch: DataFrame, store_path: str) -> None:
    """Append a batch of typed employment records; rows already stored are left untouched."""
    _commit(batch, store_path, uuid.uuid4().hex, 0)


def write_stream_batch(batch: DataFrame, store_path: str, stream: str, batch_id: int) -> None:
    """Add one micro-batch of a named stream; a repeated attempt adds nothing."""
    _commit(batch, store_path, stream, batch_id)


def _commit(records: DataFrame, store_path: str, writer: str, batch: int) -> None:
    folder = f"w{uuid.uuid4().hex}"
    records.select(*INSERT_SCHEMA.fieldNames()).write.parquet(f"{store_path}/data/folder={folder}")
    entry = records.sparkSession.range(1).select(
        F.lit(writer).alias("writer"), F.lit(batch).cast("long").alias("batch"),
        F.current_timestamp().alias("committed_at"), F.lit(folder).alias("folder"),
    )
    entry.write.mode("append").parquet(f"{store_path}/commits")


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """All records of committed writes, whether appended in batches or by streams."""
    first = F.min(F.struct("committed_at", "folder"))["folder"].alias("folder")
    commits = spark.read.parquet(f"{store_path}/commits").groupBy("writer", "batch").agg(first)
    columns = [f"{f.name} {f.dataType.simpleString()}" for f in INSERT_SCHEMA.fields]
    records = spark.read.schema(", ".join([*columns, "folder string"])).parquet(f"{store_path}/data")
    listed = records.join(commits.select("folder"), "folder", "left_semi")
    return listed.select(*INSERT_SCHEMA.fieldNames())


def history_records(raw: DataFrame, labels: Domains) -> DataFrame:
    """The usable rows of raw employment history as records of the store, which have neither event_id
    nor inserted_at. Repeated rows stay."""
    usable = annotate_employments(raw, labels).filter("usable")
    values = {
        "event_id": F.lit(None),
        "inserted_at": F.lit(None),
        "education_towards_it": F.col("_education_text") == "true",
    }
    return usable.select(
        *[values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in INSERT_SCHEMA.fields]
    )
