"""Batch appends to the employment store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import INSERT_SCHEMA
from ..session import new_work_dir, read_table
from ..sources.store import append_employments as append_batch
from ..sources.store import read_store


def append_employments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the inserted records, as one batch, to an empty store and read the store back."""
    store = new_work_dir(spark, "employment-store")
    append_batch(read_table(spark, tables_dir, "employment_inserts").select(
        *INSERT_SCHEMA.fieldNames()), store)
    return read_store(spark, store)
