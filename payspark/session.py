"""Shared locations taken from the Spark session, and small guarded lookups.

Jobs that write intermediate tables, models, stores or stream checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``. That folder is shared by all executors, so
a lost executor never takes a written table with it. Only a local session without that setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from .errors import ConfigurationError, LookupTooLargeError


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; set one only for local sessions lacking it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="payspark-checkpoints-"))
        return sc.getCheckpointDir()
    raise ConfigurationError(
        "spark.checkpoint.dir is not set; name a folder shared by the cluster"
    )


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/payspark/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Settings of the session that hold inside a `with` block only."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


#: A task keeps one file open for each value instead of sorting its rows by value: compressed tables hold
#: millions of rows in one split. The other setting keeps generated code small enough for the JVM to
#: compile; the checks of a row would run interpreted otherwise.
_WRITING = {
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def write_parted(df: DataFrame, column: str, path: str) -> None:
    """Write a table parted by a column of few values, in one pass and without sorting."""
    with settings(df.sparkSession, _WRITING):
        df.write.partitionBy(column).parquet(path)


def collect_bounded(df: DataFrame, bound: int, name: str) -> list:
    """Collect a lookup table that is small by design, after proving it holds at most `bound` rows.

    Used for label lists and vocabularies, which are fixed or grow only with the number of
    distinct labels, never with the number of records.
    """
    rows = df.limit(bound + 1).collect()
    if len(rows) > bound:
        raise LookupTooLargeError(name, bound)
    return rows
