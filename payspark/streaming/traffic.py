"""Hourly traffic of the scoring service, kept up to date from its request stream.

Each micro-batch leaves two small tables under its own number: its distinct requests without their
bodies, and the sums of each hour. Copies of a request carry its receipt time, so a batch only looks for
them among earlier requests of the hours that it holds itself, and the report adds up the sums. A
repeated attempt of a batch replaces what the failed one left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import seconds_between, utc_hour
from ..schema import REQUEST_SCHEMA
from ..session import new_work_dir, table_path
from ..sources.requests import request_elements
from .common import FILES_PER_BATCH, as_stream_path, file_stream, read_batches

HOUR_SUMS = (
    "hour timestamp, n_requests bigint, n_copies bigint, n_malformed bigint, n_profiles bigint, "
    "max_delay_s double"
)


def distinct_facts(requests: DataFrame) -> DataFrame:
    """One row per request_id: its hour, rows, delay, and profiles (NULL for a malformed body). Rows are
    added up on each partition first, so any number of copies costs no more."""
    facts = requests.select(
        "request_id",
        utc_hour("received_at").alias("hour"),
        F.size(request_elements("body")).cast("bigint").alias("profiles"),
        seconds_between("sent_at", "received_at").alias("delay"),
    )
    return facts.groupBy("request_id").agg(
        F.min("hour").alias("hour"),
        F.count(F.lit(1)).alias("copies"),
        F.max("profiles").alias("profiles"),
        F.max("delay").alias("delay"),
    )


def hour_sums(facts: DataFrame, known: DataFrame) -> DataFrame:
    """Sums per hour over distinct requests; those whose id is in `known` only count as copies."""
    marked = facts.join(known.select("request_id", F.lit(True).alias("known")), "request_id", "left")
    new = F.col("known").isNull()
    return marked.groupBy("hour").agg(
        F.count_if(new).alias("n_requests"),
        F.sum(F.col("copies") - new.cast("bigint")).alias("n_copies"),
        F.count_if(new & F.col("profiles").isNull()).alias("n_malformed"),
        F.coalesce(F.sum(F.when(new, F.col("profiles"))), F.lit(0)).alias("n_profiles"),
        F.max("delay").alias("max_delay_s"),
    )


def start_traffic_report(spark: SparkSession, source: str, report: str, checkpoint: str,
                         available_now: bool = True,
                         max_files_per_trigger: int | None = FILES_PER_BATCH) -> StreamingQuery:
    """Keep the traffic sums of a request stream under `report`; `read_traffic` gives the report."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        own = f"{report}/requests/batch={batch_id}"
        distinct_facts(batch).write.mode("overwrite").parquet(own)
        facts = session.read.parquet(own)
        first, last = facts.agg(F.min("hour"), F.max("hour")).first()
        earlier = session.read.parquet(f"{report}/requests").where(F.col("batch") < batch_id)
        known = earlier.where(F.col("hour").between(first, last)).select("request_id").distinct()
        hour_sums(facts, known).write.mode("overwrite").parquet(f"{report}/hours/batch={batch_id}")

    stream = file_stream(spark, source, REQUEST_SCHEMA, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_traffic(spark: SparkSession, report: str) -> DataFrame:
    """One row per hour that has requests, as far as the stream has been read: distinct requests,
    further copies of them, malformed bodies, profiles in the others, and the longest delay between
    sending and receipt in seconds."""
    sums = read_batches(spark, f"{report}/hours", HOUR_SUMS)
    added = [F.sum(c).alias(c) for c in ("n_requests", "n_copies", "n_malformed", "n_profiles")]
    return sums.groupBy("hour").agg(*added, F.max("max_delay_s").alias("max_delay_s"))


def report_request_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the requests into a fresh traffic report and return it."""
    work = new_work_dir(spark, "request-traffic")
    source = as_stream_path(table_path(tables_dir, "scoring_requests"))
    start_traffic_report(spark, source, f"{work}/report", f"{work}/checkpoint").awaitTermination()
    return read_traffic(spark, f"{work}/report")
