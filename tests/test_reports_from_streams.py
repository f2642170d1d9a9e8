"""Reports and the store that streams keep up to date: the same result wherever a stream stops."""

import pytest
from pyspark.sql import functions as F

from payspark.plans import context, reference_sql
from payspark.schema import INSERT_SCHEMA, REQUEST_SCHEMA
from payspark.sources import store
from payspark.streaming.inserts import start_insert_ingest
from payspark.streaming.monitoring import error_sums, read_model_errors, start_model_monitoring
from payspark.streaming.traffic import read_traffic, start_traffic_report

from .compare import assert_same, duck


def arrive(table, schema, folder, part, parts=3):
    """The next part of a table's rows arrives as a file; copies of a row arrive in different parts."""
    rows = table.select(*schema.fieldNames()).withColumn("n", F.monotonically_increasing_id() % parts)
    rows.where(F.col("n") == part).drop("n").coalesce(1).write.mode("append").parquet(folder)


def test_traffic_is_the_same_wherever_the_stream_stops(spark, sf001, scratch):
    requests = spark.read.parquet(f"{sf001}/scoring_requests.parquet")
    assert read_traffic(spark, f"{scratch}/report").count() == 0
    for part in (2, 0, 1):
        arrive(requests, REQUEST_SCHEMA, f"{scratch}/source", part)
        start_traffic_report(
            spark, f"{scratch}/source", f"{scratch}/report", f"{scratch}/check"
        ).awaitTermination()
    traffic = read_traffic(spark, f"{scratch}/report")
    assert_same(traffic, duck(sf001), reference_sql.REPORT_REQUEST_TRAFFIC)
    total = traffic.agg(F.sum(F.col("n_requests") + F.col("n_copies"))).first()[0]
    assert total == requests.count()


def test_model_errors_equal_scoring_all_events_at_once(spark, sf001, scratch):
    trained, _ = context.salary_model(spark, sf001)
    inserts = spark.read.parquet(f"{sf001}/employment_inserts.parquet")
    strange = inserts.limit(3).withColumns(
        {"event_id": F.concat(F.lit("x"), "event_id"), "rate_per_hour": F.lit(float("nan"))}
    )
    inserts = inserts.unionByName(strange)
    for part in range(3):
        arrive(inserts, INSERT_SCHEMA, f"{scratch}/source", part)
        start_model_monitoring(
            spark, f"{scratch}/source", trained.model, f"{scratch}/report", f"{scratch}/check",
            state_partitions=2,
        ).awaitTermination()
    found = {row.day: row for row in read_model_errors(spark, f"{scratch}/report").collect()}
    at_once = error_sums(inserts.dropDuplicates(["event_id"]), trained.model).collect()
    assert len(found) == len(at_once)
    for day in at_once:
        row = found[day.day]
        assert (row.n_events, row.n_unscored) == (day.n_events, day.n_events - day.n_scored)
        if day.n_scored:
            assert row.mse == pytest.approx(day.squares / day.n_scored)
            assert row.mse >= (row.mean_rate - row.mean_predicted) ** 2 * (1 - 1e-9)
        else:
            assert row.mse is None
    assert sum(row.n_unscored for row in found.values()) >= 3


@pytest.mark.parametrize("history_after", [0, 1, 2])
def test_store_holds_the_same_wherever_the_history_comes_in(spark, sf001, scratch, history_after):
    inserts = spark.read.parquet(f"{sf001}/employment_inserts.parquet")
    raw = spark.read.parquet(f"{sf001}/employment_rows.parquet")
    for part in range(3):
        if part == history_after:
            records = store.history_records(raw, context.domains(spark, sf001))
            store.append_employments(records, f"{scratch}/store")
        arrive(inserts, INSERT_SCHEMA, f"{scratch}/source", part)
        start_insert_ingest(
            spark, f"{scratch}/source", f"{scratch}/store", f"{scratch}/check", state_partitions=2
        ).awaitTermination()
    assert_same(store.read_store(spark, f"{scratch}/store"), duck(sf001), reference_sql.EMPLOYMENT_STORE)


def test_repeated_and_failed_writes_add_nothing(spark, sf001, scratch):
    inserts = spark.read.parquet(f"{sf001}/employment_inserts.parquet").select(*INSERT_SCHEMA.fieldNames())
    first = inserts.limit(10)
    for _ in range(2):
        store.write_stream_batch(first, f"{scratch}/store", "inserts", 7)
    # A write that never got as far as being listed.
    first.write.parquet(f"{scratch}/store/data/folder=unlisted")
    assert store.read_store(spark, f"{scratch}/store").count() == 10
    store.write_stream_batch(first, f"{scratch}/store", "inserts", 8)
    assert store.read_store(spark, f"{scratch}/store").count() == 20
