"""CSV files by header name, missing paths and columns, and the append-only store.

The employment rows below are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from payspark.errors import DatasetNotFoundError, MissingColumnsError
from payspark.schema import INSERT_SCHEMA
from payspark.sources.csv import read_employments, write_employments_csv
from payspark.sources.store import append_employments, read_store
from payspark.streaming.inserts import start_insert_ingest

HEADER = ["rate_per_hour", "salary_monthly", "sex", "country", "experience_years_it", "languages",
          "speciality", "core_programming_language", "academic_title", "education_towards_it",
          "company_country", "company_type", "work_form", "team_size", "team_type",
          "form_of_employment", "full_time", "paid_days_off", "insurance", "training_sessions",
          "education", "data_source", "age", "date_of_employment"]

ROWS = [
    ["20.3", "3248.0", "M", " Poland", "3.7", "Polish", "Backend", "Java", "Master", " True",
     "Poland", "Startup", "remote", "8", "local", "employee", "TRUE", "0", "maybe", None,
     "Advanced", "feed-a", " 34", "2019"],
    ["20,3", None, "F", "Greece", "many", "Greek", "Frontend", "Go", "Licence", "False",
     "Greece", "Other", "hybrid", "30", "local", "contractor", "False", "1", "yes", "no",
     "Advanced", "feed-b", "thirty", "01.02.2018"],
]


def test_csv_binds_columns_by_header(spark, scratch):
    df = spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in HEADER))
    write_employments_csv(df.select(*reversed(HEADER)), f"{scratch}/csv")
    got = {r.country: r for r in read_employments(spark, f"{scratch}/csv").collect()}
    first, second = got[" Poland"], got["Greece"]
    assert first.experience_years_it == 3 and first.age == 34 and first.team_size == 8
    assert first.rate_per_hour == pytest.approx(20.3) and first.full_time is True
    assert first.insurance is None and first.training_sessions is None
    assert first.education_towards_it == " True"
    assert str(first.date_of_employment) == "2019-01-01"
    assert second.rate_per_hour is None and second.age is None and second.salary_monthly is None
    assert second.date_of_employment is None and second.insurance is True


def test_missing_path_is_named(spark, scratch):
    with pytest.raises(DatasetNotFoundError) as err:
        read_employments(spark, f"{scratch}/no-such-folder")
    assert "no-such-folder" in str(err.value)


def test_missing_mapped_columns_are_all_named(spark, scratch):
    df = spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in HEADER))
    write_employments_csv(df.drop("age", "team_size"), f"{scratch}/csv")
    with pytest.raises(MissingColumnsError) as err:
        read_employments(spark, f"{scratch}/csv")
    assert err.value.columns == ["age", "team_size"]


def test_store_appends_without_touching_stored_rows(spark, sf001, scratch):
    inserts = spark.read.parquet(f"{sf001}/employment_inserts.parquet").select(*INSERT_SCHEMA.fieldNames())
    first = inserts.filter(F.col("age") % 2 == 0)
    second = inserts.filter(F.col("age") % 2 == 1)
    append_employments(first, f"{scratch}/store")
    before = read_store(spark, f"{scratch}/store").collect()
    append_employments(second, f"{scratch}/store")
    after = read_store(spark, f"{scratch}/store")
    assert after.count() == inserts.count()
    assert spark.createDataFrame(before, INSERT_SCHEMA).exceptAll(after).count() == 0


def test_csv_files_of_different_column_orders(spark, scratch):
    df = spark.createDataFrame(ROWS, ", ".join(f"{c} string" for c in HEADER))
    write_employments_csv(df.where("sex = 'M'"), f"{scratch}/csv/a")
    write_employments_csv(df.where("sex = 'F'").select(*reversed(HEADER)), f"{scratch}/csv/b")
    got = {r.sex: r for r in read_employments(spark, f"{scratch}/csv/*").collect()}
    assert got["M"].age == 34 and got["M"].rate_per_hour == pytest.approx(20.3)
    assert got["F"].team_size == 30 and got["F"].data_source == "feed-b"


def test_store_keeps_rows_of_streams_and_batches(spark, sf001, scratch):
    inserts = spark.read.parquet(f"{sf001}/employment_inserts.parquet").dropDuplicates(["event_id"])
    parts = [inserts.where(F.crc32("event_id") % 3 == part) for part in range(3)]
    for part in (0, 2):
        parts[part].write.mode("append").parquet(f"{scratch}/source")
        start_insert_ingest(
            spark, f"{scratch}/source", f"{scratch}/store", f"{scratch}/check", state_partitions=2
        ).awaitTermination()
        if part == 0:
            append_employments(parts[1], f"{scratch}/store")
    stored = read_store(spark, f"{scratch}/store")
    assert stored.count() == inserts.count() == stored.select("event_id").distinct().count()
