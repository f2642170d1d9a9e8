"""Reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import comparison, reports
from ..operators.employments import dedupe_rows
from ..session import new_work_dir, read_table
from . import context


def _distinct_usable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows, those delivered twice only once. They are written first: Spark would otherwise check
    every row before it looks for copies, and again after that."""
    raw = dedupe_rows(context.raw_employments(spark, tables_dir))
    path = new_work_dir(spark, "distinct-employments")
    context.write_validated(raw, context.domains(spark, tables_dir), path)
    return context.read_training_table(spark, path)


def publish_market_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What programmers earn, by speciality and country; rows delivered twice count once."""
    return reports.market_rates(_distinct_usable_rows(spark, tables_dir))


def measure_pay_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What women earn relative to men per country, overall and where employments are alike."""
    return comparison.pay_gap(_distinct_usable_rows(spark, tables_dir))


def compare_inserts_with_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the rate of each inserted employment compares with what its peers earn."""
    events = read_table(spark, tables_dir, "employment_inserts").dropDuplicates(["event_id"])
    return comparison.compare_with_peers(events, _distinct_usable_rows(spark, tables_dir))


def measure_profile_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the profiles to score have moved away from the training rows, per feature."""
    profiles = read_table(spark, tables_dir, "profiles")
    return reports.feature_drift(context.usable_rows(spark, tables_dir), profiles)
