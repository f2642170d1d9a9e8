"""Explanations that add up, ranges that hold the real rates, and settings chosen by their error."""

import pytest
from pyspark.sql import functions as F
from payspark.operators.intervals import add_ranges, error_ranges
from payspark.plans import scoring, training
from payspark.schema import DEFAULT_SPEC

FEATURES = [*DEFAULT_SPEC.plain, *DEFAULT_SPEC.categorical]


def test_contributions_add_up(spark, sf001):
    rows = scoring.explain_predictions(spark, sf001).collect()
    rated = scoring.predict_salaries(spark, sf001).collect()
    key = lambda r: (r.id, r.submitted_at, r.rate_per_hour)
    assert sorted(map(key, rows)) == sorted(map(key, rated))
    assert len({r.base_rate for r in rows}) == 1
    for r in rows:
        assert [c.column for c in r.contributions] == FEATURES
        parts = [c.contribution for c in r.contributions]
        assert r.base_rate + sum(parts) == pytest.approx(r.rate_per_hour, rel=1e-9)
        assert sum(p != 0 for p in parts) <= 5


def test_ranges_hold_nine_of_ten_rates(spark, data_root):
    tables = str(data_root / "sf0.1")
    rows = training.rate_intervals(spark, tables).cache()
    inside = F.col("label").between(F.col("rate_low"), F.col("rate_high"))
    n, share, width, low, high = rows.agg(
        F.count("*"), F.avg(inside.cast("int")), F.avg(F.col("rate_high") - F.col("rate_low")),
        F.percentile("label", 0.05), F.percentile("label", 0.95),
    ).first()
    assert n > 20_000 and 0.88 <= share <= 0.92 and width < high - low
    assert rows.where("predicted < rate_low or predicted > rate_high").count() == 0
    for r in rows.groupBy("speciality").agg(F.count("*").alias("n"), F.avg(inside.cast("int")).alias("share")).collect():
        assert r.n < 1000 or 0.84 <= r.share <= 0.96
    rows.unpersist()


def test_small_segments_take_the_range_of_all(spark):
    rows = [("many", float(i), 50.0) for i in range(101)] + [("few", 200.0, 50.0), (None, 900.0, 50.0)]
    measured = spark.createDataFrame(rows, "speciality string, label double, predicted double")
    ranges = error_ranges(measured, "speciality", 0.9, least_rows=100)
    assert {r.speciality for r in ranges.collect()} == {"many", None}
    asked = spark.createDataFrame([("many", 10.0), ("few", 10.0), (None, 10.0)], "speciality string, rate double")
    found = {r.speciality: (r.rate_low, r.rate_high) for r in add_ranges(asked, ranges, "speciality", "rate").collect()}
    low, high = found["many"]
    assert -36 <= low <= -34 and 54 <= high <= 56
    assert found["few"] == found[None]


def test_settings_are_chosen_by_their_error(spark, sf01):
    rows = training.choose_model_settings(spark, sf01).collect()
    assert {(r.num_trees, r.max_depth) for r in rows} == {(1, 5), (1, 10), (20, 5), (20, 10)}
    best = min(rows, key=lambda r: (r.mse, r.num_trees, r.max_depth))
    assert [r for r in rows if r.chosen] == [best]
    assert all((r.test_mse is not None) == r.chosen for r in rows)
