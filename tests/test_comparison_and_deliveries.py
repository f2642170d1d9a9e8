"""Peers on small rows, and profiles that grow with each delivery."""

import pytest
from pyspark.sql import functions as F

from payspark.operators.comparison import compare_with_peers, pay_gap
from payspark.operators.deliveries import add_deliveries, profile_deliveries
from payspark.operators.reports import feature_drift, market_rates
from payspark.plans import employments
from payspark.schema import MODEL_COLUMNS, FeatureSpec
from payspark.session import settings

PEER = "speciality string, country string, experience_years_it int, rate_per_hour double"


def test_peers_of_odd_events(spark):
    rates = [(5, 10.0), (5, 10.0), (6, 20.0), (7, 30.0), (8, 99.0)]
    peers = spark.createDataFrame([("web", "Poland", *r) for r in rates], PEER)
    events = spark.createDataFrame(
        [("between", "web", "Poland", 5, 15.0), ("equal", "web", "Poland", 5, 10.0),
         ("no rate", "web", "Poland", 5, float("nan")), ("missing", "web", "Poland", 5, None),
         ("alone", "web", "Spain", 5, 15.0), ("no country", "web", None, 5, 15.0)],
        f"event_id string, {PEER}",
    )
    found = {r.event_id: tuple(r)[1:] for r in compare_with_peers(events, peers).collect()}
    assert found == {
        "between": (4, 0.5, 0.5, 10.0), "equal": (4, 0.0, 0.5, 10.0), "no rate": (4, None, None, 10.0),
        "missing": (4, None, None, 10.0), "alone": (0, None, None, None), "no country": (0, None, None, None),
    }
    assert all(r.n_peers == 0 for r in compare_with_peers(events, peers.limit(0)).collect())


def test_pay_gap_without_one_side(spark):
    rows = [("F", "Poland", 10.0), ("F", "Poland", 20.0), ("M", "Poland", 20.0), ("F", "Spain", 9.0), ("M", "Malta", 0.0),
            ("F", "Malta", 5.0)]
    frame = spark.createDataFrame(rows, "sex string, country string, rate_per_hour double").withColumns({
        "speciality": F.lit("web"), "experience_years_it": F.lit(3), "form_of_employment": F.lit("b2b"),
        "full_time": F.lit(True),
    })
    found = {r.country: tuple(r)[1:] for r in pay_gap(frame).collect()}
    assert found["Poland"] == (2, 1, 0.75, 2, 0.75)
    assert found["Spain"] == (1, 0, None, 0, None)
    assert found["Malta"] == (1, 1, None, 1, None)
    assert found[None] == (4, 2, pytest.approx(1.1), 3, pytest.approx(35 / 40))


def test_profiles_follow_the_deliveries(spark, sf001, scratch):
    typed = employments.cast_columns(spark, sf001).cache()
    files = sorted(r.src_file for r in typed.select("src_file").distinct().collect())
    last = F.col("src_file") == files[-1]
    add_deliveries(typed.where(~last), f"{scratch}/summaries")
    before = profile_deliveries(spark.read.parquet(f"{scratch}/summaries")).collect()
    add_deliveries(typed.where(last), f"{scratch}/summaries")
    add_deliveries(typed.where(last), f"{scratch}/summaries")
    after = {(r.src_file, r.column): r for r in profile_deliveries(spark.read.parquet(f"{scratch}/summaries")).collect()}
    assert len(after) == len(files) * len(MODEL_COLUMNS)
    assert len(before) == (len(files) - 1) * len(MODEL_COLUMNS)
    assert all(after[r.src_file, r.column] == r for r in before)
    for name in {files[0], files[len(files) // 2], files[-1]}:
        rows = typed.where(F.col("src_file") <= name)
        counts = rows.agg(
            F.count("*").alias("n"), *[F.count(c).alias(f"{c}_n") for c in MODEL_COLUMNS],
            *[F.count_distinct(c).alias(f"{c}_d") for c in MODEL_COLUMNS],
        ).first()
        for c in MODEL_COLUMNS:
            found = after[name, c]
            assert (found.n_rows, found.n_null) == (counts["n"], counts["n"] - counts[f"{c}_n"])
            assert abs(found.n_distinct - counts[f"{c}_d"]) <= 0.05 * counts[f"{c}_d"]
            if c not in ("age", "experience_years_it", "team_size", "rate_per_hour"):
                assert found.p50 is None
                continue
            values = rows.select(F.col(c).cast("double").alias("v")).where("v is not null and not isnan(v)")
            n, below, up_to = values.agg(
                F.count("*"), F.count_if(F.col("v") < found.p50), F.count_if(F.col("v") <= found.p50)
            ).first()
            assert below - 0.01 * n <= n / 2 <= up_to + 0.01 * n and below < up_to
    typed.unpersist()


def test_a_delivery_without_numbers_has_no_median(spark, sf001, scratch):
    typed = employments.cast_columns(spark, sf001).limit(5).withColumn("age", F.lit(None).cast("int"))
    add_deliveries(typed, f"{scratch}/summaries")
    ages = profile_deliveries(spark.read.parquet(f"{scratch}/summaries")).where("column = 'age'").collect()
    assert ages and all(r.p50 is None and r.n_distinct == 0 and r.n_null == r.n_rows for r in ages)


def test_market_rates_hold_counts_of_rates_instead_of_employments(spark):
    """Missing labels form groups of their own beside the totals, and missing rates only count."""
    rows = [("web", "Poland", 10.0), ("web", "Poland", 10.0), ("web", "Poland", 30.0), ("web", None, 40.0),
            ("web", "Spain", None)]
    frame = spark.createDataFrame(rows, "speciality string, country string, rate_per_hour double")
    rates = market_rates(frame)
    assert "percentile" not in rates._jdf.queryExecution().optimizedPlan().toString()
    overall = (5, 10.0, 10.0, 30.0, 1600.0)
    none, poland, spain = (1, 40.0, 40.0, 40.0, 6400.0), (3, 10.0, 10.0, 30.0, 1600.0), (1, None, None, None, None)
    expected = [
        *[(speciality, *pair) for speciality in ("web", None)
          for pair in [(None, *overall), (None, *none), ("Poland", *poland), ("Spain", *spain)]],
    ]
    assert sorted(map(tuple, rates.collect()), key=repr) == sorted(expected, key=repr)


def test_drift_counts_the_values_of_each_table_once(spark):
    """Missing values only count as missing, and a side without values has no drift."""
    spec = FeatureSpec(numeric=("age", "team_size"), flags=("insurance",), categorical=("country",))
    schema = "age int, team_size int, insurance boolean, country string"
    training = spark.createDataFrame(
        [(9, 1, True, "Poland"), (10, 1, True, "Poland"), (30, 2, False, " Poland"), (30, None, None, None)], schema
    )
    scored = spark.createDataFrame(
        [(10, None, True, "Poland"), (10, None, True, "Spain"), (None, None, None, None)], schema
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        drift = feature_drift(training, scored, spec)
        plan = drift._jdf.queryExecution().executedPlan().toString().split("\n\n")[0]
        assert plan.count("Expand") == 2
        found = {r.column: (r.n_missing, r.drift) for r in drift.collect()}
    assert found == {
        "age": (1, 0.5), "team_size": (3, None), "insurance": (1, pytest.approx(1 / 3)),
        "country": (1, pytest.approx(0.5)),
    }
    nothing = {r.column: (r.n_missing, r.drift) for r in feature_drift(training.limit(0), scored, spec).collect()}
    assert nothing == {"age": (1, None), "team_size": (3, None), "insurance": (1, None), "country": (1, None)}
