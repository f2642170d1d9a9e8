"""Approximate profile laws against exact counts and ranks."""

from pyspark.sql import functions as F

from payspark.plans import employments
from payspark.schema import INT_COLUMNS, MODEL_COLUMNS


def test_approximate_profile_is_within_its_bounds(spark, data_root):
    tables = str(data_root / "odd")
    typed = employments.cast_columns(spark, tables).cache()
    approx = {r.column: r for r in employments.profile_dataset_approx(spark, tables).collect()}
    exact = typed.agg(*[F.countDistinct(c).alias(c) for c in MODEL_COLUMNS]).first()
    for c in MODEL_COLUMNS:
        assert abs(approx[c].n_distinct - exact[c]) <= 0.05 * exact[c], c
    n = typed.count()
    for c in INT_COLUMNS + ("rate_per_hour",):
        values = typed.select(F.col(c).cast("double").alias("v")).filter(
            F.col("v").isNotNull() & ~F.isnan("v")
        )
        m = values.count()
        for q, got in ((0.5, approx[c].p50), (0.9, approx[c].p90)):
            below = values.filter(F.col("v") < got).count()
            at_or_below = values.filter(F.col("v") <= got).count()
            target = q * m
            assert below - 0.01 * n <= target <= at_or_below + 0.01 * n, (c, q)
    typed.unpersist()


def test_one_valued_columns_per_feed(spark, sf001):
    got = employments.find_one_valued_columns(spark, sf001)
    rows = employments.select_training_rows(spark, sf001)
    assert got.filter(F.col("label").isNull()).count() == 0
    for r in got.limit(20).collect():
        feed = rows.join(
            spark.read.parquet(f"{sf001}/employment_rows.parquet").select("src_file", "src_line",
                                                                           "data_source"),
            ["src_file", "src_line"],
        ).filter(F.col("data_source").eqNullSafe(r.data_source))
        assert feed.select(r.column).distinct().collect() == [(r.label,)]
