"""Padding with anchor rows and keeping the batch's own rows, whatever their values."""

from pyspark.sql import functions as F

from payspark.operators.anchors import keep_appended, to_model_rows, union_with_anchors
from payspark.plans.scoring import profiles
from payspark.session import read_table


def test_a_profile_equal_to_an_anchor_is_kept_and_the_anchor_dropped(spark, sf001):
    anchors = read_table(spark, sf001, "anchor_profiles")
    # a profile copied from anchor 0, so that it equals an anchor in every model column
    twin = anchors.filter(F.col("anchor_no") == 0).select(
        F.lit("0a1b2c3d-0000-4000-8000-000000000009").alias("id"),
        F.current_timestamp().alias("submitted_at"),
        *[c for c in profiles(spark, sf001).columns if c not in ("id", "submitted_at")],
    )
    batch = to_model_rows(profiles(spark, sf001).unionByName(twin))
    padded = union_with_anchors(anchors, batch)
    assert padded.filter(F.col("origin") == "anchor").count() == anchors.count()
    kept = keep_appended(padded)
    assert kept.count() == batch.count()
    assert kept.exceptAll(batch).count() == 0
    assert kept.filter(F.col("id") == "0a1b2c3d-0000-4000-8000-000000000009").count() == 1
