"""Scoring laws: frozen encodings, batch independence, reload equality, plan shape."""

import pytest
from pyspark.sql import functions as F

from payspark.errors import ModelNotFoundError
from payspark.plans import context, scoring, training
from payspark.sources.models import load_model


def test_every_profile_is_scored_or_rejected(spark, sf001):
    out = scoring.score_profiles_batch(spark, sf001)
    profiles = spark.read.parquet(f"{sf001}/profiles.parquet")
    assert out.count() == profiles.count()
    bad = out.filter(
        ((F.col("status") == "scored") & (F.col("rate_per_hour").isNull() | (F.size("errors") > 0)))
        | ((F.col("status") == "rejected") & (F.col("rate_per_hour").isNotNull() | (F.size("errors") == 0)))
    )
    assert bad.count() == 0
    scored = out.filter("status = 'scored'")
    assert scored.filter(F.col("salary_monthly") != F.col("rate_per_hour") * 160).count() == 0


def test_rate_does_not_depend_on_the_batch(spark, sf001):
    trained, _ = context.salary_model(spark, sf001)
    whole = scoring.score_with(spark, sf001, trained.model).filter("status = 'scored'")
    first = whole.orderBy("id", "submitted_at").limit(1).select("id", "submitted_at").first()
    profiles = scoring.profiles(spark, sf001)
    alone = scoring.score_profiles(
        profiles.filter((F.col("id") == first.id) & (F.col("submitted_at") == first.submitted_at)),
        trained.model, context.domains(spark, sf001),
    ).select("rate_per_hour").first()[0]
    in_batch = whole.filter((F.col("id") == first.id) & (F.col("submitted_at") == first.submitted_at)) \
        .select("rate_per_hour").first()[0]
    assert alone == in_batch
    shuffled = scoring.score_profiles(profiles.repartition(3), trained.model,
                                      context.domains(spark, sf001))
    assert shuffled.select("id", "submitted_at", "rate_per_hour").exceptAll(
        scoring.score_with(spark, sf001, trained.model).select("id", "submitted_at", "rate_per_hour")
    ).count() == 0


def test_rates_stay_within_training_labels(spark, sf001):
    rates = scoring.predict_salaries(spark, sf001).agg(F.min("rate_per_hour"), F.max("rate_per_hour"),
                                                       F.countDistinct("rate_per_hour")).first()
    labels = context.usable_rows(spark, sf001).agg(F.min("rate_per_hour"), F.max("rate_per_hour")).first()
    assert labels[0] <= rates[0] and rates[1] <= labels[1]
    assert rates[2] <= 32


def test_reloaded_model_scores_exactly_alike(spark, sf001):
    reloaded = training.load_model(spark, sf001).select("id", "submitted_at", "rate_per_hour")
    in_memory = scoring.predict_salaries(spark, sf001).select("id", "submitted_at", "rate_per_hour")
    assert reloaded.exceptAll(in_memory).count() == 0 and in_memory.exceptAll(reloaded).count() == 0


def test_missing_model_names_the_path(scratch):
    with pytest.raises(ModelNotFoundError) as err:
        load_model(f"{scratch}/nothing-here")
    assert "nothing-here" in str(err.value)


def test_ids_are_kept_with_their_rows(spark, sf001):
    attached = scoring.attach_programmer_ids(spark, sf001)
    scored = scoring.predict_salaries(spark, sf001)
    per_id = attached.groupBy("programmer_id").count()
    expected = scored.groupBy(F.col("id").alias("programmer_id")).count()
    assert per_id.exceptAll(expected).count() == 0


def test_unseen_labels_score_with_the_keeping_model(spark, sf001):
    kept = scoring.score_profiles_keep_unseen(spark, sf001)
    accepted = scoring.split_rejects(spark, sf001).filter("accepted").count()
    assert kept.count() == accepted
    assert kept.filter(F.col("rate_per_hour").isNull()).count() == 0


def test_scoring_plan_has_no_shuffle_and_no_python(spark, sf001):
    from payspark.operators.scoring import score_profiles
    from payspark.session import read_table

    trained, _ = context.salary_model(spark, sf001)
    df = score_profiles(read_table(spark, sf001, "profiles"), trained.model,
                        context.domains(spark, sf001))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_unseen_labels_all_score_like_no_slot(spark, sf001):
    trained, _ = context.salary_model(spark, sf001, keep_unseen=True)
    accepted = scoring.split_rejects(spark, sf001).filter("accepted").select("id", "submitted_at")
    one = scoring.profiles(spark, sf001).join(accepted.limit(1), ["id", "submitted_at"])
    # the two country names are made up for the test, so the model has never seen them
    pair = one.withColumn("country", F.lit("Atlantis")).unionByName(
        one.withColumn("country", F.lit("Narnia"))
    )
    from payspark.operators.scoring import score_profiles

    rates = score_profiles(pair, trained.model, context.domains(spark, sf001), keep_unseen=True)
    got = rates.select("status", "rate_per_hour").collect()
    assert [r.status for r in got] == ["scored", "scored"]
    assert got[0].rate_per_hour == got[1].rate_per_hour
