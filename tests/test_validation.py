"""Cross-validation, single changes, and models that stay apart."""

import pytest
from pyspark.sql import functions as F

from payspark.functions.messages import any_true, message_list
from payspark.operators import employments
from payspark.operators.domains import Domains
from payspark.operators.training import train_forest
from payspark.plans import context, scoring, training


def test_every_row_is_predicted_by_a_model_that_never_saw_it(spark, sf01):
    rows = training.cross_validate_model(spark, sf01)
    usable = context.usable_rows(spark, sf01)
    names = ["src_file", "src_line", "label"]
    expected = usable.select("src_file", "src_line", F.col("rate_per_hour").cast("double").alias("label"))
    assert rows.select(*names).exceptAll(expected).count() == 0
    assert rows.count() == expected.count()
    per_row = rows.groupBy("src_file", "src_line").agg(F.count_distinct("fold").alias("folds"))
    assert per_row.agg(F.max("folds")).first()[0] == 1
    folds = rows.dropDuplicates(["src_file", "src_line"]).groupBy("fold").count().collect()
    total = sum(row["count"] for row in folds)
    assert len(folds) == 5 and all(0.18 <= row["count"] / total <= 0.22 for row in folds)
    assert rows.groupBy("fold").agg(F.count_distinct("predicted").alias("n")).agg(F.max("n")).first()[0] <= 32
    mean = rows.agg(F.avg("label")).first()[0]
    error, plain = rows.agg(
        F.avg(F.abs(F.col("label") - F.col("predicted"))), F.avg(F.abs(F.col("label") - mean))
    ).first()
    assert error <= 0.9 * plain


def test_single_changes_cover_every_scored_profile(spark, sf001):
    changes = scoring.find_best_single_change(spark, sf001)
    scored = scoring.predict_salaries(spark, sf001)
    assert changes.count() == 8 * scored.count()
    rates = changes.select("id", "submitted_at", F.col("current_rate").alias("rate_per_hour"))
    assert rates.exceptAll(scored.drop("salary_monthly").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(8)))).drop("n")).count() == 0
    assert changes.where("lowest_rate > current_rate or current_rate > best_rate").count() == 0


def test_copies_are_looked_for_in_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(employments, "ROWS_PER_PARTITION", 10)
    rows = spark.range(50).select((F.col("id") % 30).alias("n"), F.when(F.col("id") % 30 > 4, "x").alias("text"))
    distinct = employments.dedupe_rows(rows)
    assert distinct.rdd.getNumPartitions() == 5
    assert sorted(r.n for r in distinct.collect()) == list(range(30))


def test_single_changes_are_never_held_on_the_driver(spark, sf001, capsys):
    """Profiles are small on disk and many times larger in memory, so they are merged, not broadcast."""
    scoring.find_best_single_change(spark, sf001).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") >= 2 and "Broadcast" not in plan


def test_retraining_leaves_other_jobs_their_model(spark, sf001):
    training.train_salary_model(spark, sf001)
    before = training.evaluate_heldout_error(spark, sf001).first()
    training.retrain_with_inserts(spark, sf001)
    assert training.evaluate_heldout_error(spark, sf001).first() == before


def test_saved_models_remember_their_split(spark, sf001, scratch):
    """The error of a model loaded later is that of the rows held out when it was fitted."""
    labels = Domains.from_table(spark.read.parquet(f"{sf001}/label_domains.parquet"))
    from payspark.plans.employments import export_employments_csv
    from payspark.operators.quality import FEATURE_COLUMNS

    raw = spark.read.parquet(f"{sf001}/employment_rows.parquet")
    export_employments_csv(raw, f"{scratch}/a [1] 100% {{x}}")
    report = training.train_from_csv(
        spark, f"{scratch}/a \\[1\\] 100% \\{{x\\}}", f"{scratch}/model", labels, f"{scratch}/validated"
    ).first()
    assert report.n_read == raw.count()
    assert 0.79 <= report.n_train / (report.n_train + report.n_test) <= 0.81
    rows = context.read_training_table(spark, f"{scratch}/validated", FEATURE_COLUMNS)
    again = training.evaluate_saved_model(f"{scratch}/model", rows, list(FEATURE_COLUMNS)).first()
    assert again.n == report.n_test and again.mse == pytest.approx(report.mse)


def test_changed_label_lists_give_a_new_model(spark, sf001, scratch):
    for name in ("employment_rows", "label_domains"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    before, _ = context.salary_model(spark, scratch)
    assert context.salary_model(spark, scratch)[0] is before
    labels = spark.read.parquet(f"{sf001}/label_domains.parquet").where("label <> 'hybrid'")
    labels.write.mode("overwrite").parquet(f"{scratch}/label_domains.parquet")
    after, _ = context.salary_model(spark, scratch)
    assert after.metrics["n_rows"] < before.metrics["n_rows"]


def test_too_many_labels_are_refused(spark, sf001, monkeypatch):
    from payspark.errors import LookupTooLargeError
    from payspark.operators import training as fits

    monkeypatch.setattr(fits, "MOST_LABELS", 5)
    with pytest.raises(LookupTooLargeError):
        train_forest(context.usable_rows(spark, sf001), ["src_file", "src_line"])


def test_partitions_searched_for_copies_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(employments, "ROWS_PER_PARTITION", 1)
    rows = spark.range(300).selectExpr("id % 250 as a", "id % 250 % 7 as b")
    distinct = employments.dedupe_rows(rows)
    assert distinct.rdd.getNumPartitions() == employments.MOST_PARTITIONS == 200
    assert sorted(row.a for row in distinct.collect()) == list(range(250))


def test_a_row_is_flagged_if_it_has_messages(spark):
    rows = [(a, b) for a in (True, False, None) for b in (True, False, None)]
    checks = [(F.col("a"), "a:wrong"), (F.col("b"), "b:wrong")]
    found = spark.createDataFrame(rows, "a boolean, b boolean").select(
        any_true(checks).alias("flagged"), message_list(checks).alias("messages")
    )
    assert [row.flagged for row in found.collect()] == [True in row for row in rows]
    assert all(row.flagged == bool(row.messages) for row in found.collect())
