"""Training, splitting and evaluation laws on the shared tables."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from payspark.operators.split import employment_key, fitted_weights, train_test_split
from payspark.plans import context, training
from payspark.sources.models import load_model, save_model


def test_split_is_repeatable_whatever_the_partitioning(spark, sf01):
    rows = context.usable_rows(spark, sf01)
    one = train_test_split(rows.coalesce(1), employment_key()).select("src_file", "src_line", "subset")
    many = train_test_split(rows.repartition(7), employment_key()).select("src_file", "src_line", "subset")
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    share = one.agg(F.avg((F.col("subset") == "train").cast("double"))).first()[0]
    assert 0.79 <= share <= 0.81
    assert one.count() == rows.count()


def test_train_salary_model_report(spark, sf01):
    row = training.train_salary_model(spark, sf01).first()
    assert row.n_train + row.n_test == row.n_rows
    assert 0.79 <= row.n_train / row.n_rows <= 0.81
    assert row.num_trees == 1
    vocab = training.category_vocabulary(spark, sf01)
    widths = vocab.groupBy("column").count().agg(F.sum(F.col("count") - 1)).first()[0]
    assert row.num_features == 7 + widths
    held_out = training.evaluate_heldout_error(spark, sf01).first()
    assert abs(held_out.rmse ** 2 - held_out.mse) <= 1e-12 * held_out.mse
    labels = training.train_test_split(spark, sf01).filter("subset = 'test'").join(
        context.usable_rows(spark, sf01), ["src_file", "src_line"]
    ).dropDuplicates(["src_file", "src_line"])
    assert held_out.n == row.n_test
    variance = (
        training.fit_unbagged_tree(spark, sf01).filter("subset = 'test'")
        .agg(F.var_pop("label")).first()[0]
    )
    assert 0 <= held_out.mse <= 0.6 * variance
    assert labels.count() > 0


def test_forest_of_200_trees(spark, sf001):
    row = training.train_salary_model_200_trees(spark, sf001).first()
    assert row.num_trees == 200
    assert 0.69 <= row.n_train / row.n_rows <= 0.71
    assert row.rmse > 0


def test_unbagged_tree_is_exactly_reproducible(spark, sf001):
    from payspark.operators.training import train_forest

    rows = context.usable_rows(spark, sf001)
    a = train_forest(rows.coalesce(1), employment_key(), bootstrap=False)
    b = train_forest(rows.repartition(5), employment_key(), bootstrap=False)
    pa = a.model.transform(rows).select("src_file", "src_line", "prediction")
    pb = b.model.transform(rows).select("src_file", "src_line", "prediction")
    assert pa.exceptAll(pb).count() == 0
    # identical predictions; the mean's float sum may add them in another order
    assert a.metrics["mse"] == pytest.approx(b.metrics["mse"], rel=1e-12)


def test_retrain_with_inserts_counts_each_event_once(spark, sf01):
    # the 80/20 share is a law of the hash split for tables of at least 10,000 rows
    row = training.retrain_with_inserts(spark, sf01).first()
    inserts = spark.read.parquet(f"{sf01}/employment_inserts.parquet")
    distinct_finite = inserts.dropDuplicates(["event_id"]).filter(~F.isnan("rate_per_hour")).count()
    assert row.n_inserts == distinct_finite
    assert row.n_rows == context.usable_rows(spark, sf01).count() + row.n_inserts
    assert 0.79 <= row.n_train / row.n_rows <= 0.81


def test_partitions_are_those_asked_for(spark, sf001):
    from payspark.operators.training import train_forest

    rows = context.usable_rows(spark, sf001)
    assert train_forest(rows, employment_key(), partitions=3).metrics["partitions"] == 3


def test_partitions_of_a_fit_are_bounded(spark, sf001, monkeypatch):
    from payspark.operators import training as fits

    rows = context.usable_rows(spark, sf001)
    monkeypatch.setattr(fits, "ROWS_PER_PARTITION", 1)
    assert rows.count() > fits.MOST_PARTITIONS == fits.training_partitions(rows)


def test_rows_are_validated_once_for_all_models(spark, sf001, monkeypatch):
    training.train_salary_model(spark, sf001)
    monkeypatch.setattr(context, "annotate_employments", None)
    rows = training.fit_unbagged_tree(spark, sf001)
    held_out = training.evaluate_heldout_error(spark, sf001).first()
    assert 0 < held_out.n < rows.count()
    assert training.retrain_with_inserts(spark, sf001).first().n_rows > rows.count()


def test_parted_tables_are_written_without_sorting(spark, scratch, monkeypatch):
    """Spark sorts each task's rows by the parting column unless it may keep several files open."""
    from pyspark.sql import DataFrameWriter

    from payspark.session import write_parted

    key, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet

    def parquet(self, *args, **kwargs):
        seen.append(int(spark.conf.get(key)))
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    before = spark.conf.get(key, None)
    rows = spark.range(100).withColumn("even", F.col("id") % 2 == 0)
    write_parted(rows, "even", f"{scratch}/rows")
    assert seen == [8] and spark.conf.get(key, None) == before
    found = spark.read.parquet(f"{scratch}/rows").select("id", F.col("even").cast("boolean"))
    assert found.exceptAll(rows).count() == 0 and found.count() == 100


def test_no_usable_rows_is_an_error(spark, sf001):
    from payspark.errors import EmptyTrainingSetError
    from payspark.operators.training import train_forest

    with pytest.raises(EmptyTrainingSetError):
        train_forest(context.usable_rows(spark, sf001).limit(0), employment_key())


def test_unseen_labels_set_no_slot(spark, sf001):
    from payspark.operators.training import train_forest

    rows = context.usable_rows(spark, sf001)
    kept = train_forest(rows, employment_key(), keep_unseen=True)
    labels = training.category_vocabulary(spark, sf001).count()
    assert kept.num_features == 7 + labels
    unseen = rows.limit(1).withColumn("country", F.lit("Atlantis"))
    encoded = kept.model.stages[1].transform(kept.model.stages[0].transform(unseen)).first()
    assert encoded.country_index_onehot.numNonzeros() == 0


def test_fitted_weights_meet_the_share_in_small_tables(spark):
    for seed in range(5):
        rows = spark.range(40)
        weights = fitted_weights(rows, "id", seed=seed)
        split = train_test_split(rows, "id", weights, seed)
        assert split.filter("subset = 'train'").count() == 32
    assert fitted_weights(spark.range(0), "id") == pytest.approx((0.8, 0.2))


def test_a_failed_save_keeps_the_model_in_use(spark, scratch):
    """The second model cannot be written, as one of its stages is none."""
    rows = spark.createDataFrame([("a",), ("b",), ("b",)], "c string")
    path = f"{scratch}/model"
    first = StringIndexer(inputCol="c", outputCol="first").fit(rows)
    save_model(PipelineModel([first]), path)
    with pytest.raises(Exception):
        save_model(PipelineModel([first, None]), path)
    assert load_model(path).stages[0].getOutputCol() == "first"
    save_model(PipelineModel([first.copy().setOutputCol("second")]), path)
    assert load_model(path).stages[0].getOutputCol() == "second"


def test_rows_of_large_tables_are_dealt_evenly_without_sorting_them(spark, monkeypatch):
    from payspark.operators import training as fits

    monkeypatch.setattr(fits, "MOST_PARTITIONS", 4)
    with fits.dealt(spark.range(0, 4000, 1, 1).selectExpr("id", "id % 7 as other"), 4) as rows:
        parts = rows.rdd.map(lambda row: row.id).glom().collect()
    assert sorted(sum(parts, [])) == list(range(4000))
    assert [len(part) for part in parts] == [1000] * 4
    assert all(part == sorted(part) for part in parts)
    assert spark.conf.get("spark.sql.execution.sortBeforeRepartition") == "true"
