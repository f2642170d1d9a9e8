"""Vocabulary order, one-hot layout and the one-valued-column error, on rows built here."""

import pytest
from pyspark.sql import functions as F

from payspark.errors import OneValuedColumnError
from payspark.operators.features import (category_vocabulary, feature_layout, fit_encoders,
                                         index_categories, layout_of, one_hot_slots)
from payspark.schema import FeatureSpec

SPEC = FeatureSpec(numeric=("n",), flags=(), categorical=("c", "d"), label="y")


def _rows(spark, labels):
    return spark.createDataFrame(
        [(str(i), i, lab, "x" if i % 2 else "w", 1.0) for i, lab in enumerate(labels)],
        "src_file string, n int, c string, d string, y double",
    ).withColumn("src_line", F.lit(1).cast("bigint"))


def test_frequency_then_code_point_order(spark):
    rows = _rows(spark, ["z", "z", "b", "a", "B"])
    vocab = {(r.column, r.label): r.idx for r in category_vocabulary(rows, SPEC).collect()}
    assert [lab for (c, lab), _ in sorted(vocab.items(), key=lambda kv: kv[1]) if c == "c"] == [
        "z", "B", "a", "b"]
    model = fit_encoders(rows, SPEC)
    assert model.stages[0].labelsArray[0] == ["z", "B", "a", "b"]


def test_layout_table_matches_fitted_model(spark):
    rows = _rows(spark, ["z", "z", "b", "a", "B"])
    model = fit_encoders(rows, SPEC)
    table = sorted(tuple(r) for r in feature_layout(category_vocabulary(rows, SPEC), SPEC).collect())
    assert table == layout_of(model, SPEC)
    hot = {(r.src_file, r.column): r.hot_slot
           for r in one_hot_slots(category_vocabulary(rows, SPEC), rows, SPEC).collect()}
    assert hot[("2", "c")] is None  # 'b' has the last index: no slot


def test_one_valued_column_is_named(spark):
    rows = _rows(spark, ["a", "a", "a"]).withColumn("d", F.lit("only"))
    with pytest.raises(OneValuedColumnError) as err:
        fit_encoders(rows, SPEC)
    assert err.value.columns == ["c", "d"]


def test_one_valued_column_has_an_empty_block(spark):
    rows = _rows(spark, ["a", "b", "a"]).withColumn("d", F.lit("only"))
    hot = one_hot_slots(category_vocabulary(rows, SPEC), rows, SPEC)
    assert hot.filter(F.col("column") == "d").filter(F.col("hot_slot").isNotNull()).count() == 0
    assert hot.filter(F.col("column") == "c").filter(F.col("hot_slot").isNotNull()).count() == 2


def test_indices_equal_those_of_the_fitted_model(spark):
    rows = _rows(spark, ["z", "z", "b", "a", "B"])
    fitted = fit_encoders(rows, SPEC).stages[0].transform(rows).select("src_file", "c_index", "d_index")
    joined = index_categories(category_vocabulary(rows, SPEC), rows, SPEC, keep=["src_file"])
    assert sorted(joined.collect()) == sorted(fitted.collect())
