"""Lenient casts, boolean text and the missing-column error, on rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from payspark.errors import MissingColumnsError
from payspark.functions.casting import boolean_text, lenient_cast
from payspark.operators.employments import cast_columns


def _cast(spark, values, type_name):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(lenient_cast(F.col("s"), type_name)).collect()]


def test_integers(spark):
    got = _cast(spark, ["3.7", "3.0", " 34", "34.0", "-3", "+5", "many", "thirty", "1e2",
                        "99999999999", "12.", None, ""], "int")
    assert got == [3, 3, 34, 34, -3, 5, None, None, None, None, 12, None, None]


def test_rates(spark):
    got = _cast(spark, ["20.3", " 21.5 ", "20,3", "n/a", "NaN", "Infinity", "73.1", None], "float")
    assert got[0] == pytest.approx(20.3)
    assert got[1] == pytest.approx(21.5)
    assert got[2] is None and got[3] is None
    assert math.isnan(got[4]) and math.isinf(got[5])
    assert got[6] == pytest.approx(73.1) and got[7] is None


def test_booleans(spark):
    got = _cast(spark, ["True", " true ", "TRUE", "1", "yes", "f", "No", "0", "maybe", None],
                "boolean")
    assert got == [True, True, True, True, True, False, False, False, None, None]


def test_dates(spark):
    got = _cast(spark, ["2018-01-02", "2019", "2019-2", "2018-1-5T10:00", "2018-01-02 junk",
                        "01.02.2018", "unknown", "2018-02-30"], "date")
    assert got == [dt.date(2018, 1, 2), dt.date(2019, 1, 1), dt.date(2019, 2, 1),
                   dt.date(2018, 1, 5), dt.date(2018, 1, 2), None, None, None]


def test_boolean_text_ignores_case_and_space(spark):
    df = spark.createDataFrame([(v,) for v in ["True", " True", "TRUE", "1", "false", "maybe", None]],
                               "s string")
    got = [r[0] for r in df.select(boolean_text(F.col("s"))).collect()]
    assert got == ["true", "true", "true", "true", "false", None, None]


def test_missing_columns_are_all_named_before_any_job(spark):
    df = spark.createDataFrame([("1",)], "age string")
    with pytest.raises(MissingColumnsError) as err:
        cast_columns(df, {"age": "int", "team_size": "int", "rate_per_hour": "float"})
    assert err.value.columns == ["rate_per_hour", "team_size"]


def test_texts_that_only_look_like_dates_or_types(spark):
    from payspark.errors import UnknownCastError
    from payspark.operators.employments import cast_columns

    texts = ["12018-01-02", "-2018-01-02", "+2018-01-02", "2018040", "2018-1-2", "2018-01-02 10:00"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [str(r.d) for r in cast_columns(df, {"d": "date"}).collect()]
    assert got == ["None"] * 4 + ["2018-01-02"] * 2
    with pytest.raises(UnknownCastError, match="d to decimal"):
        cast_columns(df, {"d": "decimal"})
