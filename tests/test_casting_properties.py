"""Lenient casts agree with a plain-Python statement of the same rules on generated text."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from payspark.functions.casting import lenient_cast

TEXT = st.text(alphabet=" \t0123456789+-.eEaxnNfItTrRuUyYsS", min_size=0, max_size=8)
INT32 = (-(2 ** 31), 2 ** 31 - 1)


def int_rule(s):
    m = re.fullmatch(r"[ \t]*([+-]?[0-9]+)(\.[0-9]*)?[ \t]*", s)
    if not m:
        return None
    v = int(m.group(1))
    return v if INT32[0] <= v <= INT32[1] else None


def float_rule(s):
    t = s.strip(" \t")
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    if re.fullmatch(r"[+-]?(nan|inf|infinity)", t.lower()):
        return float(t.lower().replace("infinity", "inf"))
    return None


def bool_rule(s):
    t = s.strip(" \t").lower()
    if t in ("t", "true", "y", "yes", "1"):
        return True
    if t in ("f", "false", "n", "no", "0"):
        return False
    return None


def _cast_all(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return df.select(
        "s",
        lenient_cast(F.col("s"), "int").alias("i"),
        lenient_cast(F.col("s"), "float").alias("f"),
        lenient_cast(F.col("s"), "boolean").alias("b"),
    ).collect()


@settings(max_examples=6, deadline=None)
@given(st.lists(TEXT, min_size=40, max_size=40))
def test_casts_follow_the_rules(spark, values):
    for row in _cast_all(spark, values):
        assert row.i == int_rule(row.s), row.s
        assert row.b == bool_rule(row.s), row.s
        want = float_rule(row.s)
        if want is None:
            assert row.f is None, row.s
        elif math.isnan(want):
            assert math.isnan(row.f), row.s
        elif math.isinf(want) or abs(want) > 3.4e38:
            assert math.isinf(row.f) and (row.f > 0) == (want > 0), row.s
        else:
            assert math.isclose(row.f, want, rel_tol=1e-6, abs_tol=1e-38), row.s
