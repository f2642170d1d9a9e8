"""Dataset profiles: exact and approximate column summaries, and one-valued columns per feed.

Each profile is one aggregation pass over the rows (partial aggregates per partition, then a
single small merge) followed by a narrow reshape into one row per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import CATEGORICAL_COLUMNS, INT_COLUMNS, LABEL_COLUMN, MODEL_COLUMNS

_NUMERIC = INT_COLUMNS + (LABEL_COLUMN,)


def _not_nan(c: str, df: DataFrame) -> Column:
    x = F.col(c)
    if df.schema[c].dataType.typeName() in ("float", "double"):
        return F.when(~F.isnan(x), x)
    return x


def _as_number(c: str, df: DataFrame) -> Column:
    kind = df.schema[c].dataType.typeName()
    x = _not_nan(c, df)
    if kind == "boolean":
        return x.cast("int").cast("double")
    if kind == "date":
        return F.unix_date(x).cast("double")
    return x.cast("double")


def profile_dataset(typed: DataFrame, columns=MODEL_COLUMNS) -> DataFrame:
    """(column, n_null, min_value, max_value, labels) per column of typed rows.

    Numbers, booleans (0/1) and dates (days since 1970-01-01) get a range, ignoring NaN; text
    columns get their distinct non-NULL labels sorted by code point. Rows are first reduced to one
    per column and label, so only distinct labels come together.
    """
    empty = F.lit(None).cast("double")
    entries = []
    for c in columns:
        is_text = typed.schema[c].dataType.typeName() == "string"
        label = F.col(c) if is_text else F.lit(None).cast("string")
        number = empty if is_text else _as_number(c, typed)
        entries.append(
            F.struct(
                F.lit(c).alias("column"),
                F.lit(is_text).alias("is_text"),
                label.alias("label"),
                number.alias("number"),
                F.col(c).isNull().alias("missing"),
            )
        )
    per_label = (
        typed.select(F.inline(F.array(*entries)))
        .groupBy("column", "is_text", "label")
        .agg(
            F.count_if("missing").alias("n_null"),
            F.min("number").alias("low"),
            F.max("number").alias("high"),
        )
    )
    labels = F.when(F.first("is_text"), F.array_sort(F.collect_list("label")))
    return per_label.groupBy("column").agg(
        F.sum("n_null").alias("n_null"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
        labels.alias("labels"),
    )


def profile_dataset_approx(typed: DataFrame, columns=MODEL_COLUMNS, lg_config_k: int = 14,
                           accuracy: int = 10_000) -> DataFrame:
    """(column, n_distinct, p50, p90): HyperLogLog distinct counts and approximate percentiles.

    Distinct counts come from mergeable HLL sketches (lgConfigK 14: about 0.8% relative standard
    error, far inside 5%) over each value's text; percentiles from Spark's quantile summaries
    with ranks within 1/accuracy of the rows. Each partition keeps one fixed-size sketch per
    column, however many rows it holds, and only sketches are shuffled.
    """
    aggs = []
    entries = []
    for i, c in enumerate(columns):
        aggs.append(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), lg_config_k))
            .alias(f"d{i}")
        )
        if c in _NUMERIC:
            aggs.append(
                F.percentile_approx(_not_nan(c, typed).cast("double"), [0.5, 0.9], accuracy)
                .alias(f"p{i}")
            )
            p50, p90 = F.col(f"p{i}")[0], F.col(f"p{i}")[1]
        else:
            p50 = p90 = F.lit(None).cast("double")
        entries.append(
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"d{i}").cast("bigint").alias("n_distinct"),
                p50.cast("double").alias("p50"),
                p90.cast("double").alias("p90"),
            )
        )
    return typed.agg(*aggs).select(F.inline(F.array(*entries)))


def one_valued_columns(rows: DataFrame, feed: str, columns=CATEGORICAL_COLUMNS) -> DataFrame:
    """(feed, column, label) for each feed and categorical column whose rows share one label.

    min == max per feed and column decides it: a mergeable aggregate, so a feed holding a third
    of all rows is combined on every partition before the shuffle like any other.
    """
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}__lo"), F.max(c).alias(f"{c}__hi")]
    per_feed = rows.groupBy(feed).agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.when(F.col(f"{c}__lo") == F.col(f"{c}__hi"), F.col(f"{c}__lo")).alias("label"),
            )
            for c in columns
        ]
    )
    return (
        per_feed.select(feed, F.inline(entries))
        .filter(F.col("label").isNotNull())
        .select(feed, "column", "label")
    )
