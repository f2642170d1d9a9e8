"""A profile of the employment data after each delivery, from summaries of the deliveries.

A delivery is summed up once, when it arrives, in counts and mergeable sketches of fixed size. Later
profiles merge the stored summaries and never read a delivery's rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import MODEL_COLUMNS
from .profiling import _NUMERIC, _not_nan

#: Distinct counts are off by 0.8 % (standard error), ranks by 0.4 % at most in 99 of 100 sketches.
DISTINCT_SIZE = 14
RANK_SIZE = 1000


def summarize_deliveries(typed: DataFrame, delivery: str = "src_file", columns=MODEL_COLUMNS) -> DataFrame:
    """(delivery, column, n_rows, n_null, distinct, ranks): one row for each delivery and column.

    `distinct` and `ranks` are sketches; text and other columns without a median have no ranks. Rows are
    summed up on each partition first, so a delivery of any size costs one row per partition to shuffle.
    """
    sums, entries = [F.count("*").alias("n_rows")], []
    for place, c in enumerate(columns):
        sums.append(F.count_if(F.col(c).isNull()).alias(f"n{place}"))
        sums.append(F.hll_sketch_agg(F.col(c).cast("string"), DISTINCT_SIZE).alias(f"d{place}"))
        ranks = F.lit(None).cast("binary")
        if c in _NUMERIC:
            numbers = _not_nan(c, typed).cast("double")
            sums.append(F.kll_sketch_agg_double(numbers, RANK_SIZE).alias(f"r{place}"))
            ranks = F.col(f"r{place}")
        entries.append(F.struct(
            F.lit(c).alias("column"), "n_rows", F.col(f"n{place}").alias("n_null"),
            F.col(f"d{place}").alias("distinct"), ranks.alias("ranks"),
        ))
    return typed.groupBy(delivery).agg(*sums).select(delivery, F.inline(F.array(*entries)))


def add_deliveries(typed: DataFrame, path: str, delivery: str = "src_file") -> None:
    """Sum up new deliveries and add them to the summaries kept at `path`."""
    summaries = summarize_deliveries(typed, delivery).withColumn("added_at", F.current_timestamp())
    summaries.write.mode("append").parquet(path)


def profile_deliveries(summaries: DataFrame, delivery: str = "src_file") -> DataFrame:
    """(delivery, column, n_rows, n_null, n_distinct, p50) over each delivery and all before it, in the
    order of their names. Of a delivery that was added repeatedly, the latest summary counts."""
    values = ["n_rows", "n_null", "distinct", "ranks"]
    latest = summaries.groupBy(delivery, "column").agg(F.max_by(F.struct(*values), "added_at").alias("s"))
    so_far = Window.partitionBy("column").orderBy(delivery).rowsBetween(Window.unboundedPreceding, 0)
    merged = latest.select(
        delivery, "column",
        F.sum("s.n_rows").over(so_far).alias("n_rows"),
        F.sum("s.n_null").over(so_far).alias("n_null"),
        F.hll_union_agg("s.distinct").over(so_far).alias("distinct"),
        F.kll_merge_agg_double("s.ranks").over(so_far).alias("ranks"),
    )
    known = F.kll_sketch_get_n_double("ranks") > 0
    return merged.select(
        delivery, "column", "n_rows", "n_null",
        F.hll_sketch_estimate("distinct").alias("n_distinct"),
        F.when(known, F.kll_sketch_get_quantile_double("ranks", F.lit(0.5))).alias("p50"),
    )
