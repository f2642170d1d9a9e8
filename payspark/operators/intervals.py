"""How sure a predicted rate is: ranges from the errors on rows that the model was not fitted to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def error_ranges(measured: DataFrame, segment: str, coverage: float = 0.9,
                 least_rows: int = 200) -> DataFrame:
    """(segment, lowest, highest): between which errors (label less prediction) the middle `coverage`
    of a segment's rows lie. `measured` holds the segment, `label` and `predicted`.

    The row with a NULL segment is for all rows together. Segments with fewer than `least_rows` rows
    have none of their own, since their outer quantiles would rest on a handful of errors. The quantiles
    are approximate, with ranks off by at most one in 10,000 rows, so that a segment of any size is
    summed up on each partition first.
    """
    tail = (1 - coverage) / 2
    errors = measured.where(F.col(segment).isNotNull()).select(
        segment, (F.col("label") - F.col("predicted")).alias("error")
    )
    outer = F.percentile_approx("error", [tail, 1 - tail], 10_000)
    ranges = errors.rollup(segment).agg(F.count("*").alias("n"), outer.alias("outer"))
    return ranges.where(F.col(segment).isNull() | (F.col("n") >= least_rows)).select(
        segment, F.col("outer")[0].alias("lowest"), F.col("outer")[1].alias("highest")
    )


def add_ranges(predicted: DataFrame, ranges: DataFrame, segment: str, rate: str) -> DataFrame:
    """Add `rate_low` and `rate_high` around the predicted `rate`, from what `error_ranges` found. The
    range always holds the prediction itself. Segments unknown to `ranges` get the range of all rows."""
    own = ranges.where(F.col(segment).isNotNull()).select(
        segment, F.col("lowest").alias("__lowest"), F.col("highest").alias("__highest")
    )
    overall = ranges.where(F.col(segment).isNull()).agg(
        F.first("lowest").alias("__all_lowest"), F.first("highest").alias("__all_highest")
    )
    lowest = F.least(F.coalesce("__lowest", "__all_lowest"), F.lit(0.0))
    highest = F.greatest(F.coalesce("__highest", "__all_highest"), F.lit(0.0))
    return predicted.join(own, segment, "left").crossJoin(overall).select(
        *predicted.columns, (F.col(rate) + lowest).alias("rate_low"), (F.col(rate) + highest).alias("rate_high")
    )
