"""Reports on typed employments and on the profiles to score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import DEFAULT_SPEC, FeatureSpec


def market_rates(employments: DataFrame) -> DataFrame:
    """Quartiles of the hourly rate by speciality and country, for each of the two alone (the other
    NULL) and overall. A quartile is a rate that occurs: the smallest one that a quarter, half or
    three quarters of the group do not exceed.

    Rows are reduced to counts of each rate first. A task then holds different rates, not employments."""
    places = ["speciality", "country"]
    rate = F.col("rate_per_hour").cast("double").alias("rate")
    counted = employments.groupBy(*places, rate).agg(F.count("*").alias("n"))
    # A missing label and the total over all labels are both NULL; two flags tell them apart.
    both = F.array(F.lit(False), F.lit(True))
    each = counted.select("*", F.explode(both).alias("all_specialities"))
    each = each.select("*", F.explode(both).alias("all_countries"))
    group = [*places, "all_specialities", "all_countries"]
    rates = each.withColumns({
        "speciality": F.when(~F.col("all_specialities"), F.col("speciality")),
        "country": F.when(~F.col("all_countries"), F.col("country")),
    }).groupBy(*group, "rate").agg(F.sum("n").alias("n"))

    whole = Window.partitionBy(*group)
    known = F.when(F.col("rate").isNotNull(), F.col("n"))
    placed = rates.withColumns({
        "up_to": F.sum(known).over(whole.orderBy("rate")), "known": F.sum(known).over(whole),
    })
    quartiles = [
        F.min(F.when(4 * F.col("up_to") >= quarter * F.col("known"), F.col("rate"))).alias(f"rate_p{25 * quarter}")
        for quarter in (1, 2, 3)
    ]
    grouped = placed.groupBy(*group).agg(F.sum("n").alias("n"), *quartiles)
    return grouped.select(
        *places, "n", "rate_p25", "rate_p50", "rate_p75", (160 * F.col("rate_p50")).alias("salary_p50")
    )


def feature_drift(training: DataFrame, scored: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per feature, how far the values of `scored` have moved away from those of `training`, from 0
    (equal shares) to 1, and how many are missing.

    Labels and flags: half the summed differences between the shares of each value. Numbers: the
    largest difference between the shares of rows up to a value. NULL if a side has no values.

    Both tables are read once. Everything after that works on one row per different value. It is not
    filtered, as Spark would move a filter in front of the counting and count again for it.
    """
    columns = [*spec.categorical, *spec.flags, *spec.numeric]

    def stacked(df: DataFrame, trained: int) -> DataFrame:
        texts = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
        long = texts.unpivot([], columns, "column", "value")
        return long.select("column", "value", F.lit(trained).alias("t"), F.lit(1 - trained).alias("s"))

    counts = stacked(training, 1).unionByName(stacked(scored, 0)).groupBy("column", "value").agg(
        F.sum("t").alias("t"), F.sum("s").alias("s")
    )
    value = F.col("value")
    present = {side: F.when(value.isNotNull(), F.col(side)) for side in ("t", "s")}
    totals = counts.groupBy("column").agg(
        F.sum(present["t"]).alias("all_t"), F.sum(present["s"]).alias("all_s")
    )
    is_number = F.col("column").isin(*spec.numeric)
    # Numbers add up from the smallest one; every label stands alone.
    upwards = Window.partitionBy("column", F.when(~is_number, value)).orderBy(
        F.when(is_number, value.cast("long"))
    )
    reached = counts.join(totals, "column").withColumns(
        {f"{side}_reached": F.sum(n).over(upwards) for side, n in present.items()}
    )
    apart = F.when(value.isNotNull(), F.abs(
        F.try_divide("t_reached", "all_t") - F.try_divide("s_reached", "all_s")
    ))
    return reached.groupBy("column").agg(
        F.sum(F.when(value.isNull(), F.col("s")).otherwise(0)).alias("n_missing"),
        F.when(is_number, F.max(apart)).otherwise(F.sum(apart) / 2).alias("drift"),
    )
