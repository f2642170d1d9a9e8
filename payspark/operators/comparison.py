"""Rates compared among employments that are alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Employments that share these are alike.
ALIKE = ("country", "speciality", "experience_years_it", "form_of_employment", "full_time")


def pay_gap(employments: DataFrame, alike=ALIKE) -> DataFrame:
    """What women earn relative to men, per country and (country NULL) over all countries.

    `raw_ratio` divides the mean rates. `like_ratio` sets women for whom a man's employment is alike
    against the mean rate of those men. A ratio is NULL if a side is empty or its divisor is 0. Rows are
    reduced to sums for each kind of employment first, so no woman is joined with any man.
    """
    rate = F.col("rate_per_hour").cast("double")
    woman, man = F.col("sex") == "F", F.col("sex") == "M"
    kinds = employments.groupBy(*alike).agg(
        F.count_if(woman).alias("women"), F.sum(F.when(woman, rate)).alias("paid_women"),
        F.count_if(man).alias("men"), F.sum(F.when(man, rate)).alias("paid_men"),
    )
    both = (F.col("women") > 0) & (F.col("men") > 0)
    mean_women, mean_men = (
        F.try_divide(F.sum(f"paid_{side}"), F.sum(side)) for side in ("women", "men")
    )
    men_alike = F.sum(F.when(both, F.col("women") * F.col("paid_men") / F.col("men")))
    return kinds.rollup("country").agg(
        F.sum("women").alias("n_women"),
        F.sum("men").alias("n_men"),
        F.try_divide(mean_women, mean_men).alias("raw_ratio"),
        F.coalesce(F.sum(F.when(both, F.col("women"))), F.lit(0)).alias("n_matched"),
        F.try_divide(F.sum(F.when(both, F.col("paid_women"))), men_alike).alias("like_ratio"),
    )


def compare_with_peers(events: DataFrame, employments: DataFrame, reach: int = 2) -> DataFrame:
    """Where each event's rate stands among its peers: employments with the same speciality and country
    and an experience at most `reach` years away.

    Returns (event_id, n_peers, share_lower, share_higher, peer_p50); `peer_p50` is the smallest peer rate
    that half of the peers do not exceed. Without peers all but n_peers are NULL, and so are the shares of
    an event whose rate is not finite. Rates compare as 32-bit floats.

    Peers are counted by rate before they meet an event, and the rates asked for take their place among
    the counts. The work grows with the number of different rates, not with events times peers.
    """
    group = ["speciality", "country", "years"]
    years = F.col("experience_years_it").cast("long")
    rate = F.col("rate_per_hour").cast("float")
    counted = employments.groupBy("speciality", "country", years.alias("own"), rate.alias("rate")).count()
    near = counted.withColumn("years", F.explode(F.sequence(F.col("own") - reach, F.col("own") + reach)))
    asked = events.select(
        "event_id", "speciality", "country", years.alias("years"),
        F.coalesce(rate, F.lit(float("nan")).cast("float")).alias("rate"),
    )
    rates = near.select(*group, "rate", "count").unionByName(
        asked.select(*group, "rate").distinct().withColumn("count", F.lit(0).cast("long"))
    ).groupBy(*group, "rate").agg(F.sum("count").alias("n"))

    whole = Window.partitionBy(*group)
    placed = rates.withColumns({
        "up_to": F.sum("n").over(whole.orderBy("rate")), "n_peers": F.sum("n").over(whole),
    })
    half = (F.col("n") > 0) & (2 * F.col("up_to") >= F.col("n_peers"))
    placed = placed.withColumn("peer_p50", F.min(F.when(half, F.col("rate"))).over(whole).cast("double"))
    finite = ~F.isnan("rate") & (F.abs("rate") != float("inf"))
    lower, higher = F.col("up_to") - F.col("n"), F.col("n_peers") - F.col("up_to")
    return asked.join(placed, [*group, "rate"], "left").select(
        "event_id",
        F.coalesce("n_peers", F.lit(0)).alias("n_peers"),
        F.when(finite, F.try_divide(lower, "n_peers")).alias("share_lower"),
        F.when(finite, F.try_divide(higher, "n_peers")).alias("share_higher"),
        "peer_p50",
    )
