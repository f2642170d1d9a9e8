"""Turning repeated submissions into a history of what held when.

One programmer may submit as often as all others together, so no step gathers a programmer's rows in
one task. Runs are found within each day; one summary row for each day then carries them over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import PROFILE_REQUIRED, UUID_PATTERN

PROFILE_FIELDS = PROFILE_REQUIRED[1:]


def profile_history(profiles: DataFrame, fields=PROFILE_FIELDS) -> DataFrame:
    """One row for each unbroken run of equal profiles of a programmer: id, valid_from, valid_to and the
    profile.

    valid_to is where the next run begins, NULL for the last. Ids that differ only in case are one
    programmer; rows whose id is not a UUID are left out. Of different profiles submitted at the same
    instant the greatest counts, compared field by field with NULL lowest.
    """
    day = F.date_trunc("day", "submitted_at")
    submitted = (
        profiles.filter(F.col("id").rlike(UUID_PATTERN))
        .groupBy(F.lower("id").alias("id"), day.alias("day"), F.col("submitted_at").alias("at"))
        .agg(F.max(F.struct(*fields)).alias("profile"))
    )
    within = Window.partitionBy("id", "day").orderBy("at")
    runs = (
        submitted.withColumn("previous", F.lag("profile").over(within))
        .filter(~F.col("profile").eqNullSafe(F.col("previous")))
        .select("id", "day", "at", "profile", F.lead("at").over(within).alias("next"))
    )

    days = runs.groupBy("id", "day").agg(
        F.min_by(F.struct("at", "next", "profile"), "at").alias("first"),
        F.max_by("profile", "at").alias("last"),
    )
    across = Window.partitionBy("id").orderBy("day")
    goes_on = F.col("first.profile").eqNullSafe(F.lag("last").over(across))
    carried = days.select(
        "id", "day", F.col("first.at").alias("first"), goes_on.alias("goes_on"),
        F.when(goes_on, F.col("first.next")).otherwise(F.col("first.at")).alias("begins"),
    )
    later = F.first("begins", ignorenulls=True).over(across.rowsBetween(1, Window.unboundedFollowing))
    carried = carried.select("id", "day", "first", "goes_on", later.alias("later"))
    return (
        runs.join(carried, ["id", "day"])
        .filter(~(F.col("goes_on") & (F.col("at") == F.col("first"))))
        .select(
            "id",
            F.col("at").alias("valid_from"),
            F.coalesce("next", "later").alias("valid_to"),
            *[F.col("profile")[name].alias(name) for name in fields],
        )
    )
