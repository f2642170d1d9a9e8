"""Held-out forecasting: how much should each held-out programmer expect to earn?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.casting import boolean_text
from ..functions.salary import monthly_salary
from ..operators.split import train_test_split
from ..operators.training import TrainedModel, train_forest
from ..schema import DEFAULT_SPEC


def forecast_model(records: DataFrame, key: str = "id", seed: int = 1234) -> TrainedModel:
    """One unbagged tree (depth 5, 32 bins, variance impurity, seed 1234) on the 80% of keys
    that the md5 split assigns to training; encoders fitted on all records.

    The md5 split and the absence of bagging make every prediction reproducible by any engine.
    """
    rows = records.withColumn("education_towards_it", boolean_text(F.col("education_towards_it")))
    return train_forest(rows, F.col(key), DEFAULT_SPEC, num_trees=1, seed=seed, bootstrap=False,
                        split_seed=seed, split_method="md5")


def heldout_forecast(records: DataFrame, key: str = "id", seed: int = 1234) -> DataFrame:
    """(programmer_id, salary_monthly, rate_per_hour) for every held-out record.

    `records` are typed employment records with a unique key and the education flag as a
    boolean or boolean text.
    """
    trained = forecast_model(records, key, seed)
    rows = records.withColumn("education_towards_it", boolean_text(F.col("education_towards_it")))
    held_out = train_test_split(rows, F.col(key), (0.8, 0.2), seed, method="md5").filter(F.col("subset") == "test")
    scored = trained.model.transform(held_out)
    return scored.select(
        F.col(key).alias("programmer_id"),
        monthly_salary(F.col("prediction")).alias("salary_monthly"),
        F.col("prediction").alias("rate_per_hour"),
    )
