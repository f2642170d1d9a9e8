"""How far a saved model is from the rates really paid, day by day, as new employments come in.

Each micro-batch leaves the sums of its days under its own number, and the report adds them up, so that
an event may come in however late and no event is scored twice.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.time import utc_day
from ..operators.scoring import as_model_input, predict, unseen_errors
from ..plans import context
from ..schema import DEFAULT_SPEC, INSERT_SCHEMA, FeatureSpec
from ..session import new_work_dir, table_path
from ..sources.models import load_model
from .common import (
    FILES_PER_BATCH,
    STATE_PARTITIONS,
    as_stream_path,
    file_stream,
    read_batches,
    start,
    use_rocksdb_state,
)

DAY_SUMS = (
    "day date, n_events bigint, n_scored bigint, rates double, predictions double, squares double"
)


def error_sums(events: DataFrame, model: PipelineModel, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Per UTC day of `inserted_at`: events, scored events, and over these the sums of rates,
    predictions and squared errors. Events without a finite rate, with a missing feature or with a
    label that the model never saw are not scored."""
    rate = F.col(spec.label).cast("double")
    usable = rate.isNotNull() & ~F.isnan(rate) & (F.abs(rate) != float("inf"))
    for column in (*spec.plain, *spec.categorical):
        usable = usable & F.col(column).isNotNull()
    staged = as_model_input(events).withColumn("day", utc_day("inserted_at"))
    usable = usable & (F.size(unseen_errors(model)) == 0)
    scored = predict(model, staged, usable, spec, output="predicted", salary=None)
    predicted = F.col("predicted")
    paid = F.when(predicted.isNotNull(), rate)
    return scored.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(predicted).alias("n_scored"),
        F.sum(paid).alias("rates"),
        F.sum(predicted).alias("predictions"),
        F.sum(F.pow(paid - predicted, 2)).alias("squares"),
    )


def start_model_monitoring(spark: SparkSession, source: str, model: PipelineModel, report: str,
                           checkpoint: str, available_now: bool = True,
                           max_files_per_trigger: int | None = FILES_PER_BATCH,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Keep a model's daily error sums over an insert stream under `report`; each event_id counts once.
    `read_model_errors` gives the report."""
    use_rocksdb_state(spark)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        error_sums(batch, model).write.mode("overwrite").parquet(f"{report}/batch={batch_id}")

    stream = file_stream(spark, source, INSERT_SCHEMA, max_files_per_trigger)
    events = stream.dropDuplicates(["event_id"])
    writer = events.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start(writer, spark, state_partitions)


def read_model_errors(spark: SparkSession, report: str) -> DataFrame:
    """One row per day that has events: how many, how many could not be scored, and over the others the
    mean rate, the mean prediction and the mean squared error, NULL if there are none."""
    days = read_batches(spark, report, DAY_SUMS).groupBy("day")
    names = ("n_events", "n_scored", "rates", "predictions", "squares")
    scored = F.nullif("n_scored", F.lit(0))
    return days.agg(*[F.sum(c).alias(c) for c in names]).select(
        "day",
        "n_events",
        (F.col("n_events") - F.col("n_scored")).alias("n_unscored"),
        (F.col("rates") / scored).alias("mean_rate"),
        (F.col("predictions") / scored).alias("mean_predicted"),
        (F.col("squares") / scored).alias("mse"),
    )


def monitor_model_on_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the inserted employments past the saved model and return its errors per day."""
    _, path = context.salary_model(spark, tables_dir)
    work = new_work_dir(spark, "model-monitoring")
    start_model_monitoring(
        spark, as_stream_path(table_path(tables_dir, "employment_inserts")), load_model(path),
        f"{work}/report", f"{work}/checkpoint", state_partitions=STATE_PARTITIONS,
    ).awaitTermination()
    return read_model_errors(spark, f"{work}/report")
