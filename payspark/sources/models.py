"""Saving and loading the fitted encoders and forest together.

A model path holds one folder for each model saved to it, and the table `saved` that lists those
completely written. A new model counts from the moment it is listed: if saving fails before, the
model before it stays in use. Earlier models are kept, with the time at which each took over.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.errors.exceptions.captured import CapturedException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..errors import ModelNotFoundError, ModelNotSavedError
from ..session import collect_bounded

#: Models that `models_in_force` loads at most.
MOST_MODELS = 1000


def save_model(model: PipelineModel, path: str, about: dict | None = None,
               takes_over: str | None = None) -> str:
    """Write the model and make it the one in use at the path. Call it only after a successful fit.
    `about` is what `describe_model` gives back, such as how the rows were split. `takes_over` is the
    time from which the model is in force, as ISO text with its zone; without it that is now."""
    name = uuid.uuid4().hex
    since = F.lit(takes_over).cast("timestamp") if takes_over else F.current_timestamp()
    entry = SparkSession.active().range(1).select(
        F.lit(name).alias("model"), since.alias("saved_at"),
        F.lit(json.dumps(about or {})).alias("about"),
    )
    try:
        model.write().save(f"{path}/{name}")
        entry.write.mode("append").parquet(f"{path}/saved")
    except (Py4JJavaError, CapturedException) as exc:
        raise ModelNotSavedError(path) from exc
    return path


def _saved(path: str) -> DataFrame:
    try:
        return SparkSession.active().read.parquet(f"{path}/saved")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        raise ModelNotFoundError(path) from exc


def _in_use(path: str, column: str) -> str:
    return _saved(path).agg(F.max_by(column, "saved_at")).first()[0]


def load_model(path: str) -> PipelineModel:
    """Load the model saved last; a path without one is an error naming the path."""
    return PipelineModel.load(f"{path}/{_in_use(path, 'model')}")


def describe_model(path: str) -> dict:
    """What was saved about the model in use."""
    return json.loads(_in_use(path, "about"))


def models_in_force(path: str) -> list[tuple[int | None, PipelineModel]]:
    """Every model saved at the path, in the order in which they took over, with that time in
    microseconds since 1970. The first has None: it also stands for all time before."""
    saved = _saved(path).select(F.unix_micros("saved_at").alias("since"), "model")
    rows = sorted(collect_bounded(saved, MOST_MODELS, "saved models"))
    return [
        (row.since if place else None, PipelineModel.load(f"{path}/{row.model}"))
        for place, row in enumerate(rows)
    ]
