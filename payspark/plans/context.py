"""What the jobs share: the label domains, the validated employment tables and trained models.

A model is trained once per session, tables folder and settings and then reused, as the service
keeps its model for the life of the process; `train_salary_model` always retrains.
"""

from __future__ import annotations

import threading
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.domains import Domains
from ..operators.quality import TRAINING_COLUMNS, annotate_employments, training_rows
from ..operators.split import employment_key
from ..operators.training import TrainedModel, train_forest
from ..session import new_work_dir, read_table, table_path, write_parted
from ..sources.models import save_model

_lock = threading.Lock()
_models: dict = {}
_validated: dict = {}


def domains(spark: SparkSession, tables_dir: str) -> Domains:
    """The documented label lists of a tables folder, as they are now."""
    return Domains.from_table(read_table(spark, tables_dir, "label_domains"))


def raw_employments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "employment_rows")


def usable_rows(spark: SparkSession, tables_dir: str, extra=()) -> DataFrame:
    """Typed, usable employment rows (repeats included), lazily."""
    annotated = annotate_employments(raw_employments(spark, tables_dir), domains(spark, tables_dir))
    return training_rows(annotated, extra)


def write_validated(raw: DataFrame, labels: Domains, out_dir: str) -> None:
    """Validate raw rows once and write them, partitioned by `usable`, in one pass: the usable ones
    are the training table, the others with their errors the quarantine. Reading the table back
    cuts the lineage of the casts and checks before the many passes of a fit."""
    write_parted(annotate_employments(raw, labels), "usable", out_dir)


def read_training_table(spark: SparkSession, out_dir: str, columns=TRAINING_COLUMNS) -> DataFrame:
    """The usable rows that `write_validated` wrote, typed."""
    written = spark.read.parquet(out_dir)
    usable = written.withColumn("usable", F.col("usable").cast("boolean"))
    return training_rows(usable, columns=columns)


def _version(spark: SparkSession, path: str):
    """The files of a table as they are now. They are only listed: no column of theirs is read."""
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    return files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()


def _key(spark, tables_dir, **settings):
    """A model belongs to the rows and label lists that it was trained on; rewritten tables get a new
    one."""
    tables = [table_path(tables_dir, name) for name in ("employment_rows", "label_domains")]
    versions = tuple(_version(spark, path) for path in tables)
    return (id(spark), tables_dir.rstrip("/"), versions, tuple(sorted(settings.items())))


def remember(spark, tables_dir, trained: TrainedModel, path: str, **settings) -> None:
    with _lock:
        _models[_key(spark, tables_dir, **settings)] = (trained, path)


def salary_model(spark: SparkSession, tables_dir: str, **settings) -> tuple[TrainedModel, str]:
    """The trained model for these tables and settings, and the folder it was saved to."""
    key = _key(spark, tables_dir, **settings)
    with _lock:
        found = _models.get(key)
    if found:
        return found
    trained, path = _fit(spark, training_table(spark, tables_dir), **settings)
    remember(spark, tables_dir, trained, path, **settings)
    return trained, path


def training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`usable_rows` as written for training. The raw rows of a table are validated once, however many
    models and reports read them."""
    key = _key(spark, tables_dir)
    with _lock:
        found = _validated.get(key)
    return read_training_table(spark, found or _validate(spark, tables_dir))


def _validate(spark: SparkSession, tables_dir: str) -> str:
    """Write the training and quarantine tables and return their path."""
    key, path = _key(spark, tables_dir), f"{new_work_dir(spark, 'train')}/validated"
    write_validated(raw_employments(spark, tables_dir), domains(spark, tables_dir), path)
    with _lock:
        _validated[key] = path
    return path


def fit_and_save(spark: SparkSession, tables_dir: str, **settings) -> tuple[TrainedModel, str]:
    """Validate (writing the training and quarantine tables), fit, then save the model."""
    rows = read_training_table(spark, _validate(spark, tables_dir))
    return _fit(spark, rows, **settings)


def _fit(spark: SparkSession, rows: DataFrame, *, num_trees: int = 1, weights=(0.8, 0.2),
         keep_unseen: bool = False, bootstrap: bool = True) -> tuple[TrainedModel, str]:
    trained = train_forest(
        rows, employment_key(), num_trees=num_trees, weights=weights,
        keep_unseen=keep_unseen, bootstrap=bootstrap,
    )
    path = save_model(trained.model, new_work_dir(spark, "model"), {"split": asdict(trained.split)})
    return trained, path
