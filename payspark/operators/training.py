"""Fitting and evaluating the hourly-rate forest."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..errors import LookupTooLargeError
from ..schema import DEFAULT_SPEC, FeatureSpec
from ..session import settings
from .features import fit_encoders
from .split import train_test_split

log = logging.getLogger("payspark")

#: Rows of a training partition, unless the caller gives the number of partitions.
ROWS_PER_PARTITION = 20_000

#: Partitions of a fit at most; larger tables get larger ones. Every partition sends statistics of all
#: tree nodes through the shuffle, and a report of every pass to the driver. Up to this number, Spark
#: also deals rows straight into files; for more, each task first gathers its whole split in memory.
MOST_PARTITIONS = 200

#: Labels of one column that the encoders may hold, about. They live on the driver and in the model.
MOST_LABELS = 100_000


@dataclass(frozen=True)
class Split:
    """How a model's rows were split into training and held-out ones."""

    weights: tuple[float, float] = (0.8, 0.2)
    seed: int = 1234
    method: str = "xxhash64"

    def of(self, rows: DataFrame, key) -> DataFrame:
        """Add `subset` = 'train' or 'test'."""
        return train_test_split(rows, key, self.weights, self.seed, method=self.method)


@dataclass
class TrainedModel:
    """A fitted PipelineModel (encoders and forest) and what was learned about it."""

    model: PipelineModel
    spec: FeatureSpec
    keep_unseen: bool
    num_features: int
    num_trees: int
    split: Split = Split()
    metrics: dict = field(default_factory=dict)


def forest(num_trees: int = 1, seed: int = 1234, bootstrap: bool = True, max_depth: int = 5,
           max_bins: int = 32, **params) -> RandomForestRegressor:
    """The regressor with the service's settings; everything else is MLlib's default."""
    return RandomForestRegressor(
        featuresCol="features",
        labelCol="label",
        predictionCol="prediction",
        numTrees=num_trees,
        seed=seed,
        bootstrap=bootstrap,
        maxDepth=max_depth,
        maxBins=max_bins,
        **params,
    )


def heldout_error(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, mse, rmse over scored rows, in one aggregation."""
    err = F.pow(F.col(label).cast("double") - F.col(prediction), 2)
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("mse")).withColumn(
        "rmse", F.sqrt("mse")
    )


def training_partitions(rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> int:
    """Partitions for a fit on these rows: one for each ROWS_PER_PARTITION up to MOST_PARTITIONS, never by
    the size of the cluster. Fails if a column holds more labels than the encoders should."""
    labels = [F.approx_count_distinct(c).alias(c) for c in spec.categorical]
    counts = rows.agg(F.count(F.lit(1)).alias("rows in all"), *labels).first()
    for column in spec.categorical:
        if counts[column] > MOST_LABELS:
            raise LookupTooLargeError(f"labels of {column}", MOST_LABELS)
    return min(MOST_PARTITIONS, max(1, -(-counts["rows in all"] // ROWS_PER_PARTITION)))


@contextmanager
def dealt(rows: DataFrame, partitions: int) -> Iterator[DataFrame]:
    """Rows dealt round robin into partitions, and kept (in memory, else on disk) inside a `with` block.

    By default Spark sorts each split before it deals its rows, so that a repeated task deals them alike.
    Large tables, those that fill MOST_PARTITIONS, are dealt unsorted, as a split of compressed files holds
    millions of rows. Rows of files come in the same order each time; for others, Spark repeats the whole
    step instead of one task.
    """
    unsorted = {"spark.sql.execution.sortBeforeRepartition": "false"}
    with settings(rows.sparkSession, unsorted if partitions >= MOST_PARTITIONS else {}):
        kept = rows.repartition(partitions).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            kept.count()
        except Exception:
            kept.unpersist()
            raise
    try:
        yield kept
    finally:
        kept.unpersist()


def train_forest(training: DataFrame, key, spec: FeatureSpec = DEFAULT_SPEC, *,
                 num_trees: int = 1, seed: int = 1234, bootstrap: bool = True,
                 weights=(0.8, 0.2), split_seed: int = 1234, split_method: str = "xxhash64",
                 keep_unseen: bool = False, estimator=None,
                 partitions: int | None = None, **params) -> TrainedModel:
    """Encode all rows, split them by key, fit the forest on the training part.

    The encoders read no label, so fitting them before the split cannot leak it; it also keeps a
    rare category from breaking evaluation. The vectors are dealt round robin into `partitions`
    partitions, by default those of `training_partitions`: MLlib draws its bootstrap samples per
    partition, so their number is part of what decides the model, and it is logged with the fit. Only vectors, labels and subsets are persisted (memory,
    spilling to disk): the forest passes over them once per tree level and the evaluation once
    more. The split depends only on key and seed. Returns the encoders and forest as one
    PipelineModel.
    """
    partitions = partitions or training_partitions(training, spec)
    encoders = fit_encoders(training, spec, keep_unseen)
    keys = [key] if isinstance(key, Column) else list(key)
    split = Split(tuple(weights), split_seed, split_method)
    labelled = training.withColumn("label", F.col(spec.label).cast("double"))
    vectors = split.of(encoders.transform(labelled), keys).select("features", "label", "subset")
    with dealt(vectors, partitions) as assembled:
        regressor = estimator or forest(num_trees, seed, bootstrap, **params)
        fitted = regressor.fit(assembled.filter(F.col("subset") == "train"))
        n_rows = assembled.count()
        held_out = heldout_error(fitted.transform(assembled.filter(F.col("subset") == "test"))).first()
    metrics = {
        "n_rows": n_rows, "n_train": n_rows - held_out.n, "n_test": held_out.n,
        "mse": held_out.mse, "rmse": held_out.rmse, "partitions": partitions,
    }
    log.info(
        "held-out MSE %s over %s rows; trained in %s partitions",
        metrics["mse"], metrics["n_test"], partitions,
    )
    trees = getattr(fitted, "getNumTrees", num_trees)
    return TrainedModel(
        model=PipelineModel(stages=list(encoders.stages) + [fitted]),
        spec=spec,
        keep_unseen=keep_unseen,
        num_features=fitted.numFeatures,
        num_trees=trees if isinstance(trees, int) else num_trees,
        split=split,
        metrics=metrics,
    )
