"""Categorical vocabularies, the feature layout, and the fitted encoders.

Encoding is MLlib's: a multi-column StringIndexer ordered by frequency (ties by label, by code
point), a OneHotEncoder that drops each column's last index, and a VectorAssembler of the plain
values and the one-hot blocks. The vocabulary and layout tables give the same answer as
DataFrames, so they can be inspected, joined and checked without a fitted model.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..errors import EmptyTrainingSetError, OneValuedColumnError
from ..schema import DEFAULT_SPEC, FeatureSpec


def index_column(c: str) -> str:
    return f"{c}_index"


def onehot_column(c: str) -> str:
    return f"{c}_index_onehot"


def stack_labels(df: DataFrame, columns, ids=()) -> DataFrame:
    """Long form (ids..., column, label) of text columns; one row per input row and column."""
    return df.unpivot(list(ids), list(columns), "column", "label")


def category_vocabulary(training: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """(column, label, n, idx): idx ranks labels by n descending, then label ascending.

    The counts aggregate partially on every partition, so the shuffle carries one row per
    partition and label, however skewed the labels are.
    """
    counts = (
        stack_labels(training.select(*spec.categorical), spec.categorical)
        .groupBy("column", "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    rank = Window.partitionBy("column").orderBy(F.desc("n"), F.asc("label"))
    return counts.withColumn("idx", (F.row_number().over(rank) - 1).cast("int"))


def feature_layout(vocabulary: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                   keep_unseen: bool = False) -> DataFrame:
    """(slot, column, label): the plain values first, then one slot per label of each block.

    Without `keep_unseen` the label with the last idx of each column has no slot.
    """
    spark = vocabulary.sparkSession
    order = spark.createDataFrame(
        [(c, i) for i, c in enumerate(spec.categorical)], "column string, ord int"
    )
    per_column = vocabulary.groupBy("column").agg(F.count(F.lit(1)).alias("k"))
    drop = 0 if keep_unseen else 1
    width = order.join(per_column, "column").withColumn("w", F.col("k") - drop)
    preceding = Window.orderBy("ord").rowsBetween(Window.unboundedPreceding, -1)
    offsets = width.withColumn(
        "offset",
        F.lit(len(spec.plain)) + F.coalesce(F.sum("w").over(preceding), F.lit(0)),
    )
    blocks = (
        vocabulary.join(offsets, "column")
        .filter(F.col("idx") < F.col("w"))
        .select((F.col("offset") + F.col("idx")).cast("int").alias("slot"), "column", "label")
    )
    plain = spark.createDataFrame(
        [(i, c, None) for i, c in enumerate(spec.plain)], "slot int, column string, label string"
    )
    return plain.unionByName(blocks)


def fit_encoders(training: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                 keep_unseen: bool = False) -> PipelineModel:
    """Fit the indexers on all given rows in one pass, then the encoder and assembler.

    Without `keep_unseen` a column holding one label cannot be encoded and is named in the error.
    """
    invalid = "keep" if keep_unseen else "error"
    indexer = StringIndexer(
        inputCols=list(spec.categorical),
        outputCols=[index_column(c) for c in spec.categorical],
        stringOrderType="frequencyDesc",
        handleInvalid=invalid,
    ).fit(training)
    sizes = dict(zip(spec.categorical, (len(a) for a in indexer.labelsArray)))
    if all(k == 0 for k in sizes.values()):
        raise EmptyTrainingSetError("no usable rows to fit the encoders on")
    if not keep_unseen:
        single = [c for c, k in sizes.items() if k == 1]
        if single:
            raise OneValuedColumnError(single)
    encoder = OneHotEncoder(
        inputCols=[index_column(c) for c in spec.categorical],
        outputCols=[onehot_column(c) for c in spec.categorical],
        dropLast=True,  # with `keep_unseen` the last index is the one of unseen labels
    ).fit(indexer.transform(training.limit(0)))
    assembler = VectorAssembler(
        inputCols=list(spec.plain) + [onehot_column(c) for c in spec.categorical],
        outputCol="features",
        handleInvalid="error",
    )
    return PipelineModel(stages=[indexer, encoder, assembler])


def vocabulary_of(model: PipelineModel) -> dict[str, list[str]]:
    """Training labels per categorical column, in index order, from a fitted model."""
    indexer = model.stages[0]
    return dict(zip(indexer.getInputCols(), (list(a) for a in indexer.labelsArray)))


def layout_of(model: PipelineModel, spec: FeatureSpec = DEFAULT_SPEC,
              keep_unseen: bool = False) -> list[tuple[int, str, str | None]]:
    """The feature layout of a fitted model, as (slot, column, label) tuples."""
    vocab = vocabulary_of(model)
    slots = [(i, c, None) for i, c in enumerate(spec.plain)]
    for c in spec.categorical:
        labels = vocab[c] if keep_unseen else vocab[c][:-1]
        slots.extend((len(slots), c, lab) for lab in labels)
    return slots


def num_features(model: PipelineModel, spec: FeatureSpec = DEFAULT_SPEC,
                 keep_unseen: bool = False) -> int:
    return len(layout_of(model, spec, keep_unseen))


def index_categories(vocabulary: DataFrame, rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                     keep=("src_file", "src_line")) -> DataFrame:
    """Each row's label index per categorical column, as doubles.

    The vocabulary is joined once for each column, so pass a written one; Spark broadcasts its
    columns where they are small.
    """
    for c in spec.categorical:
        labels = vocabulary.filter(F.col("column") == c).select(
            F.col("label").alias(c), F.col("idx").cast("double").alias(index_column(c))
        )
        rows = rows.join(labels, c, "left")
    return rows.select(*keep, *[index_column(c) for c in spec.categorical])


def one_hot_slots(vocabulary: DataFrame, rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                  keep=("src_file", "src_line")) -> DataFrame:
    """Long form (keep..., column, hot_slot): the slot set to 1 in each column's block, or NULL.

    The last-indexed label of a column sets no slot.
    """
    slots = feature_layout(vocabulary, spec).filter(F.col("label").isNotNull())
    stacked = stack_labels(rows, spec.categorical, keep)
    return stacked.join(slots, ["column", "label"], "left").select(
        *keep, "column", F.col("slot").alias("hot_slot")
    )


def assemble_features(encoders: PipelineModel, rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                      keep=("src_file", "src_line")) -> DataFrame:
    """Each row's feature vector as array<double>, and the label as the double of its float."""
    assembled = encoders.transform(rows)
    return assembled.select(
        *keep,
        vector_to_array("features").alias("features"),
        F.col(spec.label).cast("double").alias("label"),
    )

