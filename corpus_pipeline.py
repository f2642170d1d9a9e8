"""Preparing a training corpus from raw documents: language identification, near-duplicate and
repeated-passage removal, mixing to target weights, and packing into token sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payspark.llm import packing, queries
from payspark.session import new_work_dir, read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return queries.identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return queries.one_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return queries.without_repeats(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """No document is used twice, so a language or source that falls short of its weight leaves
    its share to the others."""
    return queries.mix_documents(docs, most_epochs=1).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs, queries.vocabulary_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table `documents`. Each stage's result is written as Parquet under
    the session's shared checkpoint folder and read again by the next one."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{place}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
