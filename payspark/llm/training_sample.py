"""Bounded samples of labelled rows on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, doc_id: str, text: str, per_label: int, max_chars: int
) -> list:
    """(text, label) of up to `per_label` documents of each label, the same ones on every run.

    `labels` holds (id, label), nulls for no label; rows are drawn from it alone, and only then are
    their texts fetched, so no other text leaves its partition. Drawn documents with a null text or
    more than `max_chars` characters are left out. What the driver receives is bounded by the
    arguments and the number of labels. Ties in the draw go to the smaller id. An empty table gives an
    empty list.
    """
    drawn = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    chosen = (
        labels.where("id is not null and label is not null")
        .distinct()
        .withColumn("place", F.row_number().over(drawn))
        .where(F.col("place") <= per_label)
        .select("id", "label")
    )
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    found = texts.where(F.length("text") <= max_chars).join(F.broadcast(chosen), "id")
    return sorted((row.text, row.label) for row in found.select("text", "label").collect())
