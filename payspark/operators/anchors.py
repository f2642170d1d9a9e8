"""Model rows, and padding a batch with the anchor rows.

The service pads every scoring batch with fixed anchor rows so that each documented category
occurs before it refits its indexers, then keeps only the batch's own rows. Here each row carries
its origin, so the batch rows are found by a filter, wherever they sit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.casting import boolean_text
from ..schema import MODEL_COLUMNS

MODEL_ROW_COLUMNS = ("id",) + MODEL_COLUMNS


def to_model_rows(profiles: DataFrame, placeholder: float = 0.0) -> DataFrame:
    """Typed profiles as model rows: ISO date text, education flag as 'true' / 'false', a
    placeholder label; the id kept; NULL stays NULL."""
    cols = {
        "date_of_employment": F.date_format("date_of_employment", "yyyy-MM-dd"),
        "education_towards_it": boolean_text(F.col("education_towards_it")),
        "rate_per_hour": F.lit(placeholder).cast("float"),
    }
    return profiles.select(
        *[(cols[c] if c in cols else F.col(c)).alias(c) for c in MODEL_ROW_COLUMNS]
    )


def union_with_anchors(anchors: DataFrame, batch: DataFrame) -> DataFrame:
    """The anchor rows (origin 'anchor') followed by the batch rows (origin 'batch'), by name."""
    anchor_rows = anchors.select(
        F.lit("anchor").alias("origin"),
        F.col("anchor_no").cast("int").alias("anchor_no"),
        F.lit(None).cast("string").alias("id"),
        F.date_format("date_of_employment", "yyyy-MM-dd").alias("date_of_employment"),
        *[
            (boolean_text(F.col(c)) if c == "education_towards_it" else F.col(c)).alias(c)
            for c in MODEL_COLUMNS
            if c != "date_of_employment"
        ],
    )
    batch_rows = batch.select(
        F.lit("batch").alias("origin"), F.lit(None).cast("int").alias("anchor_no"), *MODEL_ROW_COLUMNS
    )
    return anchor_rows.unionByName(batch_rows)


def keep_appended(padded: DataFrame) -> DataFrame:
    """Only the batch's own rows of a padded batch, origin columns dropped."""
    return padded.filter(F.col("origin") == "batch").select(*MODEL_ROW_COLUMNS)
