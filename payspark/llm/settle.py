"""Results that are read more than once, and small tables that are joined to large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payspark.session import checkpoint_root

#: Rows up to which a summary table is sent to every executor instead of shuffling what it joins.
SMALL_ROWS = 50_000


def settle(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and keep it in the session's shared checkpoint folder, so that a
    lost executor takes nothing with it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def beside(summary: DataFrame) -> DataFrame:
    """Mark a settled table of narrow rows for broadcasting if its counted rows are few; a longer
    one is joined by whatever way Spark chooses."""
    return F.broadcast(summary) if summary.count() <= SMALL_ROWS else summary
