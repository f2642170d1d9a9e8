"""Typing and cleaning raw employment rows (CSV text)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..errors import MissingColumnsError, UnknownCastError
from ..functions.casting import CAST_TYPES, boolean_text, lenient_cast
from ..schema import INT_COLUMNS, LABEL_COLUMN, MAPPED_TYPES, MODEL_COLUMNS, UNUSED_COLUMNS


def require_columns(df: DataFrame, columns) -> None:
    """Fail before any job when columns are absent (case-sensitive), naming all of them."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(missing)


def cast_columns(df: DataFrame, types: Mapping[str, str] = MAPPED_TYPES) -> DataFrame:
    """Cast the mapped columns in place with lenient casts; other columns pass through.

    Checks first that every mapped column exists. All casts are one projection.
    """
    require_columns(df, types)
    for c, t in types.items():
        if t not in CAST_TYPES:
            raise UnknownCastError(c, t)
    return df.withColumns({c: lenient_cast(F.col(c), t) for c, t in types.items()})


def drop_unused(df: DataFrame) -> DataFrame:
    """Drop salary_monthly, data_source and education.

    salary_monthly is 160 times the label, so it must never reach the features.
    """
    return df.drop(*UNUSED_COLUMNS)


def load_employments(df: DataFrame, keep=("src_file", "src_line")) -> DataFrame:
    """Raw rows to a typed table: the nine mapped columns cast, the three unused ones dropped.

    The other text columns keep their exact text; no row is removed.
    """
    typed = drop_unused(cast_columns(df))
    return typed.select(*[c for c in keep if c in typed.columns], *MODEL_COLUMNS)


def fill_missing_numeric(df: DataFrame, columns=INT_COLUMNS + (LABEL_COLUMN,)) -> DataFrame:
    """Replace NULL and NaN in the numeric columns with 0; text and booleans stay as they are."""
    fills = {}
    for c in columns:
        dtype = df.schema[c].dataType.typeName()
        value = F.col(c)
        if dtype in ("float", "double"):
            value = F.nanvl(value, F.lit(0.0).cast(dtype))
        fills[c] = F.coalesce(value, F.lit(0).cast(dtype))
    return df.withColumns(fills)


#: Rows of a partition in which copies are looked for, as long as MOST_PARTITIONS hold the table.
ROWS_PER_PARTITION = 50_000

#: Up to this number, Spark deals rows straight into files; for more, each task first gathers its whole
#: split in memory, and spills what does not fit.
MOST_PARTITIONS = 200


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row, comparing every column (NULL equals NULL).

    Rows are dealt by content into partitions, more for a larger table up to a bound. Looking for copies in
    each split first would keep nearly all of its rows in memory, and a split of compressed files holds
    millions.
    """
    partitions = min(MOST_PARTITIONS, max(1, -(-df.count() // ROWS_PER_PARTITION)))
    return df.repartition(partitions, *[F.col(c) for c in df.columns]).dropDuplicates()


def normalize_boolean_text(df: DataFrame, column: str = "education_towards_it",
                           output: str = "normalized") -> DataFrame:
    """Add the flag's single spelling, 'true' / 'false', or NULL when it is not boolean text."""
    return df.withColumn(output, boolean_text(F.col(column)))
