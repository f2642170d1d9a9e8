"""Validation of employment rows and programmer profiles.

Every check is a per-row expression that yields a sorted, distinct list of messages
'<column>:<code>'; no check removes a row by itself. Splitting rows on those lists is a filter
on the same projection, so validation never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.casting import boolean_text, lenient_cast
from ..functions.messages import any_true, message_list, union_messages
from ..schema import (
    CATEGORICAL_COLUMNS,
    DOCUMENTED_FREE_COLUMNS,
    DOCUMENTED_RANGES,
    FLAG_COLUMNS,
    INT_COLUMNS,
    LABEL_COLUMN,
    MAPPED_TYPES,
    PROFILE_REQUIRED,
    UUID_PATTERN,
)
from .domains import Domains
from .employments import require_columns

# Columns of a raw employment row that must cast: the label, integers, flags and the education
# flag (as a boolean).
_TYPED_REQUIRED = (LABEL_COLUMN,) + INT_COLUMNS + FLAG_COLUMNS + ("education_towards_it",)
# Label columns that must be present (the education flag is checked as a boolean above).
_LABEL_REQUIRED = tuple(c for c in CATEGORICAL_COLUMNS if c != "education_towards_it")


def _is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def domain_warnings(typed: dict[str, Column], domains: Domains) -> Column:
    """Warnings for values outside the documented ranges and free-text lists; NULLs never warn."""
    checks = []
    for c, (lo, hi) in DOCUMENTED_RANGES.items():
        x = typed[c]
        outside = ~x.between(lo, hi)
        if c == LABEL_COLUMN:
            outside = F.isnan(x) | outside
        checks.append((x.isNotNull() & outside, f"{c}:range"))
    for c in DOCUMENTED_FREE_COLUMNS:
        x = typed[c]
        checks.append((x.isNotNull() & ~domains.contains(c, x), f"{c}:undocumented"))
    return message_list(checks)


def check_documented_domains(typed_df: DataFrame, domains: Domains) -> DataFrame:
    """Add `warnings` to typed employment rows. Rows are never removed."""
    cols = {c: F.col(c) for c in typed_df.columns}
    return typed_df.withColumn("warnings", domain_warnings(cols, domains))


def annotate_employments(raw: DataFrame, domains: Domains) -> DataFrame:
    """Cast raw employment rows and attach `errors`, `warnings` and `usable`, without a shuffle.

    Errors: '<c>:missing' for NULL text and '<c>:type' for text that does not cast (label,
    integers, flags, education flag); '<c>:missing' for NULL labels; '<c>:label' for an enforced
    label outside its documented list; 'rate_per_hour:nonfinite' for NaN or infinity.
    """
    require_columns(raw, MAPPED_TYPES)
    # Every cast is a column of its own first, so that the checks read it instead of repeating it.
    casts = {f"_typed_{c}": lenient_cast(F.col(c), t) for c, t in MAPPED_TYPES.items()}
    casts["_education_text"] = boolean_text(F.col("education_towards_it"))
    names, raw = raw.columns, raw.withColumns(casts)
    typed = {c: F.col(f"_typed_{c}" if c in MAPPED_TYPES else c) for c in names}
    education = F.col("_education_text")
    cast_of = dict(typed, education_towards_it=education)

    checks = []
    for c in _TYPED_REQUIRED:
        checks.append((F.col(c).isNull(), f"{c}:missing"))
        checks.append((F.col(c).isNotNull() & cast_of[c].isNull(), f"{c}:type"))
    checks.append((cast_of[LABEL_COLUMN].isNotNull() & ~_is_finite(cast_of[LABEL_COLUMN]),
                   f"{LABEL_COLUMN}:nonfinite"))
    for c in _LABEL_REQUIRED:
        checks.append((F.col(c).isNull(), f"{c}:missing"))
    for c in domains.enforced_columns():
        if c in typed:
            checks.append((F.col(c).isNotNull() & ~domains.contains(c, F.col(c)), f"{c}:label"))

    out = {c: typed[c] for c in names}
    return raw.select(
        *[v.alias(c) for c, v in out.items()],
        education.alias("_education_text"),
        message_list(checks).alias("errors"),
        domain_warnings(typed, domains).alias("warnings"),
        # From the conditions: asking the list for its size would build it a second time.
        (~any_true(checks)).alias("usable"),
    )


def validate_employments(raw: DataFrame, domains: Domains) -> DataFrame:
    """Per raw row: usable, errors, warnings."""
    return annotate_employments(raw, domains).select(
        "src_file", "src_line", "usable", "errors", "warnings"
    )


FEATURE_COLUMNS = INT_COLUMNS + FLAG_COLUMNS + CATEGORICAL_COLUMNS + (LABEL_COLUMN,)
TRAINING_COLUMNS = ("src_file", "src_line") + FEATURE_COLUMNS


def training_rows(annotated: DataFrame, extra=(), columns=TRAINING_COLUMNS) -> DataFrame:
    """Usable rows, typed, with the education flag as 'true' / 'false' text."""
    return (
        annotated.filter("usable")
        .withColumn("education_towards_it", F.col("_education_text"))
        .select(*columns, *extra)
    )


def select_training_rows(raw: DataFrame, domains: Domains, extra=()) -> DataFrame:
    """The usable employment rows for training, repeats included."""
    return training_rows(annotate_employments(raw, domains), extra)


def label_rejects(raw: DataFrame) -> DataFrame:
    """Rows whose hourly rate cannot be a label: 'missing', 'unparseable' or 'nonfinite'."""
    text = F.col(LABEL_COLUMN)
    rate = lenient_cast(text, "float")
    reason = (
        F.when(text.isNull(), "missing")
        .when(rate.isNull(), "unparseable")
        .when(~_is_finite(rate), "nonfinite")
    )
    return (
        raw.select("src_file", "src_line", text.alias("rate_text"), reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def required_field_errors(df: DataFrame, fields=PROFILE_REQUIRED) -> Column:
    """'<c>:missing' for each NULL required field, 'id:type' for an id that is not a UUID."""
    checks = [(F.col(c).isNull(), f"{c}:missing") for c in fields]
    if "id" in fields:
        checks.append((F.col("id").isNotNull() & ~F.col("id").rlike(UUID_PATTERN), "id:type"))
    return message_list(checks)


def enum_label_errors(domains: Domains) -> Column:
    """'<c>:label' for each enforced column whose non-NULL value is not exactly a label."""
    return message_list(
        (F.col(c).isNotNull() & ~domains.contains(c, F.col(c)), f"{c}:label")
        for c in domains.enforced_columns()
    )


def check_required_fields(profiles: DataFrame) -> DataFrame:
    return profiles.select("id", "submitted_at", required_field_errors(profiles).alias("errors"))


def check_enum_labels(profiles: DataFrame, domains: Domains) -> DataFrame:
    return profiles.select("id", "submitted_at", enum_label_errors(domains).alias("errors"))


def profile_errors(profiles: DataFrame, domains: Domains) -> Column:
    """Required-field and label errors of a typed profile, as one sorted list."""
    return union_messages(required_field_errors(profiles), enum_label_errors(domains))


def split_rejects(profiles: DataFrame, domains: Domains) -> DataFrame:
    """Mark each profile accepted or rejected; each row lands on exactly one side."""
    return profiles.select(
        "id", "submitted_at", profile_errors(profiles, domains).alias("errors")
    ).select("id", "submitted_at", (F.size("errors") == 0).alias("accepted"), "errors")


def reject_counts(with_errors: DataFrame, errors: str = "errors") -> DataFrame:
    """Rows per error text; a row with several errors counts once under each.

    Aggregates partially on each partition before the shuffle, so hot reasons cost nothing extra.
    """
    return (
        with_errors.select(F.explode(F.array_distinct(F.col(errors))).alias("error"))
        .groupBy("error")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
