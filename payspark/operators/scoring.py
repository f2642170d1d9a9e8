"""Scoring typed profiles with a fitted model whose encodings are frozen.

Rows are never refitted against: the vocabulary is the model's. A row that cannot be scored
(missing fields, bad labels, labels the model never saw) keeps its place and gets NULL rates; it
passes through the model with neutral stand-in values so that the whole batch stays one narrow
projection: no join, no shuffle, the same plan on a stream.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.casting import boolean_text
from ..functions.messages import message_list
from ..functions.salary import monthly_salary
from ..schema import DEFAULT_SPEC, FeatureSpec
from .features import vocabulary_of


def as_model_input(profiles: DataFrame, column: str = "education_towards_it") -> DataFrame:
    """The education flag as 'true' / 'false' text, as the encoders were fitted on it."""
    return profiles.withColumn(column, boolean_text(F.col(column)))


def unseen_errors(model: PipelineModel, keep_unseen: bool = False) -> Column:
    """'<c>:unseen' for each non-NULL categorical value absent from the training labels.

    Expects the education flag as text (see `as_model_input`). A model that keeps unseen
    labels reports none.
    """
    if keep_unseen:
        return F.array().cast("array<string>")
    vocab = vocabulary_of(model)
    return message_list(
        (F.col(c).isNotNull() & ~F.col(c).isin(labels), f"{c}:unseen")
        for c, labels in vocab.items()
    )


def predict(model: PipelineModel, rows: DataFrame, ok: Column, spec: FeatureSpec = DEFAULT_SPEC,
            output: str = "rate_per_hour", salary: str | None = "salary_monthly") -> DataFrame:
    """Add the predicted hourly rate (and monthly salary) where `ok`, NULL elsewhere.

    The input columns are kept; the model's working columns are dropped.
    """
    vocab = vocabulary_of(model)
    flag = "__score_ok"
    staged = rows.withColumn(flag, F.coalesce(ok, F.lit(False)))
    ok_col = F.col(flag)
    originals = {}
    neutral = {}
    for c in spec.categorical:
        stand_in = vocab[c][0] if vocab.get(c) else ""
        originals[c] = f"__orig_{c}"
        neutral[c] = F.when(ok_col, F.col(c)).otherwise(F.lit(stand_in))
    for c in spec.numeric:
        originals[c] = f"__orig_{c}"
        neutral[c] = F.when(ok_col, F.col(c)).otherwise(F.lit(0))
    for c in spec.flags:
        originals[c] = f"__orig_{c}"
        neutral[c] = F.when(ok_col, F.col(c)).otherwise(F.lit(False))
    staged = staged.withColumns({originals[c]: F.col(c) for c in originals}).withColumns(neutral)
    scored = model.transform(staged)
    rate = F.when(ok_col, F.col("prediction"))
    keep = [c for c in rows.columns if c not in originals and c != output]
    out = scored.select(
        *keep,
        *[F.col(originals[c]).alias(c) for c in originals],
        rate.alias(output),
    ).select(*[c for c in rows.columns if c != output], output)
    if salary:
        out = out.withColumn(salary, monthly_salary(F.col(output)))
    return out


def score_profiles(profiles: DataFrame, model: PipelineModel, domains, keep_unseen: bool = False,
                   spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Typed profiles with errors, status ('scored' / 'rejected'), rate_per_hour, salary_monthly.

    errors: required fields, documented labels, and labels the model never saw (unless it keeps
    them). Rejected rows get NULL rates. One projection; no shuffle.
    """
    from ..functions.messages import union_messages
    from .quality import profile_errors

    checked = profiles.withColumn("errors", profile_errors(profiles, domains))
    staged = as_model_input(checked)
    staged = staged.withColumn(
        "errors", union_messages(F.col("errors"), unseen_errors(model, keep_unseen))
    ).withColumn("status", F.when(F.size("errors") == 0, "scored").otherwise("rejected"))
    return predict(model, staged, F.col("status") == "scored", spec)
