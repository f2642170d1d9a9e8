"""Jobs that check and score typed programmer profiles."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.salary import monthly_salary as salary_of
from ..operators import anchors, quality
from ..operators.counterfactual import best_single_changes
from ..operators.explanation import explain_predictions as explained
from ..operators.features import category_vocabulary, stack_labels
from ..operators.history import profile_history as history_of
from ..operators.scoring import as_model_input, score_profiles
from ..schema import CATEGORICAL_COLUMNS, DEFAULT_SPEC
from ..session import new_work_dir, read_table, write_parted
from ..sources.models import load_model as load_saved_model
from . import context


def profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "profiles")


def score_with(spark: SparkSession, tables_dir: str, model: PipelineModel,
               keep_unseen: bool = False) -> DataFrame:
    """Every profile with status, errors, rate and salary under the given model."""
    return score_profiles(
        profiles(spark, tables_dir), model, context.domains(spark, tables_dir), keep_unseen
    )


def score_profiles_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the saved model once, score every profile, write scored and rejected rows (one pass,
    partitioned by status) and return them."""
    _, path = context.salary_model(spark, tables_dir)
    model = load_saved_model(path)
    out = new_work_dir(spark, "scored-profiles")
    scored = score_with(spark, tables_dir, model).select(
        "id", "submitted_at", "status", "errors", "rate_per_hour", "salary_monthly"
    )
    write_parted(scored, "status", out)
    return spark.read.parquet(out).select(
        "id", "submitted_at", "status", "errors", "rate_per_hour", "salary_monthly"
    )


def _scored(spark, tables_dir):
    trained, _ = context.salary_model(spark, tables_dir)
    return score_with(spark, tables_dir, trained.model).filter(F.col("status") == "scored")


def predict_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rate and monthly salary per accepted profile row, from frozen encodings."""
    return _scored(spark, tables_dir).select("id", "submitted_at", "rate_per_hour", "salary_monthly")


def attach_programmer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prediction under its programmer_id, duplicates included; no join: the id travels
    with its row through scoring."""
    return _scored(spark, tables_dir).select(
        F.col("id").alias("programmer_id"), "salary_monthly", "rate_per_hour"
    )


def find_best_single_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scored profile and enforced column, the single change of label that would raise the
    predicted rate most. Profiles with equal features are worked out once. Their results are merged back
    in on the executors: Spark would take the small files for small tables and hold them on the driver."""
    trained, _ = context.salary_model(spark, tables_dir)
    features = [*DEFAULT_SPEC.plain, *DEFAULT_SPEC.categorical]
    work = new_work_dir(spark, "single-changes")
    scored = as_model_input(_scored(spark, tables_dir)).select("id", "submitted_at", *features)
    scored.write.parquet(f"{work}/scored")
    scored = spark.read.parquet(f"{work}/scored")
    distinct = scored.select(*features).distinct()
    distinct.withColumn("combination", F.monotonically_increasing_id()).write.parquet(f"{work}/distinct")
    combinations = spark.read.parquet(f"{work}/distinct")
    changes = best_single_changes(
        combinations.withColumnRenamed("combination", "id"), trained.model,
        context.domains(spark, tables_dir),
    )
    found = scored.join(combinations.hint("merge"), features).select("id", "submitted_at", "combination")
    changes = changes.withColumnRenamed("id", "combination")
    return found.join(changes.hint("merge"), "combination").drop("combination")


def explain_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each feature of a scored profile raised or lowered its predicted rate."""
    trained, _ = context.salary_model(spark, tables_dir)
    features = [*DEFAULT_SPEC.plain, *DEFAULT_SPEC.categorical]
    scored = as_model_input(_scored(spark, tables_dir)).select("id", "submitted_at", *features)
    return explained(scored, trained.model).drop(*features)


def score_profiles_keep_unseen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score accepted profiles with a model that keeps a slot per training label, so unseen
    labels score (as no slot) instead of being rejected."""
    trained, _ = context.salary_model(spark, tables_dir, keep_unseen=True)
    scored = score_with(spark, tables_dir, trained.model, keep_unseen=True)
    return scored.filter(F.col("status") == "scored").select(
        "id", "submitted_at", F.lit(trained.num_features).alias("num_features"),
        "rate_per_hour", "salary_monthly",
    )


def find_unseen_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile labels the training vocabulary lacks, with the number of rows carrying each.

    Profiles are reduced to (column, label, n) first, so the anti-join only meets distinct
    labels on both sides.
    """
    vocab = category_vocabulary(context.usable_rows(spark, tables_dir)).select("column", "label")
    staged = as_model_input(profiles(spark, tables_dir)).select(*CATEGORICAL_COLUMNS)
    counts = (
        stack_labels(staged, CATEGORICAL_COLUMNS)
        .filter(F.col("label").isNotNull())
        .groupBy("column", "label")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return counts.join(vocab, ["column", "label"], "left_anti")


def check_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profile: missing required fields and a malformed id."""
    return quality.check_required_fields(profiles(spark, tables_dir))


def check_enum_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profile: enforced labels outside the documented lists."""
    return quality.check_enum_labels(profiles(spark, tables_dir), context.domains(spark, tables_dir))


def split_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted or rejected, per profile; written apart in one pass and returned."""
    out = new_work_dir(spark, "profile-split")
    split = quality.split_rejects(profiles(spark, tables_dir), context.domains(spark, tables_dir))
    write_parted(split, "accepted", out)
    return spark.read.parquet(out).select(
        "id", "submitted_at", F.col("accepted").cast("boolean").alias("accepted"), "errors"
    )


def reject_counts_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles per rejection reason."""
    split = quality.split_rejects(profiles(spark, tables_dir), context.domains(spark, tables_dir))
    return quality.reject_counts(split)


def to_model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles as model rows."""
    return anchors.to_model_rows(profiles(spark, tables_dir))


def union_with_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchor rows plus the profiles' model rows, tagged by origin."""
    return anchors.union_with_anchors(
        read_table(spark, tables_dir, "anchor_profiles"), to_model_rows(spark, tables_dir)
    )


def keep_appended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch rows of the padded batch."""
    return anchors.keep_appended(union_with_anchors(spark, tables_dir))


def profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which profile of each programmer held when."""
    return history_of(profiles(spark, tables_dir))


def monthly_salary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """160 times the hourly rate of each inserted record, unrounded."""
    inserts = read_table(spark, tables_dir, "employment_inserts")
    return inserts.select(
        "event_id",
        F.col("rate_per_hour").cast("double").alias("rate_per_hour"),
        salary_of(F.col("rate_per_hour")).alias("salary_monthly"),
    )
