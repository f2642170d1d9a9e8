"""Jobs over the raw employment rows: typing, cleaning, validation and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import employments as emp
from ..operators import deliveries, profiling
from ..operators.quality import check_documented_domains as documented_domain_warnings
from ..operators.quality import annotate_employments, label_rejects
from ..operators.repair import repair_labels as repaired_rows
from ..schema import MODEL_TEXT_COLUMNS
from ..session import new_work_dir
from ..sources.csv import read_employment_text, write_employments_csv
from ..operators.employments import cast_columns as cast_mapped
from . import context


def cast_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw employment rows with the nine mapped columns cast leniently; all columns kept."""
    return emp.cast_columns(context.raw_employments(spark, tables_dir))


def drop_unused_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw employment rows without salary_monthly, data_source and education."""
    return emp.drop_unused(context.raw_employments(spark, tables_dir))


def load_employments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the raw rows, drop the unused columns, write the typed table and return it."""
    out = new_work_dir(spark, "employments")
    emp.load_employments(context.raw_employments(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def fill_missing_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast rows with NULL and NaN numbers set to 0."""
    return emp.fill_missing_numeric(cast_columns(spark, tables_dir))


def dedupe_employment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each distinct raw row."""
    return emp.dedupe_rows(context.raw_employments(spark, tables_dir))


def normalize_boolean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The education flag's raw text and its one spelling."""
    raw = context.raw_employments(spark, tables_dir)
    return emp.normalize_boolean_text(raw).select(
        "src_file", "src_line", "education_towards_it", "normalized"
    )


def reject_unusable_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose hourly rate cannot be a label, with the reason."""
    return label_rejects(context.raw_employments(spark, tables_dir))


def check_documented_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warnings for documented ranges and lists, per row."""
    typed = cast_columns(spark, tables_dir)
    return documented_domain_warnings(typed, context.domains(spark, tables_dir)).select(
        "src_file", "src_line", "warnings"
    )


def validate_employments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every row; write the training table and the quarantine; return the verdicts."""
    work = new_work_dir(spark, "validate")
    raw, labels = context.raw_employments(spark, tables_dir), context.domains(spark, tables_dir)
    context.write_validated(raw, labels, f"{work}/validated")
    return spark.read.parquet(f"{work}/validated").select(
        "src_file", "src_line", F.col("usable").cast("boolean").alias("usable"), "errors",
        "warnings",
    )


def repair_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row's labels with misspelt ones repaired, and whether it is usable then."""
    labels = context.domains(spark, tables_dir)
    repaired = repaired_rows(context.raw_employments(spark, tables_dir), labels)
    return annotate_employments(repaired, labels).select(
        "src_file", "src_line", *[c for c in MODEL_TEXT_COLUMNS if c in labels.labels], "repaired",
        "usable",
    )


def select_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usable rows, typed, education flag as text."""
    return context.usable_rows(spark, tables_dir)


def profile_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model column: NULL count, range or distinct labels."""
    return profiling.profile_dataset(cast_columns(spark, tables_dir))


def profile_dataset_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model column: approximate distinct count, approximate median and 90th percentile."""
    return profiling.profile_dataset_approx(cast_columns(spark, tables_dir))


def incremental_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dataset's profile after each delivered file. Every file is summed up once; the profiles come
    from the summaries, which are kept for the deliveries to follow."""
    summaries = new_work_dir(spark, "delivery-summaries")
    deliveries.add_deliveries(cast_columns(spark, tables_dir), summaries)
    return deliveries.profile_deliveries(spark.read.parquet(summaries))


def find_one_valued_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, the categorical columns that hold a single label."""
    rows = context.usable_rows(spark, tables_dir, extra=("data_source",))
    return profiling.one_valued_columns(rows, "data_source")


def read_employments_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read headered ';'-separated employment CSV files by header name and cast them."""
    return cast_mapped(read_employment_text(spark, csv_dir))


def export_employments_csv(raw: DataFrame, csv_dir: str, reverse: bool = False,
                           mode: str = "error") -> None:
    """Write raw text employment rows as CSV files (optionally with columns reversed)."""
    cols = [c for c in raw.columns if c not in ("src_file", "src_line")]
    if reverse:
        cols = cols[::-1]
    write_employments_csv(raw.select(*cols), csv_dir, mode)

