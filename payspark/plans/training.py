"""Jobs that fit, evaluate, save and reload the hourly-rate model."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feat
from ..operators.intervals import add_ranges, error_ranges
from ..operators.selection import choose_settings
from ..operators.split import employment_key, fitted_weights, subset_of
from ..operators.split import train_test_split as keyed_split
from ..operators.training import Split, heldout_error, train_forest
from ..operators.validation import cross_validate
from ..schema import DEFAULT_SPEC, INSERT_SCHEMA
from ..functions.casting import boolean_text
from ..operators.domains import Domains
from ..operators.quality import FEATURE_COLUMNS, TRAINING_COLUMNS
from ..session import new_work_dir, read_table, write_parted
from ..sources.csv import read_employment_text
from ..sources.models import describe_model
from ..sources.models import load_model as load_saved_model
from ..sources.models import save_model as save_fitted_model
from . import context


def _summary(spark: SparkSession, trained, extra: dict) -> DataFrame:
    """The training report as a one-row DataFrame."""
    m = trained.metrics
    row = {
        "n_rows": m["n_rows"],
        "n_train": m["n_train"],
        "n_test": m["n_test"],
        "num_features": trained.num_features,
        "num_trees": trained.num_trees,
        **extra,
        "mse": m["mse"],
        "rmse": m["rmse"],
    }
    schema = (
        "n_rows bigint, n_train bigint, n_test bigint, num_features int, num_trees int, "
        + "".join(f"{k} bigint, " for k in extra)
        + "mse double, rmse double"
    )
    return spark.createDataFrame([row], schema)


def train_salary_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast, validate (quarantining unusable rows), encode, split 80/20, fit one bagged tree,
    save the model and report the held-out MSE."""
    trained, path = context.fit_and_save(spark, tables_dir)
    context.remember(spark, tables_dir, trained, path)
    return _summary(spark, trained, {}).drop("rmse")


def train_from_csv(
    spark: SparkSession, csv_path: str, model_path: str, labels: Domains, validated_path: str
) -> DataFrame:
    """From employment CSV files to a saved model, as the service starts: read every file by its
    header, set unusable rows aside with their errors, fit one bagged tree, save it to `model_path`
    and report the held-out MSE.

    `validated_path` receives the typed rows, partitioned by `usable`. CSV rows have no key, so
    equal rows fall into the same subset.
    """
    context.write_validated(read_employment_text(spark, csv_path), labels, validated_path)
    rows = context.read_training_table(spark, validated_path, FEATURE_COLUMNS)
    weights = fitted_weights(rows, list(FEATURE_COLUMNS))
    trained = train_forest(rows, list(FEATURE_COLUMNS), weights=weights)
    save_fitted_model(trained.model, model_path, {"split": asdict(trained.split)})
    read = spark.read.parquet(validated_path).count()
    counts = {"n_read": read, "n_rejected": read - trained.metrics["n_rows"]}
    return _summary(spark, trained, counts).select(
        "n_read", "n_rejected", "n_train", "n_test", "num_features", "mse"
    )


def train_salary_model_200_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The larger variant: 200 trees on a 70/30 split, reporting held-out RMSE."""
    trained, path = context.fit_and_save(spark, tables_dir, num_trees=200, weights=(0.7, 0.3))
    context.remember(spark, tables_dir, trained, path, num_trees=200, weights=(0.7, 0.3))
    return _summary(spark, trained, {}).drop("mse")


def evaluate_heldout_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """n, mse and rmse of the saved model over the rows that were held out when it was fitted."""
    _, path = context.salary_model(spark, tables_dir)
    return evaluate_saved_model(path, context.training_table(spark, tables_dir), employment_key())


def evaluate_saved_model(path: str, rows: DataFrame, key) -> DataFrame:
    """n, mse and rmse of the model in use at a path, over those of its training rows that it was not
    fitted to. The split is the one saved with the model."""
    held_out = Split(**describe_model(path)["split"]).of(rows, key).filter(F.col("subset") == "test")
    labelled = held_out.withColumn("label", F.col("rate_per_hour").cast("double"))
    return heldout_error(load_saved_model(path).transform(labelled))


def cross_validate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable row's rate as predicted by a model that never saw the row; five folds."""
    work = new_work_dir(spark, "cross-validation")
    context.write_validated(
        context.raw_employments(spark, tables_dir), context.domains(spark, tables_dir),
        f"{work}/validated",
    )
    rows = context.read_training_table(spark, f"{work}/validated")
    return cross_validate(rows, employment_key(), f"{work}/predicted")


def choose_model_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Try forests of 1 and 20 trees, 5 and 10 levels deep, save the one that errs least on rows it was
    not fitted to, and report every setting's error. `test_mse` is the chosen model's error on rows that
    had no part in the choice."""
    work = new_work_dir(spark, "model-settings")
    context.write_validated(
        context.raw_employments(spark, tables_dir), context.domains(spark, tables_dir),
        f"{work}/validated",
    )
    rows = context.read_training_table(spark, f"{work}/validated")
    choice = choose_settings(rows, employment_key(), [(1, 5), (1, 10), (20, 5), (20, 10)])
    save_fitted_model(choice.model, f"{work}/model", {"split": asdict(choice.split)})
    report = [
        (*pair, mse, pair == choice.settings, choice.test_mse if pair == choice.settings else None)
        for pair, mse in choice.errors.items()
    ]
    return spark.createDataFrame(
        report, "num_trees int, max_depth int, mse double, chosen boolean, test_mse double"
    )


def rate_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For employments that the model never saw, the predicted rate and the range that holds nine of ten
    real rates of the speciality. The same ranges are written for every profile that can be scored.

    A part of the rows fits the model, a second one measures its errors, and the third one is returned.
    """
    from .scoring import score_with

    work = new_work_dir(spark, "rate-intervals")
    context.write_validated(
        context.raw_employments(spark, tables_dir), context.domains(spark, tables_dir),
        f"{work}/validated",
    )
    rows = context.read_training_table(spark, f"{work}/validated")
    trained = train_forest(rows, employment_key(), weights=(0.6, 0.4))
    part = subset_of(employment_key(), (0.6, 0.2, 0.2), ("fit", "measure", "held out"), trained.split.seed)
    others = rows.withColumn("part", part).where("part <> 'fit'")
    scored = trained.model.transform(others).select(
        "src_file", "src_line", "speciality", F.col("rate_per_hour").cast("double").alias("label"),
        F.col("prediction").alias("predicted"), "part",
    )
    write_parted(scored, "part", f"{work}/predicted")
    predicted = spark.read.parquet(f"{work}/predicted")
    measured = predicted.where("part = 'measure'")
    error_ranges(measured, "speciality").write.parquet(f"{work}/ranges")
    ranges = spark.read.parquet(f"{work}/ranges")

    profiles = score_with(spark, tables_dir, trained.model).where("status = 'scored'")
    add_ranges(profiles, ranges, "speciality", "rate_per_hour").select(
        "id", "submitted_at", "rate_per_hour", "rate_low", "rate_high"
    ).write.parquet(f"{work}/profiles")
    held_out = predicted.where("part = 'held out'").drop("part")
    return add_ranges(held_out, ranges, "speciality", "predicted")


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable row's subset, 'train' or 'test', 80/20 under seed 1234."""
    rows = context.usable_rows(spark, tables_dir)
    return keyed_split(rows, employment_key(), (0.8, 0.2), 1234).select(
        "src_file", "src_line", "subset"
    )


def fit_unbagged_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One regression tree without bagging (depth 5, 32 bins, seed 1234) on the usable rows;
    every row's subset, label and prediction, reproducible exactly."""
    trained, _ = context.salary_model(spark, tables_dir, bootstrap=False)
    rows = keyed_split(context.training_table(spark, tables_dir), employment_key())
    scored = trained.model.transform(rows.withColumn("label", F.col("rate_per_hour").cast("double")))
    return scored.select("src_file", "src_line", "subset", "label", "prediction")


def category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training labels per categorical column with counts and indices."""
    return feat.category_vocabulary(context.usable_rows(spark, tables_dir))


def written_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary as a table of its own, for jobs that read it several times."""
    path = new_work_dir(spark, "vocabulary")
    category_vocabulary(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


def feature_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each slot of the feature vector means."""
    return feat.feature_layout(category_vocabulary(spark, tables_dir))


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable row's label indices, from the training vocabulary."""
    rows = context.usable_rows(spark, tables_dir)
    return feat.index_categories(written_vocabulary(spark, tables_dir), rows)


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable row's hot slot per categorical column: NULL for the last-indexed label, and
    for every row of a column that holds a single label (its block is empty)."""
    rows = context.usable_rows(spark, tables_dir)
    return feat.one_hot_slots(written_vocabulary(spark, tables_dir), rows)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable row's full feature vector as an array, and its label."""
    rows = context.usable_rows(spark, tables_dir)
    return feat.assemble_features(feat.fit_encoders(rows), rows)


def save_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, then save encodings and forest as one model folder; report what was saved."""
    trained, path = context.salary_model(spark, tables_dir)
    target = new_work_dir(spark, "saved-model")
    save_fitted_model(trained.model, target)
    reloaded = load_saved_model(target)
    return spark.createDataFrame(
        [(target, len(reloaded.stages), trained.num_features, trained.num_trees)],
        "model_path string, num_stages int, num_features int, num_trees int",
    )


def insert_training_rows(inserts: DataFrame) -> DataFrame:
    """One training row per distinct event_id of the insert stream, with a finite rate."""
    distinct = inserts.dropDuplicates(["event_id"])
    rate = F.col("rate_per_hour")
    finite = rate.isNotNull() & ~F.isnan(rate) & (F.abs(rate) != F.lit(float("inf")))
    return distinct.filter(finite).select(
        F.lit(None).cast("string").alias("src_file"),
        F.lit(None).cast("bigint").alias("src_line"),
        *[
            (boolean_text(F.col(c)) if c == "education_towards_it"
             else rate.cast("float") if c == "rate_per_hour" else F.col(c)).alias(c)
            for c in TRAINING_COLUMNS[2:]
        ],
        F.col("event_id").alias("row_key"),
    )


def fit_with_inserts(usable: DataFrame, inserts: DataFrame, rows_path: str):
    """Fit one bagged tree on usable CSV rows plus distinct inserted records. Returns the model and its
    rows, which are written to `rows_path` first."""
    csv_rows = usable.withColumn(
        "row_key", F.concat_ws(":", "src_file", F.col("src_line").cast("string"))
    )
    inserted = insert_training_rows(inserts.select(*INSERT_SCHEMA.fieldNames()))
    csv_rows.unionByName(inserted).write.parquet(rows_path)
    rows = usable.sparkSession.read.parquet(rows_path)
    weights = fitted_weights(rows, "row_key")
    return train_forest(rows, [F.col("row_key")], DEFAULT_SPEC, weights=weights), rows


def retrain_with_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain on usable CSV rows plus distinct inserted records; replace the saved model only
    after the fit succeeds. The model replaced is a copy of the trained one at a path of this job's
    own, so that other jobs keep theirs."""
    work = new_work_dir(spark, "retrain")
    served, _ = context.salary_model(spark, tables_dir)
    model_path = save_fitted_model(served.model, f"{work}/model", {"split": asdict(served.split)})
    inserts = read_table(spark, tables_dir, "employment_inserts")
    trained, rows = fit_with_inserts(
        context.training_table(spark, tables_dir), inserts, f"{work}/training_rows"
    )
    save_fitted_model(trained.model, model_path, {"split": asdict(trained.split)})
    n_inserts = rows.filter(F.col("src_file").isNull()).count()
    return _summary(spark, trained, {"n_inserts": n_inserts}).select(
        "n_rows", "n_inserts", "n_train", "n_test", "num_features", "mse"
    )


def load_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the saved model and score the profiles it accepts with it."""
    from .scoring import score_with

    _, path = context.salary_model(spark, tables_dir)
    reloaded = load_saved_model(path)
    scored = score_with(spark, tables_dir, reloaded)
    return scored.filter(F.col("status") == "scored").select(
        "id", "submitted_at", "rate_per_hour", "salary_monthly"
    )
