"""Column names, the feature specification and the schemas of the employment tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Integer columns of an employment record.
INT_COLUMNS = ("age", "experience_years_it", "team_size")
# Boolean flags, used as 0/1 features.
FLAG_COLUMNS = ("full_time", "paid_days_off", "insurance", "training_sessions")
# The label: hourly rate, a 32-bit float.
LABEL_COLUMN = "rate_per_hour"
# Date of employment: typed but not a feature.
DATE_COLUMN = "date_of_employment"

# The nine columns that cast_columns types; every other raw column stays text.
MAPPED_TYPES = {
    "rate_per_hour": "float",
    "age": "int",
    "experience_years_it": "int",
    "team_size": "int",
    "full_time": "boolean",
    "paid_days_off": "boolean",
    "insurance": "boolean",
    "training_sessions": "boolean",
    "date_of_employment": "date",
}

# The ten categorical feature columns, in feature-vector order.
CATEGORICAL_COLUMNS = (
    "sex",
    "country",
    "speciality",
    "core_programming_language",
    "academic_title",
    "education_towards_it",
    "company_type",
    "work_form",
    "team_type",
    "form_of_employment",
)

# Label columns whose values must come from the documented lists on requests.
ENFORCED_COLUMNS = (
    "sex",
    "speciality",
    "core_programming_language",
    "academic_title",
    "company_type",
    "work_form",
    "team_type",
    "form_of_employment",
)

# Text columns that are documented but free: a value outside the list only warns.
DOCUMENTED_FREE_COLUMNS = ("country", "company_country", "languages")

# Columns of the CSV that nothing uses.
UNUSED_COLUMNS = ("salary_monthly", "data_source", "education")

# The 21 model columns, in model-row order.
MODEL_COLUMNS = (
    "date_of_employment",
    "age",
    "sex",
    "country",
    "experience_years_it",
    "languages",
    "speciality",
    "core_programming_language",
    "academic_title",
    "education_towards_it",
    "rate_per_hour",
    "company_country",
    "company_type",
    "work_form",
    "team_size",
    "team_type",
    "form_of_employment",
    "full_time",
    "paid_days_off",
    "insurance",
    "training_sessions",
)

# The 21 fields a programmer profile must carry: the model columns without the label, plus id.
PROFILE_REQUIRED = (
    "id",
    "date_of_employment",
    "age",
    "sex",
    "country",
    "experience_years_it",
    "languages",
    "speciality",
    "core_programming_language",
    "academic_title",
    "education_towards_it",
    "company_country",
    "company_type",
    "work_form",
    "team_size",
    "team_type",
    "form_of_employment",
    "full_time",
    "paid_days_off",
    "insurance",
    "training_sessions",
)

# Text columns of a model row (12): the ten categorical ones less the flag, plus languages and
# company_country, plus the education flag as text.
MODEL_TEXT_COLUMNS = tuple(
    c for c in MODEL_COLUMNS if c not in MAPPED_TYPES
)

# Documented ranges (inclusive) that only warn.
DOCUMENTED_RANGES = {
    "rate_per_hour": (3.0, 73.1),
    "experience_years_it": (0, 30),
    "team_size": (3, 30),
}

# Hours in the monthly salary.
HOURS_PER_MONTH = 160

# A canonical UUID: 8-4-4-4-12 hexadecimal digits, either case.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns make the feature vector, and in what order.

    The vector is the numeric columns, then the flags as 0/1, then one one-hot block per
    categorical column. The defaults are the employment schema; a caller may leave columns
    out (for example sex and age) or use the same operators on another table.
    """

    numeric: tuple[str, ...] = INT_COLUMNS
    flags: tuple[str, ...] = FLAG_COLUMNS
    categorical: tuple[str, ...] = CATEGORICAL_COLUMNS
    label: str = LABEL_COLUMN

    @property
    def plain(self) -> tuple[str, ...]:
        return self.numeric + self.flags


DEFAULT_SPEC = FeatureSpec()

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("date_of_employment", T.DateType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("sex", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("experience_years_it", T.IntegerType()),
        T.StructField("languages", T.StringType()),
        T.StructField("speciality", T.StringType()),
        T.StructField("core_programming_language", T.StringType()),
        T.StructField("academic_title", T.StringType()),
        T.StructField("education_towards_it", T.BooleanType()),
        T.StructField("company_country", T.StringType()),
        T.StructField("company_type", T.StringType()),
        T.StructField("work_form", T.StringType()),
        T.StructField("team_size", T.IntegerType()),
        T.StructField("team_type", T.StringType()),
        T.StructField("form_of_employment", T.StringType()),
        T.StructField("full_time", T.BooleanType()),
        T.StructField("paid_days_off", T.BooleanType()),
        T.StructField("insurance", T.BooleanType()),
        T.StructField("training_sessions", T.BooleanType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

INSERT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("inserted_at", T.TimestampType()),
        T.StructField("date_of_employment", T.DateType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("rate_per_hour", T.DoubleType()),
        T.StructField("sex", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("experience_years_it", T.IntegerType()),
        T.StructField("languages", T.StringType()),
        T.StructField("speciality", T.StringType()),
        T.StructField("core_programming_language", T.StringType()),
        T.StructField("academic_title", T.StringType()),
        T.StructField("education_towards_it", T.BooleanType()),
        T.StructField("company_country", T.StringType()),
        T.StructField("company_type", T.StringType()),
        T.StructField("work_form", T.StringType()),
        T.StructField("team_size", T.IntegerType()),
        T.StructField("team_type", T.StringType()),
        T.StructField("form_of_employment", T.StringType()),
        T.StructField("full_time", T.BooleanType()),
        T.StructField("paid_days_off", T.BooleanType()),
        T.StructField("insurance", T.BooleanType()),
        T.StructField("training_sessions", T.BooleanType()),
    ]
)

# Profile fields as they appear inside a JSON request: the date stays text.
REQUEST_PROFILE_TYPES = {
    **{c: "string" for c in PROFILE_REQUIRED},
    **{c: "int" for c in INT_COLUMNS},
    **{c: "boolean" for c in FLAG_COLUMNS},
    "education_towards_it": "boolean",
}
