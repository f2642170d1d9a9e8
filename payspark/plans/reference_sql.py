"""DuckDB SQL that states what the deterministic jobs return.

The statements run over the Parquet tables registered as views under their own names
(employment_rows, label_domains, profiles, scoring_requests, employment_inserts,
anchor_profiles). They are written independently of the Spark code, rule by rule, so the tests
can compare the two engines row for row. Jobs whose results depend on a fitted forest or on a
Spark-specific hash have no statement here; their tests check laws instead.
"""

from __future__ import annotations

# -- lenient casts of CSV text ----------------------------------------------------------------


def _strip(col: str) -> str:
    return rf"regexp_replace({col}, '^\s+|\s+$', '', 'g')"


def _int(col: str) -> str:
    t = _strip(col)
    return (
        rf"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\.[0-9]*)?') "
        rf"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END"
    )


def _float(col: str) -> str:
    t = _strip(col)
    return (
        rf"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
        rf"OR regexp_full_match(lower({t}), '[+-]?(nan|inf|infinity)') "
        rf"THEN TRY_CAST({t} AS FLOAT) END"
    )


def _bool(col: str) -> str:
    t = f"lower({_strip(col)})"
    return (
        f"CASE WHEN {t} IN ('t', 'true', 'y', 'yes', '1') THEN true "
        f"WHEN {t} IN ('f', 'false', 'n', 'no', '0') THEN false END"
    )


def _date(col: str) -> str:
    t = _strip(col)
    shape = r"'([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2})([ T].*)?)?)?'"
    y = f"regexp_extract({t}, '^([0-9]{{4}})', 1)"
    m = rf"coalesce(nullif(regexp_extract({t}, '^[0-9]{{4}}-([0-9]{{1,2}})', 1), ''), '1')"
    d = rf"coalesce(nullif(regexp_extract({t}, '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})', 1), ''), '1')"
    return (
        f"CASE WHEN regexp_full_match({t}, {shape}) "
        f"THEN TRY_CAST({y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0') AS DATE) END"
    )


def _bool_text(expr: str) -> str:
    return f"CASE WHEN {expr} THEN 'true' WHEN NOT ({expr}) THEN 'false' END"


# employment_rows with the nine mapped columns cast, every column in table order
CAST_ROWS = f"""
SELECT src_file, src_line,
  {_float('rate_per_hour')} AS rate_per_hour, salary_monthly, sex, country,
  {_int('experience_years_it')} AS experience_years_it, languages, speciality,
  core_programming_language, academic_title, education_towards_it, company_country,
  company_type, work_form, {_int('team_size')} AS team_size, team_type, form_of_employment,
  {_bool('full_time')} AS full_time, {_bool('paid_days_off')} AS paid_days_off,
  {_bool('insurance')} AS insurance, {_bool('training_sessions')} AS training_sessions,
  education, data_source, {_int('age')} AS age, {_date('date_of_employment')} AS date_of_employment
FROM employment_rows
"""

CAST_COLUMNS = CAST_ROWS

DROP_UNUSED_COLUMNS = """
SELECT src_file, src_line, rate_per_hour, sex, country, experience_years_it, languages,
  speciality, core_programming_language, academic_title, education_towards_it, company_country,
  company_type, work_form, team_size, team_type, form_of_employment, full_time, paid_days_off,
  insurance, training_sessions, age, date_of_employment
FROM employment_rows
"""

LOAD_EMPLOYMENTS = f"""
SELECT src_file, src_line, date_of_employment, age, sex, country, experience_years_it,
  languages, speciality, core_programming_language, academic_title, education_towards_it,
  rate_per_hour, company_country, company_type, work_form, team_size, team_type,
  form_of_employment, full_time, paid_days_off, insurance, training_sessions
FROM ({CAST_ROWS}) AS typed
"""

FILL_MISSING_NUMERIC = f"""
SELECT src_file, src_line,
  CASE WHEN rate_per_hour IS NULL OR isnan(rate_per_hour) THEN CAST(0 AS FLOAT)
       ELSE rate_per_hour END AS rate_per_hour,
  salary_monthly, sex, country, coalesce(experience_years_it, 0) AS experience_years_it,
  languages, speciality, core_programming_language, academic_title, education_towards_it,
  company_country, company_type, work_form, coalesce(team_size, 0) AS team_size, team_type,
  form_of_employment, full_time, paid_days_off, insurance, training_sessions, education,
  data_source, coalesce(age, 0) AS age, date_of_employment
FROM ({CAST_ROWS}) AS typed
"""

DEDUPE_EMPLOYMENT_ROWS = "SELECT DISTINCT * FROM employment_rows"

NORMALIZE_BOOLEAN_TEXT = f"""
SELECT src_file, src_line, education_towards_it,
  {_bool_text(_bool('education_towards_it'))} AS normalized
FROM employment_rows
"""

REJECT_UNUSABLE_LABELS = f"""
SELECT src_file, src_line, rate_text, reason FROM (
  SELECT src_file, src_line, rate_per_hour AS rate_text,
    CASE WHEN rate_per_hour IS NULL THEN 'missing'
         WHEN ({_float('rate_per_hour')}) IS NULL THEN 'unparseable'
         WHEN isnan({_float('rate_per_hour')}) OR isinf({_float('rate_per_hour')}) THEN 'nonfinite'
    END AS reason
  FROM employment_rows) AS r
WHERE reason IS NOT NULL
"""


def _labels(column: str) -> str:
    return f"(SELECT label FROM label_domains WHERE column_name = '{column}')"


def _messages(parts: list[str]) -> str:
    return "list_sort(list_distinct([" + ", ".join(parts) + "]))"


def _warnings(prefix: str = "") -> str:
    rate, exp, team = (f"{prefix}rate_per_hour", f"{prefix}experience_years_it",
                       f"{prefix}team_size")
    return _messages([
        f"CASE WHEN {rate} IS NOT NULL AND (isnan({rate}) OR {rate} < 3.0 OR {rate} > 73.1) "
        "THEN 'rate_per_hour:range' END",
        f"CASE WHEN {exp} NOT BETWEEN 0 AND 30 THEN 'experience_years_it:range' END",
        f"CASE WHEN {team} NOT BETWEEN 3 AND 30 THEN 'team_size:range' END",
        f"CASE WHEN country NOT IN {_labels('country')} THEN 'country:undocumented' END",
        f"CASE WHEN company_country NOT IN {_labels('company_country')} "
        "THEN 'company_country:undocumented' END",
        f"CASE WHEN languages NOT IN {_labels('languages')} THEN 'languages:undocumented' END",
    ])


CHECK_DOCUMENTED_DOMAINS = f"""
SELECT src_file, src_line, {_warnings()} AS warnings FROM ({CAST_ROWS}) AS typed
"""

_TYPED = ["rate_per_hour", "age", "experience_years_it", "team_size", "full_time",
          "paid_days_off", "insurance", "training_sessions", "education_towards_it"]
_LABELLED = ["sex", "country", "speciality", "core_programming_language", "academic_title",
             "company_type", "work_form", "team_type", "form_of_employment"]
_ENFORCED = ["sex", "speciality", "core_programming_language", "academic_title", "company_type",
             "work_form", "team_type", "form_of_employment"]
_CASTS = {"rate_per_hour": _float, "age": _int, "experience_years_it": _int, "team_size": _int,
          "full_time": _bool, "paid_days_off": _bool, "insurance": _bool,
          "training_sessions": _bool, "education_towards_it": _bool}


def _employment_errors() -> str:
    parts = []
    for c in _TYPED:
        parts.append(f"CASE WHEN {c} IS NULL THEN '{c}:missing' END")
        parts.append(f"CASE WHEN {c} IS NOT NULL AND t_{c} IS NULL THEN '{c}:type' END")
    parts.append(
        "CASE WHEN isnan(t_rate_per_hour) OR isinf(t_rate_per_hour) "
        "THEN 'rate_per_hour:nonfinite' END"
    )
    for c in _LABELLED:
        parts.append(f"CASE WHEN {c} IS NULL THEN '{c}:missing' END")
    for c in _ENFORCED:
        parts.append(f"CASE WHEN {c} NOT IN {_labels(c)} THEN '{c}:label' END")
    return _messages(parts)


# every raw row: raw text, cast values (prefixed t_), errors and warnings, in one pass
_ANNOTATED = f"""
SELECT *, {_employment_errors()} AS errors, {_warnings("t_")} AS warnings
FROM (SELECT *, {", ".join(f"{fn(c)} AS t_{c}" for c, fn in _CASTS.items())}
      FROM employment_rows) AS typed
"""

VALIDATE_EMPLOYMENTS = f"""
SELECT src_file, src_line, len(errors) = 0 AS usable, errors, warnings FROM ({_ANNOTATED}) AS a
"""

USABLE_ROWS = f"""
SELECT src_file, src_line, t_age AS age, t_experience_years_it AS experience_years_it,
  t_team_size AS team_size, t_full_time AS full_time, t_paid_days_off AS paid_days_off,
  t_insurance AS insurance, t_training_sessions AS training_sessions, sex, country, speciality,
  core_programming_language, academic_title,
  {_bool_text('t_education_towards_it')} AS education_towards_it, company_type, work_form,
  team_type, form_of_employment, t_rate_per_hour AS rate_per_hour
FROM ({_ANNOTATED}) AS a WHERE len(errors) = 0
"""

SELECT_TRAINING_ROWS = USABLE_ROWS

_CATEGORICAL = ["sex", "country", "speciality", "core_programming_language", "academic_title",
                "education_towards_it", "company_type", "work_form", "team_type",
                "form_of_employment"]
_PLAIN = ["age", "experience_years_it", "team_size", "full_time", "paid_days_off", "insurance",
          "training_sessions"]

_STACKED_USABLE = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS label FROM usable" for c in _CATEGORICAL
)

CATEGORY_VOCABULARY = f"""
WITH usable AS ({USABLE_ROWS}),
counts AS (SELECT "column", label, count(*) AS n FROM ({_STACKED_USABLE}) AS s
           GROUP BY "column", label)
SELECT "column", label, n,
  CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, label) - 1 AS INTEGER) AS idx
FROM counts
"""

_ORDER = " UNION ALL ".join(f"SELECT '{c}' AS \"column\", {i} AS ord" for i, c in enumerate(_CATEGORICAL))
_PLAIN_SLOTS = " UNION ALL ".join(
    f"SELECT CAST({i} AS INTEGER) AS slot, '{c}' AS \"column\", CAST(NULL AS VARCHAR) AS label"
    for i, c in enumerate(_PLAIN)
)

_LAYOUT = f"""
vocab AS ({CATEGORY_VOCABULARY}),
widths AS (SELECT o."column", o.ord, count(*) - 1 AS w
           FROM ({_ORDER}) AS o JOIN vocab v ON v."column" = o."column" GROUP BY o."column", o.ord),
offsets AS (SELECT "column", w, {len(_PLAIN)} + coalesce(sum(w) OVER (ORDER BY ord
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offset FROM widths),
layout AS (
  {_PLAIN_SLOTS}
  UNION ALL
  SELECT CAST(o.offset + v.idx AS INTEGER) AS slot, v."column", v.label
  FROM vocab v JOIN offsets o ON o."column" = v."column" WHERE v.idx < o.w)
"""

FEATURE_LAYOUT = f"WITH {_LAYOUT} SELECT slot, \"column\", label FROM layout"


def _vocab_join(c: str) -> str:
    return (f"LEFT JOIN vocab AS v_{c} ON v_{c}.\"column\" = '{c}' AND v_{c}.label = u.{c}")


INDEX_CATEGORIES = f"""
WITH vocab AS ({CATEGORY_VOCABULARY}), usable AS ({USABLE_ROWS})
SELECT u.src_file, u.src_line,
  {", ".join(f"CAST(v_{c}.idx AS DOUBLE) AS {c}_index" for c in _CATEGORICAL)}
FROM usable AS u {" ".join(_vocab_join(c) for c in _CATEGORICAL)}
"""

ONE_HOT_ENCODE = f"""
WITH {_LAYOUT},
usable_rows AS ({USABLE_ROWS}),
stacked AS ({" UNION ALL ".join(f"SELECT src_file, src_line, '{c}' AS \"column\", {c} AS label, {i} AS ord FROM usable_rows" for i, c in enumerate(_CATEGORICAL))})
SELECT s.src_file, s.src_line, s."column", l.slot AS hot_slot
FROM stacked s LEFT JOIN layout l ON l."column" = s."column" AND l.label = s.label
"""

ASSEMBLE_FEATURES = f"""
WITH {_LAYOUT},
usable_rows AS (SELECT *, row_number() OVER () AS rid FROM ({USABLE_ROWS}) AS u),
values_long AS (
  SELECT r.rid, l.slot,
    CASE l."column"
      {" ".join(f"WHEN '{c}' THEN CAST(r.{c} AS DOUBLE)" for c in _PLAIN)}
      ELSE CASE WHEN (CASE l."column" {" ".join(f"WHEN '{c}' THEN r.{c}" for c in _CATEGORICAL)} END) = l.label
                THEN 1.0 ELSE 0.0 END
    END AS v
  FROM usable_rows r CROSS JOIN layout l)
SELECT r.src_file, r.src_line, f.features, CAST(r.rate_per_hour AS DOUBLE) AS label
FROM usable_rows r JOIN (SELECT rid, list(v ORDER BY slot) AS features FROM values_long GROUP BY rid) f
USING (rid)
"""

FIND_ONE_VALUED_COLUMNS = f"""
WITH usable AS (SELECT *, {_bool_text('t_education_towards_it')} AS education_text
                FROM ({_ANNOTATED}) AS a WHERE len(errors) = 0),
per_feed AS (SELECT data_source,
  {", ".join(f"min({c if c != 'education_towards_it' else 'education_text'}) AS lo_{c}, max({c if c != 'education_towards_it' else 'education_text'}) AS hi_{c}" for c in _CATEGORICAL)}
  FROM usable GROUP BY data_source)
{" UNION ALL ".join(f"SELECT data_source, '{c}' AS \"column\", lo_{c} AS label FROM per_feed WHERE lo_{c} = hi_{c}" for c in _CATEGORICAL)}
"""

_PROFILE_NUMERIC = {
    "date_of_employment": "CAST(date_of_employment - DATE '1970-01-01' AS DOUBLE)",
    "age": "CAST(age AS DOUBLE)",
    "experience_years_it": "CAST(experience_years_it AS DOUBLE)",
    "rate_per_hour": "CASE WHEN NOT isnan(rate_per_hour) THEN CAST(rate_per_hour AS DOUBLE) END",
    "team_size": "CAST(team_size AS DOUBLE)",
    "full_time": "CAST(CAST(full_time AS INTEGER) AS DOUBLE)",
    "paid_days_off": "CAST(CAST(paid_days_off AS INTEGER) AS DOUBLE)",
    "insurance": "CAST(CAST(insurance AS INTEGER) AS DOUBLE)",
    "training_sessions": "CAST(CAST(training_sessions AS INTEGER) AS DOUBLE)",
}
_MODEL_COLUMNS = ["date_of_employment", "age", "sex", "country", "experience_years_it",
                  "languages", "speciality", "core_programming_language", "academic_title",
                  "education_towards_it", "rate_per_hour", "company_country", "company_type",
                  "work_form", "team_size", "team_type", "form_of_employment", "full_time",
                  "paid_days_off", "insurance", "training_sessions"]


def _profile_part(c: str) -> str:
    nulls = f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null"
    if c in _PROFILE_NUMERIC:
        x = _PROFILE_NUMERIC[c]
        return (f"SELECT '{c}' AS \"column\", {nulls}, min({x}) AS min_value, max({x}) AS max_value, "
                f"CAST(NULL AS VARCHAR[]) AS labels FROM typed")
    return (f"SELECT '{c}' AS \"column\", {nulls}, CAST(NULL AS DOUBLE) AS min_value, "
            f"CAST(NULL AS DOUBLE) AS max_value, list_sort(list_distinct(list({c}))) AS labels "
            f"FROM typed")


PROFILE_DATASET = f"""
WITH typed AS ({CAST_ROWS})
{" UNION ALL ".join(_profile_part(c) for c in _MODEL_COLUMNS)}
"""

# -- profiles -----------------------------------------------------------------------------------

_REQUIRED = ["id", "date_of_employment", "age", "sex", "country", "experience_years_it",
             "languages", "speciality", "core_programming_language", "academic_title",
             "education_towards_it", "company_country", "company_type", "work_form",
             "team_size", "team_type", "form_of_employment", "full_time", "paid_days_off",
             "insurance", "training_sessions"]
_UUID = "'[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'"

_REQUIRED_PARTS = [f"CASE WHEN {c} IS NULL THEN '{c}:missing' END" for c in _REQUIRED] + [
    f"CASE WHEN id IS NOT NULL AND NOT regexp_full_match(id, {_UUID}) THEN 'id:type' END"
]
_ENUM_PARTS = [f"CASE WHEN {c} NOT IN {_labels(c)} THEN '{c}:label' END" for c in _ENFORCED]

CHECK_REQUIRED_FIELDS = f"""
SELECT id, submitted_at, {_messages(_REQUIRED_PARTS)} AS errors FROM profiles
"""

CHECK_ENUM_LABELS = f"""
SELECT id, submitted_at, {_messages(_ENUM_PARTS)} AS errors FROM profiles
"""

_SPLIT = f"SELECT id, submitted_at, {_messages(_REQUIRED_PARTS + _ENUM_PARTS)} AS errors FROM profiles"

SPLIT_REJECTS = f"""
SELECT id, submitted_at, len(errors) = 0 AS accepted, errors FROM ({_SPLIT}) AS s
"""

REJECT_COUNTS_BY_REASON = f"""
SELECT error, count(*) AS n_rows
FROM (SELECT unnest(errors) AS error FROM ({_SPLIT}) AS s) AS e
GROUP BY error
"""

FIND_UNSEEN_CATEGORIES = f"""
WITH vocab AS ({CATEGORY_VOCABULARY}),
staged AS (SELECT {", ".join(c if c != 'education_towards_it' else _bool_text('education_towards_it') + ' AS education_towards_it' for c in _CATEGORICAL)} FROM profiles),
stacked AS ({" UNION ALL ".join(f"SELECT '{c}' AS \"column\", {c} AS label FROM staged" for c in _CATEGORICAL)})
SELECT s."column", s.label, count(*) AS n_rows
FROM stacked s
WHERE s.label IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM vocab v WHERE v."column" = s."column" AND v.label = s.label)
GROUP BY s."column", s.label
"""

_MODEL_ROW = f"""
  strftime(date_of_employment, '%Y-%m-%d') AS date_of_employment, age, sex, country,
  experience_years_it, languages, speciality, core_programming_language, academic_title,
  {_bool_text('education_towards_it')} AS education_towards_it, {{rate}} AS rate_per_hour,
  company_country, company_type, work_form, team_size, team_type, form_of_employment,
  full_time, paid_days_off, insurance, training_sessions
"""

TO_MODEL_ROWS = f"""
SELECT id, {_MODEL_ROW.format(rate='CAST(0.0 AS FLOAT)')} FROM profiles
"""

UNION_WITH_ANCHORS = f"""
SELECT 'anchor' AS origin, anchor_no, CAST(NULL AS VARCHAR) AS id,
  {_MODEL_ROW.format(rate='rate_per_hour')} FROM anchor_profiles
UNION ALL
SELECT 'batch' AS origin, CAST(NULL AS INTEGER) AS anchor_no, id,
  {_MODEL_ROW.format(rate='CAST(0.0 AS FLOAT)')} FROM profiles
"""

KEEP_APPENDED = TO_MODEL_ROWS

MONTHLY_SALARY = """
SELECT event_id, CAST(rate_per_hour AS DOUBLE) AS rate_per_hour,
  CAST(rate_per_hour AS DOUBLE) * 160.0 AS salary_monthly
FROM employment_inserts
"""

APPEND_EMPLOYMENTS = "SELECT * FROM employment_inserts"

INGEST_EMPLOYMENT_INSERTS = "SELECT DISTINCT * FROM employment_inserts"

DEDUPE_REQUEST_REDELIVERIES = "SELECT DISTINCT * FROM scoring_requests"

# -- request envelopes -------------------------------------------------------------------------

_JSON_KIND = {"string": "('VARCHAR')", "int": "('BIGINT', 'UBIGINT')", "boolean": "('BOOLEAN')"}
_JSON_CAST = {"string": "VARCHAR", "int": "INTEGER", "boolean": "BOOLEAN"}
_REQUEST_TYPES = {**{c: "string" for c in _REQUIRED},
                  "age": "int", "experience_years_it": "int", "team_size": "int",
                  "education_towards_it": "boolean", "full_time": "boolean",
                  "paid_days_off": "boolean", "insurance": "boolean",
                  "training_sessions": "boolean"}


def _json_field(c: str) -> str:
    kind = _REQUEST_TYPES[c]
    return (f"CASE WHEN json_type(element, '$.{c}') IN {_JSON_KIND[kind]} "
            f"THEN TRY_CAST(json_extract_string(element, '$.{c}') AS {_JSON_CAST[kind]}) END AS {c}")


# one row per element of each distinct request (position NULL for a malformed body)
ELEMENTS = f"""
WITH requests AS (SELECT DISTINCT request_id, body FROM scoring_requests),
checked AS (
  SELECT request_id, body,
    CASE WHEN json_valid(body) THEN coalesce(json_type(body) = 'OBJECT'
         AND json_type(body, '$.value') = 'ARRAY', false) ELSE false END AS well_formed
  FROM requests),
elements AS (
  SELECT request_id, false AS malformed, CAST(p AS INTEGER) AS position,
    json_extract(body, '$.value[' || p || ']') AS element
  FROM (SELECT request_id, body, unnest(range(CAST(json_array_length(body, '$.value') AS BIGINT))) AS p
        FROM checked WHERE well_formed) AS x
  UNION ALL
  SELECT request_id, true, CAST(NULL AS INTEGER), CAST(NULL AS JSON) FROM checked WHERE NOT well_formed)
SELECT request_id, position, malformed, {", ".join(_json_field(c) for c in _REQUIRED)}
FROM elements
"""

UNPACK_REQUESTS = f"""
SELECT request_id, position, {", ".join(_REQUIRED)} FROM ({ELEMENTS}) AS e
"""

REPORT_REQUEST_TRAFFIC = """
WITH requests AS (
  SELECT request_id, any_value(body) AS body, any_value(received_at) AS received_at,
    any_value(sent_at) AS sent_at, count(*) AS n
  FROM scoring_requests GROUP BY request_id),
checked AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.value') = 'ARRAY'
            THEN json_array_length(body, '$.value') END AS profiles
  FROM requests)
SELECT date_trunc('hour', received_at) AS hour, count(*) AS n_requests,
  CAST(sum(n - 1) AS BIGINT) AS n_copies, count(*) - count(profiles) AS n_malformed,
  CAST(coalesce(sum(profiles), 0) AS BIGINT) AS n_profiles,
  max((epoch_us(received_at) - epoch_us(sent_at)) / 1000000) AS max_delay_s
FROM checked GROUP BY 1
"""

# what a store holds that takes in the inserts and the usable history
EMPLOYMENT_STORE = f"""
SELECT DISTINCT * FROM employment_inserts
UNION ALL
SELECT NULL, NULL, {_date('date_of_employment')}, t_age, CAST(t_rate_per_hour AS DOUBLE), sex, country,
  t_experience_years_it, languages, speciality, core_programming_language, academic_title,
  t_education_towards_it, company_country, company_type, work_form, t_team_size, team_type,
  form_of_employment, t_full_time, t_paid_days_off, t_insurance, t_training_sessions
FROM ({_ANNOTATED}) AS a WHERE len(errors) = 0
"""

PUBLISH_MARKET_RATES = f"""
WITH employment_rows AS (SELECT DISTINCT * FROM main.employment_rows),
rates AS (SELECT speciality, country, CAST(rate_per_hour AS DOUBLE) AS rate FROM ({USABLE_ROWS}) AS u)
SELECT speciality, country, count(*) AS n,
  quantile_disc(rate, 0.25) AS rate_p25, quantile_disc(rate, 0.5) AS rate_p50,
  quantile_disc(rate, 0.75) AS rate_p75, 160 * quantile_disc(rate, 0.5) AS salary_p50
FROM rates GROUP BY CUBE (speciality, country)
"""

MEASURE_PAY_GAP = f"""
WITH employment_rows AS (SELECT DISTINCT * FROM main.employment_rows),
rates AS (SELECT *, CAST(rate_per_hour AS DOUBLE) AS rate FROM ({USABLE_ROWS}) AS u),
men AS (
  SELECT country, speciality, experience_years_it, form_of_employment, full_time, avg(rate) AS alike
  FROM rates WHERE sex = 'M' GROUP BY ALL),
compared AS (
  SELECT country, sex, rate, CASE WHEN sex = 'F' THEN alike END AS alike FROM rates
  LEFT JOIN men USING (country, speciality, experience_years_it, form_of_employment, full_time))
SELECT country, count(*) FILTER (sex = 'F') AS n_women, count(*) FILTER (sex = 'M') AS n_men,
  avg(rate) FILTER (sex = 'F') / nullif(avg(rate) FILTER (sex = 'M'), 0) AS raw_ratio,
  count(alike) AS n_matched, sum(rate) FILTER (alike IS NOT NULL) / nullif(sum(alike), 0) AS like_ratio
FROM compared GROUP BY ROLLUP (country)
"""

COMPARE_INSERTS_WITH_PEERS = f"""
WITH employment_rows AS (SELECT DISTINCT * FROM main.employment_rows),
peers AS ({USABLE_ROWS}),
events AS (SELECT event_id, any_value(speciality) AS speciality, any_value(country) AS country,
    any_value(experience_years_it) AS years, CAST(any_value(rate_per_hour) AS FLOAT) AS rate
  FROM employment_inserts GROUP BY event_id)
SELECT event_id, count(p.rate_per_hour) AS n_peers,
  CASE WHEN isfinite(rate) THEN avg(CAST(p.rate_per_hour < rate AS INTEGER)) END AS share_lower,
  CASE WHEN isfinite(rate) THEN avg(CAST(p.rate_per_hour > rate AS INTEGER)) END AS share_higher,
  quantile_disc(CAST(p.rate_per_hour AS DOUBLE), 0.5) AS peer_p50
FROM events AS e LEFT JOIN peers AS p ON p.speciality = e.speciality AND p.country = e.country
  AND abs(p.experience_years_it - years) <= 2
GROUP BY event_id, rate
"""

_NUMBERS = ["age", "experience_years_it", "team_size"]


def _share_up_to(side: str, column: str, value: str) -> str:
    return f"(SELECT avg(CAST({column} <= {value} AS INTEGER)) FROM {side})"


def _share_of(side: str, column: str, value: str) -> str:
    return f"(SELECT avg(CAST(CAST({column} AS VARCHAR) = {value} AS INTEGER)) FROM {side})"


def _drift(column: str) -> str:
    share, total = (_share_up_to, "max({})") if column in _NUMBERS else (_share_of, "sum({}) / 2")
    text = column if column in _NUMBERS else f"CAST({column} AS VARCHAR)"
    apart = total.format(f"abs({share('usable', column, 'v')} - {share('profiles', column, 'v')})")
    return f"""SELECT '{column}' AS "column",
  (SELECT count(*) FROM profiles WHERE {column} IS NULL) AS n_missing,
  (SELECT {apart} FROM (SELECT {text} AS v FROM usable UNION SELECT {text} FROM profiles) AS d
   WHERE v IS NOT NULL) AS drift"""


MEASURE_PROFILE_DRIFT = f"WITH usable AS ({USABLE_ROWS}) " + " UNION ALL ".join(
    _drift(c) for c in [*_CATEGORICAL, *_PLAIN]
)

_PROFILE = ["date_of_employment", "age", "sex", "country", "experience_years_it", "languages", "speciality",
            "core_programming_language", "academic_title", "education_towards_it", "company_country",
            "company_type", "work_form", "team_size", "team_type", "form_of_employment", "full_time",
            "paid_days_off", "insurance", "training_sessions"]

PROFILE_HISTORY = f"""WITH submitted AS (
  SELECT lower(id) AS id, submitted_at, {", ".join(_PROFILE)} FROM profiles
  WHERE regexp_full_match(id, '[0-9a-fA-F]{{8}}(-[0-9a-fA-F]{{4}}){{3}}-[0-9a-fA-F]{{12}}')
  QUALIFY row_number() OVER (PARTITION BY lower(id), submitted_at
    ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in _PROFILE)}) = 1
), begun AS (
  SELECT * FROM submitted WINDOW w AS (PARTITION BY id ORDER BY submitted_at)
  QUALIFY row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _PROFILE)}
)
SELECT id, submitted_at AS valid_from,
  lead(submitted_at) OVER (PARTITION BY id ORDER BY submitted_at) AS valid_to, {", ".join(_PROFILE)}
FROM begun"""

STATEMENTS = {
    "measure_pay_gap": MEASURE_PAY_GAP,
    "compare_inserts_with_peers": COMPARE_INSERTS_WITH_PEERS,
    "profile_history": PROFILE_HISTORY,
    "report_request_traffic": REPORT_REQUEST_TRAFFIC,
    "publish_market_rates": PUBLISH_MARKET_RATES,
    "measure_profile_drift": MEASURE_PROFILE_DRIFT,
    "cast_columns": CAST_COLUMNS,
    "drop_unused_columns": DROP_UNUSED_COLUMNS,
    "load_employments": LOAD_EMPLOYMENTS,
    "fill_missing_numeric": FILL_MISSING_NUMERIC,
    "dedupe_employment_rows": DEDUPE_EMPLOYMENT_ROWS,
    "normalize_boolean_text": NORMALIZE_BOOLEAN_TEXT,
    "reject_unusable_labels": REJECT_UNUSABLE_LABELS,
    "check_documented_domains": CHECK_DOCUMENTED_DOMAINS,
    "validate_employments": VALIDATE_EMPLOYMENTS,
    "select_training_rows": SELECT_TRAINING_ROWS,
    "category_vocabulary": CATEGORY_VOCABULARY,
    "feature_layout": FEATURE_LAYOUT,
    "index_categories": INDEX_CATEGORIES,
    "one_hot_encode": ONE_HOT_ENCODE,
    "assemble_features": ASSEMBLE_FEATURES,
    "find_one_valued_columns": FIND_ONE_VALUED_COLUMNS,
    "profile_dataset": PROFILE_DATASET,
    "check_required_fields": CHECK_REQUIRED_FIELDS,
    "check_enum_labels": CHECK_ENUM_LABELS,
    "split_rejects": SPLIT_REJECTS,
    "reject_counts_by_reason": REJECT_COUNTS_BY_REASON,
    "find_unseen_categories": FIND_UNSEEN_CATEGORIES,
    "to_model_rows": TO_MODEL_ROWS,
    "union_with_anchors": UNION_WITH_ANCHORS,
    "keep_appended": KEEP_APPENDED,
    "monthly_salary": MONTHLY_SALARY,
    "append_employments": APPEND_EMPLOYMENTS,
    "ingest_employment_inserts": INGEST_EMPLOYMENT_INSERTS,
    "dedupe_request_redeliveries": DEDUPE_REQUEST_REDELIVERIES,
    "unpack_requests": UNPACK_REQUESTS,
}
