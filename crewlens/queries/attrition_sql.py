"""DuckDB SQL equivalents of :mod:`crewlens.queries.attrition`, excluding random and model-dependent results."""

from crewlens.queries.loads_sql import UPSERT_EMPLOYEES
from crewlens.queries.snapshot_sql import (
    AGE_GROUP,
    LOCATION,
    RECORDS_CTE,
    TODAY,
    rounded_ratio,
    build_query,
    to_minor_units,
    years_between,
)

_NUMERIC_FEATURES = (
    "age",
    "salary",
    "length_of_hire",
    "year_hired",
    "salary_vs_dept_avg",
    "short_tenure",
    "senior_tenure",
)
_CATEGORICAL_FEATURES = (
    "gender",
    "department",
    "job_title",
    "state",
    "city",
    "education_level",
    "location",
)

_FEATURES_CTE = f"""
features AS (
    SELECT employee_id, CAST(termdate IS NOT NULL AS INT) AS is_terminated, age, salary, length_of_hire,
        CAST(year(hiredate) AS INT) AS year_hired,
        if(department IS NULL, NULL, {rounded_ratio(f"({to_minor_units('salary', 2)} * paid)", "cents", 2)}) AS salary_vs_dept_avg,
        CAST(length_of_hire < 2 AS INT) AS short_tenure, CAST(length_of_hire > 10 AS INT) AS senior_tenure,
        gender, department, job_title, state, city, education_level, {LOCATION} AS location, {AGE_GROUP} AS age_group
    FROM (SELECT *, {years_between("birthdate", TODAY)} AS age,
                 {years_between("hiredate", f"coalesce(termdate, {TODAY})")} AS length_of_hire,
                 sum({to_minor_units("salary", 2)}) OVER team AS cents, count(salary) OVER team AS paid
          FROM employees WINDOW team AS (PARTITION BY department)))"""


def _impute_median(name: str) -> str:
    return f"coalesce(CAST({name} AS DOUBLE), median(CAST({name} AS DOUBLE)) OVER (), 0) AS {name}"


def _standardise(name: str) -> str:
    is_constant = f"min({name}) OVER () = max({name}) OVER ()"
    return f"if({is_constant}, 0, ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ()) AS {name}_z"


def _encode_category(name: str) -> str:
    return f"CAST(dense_rank() OVER (ORDER BY coalesce({name}, 'Unknown')) - 1 AS INT) AS {name}_code"


def _encode_known_category(name: str) -> str:
    vocabulary = (
        f"(SELECT list_sort(list(DISTINCT coalesce({name}, 'Unknown'))) FROM features)"
    )
    return f"CAST(coalesce(list_position({vocabulary}, coalesce(r.{name}, 'Unknown')), 0) - 1 AS INT) AS {name}_code"


ATTRITION_FEATURES = build_query(_FEATURES_CTE, "SELECT * FROM features")

ATTRITION_FEATURE_MATRIX = build_query(
    _FEATURES_CTE,
    f"filled AS (SELECT * REPLACE ({', '.join(map(_impute_median, _NUMERIC_FEATURES))}) FROM features)",
    f"""SELECT employee_id, is_terminated, {", ".join(map(_standardise, _NUMERIC_FEATURES))},
        {", ".join(map(_encode_category, _CATEGORICAL_FEATURES))}
    FROM filled""",
)

ENCODE_UPLOADED_CATEGORIES = build_query(
    _FEATURES_CTE,
    RECORDS_CTE,
    f"SELECT row_id, {', '.join(map(_encode_known_category, _CATEGORICAL_FEATURES))} FROM (SELECT *, {LOCATION} AS location FROM records) r",
)

SCORED_EMPLOYEES = f"""
SELECT employee_id, first_name, last_name, department, job_title, {years_between("birthdate", TODAY)} AS age,
    {years_between("hiredate", TODAY)} AS length_of_hire, salary
FROM employees WHERE termdate IS NULL"""

RESCORED_EMPLOYEES = f"""
SELECT employee_id, employee_id NOT IN (SELECT employee_id FROM employees WHERE termdate IS NULL) AS newly_scored
FROM ({UPSERT_EMPLOYEES}) WHERE termdate IS NULL"""

EXPLAINED_EMPLOYEES = "SELECT employee_id, unnest([1, 2, 3]) AS factor_rank FROM employees WHERE termdate IS NULL"

_LONG_FORM = " UNION ALL ".join(
    [
        f"SELECT side, '{name}', CAST({name} AS DOUBLE), NULL, {name} IS NULL FROM sides"
        for name in _NUMERIC_FEATURES
    ]
    + [
        f"SELECT side, '{name}', NULL, coalesce({name}, 'Unknown'), {name} IS NULL FROM sides"
        for name in _CATEGORICAL_FEATURES
    ]
)

ATTRITION_FEATURE_DRIFT = build_query(
    f"upserted AS ({UPSERT_EMPLOYEES})",
    _FEATURES_CTE,
    _FEATURES_CTE.replace("features AS", "later AS").replace(
        "FROM employees", "FROM upserted"
    ),
    "sides AS (SELECT 0 AS side, * FROM features UNION ALL SELECT 1, * FROM later)",
    f"""counts AS (
        SELECT feature, x, label, sum(1 - side) AS old, sum(side) AS new,
            sum(if(gap, 1 - side, 0)) AS old_gaps, sum(if(gap, side, 0)) AS new_gaps
        FROM ({_LONG_FORM}) cells(side, feature, x, label, gap) GROUP BY ALL)""",
    """shares AS (
        SELECT *, old / nullif(sum(old) OVER f, 0) - new / nullif(sum(new) OVER f, 0) AS difference,
            if(x IS NULL, old = 0, x < min(x) FILTER (old > 0) OVER f OR x > max(x) FILTER (old > 0) OVER f) AS unseen
        FROM counts WHERE x IS NOT NULL OR label IS NOT NULL WINDOW f AS (PARTITION BY feature))""",
    """distances AS (
        SELECT feature, if(count(x) > 0, max(abs(running)), sum(abs(difference)) / 2) AS distance,
            CAST(sum(if(unseen, new, 0)) AS BIGINT) AS unseen_rows
        FROM (SELECT *, sum(difference) OVER (PARTITION BY feature ORDER BY x) AS running FROM shares)
        WHERE difference IS NOT NULL GROUP BY feature)""",
    f"""SELECT feature, CAST(coalesce(sum(old_gaps), 0) AS BIGINT) AS nulls_before,
        CAST(coalesce(sum(new_gaps), 0) AS BIGINT) AS nulls_after, distance, unseen_rows
    FROM (SELECT unnest({[*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES]}) AS feature)
    LEFT JOIN counts USING (feature) LEFT JOIN distances USING (feature) GROUP BY ALL""",
)
