"""DuckDB SQL equivalents of :mod:`crewlens.queries.records`, excluding queries that parse CSV files."""

from crewlens.queries.snapshot_sql import (
    ATTRIBUTE_COLUMNS,
    RECORDS_CTE,
    TODAY,
    build_query,
    to_minor_units,
    years_between,
)

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if({name} IS DISTINCT FROM lag({name}) OVER w, '{name}', NULL)"
    for name in ATTRIBUTE_COLUMNS.split(", ")
)
_HISTORY_WINDOW = (
    "WINDOW w AS (PARTITION BY employee_id ORDER BY valid_from NULLS FIRST)"
)

EMPLOYEE_CHANGE_HISTORY = build_query(
    RECORDS_CTE,
    f"""states AS (
        SELECT employee_id, {ATTRIBUTE_COLUMNS}, exported_at AS valid_from, row_id AS source_row_id FROM records
        WHERE len(violations) = 0 QUALIFY row_id = max(row_id) OVER (PARTITION BY employee_id, exported_at)
        UNION ALL SELECT employee_id, {ATTRIBUTE_COLUMNS}, NULL, NULL FROM employees)""",
    f"""versions AS (
        SELECT *, if(row_number() OVER w = 1, [], list_sort(list_distinct([{_CHANGED_COLUMN_EXPRS}]))) AS changed_columns
        FROM states {_HISTORY_WINDOW} QUALIFY row_number() OVER w = 1 OR len(changed_columns) > 0)""",
    f"""SELECT employee_id, row_number() OVER w AS version, {ATTRIBUTE_COLUMNS}, valid_from,
        lead(valid_from) OVER w AS valid_to, valid_to IS NULL AS is_current, source_row_id, changed_columns
    FROM versions {_HISTORY_WINDOW}""",
)

IMPLAUSIBLE_EMPLOYEE_RECORDS = build_query(
    f"paid AS (SELECT *, if(salary > 0, CAST({to_minor_units('salary', 2)} AS DOUBLE), NULL) AS cents FROM employees)",
    """compared AS (
        SELECT *, if(job_title IS NOT NULL AND count(cents) OVER title >= 3,
                     median(cents) OVER title, median(cents) OVER ()) AS typical
        FROM paid WINDOW title AS (PARTITION BY job_title))""",
    f"""SELECT employee_id, birthdate, hiredate, termdate, job_title, salary, typical / 100 AS typical_salary,
        list_sort(list_distinct([
            if(termdate < hiredate, 'exit_before_hire', NULL), if(birthdate > {TODAY}, 'future_birth', NULL),
            if(hiredate < birthdate, 'hired_before_birth', NULL), if(salary <= 0, 'salary_not_positive', NULL),
            if(5 * cents < typical, 'salary_too_low', NULL), if(cents > 5 * typical, 'salary_too_high', NULL),
            if({years_between("birthdate", TODAY)} >= 120, 'too_old', NULL)])) AS findings
    FROM compared WHERE len(findings) > 0""",
)
