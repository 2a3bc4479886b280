"""DuckDB SQL equivalents of :mod:`crewlens.queries.loads`."""

from crewlens.queries.snapshot_sql import (
    ATTRIBUTE_COLUMNS,
    NOW,
    PAY_CTE,
    RATINGS_CTE,
    RECORDS_CTE,
    TODAY,
    parse_date,
    parse_number,
    build_query,
    parse_text,
)

_ORPHAN_PREDICATE = "employee_id NOT IN (SELECT employee_id FROM employees)"

# Maps (table, primary key) to each rule's violation predicate. Key uniqueness is checked separately.
_AUDIT_RULES = {
    ("employees", "employee_id"): {
        "missing_required": "employee_id IS NULL OR first_name IS NULL OR last_name IS NULL OR hiredate IS NULL",
        "too_long": """length(employee_id) > 20 OR length(gender) > 10 OR length(job_title) > 150 OR greatest(
            length(first_name), length(last_name), length(department), length(state), length(city),
            length(education_level)) > 100""",
    },
    ("performance_ratings", "id"): {
        "missing_required": "id IS NULL OR employee_id IS NULL OR review_date IS NULL OR performance IS NULL",
        "too_long": "length(employee_id) > 20 OR length(performance) > 50 OR length(reviewer) > 100",
        "orphan": _ORPHAN_PREDICATE,
        "out_of_range": "score < 0 OR score > 5",
    },
    ("salary_benchmarks", "id"): {
        "missing_required": "id IS NULL OR job_title IS NULL OR as_of_date IS NULL",
        "too_long": "length(job_title) > 150 OR length(state) > 100 OR length(source) > 50",
    },
    ("attrition_risk", "employee_id"): {
        "missing_required": "employee_id IS NULL OR risk_score IS NULL OR risk_label IS NULL",
        "too_long": """greatest(length(employee_id), length(risk_label), length(model_version)) > 20
            OR greatest(length(top_factor_1), length(top_factor_2), length(top_factor_3)) > 100""",
        "orphan": _ORPHAN_PREDICATE,
        "out_of_range": "risk_score < 0 OR risk_score > 1",
        "unknown_label": "risk_label NOT IN ('Low', 'Medium', 'High')",
    },
}


def _audit_sql(table: str, primary_key: str, rules: dict[str, str]) -> str:
    counts = {"duplicate_key": f"count(*) - count(DISTINCT {primary_key})"}
    counts |= {
        rule: f"count(*) FILTER ({predicate})" for rule, predicate in rules.items()
    }
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, {count} AS violations, count(*) AS rows_checked "
        f"FROM {table}"
        for rule, count in counts.items()
    )


def _deletion_counts_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) - count(kept) AS rows_deleted,
        count(kept) AS rows_after, count(DISTINCT kept) AS employees_after
    FROM {table} LEFT JOIN survivors ON kept = employee_id"""


def _parse_report_sql(table: str, column: str) -> str:
    parse_expr = (
        parse_number(column) if column in ("salary", "score") else parse_date(column)
    )
    return f"""(
    WITH cells AS (SELECT {parse_text(column)} AS cell, {parse_expr} AS reading FROM {table})
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count(cell) AS null_cells,
        count(reading) AS readable_cells, count(cell) - count(reading) AS unreadable_cells,
        (SELECT cell FROM cells WHERE cell IS NOT NULL AND reading IS NULL
         GROUP BY cell ORDER BY count(*) DESC, cell LIMIT 1) AS commonest_unreadable
    FROM cells)"""


VALIDATE_EMPLOYEE_UPLOADS = build_query(
    RECORDS_CTE,
    """SELECT row_id, employee_id, len(violations) = 0 AS valid, violations,
        count(employee_id) OVER (PARTITION BY employee_id) AS id_rows
    FROM records""",
)

INSERT_NEW_EMPLOYEES = build_query(
    RECORDS_CTE,
    f"""SELECT *, false AS inserted FROM employees
    UNION ALL SELECT employee_id, {ATTRIBUTE_COLUMNS}, {NOW}, {NOW}, true FROM records WHERE len(violations) = 0 AND {_ORPHAN_PREDICATE}
    QUALIFY row_id = min(row_id) OVER (PARTITION BY employee_id)""",
)

UPSERT_EMPLOYEES = build_query(
    RECORDS_CTE,
    f"""changes AS (
        SELECT employee_id, {ATTRIBUTE_COLUMNS} FROM newest_records EXCEPT SELECT employee_id, {ATTRIBUTE_COLUMNS} FROM employees)""",
    f"""SELECT *, 'unchanged' AS action FROM employees WHERE employee_id NOT IN (SELECT employee_id FROM changes)
    UNION ALL SELECT changes.*, created_at, {NOW}, 'updated' FROM changes JOIN employees USING (employee_id)
    UNION ALL SELECT *, {NOW}, {NOW}, 'inserted' FROM changes WHERE {_ORPHAN_PREDICATE}""",
)

# New rows may be assigned any unused id, so the next two queries omit the generated ids.
REVIEW_UPLOAD_OUTCOMES = build_query(
    RATINGS_CTE,
    f"""judged AS (
        SELECT *, CASE WHEN employee_id IS NULL THEN 'missing_employee_id' WHEN {_ORPHAN_PREDICATE} THEN 'unknown_employee'
            WHEN review_date IS NULL THEN 'missing_review_date' WHEN performance IS NULL THEN 'missing_performance'
            WHEN length(performance) > 50 THEN 'performance_too_long' WHEN abs(score) >= 100 THEN 'score_too_large'
            ELSE 'loaded' END AS outcome
        FROM ratings)""",
    f"""SELECT employee_id, review_date, performance, score, if(outcome = 'loaded', {NOW}, NULL) AS created_at, outcome
    FROM judged""",
)

BENCHMARKS_AFTER_PUBLISHING = build_query(
    PAY_CTE,
    f"""SELECT *, false AS is_new FROM salary_benchmarks
    WHERE NOT (state IS NULL AND as_of_date = {TODAY} AND job_title IN (SELECT job_title FROM bands))
    UNION ALL SELECT NULL, job_title, NULL, TRY_CAST(benchmark_low AS DECIMAL(12, 2)),
        TRY_CAST(benchmark_mid AS DECIMAL(12, 2)), TRY_CAST(benchmark_high AS DECIMAL(12, 2)),
        source, as_of_date, {NOW}, true
    FROM bands""",
)

RISK_PUBLISHING_ACTIONS = build_query(
    "active AS (SELECT employee_id FROM employees WHERE termdate IS NULL)",
    f"""SELECT employee_id, scored_at, 'kept' AS action FROM attrition_risk ANTI JOIN active USING (employee_id)
    UNION ALL SELECT employee_id, {NOW}, if(risk_score IS NULL, 'inserted', 'updated')
    FROM active LEFT JOIN attrition_risk USING (employee_id)""",
)

CASCADE_DELETE_EMPLOYEES = build_query(
    "survivors(kept) AS (SELECT employee_id FROM employees EXCEPT SELECT employee_id FROM employee_deletions)",
    " UNION ALL ".join(
        map(
            _deletion_counts_sql, ("employees", "performance_ratings", "attrition_risk")
        )
    ),
)

ORPHAN_RECORDS = build_query(
    RATINGS_CTE,
    f"""SELECT source_table, employee_id, count(*) AS row_count
    FROM (SELECT 'review_uploads' AS source_table, employee_id FROM ratings
          UNION ALL SELECT 'performance_ratings', employee_id FROM performance_ratings
          UNION ALL SELECT 'attrition_risk', employee_id FROM attrition_risk)
    WHERE employee_id IS NOT NULL AND {_ORPHAN_PREDICATE} GROUP BY source_table, employee_id""",
)

STORED_TABLE_AUDIT = " UNION ALL ".join(
    _audit_sql(table, primary_key, rules)
    for (table, primary_key), rules in _AUDIT_RULES.items()
)

UNREADABLE_CELL_REPORT = " UNION ALL ".join(
    [
        _parse_report_sql("employee_uploads", column)
        for column in ("birthdate", "hiredate", "termdate", "salary")
    ]
    + [
        _parse_report_sql("review_uploads", column)
        for column in ("review_date", "score")
    ]
)

EMPLOYEE_DATABASE_ROUND_TRIP = f"SELECT employee_id, {ATTRIBUTE_COLUMNS} FROM employees"

REVIEW_DATABASE_EXTRACT = """
SELECT id, employee_id, review_date, performance, score, first_name, last_name, department, job_title, state, termdate
FROM performance_ratings JOIN employees USING (employee_id)"""
