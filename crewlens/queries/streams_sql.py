"""DuckDB SQL equivalents of the final output tables of :mod:`crewlens.queries.streams`."""

from crewlens.queries.snapshot_sql import (
    ATTRIBUTE_COLUMNS,
    PAY_CTE,
    RATINGS_CTE,
    RECORDS_CTE,
    REVIEWS_CTE,
    TODAY,
    WAGES_CTE,
    market_gap_pct,
    mean,
    coalesce_score,
    build_query,
    years_between,
)

_CURRENT_EMPLOYEES_CTE = f"""
people AS (
    SELECT employee_id, {ATTRIBUTE_COLUMNS}, row_id AS source_row_id FROM newest_records
    UNION ALL SELECT employee_id, {ATTRIBUTE_COLUMNS}, NULL FROM employees
    WHERE employee_id NOT IN (SELECT employee_id FROM newest_records))"""

STREAM_EMPLOYEE_UPSERTS = build_query(
    RECORDS_CTE, _CURRENT_EMPLOYEES_CTE, "SELECT * FROM people"
)

STREAM_DEPARTMENT_HEADCOUNT = build_query(
    RECORDS_CTE,
    _CURRENT_EMPLOYEES_CTE,
    """SELECT department, count(*) - count(termdate) AS active, count(termdate) AS terminated,
        CAST(coalesce(sum(salary) FILTER (termdate IS NULL), 0) AS DECIMAL(24, 2)) AS active_payroll
    FROM people WHERE department IS NOT NULL GROUP BY department""",
)

STREAM_BELOW_MARKET_ALERTS = build_query(
    RECORDS_CTE,
    PAY_CTE,
    f"""SELECT row_id, employee_id, job_title, salary, benchmark_mid,
        {market_gap_pct("salary", "benchmark_mid")} AS salary_vs_market_pct, source
    FROM records JOIN bands USING (job_title)
    WHERE employee_id IS NOT NULL AND termdate IS NULL AND salary_vs_market_pct < -10""",
)

SCORED_UPLOADS = build_query(
    RECORDS_CTE,
    f"""SELECT row_id, employee_id, {years_between("birthdate", TODAY)} AS age, {years_between("hiredate", TODAY)} AS length_of_hire
    FROM records WHERE len(violations) = 0 AND termdate IS NULL""",
)

STREAM_REVIEW_INGEST = build_query(
    RATINGS_CTE,
    """SELECT DISTINCT employee_id, review_date, performance, score FROM ratings
    WHERE review_date IS NOT NULL AND employee_id IN (SELECT employee_id FROM employees)""",
)

STREAM_PERFORMANCE_SUMMARY = build_query(REVIEWS_CTE, "SELECT * FROM standing")

STREAM_YEARLY_DEPARTMENT_SCORES = f"""
SELECT department, CAST(year(review_date) AS INT) AS review_year, count(*) AS review_count,
    {mean(coalesce_score("score", "NULL"), 2)} AS mean_score,
    count(*) FILTER (year(r.created_at) > year(review_date)) AS late_reviews
FROM performance_ratings r JOIN employees USING (employee_id) WHERE department IS NOT NULL GROUP BY 1, 2"""

STREAM_WAGE_BANDS = build_query(WAGES_CTE, "SELECT * FROM wage_bands")
