"""DuckDB SQL equivalents of :mod:`crewlens.queries.pay`."""

from crewlens.queries.snapshot_sql import (
    FULL_NAME,
    PAY_CTE,
    QUARTILES_CTE,
    TODAY,
    WAGES_CTE,
    market_gap_pct,
    mean,
    rounded_ratio,
    build_query,
    trim_whitespace,
    to_minor_units,
)


def _format_dollars(amount: str) -> str:
    return f"'$' || format('{{:,}}', CAST({rounded_ratio(to_minor_units(amount, 2), '100', 0)} AS BIGINT))"


WAGE_SERIES_INGEST = build_query(WAGES_CTE, "SELECT * FROM wages")

WAGE_SERIES_NEEDED = """
SELECT series_id, count(*) AS title_count,
    CAST((row_number() OVER (ORDER BY series_id) + 49) // 50 AS INT) AS request_no
FROM title_series WHERE job_title IN (SELECT job_title FROM employees) GROUP BY series_id"""

TITLE_PAY_QUARTILES = build_query(QUARTILES_CTE, "SELECT * FROM quartiles")

# Reference data for validating the approximate quartiles.
SALARIES_PER_TITLE = """
SELECT job_title, list(CAST(salary AS DOUBLE)) AS salaries FROM employees
WHERE job_title IS NOT NULL AND salary IS NOT NULL GROUP BY job_title HAVING count(*) >= 3"""

BUILD_SALARY_BENCHMARKS = build_query(PAY_CTE, "SELECT * FROM bands")

SALARY_COMPARISON_EXPORT = build_query(PAY_CTE, "SELECT * FROM comparison")

BENCHMARK_COVERAGE = build_query(
    PAY_CTE,
    """SELECT name AS source, count(DISTINCT job_title) AS title_count, count(employee_id) AS employee_count,
        count(employee_id) / (SELECT greatest(count(*), 1) FROM employees) AS employee_share
    FROM (VALUES ('BLS OES'), ('static'), ('internal_quartiles'), ('none')) sources(name)
    LEFT JOIN placed ON name = coalesce(placed.source, 'none') GROUP BY name""",
)

TITLE_SPELLING_VARIANTS = build_query(
    PAY_CTE,
    f"""SELECT job_title, first(job_title) OVER (alike ORDER BY headcount DESC, job_title) AS usual_spelling,
        headcount, source, count(source) OVER alike AS bands_met
    FROM (SELECT job_title, source, count(*) AS headcount FROM placed GROUP BY job_title, source)
    WINDOW alike AS (PARTITION BY lower({trim_whitespace("job_title")})) QUALIFY count(*) OVER alike > 1""",
)

BEST_BENCHMARK_MATCH = f"""
SELECT employee_id, e.job_title, salary, id AS benchmark_id, b.state AS benchmark_state, as_of_date, benchmark_mid,
    {market_gap_pct("salary", "benchmark_mid", ties_to_even=False)} AS salary_vs_market_pct
FROM employees e LEFT JOIN salary_benchmarks b
    ON lower(b.job_title) = lower(e.job_title) AND (b.state IS NULL OR b.state = e.state) AND as_of_date <= {TODAY}
QUALIFY row_number() OVER (
    PARTITION BY employee_id ORDER BY b.state IS NULL, as_of_date DESC, b.job_title <> e.job_title, id DESC) = 1"""

PAY_BAND_SUMMARY = build_query(
    PAY_CTE,
    f"""SELECT name AS salary_band, count(employee_id) AS row_count, {mean("salary_vs_market_pct", 1)} AS mean_gap_pct
    FROM (VALUES ('Below Market'), ('At Market'), ('Above Market'), ('Unknown'), ('All')) labels(name)
    LEFT JOIN comparison ON name IN (comparison.salary_band, 'All') GROUP BY name""",
)

MOST_UNDERPAID_ROLES = build_query(
    PAY_CTE,
    f"""SELECT CAST(row_number() OVER (ORDER BY {mean("salary_vs_market_pct", 1)}, job_title) AS INT) AS rank,
        job_title, {mean("salary_vs_market_pct", 1, rounded=True)} AS mean_gap_pct
    FROM comparison WHERE job_title IS NOT NULL GROUP BY job_title QUALIFY rank <= 10""",
)

MOST_UNDERPAID_EMPLOYEES = build_query(
    PAY_CTE,
    f"""SELECT CAST(row_number() OVER (ORDER BY salary_vs_market_pct, employee_id, benchmark_mid) AS INT) AS rank,
        employee_id, first_name, last_name, job_title, salary, benchmark_mid, salary_vs_market_pct, salary_band,
        {_format_dollars("salary")} AS salary_text, {_format_dollars("benchmark_mid")} AS mid_text,
        coalesce(printf('%+.1f%%', salary_vs_market_pct), 'N/A') AS gap_text
    FROM comparison QUALIFY rank <= 20""",
)

ROLE_PAY_COMPARISON = build_query(
    PAY_CTE,
    f"""SELECT job_title, count(*) AS row_count, {mean("salary", 2)} AS mean_salary,
        {mean("benchmark_mid", 2)} AS mean_benchmark_mid
    FROM comparison WHERE job_title IS NOT NULL GROUP BY job_title""",
)

DEPARTMENT_PAY_BAND_HEATMAP = build_query(
    PAY_CTE,
    """SELECT department, count(*) FILTER (salary_band = 'Below Market') AS below_market,
        count(*) FILTER (salary_band = 'At Market') AS at_market,
        count(*) FILTER (salary_band = 'Above Market') AS above_market,
        count(*) FILTER (salary_band = 'Unknown') AS unknown_band
    FROM comparison WHERE department IS NOT NULL GROUP BY department""",
)

OVER_UNDER_MARKET_RANKING = build_query(
    PAY_CTE,
    f"""SELECT row_number() OVER (ORDER BY salary_vs_market_pct, employee_id) AS rank, employee_id,
        {FULL_NAME} AS full_name, salary_vs_market_pct, replace(salary_band, 'Unknown', 'At Market') AS market_class
    FROM comparison""",
)

MARKET_ADJUSTMENT_COST = build_query(
    PAY_CTE,
    """SELECT department, CAST(coalesce(sum(salary), 0) AS DECIMAL(24, 2)) AS payroll,
        count(*) FILTER (salary_vs_market_pct < -10) AS below_market,
        CAST(sum(if(salary_vs_market_pct < -10, CAST(benchmark_mid AS DECIMAL(22, 2)) - salary, 0)) AS DECIMAL(24, 2))
            AS cost_to_mid
    FROM placed WHERE termdate IS NULL GROUP BY department""",
)
