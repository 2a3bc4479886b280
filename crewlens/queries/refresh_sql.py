"""DuckDB SQL equivalents of :mod:`crewlens.queries.refresh`."""

from crewlens.queries.snapshot_sql import (
    PAY_CTE,
    REVIEWS_CTE,
    market_gap_pct,
    rounded_ratio,
    build_query,
)
from crewlens.queries.workforce_sql import LIVE_WORKFORCE_EXPORT

_LIVE_EXPORT_CTE = f"live_export AS ({LIVE_WORKFORCE_EXPORT})"

FULL_REFRESH = build_query(
    _LIVE_EXPORT_CTE,
    PAY_CTE,
    REVIEWS_CTE,
    """SELECT 'hr_live_export' AS export_name, 'live' AS task, 25 AS column_count, count(*) AS row_count,
        count(DISTINCT employee_id) AS employee_count FROM live_export
    UNION ALL SELECT 'salary_benchmark', 'salary', 6, count(*), NULL FROM bands
    UNION ALL SELECT 'salary_comparison', 'salary', 14, count(*), count(DISTINCT employee_id) FROM comparison
    UNION ALL SELECT 'attrition_risk', 'attrition', 14, count(*), count(*) FROM employees WHERE termdate IS NULL
    UNION ALL SELECT 'performance_trends', 'performance', 11, count(*), count(DISTINCT employee_id) FROM reviews
    UNION ALL SELECT 'performance_summary', 'performance', 17, count(*), count(*) FROM standing""",
)

GAPS_TO_FRESH_BANDS = build_query(
    PAY_CTE,
    f"""SELECT employee_id, TRY_CAST(benchmark_mid AS DECIMAL(12, 2)) AS market_salary_mid,
        {market_gap_pct("salary", "market_salary_mid", ties_to_even=False)} AS salary_vs_market_pct
    FROM employees e LEFT JOIN bands b ON lower(e.job_title) = lower(b.job_title)""",
)

DASHBOARD_KPIS = build_query(
    PAY_CTE,
    REVIEWS_CTE,
    f"""SELECT * FROM (
        SELECT count(*) AS total_employees, count(*) - count(termdate) AS active, count(termdate) AS terminated,
            coalesce({rounded_ratio("(100 * active)", "total_employees", 1)}, 0) AS pct_active
        FROM employees)
    POSITIONAL JOIN (
        SELECT count(*) FILTER (risk_label = 'High') AS high_risk,
            count(*) FILTER (risk_label = 'Medium') AS medium_risk,
            count(*) FILTER (risk_label = 'Low') AS low_risk, high_risk + medium_risk + low_risk AS total_scored
        FROM attrition_risk JOIN employees USING (employee_id) WHERE termdate IS NULL)
    POSITIONAL JOIN (
        SELECT count(*) FILTER (salary_band = 'Below Market') AS below_market,
            count(*) FILTER (salary_band = 'At Market') AS at_market,
            count(*) FILTER (salary_band = 'Above Market') AS above_market
        FROM comparison)
    POSITIONAL JOIN (
        SELECT count(*) FILTER (trend_direction = 'Improving') AS improving,
            count(*) FILTER (trend_direction = 'Declining') AS declining,
            count(*) FILTER (trend_direction = 'Stable') AS "stable", count(*) FILTER (at_risk_flag) AS at_risk
        FROM standing)""",
)

DASHBOARD_WITH_MISSING_EXPORTS = build_query(
    _LIVE_EXPORT_CTE,
    REVIEWS_CTE,
    """SELECT 'hr_live_export' AS export_name, true AS found, count(*) AS row_count,
        count(DISTINCT employee_id) FILTER (status = 'Active') AS headline FROM live_export
    UNION ALL SELECT 'attrition_risk', false, 0, 0
    UNION ALL SELECT 'salary_comparison', false, 0, 0
    UNION ALL SELECT 'performance_trends', true, count(*), count(DISTINCT review_year) FROM reviews
    UNION ALL SELECT 'performance_summary', true, count(*), count(*) FILTER (trend_direction = 'Declining')
    FROM standing""",
)

TUNED_LOCATIONS_AND_TRENDS = build_query(
    REVIEWS_CTE,
    """last_five AS (
        SELECT employee_id, review_number AS x, score AS y FROM history
        QUALIFY review_number > max(review_number) OVER (PARTITION BY employee_id) - 5)""",
    """fits AS (
        SELECT employee_id, greatest(count(*) * sum(x * x) - sum(x) * sum(x), 1) AS spread,
            CASE WHEN count(*) = 1 THEN 0 WHEN count(y) = count(*) THEN count(*) * sum(x * y) - sum(x) * sum(y) END
                AS rise
        FROM last_five GROUP BY employee_id)""",
    """SELECT employee_id, if(state = 'Theninia', 'HQ', 'Branch') AS location, rise / spread AS trend_slope,
        CASE WHEN 10 * rise > spread THEN 'Improving' WHEN 10 * rise < -spread THEN 'Declining'
            WHEN spread IS NOT NULL THEN 'Stable' END AS trend_direction
    FROM employees LEFT JOIN fits USING (employee_id)""",
)
