"""DuckDB SQL equivalents of the queries in :mod:`crewlens.queries.workforce`."""

from crewlens.queries.snapshot_sql import (
    AGE_GROUP,
    FULL_NAME,
    LOCATION,
    PAY_CTE,
    REVIEWS_CTE,
    RISK_COLOR,
    TODAY,
    TREND_ARROW,
    market_gap_pct,
    mean,
    build_query,
    years_between,
)


def _completed_years(start: str, end: str) -> str:
    def count_full_years(earlier: str, later: str) -> str:
        return f"(year({later}) - year({earlier}) - CAST(strftime({later}, '%m%d') < strftime({earlier}, '%m%d') AS INT))"

    return f"CAST(if({start} <= {end}, {count_full_years(start, end)}, -{count_full_years(end, start)}) AS INT)"


_LIVE_CTE = f"""
live AS (
    SELECT employee_id, first_name, last_name, {FULL_NAME} AS full_name, gender, birthdate, hiredate, termdate,
        department, job_title, state, city, education_level, salary,
        if(termdate IS NULL, 'Active', 'Terminated') AS status, {LOCATION} AS location,
        {_completed_years("birthdate", TODAY)} AS age,
        {_completed_years("hiredate", f"coalesce(termdate, {TODAY})")} AS length_of_hire,
        CAST(coalesce(risk_score, 0) AS DECIMAL(5, 4)) AS attrition_risk_score,
        coalesce(risk_label, 'N/A') AS attrition_risk_label, top_factor_1, top_factor_2, top_factor_3,
        mid AS market_salary_mid, {market_gap_pct("salary", "mid", ties_to_even=False)} AS salary_vs_market_pct
    FROM employees LEFT JOIN attrition_risk USING (employee_id)
    LEFT JOIN (SELECT job_title AS title, state AS region, benchmark_mid AS mid FROM salary_benchmarks)
        ON lower(title) = lower(job_title) AND (region IS NULL OR region = state))"""

LIVE_WORKFORCE_EXPORT = build_query(_LIVE_CTE, "SELECT * FROM live")

EMPLOYEE_WIDE_VIEW = build_query(
    _LIVE_CTE,
    PAY_CTE,
    REVIEWS_CTE,
    f"""SELECT l.*, risk_score, risk_label, model_version, benchmark_low, benchmark_mid, benchmark_high,
        c.salary_vs_market_pct AS comparison_gap_pct, salary_band, source, s.* EXCLUDE (employee_id),
        {RISK_COLOR} AS risk_color, replace(salary_band, 'Unknown', 'At Market') AS market_class,
        {TREND_ARROW} AS trend_arrow
    FROM live l LEFT JOIN attrition_risk r ON r.employee_id = l.employee_id AND l.termdate IS NULL
    LEFT JOIN comparison c ON c.employee_id = l.employee_id LEFT JOIN standing s ON s.employee_id = l.employee_id""",
)

LARGEST_DEPARTMENTS = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, department) AS INT) AS rank, department, count(*) AS headcount
FROM employees WHERE department IS NOT NULL GROUP BY department QUALIFY rank <= 8"""

GENDER_MIX = """
SELECT gender, count(*) AS headcount, CAST(row_number() OVER (ORDER BY count(*) DESC, gender) AS INT) AS rank
FROM employees WHERE gender IS NOT NULL GROUP BY gender"""

ATTRITION_RATE_BY_SEGMENT = f"""
SELECT dimension, segment, count(*) - count(termdate) AS active, count(termdate) AS terminated,
    count(termdate) / count(*) AS attrition_rate
FROM (SELECT termdate, unnest(['all', 'department', 'location', 'age_group', 'gender', 'education_level']) AS dimension,
             unnest(['all', department, {LOCATION}, {AGE_GROUP}, gender, education_level]) AS segment
      FROM (SELECT *, {years_between("birthdate", TODAY)} AS age FROM employees))
WHERE segment IS NOT NULL GROUP BY dimension, segment"""

MONTHLY_HEADCOUNT_HISTORY = """
WITH spells AS (
    SELECT department, CAST(date_trunc('month', hiredate) AS DATE) AS came,
        CAST(date_trunc('month', if(termdate < hiredate, hiredate, termdate)) AS DATE) AS went
    FROM employees),
months AS (
    SELECT department,
        CAST(unnest(generate_series(min(came), DATE '2026-03-01', INTERVAL 1 MONTH)) AS DATE) AS month_start
    FROM spells GROUP BY department)
SELECT department, month_start, count(*) FILTER (came = month_start) AS hires,
    count(*) FILTER (went = month_start) AS exits,
    count(*) FILTER (came <= month_start AND (went IS NULL OR went > month_start)) AS headcount
FROM months JOIN spells USING (department) GROUP BY department, month_start"""

HIRE_COHORT_RETENTION = f"""
WITH anniversaries AS (
    SELECT *, make_date(year(hiredate) + k, month(hiredate), 1) + CAST(day(hiredate) - 1 AS INT) AS anniversary
    FROM (SELECT hiredate, termdate, unnest(range(1, 2028 - year(hiredate))) AS k FROM employees))
SELECT CAST(year(hiredate) AS INT) AS year_hired, CAST(k AS INT) AS years_after_hire, count(*) AS eligible,
    count(*) FILTER (termdate IS NULL OR termdate >= anniversary) AS retained, retained / eligible AS retention_rate
FROM anniversaries WHERE anniversary <= {TODAY} GROUP BY 1, 2"""

REVIEWER_ORG_ROLLUP = """
WITH RECURSIVE lines AS (
    SELECT employee_id, reviewer AS supervisor_id FROM performance_ratings
    WHERE reviewer <> employee_id AND reviewer IN (SELECT employee_id FROM employees)
        AND employee_id IN (SELECT employee_id FROM employees)
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY review_date DESC, id DESC) = 1),
chains(below, above) AS (
    SELECT employee_id, supervisor_id FROM lines
    UNION SELECT below, supervisor_id FROM chains JOIN lines ON employee_id = above),
upward AS (SELECT below AS employee_id, count(*) AS people FROM chains WHERE below <> above GROUP BY below),
teams AS (SELECT supervisor_id AS employee_id, count(*) AS reports FROM lines GROUP BY supervisor_id),
downward AS (
    SELECT above AS employee_id, count(*) AS size, count(*) FILTER (termdate IS NULL) AS active,
        count(*) FILTER (termdate IS NULL AND risk_label = 'High') AS high
    FROM employees e LEFT JOIN attrition_risk USING (employee_id) JOIN chains ON below = e.employee_id
    WHERE below <> above GROUP BY above)
SELECT employee_id, supervisor_id, coalesce(people, 0) AS people_above, coalesce(reports, 0) AS direct_reports,
    coalesce(size, 0) AS org_size, coalesce(active, 0) AS org_active, coalesce(high, 0) AS org_high_risk
FROM employees LEFT JOIN lines USING (employee_id) LEFT JOIN upward USING (employee_id)
LEFT JOIN teams USING (employee_id) LEFT JOIN downward USING (employee_id)"""

RETENTION_PRIORITY_LIST = build_query(
    PAY_CTE,
    REVIEWS_CTE,
    """SELECT employee_id, department, job_title, high_performer_streak, salary_vs_market_pct, risk_score,
        coalesce(salary_vs_market_pct < -10, false) AS below_market, coalesce(risk_label = 'High', false) AS high_risk
    FROM placed JOIN standing USING (employee_id) LEFT JOIN attrition_risk USING (employee_id)
    WHERE termdate IS NULL AND high_performer_streak >= 3 AND (below_market OR high_risk)""",
)

DEPARTMENT_SCORECARD = build_query(
    PAY_CTE,
    REVIEWS_CTE,
    """facts AS (
        SELECT employee_id, risk_score, risk_label, salary_vs_market_pct, latest_score, trend_direction, at_risk_flag
        FROM placed LEFT JOIN standing USING (employee_id) LEFT JOIN attrition_risk USING (employee_id)
        WHERE termdate IS NULL)""",
    f"""SELECT department, {LOCATION} AS location, count(*) - count(termdate) AS active, count(termdate) AS terminated,
        {mean("risk_score", 4)} AS mean_risk_score, count(*) FILTER (risk_label = 'High') AS high_risk,
        {mean("salary_vs_market_pct", 1)} AS mean_gap_pct, count(*) FILTER (salary_vs_market_pct < -10) AS below_market,
        {mean("latest_score", 2)} AS mean_latest_score, count(*) FILTER (trend_direction = 'Declining') AS declining,
        count(*) FILTER (at_risk_flag) AS at_risk
    FROM employees LEFT JOIN facts USING (employee_id) WHERE department IS NOT NULL GROUP BY 1, 2""",
)

ATTRITION_BY_PAY_AND_TREND = build_query(
    PAY_CTE,
    REVIEWS_CTE,
    """SELECT salary_band, coalesce(trend_direction, 'Unreviewed') AS trend_direction, count(*) AS headcount,
        count(termdate) AS terminated, count(termdate) / count(*) AS attrition_rate
    FROM placed LEFT JOIN standing USING (employee_id) GROUP BY 1, 2""",
)
