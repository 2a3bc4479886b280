"""DuckDB SQL equivalents of :mod:`crewlens.queries.performance`."""

from crewlens.queries.snapshot_sql import (
    FULL_NAME,
    RATINGS_CTE,
    REVIEWS_CTE,
    TREND_ARROW,
    review_history_ctes,
    mean,
    coalesce_score,
    build_query,
)

_TRENDS_CTE = """
trends AS (
    SELECT review_id, employee_id, first_name, last_name, department, job_title, state, review_date, review_year,
        performance, CAST(score AS DOUBLE) AS score, CAST(history.score - previous AS DOUBLE) AS yoy_delta
    FROM history JOIN employees USING (employee_id))"""

_YEAR_COLUMNS = ", ".join(
    f"{mean(f'if(review_year = {year}, score, NULL)', 2)} AS score_{year}"
    for year in range(2016, 2027)
)

PERFORMANCE_TRENDS_EXPORT = build_query(
    REVIEWS_CTE, _TRENDS_CTE, "SELECT * FROM trends"
)

PERFORMANCE_SUMMARY_EXPORT = build_query(
    REVIEWS_CTE,
    """SELECT employee_id, first_name, last_name, department, job_title, state, standing.* EXCLUDE (employee_id)
    FROM standing JOIN employees USING (employee_id)""",
)

PERFORMANCE_TRENDS_PREVIEW = build_query(
    REVIEWS_CTE,
    _TRENDS_CTE,
    """SELECT CAST(row_number() OVER (ORDER BY employee_id, review_date, review_id) AS INT) AS rank,
        employee_id, review_year, performance, score, yoy_delta
    FROM trends QUALIFY rank <= 10""",
)

PERFORMANCE_STATUS_HISTORY = build_query(
    REVIEWS_CTE,
    """SELECT review_id, employee_id, review_date, review_number, CAST(score AS DOUBLE) AS score,
        trend_slope, trend_direction, high_performer_streak, at_risk_flag
    FROM history""",
)

LABEL_ONLY_REVIEW_SUMMARY = build_query(
    RATINGS_CTE,
    f"""reviews AS (
        SELECT employee_id, review_date, performance, {coalesce_score("NULL", "3")} AS score
        FROM ratings WHERE review_date IS NOT NULL)""",
    review_history_ctes("score"),
    """SELECT employee_id, latest_score, avg_score, trend_slope, trend_direction, high_performer_streak,
        at_risk_flag, review_count
    FROM standing""",
)

YEARLY_SCORE_TREND = build_query(
    REVIEWS_CTE,
    f"""SELECT review_year, count(*) AS review_count, {mean("score", 2, rounded=True)} AS avg_score
    FROM reviews GROUP BY review_year""",
)

MONTHLY_REVIEW_SCORES = build_query(
    REVIEWS_CTE,
    f"""SELECT review_year, CAST(month(review_date) AS INT) AS review_month, count(*) AS review_count,
        {mean("score", 2, rounded=True)} AS avg_score
    FROM reviews GROUP BY 1, 2""",
)

EMPLOYEE_SCORE_RANGES = build_query(
    REVIEWS_CTE,
    f"""SELECT employee_id, count(*) AS review_count, count(score) AS scored_reviews,
        CAST(min(score) AS DOUBLE) AS min_score, {mean("score", 2, rounded=True)} AS mean_score,
        CAST(max(score) AS DOUBLE) AS max_score
    FROM reviews GROUP BY employee_id""",
)

EMPLOYEE_YEAR_SCORES = build_query(
    REVIEWS_CTE,
    f"""SELECT employee_id, review_year, count(*) AS review_count, {mean("score", 2)} AS mean_score
    FROM reviews GROUP BY employee_id, review_year""",
)

EMPLOYEE_SCORE_HEATMAP = build_query(
    REVIEWS_CTE,
    f"""SELECT employee_id, {_YEAR_COLUMNS},
        {mean("if(review_year NOT BETWEEN 2016 AND 2026, score, NULL)", 2)} AS score_other
    FROM reviews GROUP BY employee_id""",
)

TREND_DIRECTION_SUMMARY = build_query(
    REVIEWS_CTE,
    f"""SELECT trend_direction, {TREND_ARROW} AS trend_arrow, count(employee_id) AS employee_count,
        count(*) FILTER (at_risk_flag) AS at_risk, count(*) FILTER (high_performer_streak >= 3) AS top_performers
    FROM (VALUES ('Improving'), ('Declining'), ('Stable')) directions(trend_direction)
    LEFT JOIN standing USING (trend_direction) GROUP BY trend_direction""",
)

DECLINING_PERFORMERS = build_query(
    REVIEWS_CTE,
    """SELECT CAST(row_number() OVER (ORDER BY employee_id) AS INT) AS rank, employee_id, first_name, last_name,
        department, latest_score, avg_score, trend_direction, yoy_delta_latest, if(at_risk_flag, 'Yes', 'No') AS at_risk
    FROM standing JOIN employees USING (employee_id) WHERE trend_direction = 'Declining' QUALIFY rank <= 20""",
)

HIGH_PERFORMER_RANKING = build_query(
    REVIEWS_CTE,
    f"""SELECT employee_id, {FULL_NAME} AS full_name, high_performer_streak,
        row_number() OVER (ORDER BY high_performer_streak DESC, employee_id) AS rank
    FROM standing JOIN employees USING (employee_id)""",
)

EXACT_REVIEWED_HEADCOUNT = """
SELECT department, year(review_date) AS review_year, count(*) AS review_count,
    count(DISTINCT employee_id) AS reviewed_employees
FROM performance_ratings JOIN employees USING (employee_id) WHERE department IS NOT NULL GROUP BY CUBE (1, 2)"""

AT_RISK_PERFORMERS = build_query(
    REVIEWS_CTE,
    f"""SELECT employee_id, {FULL_NAME} AS full_name, department, latest_score, trend_direction
    FROM standing JOIN employees USING (employee_id) WHERE at_risk_flag""",
)
