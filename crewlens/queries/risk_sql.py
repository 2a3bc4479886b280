"""DuckDB SQL equivalents of the queries in :mod:`crewlens.queries.risk`."""

from crewlens.queries.snapshot_sql import FULL_NAME, RISK_COLOR, mean, build_query

_ACTIVE_SCORES_CTE = "scores AS (SELECT * FROM attrition_risk JOIN employees USING (employee_id) WHERE termdate IS NULL)"

_OUTCOMES_CTE = """
outcomes AS (
    SELECT model_version, risk_score, termdate IS NOT NULL AS has_left
    FROM attrition_risk JOIN employees USING (employee_id) WHERE model_version IS NOT NULL)"""

RISK_TIER_DISTRIBUTION = build_query(
    _ACTIVE_SCORES_CTE,
    f"""SELECT risk_label, count(employee_id) AS employee_count, {RISK_COLOR} AS risk_color
    FROM (SELECT risk_label, employee_id FROM scores UNION ALL VALUES ('High', NULL), ('Medium', NULL), ('Low', NULL))
    GROUP BY risk_label""",
)

RISKIEST_DEPARTMENTS = build_query(
    _ACTIVE_SCORES_CTE,
    f"""SELECT CAST(row_number() OVER (ORDER BY {mean("risk_score", 4)} DESC, department) AS INT) AS rank,
        department, count(*) AS scored, {mean("risk_score", 4, rounded=True)} AS mean_risk_score
    FROM scores WHERE department IS NOT NULL GROUP BY department QUALIFY rank <= 8""",
)

TOP_RISK_EMPLOYEES = build_query(
    _ACTIVE_SCORES_CTE,
    """SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, employee_id) AS INT) AS rank, employee_id,
        first_name, last_name, department, job_title, risk_score, risk_label, top_factor_1
    FROM scores QUALIFY rank <= 20""",
)

HIGH_RISK_WATCH_LIST = build_query(
    _ACTIVE_SCORES_CTE,
    f"""SELECT employee_id, {FULL_NAME} AS full_name, department, risk_score, risk_label
    FROM scores WHERE risk_label = 'High'""",
)

TOP_RISK_FACTOR_COUNTS = build_query(
    _ACTIVE_SCORES_CTE,
    "SELECT top_factor_1, count(*) AS employee_count FROM scores WHERE top_factor_1 IS NOT NULL GROUP BY top_factor_1",
)

RISK_TIER_REASSIGNMENT = """
SELECT model_version, risk_label AS stored_label, new_label, count(*) AS employee_count,
    risk_label <> new_label AS changed
FROM (SELECT *, if(risk_score >= 0.65, 'High', if(risk_score >= 0.35, 'Medium', 'Low')) AS new_label
      FROM attrition_risk)
GROUP BY model_version, risk_label, new_label"""

STORED_SCORE_AUC = build_query(
    _OUTCOMES_CTE,
    """midranks AS (
        SELECT *, rank() OVER (PARTITION BY model_version ORDER BY risk_score)
            + (count(*) OVER (PARTITION BY model_version, risk_score) - 1) / 2 AS midrank
        FROM outcomes)""",
    """aucs AS (
        SELECT model_version, count(*) FILTER (has_left) AS leavers, count(*) FILTER (NOT has_left) AS active,
            (sum(midrank) FILTER (has_left) - leavers * (leavers + 1) / 2) / nullif(leavers * active, 0) AS auc
        FROM midranks GROUP BY model_version)""",
    "SELECT *, auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC, model_version) = 1 AS selected FROM aucs",
)

STORED_SCORE_CLASSIFICATION_REPORT = build_query(
    _OUTCOMES_CTE,
    """counts AS (
        SELECT model_version, class, count(*) FILTER (has_left = class) AS support,
            count(*) FILTER (flagged = class) AS calls, count(*) FILTER (has_left = class AND flagged = class) AS hits,
            count(*) FILTER (flagged = has_left) / count(*) AS accuracy
        FROM (SELECT *, risk_score > 0.5 AS flagged, unnest([false, true]) AS class FROM outcomes)
        GROUP BY model_version, class)""",
    """classes AS (
        SELECT *, if(calls = 0, 0, hits / calls) AS p, if(support = 0, 0, hits / support) AS r,
            if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1
        FROM counts)""",
    """SELECT model_version, if(class, 'Terminated', 'Active') AS report_line, p AS "precision", r AS recall, f1,
        support, accuracy
    FROM classes
    UNION ALL SELECT model_version, 'macro avg', avg(p), avg(r), avg(f1), CAST(sum(support) AS BIGINT), max(accuracy)
    FROM classes GROUP BY model_version
    UNION ALL SELECT model_version, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
        sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT), max(accuracy)
    FROM classes GROUP BY model_version""",
)

RISK_THRESHOLD_SWEEP = build_query(
    _OUTCOMES_CTE,
    """curve AS (
        SELECT DISTINCT model_version, risk_score AS threshold, count(*) OVER from_top AS flagged,
            count(*) FILTER (has_left) OVER from_top AS flagged_leavers,
            count(*) FILTER (has_left) OVER model AS leavers, count(*) FILTER (NOT has_left) OVER model AS active
        FROM outcomes
        WINDOW model AS (PARTITION BY model_version), from_top AS (PARTITION BY model_version ORDER BY risk_score DESC))
    """,
    """SELECT model_version, threshold, flagged, flagged_leavers, flagged_leavers / flagged AS "precision",
        flagged_leavers / nullif(leavers, 0) AS recall,
        (flagged - flagged_leavers) / nullif(active, 0) AS false_positive_rate
    FROM curve""",
)
