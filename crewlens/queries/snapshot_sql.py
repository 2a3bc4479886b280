"""Shared DuckDB SQL fragments for exact rounding, raw value parsing, pay bands and review histories.

Each ``*_CTE`` constant defines one or more CTEs, which :func:`build_query` prepends to a ``SELECT``.
"""


def build_query(*parts: str) -> str:
    """Build a query from CTE definitions followed by the final ``SELECT``."""
    return f"WITH {', '.join(parts[:-1])} {parts[-1]}"


def to_minor_units(amount: str, scale: int) -> str:
    """Return SQL that converts a decimal amount to integer minor units, such as cents."""
    return f"CAST(CAST({amount} AS DECIMAL(28, {scale})) * {10**scale} AS HUGEINT)"


def rounded_ratio(
    numerator: str, denominator: str, scale: int, ties_to_even: bool = True
) -> str:
    """Return SQL for the ratio of two integers, rounded to ``scale`` decimal places using integer arithmetic."""
    dividend = f"abs(CAST({numerator} AS HUGEINT)) * {10**scale}"
    divisor = f"nullif(abs({denominator}), 0)"
    tie_increment = f"(({dividend}) // {divisor}) % 2" if ties_to_even else "1"
    increment = f"CASE sign(2 * (({dividend}) % {divisor}) - {divisor}) WHEN 1 THEN 1 WHEN 0 THEN {tie_increment} ELSE 0 END"
    return f"(CAST(sign({numerator}) * sign({denominator}) * (({dividend}) // {divisor} + {increment}) AS DOUBLE) / {10**scale})"


def mean(amount: str, scale: int, rounded: bool = False) -> str:
    """Return SQL for the exact mean of a decimal amount, optionally rounded to ``scale`` decimal places."""
    total = f"sum({to_minor_units(amount, scale)})"
    scaled_count = f"(count({amount}) * {10**scale})"
    return (
        rounded_ratio(total, scaled_count, scale)
        if rounded
        else f"(CAST({total} AS DOUBLE) / nullif({scaled_count}, 0))"
    )


def market_gap_pct(salary: str, midpoint: str, ties_to_even: bool = True) -> str:
    """Return SQL for the percentage gap between a salary and the market midpoint."""
    return rounded_ratio(
        f"(100 * ({to_minor_units(salary, 2)} - {to_minor_units(midpoint, 2)}))",
        to_minor_units(midpoint, 2),
        1,
        ties_to_even,
    )


def years_between(start: str, end: str) -> str:
    """Return SQL for the number of 365.25-day years between two dates, rounded to one decimal place."""
    return rounded_ratio(f"(4 * date_diff('day', {start}, {end}))", "1461", 1)


def trim_whitespace(column: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return rf"regexp_replace({column}, '^[\t-\r\x{{85}}\pZ]+|[\t-\r\x{{85}}\pZ]+$', '', 'g')"


def parse_text(column: str) -> str:
    """Return SQL that replaces null markers such as ``N/A`` with null."""
    return f"""CASE WHEN {column} NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null',
        'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN {column} END"""


def parse_id(column: str) -> str:
    """Return SQL that parses a raw string as a trimmed ID, or null if it is blank or a null marker."""
    return f"nullif({trim_whitespace(parse_text(column))}, '')"


def parse_date(column: str) -> str:
    """Return SQL that parses a raw string as a date, or null if it is invalid."""
    trimmed = trim_whitespace(column)
    return rf"""CAST(CASE
        WHEN {trimmed} LIKE '0000%' OR {trimmed} LIKE '%/0000' THEN NULL
        WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d-\d\d') THEN try_strptime({trimmed}, '%Y-%m-%d')
        WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime({trimmed}, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match({trimmed}, '\d\d/\d\d/\d{{4}}') THEN try_strptime({trimmed}, '%m/%d/%Y') END AS DATE)"""


def parse_number(column: str) -> str:
    """Return SQL that parses a raw string as a decimal, or null if it is invalid."""
    trimmed = trim_whitespace(column)
    return rf"""CASE WHEN regexp_full_match({trimmed}, '-?\d+(\.\d+)?')
        THEN TRY_CAST(TRY_CAST({trimmed} AS DECIMAL(38, 2)) AS DECIMAL(12, 2)) END"""


def coalesce_score(score: str, fallback: str) -> str:
    """Return SQL that coalesces ``score``, the score mapped from the performance label, and ``fallback``."""
    return f"""CAST(coalesce({score}, CASE
        WHEN performance IN ('Excellent', 'Outstanding', 'Exceeds Expectations') THEN 5
        WHEN performance = 'Good' THEN 4
        WHEN performance IN ('Satisfactory', 'Meets Expectations') THEN 3
        WHEN performance IN ('Needs Improvement', 'Below Expectations') THEN 2
        WHEN performance = 'Poor' THEN 1 END, {fallback}) AS DECIMAL(12, 2))"""


def review_history_ctes(tiebreaker: str) -> str:
    """Build CTEs over ``reviews``: ``history`` (status after each review) and ``standing`` (latest per employee)."""
    return f"""
    lagged AS (
        SELECT *, row_number() OVER w AS review_number, lag(score) OVER w AS previous, lag(score, 2) OVER w AS earlier
        FROM reviews WINDOW w AS (PARTITION BY employee_id ORDER BY review_date, {tiebreaker})),
    sloped AS (
        SELECT *, CASE WHEN review_number = 1 THEN 0 WHEN review_number = 2 THEN score - previous
                       WHEN previous IS NOT NULL THEN (score - earlier) * 0.5 END AS slope
        FROM lagged),
    history AS (
        SELECT *, CAST(slope AS DOUBLE) AS trend_slope,
            CASE WHEN slope > 0.15 THEN 'Improving' WHEN slope < -0.15 THEN 'Declining' ELSE 'Stable' END
                AS trend_direction,
            review_number - max(CASE WHEN score >= 4 THEN 0 ELSE review_number END)
                OVER (PARTITION BY employee_id ORDER BY review_number) AS high_performer_streak,
            coalesce(score <= 2 AND previous <= 2, false) AS at_risk_flag
        FROM sloped),
    totals AS (
        SELECT employee_id, count(*) AS review_number,
            CASE WHEN count(score) = count(*) THEN {mean("score", 2, rounded=True)} END AS avg_score,
            CAST(min(year(review_date)) AS INT) AS first_year, CAST(max(year(review_date)) AS INT) AS latest_year
        FROM reviews GROUP BY employee_id),
    standing AS (
        SELECT employee_id, performance AS latest_performance, CAST(score AS DOUBLE) AS latest_score, avg_score,
            trend_direction, trend_slope,
            CAST(CASE WHEN review_number = 1 THEN 0 ELSE score - previous END AS DOUBLE) AS yoy_delta_latest,
            high_performer_streak, at_risk_flag, review_number AS review_count,
            first_year AS first_review_year, latest_year AS latest_review_year
        FROM history JOIN totals USING (employee_id, review_number))"""


def _quartile(quartile: int) -> str:
    scaled_index = f"({quartile} * (salary_count - 1))"
    lower = f"cents[{scaled_index} // 4 + 1]"
    upper = f"cents[{scaled_index} // 4 + 2]"
    return rounded_ratio(
        f"(4 * {lower} + ({scaled_index} % 4) * ({upper} - {lower}))", "400", 0
    )


TODAY = "DATE '2026-04-04'"
NOW = "TIMESTAMP '2026-04-04 00:00:00'"
FULL_NAME = "first_name || ' ' || last_name"
LOCATION = "CASE WHEN state = 'New York' THEN 'HQ' ELSE 'Branch' END"
ATTRIBUTE_COLUMNS = (
    "first_name, last_name, gender, birthdate, hiredate, termdate, "
    "department, job_title, state, city, education_level, salary"
)
AGE_GROUP = """CASE WHEN age < 0 THEN NULL WHEN age < 25 THEN '<25' WHEN age < 35 THEN '25-34'
    WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 120 THEN '55+' END"""
RISK_COLOR = "CASE risk_label WHEN 'High' THEN 'red' WHEN 'Medium' THEN 'orange' ELSE 'green' END"
TREND_ARROW = "CASE trend_direction WHEN 'Improving' THEN '▲' WHEN 'Declining' THEN '▼' ELSE '●' END"
SALARY_BAND = """CASE WHEN salary_vs_market_pct IS NULL THEN 'Unknown' WHEN salary_vs_market_pct < -10
    THEN 'Below Market' WHEN salary_vs_market_pct > 10 THEN 'Above Market' ELSE 'At Market' END"""

RECORDS_CTE = f"""
typed_uploads AS (
    SELECT row_id, exported_at, {parse_id("employee_id")} AS employee_id,
        {parse_text("first_name")} AS first_name, {parse_text("last_name")} AS last_name,
        {parse_text("gender")} AS gender, {parse_date("birthdate")} AS birthdate, {parse_date("hiredate")} AS hiredate,
        {parse_date("termdate")} AS termdate, {parse_text("department")} AS department,
        {parse_text("job_title")} AS job_title, {parse_text("state")} AS state, {parse_text("city")} AS city,
        {parse_text("education_level")} AS education_level, {parse_number("salary")} AS salary
    FROM employee_uploads),
records AS (
    SELECT *, list_sort(list_distinct([
        if(employee_id IS NULL, 'missing_employee_id', NULL), if(first_name IS NULL, 'missing_first_name', NULL),
        if(last_name IS NULL, 'missing_last_name', NULL), if(hiredate IS NULL, 'missing_hiredate', NULL),
        if(length(employee_id) > 20, 'too_long_employee_id', NULL), if(length(gender) > 10, 'too_long_gender', NULL),
        if(length(job_title) > 150, 'too_long_job_title', NULL), if(length(state) > 100, 'too_long_state', NULL),
        if(length(first_name) > 100, 'too_long_first_name', NULL), if(length(city) > 100, 'too_long_city', NULL),
        if(length(last_name) > 100, 'too_long_last_name', NULL),
        if(length(department) > 100, 'too_long_department', NULL),
        if(length(education_level) > 100, 'too_long_education_level', NULL)])) AS violations
    FROM typed_uploads),
newest_records AS (
    SELECT * FROM records WHERE len(violations) = 0
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY exported_at DESC, row_id DESC) = 1)"""

RATINGS_CTE = f"""
ratings AS (
    SELECT {parse_id("employee_id")} AS employee_id, {parse_date("review_date")} AS review_date,
        {parse_text("performance")} AS performance, {parse_number("u.score")} AS score,
        {parse_text("u.score")} AS score_cell
    FROM review_uploads u)"""

WAGES_CTE = f"""
replies AS (
    SELECT response_id, fetched_at, json_extract(reply, '$.Results.series[*]') AS series
    FROM (SELECT *, TRY_CAST(body AS JSON) AS reply FROM wage_responses)
    WHERE json_extract_string(reply, '$.status') = 'REQUEST_SUCCEEDED'),
entries AS (
    SELECT response_id, fetched_at, place, json_extract_string(entry, '$.seriesID') AS series_id,
        replace(coalesce(json_extract_string(entry, '$.data[0].value'), '0'), ',', '') AS figure
    FROM (SELECT *, unnest(series) AS entry, generate_subscripts(series, 1) AS place FROM replies)
    WHERE json_array_length(entry, '$.data') > 0 AND series_id IS NOT NULL),
wages AS (
    SELECT series_id, {parse_number("figure")} AS wage, response_id, fetched_at,
        count(*) OVER (PARTITION BY series_id) AS entry_count
    FROM entries
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1),
wage_bands AS (
    SELECT job_title, series_id, {rounded_ratio(f"(7 * {to_minor_units('wage', 2)})", "1000", 0)} AS benchmark_low,
        {rounded_ratio(to_minor_units("wage", 2), "100", 0)} AS benchmark_mid,
        {rounded_ratio(f"(14 * {to_minor_units('wage', 2)})", "1000", 0)} AS benchmark_high, response_id
    FROM title_series JOIN wages USING (series_id) WHERE wage > 0)"""

QUARTILES_CTE = f"""
quartiles AS (
    SELECT job_title, salary_count, {_quartile(1)} AS pay_low, {_quartile(2)} AS pay_mid, {_quartile(3)} AS pay_high
    FROM (SELECT job_title, count(*) AS salary_count, list({to_minor_units("salary", 2)} ORDER BY salary) AS cents
          FROM employees WHERE job_title IS NOT NULL AND salary IS NOT NULL GROUP BY job_title HAVING count(*) >= 3))"""

PAY_CTE = f"""{WAGES_CTE}, {QUARTILES_CTE},
bands AS (
    SELECT * EXCLUDE (tier), {TODAY} AS as_of_date
    FROM (SELECT job_title, benchmark_low, benchmark_mid, benchmark_high, 'BLS OES' AS source, 1 AS tier FROM wage_bands
          UNION ALL SELECT job_title, band_low, band_mid, band_high, 'static', 2 FROM static_pay_bands
          UNION ALL SELECT job_title, pay_low, pay_mid, pay_high, 'internal_quartiles', 3 FROM quartiles)
    WHERE job_title IN (SELECT job_title FROM employees)
    QUALIFY tier = min(tier) OVER (PARTITION BY job_title)),
comparison AS (
    SELECT employee_id, first_name, last_name, department, e.job_title, state, city, salary,
        benchmark_low, benchmark_mid, benchmark_high, {market_gap_pct("salary", "benchmark_mid")} AS salary_vs_market_pct,
        {SALARY_BAND} AS salary_band, source
    FROM employees e LEFT JOIN bands b ON lower({trim_whitespace("e.job_title")}) = lower({trim_whitespace("b.job_title")})),
placed AS (
    SELECT *, {market_gap_pct("salary", "benchmark_mid")} AS salary_vs_market_pct, {SALARY_BAND} AS salary_band
    FROM employees LEFT JOIN bands USING (job_title))"""

REVIEWS_CTE = f"""
counted AS (SELECT * FROM performance_ratings WHERE employee_id IN (SELECT employee_id FROM employees)),
reviews AS (
    SELECT id AS review_id, employee_id, review_date, CAST(year(review_date) AS INT) AS review_year, performance,
        {coalesce_score("score", "(SELECT if(count(score) = 0, 3, NULL) FROM counted)")} AS score
    FROM counted),
{review_history_ctes("review_id")}"""
