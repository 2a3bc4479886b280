"""Schemas for stored tables, incoming feeds and exports, and constraints on stored tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
MONEY = DecimalType(12, 2)
SCORE = DecimalType(4, 2)
PROBABILITY = DecimalType(5, 4)
MONEY_TOTAL = DecimalType(24, 2)


def schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by ``columns``."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(source_schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([source_schema[name] for name in names])


def text_schema(*names: str) -> StructType:
    """Build a schema of string columns with the given names."""
    return schema(**dict.fromkeys(names, TEXT))


EMPLOYEE_RECORD = schema(
    employee_id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    gender=TEXT,
    birthdate=DATE,
    hiredate=DATE,
    termdate=DATE,
    department=TEXT,
    job_title=TEXT,
    state=TEXT,
    city=TEXT,
    education_level=TEXT,
    salary=MONEY,
)
PERSON = text_schema(
    "employee_id", "first_name", "last_name", "department", "job_title"
)
TOP_FACTORS = text_schema("top_factor_1", "top_factor_2", "top_factor_3")
BAND = schema(benchmark_low=DOUBLE, benchmark_mid=DOUBLE, benchmark_high=DOUBLE)
REVIEW_CELLS = text_schema("employee_id", "review_date", "performance", "score")
REVIEW_SUMMARY = schema(
    latest_performance=TEXT,
    latest_score=DOUBLE,
    avg_score=DOUBLE,
    trend_direction=TEXT,
    trend_slope=DOUBLE,
    yoy_delta_latest=DOUBLE,
    high_performer_streak=LONG,
    at_risk_flag=BOOLEAN,
    review_count=LONG,
    first_review_year=INT,
    latest_review_year=INT,
)

TABLES = {
    "employees": schema(EMPLOYEE_RECORD, created_at=TIMESTAMP, updated_at=TIMESTAMP),
    "performance_ratings": schema(
        id=LONG,
        employee_id=TEXT,
        review_date=DATE,
        performance=TEXT,
        score=SCORE,
        reviewer=TEXT,
        notes=TEXT,
        created_at=TIMESTAMP,
    ),
    "salary_benchmarks": schema(
        id=LONG,
        job_title=TEXT,
        state=TEXT,
        benchmark_low=MONEY,
        benchmark_mid=MONEY,
        benchmark_high=MONEY,
        source=TEXT,
        as_of_date=DATE,
        created_at=TIMESTAMP,
    ),
    "attrition_risk": schema(
        schema(employee_id=TEXT, risk_score=PROBABILITY, risk_label=TEXT),
        TOP_FACTORS,
        model_version=TEXT,
        scored_at=TIMESTAMP,
    ),
    "employee_files": schema(file_name=TEXT, landed_at=TIMESTAMP, content=TEXT),
    "employee_uploads": schema(
        schema(row_id=LONG, exported_at=TIMESTAMP),
        text_schema(*EMPLOYEE_RECORD.names),
        performance_rating=TEXT,
    ),
    "review_uploads": schema(REVIEW_CELLS, received_at=TIMESTAMP),
    "employee_deletions": schema(employee_id=TEXT, requested_at=TIMESTAMP),
    "wage_responses": schema(response_id=LONG, fetched_at=TIMESTAMP, body=TEXT),
    "title_series": text_schema("job_title", "series_id", "occupation"),
    "static_pay_bands": schema(
        job_title=TEXT, band_low=LONG, band_mid=LONG, band_high=LONG
    ),
}

EXPORTS = {
    "hr_live_export": schema(
        text_schema("employee_id", "first_name", "last_name", "full_name"),
        EMPLOYEE_RECORD[3:],
        schema(status=TEXT, location=TEXT, age=INT, length_of_hire=INT),
        schema(attrition_risk_score=PROBABILITY, attrition_risk_label=TEXT),
        TOP_FACTORS,
        market_salary_mid=MONEY,
        salary_vs_market_pct=DOUBLE,
    ),
    "salary_benchmark": schema(
        text_schema("job_title"), BAND, source=TEXT, as_of_date=DATE
    ),
    "salary_comparison": schema(
        PERSON,
        schema(state=TEXT, city=TEXT, salary=MONEY),
        BAND,
        salary_vs_market_pct=DOUBLE,
        salary_band=TEXT,
        source=TEXT,
    ),
    "attrition_risk": schema(
        PERSON,
        schema(risk_score=DOUBLE, risk_label=TEXT),
        TOP_FACTORS,
        age=DOUBLE,
        length_of_hire=DOUBLE,
        salary=MONEY,
        model_version=TEXT,
    ),
    "performance_trends": schema(
        PERSON,
        state=TEXT,
        review_date=DATE,
        review_year=INT,
        performance=TEXT,
        score=DOUBLE,
        yoy_delta=DOUBLE,
    ),
    "performance_summary": schema(PERSON, text_schema("state"), REVIEW_SUMMARY),
}

# Columns that must be populated in each stored table. The first is the table's primary key.
REQUIRED_COLUMNS = {
    "employees": ("employee_id", "first_name", "last_name", "hiredate"),
    "performance_ratings": ("id", "employee_id", "review_date", "performance"),
    "salary_benchmarks": ("id", "job_title", "as_of_date"),
    "attrition_risk": ("employee_id", "risk_score", "risk_label"),
}

# Maximum length of stored string columns in code points, keyed by column name.
TEXT_LIMITS = {
    "employee_id": 20,
    "first_name": 100,
    "last_name": 100,
    "gender": 10,
    "department": 100,
    "job_title": 150,
    "state": 100,
    "city": 100,
    "education_level": 100,
    "performance": 50,
    "reviewer": 100,
    "source": 50,
    "risk_label": 20,
    "top_factor_1": 100,
    "top_factor_2": 100,
    "top_factor_3": 100,
    "model_version": 20,
}
