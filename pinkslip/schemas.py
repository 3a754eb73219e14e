"""Schemas for the input tables and the six reporting marts."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
DOUBLE = DoubleType()
LONG = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by nullable ``columns``, in the order given."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# Event columns grouped by role.
CATEGORY_COLUMNS = ("industry", "country", "stage")
METRIC_COLUMNS = ("total_laid_off", "percentage_laid_off")
NUMERIC_COLUMNS = (*METRIC_COLUMNS, "funds_raised")

# Placeholder for missing category values.
UNKNOWN = "Unknown"

# Alias for ``funds_raised``, accepted in delivered files and displayed in reports.
FUNDS_IN_MILLIONS = "funds_raised_millions"

_REPORT_FIELDS = {
    "company": STRING,
    "industry": STRING,
    "country": STRING,
    "stage": STRING,
    "date": STRING,
    "total_laid_off": DOUBLE,
    "percentage_laid_off": DOUBLE,
    "funds_raised": DOUBLE,
}

EVENTS = build_schema(**_REPORT_FIELDS, hq_city=STRING, source_url=STRING)
CLEAN_EVENTS = build_schema(
    **_REPORT_FIELDS | {"date": TIMESTAMP_NTZ}, hq_city=STRING, source_url=STRING
)
FEED = build_schema(
    change_id=LONG,
    report_id=LONG,
    changed_at=TIMESTAMP_NTZ,
    retracted=BOOLEAN,
    **_REPORT_FIELDS
)
FILES = build_schema(
    file_id=LONG, file_name=STRING, header_line=STRING, received_at=TIMESTAMP_NTZ
)
RECORDS = build_schema(record_id=LONG, file_id=LONG, record_text=STRING)
REQUESTS = build_schema(
    request_id=LONG,
    industry=STRING,
    country=STRING,
    year_start=INT,
    year_end=INT,
    top_n=INT,
)
SLICER_STATES = build_schema(
    state_id=LONG,
    picked_industries=ArrayType(STRING),
    picked_years=ArrayType(INT),
    picked_countries=ArrayType(STRING),
)

REJECTS = build_schema(
    record_id=LONG, file_id=LONG, reject_reason=STRING, record_text=STRING
)
SLICE_RESULTS = build_schema(
    request_id=LONG,
    slice=STRING,
    company=STRING,
    industry=STRING,
    country=STRING,
    year=INT,
    quarter=STRING,
    year_month=STRING,
    total_laid_off=DOUBLE,
    layoff_events=LONG,
    companies_affected=LONG,
    avg_per_event=DOUBLE,
    first_event=TIMESTAMP_NTZ,
    last_event=TIMESTAMP_NTZ,
    monthly_total=DOUBLE,
    rolling_3m_avg=DOUBLE,
)

MART_FACT = build_schema(
    company=STRING,
    industry=STRING,
    country=STRING,
    stage=STRING,
    date=TIMESTAMP_NTZ,
    year=INT,
    month=STRING,
    year_month=STRING,
    total_laid_off=LONG,
    percentage_laid_off=DOUBLE,
    funds_raised_millions=DOUBLE,
)
COMPANY_PROFILES = build_schema(
    company=STRING,
    total_laid_off=LONG,
    layoff_events=LONG,
    first_layoff=TIMESTAMP_NTZ,
    last_layoff=TIMESTAMP_NTZ,
    industry=STRING,
    country=STRING,
)
MART_COMPANY_RANKINGS = build_schema(*COMPANY_PROFILES, rank=LONG, avg_per_event=LONG)
MART_COUNTRY_SUMMARY = build_schema(
    country=STRING,
    total_laid_off=LONG,
    layoff_events=LONG,
    companies=LONG,
    pct_of_global=DOUBLE,
    rank=LONG,
)
MART_INDUSTRY_SUMMARY = build_schema(
    industry=STRING,
    total_laid_off=LONG,
    layoff_events=LONG,
    companies=LONG,
    avg_pct_laid_off=DOUBLE,
    avg_per_event=LONG,
    rank=LONG,
)
MART_YEARLY_TREND = build_schema(
    year=INT,
    total_laid_off=LONG,
    layoff_events=LONG,
    companies=LONG,
    countries=LONG,
    yoy_change=DOUBLE,
    yoy_pct_change=DOUBLE,
)
MART_ROLLING_TREND = build_schema(
    year_month=STRING,
    total_laid_off=LONG,
    rolling_3m=LONG,
    rolling_3m_peak=BOOLEAN,
    date=TIMESTAMP_NTZ,
    year=INT,
)

MARTS = {
    "mart_fact": MART_FACT,
    "mart_company_rankings": MART_COMPANY_RANKINGS,
    "mart_country_summary": MART_COUNTRY_SUMMARY,
    "mart_industry_summary": MART_INDUSTRY_SUMMARY,
    "mart_yearly_trend": MART_YEARLY_TREND,
    "mart_rolling_trend": MART_ROLLING_TREND,
}
