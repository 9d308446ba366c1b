"""Schema definitions for the input and store tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
UNROUNDED = DecimalType(20, 6)
ANNUAL_WAGE = DecimalType(10, 2)
HOURLY_WAGE = DecimalType(8, 2)
RATIO = DecimalType(6, 4)


def struct_of(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from the given fields, followed by one nullable field per keyword argument."""
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


CATALOG_SCHEMA = struct_of(
    occupation_code=TEXT,
    occupation_name=TEXT,
    occupation_category=TEXT,
    occupation_level=TEXT,
    scm_function=TEXT,
    is_active=BOOLEAN,
    created_date=TIMESTAMP,
    updated_date=TIMESTAMP,
)

FACTS_SCHEMA = struct_of(
    id=LONG,
    occupation_code=TEXT,
    data_year=INT,
    employment=INT,
    median_wage=ANNUAL_WAGE,
    mean_wage=ANNUAL_WAGE,
    data_available=BOOLEAN,
    raw_api_response=TEXT,
    created_date=TIMESTAMP,
    updated_date=TIMESTAMP,
)

# Stored facts also have derived fields, lineage columns and the id of the merge that wrote them.
STORED_FACTS_SCHEMA = struct_of(
    *FACTS_SCHEMA,
    median_hourly=HOURLY_WAGE,
    mean_hourly=HOURLY_WAGE,
    wage_ratio=RATIO,
    wage_distribution=TEXT,
    bls_employment_series_id=TEXT,
    bls_median_wage_series_id=TEXT,
    bls_mean_wage_series_id=TEXT,
    as_of=TIMESTAMP,
    attempt=INT,
    response_id=LONG,
    merge_id=TEXT,
)

REFRESH_LOG_SCHEMA = struct_of(
    id=LONG,
    refresh_date=TIMESTAMP,
    data_year=INT,
    occupation_set=TEXT,
    occupations_requested=INT,
    occupations_successful=INT,
    api_calls_made=INT,
    refresh_duration_seconds=INT,
    bls_api_key_used=TEXT,
    error_count=INT,
    error_details=TEXT,
    refresh_status=TEXT,
)

LOAD_JOURNAL_SCHEMA = struct_of(
    data_year=INT,
    occupation_set=TEXT,
    category=TEXT,
    runs_expected=LONG,
    started_at=TIMESTAMP,
)

QUARANTINE_SCHEMA = struct_of(
    source=TEXT, reasons=TEXT, record=TEXT, quarantined_at=TIMESTAMP
)

RESPONSES_SCHEMA = struct_of(
    response_id=LONG,
    occupation_code=TEXT,
    start_year=INT,
    end_year=INT,
    requested_at=TIMESTAMP,
    attempt=INT,
    fetched_at=TIMESTAMP,
    landed_at=TIMESTAMP,
    body=TEXT,
)

SERVICE_REPLIES_SCHEMA = struct_of(reply_id=LONG, payload=TEXT, attempt=INT, body=TEXT)

STAGED_WAGES_SCHEMA = struct_of(
    stage_id=LONG,
    occupation_code=TEXT,
    data_year=INT,
    employment=UNROUNDED,
    median_wage=UNROUNDED,
    mean_wage=UNROUNDED,
    raw_response=TEXT,
    staged_at=TIMESTAMP,
)

CATALOG_INTAKE_SCHEMA = struct_of(
    line_id=LONG,
    occupation_code=TEXT,
    occupation_name=TEXT,
    occupation_category=TEXT,
    occupation_level=TEXT,
    scm_function=TEXT,
)

CATALOG_CHANGES_SCHEMA = struct_of(
    change_id=LONG,
    occupation_code=TEXT,
    change_type=TEXT,
    occupation_name=TEXT,
    occupation_category=TEXT,
    occupation_level=TEXT,
    scm_function=TEXT,
    is_active=BOOLEAN,
    changed_at=TIMESTAMP,
)

LOAD_QUEUE_SCHEMA = struct_of(
    run_id=LONG, submitted_at=TIMESTAMP, year_arg=TEXT, set_arg=TEXT, force_arg=TEXT
)
