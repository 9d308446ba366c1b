"""Factories for small test inputs. All codes, names, values and response bodies are synthetic."""

import itertools
import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from wagemill import schemas

START = datetime(2025, 4, 1, tzinfo=UTC)
RUN_TIME = datetime(2025, 5, 6, tzinfo=UTC)

INPUT_SCHEMAS = {
    "occupation_definitions": schemas.CATALOG_SCHEMA,
    "wage_facts": schemas.FACTS_SCHEMA,
    "data_refresh_log": schemas.REFRESH_LOG_SCHEMA,
    "landed_responses": schemas.RESPONSES_SCHEMA,
    "staged_wages": schemas.STAGED_WAGES_SCHEMA,
    "catalog_intake": schemas.CATALOG_INTAKE_SCHEMA,
    "catalog_changes": schemas.CATALOG_CHANGES_SCHEMA,
    "load_queue": schemas.LOAD_QUEUE_SCHEMA,
    "service_replies": schemas.SERVICE_REPLIES_SCHEMA,
}

_id_counter = itertools.count(1)


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def _to_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    decimal_columns = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    typed_rows = [
        {
            k: Decimal(str(v)) if k in decimal_columns and v is not None else v
            for k, v in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def frame(spark: SparkSession, schema: StructType, *rows: dict) -> DataFrame:
    """Create a DataFrame from dict rows, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(schema, list(rows)), schema)


class DataFrameFactory:
    """Factory for DataFrames that use the input table schemas."""

    def __init__(self, spark: SparkSession) -> None:
        self.catalog = partial(frame, spark, schemas.CATALOG_SCHEMA)
        self.facts = partial(frame, spark, schemas.FACTS_SCHEMA)
        self.log = partial(frame, spark, schemas.REFRESH_LOG_SCHEMA)
        self.responses = partial(frame, spark, schemas.RESPONSES_SCHEMA)
        self.staged = partial(frame, spark, schemas.STAGED_WAGES_SCHEMA)
        self.intake = partial(frame, spark, schemas.CATALOG_INTAKE_SCHEMA)
        self.changes = partial(frame, spark, schemas.CATALOG_CHANGES_SCHEMA)


def write_tables(folder: Path, **tables: list[dict]) -> Path:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def occupation(code: str | None, **columns) -> dict:
    """Build a catalog row, defaulting to an active core occupation."""
    return {
        "occupation_code": code,
        "occupation_name": f"Name of {code}",
        "occupation_category": "core",
        "occupation_level": "Management",
        "scm_function": "General Operations",
        "is_active": True,
        **columns,
    }


def make_fact(code: str, year: int, median=None, **columns) -> dict:
    """Build a wage fact row, with ``data_available`` true by default."""
    key = {"id": next(_id_counter), "occupation_code": code, "data_year": year}
    return {**key, "median_wage": median, "data_available": True, **columns}


def make_series(suffix: str, *values, year: int = 2024) -> dict:
    """Build a series for the measure identified by ``suffix``, with one data point per value."""
    points = [{"year": str(year), "value": value} for value in values]
    return {"seriesID": f"OEUN{suffix}", "data": points}


def body(*series, **fields) -> str:
    """Build a successful JSON response body containing the given series."""
    return json.dumps(
        {"status": "REQUEST_SUCCEEDED", "Results": {"series": series}, **fields}
    )


def make_success_body(employment=None, median=None, mean=None) -> str:
    """Build a successful JSON response body with one series per non-null measure."""
    measures = {"01": employment, "13": median, "04": mean}
    return body(
        *(
            make_series(suffix, str(value))
            for suffix, value in measures.items()
            if value is not None
        )
    )


def make_response(
    code: str, response_body: str | None, year: int = 2024, **columns
) -> dict:
    """Build a response row, defaulting to the first attempt of a single-year request."""
    return {
        "response_id": next(_id_counter),
        "occupation_code": code,
        "start_year": year,
        "end_year": year,
        "requested_at": START,
        "attempt": 1,
        "fetched_at": START,
        "landed_at": START,
        "body": response_body,
        **columns,
    }


def staged(code: str | None, year: int | None, median=None, **columns) -> dict:
    """Build a staged wage row."""
    key = {"stage_id": next(_id_counter), "occupation_code": code, "data_year": year}
    return {**key, "median_wage": median, "staged_at": START, **columns}


def make_catalog_change(
    code: str | None, kind: str | None = "update", **columns
) -> dict:
    """Build a catalog change row."""
    metadata = {
        "change_id": next(_id_counter),
        "change_type": kind,
        "changed_at": START,
    }
    return {**occupation(code), **metadata, **columns}
