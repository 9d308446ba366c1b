"""Queries that replay a table through a streaming job in batches and return the final output."""

from pyspark.sql import DataFrame, SparkSession

from wagemill.domain import FACT_KEY, MEASURE_COLUMNS
from wagemill.folders import new_scratch_path
from wagemill.queries.jobs import create_scratch_store
from wagemill.sources.inputs import InputTables
from wagemill.streaming.ingest import FactRefreshJob, LevelSummaryJob, SeriesPointsJob
from wagemill.streaming.monitors import (
    ExhaustedRequestsJob,
    FailureWindowsJob,
    FetchBurstsJob,
)
from wagemill.streaming.runner import replay


def stream_series_points(spark: SparkSession, folder: str) -> DataFrame:
    """Emit each data point in the response stream exactly once."""
    job = SeriesPointsJob(new_scratch_path(spark, "series-points"))
    return replay(InputTables(spark, folder).responses, "landed_at", job)


def stream_refresh_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh the stored facts from the response stream and return them."""
    tables = InputTables(spark, folder)
    store = create_scratch_store(spark, catalog=tables.catalog, facts=tables.facts)
    job = FactRefreshJob(store, new_scratch_path(spark, "fact-refresher"))
    facts = replay(tables.responses, "landed_at", job)
    return facts.select(*FACT_KEY, *MEASURE_COLUMNS, "data_available", "updated_date")


def stream_level_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a pay summary by level and year as staged records and corrections arrive."""
    tables = InputTables(spark, folder)
    job = LevelSummaryJob(tables.catalog, new_scratch_path(spark, "level-summary"))
    return replay(tables.staged, "staged_at", job)


def stream_failure_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Track the API failure rate and late arrivals over sliding windows of fetch time."""
    job = FailureWindowsJob(new_scratch_path(spark, "failure-windows"))
    return replay(InputTables(spark, folder).responses, "landed_at", job)


def stream_exhausted_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Find requests that exhausted their retries and should be resubmitted."""
    job = ExhaustedRequestsJob(new_scratch_path(spark, "exhausted-requests"))
    return replay(InputTables(spark, folder).responses, "landed_at", job)


def stream_fetch_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of API calls for a single occupation, such as polling or retry storms."""
    job = FetchBurstsJob(new_scratch_path(spark, "fetch-bursts"))
    return replay(InputTables(spark, folder).calls, "landed_at", job)
