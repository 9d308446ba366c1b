"""Queries that plan and send API requests and parse the landed responses."""

from pyspark.sql import DataFrame, SparkSession

from wagemill.folders import new_scratch_path, write_and_read
from wagemill.operators import facts, requests, responses
from wagemill.operators.requests import Sweep
from wagemill.sources.inputs import InputTables
from wagemill.sources.landing import ingest_landing, read_landing, write_landing
from wagemill.sources.service import Fetcher, RecordedService

# Specs for the default load, last year's full load and the range used to discover available years.
RECENT_YEARS_SPEC = Sweep("both", 2020, 2024)
DEFAULT_REQUEST_SPECS = (
    Sweep("core", 2024, 2024),
    Sweep("both", 2023, 2023),
    RECENT_YEARS_SPEC,
)

# Recorded replies need no throttling, so the rate limit is deliberately high.
REPLAY_CALLS_PER_CONNECTION = 100_000


def create_replay_fetcher(tables: InputTables) -> Fetcher:
    """Create a fetcher that uses recorded replies instead of the API, with a connection per core."""
    connections = tables.spark.sparkContext.defaultParallelism
    rate_limit = connections * REPLAY_CALLS_PER_CONNECTION
    return Fetcher(
        RecordedService(tables.replies),
        rate_limit,
        connections,
        failure_pause_seconds=0,
    )


def plan_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fetcher's request table for the default request specs and read it back."""
    requests_df = requests.plan_requests(
        InputTables(spark, folder).catalog, DEFAULT_REQUEST_SPECS
    )
    return write_and_read(requests_df, new_scratch_path(spark, "requests"))


def plan_gap_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the fewest ranges covering each active occupation's missing years from 2020 to 2024."""
    tables = InputTables(spark, folder)
    return requests.plan_gap_requests(tables.catalog, tables.facts, RECENT_YEARS_SPEC)


def fetch_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Run the default requests against recorded replies and return every landed attempt."""
    tables = InputTables(spark, folder)
    landing_path = new_scratch_path(spark, "fetched")
    create_replay_fetcher(tables).land(
        requests.plan_requests(tables.catalog, DEFAULT_REQUEST_SPECS), landing_path
    )
    return read_landing(spark, landing_path)


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Write responses as JSON Lines landing files, ingest them and return each outcome."""
    scratch_path = new_scratch_path(spark, "landing")
    write_landing(InputTables(spark, folder).responses, f"{scratch_path}/landed")
    return ingest_landing(spark, f"{scratch_path}/landed", f"{scratch_path}/decoded")


def first_success(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's first successful attempt and the response text to archive."""
    return responses.first_success(InputTables(spark, folder).responses)


def flatten_series(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten successful responses to one row per series, with its first value as a number."""
    return responses.flatten_series(InputTables(spark, folder).responses)


def parse_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Extract employment, median wage and mean wage per requested occupation and year."""
    return responses.parse_responses(InputTables(spark, folder).responses)


def load_range_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write an annual history table from the multi-year responses and read it back."""
    history_df = responses.range_history(InputTables(spark, folder).responses)
    return write_and_read(history_df, new_scratch_path(spark, "history"))


def available_years(spark: SparkSession, folder: str) -> DataFrame:
    """List the years that the source publishes for each occupation."""
    return responses.available_years(InputTables(spark, folder).responses)


def inspect_occupations(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run 2023 for every code, returning its name, series ids, messages, body and measures."""
    tables = InputTables(spark, folder)
    return responses.inspect_occupations(tables.catalog, tables.responses)


def levels_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Build the pay-by-level report directly from landed JSON, bypassing the store."""
    tables = InputTables(spark, folder)
    return facts.levels_from_responses(tables.catalog, tables.responses)
