"""Reports over the stored catalogue, facts and refresh log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wagemill.domain import DERIVED_FIELDS, FACT_KEY, MEASURE_COLUMNS
from wagemill.operators import reports, run_log
from wagemill.operators.catalog import catalog_as_of
from wagemill.operators.facts import SERIES_ID_COLUMNS, with_derived_fields
from wagemill.sources.inputs import InputTables

# Timestamp of the point-in-time catalogue snapshot used by ``levels_as_of``.
AS_OF = datetime(2025, 4, 15, tzinfo=UTC)


def levels_by_wage(spark: SparkSession, folder: str) -> DataFrame:
    """Rank occupation levels by wage for the latest year."""
    tables = InputTables(spark, folder)
    return reports.levels_by_wage(tables.catalog, tables.facts)


def levels_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Build the pay-by-level report using occupation classifications as of mid-April 2025."""
    tables = InputTables(spark, folder)
    catalog_snapshot_df = catalog_as_of(tables.catalog, tables.changes, AS_OF)
    return reports.levels_by_wage(catalog_snapshot_df, tables.facts)


def current_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each occupation with its measures for the latest year that has data."""
    tables = InputTables(spark, folder)
    return reports.current_snapshot(tables.catalog, with_derived_fields(tables.facts))


def occupations_by_wage(spark: SparkSession, folder: str) -> DataFrame:
    """Return all occupations with current data, ordered by median wage descending."""
    tables = InputTables(spark, folder)
    return reports.occupations_by_wage(
        tables.catalog, with_derived_fields(tables.facts)
    )


def recent_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most recently updated facts that have data."""
    tables = InputTables(spark, folder)
    return reports.recent_data(tables.catalog, tables.facts, limit=20)


def latest_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time and outcome of the most recent load."""
    return reports.latest_refresh(InputTables(spark, folder).log)


def year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report data availability and record counts per year, flagging the latest year."""
    return reports.year_coverage(InputTables(spark, folder).facts)


def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count occupations by data status: current, unavailable, never loaded or stale."""
    tables = InputTables(spark, folder)
    return reports.catalog_coverage(tables.catalog, tables.facts)


def wage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate annual employment and pay by category, level and function, with all subtotals."""
    tables = InputTables(spark, folder)
    return reports.wage_rollup(tables.catalog, tables.facts)


def derive_wage_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each fact's hourly wages, mean-to-median ratio, skew label and series ids."""
    enriched_df = with_derived_fields(InputTables(spark, folder).facts)
    return enriched_df.select(
        *FACT_KEY, *DERIVED_FIELDS, *map(SERIES_ID_COLUMNS.get, MEASURE_COLUMNS)
    )


def year_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report each year's latest run and whether facts were written without a logged run."""
    tables = InputTables(spark, folder)
    return run_log.year_freshness(tables.facts, tables.log)


def refresh_log_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise load reliability and duration by month and occupation set."""
    return run_log.refresh_log_health(InputTables(spark, folder).log)


def refresh_error_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count logged error messages by year and reason."""
    return run_log.refresh_error_reasons(InputTables(spark, folder).log)
