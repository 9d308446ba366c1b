"""Data quality checks on incoming and stored data, and monitoring of the source API."""

from pyspark.sql import DataFrame, SparkSession

from wagemill.folders import new_scratch_path
from wagemill.operators import audits, catalog, facts, integrity, queue, traffic
from wagemill.plans.facts import split_staged
from wagemill.sources.inputs import InputTables


def validate_wage_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Split staged records into accepted and rejected, listing every failed validation rule."""
    tables = InputTables(spark, folder)
    return split_staged(
        tables.staged, tables.catalog, new_scratch_path(spark, "validated")
    )


def unique_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate catalogue codes and fact keys in the incoming records."""
    tables = InputTables(spark, folder)
    return audits.unique_key_check(tables.intake, tables.staged)


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find occupation codes in incoming data that are missing from the catalogue."""
    tables = InputTables(spark, folder)
    return audits.foreign_key_check(
        tables.catalog, tables.staged, tables.calls, tables.changes
    )


def store_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each stored table that violate each integrity constraint."""
    tables = InputTables(spark, folder)
    return integrity.store_integrity(tables.catalog, tables.facts, tables.log)


def response_mismatch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find successful responses whose content does not match the request."""
    return audits.response_mismatch_audit(InputTables(spark, folder).responses)


def archive_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored measures that no longer match their archived raw response."""
    return audits.archive_audit(InputTables(spark, folder).facts)


def figure_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """List every revision that the source made to a measure between fetches."""
    return audits.figure_revisions(InputTables(spark, folder).responses)


def refresh_impact_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the data that a forced reload would insert, update or clear."""
    tables = InputTables(spark, folder)
    return facts.refresh_impact_preview(tables.catalog, tables.facts, tables.responses)


def screen_load_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each queued load is invalid, would be skipped or would run."""
    tables = InputTables(spark, folder)
    return queue.screen_load_queue(tables.queue, tables.facts)


def catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each occupation's name and classification history, with validity periods."""
    tables = InputTables(spark, folder)
    return catalog.catalog_history(tables.catalog, tables.changes)


def daily_call_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily API usage, including retries and duplicate requests."""
    return traffic.daily_call_usage(InputTables(spark, folder).responses)


def source_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Group the API's error and notice messages by pattern."""
    return traffic.source_messages(InputTables(spark, folder).responses)


def source_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods when most API calls failed, and count the occupations affected by each."""
    return traffic.source_outages(InputTables(spark, folder).responses)


def approx_distinct_occupations(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct counts of fetched occupations."""
    return traffic.approx_distinct_occupations(InputTables(spark, folder).calls)


def approx_hot_occupations(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy-hitter occupation codes that account for most landed calls."""
    return traffic.approx_hot_occupations(InputTables(spark, folder).calls)
