"""Trends, distributions and models of the stored wages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.models import (
    forecast,
    function_labels,
    imputation,
    peer_groups,
    year_effects,
)
from wagemill.operators import distributions, trends
from wagemill.sources.inputs import InputTables


def occupation_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each occupation's year range, first and last median, and compound annual growth."""
    tables = InputTables(spark, folder)
    return trends.occupation_history(tables.catalog, tables.facts)


def wage_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the year-on-year change in median wage and employment."""
    return trends.wage_growth(InputTables(spark, folder).facts)


def skew_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise occupations' year-to-year transitions between wage distribution labels."""
    return trends.skew_transitions(InputTables(spark, folder).facts)


def chained_wage_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute an employment-weighted wage index per level, unaffected by occupation turnover."""
    tables = InputTables(spark, folder)
    return trends.chained_wage_index(tables.catalog, tables.facts)


def pay_growth_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose annual growth in the average wage into raises, employment shifts and turnover."""
    return trends.pay_growth_sources(InputTables(spark, folder).facts)


def fill_wage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Build an annual median wage series per occupation, interpolating missing years."""
    return trends.fill_wage_gaps(InputTables(spark, folder).facts)


def top_paid_by_function(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five highest-paid occupations per function and year."""
    tables = InputTables(spark, folder)
    return distributions.top_paid_by_function(tables.catalog, tables.facts)


def weighted_wage_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact employment-weighted wage percentiles per year."""
    return distributions.weighted_wage_percentiles(InputTables(spark, folder).facts)


def approx_wage_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of median wages per year and level."""
    tables = InputTables(spark, folder)
    return distributions.approx_wage_percentiles(tables.catalog, tables.facts)


def wage_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored median wages that are outliers within their occupation level."""
    tables = InputTables(spark, folder)
    return distributions.wage_outliers(tables.catalog, tables.facts)


def clipped_level_wages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise median wages by level after iteratively removing outliers until none remain."""
    tables = InputTables(spark, folder)
    return distributions.clipped_level_wages(tables.catalog, tables.facts)


def year_wage_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate overall wage growth, controlling for changes in the occupation mix."""
    return year_effects.year_wage_effects(InputTables(spark, folder).facts)


def cluster_occupations(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster occupations into six peer groups by latest-year pay, employment and wage skew."""
    return peer_groups.cluster_occupations(InputTables(spark, folder).facts)


def impute_median_wage(spark: SparkSession, folder: str) -> DataFrame:
    """Impute suppressed median wages, holding out the latest year as a test set."""
    tables = InputTables(spark, folder)
    return imputation.impute_median_wage(tables.catalog, tables.facts)


def forecast_median_wage(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each occupation's median wage for the next unpublished year, with a backtest."""
    return forecast.forecast_median_wage(InputTables(spark, folder).facts)


def classify_function(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a function for unclassified occupations; codes ending in 0 or 5 are the test set."""
    is_holdout = F.substring("occupation_code", -1, 1).isin("0", "5")
    return function_labels.classify_function(
        InputTables(spark, folder).catalog, is_holdout
    )
