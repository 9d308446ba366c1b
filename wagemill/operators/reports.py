"""Standard reports over the catalog, the facts and the refresh log.

The catalog grows with the facts, so joins to it have no broadcast hint: Spark broadcasts it
only after checking its size. The join key cannot be skewed, as an occupation has one fact per year.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagemill.domain import CLASSIFICATION_COLUMNS, MEASURE_COLUMNS, TOTAL_LABEL
from wagemill.functions.wages import exact_mean

SNAPSHOT_COLUMNS = (
    "occupation_code",
    "occupation_name",
    *CLASSIFICATION_COLUMNS,
    "data_year",
    *MEASURE_COLUMNS,
    "median_hourly",
    "wage_ratio",
    "wage_distribution",
    "data_available",
)


def filter_available(facts: DataFrame) -> DataFrame:
    """Keep facts where ``data_available`` is true. Null flags are dropped even if measures exist."""
    return facts.filter("data_available")


def filter_positive_median(facts: DataFrame) -> DataFrame:
    """Keep available facts with a positive median wage, so ratios and logarithms are defined."""
    return filter_available(facts).filter(F.col("median_wage") > 0)


def with_catalog(facts: DataFrame, catalog: DataFrame, *columns: str) -> DataFrame:
    """Inner join the given catalog columns onto the facts, including inactive occupations."""
    return facts.join(catalog.select("occupation_code", *columns), "occupation_code")


def get_distinct_years(facts: DataFrame) -> list[int]:
    """Collect the sorted distinct years of facts or valid records. There are at most 255."""
    return sorted(year for (year,) in facts.select("data_year").distinct().collect())


def latest_year(facts: DataFrame) -> Column:
    """Return the latest year with an available fact as a scalar subquery for partition pruning."""
    return filter_available(facts).agg(F.max("data_year")).scalar()


def get_latest_year_facts(facts: DataFrame) -> DataFrame:
    """Return the available facts for the latest year."""
    return filter_available(facts).filter(F.col("data_year") == latest_year(facts))


def current_snapshot(catalog: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each occupation with its latest-year fact, plus occupations that were never loaded.

    Occupations with facts only in other years are excluded. ``facts`` must include the derived
    columns. Only occupation codes are read from other years.
    """
    latest_facts = facts.filter(F.col("data_year") == latest_year(facts))
    loaded_codes = (
        facts.select("occupation_code").distinct().withColumn("has_facts", F.lit(True))
    )
    return (
        catalog.join(latest_facts, "occupation_code", "left")
        .join(loaded_codes, "occupation_code", "left")
        .filter(F.isnotnull("data_year") | F.isnull("has_facts"))
        .select(*SNAPSHOT_COLUMNS)
    )


def occupations_by_wage(catalog: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the available snapshot rows, sorted by descending median wage."""
    return (
        with_catalog(
            get_latest_year_facts(facts),
            catalog,
            "occupation_name",
            *CLASSIFICATION_COLUMNS
        )
        .select(*SNAPSHOT_COLUMNS)
        .orderBy(F.desc_nulls_last("median_wage"), "occupation_code")
    )


def level_summary(catalog: DataFrame, facts: DataFrame) -> DataFrame:
    """Aggregate employment and median wage statistics by occupation level and year."""
    return (
        with_catalog(facts, catalog, "occupation_level")
        .groupBy("occupation_level", "data_year")
        .agg(
            F.count("*").alias("occupation_count"),
            F.sum("employment").alias("total_employment"),
            exact_mean("median_wage").alias("avg_median_wage"),
            F.min("median_wage").alias("min_median_wage"),
            F.max("median_wage").alias("max_median_wage"),
            F.stddev_pop("median_wage").alias("stddev_median_wage"),
        )
    )


def sort_by_avg_wage(summary: DataFrame) -> DataFrame:
    """Sort a level summary by descending average median wage."""
    return summary.orderBy(
        F.desc_nulls_last("avg_median_wage"), F.asc_nulls_last("occupation_level")
    )


def levels_by_wage(catalog: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the latest year's level summary, sorted by descending average median wage."""
    return sort_by_avg_wage(level_summary(catalog, get_latest_year_facts(facts)))


def recent_data(catalog: DataFrame, facts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recently updated available facts with their occupation names.

    Every fact has a matching occupation, so the limit can be applied before the catalog join.
    """
    sort_order = [
        F.desc_nulls_last("updated_date"),
        F.desc("data_year"),
        F.desc("occupation_code"),
    ]
    recent_facts = filter_available(facts).orderBy(*sort_order).limit(limit)
    return (
        with_catalog(recent_facts, catalog, "occupation_name")
        .orderBy(*sort_order)
        .limit(limit)
        .select("occupation_name", "data_year", *MEASURE_COLUMNS, "data_available")
    )


def latest_refresh(log: DataFrame) -> DataFrame:
    """Return the latest refresh log entry, regardless of status."""
    latest_entry = log.orderBy(F.desc_nulls_last("refresh_date"), F.desc("id")).limit(1)
    return latest_entry.select(
        "refresh_date",
        "data_year",
        "occupation_set",
        "occupations_requested",
        "occupations_successful",
        "refresh_status",
        "error_count",
    )


def available_by_year(facts: DataFrame) -> DataFrame:
    """Count the available facts, as ``record_count``, for every year that has facts."""
    return facts.groupBy("data_year").agg(
        F.count_if("data_available").alias("record_count")
    )


def year_coverage(
    facts: DataFrame, first_year: int = 2010, last_year: int = 2026
) -> DataFrame:
    """Report availability, record count and a latest-year flag for each given or stored year."""
    year_range = facts.sparkSession.range(first_year, last_year + 1, numPartitions=1)
    years = year_range.select(F.col("id").cast("int").alias("data_year"))
    counts = available_by_year(facts.unionByName(years, allowMissingColumns=True))
    has_data = F.col("record_count") > 0
    global_window = (
        Window.partitionBy()
    )  # only one row per year, so a single partition is safe
    max_year = F.max(F.when(has_data, F.col("data_year"))).over(global_window)
    return counts.withColumns(
        {
            "exists_flag": has_data.cast("int"),
            "is_latest": F.col("data_year").eqNullSafe(max_year),
        }
    )


def catalog_coverage(catalog: DataFrame, facts: DataFrame) -> DataFrame:
    """Count current, unavailable, never-loaded and stale occupations per category and in total."""
    is_latest_year = F.col("data_year") == latest_year(facts)
    latest_availability = F.when(
        is_latest_year, F.coalesce("data_available", F.lit(False))
    )
    load_status = (
        facts.select("occupation_code", latest_availability.alias("current"))
        .groupBy("occupation_code")
        .agg(F.max("current").alias("current"), F.lit(True).alias("loaded"))
    )
    occupations = catalog.join(load_status, "occupation_code", "left").withColumn(
        "occupation_category",
        F.explode(F.array("occupation_category", F.lit(TOTAL_LABEL))),
    )
    # This placeholder affects no counts but ensures that an empty catalog still has a total row.
    placeholder = catalog.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(TOTAL_LABEL).alias("occupation_category")
    )
    return (
        occupations.unionByName(placeholder, allowMissingColumns=True)
        .groupBy("occupation_category")
        .agg(
            F.count("occupation_code").alias("occupations"),
            F.count_if("is_active").alias("active"),
            F.count_if("current").alias("up_to_date"),
            F.count_if(~F.col("current")).alias("unavailable"),
            (F.count("occupation_code") - F.count("loaded")).alias("never_loaded"),
            (F.count("loaded") - F.count("current")).alias("stale"),
        )
    )


def wage_rollup(catalog: DataFrame, facts: DataFrame) -> DataFrame:
    """Aggregate employment and wages per year by category, level and function, with all subtotals.

    Facts are pre-aggregated at the finest grain; only that small result is expanded into subtotals.
    """
    weight = F.when(
        F.isnotnull("mean_wage") & (F.col("employment") > 0), F.col("employment")
    )
    aggregates = (
        with_catalog(filter_available(facts), catalog, *CLASSIFICATION_COLUMNS)
        .groupBy("data_year", *CLASSIFICATION_COLUMNS)
        .agg(
            F.count("*").alias("facts"),
            F.sum("employment").alias("employment"),
            F.sum("median_wage").alias("median_sum"),
            F.count("median_wage").alias("medians"),
            F.sum(weight * F.col("mean_wage")).alias("payroll"),
            F.sum(weight).alias("workers"),
        )
    )
    for column in CLASSIFICATION_COLUMNS:
        aggregates = aggregates.withColumn(
            column, F.explode(F.array(column, F.lit(TOTAL_LABEL)))
        )
    return aggregates.groupBy("data_year", *CLASSIFICATION_COLUMNS).agg(
        F.sum("facts").alias("occupation_count"),
        F.sum("employment").alias("total_employment"),
        F.try_divide(F.sum("median_sum").cast("double"), F.sum("medians")).alias(
            "avg_median_wage"
        ),
        F.try_divide(F.sum("payroll").cast("double"), F.sum("workers")).alias(
            "weighted_mean_wage"
        ),
    )
