"""Wage trends across years.

Windows here are partitioned by occupation, which has at most one fact for each of 255 years, or
run over results already aggregated to one row per year and categorical value.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagemill.domain import FACT_KEY
from wagemill.functions.wages import wage_distribution
from wagemill.operators.reports import (
    filter_available,
    filter_positive_median,
    with_catalog,
)
from wagemill.schemas import ANNUAL_WAGE


def with_year_before(facts: DataFrame, *columns: str) -> DataFrame:
    """Add the prior year's columns as a ``before`` struct, dropping facts that lack that year."""
    occupation_window = Window.partitionBy("occupation_code").orderBy("data_year")
    lagged_df = facts.withColumn(
        "before", F.lag(F.struct("data_year", *columns)).over(occupation_window)
    )
    return lagged_df.filter(F.col("before.data_year") == F.col("data_year") - 1)


def wage_growth(facts: DataFrame) -> DataFrame:
    """Compute year-on-year change in median wage and employment where both years are available."""

    def compute_growth(measure: str) -> Column:
        prior_value = F.col(f"before.{measure}").cast("decimal(12,2)")
        return F.when(
            prior_value > 0, (F.col(measure) - prior_value).cast("double") / prior_value
        )

    return with_year_before(
        filter_available(facts), "median_wage", "employment"
    ).select(
        *FACT_KEY,
        (F.col("median_wage") - F.col("before.median_wage")).alias("median_change"),
        compute_growth("median_wage").alias("median_growth"),
        compute_growth("employment").alias("employment_growth"),
    )


def occupation_history(catalog: DataFrame, facts: DataFrame) -> DataFrame:
    """Return each occupation's year range, first and last median, peak year and compound growth."""
    by_occupation = filter_positive_median(facts).groupBy("occupation_code")
    summary = by_occupation.agg(
        F.count("*").alias("year_count"),
        F.min("data_year").alias("first_year"),
        F.max("data_year").alias("last_year"),
        F.min_by("median_wage", "data_year").alias("first_median"),
        F.max_by("median_wage", "data_year").alias("last_median"),
        F.max_by("data_year", F.struct("median_wage", "data_year")).alias("peak_year"),
    )
    growth_factor = F.col("last_median").cast("double") / F.col("first_median")
    annual_exponent = F.try_divide(F.lit(1.0), F.col("last_year") - F.col("first_year"))
    enriched_df = catalog.select("occupation_code", "occupation_name").join(
        summary, "occupation_code"
    )
    return enriched_df.withColumn(
        "yearly_factor", F.pow(growth_factor, annual_exponent)
    )


def skew_transitions(facts: DataFrame) -> DataFrame:
    """Count occupations for each year-on-year transition between wage distribution labels."""
    label = wage_distribution(F.col("median_wage"), F.col("mean_wage"))
    labelled_df = (
        filter_positive_median(facts)
        .dropna(subset="mean_wage")
        .withColumn("label", label)
    )
    by_transition = with_year_before(labelled_df, "label").groupBy(
        "data_year",
        F.col("before.label").alias("from_distribution"),
        F.col("label").alias("to_distribution"),
    )
    from_label_window = Window.partitionBy("data_year", "from_distribution")
    return by_transition.agg(F.count("*").alias("occupations")).withColumn(
        "share", F.col("occupations") / F.sum("occupations").over(from_label_window)
    )


def chained_wage_index(catalog: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute a chained Laspeyres wage index per occupation level.

    Each link compares only occupations present in both years, weighted by the earlier year's
    employment, so occupations that enter or leave the data do not affect the index.
    """
    weight = F.col("before.employment")
    matched_df = with_year_before(
        filter_positive_median(facts), "median_wage", "employment"
    ).filter(weight > 0)
    payroll = F.sum(weight * F.col("median_wage")).cast("double")
    prior_payroll = F.sum(weight * F.col("before.median_wage")).cast("double")
    links = (
        with_catalog(matched_df, catalog, "occupation_level")
        .groupBy("occupation_level", "data_year")
        .agg(F.count("*").alias("matched"), (payroll / prior_payroll).alias("link"))
    )
    cumulative_window = Window.partitionBy("occupation_level").orderBy("data_year")
    return links.withColumn(
        "wage_index", 100 * F.product("link").over(cumulative_window)
    )


def pay_growth_sources(facts: DataFrame) -> DataFrame:
    """Decompose the year-on-year change in the average worker's wage by shift-share analysis.

    For occupations with a mean wage and employment in both years, ``raises`` is the change at
    prior-year employment and ``shifts`` is the effect of the change in employment mix.
    ``turnover`` is the residual, due to occupations that entered or left the data. Averages are
    rounded to the cent before they are compared, so the three sum to ``wage_change`` exactly. If
    a year shares no occupation with the prior year, the whole change is turnover.
    """
    eligible_facts = filter_available(facts).filter("employment > 0 AND mean_wage > 0")

    def compute_weighted_mean(weight_column: str, wage_column: str) -> Column:
        return (
            F.sum(F.col(weight_column) * F.col(wage_column)) / F.sum(weight_column)
        ).cast(ANNUAL_WAGE)

    current_mean = compute_weighted_mean("employment", "mean_wage")
    yearly_means = eligible_facts.groupBy("data_year").agg(
        current_mean.alias("mean_wage")
    )
    prior_means = yearly_means.select(
        (F.col("data_year") + 1).alias("data_year"),
        F.col("mean_wage").alias("mean_before"),
    )
    matched_by_year = with_year_before(
        eligible_facts, "employment", "mean_wage"
    ).groupBy("data_year")
    matched_means = matched_by_year.agg(
        F.count("*").alias("matched"),
        compute_weighted_mean("before.employment", "before.mean_wage").alias("start"),
        compute_weighted_mean("before.employment", "mean_wage").alias("raised"),
        current_mean.alias("shifted"),
    )
    wage_change = F.col("mean_wage") - F.col("mean_before")
    joined_df = (
        yearly_means.join(prior_means, "data_year")
        .join(matched_means, "data_year", "left")
        .fillna(0)
    )
    return joined_df.select(
        "data_year",
        "matched",
        "mean_wage",
        wage_change.alias("wage_change"),
        (F.col("raised") - F.col("start")).alias("raises"),
        (F.col("shifted") - F.col("raised")).alias("shifts"),
        (wage_change - F.col("shifted") + F.col("start")).alias("turnover"),
    )


def fill_wage_gaps(facts: DataFrame) -> DataFrame:
    """Fill gaps in each occupation's yearly medians by linear interpolation, without extrapolating."""
    point = F.struct(
        F.col("data_year").alias("year"), F.col("median_wage").alias("wage")
    )
    next_point = F.lead(point).over(
        Window.partitionBy("occupation_code").orderBy("data_year")
    )
    intervals = filter_positive_median(facts).select(
        "occupation_code", point.alias("from"), next_point.alias("to")
    )
    start = F.col("from.year")
    end = F.col("to.year")
    year = F.col("data_year")
    years = F.sequence(start, F.coalesce(end - 1, start))
    interpolated = (
        F.col("from.wage") * (end - year) + F.col("to.wage") * (year - start)
    ) / (end - start)
    is_filled = year > start
    wage = F.when(is_filled, interpolated.cast(ANNUAL_WAGE)).otherwise(
        F.col("from.wage")
    )
    return intervals.withColumn("data_year", F.explode(years)).select(
        *FACT_KEY, wage.alias("median_wage"), is_filled.alias("is_filled")
    )
