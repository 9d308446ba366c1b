"""One-year-ahead median wage forecasts from market growth plus per-occupation drift.

The model uses log wages and medians throughout, so an outlier such as a factor-of-ten data error
does not distort the market trend, the drift or the forecast baseline.
"""

import math
from statistics import fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagemill.domain import FIRST_YEAR, LAST_YEAR
from wagemill.operators.quantiles import exact_median
from wagemill.operators.reports import (
    filter_available,
    filter_positive_median,
    get_distinct_years,
)
from wagemill.session import run_concurrently

# Number of recent years used for the market forecast and for each occupation's baseline.
RECENT_YEARS = 3

# An occupation's drift is shrunk towards zero by adding this many pseudo-observations at the
# market growth rate, and is capped at the limit per year.
DRIFT_PRIOR_STEPS = 2
DRIFT_LIMIT = 0.1

# Forecasts are clamped to the valid range of a stored wage.
WAGE_LIMITS = (0.01, 1e8)

_FIXED_POINT_SCALE = 1_000_000


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def _yearly_change(value: Column) -> Column:
    """Return the annualised change since the occupation's previous fact."""
    window = Window.partitionBy("occupation_code").orderBy("data_year")
    year_gap = F.col("data_year") - F.lag("data_year").over(window)
    return (value - F.lag(value).over(window)) / year_gap


def compute_market_growth(history: DataFrame) -> dict[int, float]:
    """Return each year's exact median of annualised log wage growth across occupations."""
    growth = F.round(_yearly_change(F.log("median_wage")) * _FIXED_POINT_SCALE).cast(
        "long"
    )
    medians = exact_median(
        history.withColumn("growth", growth), ["data_year"], "growth"
    )
    return {
        year: float(median) / _FIXED_POINT_SCALE
        for year, median in sorted(medians.collect())
    }


def compute_market_levels(growth: dict[int, float]) -> dict[int, float]:
    """Return the cumulative market log level per year, forward-filling missing growth rates."""
    levels, level, rate = {}, 0.0, 0.0
    for year in range(FIRST_YEAR - 1, LAST_YEAR + 1):
        rate = growth.get(year, rate)
        levels[year] = level = level + rate
    return levels


def forecast_market_level(growth: dict[int, float], target_year: int) -> float:
    """Forecast the market log level for the target year using only earlier years."""
    recent_rates = [rate for year, rate in growth.items() if year < target_year][
        -RECENT_YEARS:
    ]
    return compute_market_levels(growth)[target_year - 1] + fmean(recent_rates or [0.0])


def _projected_log_wage(is_past: Column) -> Column:
    """Project each recent fact's log wage to the target year; return null for other facts."""
    window = Window.partitionBy("occupation_code", "target_year")
    past_step = F.when(is_past, F.col("step"))
    num_steps = F.count(past_step).over(window)
    raw_drift = F.coalesce(F.median(past_step).over(window), F.lit(0.0))
    drift = (
        _clamp(raw_drift, -DRIFT_LIMIT, DRIFT_LIMIT)
        * num_steps
        / (num_steps + DRIFT_PRIOR_STEPS)
    )
    years_ahead = F.col("target_year") - F.col("data_year")
    is_recent = (
        F.count_if(is_past).over(window.orderBy(F.desc("data_year"))) <= RECENT_YEARS
    )
    return F.when(
        is_past & is_recent, F.col("outlook") + F.col("relative") + drift * years_ahead
    )


def forecast_median_wage(facts: DataFrame) -> DataFrame:
    """Forecast median wages for the year after the latest, and for the latest year as a backtest.

    ``relative`` is the log wage minus that year's market level. Its annualised change, ``step``,
    is used to estimate the occupation's drift. Each forecast uses only years before its target.
    """
    history = filter_positive_median(facts).select(
        "occupation_code", "data_year", "median_wage"
    )
    growth, years = run_concurrently(
        facts.sparkSession,
        lambda: compute_market_growth(history),
        lambda: get_distinct_years(filter_available(facts)),
    )
    max_year = max(years, default=FIRST_YEAR)
    levels = compute_market_levels(growth)
    level_map = F.create_map(
        *(F.lit(item) for y in {max_year, *years} for item in (y, levels[y]))
    )
    targets = [
        F.struct(
            F.lit(y).alias("target_year"),
            F.lit(forecast_market_level(growth, y)).alias("outlook"),
        )
        for y in (max_year, max_year + 1)
    ]

    year = F.col("data_year")
    target_year = F.col("target_year")
    log_forecast = _clamp(F.median("carried"), *map(math.log, WAGE_LIMITS))
    return (
        history.withColumn("relative", F.log("median_wage") - level_map[year])
        .withColumn("step", _yearly_change(F.col("relative")))
        .select("*", F.inline(F.array(*targets)))
        .withColumn("carried", _projected_log_wage(year < target_year))
        .groupBy("occupation_code", "target_year")
        .agg(
            F.max_by("median_wage", F.when(year < target_year, year)).alias(
                "last_median"
            ),
            F.max(F.when(year == target_year, F.col("median_wage"))).alias(
                "actual_median"
            ),
            F.exp(log_forecast).alias("forecast_median"),
        )
        .filter(F.isnotnull("last_median"))
    )
