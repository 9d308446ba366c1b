"""Metrics derived from annual wages, using exact decimal arithmetic.

All rounding is half away from zero. Quotients keep enough decimal places that double rounding
cannot change the result.
"""

from decimal import Decimal
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagemill.domain import MEASURE_COLUMNS
from wagemill.schemas import ANNUAL_WAGE, HOURLY_WAGE, RATIO, UNROUNDED

# Hours in a full-time working year.
HOURS_PER_YEAR = 2080

# Skew thresholds on the mean-to-median ratio, and the three distribution labels.
RIGHT_SKEW_THRESHOLD = Decimal("1.15")
LEFT_SKEW_THRESHOLD = Decimal("0.85")
RIGHT_SKEWED = "Right-skewed (high earners)"
LEFT_SKEWED = "Left-skewed (compressed)"
SYMMETRIC = "Relatively symmetric"

# The smallest magnitudes that overflow the wage and ratio storage types after rounding.
_WAGE_OVERFLOW = Decimal("99999999.995")
_RATIO_OVERFLOW = Decimal("99.99995")


def hourly_wage(annual_wage: Column) -> Column:
    """Convert an annual wage to an hourly wage, rounded to the cent."""
    return (annual_wage / HOURS_PER_YEAR).try_cast(HOURLY_WAGE)


def employment_overflows(employment: Column) -> Column:
    """Check whether a rounded employment count overflows a signed 32-bit integer."""
    return ~F.round(employment).between(-(2**31), 2**31 - 1)


def wage_overflows(wage: Column) -> Column:
    """Check whether an annual wage, rounded to the cent, overflows its storage type."""
    return F.abs(wage) >= _WAGE_OVERFLOW


def ratio_overflows(median: Column, mean: Column) -> Column:
    """Check whether the mean-to-median ratio, rounded to four places, overflows its storage type."""
    return (median > 0) & (F.abs(mean) >= median * _RATIO_OVERFLOW)


def wage_ratio(median: Column, mean: Column) -> Column:
    """Compute the mean-to-median ratio; null if the median is not positive or on overflow."""
    quotient = mean.cast(UNROUNDED) / median.cast(UNROUNDED)
    return F.when((median > 0) & ~ratio_overflows(median, mean), quotient.cast(RATIO))


def wage_distribution(median: Column, mean: Column) -> Column:
    """Classify skew from the unrounded ratio, even if it overflows; null if it is undefined."""
    label = (
        F.when(mean > median * RIGHT_SKEW_THRESHOLD, RIGHT_SKEWED)
        .when(mean < median * LEFT_SKEW_THRESHOLD, LEFT_SKEWED)
        .otherwise(SYMMETRIC)
    )
    return F.when((median > 0) & mean.isNotNull(), label)


def derived_fields() -> dict[str, Column]:
    """Derive the hourly wages, wage ratio and skew label from the annual median and mean."""
    median = F.col("median_wage")
    mean = F.col("mean_wage")
    return {
        "median_hourly": hourly_wage(median),
        "mean_hourly": hourly_wage(mean),
        "wage_ratio": wage_ratio(median, mean),
        "wage_distribution": wage_distribution(median, mean),
    }


@cache
def rounded_figures() -> dict[str, Column]:
    """Round and cast the three measures to their storage types; null on overflow."""
    return {
        "employment": F.round("employment").try_cast("int"),
        "median_wage": F.col("median_wage").try_cast(ANNUAL_WAGE),
        "mean_wage": F.col("mean_wage").try_cast(ANNUAL_WAGE),
    }


def has_any_measure() -> Column:
    """Check whether any of the three measures is non-null."""
    return F.coalesce(*MEASURE_COLUMNS).isNotNull()


def exact_mean(wage_col: str) -> Column:
    """Aggregate a wage column to its mean, to six places. ``avg`` would use floating point."""
    return F.try_divide(F.sum(wage_col), F.count(wage_col)).cast("decimal(14,6)")
