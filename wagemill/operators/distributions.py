"""Distribution statistics for median wages by year, level or function.

The grouping keys have low cardinality (at most 255 years times a few allowed values) and the groups
are large, so rows are reduced only by partial aggregation and the results are broadcast back.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wagemill import schemas
from wagemill.domain import TOTAL_LABEL
from wagemill.folders import materialize
from wagemill.operators.quantiles import (
    exact_median,
    join_groups,
    percentile_rank,
    values_at_ranks,
)
from wagemill.operators.reports import filter_available, with_catalog
from wagemill.session import cached, create_small_df

LEVEL_YEAR_KEY = ("data_year", "occupation_level")

_GROUP_SCHEMA = schemas.struct_of(data_year=schemas.INT, occupation_level=schemas.TEXT)
_BOUNDS_SCHEMA = schemas.struct_of(*_GROUP_SCHEMA, low=schemas.LONG, high=schemas.LONG)
_CLIPPED_SCHEMA = schemas.struct_of(
    *_GROUP_SCHEMA,
    fact_count=schemas.LONG,
    kept_count=schemas.LONG,
    rounds=schemas.INT,
    clipped_mean=DoubleType(),
    clipped_stddev=DoubleType(),
)


def filter_has_median(facts: DataFrame) -> DataFrame:
    """Return available facts with a non-null median wage, including zero and negative values."""
    return filter_available(facts).filter(F.isnotnull("median_wage"))


def get_level_wages(catalog: DataFrame, facts: DataFrame) -> DataFrame:
    """Return every available median wage with its occupation code, year and level."""
    with_level = with_catalog(filter_has_median(facts), catalog, "occupation_level")
    return with_level.select("occupation_code", *LEVEL_YEAR_KEY, "median_wage")


def top_paid_by_function(
    catalog: DataFrame, facts: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the highest-paid occupations per function and year. Tied medians share a rank.

    Distinct wages are ranked instead of facts, so a very common wage, such as a top-coded one,
    is a single row in the window and its facts are not shuffled into one partition.
    """
    keys = ("data_year", "scm_function", "median_wage")
    wages = filter_has_median(facts)
    window = Window.partitionBy("data_year", "scm_function").orderBy(
        F.desc("median_wage")
    )
    rank = F.sum("facts").over(window) - F.col("facts") + 1
    top_wages = (
        with_catalog(wages, catalog, "scm_function")
        .groupBy(*keys)
        .agg(F.count("*").alias("facts"))
        .withColumn("place", F.row_number().over(window))
        .filter(F.col("place") <= top_n)
        .select(*keys, rank.alias("wage_rank"))
        .filter(F.col("wage_rank") <= top_n)
    )
    candidates = wages.join(F.broadcast(top_wages), ["data_year", "median_wage"])
    occupations = catalog.select(
        "occupation_code",
        "occupation_name",
        F.col("scm_function").alias("own_function"),
    )
    return (
        candidates.join(occupations, "occupation_code")
        .filter(F.col("scm_function").eqNullSafe(F.col("own_function")))
        .select(
            "data_year",
            "scm_function",
            F.col("wage_rank").cast("int"),
            "occupation_code",
            "occupation_name",
            "median_wage",
            "employment",
        )
    )


def weighted_wage_percentiles(
    facts: DataFrame, percentiles: tuple[int, ...] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute exact employment-weighted percentiles of median wages per year."""
    with_employment = filter_has_median(facts).filter(F.col("employment") > 0)
    ranks = {
        f"p{percentile}": percentile_rank(percentile) for percentile in percentiles
    }
    quantiles = values_at_ranks(
        with_employment, ["data_year"], "median_wage", ranks, F.col("employment")
    )
    return quantiles.withColumnRenamed("total_weight", "workers")


def approx_wage_percentiles(
    catalog: DataFrame, facts: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Approximate the 10th, 50th and 90th percentiles per year, by level and across all levels."""
    level_and_total = F.explode(F.array("occupation_level", F.lit(TOTAL_LABEL)))
    percentiles = F.percentile_approx(
        "median_wage", [0.1, 0.5, 0.9], round(1 / rank_error)
    )
    return (
        get_level_wages(catalog, facts)
        .withColumn("occupation_level", level_and_total)
        .groupBy(*LEVEL_YEAR_KEY)
        .agg(F.count("*").alias("fact_count"), percentiles.alias("found"))
        .withColumns(
            {name: F.col("found")[i] for i, name in enumerate(["p10", "p50", "p90"])}
        )
        .drop("found")
    )


def wage_outliers(
    catalog: DataFrame, facts: DataFrame, mad_threshold: int = 4
) -> DataFrame:
    """Return wages more than ``mad_threshold`` MADs from the median for their year and level.

    The median and MAD (median absolute deviation) are exact, and the comparison uses decimals.
    """
    wages = materialize(get_level_wages(catalog, facts), "level-wages")
    medians = exact_median(wages, LEVEL_YEAR_KEY, "median_wage").withColumnRenamed(
        "median", "centre"
    )
    deviation = F.col("median_wage") - F.col("centre")
    with_median = join_groups(wages, materialize(medians, "centres"), LEVEL_YEAR_KEY)
    abs_deviations = with_median.withColumn("distance", F.abs(deviation))
    mads = exact_median(abs_deviations, LEVEL_YEAR_KEY, "distance").withColumnRenamed(
        "median", "spread"
    )
    return (
        join_groups(abs_deviations, mads.filter(F.col("spread") > 0), LEVEL_YEAR_KEY)
        .filter(F.col("distance") > F.col("spread") * mad_threshold)
        .select(
            *wages.columns,
            F.col("centre").cast("double"),
            F.col("spread").cast("double"),
            (deviation.cast("double") / F.col("spread")).alias("score"),
        )
    )


@dataclass(frozen=True)
class _Moments:
    """Exact integer aggregates of a group's remaining wages, in cents."""

    count: int
    total: int
    squares: int
    least: int
    most: int

    @property
    def scatter(self) -> int:
        """The population variance times the square of the count."""
        return self.count * self.squares - self.total**2

    def within(self, num_stddevs: int) -> tuple[int, int]:
        """Return the bounds at ``num_stddevs`` from the mean, clamped to the current min and max."""
        margin = math.isqrt(num_stddevs**2 * self.scatter)
        low = -((margin - self.total) // self.count)
        high = (self.total + margin) // self.count
        return max(low, self.least), min(high, self.most)


def _moments(wage_counts: DataFrame) -> dict[tuple, _Moments]:
    cents = F.col("cents").cast("decimal(11,0)")
    stats = wage_counts.groupBy(*LEVEL_YEAR_KEY).agg(
        F.sum("count"),
        F.sum(cents * F.col("count")),
        F.sum(cents * cents * F.col("count")),
        F.min("cents"),
        F.max("cents"),
    )
    return {
        (year, level): _Moments(*map(int, values))
        for year, level, *values in stats.collect()
    }


def clipped_level_wages(
    catalog: DataFrame, facts: DataFrame, num_stddevs: int = 3
) -> DataFrame:
    """Compute the mean and standard deviation per year and level, sigma clipping to convergence.

    A group's remaining wages always form a range, so each iteration only narrows the bounds and
    re-aggregates the cached wage counts for groups that have not converged. The query plan does
    not grow across iterations, and integer arithmetic handles boundary values exactly.
    """
    spark = facts.sparkSession
    cents = (F.col("median_wage") * 100).cast("long").alias("cents")
    with cached(
        get_level_wages(catalog, facts).groupBy(*LEVEL_YEAR_KEY, cents).count()
    ) as wage_counts:
        initial_moments = _moments(wage_counts)
        current_moments, iterations = dict(initial_moments), dict.fromkeys(
            initial_moments, 0
        )
        while new_bounds := {
            group: moments.within(num_stddevs)
            for group, moments in current_moments.items()
            if moments.within(num_stddevs) != (moments.least, moments.most)
        }:
            rows = [(*group, *bounds) for group, bounds in new_bounds.items()]
            with_bounds = join_groups(
                wage_counts,
                create_small_df(spark, rows, _BOUNDS_SCHEMA),
                LEVEL_YEAR_KEY,
            )
            current_moments |= _moments(
                with_bounds.filter(F.col("cents").between(F.col("low"), F.col("high")))
            )
            iterations |= {group: iterations[group] + 1 for group in new_bounds}

    results = [
        (
            *group,
            initial_moments[group].count,
            moments.count,
            iterations[group],
            moments.total / moments.count / 100,
            math.sqrt(moments.scatter) / moments.count / 100,
        )
        for group, moments in current_moments.items()
    ]
    return create_small_df(spark, results, _CLIPPED_SCHEMA)
