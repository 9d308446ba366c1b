"""Wage index from a two-way fixed-effects model: ln(median) = occupation effect + year effect.

There is one occupation effect per code, far too many to solve for directly. Demeaning within each
occupation eliminates them exactly (the Frisch-Waugh-Lovell theorem), leaving normal equations in
the year effects only. Spark aggregates the equations, and numpy solves a system of at most 255 by 255.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from wagemill import schemas
from wagemill.operators.reports import filter_positive_median, get_distinct_years
from wagemill.session import create_small_df

_WAGE_INDEX_SCHEMA = schemas.struct_of(
    data_year=schemas.INT, fact_count=schemas.LONG, wage_index=DoubleType()
)


def year_wage_effects(facts: DataFrame) -> DataFrame:
    """Estimate each year's wage index by least squares, with the earliest year as the base (100).

    The index is null for years not connected to the base year by a chain of shared occupations.
    """
    wages = filter_positive_median(facts).select(
        "occupation_code", "data_year", F.log("median_wage").alias("log")
    )
    years = get_distinct_years(wages)
    if not years:
        return create_small_df(facts.sparkSession, [], _WAGE_INDEX_SCHEMA)

    equations = sorted(_build_normal_equations(wages, years).collect())
    counts = [row.facts for row in equations]
    overlap = np.array([row.overlap for row in equations])
    deviations = np.array([row.deviation for row in equations])

    connected = _reachable_from_first(overlap > 0)
    free_indices = np.flatnonzero(connected)[1:]
    normal_matrix = np.diag(counts) - overlap
    effects = np.zeros(len(years))
    effects[free_indices] = np.linalg.solve(
        normal_matrix[np.ix_(free_indices, free_indices)], deviations[free_indices]
    )
    wage_index = [
        float(100 * np.exp(effect)) if is_connected else None
        for effect, is_connected in zip(effects, connected)
    ]
    return create_small_df(
        facts.sparkSession, zip(years, counts, wage_index), _WAGE_INDEX_SCHEMA
    )


def _build_normal_equations(wages: DataFrame, years: list[int]) -> DataFrame:
    """Build one equation per year. ``overlap`` sums 1/n over occupations shared with each year."""
    window = Window.partitionBy("occupation_code")
    demeaned = wages.select(
        "data_year",
        (F.col("log") - F.avg("log").over(window)).alias("deviation"),
        F.collect_list("data_year").over(window).alias("own_years"),
    )
    weight = 1 / F.array_size("own_years")
    overlap = [
        F.sum(F.array_contains("own_years", year).cast("int") * weight)
        for year in years
    ]
    return demeaned.groupBy("data_year").agg(
        F.count("*").alias("facts"),
        F.sum("deviation").alias("deviation"),
        F.array(*overlap).alias("overlap"),
    )


def _reachable_from_first(adjacency: np.ndarray) -> np.ndarray:
    """Return a mask of the years reachable from the first. Each year must be adjacent to itself."""
    reachable = adjacency[0]
    while (expanded := adjacency[reachable].any(axis=0)).sum() > reachable.sum():
        reachable = expanded
    return reachable
