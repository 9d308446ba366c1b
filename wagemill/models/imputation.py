"""Imputation of suppressed median wages from the published mean and the occupation's history.

An occupation's median-to-mean ratio is stable over time. The model estimates the log ratio per
occupation and shrinks it towards the prior for its level, with a weight estimated from the data.
This credibility (empirical Bayes) estimate requires only grouped aggregates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagemill.domain import FACT_KEY
from wagemill.operators.quantiles import join_groups
from wagemill.operators.reports import (
    filter_available,
    latest_year,
    filter_positive_median,
    with_catalog,
)

# Cap on residuals from the occupation's median log ratio. Larger ones are data errors, not noise.
NOISE_LIMIT = 0.25


def compute_occupation_ratios(training_df: DataFrame) -> DataFrame:
    """Return each occupation's year count, median log ratio and sum of squared capped residuals."""
    log_ratio = F.log("median_wage") - F.log("mean_wage")
    median_log_ratio = F.median(log_ratio).over(Window.partitionBy("occupation_code"))
    squared_residual = F.least(F.abs(log_ratio - F.col("own")), F.lit(NOISE_LIMIT)) ** 2
    return (
        training_df.withColumn("own", median_log_ratio)
        .groupBy("occupation_code")
        .agg(
            F.count("*").alias("years"),
            F.max("own").alias("own"),
            F.sum(squared_residual).alias("noise"),
        )
    )


def estimate_level_priors(occupation_ratios: DataFrame) -> DataFrame:
    """Estimate each level's prior log ratio and its weight in equivalent years of history.

    Both are rounded so that floating-point summation order does not affect the predictions.
    """
    within_variance = F.try_divide(F.sum("noise"), F.sum(F.col("years") - 1))
    prior_weight = F.coalesce(
        F.try_divide(within_variance, F.var_pop("own")), F.lit(0.0)
    )
    return occupation_ratios.groupBy("occupation_level").agg(
        F.round(F.avg("own"), 6).alias("prior"),
        F.round(prior_weight, 6).alias("prior_years"),
    )


def impute_median_wage(catalog: DataFrame, facts: DataFrame) -> DataFrame:
    """Predict missing median wages, plus all medians of the latest year for evaluation.

    Training uses only the years before the latest.
    """
    with_mean = filter_available(facts).filter(F.col("mean_wage") > 0)
    max_year = latest_year(facts)
    ratios = compute_occupation_ratios(
        filter_positive_median(with_mean).filter(F.col("data_year") < max_year)
    )
    priors = estimate_level_priors(with_catalog(ratios, catalog, "occupation_level"))

    scoring_df = with_mean.filter(
        F.isnull("median_wage") | (F.col("data_year") == max_year)
    )
    enriched = with_catalog(scoring_df, catalog, "occupation_level").join(
        ratios, "occupation_code", "left"
    )
    credibility = F.col("years") / (F.col("years") + F.col("prior_years"))
    shrunk_log_ratio = credibility * F.col("own") + (1 - credibility) * F.col("prior")
    prediction = F.col("mean_wage") * F.exp(
        F.coalesce(shrunk_log_ratio, "prior", F.lit(0.0))
    )
    return join_groups(enriched, priors, ["occupation_level"], "left").select(
        *FACT_KEY, "median_wage", prediction.alias("predicted_median")
    )
