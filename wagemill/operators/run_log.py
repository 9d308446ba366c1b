"""Freshness, reliability and error metrics derived from the refresh log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemill.functions.clock import utc_date
from wagemill.functions.messages import normalize_message, extract_reason, split_errors
from wagemill.operators.quantiles import INTEGER_BAND, exact_median, join_groups


def year_freshness(facts: DataFrame, log: DataFrame) -> DataFrame:
    """Compare each year's facts with its logged runs, flagging writes made after the last run."""
    fact_stats = facts.groupBy("data_year").agg(
        F.count_if("data_available").alias("available_facts"),
        F.max("updated_date").alias("last_fact_update"),
    )
    data_loaded_at = F.when(F.col("occupations_successful") > 0, F.col("refresh_date"))
    run_stats = log.groupBy("data_year").agg(
        F.count("*").alias("runs"),
        F.max("refresh_date").alias("last_run_at"),
        F.max_by("refresh_status", F.struct("refresh_date", "id")).alias(
            "last_run_status"
        ),
        F.max(data_loaded_at).alias("last_useful_run_at"),
    )
    last_update = F.col("last_fact_update")
    last_run = F.col("last_run_at")
    year_stats = fact_stats.join(run_stats, "data_year", "full").fillna(
        0, ["available_facts", "runs"]
    )
    return year_stats.select(
        "data_year",
        "available_facts",
        "runs",
        "last_fact_update",
        "last_run_at",
        "last_run_status",
        "last_useful_run_at",
        (
            last_update.isNotNull() & (last_run.isNull() | (last_run < last_update))
        ).alias("unlogged_writes"),
    )


def refresh_log_health(log: DataFrame) -> DataFrame:
    """Compute load reliability and exact median duration per UTC month and occupation set."""
    keys = ("run_month", "occupation_set")
    runs = log.withColumn("run_month", F.trunc(utc_date("refresh_date"), "month"))
    status = F.col("refresh_status")
    requested = F.col("occupations_requested")
    successful = F.col("occupations_successful")
    totals = runs.groupBy(*keys).agg(
        F.count("*").alias("runs"),
        F.count_if(status == "partial").alias("partial_runs"),
        F.count_if(status == "failed").alias("failed_runs"),
        F.count_if((status == "success") & (requested > 0) & (successful == 0)).alias(
            "empty_runs"
        ),
        F.coalesce(F.sum("error_count"), F.lit(0)).alias("errors"),
        F.try_divide(F.sum(successful), F.sum(requested)).alias("success_rate"),
    )
    medians = exact_median(runs, keys, "refresh_duration_seconds", INTEGER_BAND)
    durations = medians.select(
        *keys, F.col("median").cast("double").alias("median_seconds")
    )
    return join_groups(totals, durations, keys, "left")


def refresh_error_reasons(log: DataFrame) -> DataFrame:
    """Count logged error messages by year and normalized reason."""
    return (
        log.filter(F.col("error_details") != "")
        .withColumn("message", F.explode(split_errors("error_details")))
        .groupBy(
            "data_year", normalize_message(extract_reason("message")).alias("reason")
        )
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("id").alias("runs"),
            F.max("refresh_date").alias("last_seen"),
        )
    )
