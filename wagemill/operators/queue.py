"""Parse and validate the arguments of queued loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemill import domain
from wagemill.functions.series import parse_year
from wagemill.operators.reports import available_by_year

# The accepted spellings of the force flag.
TRUE_STRINGS = ("TRUE", "true", "True", "T")
FALSE_STRINGS = ("FALSE", "false", "False", "F")


def parse_arguments(queue: DataFrame) -> DataFrame:
    """Parse each run's string arguments into typed values, with null for invalid arguments."""
    year = parse_year(F.trim(F.coalesce("year_arg", F.lit(str(domain.DEFAULT_YEAR)))))
    occupation_set = F.lower(
        F.coalesce("set_arg", F.lit(domain.DEFAULT_OCCUPATION_SET))
    )
    force = F.coalesce("force_arg", F.lit("false"))
    parsed = {
        "data_year": F.when(year.between(domain.FIRST_YEAR, domain.LAST_YEAR), year),
        "occupation_set": F.when(
            occupation_set.isin(*domain.OCCUPATION_SETS), occupation_set
        ),
        "force_refresh": F.when(
            force.isin(*TRUE_STRINGS, *FALSE_STRINGS), force.isin(*TRUE_STRINGS)
        ),
    }
    is_valid = (
        F.isnotnull("data_year")
        & F.isnotnull("occupation_set")
        & F.isnotnull("force_refresh")
    )
    return queue.withColumns(parsed).select(
        "run_id", "submitted_at", *parsed, is_valid.alias("valid")
    )


def screen_load_queue(queue: DataFrame, facts: DataFrame) -> DataFrame:
    """Classify each queued run independently as invalid, skip or run, given the current facts."""
    counts = F.broadcast(available_by_year(facts))  # at most 255 years
    record_count = F.when(
        F.isnotnull("data_year"), F.coalesce("record_count", F.lit(0))
    )
    verdict = (
        F.when(~F.col("valid"), "invalid")
        .when(~F.col("force_refresh") & (record_count > 0), "skip")
        .otherwise("run")
    )
    runs = parse_arguments(queue).join(counts, "data_year", "left")
    return runs.select(
        "run_id",
        "data_year",
        "occupation_set",
        "force_refresh",
        record_count.alias("record_count"),
        verdict.alias("verdict"),
    )
