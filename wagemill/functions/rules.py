"""Row-level validation rules. Each rule maps a name to a condition that is true on violation."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagemill import domain
from wagemill.functions.wages import (
    employment_overflows,
    ratio_overflows,
    wage_overflows,
)

Rules = Mapping[str, Column]


def _is_null_or(column: str, condition: Column) -> Column:
    return F.isnull(column) | condition


def code_rules() -> Rules:
    """Return rules requiring a non-null occupation code within the length limit."""
    too_long = F.length("occupation_code") > domain.MAX_CODE_LENGTH
    return {"bad_code": _is_null_or("occupation_code", too_long)}


@cache
def description_rules() -> Rules:
    """Return rules for an occupation's required name and category and nullable level and function."""
    invalid_category = ~F.col("occupation_category").isin(*domain.CATEGORIES)
    too_long = F.length("occupation_name") > domain.MAX_NAME_LENGTH
    return {
        "bad_name": _is_null_or("occupation_name", too_long),
        "bad_category": _is_null_or("occupation_category", invalid_category),
        "bad_level": ~F.col("occupation_level").isin(*domain.LEVELS),
        "bad_function": ~F.col("scm_function").isin(*domain.SCM_FUNCTIONS),
    }


@cache
def range_rules() -> Rules:
    """Return rules requiring a record's year and unrounded measures to fit their storage types."""
    median = F.col("median_wage")
    mean = F.col("mean_wage")
    year_out_of_range = ~F.col("data_year").between(domain.FIRST_YEAR, domain.LAST_YEAR)
    return {
        "bad_year": _is_null_or("data_year", year_out_of_range),
        "employment_range": employment_overflows(F.col("employment")),
        "median_range": wage_overflows(median),
        "mean_range": wage_overflows(mean),
        "ratio_range": ratio_overflows(median, mean),
    }


def log_rules() -> Rules:
    """Return log rules requiring an id, year, set, counts and a status matching the error count."""
    required_columns = (
        "id",
        "occupations_requested",
        "occupations_successful",
        "api_calls_made",
    )
    invalid_set = ~F.col("occupation_set").isin(*domain.OCCUPATION_SETS)
    status = F.col("refresh_status")
    return {
        "missing_value": F.greatest(*map(F.isnull, required_columns)),
        "bad_year": range_rules()["bad_year"],
        "bad_set": _is_null_or("occupation_set", invalid_set),
        "bad_status": ~status.isin(*domain.REFRESH_STATUSES),
        "status_disagrees": (status == "success") != (F.col("error_count") == 0),
    }


def all_violations(rules: Rules) -> Column:
    """Return the comma-separated names of all violated rules, in order; null for a valid row."""
    names = F.concat_ws(
        ",", *(F.when(violated, name) for name, violated in rules.items())
    )
    return F.nullif(names, F.lit(""))


def first_violation(rules: Rules) -> Column:
    """Return the name of the first violated rule; null for a valid row."""
    return F.coalesce(*(F.when(violated, name) for name, violated in rules.items()))
