"""Helpers for series ids, which identify one measure of one occupation, and their data points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagemill.schemas import UNROUNDED

# A series id is the national, all-industries prefix, the occupation's digits and a measure suffix.
SERIES_PREFIX = "OEUN0000000000000"
CODE_WIDTH = 6
MEASURE_SUFFIXES = {"employment": "01", "mean_wage": "04", "median_wage": "13"}

_DIGITS_PATTERN = r"\A[0-9]{1,14}\z"
_NUMBER_PATTERN = (
    r"\A *[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)
_YEAR_PATTERN = r"\A[0-9]{4}\z"


def series_ids(code: Column) -> dict[str, Column]:
    """Build an occupation's series id per measure, in request order, without truncating the code."""
    digits = F.replace(code, F.lit("-"))
    padding = F.repeat(F.lit("0"), CODE_WIDTH - F.length(digits))
    return {
        measure: F.concat(F.lit(SERIES_PREFIX), padding, digits, F.lit(suffix))
        for measure, suffix in MEASURE_SUFFIXES.items()
    }


def parse_measure(series_id: Column) -> Column:
    """Return the measure name for a series id's suffix; null for an unknown suffix."""
    return F.coalesce(
        *(
            F.when(series_id.endswith(suffix), name)
            for name, suffix in MEASURE_SUFFIXES.items()
        )
    )


def parse_number(text: Column) -> Column:
    """Parse a decimal to six places; null for suppression markers, other formats and 1e14 or more.

    Unless the text is plain digits, its magnitude is checked as a double first, because an exact
    cast of a value such as ``1e-999999999`` would compute the full power of ten.
    """
    magnitude = F.abs(text.cast("double"))
    number = F.when(magnitude < 1e-7, F.lit(0)).when(
        magnitude <= 1e14, text.try_cast(UNROUNDED)
    )
    integer = text.cast("long").cast(UNROUNDED)
    return F.when(text.rlike(_DIGITS_PATTERN), integer).when(
        text.rlike(_NUMBER_PATTERN), number
    )


def parse_year(text: Column) -> Column:
    """Parse a year of exactly four ASCII digits; null for anything else."""
    return F.when(text.rlike(_YEAR_PATTERN), text.cast("int"))
