"""Allowed values, keys and limits of the wage store."""

# Occupation classifications. A load's occupation set is one category, or "both" for either.
CATEGORIES = ("core", "extended")
OCCUPATION_SETS = (*CATEGORIES, "both")
LEVELS = (
    "Management",
    "Core SCM Professional",
    "SCM-Adjacent Analytical",
    "Operational/Support",
    "Other",
)
SCM_FUNCTIONS = (
    "Procurement & Sourcing",
    "Transportation & Logistics",
    "Supply Chain Planning",
    "Production Planning",
    "Supply Chain Analysis",
    "Process Optimization",
    "General Operations",
    "Other SCM Functions",
)

# Defaults for catalogue columns that are missing from the input schema.
CATALOG_DEFAULTS = {
    "occupation_level": "Other",
    "scm_function": "Other SCM Functions",
    "is_active": True,
}

# Statuses recorded in the refresh log.
REFRESH_STATUSES = ("success", "partial", "failed")

# Limits of the stored columns. The year range also bounds cardinality: a table has at most 255
# year partitions, and an occupation at most 255 facts.
FIRST_YEAR = 1901
LAST_YEAR = 2155
MAX_CODE_LENGTH = 10
MAX_NAME_LENGTH = 255
MAX_ERROR_DETAILS_BYTES = 65_535

# Default load arguments, and the maximum number of attempts per request.
DEFAULT_YEAR = 2024
DEFAULT_OCCUPATION_SET = "core"
MAX_ATTEMPTS = 3

# Label for a rolled-up column in a total row.
TOTAL_LABEL = "ALL"

MEASURE_COLUMNS = ("employment", "median_wage", "mean_wage")
DERIVED_FIELDS = ("median_hourly", "mean_hourly", "wage_ratio", "wage_distribution")
CLASSIFICATION_COLUMNS = ("occupation_category", "occupation_level", "scm_function")
FACT_KEY = ("occupation_code", "data_year")
REQUEST_KEY = ("occupation_code", "start_year", "end_year", "requested_at")

# Lineage of a fact's measures: when they were requested or staged, and their source response.
LINEAGE_COLUMNS = ("as_of", "attempt", "response_id")


def validate_occupation_set(name: str) -> str:
    """Return the lower-cased set name, or raise ``ValueError`` if there is no such set."""
    if not isinstance(name, str) or name.lower() not in OCCUPATION_SETS:
        raise ValueError(
            f"unknown occupation set {name!r}; use one of {OCCUPATION_SETS}"
        )
    return name.lower()


def get_categories(occupation_set: str) -> tuple[str, ...]:
    """Return the categories included in an occupation set."""
    return CATEGORIES if occupation_set == "both" else (occupation_set,)


def validate_year(year: int) -> int:
    """Return the year, or raise ``ValueError`` unless it is an integer in the supported range."""
    if not isinstance(year, int) or not FIRST_YEAR <= year <= LAST_YEAR:
        raise ValueError(
            f"year must be a whole number from {FIRST_YEAR} to {LAST_YEAR}: {year!r}"
        )
    return year
