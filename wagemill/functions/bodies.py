"""Strict parsing of JSON response bodies from the statistics service.

A body may be HTML, be truncated or have trailing data, and any field may have the wrong type.
Bodies are therefore parsed to ``VARIANT``, where a failed cast nulls only the affected field.

Spark's JSON parsers stop at the end of the first value and ignore trailing data. To detect it,
a body is wrapped in an *envelope* ``[body, sentinel]``, where the sentinel is the body's hash:
the sentinel is parsed as the second element only if the body is exactly one JSON value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The status the service returns for a successful request.
SUCCESS_STATUS = "REQUEST_SUCCEEDED"

# The variant parser rejects strings longer than this, but the status parser does not. For
# consistency, both treat a longer body as invalid.
MAX_BODY_BYTES = 20_000_000

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Match an unquoted numeric year or value, and a string field holding a non-string value.
_UNQUOTED_NUMBER_PATTERN = (
    r'("(?:year|value)"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
)
_NON_STRING_FIELD_PATTERN = r'"(?:status|seriesID|year|value)"(?=\s*:(?!\s*"))'

# Matches a slight superset of the above, several times faster because it only starts at colons.
_NON_STRING_PRECHECK_PATTERN = r':(?!\s*")(?<=(?:status"|seriesID"|year"|value"|\s):)'


def _parse_with_sentinel(text: Column, sentinel: Column) -> Column:
    return F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )


def _within_size_limit(body: Column) -> Column:
    return F.zeroifnull(F.octet_length(body)) <= MAX_BODY_BYTES


def _sentinel_matches(envelope: Column, body: Column) -> Column:
    return _within_size_limit(body) & F.try_variant_get(
        envelope, "$[1]", "bigint"
    ).eqNullSafe(F.xxhash64(body))


def is_valid_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type; false for null."""
    return _sentinel_matches(_parse_with_sentinel(text, F.xxhash64(text)), text)


def has_succeeded(body: Column) -> Column:
    """Check whether the body is one complete JSON object with a success status; never null.

    Fields other than the status are only checked for syntax, which takes half the time of
    ``parse_envelope``. Prefer this when only the status is needed.
    """
    sentinel = F.xxhash64(body).cast("string")
    wrapped = F.concat(F.lit("["), body, F.lit(',{"status":"'), sentinel, F.lit('"}]'))
    statuses = F.from_json(
        wrapped, "array<struct<status: string>>", _STRICT_JSON_OPTIONS
    )["status"]
    return _within_size_limit(body) & statuses.eqNullSafe(
        F.array(F.lit(SUCCESS_STATUS), sentinel)
    )


def parse_envelope(body: Column) -> Column:
    """Parse a body into an envelope for the accessors below.

    A cast would coerce any value to a string, so the few bodies with non-string values in string
    fields are rewritten first. A numeric year or value is quoted to preserve its original digits.
    Any other non-string value is moved to an unused field and replaced with null.
    """
    quoted = F.regexp_replace(body, _UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    rewritten = F.regexp_replace(quoted, _NON_STRING_FIELD_PATTERN, '$0:null,"ignored"')
    text = F.when(body.rlike(_NON_STRING_PRECHECK_PATTERN), rewritten).otherwise(body)
    return _parse_with_sentinel(text, F.xxhash64(body))


def is_valid_json_object(envelope: Column, body: Column) -> Column:
    """Check whether the body is one complete JSON object; never null."""
    return _sentinel_matches(envelope, body) & F.ltrim(
        body, F.lit(" \t\r\n")
    ).startswith("{")


def extract_status(envelope: Column) -> Column:
    """Extract the body's ``status`` field."""
    return F.try_variant_get(envelope, "$[0].status", "string")


def extract_messages(envelope: Column) -> Column:
    """Extract the strings in the body's ``message`` array, in order; null if there is no array."""
    entries = F.try_variant_get(envelope, "$[0].message", "array<variant>")
    string_entries = F.filter(
        entries, lambda entry: F.schema_of_variant(entry) == "STRING"
    )
    return string_entries.cast("array<string>")


def count_series(envelope: Column) -> Column:
    """Count the series in the body, including malformed ones."""
    series = F.try_variant_get(envelope, "$[0].Results.series", "array<struct<>>")
    return F.coalesce(F.array_size(series), F.lit(0))


def extract_series(envelope: Column, point_fields: tuple[str, ...]) -> Column:
    """Extract the ``seriesID`` and ``data`` of each series, preserving array positions.

    ``data`` holds the ``point_fields`` of each data point, and is null if a series has no data array.
    """
    point_ddl = ", ".join(f"{name}: string" for name in point_fields)
    schema = f"array<struct<seriesID: string, data: array<struct<{point_ddl}>>>>"
    return F.try_variant_get(envelope, "$[0].Results.series", schema)
