"""Formatting and parsing of service and refresh log messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A log row's error details are a delimited list of "<prefix><name> : <reason>" messages.
MESSAGE_PREFIX = "Failed to insert data for "
REASON_SEPARATOR = " : "
MESSAGE_SEPARATOR = "; "


def format_error_message(name: Column | str, reason: Column | str) -> Column:
    """Format the log message for a rejected record."""
    return F.concat(F.lit(MESSAGE_PREFIX), name, F.lit(REASON_SEPARATOR), reason)


def split_errors(details: Column | str) -> Column:
    """Split error details into messages, only before a prefix as names may contain the separator."""
    return F.split(details, f"{MESSAGE_SEPARATOR}(?={MESSAGE_PREFIX})")


def extract_reason(message: Column | str) -> Column:
    """Return the text after the last reason separator, or the whole message if it has none."""
    return F.substring_index(message, REASON_SEPARATOR, -1)


def normalize_message(text: Column | str) -> Column:
    """Replace each run of digits with ``#`` so that messages of the same kind group together."""
    return F.regexp_replace(text, "[0-9]+", "#")
