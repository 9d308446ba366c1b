"""Select landed API responses and parse them into series, data points and measures.

A *request* is identified by occupation, year range and request time. Each attempt lands a
*response*, possibly with duplicates. The *accepted response* (the ``answer`` column) is the
successful one with the lowest attempt number within the retry limit; ties go to the lowest id.

Decoding is the most expensive step. When only the latest accepted response is needed, it is
selected by status before decoding. When all are needed, decoding comes first so no body is shuffled.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagemill.domain import FACT_KEY, MEASURE_COLUMNS, MAX_ATTEMPTS, REQUEST_KEY
from wagemill.functions import bodies
from wagemill.functions.series import (
    MEASURE_SUFFIXES,
    parse_measure,
    parse_number,
    parse_year,
    series_ids,
)
from wagemill.functions.wages import has_any_measure
from wagemill.schemas import UNROUNDED


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while preventing predicate pushdown from evaluating them twice.

    Catalyst copies a projected expression into every filter that it pushes below the projection,
    but never pushes a filter below the generator that produces its input.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def with_success_flag(responses: DataFrame) -> DataFrame:
    """Add the ``succeeded`` flag without decoding the rest of the body."""
    return responses.withColumn("succeeded", bodies.has_succeeded(F.col("body")))


@cache
def _decoded_body_columns(point_fields: tuple[str, ...]) -> dict[str, Column]:
    envelope = F.col("_envelope")
    fields = {
        "status": bodies.extract_status(envelope),
        "messages": bodies.extract_messages(envelope),
        "series_count": bodies.count_series(envelope),
        "series": bodies.extract_series(envelope, point_fields),
    }
    columns = {name: F.when(F.col("readable"), value) for name, value in fields.items()}
    return {**columns, "succeeded": columns["status"].eqNullSafe(bodies.SUCCESS_STATUS)}


def with_decoded_body(
    rows: DataFrame, point_fields: tuple[str, ...] = ("year", "value")
) -> DataFrame:
    """Parse each ``body`` once and add its fields as columns.

    ``readable`` and ``succeeded`` are never null. ``status``, ``messages``, ``series_count`` and
    ``series`` are null unless the body is one complete JSON object. Only the columns that are
    used downstream are extracted.
    """
    body = F.col("body")
    return (
        with_columns_no_pushdown(rows, _envelope=bodies.parse_envelope(body))
        .withColumn("readable", bodies.is_valid_json_object(F.col("_envelope"), body))
        .withColumns(_decoded_body_columns(point_fields))
        .drop("_envelope")
    )


@cache
def _extract_figure(measure: str) -> Column:
    def keep_last_match(acc: Column, series: Column) -> Column:
        value = parse_number(F.get(series["data"], 0)["value"])
        matches_measure = series["seriesID"].endswith(MEASURE_SUFFIXES[measure])
        return F.coalesce(F.when(matches_measure, value), acc)

    return F.aggregate("series", F.lit(None).cast(UNROUNDED), keep_last_match)


def with_figures(rows: DataFrame) -> DataFrame:
    """Decode each ``body`` and add its three unrounded measures, regardless of status.

    Only the first point of each series is read. For duplicate measures, the last numeric value is
    used. Years and codes inside the body are not validated.
    """
    decoded = with_decoded_body(rows, point_fields=("value",))
    return with_columns_no_pushdown(
        decoded, **{measure: _extract_figure(measure) for measure in MEASURE_COLUMNS}
    )


def archived_body() -> Column:
    """Return a decoded response's raw body for archiving, or null if it contains no series."""
    return F.when(F.col("series_count") > 0, F.col("body"))


def joined_messages() -> Column:
    """Concatenate the messages of a decoded body, or return null if there are none."""
    return F.when(F.array_size("messages") > 0, F.array_join("messages", "; "))


def is_candidate_response() -> Column:
    """Check whether a response is flagged ``succeeded`` and is within the retry limit."""
    return F.col("succeeded") & (F.col("attempt") <= MAX_ATTEMPTS)


def response_precedence() -> Column:
    """Build a sort key whose maximum is the latest request's accepted (or else failed) response."""
    return F.struct(
        "requested_at",
        is_candidate_response(),
        F.bitwise_not("attempt"),
        F.bitwise_not("response_id"),
    )


def filter_single_year(responses: DataFrame) -> DataFrame:
    """Keep responses to single-year requests and add that year as ``data_year``."""
    year_responses = responses.filter(F.col("start_year") == F.col("end_year"))
    return year_responses.withColumn("data_year", F.col("start_year"))


def get_latest_responses(
    responses: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return ``value_columns`` from the accepted response to each key's latest request.

    They are null if that request has no accepted response, with no fallback to older requests.
    Request and attempt are selected in one aggregation that is unaffected by duplicate rows.
    """
    response_struct = F.when(is_candidate_response(), F.struct(*value_columns)).alias(
        "answer"
    )
    candidates = responses.select(
        *keys, response_struct, response_precedence().alias("precedence")
    )
    latest = candidates.groupBy(*keys).agg(
        F.max_by("answer", "precedence").alias("answer")
    )
    return latest.select(*keys, "answer.*")


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Add each row's ``outcome`` (no_body, unreadable, succeeded or declined) and ``message``."""
    outcome = (
        F.when(F.isnull("body"), "no_body")
        .when(~F.col("readable"), "unreadable")
        .when(F.col("succeeded"), "succeeded")
        .otherwise("declined")
    )
    decoded = with_decoded_body(responses)
    return decoded.withColumns({"outcome": outcome, "message": joined_messages()})


def first_success(responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Return one row per request with its response count, accepted response and body to archive.

    Response ids are deduplicated separately so that the bodies are shuffled only once.
    """
    response_struct = F.struct(
        "attempt", "response_id", archived_body().alias("raw_api_response")
    )
    distinct_ids = responses.select(*REQUEST_KEY, "response_id").distinct()
    candidates = with_decoded_body(responses.filter(F.col("attempt") <= max_attempts))
    successful = candidates.filter("succeeded").select(
        *REQUEST_KEY, response_struct.alias("answer")
    )
    return (
        distinct_ids.unionByName(successful, allowMissingColumns=True)
        .groupBy(*REQUEST_KEY)
        .agg(F.count("response_id").alias("responses"), F.min("answer").alias("answer"))
        .select(
            *REQUEST_KEY,
            "responses",
            "answer.response_id",
            "answer.attempt",
            "answer.raw_api_response",
        )
    )


def flatten_series(responses: DataFrame) -> DataFrame:
    """Return one row per non-empty series in each successful response, with its first value."""
    successful = with_decoded_body(responses, point_fields=("value",)).filter(
        "succeeded"
    )
    return (
        successful.select(
            "response_id", F.posexplode_outer("series").alias("series_position", "s")
        )
        .filter(F.array_size("s.data") > 0)
        .select(
            "response_id",
            "series_position",
            F.col("s.seriesID").alias("series_id"),
            parse_measure(F.col("s.seriesID")).alias("measure"),
            F.get("s.data", 0)["value"].alias("raw_value"),
        )
        .distinct()
        .withColumn("parsed_value", parse_number(F.col("raw_value")))
    )


def explode_series_points(rows: DataFrame) -> DataFrame:
    """Explode the decoded ``series`` column into one row per data point."""
    passthrough_columns = [name for name in rows.columns if name != "series"]
    return (
        rows.select(
            *passthrough_columns,
            F.posexplode_outer("series").alias("series_position", "s"),
        )
        .withColumn("measure", parse_measure(F.col("s.seriesID")))
        .select("*", F.posexplode("s.data").alias("point_position", "point"))
        .select(
            *passthrough_columns,
            "series_position",
            "point_position",
            "measure",
            parse_year(F.col("point.year")).alias("point_year"),
            parse_number(F.col("point.value")).alias("parsed_value"),
        )
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse single-year responses into one record of unrounded measures per occupation and year."""
    latest = get_latest_responses(
        with_success_flag(filter_single_year(responses)), FACT_KEY, ["body"]
    )
    return with_figures(latest).select(
        *FACT_KEY, *MEASURE_COLUMNS, has_any_measure().alias("data_available")
    )


def range_history(responses: DataFrame) -> DataFrame:
    """Extract measures per occupation and year from all points of accepted multi-year responses.

    Each measure is selected independently, preferring the latest request, then the highest
    response id, then the last series, then its first numeric value for that year.
    """
    decoded = with_decoded_body(
        responses.filter(F.col("start_year") < F.col("end_year"))
    )
    points = explode_series_points(
        get_latest_responses(decoded, REQUEST_KEY, ["response_id", "series"])
    )
    in_range = F.col("point_year").between(F.col("start_year"), F.col("end_year"))
    valid_points = points.filter(in_range).dropna(subset=["measure", "parsed_value"])
    precedence = F.struct(
        "requested_at", "response_id", "series_position", -F.col("point_position")
    )
    return valid_points.groupBy(
        "occupation_code", F.col("point_year").alias("data_year")
    ).agg(
        *(
            F.max_by(
                "parsed_value", F.when(F.col("measure") == measure, precedence)
            ).alias(measure)
            for measure in MEASURE_COLUMNS
        )
    )


def available_years(
    responses: DataFrame, start_year: int = 2020, end_year: int = 2024
) -> DataFrame:
    """Return the years the source listed for each occupation's latest request for the given range.

    Discovery requests are not retried, so only first attempts are accepted. Values are ignored.
    ``years`` is null rather than empty when no years were listed.
    """
    range_responses = responses.filter(
        (F.col("start_year") == start_year) & (F.col("end_year") == end_year)
    )
    points = F.flatten(F.array_compact("series.data"))
    years = F.array_compact(
        F.transform(points, lambda point: parse_year(point["year"]))
    )
    decoded = with_decoded_body(range_responses, point_fields=("year",)).withColumns(
        {
            "years": F.sort_array(F.array_distinct(years)),
            "succeeded": F.col("succeeded") & (F.col("attempt") == 1),
        }
    )
    latest = get_latest_responses(decoded, ["occupation_code"], ["years"])
    return latest.withColumn("years", F.when(F.array_size("years") > 0, F.col("years")))


def inspect_occupations(
    catalog: DataFrame, responses: DataFrame, year: int = 2023
) -> DataFrame:
    """Preview one year's series ids, response and measures for each cataloged or requested code."""
    year_responses = filter_single_year(responses).filter(F.col("data_year") == year)
    latest = get_latest_responses(
        with_success_flag(year_responses), ["occupation_code"], ["body"]
    )
    names = catalog.select("occupation_code", "occupation_name")
    return with_figures(names.join(latest, "occupation_code", "full")).select(
        "occupation_code",
        F.coalesce("occupation_name", F.lit("Unknown")).alias("occupation_name"),
        F.concat_ws(", ", *series_ids(F.col("occupation_code")).values()).alias(
            "series_ids"
        ),
        F.col("status").alias("api_status"),
        joined_messages().alias("api_message"),
        *MEASURE_COLUMNS,
        F.when(F.col("succeeded"), has_any_measure()).alias("data_available"),
        F.col("body").alias("raw_api_response"),
    )
