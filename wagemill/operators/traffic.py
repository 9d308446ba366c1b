"""Usage and reliability metrics for the statistics service, derived from landed responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagemill.domain import REQUEST_KEY
from wagemill.folders import materialize
from wagemill.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    period_number,
    period_start,
    utc_date,
)
from wagemill.functions.messages import normalize_message
from wagemill.operators.responses import (
    is_candidate_response,
    with_decoded_body,
    with_success_flag,
)
from wagemill.operators.skew import time_slice


def daily_call_usage(responses: DataFrame) -> DataFrame:
    """Count requests, calls, request outcomes and repeated requests per UTC day.

    A request is a repeat if an earlier one for the same code and years was answered. To limit
    skew from pollers, requests are pre-aggregated by time slice before slices are compared.
    """
    requests = (
        with_success_flag(responses)
        .groupBy(*REQUEST_KEY)
        .agg(
            F.count_distinct("response_id").alias("calls"),
            F.bool_or(is_candidate_response()).alias("answered"),
            F.bool_or(F.col("succeeded") & (F.col("attempt") == 1)).alias("first_try"),
        )
        .withColumn("slice", time_slice("requested_at"))
    )
    query_key = ("occupation_code", "start_year", "end_year")
    answered_request_time = F.when(F.col("answered"), F.col("requested_at"))
    first_answered_in_slice = F.min(answered_request_time).over(
        Window.partitionBy(*query_key, "slice")
    )
    slice_counts = (
        requests.withColumn("repeat", F.col("requested_at") > first_answered_in_slice)
        .groupBy(*query_key, "slice", utc_date("requested_at").alias("request_date"))
        .agg(
            F.count("*").alias("requests"),
            F.sum("calls").alias("calls"),
            F.count_if("first_try").alias("first_try"),
            F.count_if("answered").alias("answered"),
            F.count_if("repeat").alias("repeats"),
        )
    )
    answered_slice = F.when(F.col("answered") > 0, F.col("slice"))
    already_answered = F.col("slice") > F.min(answered_slice).over(
        Window.partitionBy(*query_key)
    )
    repeat_count = F.when(already_answered, F.col("requests")).otherwise(
        F.col("repeats")
    )
    return (
        slice_counts.withColumn("asked_again", repeat_count)
        .groupBy("request_date")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("calls").alias("calls"),
            F.sum("first_try").alias("first_try"),
            F.sum(F.col("answered") - F.col("first_try")).alias("after_retry"),
            F.sum(F.col("requests") - F.col("answered")).alias("unanswered"),
            F.sum("asked_again").alias("asked_again"),
        )
    )


def source_messages(responses: DataFrame) -> DataFrame:
    """Count service messages and the affected responses and occupations by status and pattern."""
    response_columns = ("response_id", "occupation_code", "fetched_at", "status")
    messages = (
        with_decoded_body(responses)
        .select(
            *response_columns, F.posexplode_outer("messages").alias("entry", "text")
        )
        .dropna(subset="text")
        .select(*response_columns, "entry", normalize_message("text").alias("pattern"))
        .distinct()
    )
    return messages.groupBy("status", "pattern").agg(
        F.count("*").alias("messages"),
        F.count_distinct("response_id").alias("responses"),
        F.count_distinct("occupation_code").alias("occupations"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def source_outages(responses: DataFrame, min_responses: int = 5) -> DataFrame:
    """Find runs of consecutive UTC hours in which at least half of the responses failed.

    Response bodies are read once and materialized as counts per hour and code, which are reused
    to find both the outages and the affected occupations. The unpartitioned window processes only
    one row per outage hour.
    """
    hour = period_number("fetched_at", MICROS_PER_HOUR).alias("hour")
    calls = with_success_flag(responses).select(
        "response_id", "occupation_code", hour, "succeeded"
    )
    hourly_code_counts = materialize(
        calls.distinct()
        .groupBy("hour", "occupation_code")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(~F.col("succeeded")).alias("failures"),
        ),
        "hourly-calls",
    )
    totals = [
        F.sum("responses").alias("responses"),
        F.sum("failures").alias("failures"),
    ]
    is_outage = (F.col("responses") >= min_responses) & (
        F.col("failures") * 2 >= F.col("responses")
    )
    outage_id = F.col("hour") - F.row_number().over(Window.orderBy("hour"))
    outage_hours = hourly_code_counts.groupBy("hour").agg(*totals).filter(is_outage)
    affected_code = F.when(F.col("failures") > 0, F.col("occupation_code"))
    return (
        # Small enough to broadcast: two numeric columns and at most 8,784 rows per year.
        hourly_code_counts.join(
            F.broadcast(outage_hours.select("hour", outage_id.alias("outage"))), "hour"
        )
        .groupBy("outage")
        .agg(
            period_start(F.min("hour"), MICROS_PER_HOUR).alias("outage_start"),
            period_start(F.max("hour") + 1, MICROS_PER_HOUR).alias("outage_end"),
            *totals,
            F.count_distinct(affected_code).alias("occupations_hit"),
        )
        .drop("outage")
    )


def approx_distinct_occupations(
    calls: DataFrame, log2_registers: int = 14
) -> DataFrame:
    """Estimate the distinct codes fetched per UTC day, over the trailing week, and cumulatively.

    Each day is one HyperLogLog sketch (standard error 0.8% by default), and longer periods are
    unions of daily sketches. The windows therefore process one small row per calendar day.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("occupation_code"), log2_registers)
    daily_sketches = calls.groupBy(
        period_number("fetched_at", MICROS_PER_DAY).alias("day")
    ).agg(sketch.alias("codes"))

    def estimate_distinct(start_offset: int) -> Column:
        window = Window.orderBy("day").rangeBetween(start_offset, Window.currentRow)
        return F.hll_sketch_estimate(F.hll_union_agg("codes").over(window))

    return daily_sketches.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("fetch_date"),
        F.hll_sketch_estimate("codes").alias("day_codes"),
        estimate_distinct(-6).alias("week_codes"),
        estimate_distinct(Window.unboundedPreceding).alias("total_codes"),
    )


def approx_hot_occupations(calls: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every code with at least ``min_share`` of the input rows, and none below half of that.

    A single pass builds a frequent-items sketch with an error below a quarter of ``min_share``,
    so a threshold at three quarters meets both guarantees. No shuffle by code is needed.
    """
    top_k = round(2 / min_share)
    max_items_tracked = round(40 / min_share)
    top_codes = F.call_function(
        "approx_top_k", F.col("occupation_code"), F.lit(top_k), F.lit(max_items_tracked)
    )
    return (
        calls.agg(top_codes.alias("top"), F.count("*").alias("total_rows"))
        .select(
            F.inline("top").alias("occupation_code", "estimated_rows"), "total_rows"
        )
        .filter(F.col("estimated_rows") >= F.col("total_rows") * min_share * 0.75)
    )
