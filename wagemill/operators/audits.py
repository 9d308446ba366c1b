"""Data quality checks for key violations in incoming data and mismatches with the source."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemill.domain import CLASSIFICATION_COLUMNS, FACT_KEY, MEASURE_COLUMNS
from wagemill.functions.series import MEASURE_SUFFIXES, parse_year, series_ids
from wagemill.operators.responses import (
    with_columns_no_pushdown,
    get_latest_responses,
    filter_single_year,
    with_decoded_body,
    with_figures,
)
from wagemill.operators.skew import with_timeline_windows


def find_duplicate_keys(
    df: DataFrame, id_column: str, key_columns: list[str], value_columns: list[str]
) -> DataFrame:
    """Return keys shared by multiple records, with counts of records and distinct variants."""
    return (
        df.dropna(subset=key_columns)
        .groupBy(*key_columns, *value_columns)
        .agg(F.count_distinct(id_column).alias("records"))
        .groupBy(*key_columns)
        .agg(F.sum("records").alias("records"), F.count("*").alias("variants"))
        .filter(F.col("records") > 1)
    )


def unique_key_check(intake: DataFrame, staged: DataFrame) -> DataFrame:
    """Return catalogue codes and fact keys that appear in more than one incoming record."""
    duplicate_codes = find_duplicate_keys(
        intake,
        "line_id",
        ["occupation_code"],
        ["occupation_name", *CLASSIFICATION_COLUMNS],
    )
    duplicate_fact_keys = find_duplicate_keys(
        staged, "stage_id", list(FACT_KEY), list(MEASURE_COLUMNS)
    )
    return duplicate_fact_keys.select(
        F.lit("staged_wages").alias("table_name"), "*"
    ).unionByName(
        duplicate_codes.withColumn("table_name", F.lit("catalog_intake")),
        allowMissingColumns=True,
    )


def foreign_key_check(
    catalog: DataFrame, staged: DataFrame, responses: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return codes missing from the catalogue per incoming table, with first and last seen times.

    Records are aggregated per code before the join, so a hot key cannot skew it.
    """
    source_tables = {
        "staged_wages": staged.select("occupation_code", "stage_id", "staged_at"),
        "landed_responses": responses.select(
            "occupation_code", "response_id", "fetched_at"
        ),
        "catalog_changes": changes.select("occupation_code", "change_id", "changed_at"),
    }
    code_references = [
        df.toDF("occupation_code", "record", "seen").withColumn(
            "table_name", F.lit(name)
        )
        for name, df in source_tables.items()
    ]
    return (
        reduce(DataFrame.unionByName, code_references)
        .dropna(subset="occupation_code")
        .groupBy("table_name", "occupation_code")
        .agg(
            F.count_distinct("record").alias("records"),
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
        )
        .join(catalog, "occupation_code", "left_anti")
        .select("table_name", "occupation_code", "records", "first_seen", "last_seen")
    )


def response_mismatch_audit(responses: DataFrame) -> DataFrame:
    """Return successful responses whose series or years do not match the request."""
    series = F.coalesce("series", F.array())
    expected_ids = F.array(*series_ids(F.col("occupation_code")).values())
    successful = with_decoded_body(responses, point_fields=("year",)).filter(
        "succeeded"
    )
    with_matches = successful.withColumns(
        {"series": series, "expected": expected_ids}
    ).withColumns(
        {
            "matches": F.filter(
                "series.seriesID",
                lambda series_id: F.array_contains("expected", series_id),
            ),
            "points": F.flatten(F.array_compact("series.data")),
        }
    )
    match_count = F.array_size("matches")
    distinct_count = F.array_size(F.array_distinct("matches"))
    points_in_range = F.filter(
        "points",
        lambda point: parse_year(point["year"]).between(
            F.col("start_year"), F.col("end_year")
        ),
    )
    mismatch_counts = {
        "missing_series": len(MEASURE_SUFFIXES) - distinct_count,
        "repeated_series": match_count - distinct_count,
        "foreign_series": F.array_size("series") - match_count,
        "stray_points": F.array_size("points") - F.array_size(points_in_range),
    }
    return (
        with_columns_no_pushdown(with_matches, **mismatch_counts)
        .filter(F.greatest(*mismatch_counts) > 0)
        .select("response_id", "occupation_code", *mismatch_counts)
        .distinct()
    )


def archive_audit(facts: DataFrame) -> DataFrame:
    """Return stored measures that differ from the values in the fact's archived API response."""
    archived = facts.dropna(subset="raw_api_response").select(
        *FACT_KEY,
        F.col("raw_api_response").alias("body"),
        F.struct(*MEASURE_COLUMNS).alias("stored"),
    )
    comparisons = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.col(f"stored.{measure}").cast("decimal(20,2)").alias("stored_value"),
            F.round(measure, scale).cast("decimal(20,2)").alias("archived_value"),
        )
        for measure, scale in {
            "employment": 0,
            "median_wage": 2,
            "mean_wage": 2,
        }.items()
    ]
    return (
        with_figures(archived)
        .select(*FACT_KEY, F.inline(F.array(*comparisons)))
        .filter(~F.col("stored_value").eqNullSafe(F.col("archived_value")))
    )


def figure_revisions(responses: DataFrame) -> DataFrame:
    """Return every change in a measure from the value the source previously reported."""
    request_key = (*FACT_KEY, "requested_at")
    latest_responses = get_latest_responses(
        with_figures(filter_single_year(responses)), request_key, MEASURE_COLUMNS
    )
    measures = latest_responses.unpivot(
        list(request_key), list(MEASURE_COLUMNS), "measure", "figure"
    ).dropna()
    return (
        with_timeline_windows(
            measures, (*FACT_KEY, "measure"), "requested_at", ["requested_at", "figure"]
        )
        .filter(F.col("figure") != F.col("previous.figure"))
        .select(
            *FACT_KEY,
            "measure",
            "requested_at",
            F.col("previous.requested_at").alias("previous_requested_at"),
            F.col("previous.figure").alias("old_value"),
            F.col("figure").alias("new_value"),
        )
    )
