"""Test queries against hand-computed results, mostly for edge cases. All inputs are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from tests.building import (
    timestamp_at,
    body,
    make_catalog_change,
    make_fact,
    make_success_body,
    occupation,
    make_response,
    make_series,
    staged,
    write_tables,
)
from tests.comparing import values
from wagemill.queries import all_queries

RIGHT = "Right-skewed (high earners)"
EVEN = "Relatively symmetric"
ERROR_PREFIX = "Failed to insert data for"


def run(run_id, year=2024, requested=1, successful=1, **columns):
    counts = {"occupations_requested": requested, "occupations_successful": successful}
    return {
        "id": run_id,
        "data_year": year,
        "occupation_set": "core",
        **counts,
        **columns,
    }


def make_queued_run(run_id, year=None, occupation_set=None, force=None):
    arguments = {"year_arg": year, "set_arg": occupation_set, "force_arg": force}
    return {"run_id": run_id, "submitted_at": timestamp_at(), **arguments}


def calls(hour, num_failed, num_succeeded):
    payloads = [None] * num_failed + [body()] * num_succeeded
    return [
        make_response(f"c{i}", payload, fetched_at=timestamp_at(hours=hour))
        for i, payload in enumerate(payloads)
    ]


def catalog(codes):
    return [occupation(code) for code in codes]


# Query name -> (input tables, columns to compare, expected rows sorted with nulls first).
EXAMPLES = {
    "wage_growth": (
        {
            "wage_facts": [
                make_fact("a", 2020, 100, employment=0),
                make_fact("a", 2021, 110, employment=5),
                make_fact("a", 2023, 500),
                make_fact("b", 2020, 1, data_available=None),
                make_fact("b", 2021, 2),
            ]
        },
        "occupation_code data_year median_change median_growth employment_growth",
        [("a", 2021, 10, 0.1, None)],
    ),
    "occupation_history": (
        {
            "occupation_definitions": catalog("ab"),
            "wage_facts": [
                *(
                    make_fact("a", *year_wage)
                    for year_wage in [(2019, 0), (2020, 10), (2021, 80), (2023, 80)]
                ),
                make_fact("b", 2020, 7),
            ],
        },
        "occupation_code year_count first_year peak_year yearly_factor",
        [("a", 3, 2020, 2023, 2), ("b", 1, 2020, 2020, None)],
    ),
    "skew_transitions": (
        {
            "wage_facts": [
                *(make_fact(code, 2020, 100, mean_wage=115) for code in "abc"),
                make_fact("a", 2021, 100, mean_wage="115.01"),
                make_fact("b", 2021, 100, mean_wage=85),
                make_fact("c", 2021, 0, mean_wage=85),
            ]
        },
        "from_distribution to_distribution occupations share",
        [(EVEN, EVEN, 1, 0.5), (EVEN, RIGHT, 1, 0.5)],
    ),
    "chained_wage_index": (
        {
            "occupation_definitions": catalog("ab"),
            "wage_facts": [
                make_fact("a", 2020, 10, employment=3),
                make_fact("b", 2020, 20, employment=1),
                make_fact("a", 2021, 20),
                make_fact("b", 2021, 15),
                make_fact("a", 2022, 10, employment=1),
                make_fact("a", 2023, 20),
            ],
        },
        "data_year matched link wage_index",
        [(2021, 2, 1.5, 150), (2023, 1, 2, 300)],
    ),
    "pay_growth_sources": (
        {
            "wage_facts": [
                make_fact("a", 2020, employment=1, mean_wage=10),
                make_fact("b", 2021, employment=1, mean_wage=20),
                make_fact("c", 2021, employment=1, mean_wage=40),
                make_fact("b", 2022, employment=1, mean_wage=24),
                make_fact("c", 2022, employment=3, mean_wage=40),
            ]
        },
        "data_year matched wage_change raises shifts turnover",
        [(2021, 0, 20, 0, 0, 20), (2022, 2, 6, 2, 4, 0)],
    ),
    "fill_wage_gaps": (
        {
            "wage_facts": [
                make_fact("a", *year_wage)
                for year_wage in [(2020, 1), (2021, -5), (2022, "1.01")]
            ]
        },
        "data_year median_wage is_filled",
        [(2020, 1, False), (2021, 1.01, True), (2022, 1.01, False)],
    ),
    "unique_key_check": (
        {
            "catalog_intake": [
                occupation(code, line_id=line_id)
                for code, line_id in zip("aabb", (1, 1, 2, 3))
            ],
            "staged_wages": [
                staged("a", year, median)
                for year in (2024, None)
                for median in (None, None, 1)
            ],
        },
        "table_name occupation_code data_year records variants",
        [("catalog_intake", "b", None, 2, 1), ("staged_wages", "a", 2024, 3, 2)],
    ),
    "foreign_key_check": (
        {
            "occupation_definitions": [occupation("a", is_active=False)],
            "staged_wages": [staged("a", 1), staged(None, 1), *[staged("a ", 1)] * 2],
            "catalog_changes": [
                make_catalog_change("A"),
                make_catalog_change("A", changed_at=timestamp_at(days=1)),
            ],
        },
        "table_name occupation_code records last_seen",
        [
            ("catalog_changes", "A", 2, timestamp_at(days=1)),
            ("staged_wages", "a ", 1, timestamp_at()),
        ],
    ),
    "response_mismatch_audit": (
        {
            "landed_responses": [
                make_response(
                    "1",
                    body(
                        *[make_series(f"{1:019}01", "5")] * 2,
                        make_series("01", "5", year=1999),
                    ),
                ),
                make_response("2", body()),
                make_response("3", None),
            ]
        },
        "occupation_code missing_series repeated_series foreign_series stray_points",
        [("1", 2, 1, 1, 1), ("2", 3, 0, 0, 0)],
    ),
    "archive_audit": (
        {
            "wage_facts": [
                make_fact(
                    "a",
                    2024,
                    "1.01",
                    raw_api_response=make_success_body("2.5", "1.005"),
                ),
                make_fact("b", 2024, 4, raw_api_response="{"),
                make_fact("c", 2024, 4),
            ]
        },
        "occupation_code measure stored_value archived_value",
        [("a", "employment", None, 3), ("b", "median_wage", 4, None)],
    ),
    "year_freshness": (
        {
            "wage_facts": [
                make_fact("a", year, updated_date=timestamp_at())
                for year in (2023, 2024)
            ],
            "data_refresh_log": [
                run(1, refresh_date=timestamp_at(), refresh_status="success"),
                run(
                    2,
                    successful=0,
                    refresh_date=timestamp_at(),
                    refresh_status="failed",
                ),
                run(3, refresh_status="partial"),
                run(4, 2022),
            ],
        },
        "data_year available_facts runs last_run_status unlogged_writes",
        [
            (2022, 0, 1, None, False),
            (2023, 1, 0, None, True),
            (2024, 1, 3, "failed", False),
        ],
    ),
    "refresh_log_health": (
        {
            "data_refresh_log": [
                run(
                    1,
                    successful=0,
                    refresh_status="success",
                    refresh_duration_seconds=1,
                ),
                run(2, requested=3, error_count=2, refresh_duration_seconds=4),
                run(
                    3,
                    2024,
                    0,
                    0,
                    refresh_status="success",
                    refresh_date=timestamp_at(microseconds=-1),
                ),
            ]
        },
        "run_month runs empty_runs errors success_rate median_seconds",
        [(None, 2, 1, 2, 0.25, 2.5), (date(2025, 3, 1), 1, 0, 0, None, None)],
    ),
    "refresh_error_reasons": (
        {
            "data_refresh_log": [
                run(
                    1,
                    error_details=f"{ERROR_PREFIX} A; B : C : row 12; {ERROR_PREFIX} D : row 3",
                ),
                run(2, error_details="no mark"),
                run(3, error_details=""),
            ]
        },
        "reason messages runs",
        [("no mark", 1, 1), ("row #", 2, 1)],
    ),
    "daily_call_usage": (
        {
            "landed_responses": [
                *[make_response("a", None)] * 2,
                make_response("a", body(), attempt=2),
                make_response("b", body(), attempt=4),
                *(
                    make_response(code, body(), requested_at=timestamp_at(days=1))
                    for code in "ab"
                ),
            ]
        },
        "request_date requests calls first_try after_retry unanswered asked_again",
        [(date(2025, 4, 1), 2, 3, 0, 1, 1, 0), (date(2025, 4, 2), 2, 2, 2, 0, 0, 1)],
    ),
    "source_messages": (
        {
            "landed_responses": [
                *[make_response("a", body(message=["No 2024", "No 7", 5]))] * 2,
                make_response("b", '{"message": ["no 1"]}'),
            ]
        },
        "status pattern messages responses",
        [(None, "no #", 1, 1), ("REQUEST_SUCCEEDED", "No #", 2, 1)],
    ),
    "source_outages": (
        {
            "landed_responses": calls(0, 3, 3)
            + calls(1, 5, 0)
            + calls(2, 4, 0)
            + calls(3, 3, 2)
        },
        "outage_start outage_end responses failures occupations_hit",
        [
            (timestamp_at(), timestamp_at(hours=2), 11, 8, 5),
            (timestamp_at(hours=3), timestamp_at(hours=4), 5, 3, 3),
        ],
    ),
    "top_paid_by_function": (
        {
            "occupation_definitions": catalog("abcdefgh"),
            "wage_facts": [
                make_fact(code, 2024, median)
                for code, median in zip("abcdefgh", [9, 9, 8, 7, 6, 6, 5, None])
            ],
        },
        "occupation_code wage_rank",
        list(zip("abcdef", [1, 1, 3, 4, 5, 5])),
    ),
    "weighted_wage_percentiles": (
        {
            "wage_facts": [
                make_fact(str(median), 2024, median, employment=workers)
                for median, workers in enumerate([0, 1, 4, 5])
            ]
        },
        "workers p10 p25 p50 p75 p90",
        [(10, 1, 2, 2, 3, 3)],
    ),
    "wage_outliers": (
        {
            "occupation_definitions": catalog("abcde"),
            "wage_facts": [
                *(
                    make_fact(code, 2023, median)
                    for code, median in zip("abcde", [6, 9, 10, 11, "14.5"])
                ),
                *(
                    make_fact(code, 2024, median)
                    for code, median in zip("abc", [1, 1, 99])
                ),
            ],
        },
        "occupation_code data_year centre spread score",
        [("e", 2023, 10, 1, 4.5)],
    ),
    "catalog_history": (
        {
            "occupation_definitions": catalog("a"),
            "catalog_changes": [
                make_catalog_change("a"),
                *(
                    make_catalog_change(
                        "a", occupation_name=name, changed_at=timestamp_at(days=1)
                    )
                    for name in "XY"
                ),
                make_catalog_change("a", "delete", changed_at=timestamp_at(days=2)),
                *(
                    make_catalog_change(
                        "a", occupation_name="Z", changed_at=timestamp_at(days=n)
                    )
                    for n in (2, 3)
                ),
                make_catalog_change("unknown"),
            ],
        },
        "version occupation_name valid_from valid_to",
        [
            (1, "Name of a", None, timestamp_at(days=1)),
            (2, "Y", timestamp_at(days=1), timestamp_at(days=2)),
        ],
    ),
    "levels_as_of": (
        {
            "occupation_definitions": catalog("abc"),
            "wage_facts": [
                make_fact(code, 2024, median) for code, median in zip("abc", (1, 2, 3))
            ],
            "catalog_changes": [
                make_catalog_change("a", occupation_level="Other"),
                make_catalog_change(
                    "b", occupation_level="Other", changed_at=timestamp_at(days=30)
                ),
                make_catalog_change("c", "delete"),
            ],
        },
        "occupation_level occupation_count avg_median_wage",
        [("Management", 1, 2), ("Other", 1, 1)],
    ),
    "catalog_coverage": (
        {
            "occupation_definitions": [
                *catalog("abc"),
                occupation("d", is_active=None),
            ],
            "wage_facts": [
                make_fact("a", 2023),
                make_fact("b", 2023, data_available=None),
                make_fact("c", 2022),
            ],
        },
        "occupation_category occupations active up_to_date unavailable never_loaded stale",
        [(category, 4, 3, 1, 1, 1, 1) for category in ("ALL", "core")],
    ),
    "wage_rollup": (
        {
            "occupation_definitions": [
                occupation("a"),
                occupation("b", occupation_level=None),
            ],
            "wage_facts": [
                make_fact("a", 2024, 2, employment=3, mean_wage=10),
                make_fact("b", 2024, employment=1, mean_wage=30),
            ],
        },
        "occupation_level occupation_count avg_median_wage weighted_mean_wage",
        [(None, 1, None, 30)] * 4
        + [("ALL", 2, 2, 15)] * 4
        + [("Management", 1, 2, 10)] * 4,
    ),
    "year_coverage": (
        {
            "wage_facts": [
                make_fact("a", 1999),
                make_fact("a", 2026, 5, data_available=None),
            ]
        },
        "data_year record_count exists_flag is_latest",
        [(1999, 1, 1, True), *((year, 0, 0, False) for year in range(2010, 2027))],
    ),
    "occupations_by_wage": (
        {
            "occupation_definitions": catalog("abc"),
            "wage_facts": [
                make_fact("a", 2023),
                make_fact("b", 2023, "10.40", mean_wage=13),
                make_fact("c", 2024, 9, data_available=False),
            ],
        },
        "occupation_code median_hourly wage_ratio wage_distribution",
        [("a", None, None, None), ("b", 0.01, 1.25, RIGHT)],
    ),
    "levels_from_responses": (
        {
            "occupation_definitions": catalog("abc"),
            "landed_responses": [
                *(
                    make_response(code, make_success_body(1, median), 2023)
                    for code, median in zip("abc", (10, 20, None))
                ),
                make_response("a", make_success_body(median=10**8)),
                make_response("unknown", make_success_body(1)),
            ],
        },
        "data_year occupation_count total_employment avg_median_wage stddev_median_wage",
        [(2023, 3, 3, 15, 5)],
    ),
    "refresh_impact_preview": (
        {
            "occupation_definitions": [
                *catalog("abcde"),
                occupation("f", is_active=False),
            ],
            "wage_facts": [make_fact(code, 2024, 5) for code in "acde"],
            "landed_responses": [
                make_response(code, make_success_body(median=median))
                for code, median in zip("abcdef", [10**8, 5, None, "5.005", "5.004", 1])
            ],
        },
        "occupation_code effect",
        list(zip("abcde", ["refused", "insert", "loses_data", "revised", "unchanged"])),
    ),
    "screen_load_queue": (
        {
            "wage_facts": [make_fact("a", 2024)],
            "load_queue": [
                make_queued_run(1),
                make_queued_run(2, " 2024 ", "BOTH", "T"),
                make_queued_run(3, "2024", " core"),
                make_queued_run(4, "1900", force="t"),
            ],
        },
        "run_id occupation_set force_refresh record_count verdict",
        [
            (1, "core", False, 1, "skip"),
            (2, "both", True, 1, "run"),
            (3, None, False, 1, "invalid"),
            (4, "core", None, None, "invalid"),
        ],
    ),
    "quarantine_summary": (
        {
            "occupation_definitions": catalog("a"),
            "catalog_intake": [
                occupation("a", line_id=1, occupation_name=None),
                occupation(
                    "b", line_id=2, occupation_name=None, occupation_level="Boss"
                ),
                occupation("c", line_id=3, occupation_name=None),
                occupation("c", line_id=4),
            ],
        },
        "rule records only_reason",
        [("bad_level", 1, 0), ("bad_name", 3, 1), ("code_exists", 1, 0)],
    ),
    "sync_outside_store": (
        {
            "occupation_definitions": catalog("ab"),
            "wage_facts": [make_fact(code, 2024, 1) for code in "ab"],
            "staged_wages": [
                staged("a", 2024),
                staged("a", 2023, 3),
                staged("b", 2024, 2),
            ],
            "catalog_changes": [
                make_catalog_change("a", occupation_name="New"),
                make_catalog_change("b", "delete"),
            ],
        },
        "row_key data_year median_wage text_value",
        [
            ("a", None, None, "New"),
            ("a", 2023, 3, None),
            ("a", 2024, None, None),
            ("b", None, None, "Name of b"),
            ("b", 2024, 1, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the queries concurrently in separate sessions, since small queries are latency-bound."""

    def run_query(name, data_dir):
        tables, columns, _ = EXAMPLES[name]
        result_df = all_queries()[name](
            spark.newSession(), str(write_tables(data_dir, **tables))
        )
        return values(result_df, *columns.split())

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in EXAMPLES
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    def normalise_value(value):
        return round(float(value), 9) if isinstance(value, Decimal | float) else value

    assert [
        tuple(map(normalise_value, row)) for row in results[name].result()
    ] == EXAMPLES[name][2]
