"""Synthetic input tables covering the edge cases that the data contracts allow.

Values are drawn from small pools of boundary cases, so ties, nulls, duplicates and overflows are
common. The malformed JSON strings are intentional.
"""

import json
import random

from tests.building import (
    RUN_TIME,
    timestamp_at,
    make_catalog_change,
    make_fact,
    occupation,
    make_response,
    staged,
)
from wagemill.domain import (
    CATEGORIES,
    SCM_FUNCTIONS,
    LEVELS,
    OCCUPATION_SETS,
    REFRESH_STATUSES,
)

CODES = [
    *(f"1{n}-00{n}5" for n in range(10)),
    "",
    "-",
    "7-1",
    "0123456789",
    'a"b\\',
    "é😀 ",
    "A",
    "a",
]
UNKNOWN_CODES = [None, "a ", "7–1", "01234567890"]
NAMES = ["Buyers", "BUYERS ", "", 'O\'Neil; "Co" : x', "😀" * 255, "two\nlines"]
YEARS = [1901, 2019, 2020, 2021, 2022, 2023]
COUNTS = [None, 0, -5, 1, 3, 1000, 2**31 - 1, -(2**31)]
WAGES = [
    None,
    0,
    -52052,
    "0.01",
    100,
    "999.99",
    1000,
    "9999.99",
    52052,
    84999,
    85000,
    100000,
    100000,
    115000,
    "115000.01",
    "99999999.99",
]
UNROUNDED_WAGES = [
    *WAGES,
    "0.004",
    "-0.005",
    "2147483647.499999",
    "2147483647.5",
    "-2147483648.5",
    "99999999.994999",
    "99999999.995",
    "9999.995",
    "10.399999",
]
RAW_VALUES = [
    *(str(value) for value in UNROUNDED_WAGES),
    "-",
    "",
    "*",
    "1,234",
    "NaN",
    "12f",
    "0x2B",
    " 12 ",
    "\t12",
    "12\n",
    "+7",
    "1e3",
    "2.5E-1",
    "1e14",
    "٣",
    41600,
    None,
    True,
    {"a": 1},
    ["5"],
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "5",
    "<html>",
    '{"status":"REQUEST_SUCCEEDED"',
    "{}",
    '{"status":5}',
    '{"status":"REQUEST_SUCCEEDED"} x',
    '{"status":"REQUEST_SUCCEEDED"}]',
    '[{"status":"REQUEST_SUCCEEDED"}]',
    "{'status':'REQUEST_SUCCEEDED'}",
    '{"status":"request_succeeded","message":["Wait 10 s",7,null,"Wait 2 s",""]}',
    '{"status":"REQUEST_SUCCEEDED","message":"no list","Results":{"series":{}}}',
    ' \n{"Status":"x","status" : "REQUEST_SUCCEEDED","Results":[1]} ',
]
ERROR_DETAILS = [
    None,
    "",
    "no mark 12",
    "Failed to insert data for a; b : x : code 7",
    "Failed to insert data for a : code 7; Failed to insert data for b : code 81",
]
TIMESTAMPS = [
    timestamp_at(),
    timestamp_at(microseconds=1),
    timestamp_at(seconds=59),
    timestamp_at(minutes=30),
    timestamp_at(minutes=60, microseconds=1),
    timestamp_at(hours=2),
    timestamp_at(hours=23, minutes=59),
    timestamp_at(days=1),
    timestamp_at(days=9),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random edge-case rows for the input tables, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_timestamp():
        return pick([None, RUN_TIME, *TIMESTAMPS[:3]])

    def random_attributes(*invalid):
        return {
            "occupation_name": pick(
                [*NAMES * 2, *invalid, *(["x" * 256] if invalid else [])]
            ),
            "occupation_category": pick([*CATEGORIES * 5, *invalid]),
            "occupation_level": pick([None, *LEVELS[:2] * 5, *invalid]),
            "scm_function": pick([None, *SCM_FUNCTIONS[:2] * 5, *invalid]),
            "is_active": pick([True, True, True, True, False, None]),
        }

    def random_point():
        point = {
            "year": pick(["2021", "2023", 2024, "1999", "23", None]),
            "value": pick(RAW_VALUES),
        }
        return pick([point] * 9 + [7])

    def random_series(code):
        points = [random_point() for _ in range(pick([0, 1, 1, 1, 3]))]
        prefix = "OEUN0000000000000" + code.replace("-", "").rjust(6, "0")
        series_id = pick(
            [prefix + suffix for suffix in ("01", "04", "13") * 3]
            + ["X13", "X99", 101, None]
        )
        series = {
            "seriesID": series_id,
            "data": pick([points] * 9 + ["n/a", {"value": "5"}, None]),
        }
        return pick([series] * 12 + [5, None, [series]])

    def random_response():
        code = pick([*CODES, *UNKNOWN_CODES[1:], *CODES[:1] * 8])
        results = {
            "series": [random_series(code) for _ in range(pick([0, 2, 3, 3, 5]))]
        }
        messages = pick([[], ["é 1"]])
        payload = {
            "Results": results,
            "status": "REQUEST_SUCCEEDED",
            "message": messages,
        }
        text = json.dumps(
            payload, indent=pick([None, 1]), separators=pick([None, (",", ":")])
        )
        start, end = pick(
            [(2024, 2024), (2023, 2023), (2023, 2023), (2020, 2024), (1800, 1800)]
        )
        return make_response(
            code,
            pick([text, pick(MALFORMED_BODIES)]),
            start,
            end_year=end,
            requested_at=pick(TIMESTAMPS if code == CODES[0] else TIMESTAMPS[-2:]),
            attempt=pick([1, 1, 2, 3, 4]),
            fetched_at=pick(TIMESTAMPS),
            landed_at=pick(TIMESTAMPS),
        )

    def shuffle_with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    facts = [
        make_fact(
            code,
            year,
            pick(WAGES),
            employment=pick(COUNTS),
            mean_wage=pick(WAGES),
            data_available=pick([True] * 5 * (year < 2024) + [False, None]),
            raw_api_response=pick([None, random_response()["body"]]),
            created_date=random_timestamp(),
            updated_date=random_timestamp(),
        )
        for code in CODES[:-1]
        for year in rng.sample([*YEARS, 2024, 2155], pick([1, 6, 7, 8]))
    ]
    refresh_log = [
        {
            "id": log_id,
            "refresh_date": pick(
                [
                    None,
                    timestamp_at(microseconds=-1),
                    timestamp_at(),
                    timestamp_at(days=40),
                ]
            ),
            "data_year": pick([1999, *YEARS[1:]]),
            "occupation_set": pick(OCCUPATION_SETS),
            "occupations_requested": pick([0, 0, 5, 2**31 - 1]),
            "occupations_successful": pick([0, 3]),
            "api_calls_made": 0,
            "refresh_duration_seconds": pick(COUNTS),
            "error_count": pick(COUNTS),
            "error_details": pick(ERROR_DETAILS),
            "refresh_status": pick([None, *REFRESH_STATUSES]),
        }
        for log_id in range(-5, 35)
    ]
    staged_rows = [
        staged(
            pick(CODES + UNKNOWN_CODES),
            pick([None, 1900, 2156, 2030, *YEARS * 2]),
            pick(UNROUNDED_WAGES),
            employment=pick(UNROUNDED_WAGES),
            mean_wage=pick([None, None, 100, pick(UNROUNDED_WAGES)]),
            raw_response=pick([None, None, None, pick(MALFORMED_BODIES)]),
            staged_at=pick(TIMESTAMPS[:3]),
        )
        for _ in range(400)
    ]
    intake_codes = [*CODES[:2], *UNKNOWN_CODES, "n1", "n2"]
    intake_rows = [
        occupation(pick(intake_codes), line_id=n, **random_attributes(None, "Core"))
        for n in range(60)
    ]
    changes = [
        make_catalog_change(
            pick(CODES[:8] + UNKNOWN_CODES[:2]),
            pick(["update"] * 40 + ["delete", "Delete", None]),
            changed_at=pick(TIMESTAMPS),
            **pick([{}, random_attributes(None, "Core")]),
        )
        for _ in range(200)
    ]
    queue = [
        {
            "run_id": run_id,
            "submitted_at": pick(TIMESTAMPS),
            "year_arg": pick(
                [None, None, "2024", "2023", " 2023 ", "2023\n", "1900", "２０２４", ""]
            ),
            "set_arg": pick([None, "Both", "both", "EXTENDED", "core", " core"]),
            "force_arg": pick([None, "T", "True", "F", "FALSE", "t"]),
        }
        for run_id in range(40)
    ]
    return {
        "occupation_definitions": [
            occupation(
                code,
                **random_attributes(),
                created_date=random_timestamp(),
                updated_date=random_timestamp(),
            )
            for code in CODES
        ],
        "wage_facts": facts,
        "data_refresh_log": refresh_log,
        "landed_responses": shuffle_with_duplicates(
            [random_response() for _ in range(900)]
        ),
        "staged_wages": shuffle_with_duplicates(staged_rows),
        "catalog_intake": shuffle_with_duplicates(intake_rows),
        "catalog_changes": shuffle_with_duplicates(changes),
        "load_queue": queue,
    }
