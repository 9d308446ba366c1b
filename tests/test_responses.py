"""Test response parsing and selection. Malformed bodies are synthetic and corrupted on purpose."""

import json
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tests.building import (
    timestamp_at,
    body,
    make_success_body,
    frame,
    occupation,
    make_response,
    make_series,
)
from tests.comparing import records, values
from wagemill import schemas
from wagemill.functions.bodies import MAX_BODY_BYTES, has_succeeded, is_valid_json
from wagemill.functions.series import parse_number
from wagemill.operators import responses

BODY_SCHEMA = schemas.struct_of(body=schemas.TEXT)
SUCCESS_BODY = '{"status":"REQUEST_SUCCEEDED"}'
THROTTLED_BODY = '{"status":"REQUEST_THROTTLED"}'


def evaluate_expression(spark, expression, texts):
    df = frame(spark, BODY_SCHEMA, *({"body": text} for text in texts))
    return dict(df.select("body", expression(F.col("body"))).collect())


def test_success_requires_single_json_object_with_exact_status(spark, make):
    outcomes = {
        SUCCESS_BODY: "succeeded",
        f" \n{SUCCESS_BODY}\t": "succeeded",
        '{"status":"REQUEST_\\u0053UCCEEDED"}': "succeeded",
        '{"status":"x","note":{"a":1,"a":2},"status":"REQUEST_SUCCEEDED"}': "succeeded",
        '{"status":"REQUEST_SUCCEEDED","Results":7,"message":{}}': "succeeded",
        THROTTLED_BODY: "declined",
        "{}": "declined",
        '{"status":"REQUEST_SUCCEEDED","status":5}': "declined",
        '{"Status":"REQUEST_SUCCEEDED"}': "declined",
        '{"status":"REQUEST_SUCCEEDED "}': "declined",
        '{"status":["REQUEST_SUCCEEDED"]}': "declined",
        f'{{"inner":{SUCCESS_BODY}}}': "declined",
        None: "no_body",
        "": "unreadable",
        "null": "unreadable",
        SUCCESS_BODY[:-1]: "unreadable",
        SUCCESS_BODY + SUCCESS_BODY: "unreadable",
        f"{SUCCESS_BODY},{SUCCESS_BODY}": "unreadable",
        f"{SUCCESS_BODY},0] rest": "unreadable",
        f"[{SUCCESS_BODY}]": "unreadable",
        SUCCESS_BODY.replace('"', "'"): "unreadable",
        '{"status":"REQUEST_SUCCEEDED",}': "unreadable",
        '{"status":"REQUEST_SUCCEEDED","x":NaN}': "unreadable",
        '{"status":"REQUEST_SUCCEEDED","value":012}': "unreadable",
        '{"status":"REQUEST_SUCCEEDED","x":"\\q"}': "unreadable",
        '{"status":"REQUEST_SUCCEEDED","x":"raw\ttab"}': "unreadable",
    }
    df = make.responses(*(make_response("a", text) for text in outcomes))
    decoded = responses.response_outcomes(df)
    assert dict(decoded.select("body", "outcome").collect()) == outcomes
    success_flags = evaluate_expression(spark, has_succeeded, outcomes)
    assert success_flags == {
        text: outcome == "succeeded" for text, outcome in outcomes.items()
    }


def test_fuzzed_body_outcomes_match_strict_json_parser(make):
    rng = random.Random(6)
    valid = body(make_series("01", 5, "6"), message=["a"], note={"b": [1.5]})
    tokens = ["", "", *'{}[]",:\\ \t0.-e', "null", '"status":', '"value":1']
    positions = [rng.randrange(len(valid) + 1) for _ in range(3000)]
    texts = [
        valid[:p] + rng.choice(tokens) + valid[p + rng.randrange(3) :]
        for p in positions
    ]
    decoded = responses.with_decoded_body(
        make.responses(*(make_response("a", text) for text in texts))
    )
    for row in decoded.withColumn("quick", has_succeeded(F.col("body"))).collect():
        try:
            succeeded, readable = (
                json.loads(row.body).get("status") == "REQUEST_SUCCEEDED",
                True,
            )
        except ValueError:
            succeeded, readable = False, False
        assert (row.readable, row.succeeded, row.quick) == (
            readable,
            succeeded,
            succeeded,
        )


def test_any_single_json_value_is_valid_json(spark):
    valid = ["null", "5", '"a"', "[]", " {} ", '{"a":1,"a":2}']
    invalid = [None, "", " ", "1,2", "1 2", "{}}", "[1,]", "nul", "<p>"]
    expected = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    assert evaluate_expression(spark, is_valid_json, expected) == expected


def test_parse_number_accepts_only_decimals_below_1e14(spark):
    valid = {
        " 12 ": "12",
        "+7": "7",
        "-5": "-5",
        "1e3": "1000",
        "-0.0000005": "-0.000001",
        "0.00000049": "0",
        "0" * 50 + "1": "1",
        "0e99": "0",
        "1e-2147483647": "0",
        "99999999999999.9999994": "99999999999999.999999",
    }
    invalid = [
        None,
        "",
        "-",
        "*",
        "1,234",
        "12f",
        "NaN",
        "Inf",
        "0x2B",
        "12\n",
        "\t1",
        "١٢",
        "1e",
    ]
    too_large = ["99999999999999.9999995", "100000000000000", "1e99999999999"]
    expected = {text: Decimal(number) for text, number in valid.items()}
    expected |= dict.fromkeys(invalid + too_large)
    assert evaluate_expression(spark, parse_number, expected) == expected


def test_unquoted_numbers_keep_precision_and_unsupported_types_are_null(make):
    literals = [
        "1.50",
        "1E3",
        "12345678901.1234565",
        "true",
        '{"value":1}',
        '"\\"value\\":1"',
    ]
    series = ",".join(
        f'{{"seriesID":101,"data":[{{"value" : {value}}}]}}' for value in literals
    )
    text = body().replace("[]", f"[{series}]")
    df = responses.flatten_series(make.responses(make_response("a", text))).orderBy(
        "series_position"
    )
    assert df.select("series_id", "raw_value", "parsed_value").collect() == [
        (None, "1.50", Decimal("1.5")),
        (None, "1E3", 1000),
        (None, "12345678901.1234565", Decimal("12345678901.123457")),
        (None, None, None),
        (None, None, None),
        (None, '"value":1', None),
    ]


def test_measures_use_first_data_point_of_last_numeric_series(make):
    df = make.responses(
        make_response("first point", body(make_series("04", "-", "5"))),
        make_response(
            "repeated",
            body(
                make_series("04", "1"), make_series("04", "2"), make_series("04", "-")
            ),
        ),
        make_response("other measure", body(make_series("99", "1"))),
        make_response(
            "malformed",
            body(5, {"data": "x"}, make_series("13", "3"), {"seriesID": "01"}),
        ),
        make_response("employment", make_success_body(employment=0)),
    )
    assert values(responses.parse_responses(df).drop("data_year")) == [
        ("employment", 0, None, None, True),
        ("first point", None, None, None, False),
        ("malformed", None, 3, None, True),
        ("other measure", None, None, None, False),
        ("repeated", None, None, 2, True),
    ]


def test_selects_first_success_within_three_attempts(make):
    second_attempt = make_response("retried", make_success_body(median=2), attempt=2)
    no_values = make_response("no values", body(make_series("01")))
    df = make.responses(
        make_response("retried", None),
        second_attempt,
        second_attempt,
        make_response("retried", make_success_body(median=9), attempt=2),
        make_response("retried", make_success_body(median=3), attempt=3),
        *(
            make_response("too late", THROTTLED_BODY, attempt=attempt)
            for attempt in (1, 2, 3)
        ),
        make_response("too late", make_success_body(median=4), attempt=4),
        make_response("no series", SUCCESS_BODY),
        make_response("no series", make_success_body(median=5), attempt=2),
        no_values,
    )
    result = responses.first_success(df)
    assert values(
        result, "occupation_code", "responses", "attempt", "raw_api_response"
    ) == [
        ("no series", 2, 1, None),
        ("no values", 1, 1, no_values["body"]),
        ("retried", 4, 2, second_attempt["body"]),
        ("too late", 4, None, None),
    ]


def test_failed_latest_request_supersedes_earlier_success(make):
    df = make.responses(
        make_response("a", make_success_body(1)),
        make_response("a", THROTTLED_BODY, requested_at=timestamp_at(days=1)),
    )
    assert values(responses.parse_responses(df)) == [
        ("a", 2024, None, None, None, False)
    ]


def test_available_years_ignores_values_and_retries(make):
    text = body(
        make_series("01", "5", year=2023),
        make_series("99", "-", year=2021),
        {"data": "none"},
    )
    df = make.responses(
        make_response("listed", text, 2020, end_year=2024),
        make_response("empty", body(make_series("01")), 2020, end_year=2024),
        make_response("retried", text, 2020, end_year=2024, attempt=2),
        make_response("other range", text, 2019, end_year=2024),
    )
    actual = dict(responses.available_years(df).collect())
    assert actual == {"listed": [2021, 2023], "empty": None, "retried": None}


def test_dry_run_includes_unknown_codes_and_codes_without_responses(make):
    text = body(message=["one", 2, "three"])
    catalog = make.catalog(occupation("13-1081"))
    df = make.responses(make_response("7-7", text))
    dry_run = responses.inspect_occupations(catalog, df, year=2024)
    known, unknown = records(dry_run.orderBy("occupation_code"))
    assert known["series_ids"].split(", ") == [
        "OEUN000000000000013108101",
        "OEUN000000000000013108104",
        "OEUN000000000000013108113",
    ]
    assert set(list(known.values())[3:]) == {None}
    assert unknown["occupation_name"] == "Unknown"
    assert unknown["api_message"] == "one; three"
    assert (unknown["data_available"], unknown["raw_api_response"]) == (False, text)


def test_both_parsers_enforce_the_same_size_limit(make):
    def parse_body_of_size(size):
        prefix = '{"status":"REQUEST_SUCCEEDED","note":"'
        padding = F.repeat(F.col("occupation_code"), size - len(prefix) - 2)
        df = make.responses(make_response("x", None)).repartition(1)
        df = df.withColumn("body", F.concat(F.lit(prefix), padding, F.lit('"}')))
        outcomes = responses.response_outcomes(df)
        return tuple(outcomes.select("outcome", has_succeeded(F.col("body"))).first())

    assert parse_body_of_size(MAX_BODY_BYTES) == ("succeeded", True)
    assert parse_body_of_size(MAX_BODY_BYTES + 10**6) == ("unreadable", False)
