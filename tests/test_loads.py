"""Tests for yearly loads, load batches, queue replay and restart recovery."""

import json
import time
from collections import Counter
from dataclasses import astuple

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.building import (
    RUN_TIME,
    timestamp_at,
    make_fact,
    make_success_body,
    frame,
    occupation,
    make_response,
    write_tables,
)
from tests.comparing import records, values
from tests.load_model import ReferenceStore, succeeded_document
from wagemill import schemas
from wagemill.domain import FACT_KEY, MEASURE_COLUMNS, MAX_ERROR_DETAILS_BYTES
from wagemill.operators.loads import (
    Load,
    build_load_records,
    select_responses_by_period,
)
from wagemill.operators.queue import parse_arguments
from wagemill.operators.requests import Sweep, plan_requests
from wagemill.plans.loads import LoadBatch, refresh, replay_queue, run_loads
from wagemill.plans.maintenance import populate_store, initialise_store
from wagemill.plans.refresh_log import LogEntry
from wagemill.queries import jobs
from wagemill.sources.inputs import InputTables
from wagemill.sources.standard_occupations import STANDARD_OCCUPATIONS
from wagemill.sources.store import QUARANTINE, TABLES, Store


@pytest.fixture
def small_store(make, store):
    rows = [
        occupation("a"),
        occupation("b"),
        occupation("x", occupation_category="extended"),
    ]
    populate_store(store, make.catalog(*rows))
    return store


@pytest.fixture(scope="module", params=["sample", "awkward"])
def tables(request, spark, data_dir, tmp_path_factory):
    if request.param == "sample":
        return InputTables(spark, str(data_dir / "sf0.01"))
    return InputTables(
        spark,
        write_tables(tmp_path_factory.mktemp("loads"), **generate_edge_case_tables(2)),
    )


def test_loads_standard_catalog_year_by_year(make, store):
    assert initialise_store(store) == 19
    codes = [code for code, *_ in STANDARD_OCCUPATIONS]
    body = make_success_body(10, 50, 60)
    responses_df = make.responses(
        *(make_response(code, body, y) for code in codes for y in (2023, 2024))
    )
    results = run_loads(store, responses_df, jobs.BACKFILL[:4])
    assert [
        (r.status, r.existing_count, r.successful, r.facts_after) for r in results
    ] == [
        ("success", 0, 14, 14),
        ("success", 0, 19, 33),
        ("success", 14, 14, 33),
        ("skipped", 14, None, 33),
    ]
    assert store.facts.select("id").distinct().count() == 33
    assert values(
        store.log, "id", "data_year", "api_calls_made", "bls_api_key_used"
    ) == [
        (1, 2024, 14, None),
        (2, 2023, 19, None),
        (3, 2024, 14, None),
    ]


def test_forced_load_preserves_ids_and_other_year_partitions(make, small_store):
    existing_facts = [
        make_fact(code, 2024, 5, id=n, created_date=timestamp_at())
        for n, code in enumerate("abx")
    ]
    populate_store(
        small_store, facts=make.facts(*existing_facts, make_fact("a", 2023, 4, id=9))
    )
    other_year_files = [
        path for path in small_store.facts.inputFiles() if "=2023" in path
    ]
    valid_response = make_response(
        "a", make_success_body(median="100.004", mean="115.004999")
    )
    overflow_response = make_response("x", make_success_body(median=10**8))

    result = refresh(
        small_store,
        make.responses(valid_response, overflow_response),
        2024,
        "BOTH",
        True,
        RUN_TIME,
    )

    assert str(result).startswith(
        "2024 both: partial, 3 requested, 1 successful, 1 errors"
    )
    a, b, x = records(
        small_store.facts.filter("data_year = 2024").orderBy("occupation_code")
    )
    assert (a["id"], a["created_date"], a["updated_date"]) == (
        0,
        timestamp_at(),
        RUN_TIME,
    )
    assert (a["median_wage"], a["mean_wage"], a["raw_api_response"]) == (
        100,
        115,
        valid_response["body"],
    )
    assert a["wage_distribution"].startswith("Right-skewed")
    assert (b["id"], b["median_wage"], b["median_hourly"]) == (1, None, None)
    assert b["data_available"] is False
    assert (x["median_wage"], x["updated_date"]) == (5, None)
    assert other_year_files and set(other_year_files) < set(
        small_store.facts.inputFiles()
    )
    ((reasons, record),) = values(small_store.read(QUARANTINE), "reasons", "record")
    assert (reasons, json.loads(record)["median_wage"]) == ("median_range", 10**8)
    assert values(small_store.log, "error_details") == [
        ("Failed to insert data for Name of x : median_range",)
    ]


def test_year_can_be_reloaded_after_its_measures_are_nulled(make, small_store):
    responses_df = make.responses(
        make_response("a", make_success_body(1)),
        make_response(
            "a", None, requested_at=timestamp_at(days=1), landed_at=timestamp_at(days=1)
        ),
        make_response("x", make_success_body(2), landed_at=timestamp_at(days=2)),
    )
    loads = [
        Load(landed_by=timestamp_at()),
        Load(force=True, landed_by=timestamp_at(days=1)),
        Load(occupation_set="extended"),
        Load(force=True),
        Load(),
    ]
    assert [
        (r.status, r.existing_count)
        for r in run_loads(small_store, responses_df, loads)
    ] == [
        ("success", 0),
        ("success", 1),
        ("success", 0),
        ("success", 1),
        ("skipped", 1),
    ]


def test_skipped_load_does_not_read_responses(make, small_store):
    populate_store(small_store, facts=make.facts(make_fact("x", 2024, 5)))
    fail_on_read_df = make.responses(make_response("a", "{}")).withColumn(
        "body", F.raise_error("was read")
    )
    result = refresh(small_store, fail_on_read_df)
    assert (result.status, result.existing_count, small_store.log.count()) == (
        "skipped",
        1,
        0,
    )


@pytest.mark.parametrize(
    "arguments", [(1900,), ("2024",), (2024, "all"), (2024, "core", "yes")]
)
def test_invalid_arguments_fail_before_any_write(make, store, arguments):
    with pytest.raises(ValueError):
        refresh(store, make.responses(), *arguments)
    assert not any(store.partitions(table) for table in TABLES)


@pytest.mark.parametrize(
    "flaw",
    [
        {"refresh_status": "pending"},
        {"occupation_set": "all"},
        {"api_calls_made": None},
    ],
)
def test_log_entry_rejects_invalid_fields(flaw):
    counts = {
        "occupations_requested": 14,
        "occupations_successful": 0,
        "api_calls_made": 0,
    }
    with pytest.raises(ValueError):
        LogEntry(RUN_TIME, 2024, **{"occupation_set": "core", **counts, **flaw})


def test_log_truncates_error_details_and_quarantine_keeps_all_rejects(make, store):
    codes = [str(number) for number in range(3000)]
    rows = [occupation(code, occupation_name="é" * (len(code) * 3)) for code in codes]
    populate_store(store, make.catalog(*rows))
    result = refresh(
        store,
        make.responses(
            *(make_response(code, make_success_body(10**10)) for code in codes)
        ),
    )
    *_, error_count, details, status = store.log.first()
    assert (error_count, status, result.successful) == (3000, "failed", 0)
    assert (
        MAX_ERROR_DETAILS_BYTES - 72 < len(details.encode()) <= MAX_ERROR_DETAILS_BYTES
    )
    assert all(
        message.endswith(" : employment_range") for message in details.split("; ")
    )
    assert (store.read(QUARANTINE).count(), store.facts.count()) == (3000, 0)


def test_interrupted_load_resumes_from_persisted_state(spark, make, small_store):
    responses_df = make.responses(
        make_response("a", make_success_body(1)),
        make_response("b", make_success_body(10**10)),
    )
    LoadBatch(small_store, [Load()]).write_facts(responses_df)
    assert (small_store.facts.count(), small_store.log.count()) == (1, 0)

    reopened = Store.open(
        spark.newSession(), small_store.location, f"{small_store.database}_again"
    )
    responses_df = frame(
        reopened.spark, schemas.RESPONSES_SCHEMA, *records(responses_df)
    )
    assert (
        refresh(reopened, responses_df, occupation_set="extended").status == "skipped"
    )
    assert [refresh(reopened, responses_df).status for _ in range(2)] == [
        "partial",
        "skipped",
    ]
    counts = [
        df.count() for df in (reopened.facts, reopened.log, reopened.read(QUARANTINE))
    ]
    assert counts == [1, 1, 1]


def test_backfill_matches_sequential_loads(spark, tables):
    model = ReferenceStore(records(tables.catalog), [], records(tables.responses))
    expected = [
        (load_number, *load.scope, *model.load(*astuple(load)), len(model.facts))
        for load_number, load in enumerate(jobs.BACKFILL, start=1)
    ]
    assert values(jobs.backfill_years(spark, tables.folder)) == expected


def test_queue_replay_matches_sequential_loads(spark, store, tables):
    model = ReferenceStore(
        *map(records, (tables.catalog, tables.facts, tables.responses))
    )
    expected, expected_log = [], []
    for run in records(parse_arguments(tables.queue).orderBy("submitted_at", "run_id")):
        scope = run["data_year"], run["occupation_set"]
        outcome = ("invalid", None, None, None, None)
        if run["valid"]:
            outcome = model.load(*scope, run["force_refresh"], run["submitted_at"])
        expected.append((run["run_id"], *outcome))
        if outcome[0] not in ("invalid", "skipped"):
            expected_log.append((len(expected_log) + 1, *scope, outcome[0]))

    assert values(jobs.replay_load_queue(spark, tables.folder)) == sorted(expected)
    populate_store(store, tables.catalog, tables.facts)
    replay_queue(store, tables.responses, tables.queue)
    assert (
        values(store.log, "id", "data_year", "occupation_set", "refresh_status")
        == expected_log
    )
    stored_facts = values(store.facts, *FACT_KEY, "data_available", *MEASURE_COLUMNS)
    assert {row[:2]: row[2:] for row in stored_facts} == model.facts
    assert store.facts.select("id").distinct().count() == len(model.facts)


def test_completed_load_of_both_sets_supersedes_interrupted_single_set_load(
    make, small_store
):
    responses_df = make.responses(make_response("a", make_success_body(median=50)))
    LoadBatch(small_store, [Load()]).write_facts(responses_df)
    refresh(small_store, responses_df, occupation_set="both", force=True)
    assert refresh(small_store, make.responses()).status == "skipped"
    assert values(small_store.facts.dropna(subset="median_wage"), "median_wage") == [
        (50,)
    ]


def test_logged_durations_sum_to_elapsed_time(make, small_store):
    start_time = time.monotonic()
    results = run_loads(small_store, make.responses(), [Load(force=True)] * 12)
    total_duration = sum(result.duration_seconds for result in results)
    assert 0 < total_duration <= time.monotonic() - start_time
    assert small_store.log.agg(F.sum("refresh_duration_seconds")).first()[0] == round(
        total_duration
    )


def test_response_body_is_parsed_once_across_loads(make):
    loads = dict(
        enumerate(
            Load(landed_by=cutoff)
            for cutoff in (None, None, timestamp_at(days=1), timestamp_at(days=2))
        )
    )
    responses_df = select_responses_by_period(
        make.responses(make_response("a", make_success_body(7))), loads
    )
    records_df = build_load_records(make.catalog(occupation("a")), responses_df, loads)
    assert responses_df.count() == 1 and "raw_api_response" not in records_df.columns
    assert values(records_df, "employment") == [(7,)] * 4


def test_downloads_match_sequential_api_calls_and_loads(spark, data_dir):
    tables = InputTables(spark, str(data_dir / "sf0.01"))
    model = ReferenceStore(records(tables.catalog), records(tables.facts), [])
    call_counts = Counter()
    recorded_responses = records(tables.replies.orderBy(F.desc("reply_id")))
    response_bodies = {
        (row["payload"], row["attempt"]): row["body"] for row in recorded_responses
    }
    executed_count = 0
    for load in jobs.DOWNLOADS:
        if not load.force and any(
            f[0] for (_, y), f in model.facts.items() if y == load.year
        ):
            continue
        executed_count += 1
        request_spec = Sweep(load.occupation_set, load.year, load.year)
        for request in plan_requests(tables.catalog, [request_spec]).collect():
            for attempt in (1, 2, 3):
                code = request.occupation_code
                body = response_bodies.get((request.payload, attempt))
                response = make_response(
                    code,
                    body,
                    attempt=attempt,
                    requested_at=timestamp_at(days=executed_count),
                )
                model.attempts[code, load.year, load.year].append(response)
                call_counts[code, load.year] += 1
                if succeeded_document(body):
                    break
        model.load(*astuple(load))

    columns = (*FACT_KEY, "data_available", *MEASURE_COLUMNS, "calls", "log_rows")
    actual = {
        row[:2]: row[2:]
        for row in values(jobs.download_years(spark, tables.folder), *columns)
    }
    assert actual == {
        key: (*fact, call_counts[key], executed_count)
        for key, fact in model.facts.items()
    }
    assert 0 < executed_count < len(jobs.DOWNLOADS)
