"""Tests for streaming jobs: micro-batch boundaries, late data, duplicates and crash recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.building import (
    timestamp_at,
    make_fact,
    make_success_body,
    frame,
    occupation,
    make_response,
    staged,
)
from tests.comparing import values
from wagemill import schemas
from wagemill.plans.facts import merge_staged
from wagemill.plans.maintenance import populate_store
from wagemill.sources.store import QUARANTINE
from wagemill.streaming.ingest import FactRefreshJob, LevelSummaryJob, SeriesPointsJob
from wagemill.streaming.monitors import (
    ExhaustedRequestsJob,
    FailureWindowsJob,
    FetchBurstsJob,
)
from wagemill.streaming.runner import BatchTable, ReportTable, read_file_stream, replay


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "stream")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends input rows, runs a job from its checkpoint and reads its output."""

    def append_and_run(job, *rows, schema=schemas.RESPONSES_SCHEMA):
        input_path = str(tmp_path / "inbox.parquet")
        frame(spark, schema, *rows).coalesce(1).write.mode("append").parquet(input_path)
        job.start(read_file_stream(spark, input_path, schema)).awaitTermination()
        return job.read(spark)

    return append_and_run


def test_points_are_stored_exactly_once_despite_crash_and_late_duplicates(
    spark, folder, deliver, monkeypatch
):
    job = SeriesPointsJob(folder)
    original_write = BatchTable.write
    valid = make_response("a", make_success_body(1))
    malformed = make_response("b", "{made up and cut off")

    def crash_after_writing(table, df, batch_id):
        original_write(table, df, batch_id)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(BatchTable, "write", crash_after_writing)
        deliver(job, valid, malformed)
    assert job.read(spark).count() == 1

    points_df = deliver(job, valid, malformed, make_response("c", make_success_body(2)))
    assert values(points_df, "occupation_code", "parsed_value") == [("a", 1), ("c", 2)]
    assert values(job.quarantine.read(spark), "body") == [(malformed["body"],)]


def test_duplicates_are_dropped_before_shuffle(spark, make, folder, tmp_path):
    input_path = str(tmp_path / "inbox.parquet")
    job = FetchBurstsJob(folder)
    make.responses(*[make_response("a", None)] * 5000).coalesce(1).write.parquet(
        input_path
    )
    query = job.start(read_file_stream(spark, input_path, schemas.RESPONSES_SCHEMA))
    query.awaitTermination()
    progress = query.recentProgress[0]
    assert progress.numInputRows == 5000
    assert progress.stateOperators[0].customMetrics["numDroppedDuplicateRows"] == 0
    assert values(job.read(spark, min_responses=1), "responses") == [(1,)]


def test_facts_are_updated_only_by_newer_valid_responses(make, store, folder, deliver):
    catalog_df = make.catalog(*map(occupation, "ab"), occupation("c", is_active=None))
    populate_store(store, catalog_df, make.facts(make_fact("a", 2024, 1, id=7)))
    merge_staged(
        store, make.staged(staged("b", 2024, 2080, staged_at=timestamp_at(days=1)))
    )
    job = FactRefreshJob(store, folder)
    latest_valid = make_response(
        "a", make_success_body(median=4160), requested_at=timestamp_at(days=1)
    )
    out_of_range = make_response(
        "a", make_success_body(median=10**9), requested_at=timestamp_at(days=2)
    )

    deliver(
        job,
        make_response(
            "a",
            make_success_body(median=9),
            requested_at=timestamp_at(days=1),
            attempt=2,
        ),
        out_of_range,
    )
    deliver(
        job,
        latest_valid,
        make_response("c", make_success_body(median=10**9)),
        make_response("c", make_success_body(1)),
    )
    facts_df = deliver(
        job,
        make_response("a", make_success_body(median=3)),
        make_response("a", None, requested_at=timestamp_at(days=3)),
        make_response("b", make_success_body(median=3)),
        out_of_range,
    )
    assert values(facts_df, "occupation_code", "median_hourly", "raw_api_response") == [
        ("a", 2, latest_valid["body"]),
        ("b", 1, None),
    ]
    assert facts_df.filter("occupation_code = 'a'").first().id == 7
    assert values(store.read(QUARANTINE), "reasons") == [("median_range",)]


def test_replay_writes_multiple_row_groups_for_parallel_decoding(
    spark, make, store, folder
):
    populate_store(store, make.catalog(occupation("a")))
    ids_df = spark.range(60_000, numPartitions=1).toDF("response_id")
    response_df = make.responses(make_response("a", make_success_body(median=5))).drop(
        "response_id"
    )
    history_df = ids_df.crossJoin(F.broadcast(response_df))
    facts_df = replay(
        history_df, "landed_at", FactRefreshJob(store, folder), deliveries=1
    )
    assert values(facts_df, "response_id", "median_wage") == [(0, 5)]
    files = Path(folder, "inbox.parquet").glob("*.parquet")
    assert sum(pq.read_metadata(file).num_row_groups for file in files) >= 3


def test_correction_retracts_previous_record_from_summary(make, folder, deliver):
    job = LevelSummaryJob(make.catalog(*map(occupation, "ab")), folder)
    columns = ("data_year", "occupation_count", "max_median_wage")
    rows = [
        staged("a", 2024, 9),
        staged("b", 2024, 5),
        staged("a", 2023, 1),
        staged("?", 2024, 99),
    ]
    summary_df = deliver(job, *rows, schema=schemas.STAGED_WAGES_SCHEMA)
    assert values(summary_df, *columns) == [(2023, 1, 1), (2024, 2, 9)]

    rows = [
        staged("a", 2024, 2),
        staged("a", 2023),
        staged("b", 2024, 50, staged_at=timestamp_at(days=-1)),
    ]
    assert values(
        deliver(job, *rows, schema=schemas.STAGED_WAGES_SCHEMA), *columns
    ) == [(2024, 2, 5)]


def test_unmatched_records_are_counted_once_occupation_is_in_catalog(
    make, folder, deliver
):
    def run_summary(codes, record):
        job = LevelSummaryJob(make.catalog(*map(occupation, codes)), folder)
        return values(
            deliver(job, record, schema=schemas.STAGED_WAGES_SCHEMA), "occupation_count"
        )

    assert run_summary("", staged("a", 2024, 1)) == []
    assert run_summary("ab", staged("b", 2024, 1)) == [(2,)]


def test_late_response_is_counted_in_its_event_time_windows(folder, deliver):
    job = FailureWindowsJob(folder)
    failed = make_response("a", None, landed_at=timestamp_at(hours=1))
    deliver(job, failed, make_response("a", None, fetched_at=timestamp_at(days=9)))
    windows_df = deliver(
        job,
        failed,
        make_response("b", make_success_body(1), landed_at=timestamp_at(days=10)),
    )
    assert values(windows_df)[:4] == [
        (timestamp_at(minutes=start), timestamp_at(minutes=start + 60), 2, 1, 1, 0.5)
        for start in (-45, -30, -15, 0)
    ]


def test_late_success_clears_exhausted_request(folder, deliver):
    job = ExhaustedRequestsJob(folder)
    first, second, third = (
        make_response("a", None, attempt=attempt) for attempt in (1, 2, 3)
    )
    assert deliver(
        job, first, third, make_response("a", make_success_body(1), attempt=4)
    ).isEmpty()
    assert values(deliver(job, first, second), "failures", "transport_failures") == [
        (3, 3)
    ]
    assert deliver(job, make_response("a", make_success_body(1), attempt=2)).isEmpty()


def test_late_response_merges_bursts_across_gaps_of_exactly_30_minutes(folder, deliver):
    def make_responses_at(*minutes):
        return [
            make_response("a", None, fetched_at=timestamp_at(minutes=minute))
            for minute in minutes
        ]

    job = FetchBurstsJob(folder)
    assert deliver(job, *make_responses_at(0, 10, 70, 75, 105.001)).isEmpty()
    assert values(deliver(job, *make_responses_at(40))) == [
        ("a", timestamp_at(), timestamp_at(minutes=75), 5)
    ]


def test_stale_and_unmatched_responses_do_not_rewrite_files(
    make, store, folder, deliver
):
    populate_store(store, make.catalog(occupation("a")))
    job = FactRefreshJob(store, folder)
    files = deliver(
        job, make_response("a", make_success_body(2), requested_at=timestamp_at(days=1))
    ).inputFiles()
    assert (
        deliver(
            job,
            make_response("a", make_success_body(1)),
            make_response("?", make_success_body(1)),
        ).inputFiles()
        == files
    )


def test_failed_batch_preserves_previous_report(spark, make, folder):
    report = ReportTable(folder, schemas.CATALOG_SCHEMA)
    df = make.catalog(*map(occupation, "ab"))
    report.write(df, 0)
    failing_expr = F.when(
        F.spark_partition_id() >= 0, F.raise_error("made-up failure").cast("string")
    )
    with pytest.raises(Exception, match="made-up failure"):
        report.write(df.repartition(2).withColumn("occupation_name", failing_expr), 1)
    assert values(report.read(spark)) == values(df)


def test_correction_rewrites_one_bucket_of_current_records(
    spark, make, folder, deliver
):
    codes = [*map(str, range(40))]
    job = LevelSummaryJob(make.catalog(*map(occupation, codes)), folder, buckets=4)
    deliver(
        job,
        *(staged(code, 2024, 1) for code in codes),
        schema=schemas.STAGED_WAGES_SCHEMA,
    )
    files_before = set(job.current.read(spark).inputFiles())
    summary_df = deliver(job, staged("7", 2024, 41), schema=schemas.STAGED_WAGES_SCHEMA)
    assert (
        len(files_before),
        len(files_before - set(job.current.read(spark).inputFiles())),
    ) == (4, 1)
    assert values(summary_df, "occupation_count", "avg_median_wage") == [(40, 2)]
