"""The yearly load: check guards, select occupations and responses, derive, validate, upsert, log.

A batch gives exactly the same result as running its loads sequentially, but shares the expensive
work. A load's records depend only on the catalogue and the responses, so all are built in one pass
over the responses. The guards (skip conditions) are then evaluated in order, and the facts are
written once, with later loads' records overriding earlier ones. The elapsed time is allocated to
the executed loads according to the number of occupations each requested.

A forced load replaces stored measures even where its fetch failed, and so can set them to null.
Use ``refresh_impact_preview`` beforehand to see which facts would be affected.
"""

import logging
import time
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wagemill.domain import DEFAULT_OCCUPATION_SET, DEFAULT_YEAR, FACT_KEY
from wagemill.functions.messages import format_error_message
from wagemill.operators.loads import (
    Load,
    compute_load_deltas,
    build_load_records,
    count_load_records,
    select_responses_by_period,
    with_raw_responses,
)
from wagemill.operators.queue import parse_arguments
from wagemill.operators.requests import Sweep, plan_requests
from wagemill.operators.skew import keep_max_per_key
from wagemill.plans import refresh_log
from wagemill.plans.facts import MergeResult, upsert
from wagemill.schemas import RESPONSES_SCHEMA
from wagemill.session import cached, run_concurrently, create_small_df
from wagemill.sources.landing import read_responses_requested_at
from wagemill.sources.service import Fetcher
from wagemill.sources.store import Store

logger = logging.getLogger(__name__)


@dataclass
class LoadResult:
    """Outcome of one load. ``requested``, ``successful`` and ``errors`` are None if skipped."""

    load: Load
    status: str = "skipped"
    existing_count: int = 0
    requested: int | None = None
    successful: int | None = None
    errors: int | None = None
    error_details: str | None = None
    facts_after: int = 0
    duration_seconds: float = 0.0
    merge: MergeResult | None = None

    def record(self, requested: int, successful: int, errors: int) -> None:
        """Record the counts of an executed load and derive its status."""
        self.requested, self.successful, self.errors = requested, successful, errors
        self.status = "success" if not errors else "partial" if successful else "failed"

    def __str__(self) -> str:
        outcome = f"{self.load.year} {self.load.occupation_set}: {self.status}"
        if self.status == "skipped":
            return (
                f"{outcome}, the year already has {self.existing_count} available facts"
            )
        counts = f"{self.requested} requested, {self.successful} successful, {self.errors} errors"
        return f"{outcome}, {counts}, {self.duration_seconds:.1f} s"


class LoadBatch:
    """An ordered batch of loads to write to the store: call ``write_facts``, then ``write_log``.

    A batch interrupted before its log rows are written stays open in the journal. Its loads are
    then not skipped on a rerun, even though their year already has facts.
    """

    def __init__(
        self, store: Store, loads: Sequence[Load], run_time: datetime | None = None
    ):
        self._store = store
        self._run_time = run_time or datetime.now(UTC)
        self._started = time.monotonic()
        self._results = {
            load_number: LoadResult(load)
            for load_number, load in enumerate(loads, start=1)
        }
        self._executed: dict[int, LoadResult] = {}

        available_by_year = store.facts.groupBy("data_year").agg(
            F.count_if("data_available")
        )
        counts, self._trail = run_concurrently(
            store.spark,
            available_by_year.collect,
            lambda: refresh_log.AuditTrail(store),
        )
        self._available = Counter(dict(counts))

    def write_facts(self, responses: DataFrame) -> None:
        """Determine which loads run, quarantine their rejected records and upsert the rest."""
        deltas = {}
        if candidates := self.candidates():
            with (
                cached(
                    select_responses_by_period(responses, candidates)
                ) as selected_responses,
                cached(
                    build_load_records(
                        self._store.catalog, selected_responses, candidates
                    )
                ) as records,
            ):
                self._apply_guards(records)
                executed_records = records.filter(
                    F.col("load_number").isin(*self._executed)
                )
                deltas = self._write(executed_records, selected_responses)

        # The fact count after each load is the current count minus the inserts of later loads.
        fact_count = self._store.facts.count() - sum(
            delta.inserted for delta in deltas.values()
        )
        available_by_year = self._available.copy()
        for load_number, result in self._results.items():
            result.existing_count = available_by_year[result.load.year]
            if load_number in deltas:
                available_by_year[result.load.year] += deltas[load_number].gained
                fact_count += deltas[load_number].inserted
            result.facts_after = fact_count

    def write_log(self) -> list[LoadResult]:
        """Append one log row per executed load, and return the results of all loads in order."""
        elapsed = time.monotonic() - self._started
        cumulative_seconds = 0.0
        entries = []
        total_weight = sum(result.requested + 1 for result in self._executed.values())
        for result in self._executed.values():
            result.duration_seconds = elapsed * (result.requested + 1) / total_weight
            # Round the running total so that the logged whole seconds sum to the elapsed time.
            logged_seconds = round(cumulative_seconds)
            cumulative_seconds = cumulative_seconds + result.duration_seconds
            entries.append(
                self._log_entry(result, round(cumulative_seconds) - logged_seconds)
            )
        if entries:
            self._trail.finish(entries)
        for result in self._results.values():
            logger.info("Load of %s", result)
        return list(self._results.values())

    def candidates(self) -> dict[int, Load]:
        """Return the loads that may run. No responses are read for the others."""
        years_to_skip = {year for year, count in self._available.items() if count}
        candidates = {}
        for load_number, result in self._results.items():
            load = result.load
            if (
                load.force
                or load.year not in years_to_skip
                or load.scope in self._trail.unfinished
            ):
                candidates[load_number] = load
                years_to_skip.discard(load.year)
        return candidates

    def _apply_guards(self, records: DataFrame) -> None:
        """Evaluate loads in order, skipping those whose year has data unless forced or unfinished."""
        counts_by_load = {
            load_number: counts
            for load_number, *counts in count_load_records(records).collect()
        }
        years_with_data = {year for year, count in self._available.items() if count}
        unfinished_scopes = set(self._trail.unfinished)
        for load_number, result in self._results.items():
            load = result.load
            if (
                load.year in years_with_data
                and not load.force
                and load.scope not in unfinished_scopes
            ):
                continue
            result.record(*counts_by_load.get(load_number, (0, 0, 0)))
            self._executed[load_number] = result
            unfinished_scopes.discard(load.scope)
            if result.successful:
                years_with_data.add(load.year)
            elif load.year in years_with_data and not self._available_now(
                records, load.year
            ):
                years_with_data.remove(load.year)

    def _available_now(self, records: DataFrame, year: int) -> int:
        """Count the year's available facts after the loads executed so far."""
        executed_records = records.filter(F.col("load_number").isin(*self._executed))
        deltas = self._effects(executed_records, [year])
        return self._available[year] + sum(delta.gained for delta in deltas.values())

    def _effects(self, records: DataFrame, years: Collection[int]) -> dict[int, Row]:
        year_filter = F.col("data_year").isin(list(years))
        accepted_df = records.filter(year_filter & F.isnull("reasons"))
        deltas = compute_load_deltas(self._store.facts.filter(year_filter), accepted_df)
        return {delta.load_number: delta for delta in deltas.collect()}

    def _write(self, records: DataFrame, responses: DataFrame) -> dict[int, Row]:
        """Write the executed loads' records. The journal entry precedes any change to the facts."""
        executed_results = self._executed.values()
        years = {
            result.load.year
            for result in executed_results
            if result.requested > result.errors
        }
        rejected_df = records.filter(F.isnotnull("reasons"))
        quarantine_df = with_raw_responses(rejected_df, responses).drop("load_number")
        deltas, *_ = run_concurrently(
            self._store.spark,
            lambda: self._effects(records, years),
            lambda: self._trail.begin(
                [result.load.scope for result in executed_results], self._run_time
            ),
            lambda: self._note_errors(rejected_df),
            lambda: self._store.quarantine("loads", quarantine_df, self._run_time),
        )

        accepted_df = records.filter(F.isnull("reasons"))
        if len({result.load.year for result in executed_results}) < len(
            executed_results
        ):
            accepted_df = keep_max_per_key(accepted_df, FACT_KEY, "load_number")
        upserts = with_raw_responses(accepted_df, responses).withColumn(
            "updated_date", F.lit(self._run_time)
        )
        merge_result = upsert(self._store, upserts, self._run_time)
        for result in executed_results:
            result.merge = merge_result
        return deltas

    def _note_errors(self, rejected_df: DataFrame) -> None:
        """Collect error messages up to each log row's limit. All rejected records are quarantined."""
        error_counts = {
            load_number: result.errors for load_number, result in self._executed.items()
        }
        if not any(error_counts.values()):
            return
        load_number_column = F.col("load_number")
        max_messages = refresh_log.MAX_MESSAGES
        message = format_error_message("occupation_name", "reasons")
        messages = rejected_df.select(load_number_column, message.alias("message"))
        loads_over_limit = [
            load_number
            for load_number, count in error_counts.items()
            if count > max_messages
        ]
        selected_df = messages.filter(~load_number_column.isin(loads_over_limit))
        for load_number in loads_over_limit:
            load_messages = messages.filter(load_number_column == load_number)
            selected_df = selected_df.union(
                load_messages.orderBy(F.octet_length("message"), "message").limit(
                    max_messages
                )
            )
        message_rows = selected_df.collect()
        for load_number in error_counts:
            texts = [
                row.message for row in message_rows if row.load_number == load_number
            ]
            self._executed[load_number].error_details = refresh_log.error_details(texts)

    def _log_entry(
        self, result: LoadResult, duration_seconds: int
    ) -> refresh_log.LogEntry:
        return refresh_log.LogEntry(
            refresh_date=self._run_time,
            data_year=result.load.year,
            occupation_set=result.load.occupation_set,
            occupations_requested=result.requested,
            occupations_successful=result.successful,
            api_calls_made=result.requested,
            refresh_duration_seconds=duration_seconds,
            error_count=result.errors,
            error_details=result.error_details,
            refresh_status=result.status,
        )


def run_loads(
    store: Store,
    responses: DataFrame,
    loads: Sequence[Load],
    run_time: datetime | None = None,
) -> list[LoadResult]:
    """Run loads in order, with the changes from earlier loads visible to later ones."""
    batch = LoadBatch(store, loads, run_time)
    batch.write_facts(responses)
    return batch.write_log()


def refresh(
    store: Store,
    responses: DataFrame,
    year: int = DEFAULT_YEAR,
    occupation_set: str = DEFAULT_OCCUPATION_SET,
    force: bool = False,
    run_time: datetime | None = None,
) -> LoadResult:
    """Load one year for one occupation set. Unless forced, skip a year with any available fact."""
    return run_loads(store, responses, [Load(year, occupation_set, force)], run_time)[0]


def download(
    store: Store,
    fetcher: Fetcher,
    landing_path: str,
    load: Load,
    run_time: datetime | None = None,
    requested_at: datetime | None = None,
) -> LoadResult:
    """Fetch one year for one occupation set into ``landing_path`` and load the responses.

    The guard is checked first, so a skipped load plans no requests and makes no API calls. To
    resume an interrupted download without repeating its calls, pass the same ``requested_at``.
    """
    batch = LoadBatch(store, [load], run_time)
    responses = create_small_df(store.spark, [], RESPONSES_SCHEMA)
    if batch.candidates():
        requested_at = requested_at or datetime.now(UTC)
        request_spec = Sweep(load.occupation_set, load.year, load.year)
        fetcher.land(
            plan_requests(store.catalog, [request_spec]), landing_path, requested_at
        )
        responses = read_responses_requested_at(store, landing_path, requested_at)
    batch.write_facts(responses)
    return batch.write_log()[0]


def replay_queue(
    store: Store,
    responses: DataFrame,
    queue: DataFrame,
    run_time: datetime | None = None,
) -> dict[int, LoadResult | None]:
    """Run queued loads in submission order, each using the responses landed by its submission time.

    The queue is a short list of commands, so it is collected to the driver. The result is keyed
    by run id, with None for a run whose arguments are invalid.
    """
    runs = (
        parse_arguments(queue)
        .withColumn("micros", F.unix_micros("submitted_at"))
        .collect()
    )
    runs.sort(key=lambda run: (run.micros, run.run_id))
    epoch = datetime.fromtimestamp(0, UTC)
    loads = {
        run.run_id: Load(
            run.data_year,
            run.occupation_set,
            run.force_refresh,
            landed_by=epoch + timedelta(microseconds=run.micros),
        )
        for run in runs
        if run.valid
    }
    results = dict(
        zip(loads, run_loads(store, responses, list(loads.values()), run_time))
    )
    return {run.run_id: results.get(run.run_id) for run in runs}
