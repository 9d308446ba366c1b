"""Load, maintain and report on a store of yearly employment and wages per occupation."""

import argparse
import json
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from wagemill import schemas
from wagemill.domain import DEFAULT_OCCUPATION_SET, DEFAULT_YEAR
from wagemill.folders import folder_exists
from wagemill.operators import reports
from wagemill.operators.integrity import store_integrity
from wagemill.operators.loads import Load
from wagemill.operators.requests import (
    Sweep,
    plan_gap_requests,
    plan_requests,
    with_payload,
)
from wagemill.operators.responses import (
    available_years,
    inspect_occupations,
    filter_single_year,
)
from wagemill.plans import catalog, loads, maintenance
from wagemill.plans.facts import load_missing_years, merge_staged
from wagemill.queries import all_queries
from wagemill.session import build_session
from wagemill.sources import exchange
from wagemill.sources.inputs import read_intake, read_table
from wagemill.sources.landing import read_landing
from wagemill.sources.service import Fetcher, HttpTransport
from wagemill.sources.store import Store
from wagemill.sources.views import publish_views, run_sql
from wagemill.streaming.ingest import FactRefreshJob
from wagemill.streaming.runner import read_file_stream

API_KEY_ENV_VAR = "WAGEMILL_API_KEY"


def _store(options: Namespace, create: bool = False) -> Store:
    spark = build_session()
    if not create and not folder_exists(spark, options.store):
        raise LookupError(
            f"there is no store in {options.store}; run setup or import first"
        )
    return Store.open(spark, options.store, options.database)


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=False)


def _filter_by_codes(rows: DataFrame, options: Namespace) -> DataFrame:
    return (
        rows.filter(rows["occupation_code"].isin(options.codes))
        if options.codes
        else rows
    )


def _load_external_store(options: Namespace) -> exchange.ExternalStore:
    return exchange.create_external_store(
        json.loads(Path(options.settings).read_text(encoding="utf-8"))
    )


def _get_external_table_names(options: Namespace) -> dict[str, str]:
    given = options.catalog_table, options.facts_table, options.log_table
    return {
        table.name: name for table, name in zip(exchange.EXCHANGE_TABLES, given) if name
    }


def _build_fetcher(options: Namespace) -> Fetcher:
    return Fetcher(
        HttpTransport(options.url, os.environ.get(API_KEY_ENV_VAR)), options.rate
    )


def _get_request_time(options: Namespace) -> datetime:
    requested_at = options.resume or datetime.now(UTC)
    print(f"If this run stops, go on with --resume {requested_at.isoformat()}")
    return requested_at


def setup(options: Namespace) -> None:
    """Create the store, or empty it, and load its catalogue."""
    store = _store(options, create=True)
    lines = options.lines and read_intake(store.spark, options.lines)
    stored = maintenance.initialise_store(store, lines, buckets=options.buckets)
    print(f"The store is set up with {stored} occupations.")


def check(options: Namespace) -> int:
    """Count the stored rows and those that break a rule; fail if a table or a key rule is lost."""
    store = _store(options)
    tables = maintenance.check_tables(store).collect()
    for name, present, rows, _ in tables:
        print(f"{name}: {rows} rows" if present else f"{name}: the table is missing")
    if not all(table.present for table in tables):
        return 1
    findings = sorted(store_integrity(store.catalog, store.facts, store.log).collect())
    for table, rule, _, checked, broken in findings:
        print(f"{table}: {rule} in {broken} of {checked} rows")
    return int(any(finding.required and finding.violations for finding in findings))


def fetch(options: Namespace) -> None:
    """Fetch a year or a range of years from the service, with the key in WAGEMILL_API_KEY."""
    sweep = Sweep(options.set, options.year, options.end_year or options.year)
    fetcher = _build_fetcher(options)
    store = _store(options)
    if options.gaps:
        requests = with_payload(plan_gap_requests(store.catalog, store.facts, sweep))
    else:
        load = Load(
            options.year, options.set, options.force or sweep.end_year > options.year
        )
        if not loads.LoadBatch(store, [load]).candidates():
            print(f"{options.year} is loaded already; add --force to fetch it again")
            return
        requests = plan_requests(store.catalog, [sweep])
    fetcher.land(requests, options.landing, _get_request_time(options))


def download(options: Namespace) -> None:
    """Fetch a year and load it, unless it is loaded already."""
    load = Load(options.year, options.set, options.force)
    fetcher = _build_fetcher(options)
    store = _store(options)
    print(
        loads.download(
            store,
            fetcher,
            options.landing,
            load,
            requested_at=_get_request_time(options),
        )
    )


def load(options: Namespace) -> None:
    """Load one or more years from landed responses."""
    asked = [Load(year, options.set, options.force) for year in options.year]
    store = _store(options)
    responses = read_landing(store.spark, options.responses, quarantine_in=store)
    for year in options.year if options.force else ():
        if filter_single_year(responses).filter(f"data_year = {year}").isEmpty():
            raise LookupError(
                f"nothing has landed for {year}; a forced load would blank the year"
            )
    for result in loads.run_loads(store, responses, asked):
        print(result)


def fill(options: Namespace) -> None:
    """Load the years that the store lacks from landed multi-year responses."""
    store = _store(options)
    load_missing_years(
        store, read_landing(store.spark, options.responses, quarantine_in=store)
    )


def follow(options: Namespace) -> None:
    """Bring the facts up to date with the responses that have newly landed in a folder."""
    store = _store(options)
    arrivals = read_file_stream(store.spark, options.landing, schemas.RESPONSES_SCHEMA)
    trigger = {"processingTime": options.every} if options.every else None
    progress = f"{store.location}/follow/{store.setup_id}"
    FactRefreshJob(store, progress).start(arrivals, trigger).awaitTermination()


def inspect(options: Namespace) -> None:
    """Show what a load would read for each occupation, and write nothing."""
    store = _store(options)
    responses = read_landing(store.spark, options.responses)
    chosen = (_filter_by_codes(rows, options) for rows in (store.catalog, responses))
    _write_or_show(inspect_occupations(*chosen, options.year), options)


def years(options: Namespace) -> None:
    """Show which years the source listed for each occupation, when asked for a range."""
    responses = read_landing(build_session(), options.responses)
    _write_or_show(
        available_years(_filter_by_codes(responses, options), *options.range), options
    )


def queue(options: Namespace) -> None:
    """Work off a queue of loads."""
    store = _store(options)
    responses = read_landing(store.spark, options.responses, quarantine_in=store)
    runs = read_table(store.spark, options.runs, schemas.LOAD_QUEUE_SCHEMA)
    for run_id, result in loads.replay_queue(store, responses, runs).items():
        print(f"run {run_id}: {result or 'invalid arguments'}")


def merge(options: Namespace) -> None:
    """Merge staged records and corrections into the facts."""
    store = _store(options)
    merge_staged(
        store, read_table(store.spark, options.records, schemas.STAGED_WAGES_SCHEMA)
    )


def extend(options: Namespace) -> None:
    """Add a list of occupations to the catalogue."""
    store = _store(options)
    lines = read_intake(store.spark, options.lines)
    catalog.extend_catalog(store, lines).groupBy("verdict").count().orderBy(
        "verdict"
    ).show()


def edit(options: Namespace) -> None:
    """Apply updates and deletes to the catalogue; deletes cascade to the facts."""
    store = _store(options)
    changes = read_table(store.spark, options.changes, schemas.CATALOG_CHANGES_SCHEMA)
    catalog.apply_catalog_changes(store, changes)


def purge(options: Namespace) -> None:
    """Delete facts and log rows that are past retention."""
    print(maintenance.purge_old_years(_store(options), options.as_of))


def export(options: Namespace) -> None:
    """Insert or update the three tables in the folder or database that a JSON file names."""
    store = _store(options)
    tables = store.catalog, store.facts, store.log
    exchange.export_tables(
        _load_external_store(options), *tables, _get_external_table_names(options)
    )


def import_(options: Namespace) -> None:
    """Fill an empty store from the folder or database named in a JSON settings file."""
    store = _store(options, create=True)
    tables = exchange.import_tables(
        store.spark, _load_external_store(options), _get_external_table_names(options)
    )
    maintenance.restore(store, *tables)


def recent(options: Namespace) -> None:
    """Show the most recently updated facts."""
    store = _store(options)
    _write_or_show(
        reports.recent_data(store.catalog, store.facts, options.rows), options
    )


def sql(options: Namespace) -> None:
    """Run SQL over the store's tables, views and table functions."""
    store = _store(options)
    publish_views(store)
    _write_or_show(run_sql(store, options.text, dict(options.bind)), options)


def query(options: Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    _write_or_show(
        all_queries()[options.name](build_session(), options.folder), options
    )


def queries(options: Namespace) -> None:
    """List the ready-made queries."""
    for name, function in all_queries().items():
        print(f"{name:28} {function.__doc__}")


def build_parser() -> argparse.ArgumentParser:
    """The command line: one subcommand per function above."""
    parser = argparse.ArgumentParser(prog="wagemill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *positional: str, shows: bool = False) -> Callable:
        sub = commands.add_parser(
            action.__name__.rstrip("_"), help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        for name in positional:
            sub.add_argument(name)
        if "store" in positional:
            sub.add_argument("--database", help="the store's name in Spark's catalog")
        if shows:
            sub.add_argument(
                "--rows", type=int, default=10, help="how many rows to show"
            )
            sub.add_argument(
                "--output", help="write all rows to this new Parquet folder instead"
            )
        return sub.add_argument

    option = command(setup, "store")
    option("--lines", help="intake lines; by default the standard occupations")
    option(
        "--buckets", type=int, help="parts of each year's facts; allow one per 500 MB"
    )
    command(check, "store")

    for action in (download, fetch):
        option = command(action, "store", "url", "landing")
        option("--year", type=int, default=DEFAULT_YEAR)
        option("--set", default=DEFAULT_OCCUPATION_SET)
        option(
            "--force", action="store_true", help="ask for a year that already has data"
        )
        option("--rate", type=float, default=2.0, help="calls per second")
        option(
            "--resume",
            type=datetime.fromisoformat,
            help="the time that a stopped run printed",
        )
        if action is fetch:
            option("--end-year", type=int)
            option(
                "--gaps",
                action="store_true",
                help="ask only for years that the store lacks",
            )

    option = command(load, "store", "responses")
    option("--year", type=int, nargs="+", default=[DEFAULT_YEAR])
    option("--set", default=DEFAULT_OCCUPATION_SET)
    option("--force", action="store_true", help="load a year that already has data")

    option = command(follow, "store", "landing")
    option("--every", help='keep running, and look this often, such as "5 minutes"')

    option = command(inspect, "store", "responses", shows=True)
    option("--year", type=int, default=2023)
    option("--codes", nargs="+")

    option = command(years, "responses", shows=True)
    option("--range", type=int, nargs=2, default=[2020, 2024], metavar=("START", "END"))
    option("--codes", nargs="+")

    command(fill, "store", "responses")
    command(queue, "store", "responses", "runs")
    command(merge, "store", "records")
    command(extend, "store", "lines")
    command(edit, "store", "changes")
    command(purge, "store")("--as-of", type=date.fromisoformat, help="by default today")
    for action in (export, import_):
        option = command(action, "store", "settings")
        for table in ("catalog", "facts", "log"):
            option(
                f"--{table}-table",
                help="its name in the outside store, if it has another",
            )
    command(recent, "store", shows=True)

    option = command(sql, "store", "text", shows=True)
    option("--bind", nargs=2, action="append", default=[], metavar=("NAME", "VALUE"))

    option = command(query, shows=True)
    option("name", choices=all_queries(), metavar="name")
    option("folder")
    command(queries)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    try:
        return options.action(options) or 0
    except (AnalysisException, LookupError, OSError, ValueError) as problem:
        parser.exit(2, f"wagemill: {problem}\n")
