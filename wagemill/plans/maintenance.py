"""Jobs that initialise a store, populate it from existing tables, check it and enforce retention."""

import logging
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame

from wagemill.folders import materialize
from wagemill.operators.catalog import validate_intake
from wagemill.operators.facts import to_stored_schema
from wagemill.operators.integrity import store_integrity
from wagemill.plans.catalog import write_intake_lines
from wagemill.schemas import BOOLEAN, LONG, TEXT, struct_of
from wagemill.session import run_concurrently, create_small_df
from wagemill.sources.standard_occupations import standard_occupations
from wagemill.sources.store import CATALOG, FACTS, JOURNAL, LOG, Store, Table
from wagemill.sources.views import publish_views

logger = logging.getLogger(__name__)

# Number of years to retain before the current one.
RETENTION_YEARS = 5


def initialise_store(
    store: Store,
    intake_df: DataFrame | None = None,
    run_time: datetime | None = None,
    buckets: int | None = None,
) -> int:
    """Reset the store, load its catalogue and publish its views. Returns the occupation count.

    ``intake_df`` defaults to the standard list of supply-chain occupations. It is read and
    validated before the reset, so unreadable input leaves the store unchanged.
    """
    run_time = run_time or datetime.now(UTC)
    intake_df = standard_occupations(store.spark) if intake_df is None else intake_df
    empty_catalog = create_small_df(store.spark, [], CATALOG.schema)
    validated_df = materialize(
        validate_intake(intake_df, empty_catalog, run_time), "intake"
    )
    store.reset(buckets)
    write_intake_lines(store, validated_df, run_time)
    publish_views(store)
    occupation_count = store.catalog.count()
    logger.info("Set up %s with %d occupations", store.location, occupation_count)
    return occupation_count


def populate_store(
    store: Store,
    catalog: DataFrame | None = None,
    facts: DataFrame | None = None,
    log: DataFrame | None = None,
) -> None:
    """Copy data that already satisfies the store's constraints into its empty tables.

    Derived fields and series ids are added to facts that lack them.
    """
    inputs = {
        CATALOG: catalog,
        FACTS: None if facts is None else to_stored_schema(facts),
        LOG: log,
    }
    provided_inputs = {table: df for table, df in inputs.items() if df is not None}
    if non_empty_tables := [
        table.name for table in provided_inputs if store.partitions(table)
    ]:
        raise ValueError(
            f"these tables already have rows: {', '.join(non_empty_tables)}"
        )
    run_concurrently(
        store.spark, *(partial(store.append, *item) for item in provided_inputs.items())
    )


def restore(store: Store, catalog: DataFrame, facts: DataFrame, log: DataFrame) -> None:
    """Populate an empty store from imported tables, raising if they violate a required constraint."""
    violations = (
        store_integrity(catalog, facts, log)
        .filter("required AND violations > 0")
        .collect()
    )
    if violations:
        violated_rules = sorted(
            f"{row.table_name} {row.rule} ({row.violations})" for row in violations
        )
        raise ValueError(
            f"the tables break the store's rules: {', '.join(violated_rules)}"
        )
    populate_store(store, catalog, facts, log)
    publish_views(store)


def check_tables(store: Store) -> DataFrame:
    """Report whether the catalogue, fact and log tables exist, along with their row counts.

    The ``verdict`` is ``failed`` if the catalogue is missing, ``warning`` if another table is
    missing, and ``ok`` otherwise. Nothing is created or repaired.
    """
    row_counts = {
        table.name: store.read(table).count() if store.has(table) else None
        for table in (CATALOG, FACTS, LOG)
    }
    missing_tables = [name for name, count in row_counts.items() if count is None]
    status = (
        "failed"
        if CATALOG.name in missing_tables
        else "warning" if missing_tables else "ok"
    )
    if missing_tables:
        logger.warning("Missing from %s: %s", store.location, ", ".join(missing_tables))
    rows = [
        (name, count is not None, count, status) for name, count in row_counts.items()
    ]
    schema = struct_of(table_name=TEXT, present=BOOLEAN, row_count=LONG, verdict=TEXT)
    return create_small_df(store.spark, rows, schema)


def purge_old_years(store: Store, as_of: date | None = None) -> str:
    """Delete facts and log rows whose data year is past retention, and return a summary message.

    Both tables are partitioned by data year, so no rows are read and no retained year is rewritten.
    """
    cutoff_year = (as_of or datetime.now(UTC).date()).year - RETENTION_YEARS

    def purge(*tables: Table) -> None:
        for table in tables:
            years = map(int, store.partitions(table))
            store.drop_partitions(table, [year for year in years if year < cutoff_year])

    # Purge the journal before the log: an entry without its log row looks like an interrupted load.
    run_concurrently(store.spark, partial(purge, FACTS), partial(purge, JOURNAL, LOG))
    return f"Cleaned data older than {cutoff_year}"
