"""Queries that run a write job against a scratch store and read back the result."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.domain import DERIVED_FIELDS, FACT_KEY, MEASURE_COLUMNS
from wagemill.folders import make_folder, new_scratch_path
from wagemill.operators import integrity
from wagemill.operators.catalog import get_deleted_codes
from wagemill.operators.loads import Load
from wagemill.plans import catalog as catalog_jobs
from wagemill.plans import loads, maintenance
from wagemill.plans.facts import load_missing_years, merge_staged
from wagemill.queries.responses import create_replay_fetcher
from wagemill.schemas import INT, LONG, TEXT, struct_of
from wagemill.session import create_small_df
from wagemill.sources import exchange
from wagemill.sources.inputs import InputTables
from wagemill.sources.landing import read_landing
from wagemill.sources.store import CATALOG, FACTS, LOG, QUARANTINE, Store
from wagemill.sources.views import publish_views, run_sql

# Fixed dates keep the query results deterministic.
RUN_TIME = datetime(2025, 5, 6, tzinfo=UTC)
PURGE_DATE = date(2026, 1, 15)

DOWNLOADS = (
    Load(2024, "core"),
    Load(2023, "both"),
    Load(2024, "core", force=True),
    Load(2024, "extended"),
)
BACKFILL = (*DOWNLOADS, Load(2022, "both"))

# The summary has one row per level, so it is broadcast instead of shuffling by level.
ABOVE_LEVEL_AVERAGE_SQL = """
SELECT /*+ BROADCAST(peers) */
       occupation_code, occupation_name, own.occupation_level, own.data_year, median_wage,
       avg_median_wage, median_wage - avg_median_wage AS premium
FROM v_current_salary_data own
JOIN v_salary_summary_by_level peers ON own.occupation_level <=> peers.occupation_level
WHERE data_available AND occupation_category = :category AND median_wage > avg_median_wage
"""

_DATE_COLUMNS = ("created_date", "updated_date")
_CONTENT_COLUMNS = (
    *MEASURE_COLUMNS,
    "data_available",
    "raw_api_response",
    *_DATE_COLUMNS,
)
_OUTCOME_SCHEMA = struct_of(
    status=TEXT, existing_count=LONG, requested=LONG, successful=LONG, errors=LONG
)


def create_scratch_store(
    spark: SparkSession,
    catalog: DataFrame | None = None,
    facts: DataFrame | None = None,
    log: DataFrame | None = None,
) -> Store:
    """Create a store in the scratch folder, populated with copies of the given tables."""
    store = Store.open(spark, new_scratch_path(spark, "store"))
    maintenance.populate_store(store, catalog, facts, log)
    return store


def _create_populated_store(tables: InputTables) -> Store:
    return create_scratch_store(
        tables.spark, catalog=tables.catalog, facts=tables.facts, log=tables.log
    )


def _to_outcome_row(result: loads.LoadResult | None) -> tuple:
    if result is None:
        return "invalid", None, None, None, None
    return tuple(getattr(result, name) for name in _OUTCOME_SCHEMA.names)


def setup_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Initialise an empty store from the intake list and return its catalogue."""
    store = create_scratch_store(spark)
    maintenance.initialise_store(store, InputTables(spark, folder).intake, RUN_TIME)
    return store.catalog


def refresh_year(spark: SparkSession, folder: str) -> DataFrame:
    """Run a load with default arguments and return all stored facts."""
    tables = InputTables(spark, folder)
    store = _create_populated_store(tables)
    loads.refresh(store, tables.responses, run_time=RUN_TIME)
    return store.facts.select(
        *FACT_KEY, *MEASURE_COLUMNS, *DERIVED_FIELDS, "data_available", *_DATE_COLUMNS
    )


def force_refresh_year(spark: SparkSession, folder: str) -> DataFrame:
    """Force a reload of 2023 for both categories and return its facts with their merge actions."""
    tables = InputTables(spark, folder)
    store = _create_populated_store(tables)
    result = loads.refresh(
        store, tables.responses, 2023, "both", force=True, run_time=RUN_TIME
    )
    return store.facts.filter(F.col("data_year") == result.load.year).select(
        "occupation_code",
        "id",
        "data_year",
        *_CONTENT_COLUMNS,
        result.merge.action().alias("action"),
    )


def refresh_audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Force a reload of 2023 and return the refresh log, including the new row."""
    tables = InputTables(spark, folder)
    store = _create_populated_store(tables)
    loads.refresh(store, tables.responses, 2023, "both", force=True, run_time=RUN_TIME)
    return store.log.drop("bls_api_key_used")


def backfill_years(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a new store with five ordered loads and return the outcome of each."""
    tables = InputTables(spark, folder)
    store = create_scratch_store(spark, catalog=tables.catalog)
    results = loads.run_loads(store, tables.responses, BACKFILL, RUN_TIME)
    rows = [
        (load_number, *result.load.scope, *_to_outcome_row(result), result.facts_after)
        for load_number, result in enumerate(results, start=1)
    ]
    load_schema = struct_of(load_number=INT, data_year=INT, occupation_set=TEXT)
    return create_small_df(
        spark, rows, struct_of(*load_schema, *_OUTCOME_SCHEMA, facts_after=LONG)
    )


def download_years(spark: SparkSession, folder: str) -> DataFrame:
    """Run four downloads against recorded replies and return all facts with API call counts."""
    tables = InputTables(spark, folder)
    store = _create_populated_store(tables)
    fetcher = create_replay_fetcher(tables)
    make_folder(spark, landing_path := new_scratch_path(spark, "landing"))
    for index, load in enumerate(DOWNLOADS):
        requested_at = RUN_TIME + timedelta(seconds=index)
        loads.download(store, fetcher, landing_path, load, RUN_TIME, requested_at)
    attempts_df = read_landing(spark, landing_path).withColumnRenamed(
        "start_year", "data_year"
    )
    call_counts_df = attempts_df.groupBy(*FACT_KEY).agg(F.count("*").alias("calls"))
    return store.facts.join(call_counts_df, list(FACT_KEY), "left").select(
        *FACT_KEY,
        *MEASURE_COLUMNS,
        "data_available",
        "updated_date",
        F.zeroifnull("calls").alias("calls"),
        F.lit(store.log.count() - tables.log.count()).cast("long").alias("log_rows"),
    )


def replay_load_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return each queued run's outcome, given earlier runs and the responses landed by then."""
    tables = InputTables(spark, folder)
    results = loads.replay_queue(
        _create_populated_store(tables), tables.responses, tables.queue, RUN_TIME
    )
    rows = [(run_id, *_to_outcome_row(result)) for run_id, result in results.items()]
    return create_small_df(
        spark, rows, struct_of(*struct_of(run_id=LONG), *_OUTCOME_SCHEMA)
    )


def refresh_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate crash recovery: interrupt a load after it writes its facts, then rerun it twice."""
    tables = InputTables(spark, folder)
    location = create_scratch_store(spark, catalog=tables.catalog).location
    year_loads = [Load(2023, "both")]

    # The first run never reaches ``write_log``. The reruns rely only on persisted state.
    loads.LoadBatch(Store.open(spark, location), year_loads, RUN_TIME).write_facts(
        tables.responses
    )
    loads.run_loads(Store.open(spark, location), tables.responses, year_loads, RUN_TIME)
    loads.run_loads(Store.open(spark, location), tables.responses, year_loads, RUN_TIME)

    store = Store.open(spark, location)
    log_count = store.log.agg(F.count("*")).scalar()
    return store.facts.select(
        *FACT_KEY, *MEASURE_COLUMNS, "data_available", log_count.alias("log_rows")
    )


def upsert_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the staged records and return all stored facts with their merge actions."""
    tables = InputTables(spark, folder)
    store = create_scratch_store(spark, catalog=tables.catalog, facts=tables.facts)
    merge = merge_staged(store, tables.staged, RUN_TIME)
    return store.facts.select(
        *FACT_KEY, "id", *_CONTENT_COLUMNS, merge.action().alias("action")
    )


def close_year_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing years from the multi-year responses and return the facts written."""
    tables = InputTables(spark, folder)
    store = create_scratch_store(spark, catalog=tables.catalog, facts=tables.facts)
    merge = load_missing_years(store, tables.responses, RUN_TIME)
    facts = store.facts.select(
        *FACT_KEY, *MEASURE_COLUMNS, merge.action().alias("action")
    )
    return facts.filter(F.col("action") != "kept")


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Load staged records, catalogue changes and the intake list, then summarise rejections."""
    tables = InputTables(spark, folder)
    store = create_scratch_store(spark, catalog=tables.catalog)
    merge_staged(store, tables.staged, RUN_TIME)
    catalog_jobs.apply_catalog_changes(store, tables.changes, RUN_TIME)
    catalog_jobs.extend_catalog(store, tables.intake, RUN_TIME)
    return integrity.quarantine_summary(store.read(QUARANTINE))


def purge_old_years(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts per table and year before and after applying the retention policy."""
    tables = InputTables(spark, folder)
    store = create_scratch_store(spark, facts=tables.facts, log=tables.log)

    def count_rows(count_column: str) -> DataFrame:
        facts, log = (
            store.read(table).select(F.lit(table.name).alias("table_name"), "data_year")
            for table in (FACTS, LOG)
        )
        return (
            facts.union(log)
            .groupBy("table_name", "data_year")
            .agg(F.count("*").alias(count_column))
        )

    counts_df = count_rows("rows_before")
    before_df = create_small_df(
        spark, counts_df.collect(), counts_df.schema
    )  # One row per table and year
    message = maintenance.purge_old_years(store, PURGE_DATE)
    comparison_df = before_df.join(
        count_rows("rows_after"), ["table_name", "data_year"], "left"
    )
    return comparison_df.fillna(0, "rows_after").withColumn("result", F.lit(message))


def extend_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Append the intake list to the catalogue and return the outcome for each intake row."""
    tables = InputTables(spark, folder)
    store = create_scratch_store(spark, catalog=tables.catalog)
    return catalog_jobs.extend_catalog(store, tables.intake, RUN_TIME)


def apply_catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply renames, reclassifications, deactivations and deletes, and return the catalogue."""
    tables = InputTables(spark, folder)
    store = create_scratch_store(spark, catalog=tables.catalog, facts=tables.facts)
    catalog_jobs.apply_catalog_changes(store, tables.changes, RUN_TIME)
    return store.catalog


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the requested deletes and return the remaining occupations and facts."""
    tables = InputTables(spark, folder)
    store = create_scratch_store(spark, catalog=tables.catalog, facts=tables.facts)
    catalog_jobs.delete_occupations(store, get_deleted_codes(tables.changes))
    facts = store.facts.select(F.lit(FACTS.name).alias("table_name"), *FACT_KEY, "id")
    occupations = store.catalog.select(
        F.lit(CATALOG.name).alias("table_name"), "occupation_code"
    )
    return facts.unionByName(occupations, allowMissingColumns=True)


def sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Query the published views for core occupations paid above their level's average."""
    store = _create_populated_store(InputTables(spark, folder))
    publish_views(store)
    return run_sql(store, ABOVE_LEVEL_AVERAGE_SQL, {"category": "core"})


def _read_external_rows(
    spark: SparkSession,
    outside: exchange.ExternalStore,
    fact_key: str,
    shared: tuple[str, ...],
) -> DataFrame:
    """Union an external store's tables, filling any missing ``shared`` columns with nulls."""
    catalog, facts, log = exchange.import_tables(spark, outside)

    def align_schema(
        table_name: str,
        df: DataFrame,
        key_column: str,
        text_column: str,
        time_column: str,
    ) -> DataFrame:
        df = df.withColumns(
            {"text_value": F.col(text_column), "time_value": F.col(time_column)}
        )
        return df.select(
            F.lit(table_name).alias("table_name"),
            F.col(key_column).cast("string").alias("row_key"),
            *(
                column if column in df.columns else F.lit(None).alias(column)
                for column in shared
            ),
        )

    return (
        align_schema(FACTS.name, facts, fact_key, "raw_api_response", "updated_date")
        .union(
            align_schema(
                CATALOG.name,
                catalog,
                "occupation_code",
                "occupation_name",
                "updated_date",
            )
        )
        .union(align_schema(LOG.name, log, "id", "error_details", "refresh_date"))
    )


def table_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the three tables to a folder, reimport them and return every row."""
    tables = InputTables(spark, folder)
    external_store = exchange.create_external_store(
        {"folder": new_scratch_path(spark, "export")}
    )
    exchange.export_tables(external_store, tables.catalog, tables.facts, tables.log)
    columns = ("data_year", "median_wage", "text_value", "time_value")
    return _read_external_rows(spark, external_store, "id", columns)


def sync_outside_store(spark: SparkSession, folder: str) -> DataFrame:
    """Export, apply fact and catalogue changes, re-export twice and return the external rows."""
    tables = InputTables(spark, folder)
    store = _create_populated_store(tables)
    external_store = exchange.create_external_store(
        {"folder": new_scratch_path(spark, "export")}
    )
    exchange.export_tables(external_store, store.catalog, store.facts, store.log)
    merge_staged(store, tables.staged, RUN_TIME)
    catalog_jobs.apply_catalog_changes(store, tables.changes, RUN_TIME)
    for _ in range(2):
        exchange.export_tables(external_store, store.catalog, store.facts, store.log)
    columns = (
        "data_year",
        *MEASURE_COLUMNS,
        "data_available",
        "text_value",
        "created_date",
        "time_value",
    )
    return _read_external_rows(spark, external_store, "occupation_code", columns)
