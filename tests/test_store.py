"""Tests for catalog and fact jobs, checked against the store's tables and data files."""

import json
import re
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.building import (
    RUN_TIME,
    timestamp_at,
    make_catalog_change,
    make_fact,
    occupation,
    staged,
)
from tests.comparing import records, values
from wagemill.plans import catalog, maintenance
from wagemill.plans.facts import merge_staged, split_staged
from wagemill.sources.store import (
    CATALOG,
    FACTS,
    LOG,
    QUARANTINE,
    MissingTableError,
    Store,
)
from wagemill.sources.views import run_sql


def years_on_disk(store, table="wage_facts"):
    files = Path(store.location.removeprefix("file:"), table).rglob("*.parquet")
    return sorted({int(re.search(r"data_year=(\d+)", str(file))[1]) for file in files})


@pytest.fixture
def filled(make, store):
    occupations = [
        *map(occupation, "ab"),
        occupation("x", occupation_category="extended"),
    ]
    facts = [
        make_fact("a", 2020, 1),
        make_fact("a", 2021, 2),
        make_fact("x", 2021, 3),
        make_fact("x", 2022, 4),
    ]
    log = [
        {"id": year, "data_year": year, "occupation_set": "core"}
        for year in (2020, 2021)
    ]
    maintenance.populate_store(
        store,
        make.catalog(*occupations),
        make.facts(*facts),
        make.log(*log),
    )
    return store


def test_initialise_resets_store_and_is_idempotent(make, filled):
    intake_df = make.intake(
        occupation("n", line_id=1, occupation_category="Core"),
        occupation("n", line_id=2, occupation_level=None),
        occupation("n", line_id=3),
    ).drop("scm_function")
    for _ in range(2):
        assert maintenance.initialise_store(filled, intake_df, RUN_TIME) == 1
        assert values(filled.catalog) == [
            (
                "n",
                "Name of n",
                "core",
                None,
                "Other SCM Functions",
                True,
                RUN_TIME,
                RUN_TIME,
            )
        ]
        assert values(filled.read(QUARANTINE), "reasons") == [
            ("bad_category",),
            ("duplicate",),
        ]
        assert years_on_disk(filled) == years_on_disk(filled, "data_refresh_log") == []
        assert run_sql(filled, "SELECT * FROM v_current_salary_data").count() == 1


def test_initialise_preserves_data_when_intake_is_unreadable(make, filled):
    intake_df = make.intake(occupation("n", line_id=1))
    failing_df = intake_df.withColumn(
        "occupation_name", F.raise_error("made-up failure").cast("string")
    )
    with pytest.raises(Exception, match="made-up failure"):
        maintenance.initialise_store(filled, failing_df)
    assert (filled.catalog.count(), filled.facts.count()) == (3, 4)


def test_store_is_identified_by_normalised_path(spark, make, tmp_path):
    store = Store.open(spark, f"{tmp_path}/o'dd folder")
    maintenance.populate_store(store, make.catalog(occupation("a")))
    assert (
        Store.open(spark, f"file://{tmp_path}/./o'dd folder/").database
        == store.database
    )
    assert Store.open(spark, store.location, "reopened").catalog.count() == 1
    with pytest.raises(ValueError, match="does not lie in"):
        Store.open(spark, f"{tmp_path}/elsewhere", store.database)


def test_populate_rejects_non_empty_table(filled):
    with pytest.raises(ValueError, match="occupation_definitions"):
        maintenance.populate_store(filled, catalog=filled.catalog)


def test_extend_catalog_is_idempotent(make, filled):
    intake_df = make.intake(occupation("a", line_id=1), occupation("n", line_id=2))
    first, second = (
        catalog.extend_catalog(filled, intake_df, RUN_TIME) for _ in range(2)
    )
    assert values(first, "line_id", "verdict") == [(1, "code_exists"), (2, "added")]
    assert values(second, "line_id", "verdict") == [
        (1, "code_exists"),
        (2, "code_exists"),
    ]
    assert values(filled.catalog.dropna(), "occupation_code", "created_date") == [
        ("n", RUN_TIME)
    ]
    assert filled.catalog.count() == 4


def test_merge_staged_is_idempotent(make, filled):
    batch_df = make.staged(
        staged("a", 2021, 4160, staged_at=timestamp_at(days=1)),
        staged("a", 2021, 7),
        staged("b", 2021, None),
        staged("unknown", 2020, "0.123456", raw_response="{"),
    )
    other_year_files = {
        path for path in filled.facts.inputFiles() if "=2021" not in path
    }
    merge = merge_staged(filled, batch_df, RUN_TIME)
    merged_df = filled.facts.filter("data_year = 2021").withColumn(
        "action", merge.action()
    )
    assert values(
        merged_df, "occupation_code", "median_hourly", "data_available", "action"
    ) == [
        ("a", 2, True, "updated"),
        ("b", None, False, "inserted"),
        ("x", 0, True, "kept"),
    ]
    assert merged_df.filter(F.isnull("bls_employment_series_id")).isEmpty()

    facts_before = records(filled.facts.drop("merge_id").orderBy("id"))
    merge_staged(filled, batch_df, RUN_TIME)
    assert records(filled.facts.drop("merge_id").orderBy("id")) == facts_before
    assert other_year_files < set(filled.facts.inputFiles())
    ((reasons, record),) = values(filled.read(QUARANTINE), "reasons", "record")
    assert (reasons, json.loads(record)["median_wage"]) == (
        "unknown_code,bad_json",
        0.123456,
    )


def test_split_casts_accepted_rows_and_preserves_quarantined_values(
    spark, make, filled, tmp_path
):
    batch_df = make.staged(staged("a", 2021, "1.005"), staged("a", 1, "1.005"))
    split_staged(batch_df, filled.catalog, str(tmp_path / "split"))
    accepted = spark.read.parquet(f"{tmp_path}/split/accepted").first()
    rejected = spark.read.parquet(f"{tmp_path}/split/quarantine").first()
    assert str(accepted.median_wage) == "1.01"
    assert (str(rejected.median_wage), rejected.reasons) == ("1.005000", "bad_year")


def test_failed_write_leaves_table_unchanged(filled):
    facts_before = values(filled.facts, "id", "median_wage")
    failing_expr = F.when(
        F.col("data_year") == 2022, F.raise_error("made-up failure")
    ).otherwise(0)
    with pytest.raises(Exception, match="made-up failure"):
        filled.replace_partitions(
            FACTS, filled.facts.withColumn("median_wage", failing_expr)
        )
    assert values(filled.facts, "id", "median_wage") == facts_before


def test_purge_deletes_expired_years_without_rewriting_files(filled):
    retained_files = {path for path in filled.facts.inputFiles() if "=2020" not in path}
    for _ in range(2):
        message = maintenance.purge_old_years(filled, date(2026, 12, 31))
        assert message == "Cleaned data older than 2021"
        assert years_on_disk(filled) == [2021, 2022]
        assert years_on_disk(filled, "data_refresh_log") == [2021]
        assert set(filled.facts.inputFiles()) == retained_files


def test_delete_cascades_and_drops_empty_partitions(make, filled):
    codes_df = make.catalog(*map(occupation, ["x", "x", None, "unknown"]))
    for _ in range(2):
        catalog.delete_occupations(filled, codes_df)
        assert values(filled.facts, "occupation_code", "data_year") == [
            ("a", 2020),
            ("a", 2021),
        ]
        assert years_on_disk(filled) == [2020, 2021]
        assert (filled.partitions(CATALOG), filled.log.count()) == (["core"], 2)


def test_delete_accepts_codes_read_from_fact_table(filled):
    catalog.delete_occupations(filled, filled.facts.filter("data_year = 2020"))
    assert values(filled.catalog, "occupation_code") == [("b",), ("x",)]


def test_interrupted_delete_leaves_no_orphaned_facts(make, filled, monkeypatch):
    original_replace = Store.replace_partitions

    def fail_on_catalog(store, table, df):
        if table is CATALOG:
            raise InterruptedError
        original_replace(store, table, df)

    monkeypatch.setattr(Store, "replace_partitions", fail_on_catalog)
    with pytest.raises(InterruptedError):
        catalog.delete_occupations(filled, make.catalog(occupation("a")))
    assert filled.catalog.count() == 3
    assert values(filled.facts, "occupation_code") == [("x",), ("x",)]


def test_changes_can_empty_category_and_updates_after_delete_are_ignored(make, filled):
    changes_df = make.changes(
        make_catalog_change("a", "delete"),
        make_catalog_change("a", changed_at=timestamp_at(days=1)),
        make_catalog_change("b", occupation_name=None),
        make_catalog_change(
            "x", occupation_level=None, changed_at=timestamp_at(days=2)
        ),
        make_catalog_change("x", occupation_category="extended"),
    )
    catalog.apply_catalog_changes(filled, changes_df.union(changes_df), RUN_TIME)
    columns = (
        "occupation_code",
        "occupation_category",
        "occupation_level",
        "updated_date",
    )
    assert values(filled.catalog, *columns) == [
        ("b", "core", "Management", None),
        ("x", "core", None, timestamp_at(days=2)),
    ]
    assert values(filled.facts, "occupation_code") == [("x",), ("x",)]
    assert values(filled.read(QUARANTINE), "source", "reasons") == [
        ("catalog_changes", "bad_name")
    ]


@pytest.mark.parametrize("stopped_at", ["replace_partitions", "drop_partitions"])
def test_retrying_interrupted_changes_leaves_one_row_per_code(
    make, filled, monkeypatch, stopped_at
):
    changes_df = make.changes(
        make_catalog_change("x"), make_catalog_change("a", "delete")
    )
    original_method = getattr(Store, stopped_at)

    def fail_on_catalog(store, table, data):
        if table is CATALOG:
            raise InterruptedError
        original_method(store, table, data)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Store, stopped_at, fail_on_catalog)
        catalog.apply_catalog_changes(filled, changes_df)
    catalog.apply_catalog_changes(filled, changes_df)
    stored = values(filled.catalog, "occupation_code", "occupation_category")
    assert stored == [("b", "core"), ("x", "core")]


def test_single_row_update_rewrites_one_bucket_and_skips_id_lookup(
    spark, make, tmp_path
):
    store = Store.open(spark, str(tmp_path / "store"), buckets=4)
    codes = [*map(str, range(40))]
    facts_df = make.facts(*(make_fact(code, 2024, 1) for code in codes))
    maintenance.populate_store(store, make.catalog(*map(occupation, codes)), facts_df)
    files_before = set(store.facts.inputFiles())
    merge = merge_staged(
        Store.open(spark, store.location), make.staged(staged("7", 2024, 2))
    )
    assert (len(files_before), len(files_before - set(store.facts.inputFiles()))) == (
        4,
        1,
    )
    assert (
        merge.first_id is None
        and store.facts.agg(F.sum("median_wage")).first()[0] == 41
    )


def test_missing_table_is_reported_and_only_recreated_by_initialise(
    spark, filled, tmp_path
):
    filled.drop_partitions(LOG, filled.partitions(LOG))
    shutil.rmtree(tmp_path / "store" / FACTS.name)
    for database in (filled.database, f"{filled.database}_anew"):
        store = Store.open(spark, filled.location, database)
        assert values(maintenance.check_tables(store)) == [
            (LOG.name, True, 0, "warning"),
            (CATALOG.name, True, 3, "warning"),
            (FACTS.name, False, None, "warning"),
        ]
    with pytest.raises(MissingTableError, match=FACTS.name):
        store.read(FACTS)
    maintenance.initialise_store(store)
    assert store.facts.isEmpty()
