"""End-to-end CLI tests, starting from an empty directory. The API and its URL are fake."""

import json

import pytest

from tests.building import (
    make_catalog_change,
    make_fact,
    make_success_body,
    occupation,
    make_response,
    staged,
    write_tables,
)
from tests.comparing import values
from wagemill import schemas
from wagemill.cli import API_KEY_ENV_VAR, main
from wagemill.plans.maintenance import populate_store, restore
from wagemill.sources.landing import read_landing, write_landing
from wagemill.sources.store import QUARANTINE, Store


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr("wagemill.cli.build_session", lambda: spark)

    def run_command(*arguments, status=0):
        assert main([str(argument) for argument in arguments]) == status
        return capsys.readouterr().out

    return run_command


def test_store_setup_load_edit_export_and_import(spark, run, tmp_path):
    store_dir, copy_dir, settings_path, intake_path = (
        tmp_path / n for n in ("store", "copy", "out.json", "new.csv")
    )
    write_tables(
        tmp_path,
        landed_responses=[
            make_response("13-1081", make_success_body(10, 83200, 87360), y)
            for y in (2019, 2024)
        ],
        staged_wages=[staged("9-1", 2024, 41600)],
        catalog_changes=[make_catalog_change("11-3061", "delete")],
    )
    responses_path = tmp_path / "landed_responses.parquet"
    intake_path.write_text(
        ",".join(schemas.CATALOG_INTAKE_SCHEMA.names)
        + '\n1,9-1,"Made, ""Up""",core,,\n'
    )

    assert "19 occupations" in run("setup", store_dir)
    assert "Logisticians" in run(
        "inspect", store_dir, responses_path, "--year", 2024, "--codes", "13-1081"
    )
    assert "2024 core: success, 14 requested, 1 successful" in run(
        "load", store_dir, responses_path
    )
    assert "skipped, the year already has 1 available" in run(
        "load", store_dir, responses_path
    )
    with pytest.raises(SystemExit):
        run("load", store_dir, responses_path, "--year", 2023, "--force")
    write_landing(spark.read.parquet(str(responses_path)), str(tmp_path / "landing"))
    run("follow", store_dir, tmp_path / "landing")
    assert "2019" in run("recent", store_dir)
    assert "added" in run("extend", store_dir, intake_path)
    run("merge", store_dir, tmp_path / "staged_wages.parquet")
    run("edit", store_dir, tmp_path / "catalog_changes.parquet")
    assert "older than 2021" in run("purge", store_dir, "--as-of", "2026-01-15")
    query = (
        "SELECT occupation_name FROM v_current_salary_data WHERE median_hourly = :rate"
    )
    assert 'Made, "Up"' in run("sql", store_dir, query, "--bind", "rate", 20)
    assert "wage_facts: unknown_code in 0 of 14 rows" in run("check", store_dir)

    settings_path.write_text(json.dumps({"folder": str(tmp_path / "exported")}))
    run("export", store_dir, settings_path)
    run("import", copy_dir, settings_path)
    original_df, imported_df = (
        Store.open(spark, path).facts for path in (store_dir, copy_dir)
    )
    assert values(imported_df) == values(original_df)
    assert "Core SCM Professional" in run(
        "query", "levels_by_wage", tmp_path / "exported"
    )


def test_fetches_and_backfills_only_missing_years(
    spark, make, run, store, tmp_path, monkeypatch
):
    response_body = make_success_body(median=7)
    landing_dir = tmp_path / "landing"
    monkeypatch.setattr(
        "wagemill.cli.HttpTransport", lambda url, key: lambda payload: response_body
    )
    populate_store(
        store, make.catalog(*map(occupation, "ab")), make.facts(make_fact("a", 2024, 1))
    )

    year_args = ("--year", 2023, "--end-year", 2024)
    run(
        "fetch",
        store.location,
        "https://service.invalid/",
        landing_dir,
        *year_args,
        "--gaps"
    )
    requested_ranges = values(
        read_landing(spark, str(landing_dir)),
        "occupation_code",
        "start_year",
        "end_year",
    )
    assert requested_ranges == [("a", 2023, 2023), ("b", 2023, 2024)]
    assert "[2024]" in run("years", landing_dir, "--range", 2023, 2024)
    run("fill", store.location, landing_dir)
    assert values(store.facts, "occupation_code", "median_wage") == [("a", 1), ("b", 7)]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["load", "landed", "--set", "all"], "unknown occupation set"),
        (["load", "landed", "--year", "1890"], "1901 to 2155"),
        (["load", "landed"], "there is no store"),
        (["fetch", "https://service.invalid/", "landed"], "needs an API key"),
    ],
)
def test_usage_errors_are_reported_and_write_nothing(
    run, capsys, monkeypatch, tmp_path, arguments, complaint
):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match="2"):
        run(arguments[0], tmp_path / "store", *arguments[1:])
    assert complaint in capsys.readouterr().err
    assert not any(tmp_path.iterdir())


def test_constraint_violations_block_import_and_fail_check(make, run, store):
    catalog_df = make.catalog(occupation("a"), occupation("b", occupation_level="Boss"))
    facts_df = make.facts(
        make_fact("a", 2024), make_fact("a", 2024), make_fact("orphan", 2024)
    )
    expected_error = (
        r"bad_level \(1\), wage_facts repeated_key \(2\), wage_facts unknown_code \(1\)"
    )
    with pytest.raises(ValueError, match=expected_error):
        restore(store, catalog_df, facts_df, make.log())
    assert store.catalog.isEmpty()

    populate_store(store, catalog_df, facts_df)
    assert "repeated_key in 2 of 3 rows" in run("check", store.location, status=1)


def test_downloads_continue_after_truncated_line_and_store_reset(
    spark, run, tmp_path, monkeypatch
):
    response_body = make_success_body(median=7)
    store_dir = tmp_path / "store"
    landing_dir = tmp_path / "landing"
    monkeypatch.setattr(
        "wagemill.cli.HttpTransport", lambda url, key: lambda payload: response_body
    )
    service_args = (store_dir, "https://service.invalid/", landing_dir, "--rate", 1000)
    landing_dir.mkdir()
    # This truncated JSON line is synthetic test data.
    (landing_dir / "torn.json").write_text('{"response_id": 7, "bo\n')

    def read_store_state():
        store = Store.open(spark, store_dir)
        return store.facts.count(), values(store.read(QUARANTINE), "source", "reasons")

    run("setup", store_dir)
    assert "success, 14 requested, 14 successful" in run("download", *service_args)
    assert read_store_state() == (14, [("landing", "broken_line")])
    assert "skipped, the year already has 14" in run(
        "download", *service_args, "--set", "both"
    )
    assert "loaded already" in run("fetch", *service_args)
    assert read_landing(spark, str(landing_dir)).count() == 14

    run("follow", store_dir, landing_dir)
    run("setup", store_dir)
    run("follow", store_dir, landing_dir)
    assert read_store_state() == (14, [("landing", "broken_line")])
