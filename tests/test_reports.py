"""Test the snapshot and level summary reports, both as DataFrames and as SQL views."""

import pytest

from tests.building import (
    RUN_TIME,
    make_fact,
    make_success_body,
    occupation,
    make_response,
)
from tests.comparing import assert_same_rows, records, values
from wagemill.operators import reports, requests
from wagemill.operators.facts import with_derived_fields
from wagemill.plans.loads import refresh
from wagemill.plans.maintenance import populate_store
from wagemill.sources.views import publish_views, run_sql


@pytest.fixture
def catalog(make):
    rows = [occupation(code) for code in "ACDE"]
    rows += [
        occupation("B", is_active=False),
        occupation("F", occupation_level="Other"),
    ]
    return make.catalog(*rows)


@pytest.fixture
def facts(make):
    return make.facts(
        make_fact("A", 2023, 90000, employment=5),
        make_fact("A", 2024, 100000, employment=10),
        make_fact("A", 2025, data_available=False),
        make_fact("B", 2024, 120000, employment=20),
        make_fact("C", 2024, data_available=False),
        make_fact("D", 2023, 70000, employment=7),
        make_fact("F", 2024, 50000),
    )


def test_snapshot_includes_never_loaded_occupations_and_excludes_stale_ones(
    catalog, facts
):
    snapshot = reports.current_snapshot(catalog, with_derived_fields(facts))
    expected = [("A", 2024), ("B", 2024), ("C", 2024), ("E", None), ("F", 2024)]
    assert values(snapshot, "occupation_code", "data_year") == expected


def test_snapshot_without_available_facts_has_only_never_loaded_occupations(
    catalog, facts
):
    unavailable = with_derived_fields(facts.replace(True, False))
    assert values(
        reports.current_snapshot(catalog, unavailable), "occupation_code"
    ) == [("E",)]
    assert reports.levels_by_wage(catalog, unavailable).isEmpty()


def test_level_summary_sorts_by_wage_descending_and_uses_population_stddev(
    catalog, facts
):
    assert [tuple(row) for row in reports.levels_by_wage(catalog, facts).collect()] == [
        ("Management", 2024, 2, 30, 110000, 100000, 120000, 10000),
        ("Other", 2024, 1, None, 50000, 50000, 50000, 0),
    ]


def test_gap_requests_cover_exactly_the_missing_years(catalog, facts):
    gaps = requests.plan_gap_requests(
        catalog, facts, requests.Sweep("both", 2022, 2025)
    )
    assert values(gaps) == [
        ("A", 2022, 2022, 0),
        ("A", 2025, 2025, 1),
        ("C", 2022, 2025, 1),
        ("D", 2022, 2022, 0),
        ("D", 2024, 2025, 0),
        ("E", 2022, 2025, 0),
        ("F", 2022, 2023, 0),
        ("F", 2025, 2025, 0),
    ]


def test_overlapping_requests_are_deduplicated_and_invalid_specs_raise(catalog):
    specs = [requests.Sweep("Core", 2024, 2024), requests.Sweep("both", 2024, 2024)]
    assert requests.plan_requests(catalog, specs).count() == 5
    with pytest.raises(ValueError, match="unknown occupation set"):
        requests.Sweep("all", 2024, 2024)
    with pytest.raises(ValueError, match="backwards"):
        requests.Sweep("core", 2024, 2023)


def test_views_match_reports_and_reflect_later_loads(
    spark, make, store, catalog, facts
):
    def assert_views_match_reports():
        for view, report in {
            "v_current_salary_data": reports.current_snapshot,
            "v_salary_summary_by_level": reports.levels_by_wage,
        }.items():
            expected = records(report(store.catalog, store.facts))
            assert_same_rows(records(run_sql(store, f"SELECT * FROM {view}")), expected)

    def run_year_check(year):
        return values(run_sql(store, "SELECT * FROM year_check(:year)", {"year": year}))

    populate_store(store, catalog, facts)
    publish_views(store)
    assert_views_match_reports()
    assert (run_year_check(2024), run_year_check(2025)) == ([(3, 1)], [(0, 0)])
    assert run_sql(store, "SELECT * FROM latest_refresh()").isEmpty()

    responses_df = make.responses(make_response("A", make_success_body(median=1), 2025))
    refresh(store, responses_df, 2025, run_time=RUN_TIME)
    assert_views_match_reports()
    assert values(
        run_sql(store, "SELECT data_year FROM v_salary_summary_by_level")
    ) == [(2025,)]
    assert run_year_check(2025) == [(1, 1)]
    latest = values(run_sql(store, "SELECT * FROM latest_refresh()"))
    assert latest == [(RUN_TIME, 2025, "core", 5, 1, "success", 0)]
    assert spark.catalog.currentDatabase() == "default"
