"""Round-trip tests for landing files, Parquet directories and JDBC databases."""

import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.building import (
    timestamp_at,
    make_fact,
    make_success_body,
    occupation,
    make_response,
    write_tables,
)
from tests.comparing import values
from wagemill.plans.loads import refresh
from wagemill.plans.maintenance import restore, initialise_store
from wagemill.sources import exchange
from wagemill.sources.inputs import InputTables
from wagemill.sources.landing import ingest_landing, read_landing, write_landing
from wagemill.sources.store import Store


@pytest.fixture
def database(spark, tmp_path):
    """Return an in-memory database using Spark's bundled Derby, which needs no server or port."""
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return exchange.create_external_store(
        {"url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"}
    )


@pytest.fixture(params=["folder", "database"])
def outside(request, database, tmp_path):
    parquet_store = exchange.create_external_store(
        {"folder": str(tmp_path / "outside")}
    )
    return parquet_store if request.param == "folder" else database


def test_export_and_import_preserve_values_and_types(spark, tmp_path, outside):
    tables = InputTables(
        spark, write_tables(tmp_path, **generate_edge_case_tables(seed=3))
    )
    exported = (tables.catalog, tables.facts, tables.log)
    for _ in range(2):
        exchange.export_tables(outside, *exported)
    for original_df, imported_df in zip(
        exported, exchange.import_tables(spark, outside), strict=True
    ):
        assert imported_df.dtypes == original_df.dtypes
        assert values(imported_df) == values(original_df)


def test_export_upserts_by_exact_key_without_deleting(spark, make, outside):
    table_names = {"wage_facts": "salaries"}
    codes = ["a", "a ", "A"]
    initial_facts = [
        make_fact(code, 2024, 1, id=n, created_date=timestamp_at())
        for n, code in enumerate(codes)
    ]
    catalog_df = make.catalog(*map(occupation, codes))
    exchange.export_tables(
        outside, catalog_df, make.facts(*initial_facts), make.log(), table_names
    )

    catalog_df = make.catalog(occupation("a", occupation_name="New"), occupation("b"))
    facts_df = make.facts(
        make_fact("a", 2024, id=8, created_date=timestamp_at(days=1)),
        make_fact("b", 2024, 2, id=9),
    )
    exchange.export_tables(outside, catalog_df, facts_df, make.log(), table_names)
    catalog_df, facts_df, _ = exchange.import_tables(spark, outside, table_names)
    assert dict(values(catalog_df, "occupation_code", "occupation_name")) == {
        "a": "New",
        **{code: f"Name of {code}" for code in ("a ", "A", "b")},
    }
    assert values(facts_df, "id", "occupation_code", "median_wage", "created_date") == [
        (0, "a", None, timestamp_at()),
        (1, "a ", 1, timestamp_at()),
        (2, "A", 1, timestamp_at()),
        (9, "b", 2, None),
    ]


def test_unchanged_export_modifies_no_files(make, tmp_path):
    tables = make.catalog(occupation("a")), make.facts(make_fact("a", 2024)), make.log()
    listings = []
    for _ in range(2):
        exchange.export_tables(exchange.ParquetFolder(str(tmp_path)), *tables)
        listings.append({file: file.stat().st_mtime_ns for file in tmp_path.rglob("*")})
    assert listings[0] == listings[1]


def test_detects_change_when_value_moves_between_columns(spark, make, outside):
    for row in (make_fact("a", 2024, 5), make_fact("a", 2024, mean_wage=5)):
        exchange.export_tables(outside, make.catalog(), make.facts(row), make.log())
    _, facts_df, _ = exchange.import_tables(spark, outside)
    assert values(facts_df, "median_wage", "mean_wage") == [(None, 5)]


@pytest.mark.parametrize(
    "url", ["jdbc:made-up://db.invalid/w", "jdbc:derby:memory:never-created"]
)
def test_connection_failure_is_not_reported_as_missing_table(spark, database, url):
    with pytest.raises(ConnectionError, match="cannot connect"):
        exchange.import_tables(spark, exchange.create_external_store({"url": url}))


def test_mysql_ddl_uses_microsecond_precision(make):
    mysql = exchange.create_external_store({"url": "jdbc:mysql://db.invalid/w"})
    assert "`updated_date` DATETIME(6)" in mysql.mysql_definition(
        "facts", make.facts().schema
    )


def test_restore_preserves_all_fact_columns(spark, make, store, tmp_path, outside):
    initialise_store(store)
    refresh(
        store,
        make.responses(
            make_response("13-1081", make_success_body(1, "100.004", "115.004999"))
        ),
    )
    exchange.export_tables(outside, store.catalog, store.facts, store.log)
    restored_store = Store.open(spark, str(tmp_path / "copy"))
    restore(restored_store, *exchange.import_tables(spark, outside))
    assert values(restored_store.facts) == values(store.facts)


def test_populates_existing_tables_and_accepts_date_typed_years(spark, make, database):
    facts_df = make.facts(make_fact("a", 2024)).withColumn(
        "data_year", F.lit(date(2024, 1, 1))
    )
    exchange.export_tables(database, make.catalog(), facts_df.limit(0), make.log())
    exchange.export_tables(database, make.catalog(), facts_df, make.log())
    _, imported_df, _ = exchange.import_tables(spark, database)
    assert values(imported_df, "occupation_code", "data_year") == [("a", 2024)]


def test_import_reports_missing_column(spark, make, outside):
    exchange.export_tables(
        outside, make.catalog(), make.facts().drop("mean_wage"), make.log()
    )
    with pytest.raises(ValueError, match="wage_facts lacks the columns mean_wage"):
        exchange.import_tables(spark, outside)


def test_import_reports_missing_table(spark, outside):
    with pytest.raises(exchange.MissingTableError, match="occupations_elsewhere"):
        exchange.import_tables(
            spark, outside, {"occupation_definitions": "occupations_elsewhere"}
        )


def test_settings_require_url_or_folder_and_repr_hides_credentials():
    # The URL and password are dummy values.
    database = exchange.create_external_store(
        {"url": "jdbc:mysql://db.invalid/w", "password": "made-up"}
    )
    assert database.properties == {"password": "made-up"}
    assert "made-up" not in repr(database)
    with pytest.raises(ValueError, match="'url' or a 'folder'"):
        exchange.create_external_store({})


def test_landing_preserves_values_and_quarantines_malformed_records(
    spark, make, tmp_path
):
    # The HTML page and the truncated JSON line are synthetic test data.
    html_response = make_response(
        "é ", '<html>\r\n  "busy" </html>', fetched_at=timestamp_at(microseconds=1)
    )
    responses_df = make.responses(
        html_response,
        html_response,
        make_response("", None),
        make_response("a", make_success_body(1)),
    )
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    write_landing(responses_df, str(landing_dir))
    assert values(read_landing(spark, str(landing_dir))) == values(responses_df)

    (landing_dir / "torn.json").write_text('{"response_id": 7, "bo\n')
    outcomes_df = ingest_landing(spark, str(landing_dir), str(output_dir))
    assert values(outcomes_df, "outcome") == [
        ("no_body",),
        ("succeeded",),
        ("unreadable",),
    ]
    assert values(
        spark.read.parquet(str(output_dir / "quarantine")), "body", "broken_line"
    ) == [
        (None, '{"response_id": 7, "bo'),
        (html_response["body"], None),
    ]
