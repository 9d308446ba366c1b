"""Test that jobs do not shuffle unaffected wide rows. All test data is synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.building import make_fact, occupation, staged
from tests.comparing import values
from wagemill.operators import sieves
from wagemill.plans.catalog import delete_occupations
from wagemill.plans.facts import merge_staged
from wagemill.plans.maintenance import populate_store
from wagemill.sources import exchange
from wagemill.sources.landing import read_landing
from wagemill.sources.service import Fetcher, RecordedService

NUM_ROWS = 24_000
PAYLOAD_BYTES = NUM_ROWS * 512


def incompressible_payload():
    """Return a column of 512 hash characters per ``id`` that resists shuffle compression."""
    return F.concat(*(F.sha2(F.concat_ws("-", "id", F.lit(n)), 512) for n in range(4)))


@pytest.fixture
def shuffled_by(spark):
    """Return a function that runs an action and reports its shuffle write bytes."""
    sc = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes():
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    def measure(action, *args):
        before = get_shuffle_write_bytes()
        action(*args)
        return get_shuffle_write_bytes() - before

    return measure


@pytest.fixture
def archived(spark, make):
    """Build facts for a single year, each with a large ``raw_api_response``."""
    overrides = {
        "occupation_code": F.col("id").cast("string"),
        "raw_api_response": incompressible_payload(),
    }
    template = make.facts(make_fact("", 2024, 1)).drop("id", *overrides)
    return spark.range(NUM_ROWS).withColumns(overrides).crossJoin(template)


def test_upsert_does_not_shuffle_unchanged_payloads(make, store, archived, shuffled_by):
    populate_store(store, make.catalog(*map(occupation, "78")), archived)
    assert (
        shuffled_by(merge_staged, store, make.staged(staged("7", 2024, 2)))
        < PAYLOAD_BYTES / 10
    )
    assert values(store.facts.filter("median_wage = 2"), "id") == [(7,)]
    assert values(store.facts, "id") == values(archived, "id")


def test_delete_does_not_shuffle_unchanged_payloads(make, store, archived, shuffled_by):
    populate_store(store, make.catalog(*map(occupation, "78")), archived)
    assert (
        shuffled_by(delete_occupations, store, make.catalog(occupation("8")))
        < PAYLOAD_BYTES / 10
    )
    assert values(store.facts, "id") == values(archived.filter("id != 8"), "id")


def test_export_does_not_shuffle_unchanged_payloads(
    spark, make, tmp_path, archived, shuffled_by
):
    target = exchange.ParquetFolder(str(tmp_path), buckets=1)

    def export(facts):
        exchange.export_tables(target, make.catalog(), facts, make.log())

    export(archived)
    updated = archived.withColumn("employment", F.when(F.col("id") == 7, 3))
    assert shuffled_by(export, updated) < PAYLOAD_BYTES / 4
    _, facts, _ = exchange.import_tables(spark, target)
    assert (
        facts.count() == NUM_ROWS
        and updated.select(facts.columns).exceptAll(facts).isEmpty()
    )


@pytest.mark.parametrize("most_bits", [0, 1000])
def test_exclude_keys_matches_anti_join(spark, tmp_path, monkeypatch, most_bits):
    monkeypatch.setattr(sieves, "_MIN_ROWS_PER_FILE", 1)
    monkeypatch.setattr(sieves, "_MAX_ROW_BITS", most_bits)
    path = str(tmp_path / "50% of it")
    df = spark.range(900, numPartitions=2).selectExpr(
        "id", "nullif(id % 200, 5) k", "id % 3 p"
    )
    df.write.partitionBy("p").parquet(path)
    scan = spark.read.parquet(path).filter("p > 0")
    keys = spark.range(300).selectExpr("nullif(id * 7 % 140, 0) k")
    expected = scan.join(keys, "k", "left_anti").select(scan.columns)
    assert values(sieves.exclude_keys(scan, keys, ["p"])) == values(expected)


def test_replay_shuffles_only_requested_responses(spark, tmp_path, shuffled_by):
    columns = {
        "reply_id": F.col("id"),
        "payload": F.col("id").cast("string"),
        "body": incompressible_payload(),
    }
    recorded = spark.range(NUM_ROWS).withColumns({**columns, "attempt": F.lit(1)})
    requested = recorded.filter("id < 10")
    year_exprs = ("2024 AS start_year", "2024 AS end_year")
    requests = requested.selectExpr(
        "payload", "payload AS occupation_code", *year_exprs
    )
    fetcher = Fetcher(RecordedService(recorded), 1000, 1, 0)
    path = str(tmp_path / "landing")
    assert shuffled_by(fetcher.land, requests, path) < PAYLOAD_BYTES / 10
    landing_df = read_landing(spark, path).filter("attempt = 1")
    assert values(landing_df, "occupation_code", "body") == values(
        requested, "payload", "body"
    )
