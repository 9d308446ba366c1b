"""Test skew-resistant operators against naive equivalents and check physical query plans."""

import random
import re
from collections import Counter
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import DataFrameFactory, timestamp_at, make_fact, occupation, staged
from tests.comparing import values
from wagemill.folders import new_scratch_path
from wagemill.operators import reports
from wagemill.operators.catalog import catalog_history
from wagemill.operators.facts import validate_staged, assign_surrogate_ids
from wagemill.operators.quantiles import exact_median
from wagemill.operators.skew import aggregate_for_join, with_timeline_windows
from wagemill.plans.maintenance import populate_store
from wagemill.queries import all_queries
from wagemill.sources.inputs import InputTables


@pytest.fixture(scope="module")
def skewed(make):
    """Build staged records with one hot key and unevenly distributed timestamps."""
    rng = random.Random(5)
    minutes = [rng.choice([0, 0, 1, 7, rng.randrange(99)]) for _ in range(400)]
    rows = [
        staged(
            rng.choice(["hot"] * 6 + ["a", "b", None]),
            2000 + i,
            rng.choice([None, 1000, rng.randrange(-300_000, 300_000) / 100]),
            staged_at=timestamp_at(minutes=minute, microseconds=i),
        )
        for i, minute in enumerate(minutes)
    ]
    return make.staged(*rows, staged("hot", 1, staged_at=None))


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query):
        if isinstance(query, str):
            query = all_queries()[query](spark, str(data_dir / "sf0.001"))
        query.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_timeline_windows_match_builtin_window_functions(skewed):
    window = Window.partitionBy("occupation_code").orderBy("staged_at")
    functions = (
        F.lag("stage_id"),
        F.lead("stage_id"),
        F.row_number(),
        F.sum("data_year"),
    )
    expected = skewed.select(
        "stage_id", *(function.over(window) for function in functions)
    )
    year = F.col("data_year")
    actual = with_timeline_windows(
        skewed, ["occupation_code"], "staged_at", ["stage_id"], summed=year
    )
    columns = (
        "stage_id",
        "previous.stage_id",
        "following.stage_id",
        "position",
        "total",
    )
    assert sorted(actual.select(*columns).collect()) == sorted(expected.collect())


@pytest.fixture
def unaided(spark):
    """Return a session with auto broadcast joins disabled and a 1 KB AQE skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    return session


def test_lookup_joins_split_hot_key_across_partitions(unaided):
    make = DataFrameFactory(unaided)
    df = make.staged(*(staged("a", 2024) for _ in range(8000)))
    catalog = make.catalog(occupation("a"))
    counts = aggregate_for_join(
        catalog, ["occupation_code"], F.count("*").alias("reasons")
    )
    for joined in (
        validate_staged(df, catalog),
        df.join(counts, "occupation_code", "left"),
    ):
        sizes = Counter(
            row[0] for row in joined.select(F.spark_partition_id(), "*").collect()
        )
        assert max(sizes.values()) < 3000


@pytest.mark.parametrize(("query", "shuffles"), [("staged", 3), ("history", 7)])
def test_catalog_checks_scan_each_table_once(
    unaided, data_dir, plan_of, query, shuffles
):
    tables = InputTables(unaided, str(data_dir / "sf0.001"))
    plan = plan_of(
        validate_staged(tables.staged, tables.catalog)
        if query == "staged"
        else catalog_history(tables.catalog, tables.changes)
    )
    assert len(re.findall(r"\(\d+\) Scan parquet", plan)) == 2
    assert len(re.findall(r"\(\d+\) Exchange", plan)) <= shuffles


@pytest.mark.parametrize("band_width", [1, 1000, 10**9])
def test_exact_median_is_independent_of_band_width(skewed, band_width):
    groups = (
        skewed.groupBy("occupation_code").agg(F.collect_list("median_wage")).collect()
    )
    actual = exact_median(skewed, ["occupation_code"], "median_wage", band_width)
    assert dict(actual.collect()) == {code: median(wages) for code, wages in groups}


def test_surrogate_ids_are_unique_and_independent_of_partitioning(skewed):
    ids, repartitioned_ids = (
        values(assign_surrogate_ids(skewed.repartition(n), 2**40), "id", "stage_id")
        for n in (1, 5)
    )
    assert ids == repartitioned_ids
    assert len(dict(ids)) == skewed.count()
    assert 2**40 <= ids[0][0] and ids[-1][0] < 2**40 + 3 * len(ids)


@pytest.mark.parametrize(
    "query",
    [
        "first_success",
        "flatten_series",
        "parse_responses",
        "available_years",
        "inspect_occupations",
        "levels_from_responses",
        "response_mismatch_audit",
        "archive_audit",
        "figure_revisions",
        "refresh_impact_preview",
        "source_messages",
    ],
)
def test_bodies_are_decoded_once_in_the_jvm(plan_of, query):
    plan = plan_of(query)
    assert plan.count("parseJson") == 1
    assert plan.count("from_json") <= 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_year_filters_are_pushed_down_to_response_scan(plan_of):
    assert re.search(
        r"PushedFilters:.*EqualTo\(start_year,2020\)", plan_of("available_years")
    )
    assert re.search(
        r"PushedFilters:.*EqualTo\(start_year,2023\)", plan_of("inspect_occupations")
    )


@pytest.mark.parametrize("query", ["recent_data", "latest_refresh"])
def test_latest_row_queries_avoid_global_sort(plan_of, query):
    plan = plan_of(query)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_top_wages_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of("top_paid_by_function"))


def test_level_report_prunes_year_partitions_and_raw_response_column(
    make, store, plan_of
):
    populate_store(
        store, make.catalog(occupation("a")), make.facts(make_fact("a", 2024))
    )
    plan = plan_of(reports.levels_by_wage(store.catalog, store.facts))
    assert re.search(r"PartitionFilters:.*data_year#\d+ = Subquery", plan)
    assert "raw_api_response" not in plan


def test_scratch_path_uses_configured_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "get", {"spark.checkpoint.dir": "hdfs:///shared/"}.get
    )
    assert new_scratch_path(spark, "x").startswith("hdfs:///shared/wagemill/x-")


def test_scratch_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(spark, "x")
