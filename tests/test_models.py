"""Test models, sketches and iterative algorithms against reference results or holdout data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from statistics import fmean, median, pstdev

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.building import make_fact, occupation, write_tables
from tests.comparing import records, values
from wagemill.domain import FACT_KEY
from wagemill.models.forecast import forecast_median_wage
from wagemill.models.function_labels import classify_function
from wagemill.models.imputation import impute_median_wage
from wagemill.models.peer_groups import cluster_occupations
from wagemill.models.year_effects import year_wage_effects
from wagemill.operators.distributions import clipped_level_wages
from wagemill.queries import analysis, audits
from wagemill.sources.inputs import InputTables


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return InputTables(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request, spark, sample, tmp_path_factory):
    if request.param == "sample":
        return sample
    rows = generate_edge_case_tables(seed=4) if request.param == "awkward" else {}
    return InputTables(spark, write_tables(tmp_path_factory.mktemp("models"), **rows))


@pytest.fixture(scope="module")
def facts(tables):
    """Collect the facts with available data, joined to their occupation level."""
    levels = tables.catalog.select("occupation_code", "occupation_level")
    return records(
        tables.facts.filter("data_available").join(levels, "occupation_code")
    )


def run(query, tables):
    return records(query(tables.spark, tables.folder))


def all_positive(row, *columns):
    return all((row[column] or 0) > 0 for column in columns)


def median_relative_error(rows, predicted_col, actual_col):
    return median(
        abs(float(row[predicted_col]) / float(row[actual_col]) - 1) for row in rows
    )


def corrupt_facts(facts, start_year, *columns):
    in_range = F.col("data_year") >= start_year
    return facts.withColumns(
        {c: F.when(in_range, F.lit(77)).otherwise(F.col(c)) for c in columns}
    )


def test_sigma_clipping_matches_reference_implementation(tables, facts):
    groups = defaultdict(list)
    for row in facts:
        if row["median_wage"] is not None:
            groups[row["data_year"], row["occupation_level"]].append(
                Fraction(row["median_wage"])
            )
    result = run(analysis.clipped_level_wages, tables)
    assert len(result) == len(groups)
    for year, level, *actual in map(dict.values, result):
        wages, rounds = groups[year, level], 0
        while True:
            mean = sum(wages) / len(wages)
            variance = sum((wage - mean) ** 2 for wage in wages) / len(wages)
            inliers = [wage for wage in wages if (wage - mean) ** 2 <= 9 * variance]
            if inliers == wages:
                break
            wages, rounds = inliers, rounds + 1
        expected = [
            len(groups[year, level]),
            len(wages),
            rounds,
            float(mean),
            math.sqrt(variance),
        ]
        assert actual == pytest.approx(expected)


def test_sigma_clipping_keeps_value_at_exactly_three_stddevs(make):
    catalog = make.catalog(*(occupation(str(n)) for n in range(11)))
    wages = ["-0.03", *["0.07"] * 10]
    rows = [
        make_fact(str(n), 2000 + size, wages[n])
        for size in (10, 11)
        for n in range(size)
    ]
    clipped = clipped_level_wages(catalog, make.facts(*rows))
    assert values(clipped, "fact_count", "kept_count", "rounds") == [
        (10, 10, 0),
        (11, 10, 1),
    ]


def test_year_effects_match_dummy_variable_regression(tables, facts):
    valid = [row for row in facts if all_positive(row, "median_wage")]
    years = Counter(row["data_year"] for row in valid)
    result = sorted(
        run(analysis.year_wage_effects, tables), key=lambda row: row["data_year"]
    )
    assert {row["data_year"]: row["fact_count"] for row in result} == years
    if valid:
        effects = [*sorted(years)[1:], *{row["occupation_code"] for row in valid}]
        design = [
            [e in (r["data_year"], r["occupation_code"]) for e in effects]
            for r in valid
        ]
        log_wages = [math.log(row["median_wage"]) for row in valid]
        coefs = np.linalg.lstsq(np.array(design, float), log_wages)[0][: len(years) - 1]
        assert [row["wage_index"] for row in result] == pytest.approx(
            [100, *100 * np.exp(coefs)]
        )


def test_wage_index_is_null_only_for_years_disconnected_from_base_year(make):
    wages = {
        "a": {2000: 1, 2003: 2},
        "b": {2003: 50, 2004: 75},
        "c": {2001: 1, 2002: 9},
    }
    rows = [
        make_fact(code, year, wage)
        for code in wages
        for year, wage in wages[code].items()
    ]
    index = [row[-1] for row in values(year_wage_effects(make.facts(*rows)))]
    assert index == pytest.approx([100, None, None, 200, 300])


def test_clusters_are_compact_and_report_distance_to_centroid(tables, facts):
    latest = max((row["data_year"] for row in facts), default=None)
    features = {
        row["occupation_code"]: (
            math.log(row["median_wage"]),
            math.log(row["employment"]),
            min(max(float(row["mean_wage"] / row["median_wage"]), 0.5), 2),
        )
        for row in facts
        if row["data_year"] == latest
        and all_positive(row, "employment", "median_wage", "mean_wage")
    }
    result = run(analysis.cluster_occupations, tables)
    assert sorted(row["occupation_code"] for row in result) == sorted(features)
    if not features:
        return
    columns = zip(*(features[row["occupation_code"]] for row in result))
    points = np.array(
        [(np.array(c) - fmean(c)) / (pstdev(c) or math.inf) for c in columns]
    ).T
    labels = np.array([row["cluster_id"] for row in result])
    centroids = {label: points[labels == label].mean(axis=0) for label in set(labels)}
    distances = {
        label: np.linalg.norm(points - mean, axis=1)
        for label, mean in centroids.items()
    }
    assigned_distances = np.array(
        [distances[label][i] for i, label in enumerate(labels)]
    )
    assert [row["distance"] for row in result] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    if len(features) >= 100:
        assert set(labels) == set(range(6))
        assert (
            np.mean(assigned_distances <= np.min(list(distances.values()), axis=0))
            >= 0.98
        )
        assert np.sum(assigned_distances**2) <= 0.5 * np.sum(points**2)


@pytest.mark.parametrize("kinds", [1, 2])
def test_cluster_count_is_capped_at_distinct_feature_vectors(make, kinds):
    rows = [
        make_fact(str(n), 2024, 1 + n % kinds, mean_wage="1.3", employment=3)
        for n in range(7)
    ]
    assignments = values(cluster_occupations(make.facts(*rows)))
    assert {cluster_id for _, cluster_id, _ in assignments} == set(range(kinds))
    assert [distance for *_, distance in assignments] == pytest.approx([0] * 7)


def test_imputation_covers_missing_and_latest_year_medians(tables, facts):
    latest = max((row["data_year"] for row in facts), default=None)
    expected = [
        (row["occupation_code"], row["data_year"])
        for row in facts
        if all_positive(row, "mean_wage")
        and (row["median_wage"] is None or row["data_year"] == latest)
    ]
    result = run(analysis.impute_median_wage, tables)
    assert sorted(
        (row["occupation_code"], row["data_year"]) for row in result
    ) == sorted(expected)
    assert all(0 < row["predicted_median"] < math.inf for row in result)


def test_imputation_beats_mean_wage_baseline_without_leakage(sample):
    result = impute_median_wage(sample.catalog, sample.facts)
    means = sample.facts.select(*FACT_KEY, "mean_wage")
    holdout = records(result.filter("median_wage > 0").join(means, list(FACT_KEY)))
    baseline = median_relative_error(holdout, "mean_wage", "median_wage")
    assert (
        median_relative_error(holdout, "predicted_median", "median_wage")
        < 0.4 * baseline
    )
    masked = impute_median_wage(
        sample.catalog, corrupt_facts(sample.facts, 2023, "median_wage")
    )
    assert values(masked.drop("median_wage")) == values(result.drop("median_wage"))


def test_every_occupation_with_history_gets_a_forecast(tables, facts):
    latest = max((row["data_year"] for row in facts), default=0)
    history = defaultdict(dict)
    for row in facts:
        if all_positive(row, "median_wage"):
            history[row["occupation_code"]][row["data_year"]] = row["median_wage"]
    expected = [
        (
            code,
            target,
            wages[max(year for year in wages if year < target)],
            wages.get(target),
        )
        for code, wages in sorted(history.items())
        for target in (latest, latest + 1)
        if min(wages) < target
    ]
    result = values(analysis.forecast_median_wage(tables.spark, tables.folder))
    assert [row[:4] for row in result] == expected
    assert all(0 < row[4] < math.inf for row in result)


def test_forecast_beats_last_median_baseline_without_leakage(sample):
    def backtest(facts):
        return forecast_median_wage(facts).filter("target_year = 2023")

    result = backtest(sample.facts)
    holdout = records(result.dropna())
    baseline = median_relative_error(holdout, "last_median", "actual_median")
    assert (
        median_relative_error(holdout, "forecast_median", "actual_median")
        < 0.5 * baseline
    )
    masked = backtest(
        corrupt_facts(sample.facts, 2023, "median_wage", "mean_wage", "employment")
    )
    assert values(masked.drop("actual_median")) == values(result.drop("actual_median"))


def test_functions_are_predicted_for_holdout_and_unlabeled_occupations(tables):
    catalog = records(tables.catalog)
    to_predict = [
        row
        for row in catalog
        if row["occupation_code"].endswith(("0", "5")) or not row["scm_function"]
    ]
    labels = Counter(row["scm_function"] for row in catalog if row not in to_predict)
    result = run(analysis.classify_function, tables)
    assert len(result) == len(to_predict)
    assert {row["predicted_function"] for row in result} <= set(labels)
    holdout = [row for row in result if row["scm_function"]]
    if len(holdout) >= 100:
        baseline = fmean(
            row["scm_function"] == max(labels, key=labels.get) for row in holdout
        )
        assert (
            fmean(r["scm_function"] == r["predicted_function"] for r in holdout)
            > baseline + 0.3
        )


def test_classifier_ignores_case_and_whitespace(make):
    rows = [
        occupation(
            "1", occupation_name="Straße Planners", scm_function="Production Planning"
        ),
        occupation("2", occupation_name="Crate Loaders"),
        occupation("3", occupation_name=" \tSTRASSE PLANNERS ", scm_function=None),
    ]
    catalog = make.catalog(*rows)
    assert values(classify_function(catalog)) == [("3", None, "Production Planning")]
    untrained = classify_function(catalog, held_out=F.lit(True))
    assert values(untrained, "predicted_function") == [(None,)] * 3


def test_approx_percentiles_are_within_one_percent_rank_error(tables, facts):
    groups = defaultdict(list)
    for row in facts:
        for level in (row["occupation_level"], "ALL") * (
            row["median_wage"] is not None
        ):
            groups[row["data_year"], level].append(row["median_wage"])
    result = run(analysis.approx_wage_percentiles, tables)
    assert len(result) == len(groups)
    for year, level, count, *estimates in map(dict.values, result):
        wages = groups[year, level]
        assert count == len(wages)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert estimate in wages
            assert sum(wage < estimate for wage in wages) <= (quantile + 0.01) * count
            assert sum(wage <= estimate for wage in wages) >= (quantile - 0.01) * count


def test_approx_distinct_counts_are_within_five_percent(tables):
    daily = defaultdict(set)
    for call in records(tables.calls):
        daily[call["fetched_at"].date()].add(call["occupation_code"])
    result = run(audits.approx_distinct_occupations, tables)
    assert sorted(row["fetch_date"] for row in result) == sorted(daily)
    for day, *estimates in map(dict.values, result):
        for lookback, estimate in zip((0, 6, 9999), estimates):
            codes = set().union(
                *(daily[d] for d in daily if day - timedelta(lookback) <= d <= day)
            )
            assert estimate == pytest.approx(len(codes), rel=0.05)


def test_heavy_hitters_include_all_frequent_codes_and_no_rare_codes(tables):
    counts = Counter(call["occupation_code"] for call in records(tables.calls))
    total = counts.total()
    result = run(audits.approx_hot_occupations, tables)
    assert {c for c in counts if counts[c] >= total / 100} <= {
        r["occupation_code"] for r in result
    }
    for code, estimate, row_count in map(dict.values, result):
        assert row_count == total
        assert abs(estimate - counts[code]) <= total / 200 <= counts[code]


def test_clustering_raises_on_low_explained_variance(make):
    features = np.exp(np.random.default_rng(0).normal(0, 0.1, (200, 3))) * [
        10**4,
        10**4,
        1,
    ]
    rows = [
        make_fact(
            str(n),
            2024,
            int(wage),
            employment=int(employment),
            mean_wage=int(wage * skew),
        )
        for n, (wage, employment, skew) in enumerate(features)
    ]
    with pytest.raises(ValueError, match="of the variance is left"):
        cluster_occupations(make.facts(*rows), groups=2, give_up_after=1)
