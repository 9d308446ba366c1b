"""K-means clustering of occupations into peer groups by pay, employment and wage skew."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemill.folders import materialize
from wagemill.operators.reports import get_latest_year_facts

FEATURE_COLUMNS = ("pay", "size", "skew")

# Mean-to-median ratios outside this range are data errors that would otherwise form their own clusters.
SKEW_LIMITS = (0.5, 2.0)

# Quality thresholds: the fraction of rows nearest to their assigned centroid, and the fraction of
# variance left unexplained. They are skipped for too few distinct points, as they may be unattainable.
MIN_CONVERGED_FRACTION = 0.95
MAX_UNEXPLAINED_VARIANCE = 0.5
MIN_POINTS_TO_EVALUATE = 100


def build_standardised_features(facts: DataFrame) -> DataFrame:
    """Return z-scores of log median wage, log employment and clamped skew for the latest year."""
    complete_facts = get_latest_year_facts(facts).filter(
        "employment > 0 AND median_wage > 0 AND mean_wage > 0"
    )
    ratio = F.col("mean_wage").cast("double") / F.col("median_wage")
    low, high = map(F.lit, SKEW_LIMITS)
    raw_features = materialize(
        complete_facts.select(
            "occupation_code",
            F.log("median_wage").alias("pay"),
            F.log("employment").alias("size"),
            F.least(F.greatest(ratio, low), high).alias("skew"),
        ),
        "peer-features",
    )
    stats = raw_features.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).first()
    return raw_features.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats)
        }
    )


def _with_distances(assignments: DataFrame) -> DataFrame:
    """Add each row's squared distance to its assigned (``own``) and ``nearest`` centroids."""
    centroids = (
        assignments.groupBy("cluster_id").avg(*FEATURE_COLUMNS).collect()
    )  # one row per cluster
    squared_distances = {
        cluster_id: sum(
            (F.col(name) - mean) ** 2 for name, mean in zip(FEATURE_COLUMNS, centroid)
        )
        for cluster_id, *centroid in centroids
    }
    assigned = (
        F.when(F.col("cluster_id") == cluster_id, dist)
        for cluster_id, dist in squared_distances.items()
    )
    nearest = F.array_min(F.array(*squared_distances.values()))
    return assignments.withColumns({"own": F.coalesce(*assigned), "nearest": nearest})


def _check_cluster_quality(distances: DataFrame, groups: int) -> list[str]:
    cluster_count, converged_fraction, within_ss, total_ss = distances.agg(
        F.count_distinct("cluster_id"),
        F.count_if(F.col("own") <= F.col("nearest")) / F.count("*"),
        F.sum("own"),
        F.sum(sum(F.col(name) ** 2 for name in FEATURE_COLUMNS)),
    ).first()
    checks = {
        f"only {cluster_count} groups are used": cluster_count < groups,
        f"only {converged_fraction:.0%} of the rows are nearest to their group": converged_fraction
        < MIN_CONVERGED_FRACTION,
        f"{within_ss / total_ss:.0%} of the variance is left": within_ss
        > MAX_UNEXPLAINED_VARIANCE * total_ss,
    }
    return [message for message, failed in checks.items() if failed]


def cluster_occupations(
    facts: DataFrame, groups: int = 6, give_up_after: int = 20
) -> DataFrame:
    """Return each occupation's cluster and its distance to the cluster centroid.

    K-means is restarted with a new seed and a tighter tolerance until all clusters are non-empty
    and the quality thresholds are met. After ``give_up_after`` attempts, a ``ValueError`` listing
    the failed checks is raised instead of returning a poor clustering.
    """
    features = build_standardised_features(facts)
    distinct_count = features.select(*FEATURE_COLUMNS).distinct().count()
    if not distinct_count:
        return features.select(
            "occupation_code",
            F.lit(0).alias("cluster_id"),
            F.lit(0.0).alias("distance"),
        )
    vectors = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(features)
    failures = []
    for attempt in range(give_up_after):
        # Only the row solver handles fewer distinct points than clusters.
        kmeans = KMeans(
            k=groups, solver="row", seed=attempt, predictionCol="cluster_id"
        )
        model = (
            kmeans.setMaxIter(100 * (attempt + 1))
            .setTol(0.01 / (attempt + 1) ** 2)
            .fit(vectors)
        )
        distances = _with_distances(model.transform(vectors))
        if distinct_count < MIN_POINTS_TO_EVALUATE or not (
            failures := _check_cluster_quality(distances, groups)
        ):
            return distances.select(
                "occupation_code", "cluster_id", F.sqrt("own").alias("distance")
            )
    raise ValueError(
        f"the occupations form no {groups} good peer groups: {'; '.join(failures)}"
    )
