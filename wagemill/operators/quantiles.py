"""Exact quantiles for groups that are too large for a single task.

Spark's exact ``percentile`` collects all of a group's values in one task. Here, a first pass
buckets values into fixed-width bands, sums their weights and finds the bands containing the target
ranks. A second pass aggregates the distinct values of only those bands. Both passes use partial
aggregation, and the sort size is bounded by the data type rather than the row count: wages in
cents have at most 200,000 bands of 100,000 values each.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WAGE_BAND = 1_000
INTEGER_BAND = 2**16

# Predicate on (inclusive cumulative weight, total group weight) that is true once a rank is reached.
RankFunction = Callable[[Column, Column], Column]


def percentile_rank(percent: int) -> RankFunction:
    """Return an exact predicate for cumulative weight reaching ``percent`` percent of the total."""
    decimal_type = "decimal(20,0)"
    return (
        lambda cumulative, total: cumulative.cast(decimal_type) * 100
        >= total.cast(decimal_type) * percent
    )


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    ranks: Mapping[str, RankFunction],
    weight: Column | None = None,
    band_width: int = WAGE_BAND,
) -> DataFrame:
    """Return each group's ``total_weight`` and the smallest value that reaches each rank.

    Null values are skipped and weights must be positive. One row per group and rank is broadcast,
    so the keys must have bounded cardinality, such as years, months or enumerated values.
    """
    banded_values = df.dropna(subset=value_column).select(
        F.struct(*keys).alias("group"),
        F.floor(F.col(value_column).cast("double") / band_width).alias("band"),
        F.col(value_column).alias("value"),
        (F.lit(1) if weight is None else weight).alias("weight"),
    )
    weight_below = F.col("below")
    total = F.col("total_weight")

    group_window = Window.partitionBy("group")
    bands = banded_values.groupBy("group", "band").agg(F.sum("weight").alias("weight"))
    cumulative_bands = bands.withColumns(
        {
            "below": F.sum("weight").over(group_window.orderBy("band"))
            - F.col("weight"),
            "total_weight": F.sum("weight").over(group_window),
        }
    )
    rank_in_band_flags = [
        reaches_rank(weight_below + F.col("weight"), total)
        & ~reaches_rank(weight_below, total)
        for reaches_rank in ranks.values()
    ]
    target_bands = cumulative_bands.filter(
        F.array_contains(F.array(*rank_in_band_flags), True)
    ).drop("weight")

    band_window = Window.partitionBy("group", "band").orderBy("value")
    cumulative_weights = (
        banded_values.join(F.broadcast(target_bands), ["group", "band"])
        .groupBy("group", "band", "below", "total_weight", "value")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("covered", weight_below + F.sum("weight").over(band_window))
    )
    quantile_exprs = [
        F.min(F.when(reaches_rank(F.col("covered"), total), F.col("value"))).alias(name)
        for name, reaches_rank in ranks.items()
    ]
    quantiles = cumulative_weights.groupBy("group", "total_weight").agg(*quantile_exprs)
    return quantiles.select("group.*", "total_weight", *ranks)


def exact_median(
    df: DataFrame, keys: Sequence[str], value_column: str, band_width: int = WAGE_BAND
) -> DataFrame:
    """Compute the exact decimal ``median`` per group, averaging the middle two for even counts."""
    middle_ranks = {
        "lower": lambda cumulative, total: cumulative * 2 >= total,
        "upper": lambda cumulative, total: cumulative * 2 > total,
    }
    middle_values = values_at_ranks(
        df, keys, value_column, middle_ranks, band_width=band_width
    )
    median = (F.col("lower").cast("decimal(18,6)") + F.col("upper")) / 2
    return middle_values.select(*keys, median.cast("decimal(18,6)").alias("median"))


def join_groups(
    df: DataFrame, group_stats: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join one row per group on null-safe keys. The number of groups must be bounded."""
    join_key = F.struct(*keys)
    lookup = group_stats.withColumn("_group", join_key).drop(*keys)
    return (
        df.withColumn("_group", join_key)
        .join(F.broadcast(lookup), "_group", how)
        .drop("_group")
    )
