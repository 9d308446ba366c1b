"""Skew-resistant keyed operations that stay distributed when one key holds much of the data.

Pollers request the same occupation all day, so responses, staged records and catalogue changes
have hot keys. Stored facts do not: an occupation has one fact per year. Catalogue lookups are
plain left joins, whose skewed partitions are split by adaptive query execution (AQE).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagemill.functions.clock import MICROS_PER_MINUTE, period_number


def get_salt_count(df: DataFrame) -> int:
    """Return the number of salts needed to spread a hot key evenly over all shuffle partitions."""
    return 16 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values.

    Partial aggregation means that each task shuffles at most one row per key.
    """
    value_columns = [name for name in df.columns if name not in keys]
    max_row = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return df.groupBy(*keys).agg(max_row.alias("best")).select(*keys, "best.*")


def aggregate_for_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate into a lookup table for a join whose other side may be skewed.

    AQE splits a skewed join only if both sides come directly from a shuffle. Returning the join
    keys as aggregates hides this side's output partitioning, which forces that shuffle.
    """
    grouped = df.groupBy(*(F.col(key).alias(f"grouped_{key}") for key in keys))
    lookup_df = grouped.agg(*(F.first(key).alias(key) for key in keys), *aggregates)
    return lookup_df.drop(*(f"grouped_{key}" for key in keys))


def time_slice(time_column: Column | str) -> Column:
    """Return the one-minute time slice, which limits how much of a key one task has to sort.

    With one row per timestamp, both the rows per slice and the slices per year are bounded.
    """
    return period_number(time_column, MICROS_PER_MINUTE)


def with_timeline_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_columns: Sequence[str],
    summed: Column | int = 0,
) -> DataFrame:
    """Add the ``previous``, ``following``, ``position`` and ``total`` window columns per key.

    They equal ``lag``, ``lead``, ``row_number`` and the running sum of ``summed``, partitioned by
    key and ordered by time; the first two are structs of ``value_columns``. Timestamps must be
    unique within a key; a null sorts first.

    To avoid sorting a whole key in one task, windows are first computed within time slices. A
    second window over only the first row of each slice computes offsets and boundary values,
    which are then propagated to the rest of the slice. Catalyst prunes the unused steps.
    """
    value_struct = F.struct(*value_columns)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_column)
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    within_slice_columns = {
        "_rank": F.row_number().over(slice_window),
        "_size": F.count("*").over(full_slice_window),
        "_running": F.sum(F.lit(summed)).over(slice_window),
        "_sum": F.sum(F.lit(summed)).over(full_slice_window),
        "_last": F.last(value_struct).over(full_slice_window),
        "_before": F.lag(value_struct).over(slice_window),
        "_after": F.lead(value_struct).over(slice_window),
    }

    slice_unless_first_row = F.when(F.col("_rank") > 1, F.col("_slice"))
    cross_slice_window = Window.partitionBy(*keys, slice_unless_first_row).orderBy(
        time_column
    )
    cross_slice_columns = {
        "_rows_before": F.sum("_size").over(cross_slice_window) - F.col("_size"),
        "_sum_before": F.sum("_sum").over(cross_slice_window) - F.col("_sum"),
        "_before_slice": F.lag("_last").over(cross_slice_window),
        "_after_slice": F.lead(value_struct).over(cross_slice_window),
    }

    return (
        df.withColumn("_slice", time_slice(time_column))
        .withColumns(within_slice_columns)
        .withColumns(cross_slice_columns)
        .select(
            *df.columns,
            F.coalesce("_before", "_before_slice").alias("previous"),
            F.coalesce("_after", F.first("_after_slice").over(full_slice_window)).alias(
                "following"
            ),
            (F.first("_rows_before").over(full_slice_window) + F.col("_rank")).alias(
                "position"
            ),
            (F.first("_sum_before").over(full_slice_window) + F.col("_running")).alias(
                "total"
            ),
        )
    )
