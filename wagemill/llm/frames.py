"""DataFrame and column helpers shared by the text operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def bind(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Apply ``fn`` to ``value``, evaluating ``value`` only once per row.

    Spark may otherwise inline a column into an array lambda and recompute it for every element.
    """
    return F.transform(F.array(value), lambda x: fn(x))[0]


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(rows: DataFrame, *excluded: str) -> list[Column]:
    """Return all columns except the lowercase ``excluded`` names, ignoring case as Spark does."""
    return [quoted_col(name) for name in rows.columns if name.lower() not in excluded]


def document_key(*extra_cols: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return F.struct("doc_id", F.xxhash64("text").alias("content"), *extra_cols).alias(
        "key"
    )


def pack_with_key(docs: DataFrame, *extra_key_cols: str) -> DataFrame:
    """Pack each document into a ``key`` and a ``row`` struct to avoid column name collisions.

    The key's fields are nullable to match a key read back from a table. Otherwise a join would
    cast the key and could not share its shuffle of the texts with a window over the key.
    """
    key = document_key(*extra_key_cols)
    nullable_key = key.cast(docs.select(key).schema["key"].dataType.toNullable()).alias(
        "key"
    )
    return docs.select(nullable_key, F.struct(*columns_except(docs)).alias("row"))


def unpack_row(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Unpack the ``row`` struct. Extra columns replace those of the same name or are appended."""
    field_names = rows.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in field_names}
    columns |= {name: value.alias(name) for name, value in extra_cols.items()}
    return rows.select(*columns.values())


def with_exclusive_prefix_sum(
    rows: DataFrame,
    output_col: str,
    value: Column,
    group_col: str,
    bucket: Column,
    order_by: Sequence[str],
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows in the group, for groups of any size.

    Each group is ordered by ``bucket``, then ``order_by``. A window partition holds either one
    bucket's rows or one group's bucket totals, so no task has to process a whole group.
    """
    rows = rows.withColumns({"_bucket": bucket, "_value": value})
    preceding = (Window.unboundedPreceding, -1)
    group_window = (
        Window.partitionBy(group_col).orderBy("_bucket").rowsBetween(*preceding)
    )
    bucket_window = (
        Window.partitionBy(group_col, "_bucket")
        .orderBy(*order_by)
        .rowsBetween(*preceding)
    )
    bucket_offsets = (
        rows.groupBy(group_col, "_bucket")
        .agg(F.sum("_value").alias("_total"))
        .select(
            group_col,
            "_bucket",
            F.zeroifnull(F.sum("_total").over(group_window)).alias("_offset"),
        )
    )
    return (
        rows.join(bucket_offsets, [group_col, "_bucket"])
        .withColumn(
            output_col,
            F.col("_offset") + F.zeroifnull(F.sum("_value").over(bucket_window)),
        )
        .drop("_bucket", "_value", "_offset")
    )


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def choose_part_count(rows: DataFrame, total_size: int, target_size: int) -> int:
    """Return the shuffle partition count, raised if needed to meet ``target_size`` per partition."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, -(-total_size // target_size))
