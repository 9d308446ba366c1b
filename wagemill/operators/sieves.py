"""Bitmap filters that keep or drop wide rows by key without a full shuffle.

A join shuffles entire rows, including archived responses. Here only the keys are shuffled. They
are encoded as a bitmap of bounded size, which is broadcast and applied during the scan.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagemill.schemas import LONG, TEXT, struct_of
from wagemill.session import create_small_df

_HASH_BITS = 2**24
_MAX_ROW_BITS = 2**27
_MIN_ROWS_PER_FILE = 2**13


def _with_match_flag(
    rows: DataFrame, build_side: DataFrame, place: Column
) -> DataFrame:
    """Add ``_marked``, true if any ``build_side`` row has the same bit position ``place``."""
    word_index = F.shiftright(place, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (place % 64).cast("int")
    )
    bitmap = build_side.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = rows.withColumn("_word", word_index).join(
        F.broadcast(bitmap), "_word", "left"
    )
    is_set = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined.select(*rows.columns, is_set.alias("_marked"))


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep all rows matching ``keys``. False positives are possible, so an exact join must follow.

    Keys are hashed into a fixed-size bitmap, so the false positive rate grows with the key count.
    """
    cast_keys = (F.col(name).cast(rows.schema[name].dataType) for name in keys.columns)
    bit_position = F.pmod(F.xxhash64(*cast_keys), F.lit(_HASH_BITS))
    return _with_match_flag(rows, keys, bit_position).filter("_marked").drop("_marked")


def exclude_keys(
    scan: DataFrame, keys: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Return the exact anti join of a Parquet scan with ``keys``, ready to be written back.

    Matches are flagged by their row position in the files, so the remaining rows are not shuffled.
    If the files are small or there are too many rows for the bitmap, fall back to a regular anti
    join and rebalance by partition, which compacts the files.
    """
    file_path = F.col("_metadata.file_path").alias("_file")
    row_counts = dict(scan.select(file_path).groupBy("_file").count().collect())
    if (
        not _MIN_ROWS_PER_FILE * len(row_counts)
        < sum(row_counts.values())
        <= _MAX_ROW_BITS
    ):
        unmatched = scan.join(keys, keys.columns, "left_anti").select(*scan.columns)
        return unmatched.hint("rebalance", *partition_columns)

    offsets = zip(row_counts, accumulate(row_counts.values(), initial=0))
    offsets_df = create_small_df(
        scan.sparkSession, offsets, struct_of(_file=TEXT, _start=LONG)
    )
    indexed = (
        scan.select(
            *scan.columns, file_path, F.col("_metadata.row_index").alias("_row")
        )
        .join(F.broadcast(offsets_df), "_file", "left")
        .select(*scan.columns, (F.col("_start") + F.col("_row")).alias("_place"))
    )
    matches = indexed.select(*keys.columns, "_place").join(
        keys, keys.columns, "left_semi"
    )
    return (
        _with_match_flag(indexed, matches, F.col("_place"))
        .filter("NOT _marked")
        .select(scan.columns)
    )
