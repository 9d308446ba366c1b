"""Spark session setup, and helpers for caching, small DataFrames and concurrent actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a UTC session. The master and resource settings come from ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Recording the Python call site of every expression makes plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Jobs and streams repeat many small plans; the default codegen cache holds only 100 classes.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Minimum split size. Response bodies compress so well that 4 MB takes seconds to decode.
        "spark.sql.files.openCostInBytes": "512k",
    }
    builder = SparkSession.builder.appName("wagemill").config(
        map={**defaults, **(settings or {})}
    )
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Allow duplicate keys when parsing JSON objects. They are valid, and the last value is used."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, using Arrow to avoid Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
