"""Utilities for starting streams, writing micro-batches, and replaying a table as a stream."""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType, TimestampType

from wagemill.folders import list_committed_outputs, folder_exists
from wagemill.operators.skew import keep_max_per_key
from wagemill.schemas import LONG, RESPONSES_SCHEMA, struct_of
from wagemill.session import create_small_df
from wagemill.sources.landing import parse_lines

# Keyword arguments for ``DataStreamWriter.trigger``. None processes all available data, then stops.
Trigger = Mapping[str, Any] | None

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Row groups cannot be split across tasks, and a default-sized one can hold an entire replay chunk.
_REPLAY_WRITE_OPTIONS = {
    "parquet.block.size": 2**20,
    "parquet.block.row.count.limit": 20_000,
}


def read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, max_batch_bytes: int = 2**38
) -> DataFrame:
    """Read a folder as a file stream, processing any backlog in size-limited batches.

    Files are read as Parquet if the folder name ends in ``.parquet``, otherwise as JSON Lines.
    Response lines go through ``parse_lines`` so that a truncated line cannot block the stream.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
    # By default Spark ignores files that are a week older than the newest it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if folder.rstrip("/").endswith(".parquet"):
        return reader.schema(schema).parquet(folder)
    if schema == RESPONSES_SCHEMA:
        return parse_lines(reader.text(folder))
    return reader.schema(schema).json(folder, mode="FAILFAST")


def broken_line(responses_df: DataFrame) -> Column:
    """Return the raw text of a malformed input line, or null for a well-formed response."""
    has_malformed_column = "broken_line" in responses_df.columns
    return F.col("broken_line") if has_malformed_column else F.lit(None).cast("string")


def drop_malformed_lines(responses_df: DataFrame) -> DataFrame:
    """Filter malformed lines out of incoming responses."""
    return responses_df.filter(broken_line(responses_df).isNull()).drop("broken_line")


def deduplicate_responses(responses_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by response ID, regardless of how late duplicates arrive.

    Spark's stateful deduplication has no map-side step, so a heavily duplicated response would
    skew one task. Duplicates within each Arrow batch are therefore dropped before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["response_id"], return_index=True)
            yield batch.take(first_indices)

    return responses_df.mapInArrow(
        deduplicate_batches, responses_df.schema
    ).dropDuplicates(["response_id"])


def start(
    df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Start or resume a streaming query with its checkpoint under ``folder``.

    Unless overridden in the session, state is stored off-heap in RocksDB with one partition per
    core. The query copies these settings at startup, and its checkpoint fixes the partition count.
    """
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(write_batch)
    )
    conf = df.sparkSession.conf
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": df.sparkSession.sparkContext.defaultParallelism,
    }
    temporary_conf = {
        key: value for key, value in defaults.items() if conf.get(key, None) is None
    }
    for key, value in temporary_conf.items():
        conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key in temporary_conf:
            conf.unset(key)


def _read_published(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    if not folder_exists(spark, folder):
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).parquet(folder)


@dataclass(frozen=True)
class ReportTable:
    """A versioned report where each micro-batch writes a full snapshot to a new folder.

    Readers use the latest committed version, so in-progress or failed batches do not affect them.
    Older versions are retained until they are cleaned up externally.
    """

    folder: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a new version of the report for this batch."""
        version_path = f"{self.folder}/{batch_id:012}-{time.time_ns()}"
        df.select(*self.schema.names).write.parquet(version_path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        if (version := next(list_committed_outputs(spark, self.folder), None)) is None:
            return create_small_df(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.folder}/{version}")


@dataclass(frozen=True)
class BucketTable:
    """A Parquet table partitioned by ``bucket``. A batch overwrites only the affected buckets."""

    folder: str
    schema: StructType

    def write(self, df: DataFrame) -> None:
        """Overwrite the buckets present in ``df``, which may be read from this table."""
        rebalanced_df = df.select(*self.schema.names).hint("rebalance", "bucket")
        writer = rebalanced_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("bucket").parquet(self.folder)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all buckets."""
        return _read_published(spark, self.folder, self.schema)


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by micro-batch. A retried batch overwrites its own partition."""

    folder: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch. Its partition becomes visible only after the write commits."""
        batch_df = df.select(*self.schema.names, F.lit(batch_id).alias("batch_id"))
        writer = batch_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("batch_id").parquet(self.folder)

    def _batches(self, spark: SparkSession) -> DataFrame:
        return _read_published(
            spark, self.folder, struct_of(*self.schema, batch_id=LONG)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all batches."""
        return self._batches(spark).drop("batch_id")

    def read_latest(self, spark: SparkSession, keys: Sequence[str]) -> DataFrame:
        """Read the latest row per key by batch ID, for tables written in update mode."""
        return keep_max_per_key(self._batches(spark), keys, "batch_id").drop("batch_id")


class StreamingJob(Protocol):
    """A streaming job that stores its checkpoint and output under ``folder``."""

    folder: str

    def start(self, df: DataFrame, trigger: Trigger = None, /) -> StreamingQuery:
        """Start or resume the job on a streaming DataFrame."""

    def read(self, spark: SparkSession, /) -> DataFrame:
        """Read the output written so far."""


def replay(
    history_df: DataFrame, arrival_column: str, job: StreamingJob, deliveries: int = 3
) -> DataFrame:
    """Replay a table through a streaming job in arrival order and return the job's output.

    The table is split into ``deliveries`` chunks of roughly equal size by ``arrival_column``, a
    timestamp or sequence number. Each chunk is appended to the input folder as new files, and the
    job runs until it has caught up. Every chunk after the first is therefore processed by a stream
    that restarts from its checkpoint.
    """
    spark = history_df.sparkSession
    input_path = f"{job.folder}/inbox.parquet"
    is_timestamp = history_df.schema[arrival_column].dataType == TimestampType()
    sort_key = F.unix_micros(arrival_column) if is_timestamp else F.col(arrival_column)
    quantiles = F.percentile_approx(
        sort_key, [n / deliveries for n in range(deliveries)], accuracy=100
    )
    min_key, boundaries, max_key = history_df.agg(
        F.min(sort_key), quantiles, F.max(sort_key)
    ).first()
    for lower, upper in pairwise(
        [min_key, *boundaries[1:], max_key + 1] if boundaries else []
    ):
        numeric_bounds = map(F.lit, (lower, upper - 1))
        bounds = (
            map(F.timestamp_micros, numeric_bounds) if is_timestamp else numeric_bounds
        )
        chunk_df = history_df.filter(F.col(arrival_column).between(*bounds))
        chunk_df.write.mode("append").options(**_REPLAY_WRITE_OPTIONS).parquet(
            input_path
        )
        job.start(
            read_file_stream(spark, input_path, history_df.schema)
        ).awaitTermination()
    return job.read(spark)
