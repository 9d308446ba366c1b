"""Split rows into size-bounded logical partitions (*parts*) that tasks process one at a time.

A part of the documents is a *block*. Block assignment depends only on document values, so a
retried task sees the same block and produces the same output.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from wagemill.llm.arrays import run_start_mask
from wagemill.llm.frames import columns_except

_TASKS_PER_SHUFFLE_PARTITION = 16


def _repartition_by_part(df: DataFrame, num_parts: int, part: Column) -> DataFrame:
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(
        min(num_parts, _TASKS_PER_SHUFFLE_PARTITION * shuffle_partitions), part
    )


def group_by_part(df: DataFrame, num_parts: int) -> GroupedData:
    """Group rows by ``part``, distributing the parts evenly across tasks.

    The number of parts grows with the data, but the task count is capped relative to cluster size.
    """
    return _repartition_by_part(df, num_parts, F.col("part")).groupBy("part")


def streaming_cogroup(
    buffered_df: DataFrame,
    streamed_df: DataFrame,
    num_parts: int,
    func: Callable[[pa.Table, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` per ``part``, passing ``buffered_df`` as a table and ``streamed_df`` in batches.

    A regular cogroup would fully load both sides, in the JVM and again in Python, into memory that
    Spark cannot spill. Parts with no buffered rows are skipped, and null arrays become empty ones.
    """
    columns_by_side = [df.drop("part").columns for df in (buffered_df, streamed_df)]

    def split_by_sort_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            sort_keys = batch["turn"].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(sort_keys)).tolist(), len(sort_keys)]
            ):
                yield sort_keys[start], batch[start:end].select(
                    columns_by_side[sort_keys[start] % 2]
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, part_batches in groupby(
            split_by_sort_key(batches), lambda item: item[0] // 2
        ):
            buffered_batches, streamed_batches = [], ()
            for sort_key, batch in part_batches:
                if sort_key % 2:
                    streamed_batches = chain(
                        [batch], (next_batch for _, next_batch in part_batches)
                    )
                    break
                buffered_batches.append(batch)
            if buffered_batches:
                yield from func(
                    pa.Table.from_batches(buffered_batches), streamed_batches
                )

    keyed_buffered_df = buffered_df.withColumn("turn", F.col("part") * 2)
    keyed_streamed_df = streamed_df.withColumn("turn", F.col("part") * 2 + 1)
    union_df = keyed_buffered_df.unionByName(
        keyed_streamed_df, allowMissingColumns=True
    ).drop("part")
    sorted_df = _repartition_by_part(
        union_df, num_parts, F.shiftright("turn", 1)
    ).sortWithinPartitions("turn")
    # Arrow conversion is far slower for a long run of null arrays than for empty arrays.
    array_columns = [
        field.name for field in union_df.schema if isinstance(field.dataType, ArrayType)
    ]
    filled_df = sorted_df.withColumns(
        {name: F.coalesce(name, F.array()) for name in array_columns}
    )
    return filled_df.mapInArrow(process_partition, schema)


def part_for_id(ids: Column | np.ndarray, num_parts: int) -> Column | np.ndarray:
    """Hash integer ids to parts, using arithmetic that gives the same result in Spark and NumPy."""
    prime = 2**31 - 1
    return (ids % prime * 1_583_458_089 % prime + prime) % prime % num_parts


def assign_blocks(docs: DataFrame, num_blocks: int, partition_key: Column) -> DataFrame:
    """Select each document's block as ``part``, its ``doc_id`` and ``text``, and the rest as ``row``."""
    return docs.select(
        F.pmod(partition_key, F.lit(num_blocks)).cast("int").alias("part"),
        F.col("doc_id").cast("long"),
        "text",
        F.struct(*columns_except(docs)).withField("text", F.lit("")).alias("row"),
    )


def sort_block(block: pa.Table) -> pa.Table:
    """Sort a block by ``doc_id`` and ``text``, nulls last, for a deterministic post-shuffle order."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def build_output_schema(blocks: DataFrame, extra_columns_ddl: str) -> StructType:
    """Build a schema from a block's ``row`` field and the columns in a DDL string."""
    return StructType([blocks.schema["row"], *StructType.fromDDL(extra_columns_ddl)])


def get_part_id(group: pa.Table) -> int:
    """Return the id of the part that these rows belong to."""
    return group["part"][0].as_py()
