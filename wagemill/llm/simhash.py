"""Fingerprint, cluster and remove near-duplicate documents with SimHash."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wagemill.folders import materialize
from wagemill.llm.arrays import (
    TextBuffer,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
    split_words,
)
from wagemill.llm.components import connected_components
from wagemill.llm.frames import document_key, pack_with_key, unpack_row
from wagemill.llm.hamming_trie import find_hamming_edges
from wagemill.operators.skew import aggregate_for_join

HASH_SEED = 42

_BATCH_BYTES = 1 << 20


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return, for each consecutive group of hashes, the bits set in more than half of them."""
    majority = np.zeros(len(counts), np.uint64)
    non_empty = counts > 0
    starts = lengths_to_offsets(counts)[:-1][non_empty]
    for bit in np.arange(64 if len(hashes) else 0, dtype=np.uint64):
        bit_counts = np.add.reduceat(
            (hashes >> bit & np.uint64(1)).view(np.int64), starts
        )
        majority[non_empty] |= (2 * bit_counts > counts[non_empty]).astype(
            np.uint64
        ) << bit
    return majority


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, offsets = split_words(pc.ascii_lower(texts))
    # Join all words with single spaces so that every shingle is a slice of one string.
    joined = pc.binary_join(
        build_list_array(words, [0, len(words)]), pa.scalar(" ", words.type)
    )
    joined = TextBuffer.of(joined).data.tobytes()
    byte_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    word_counts = np.diff(offsets)
    widths = np.minimum(word_counts, shingle_words)
    counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    word_idx = concat_ranges(offsets[:-1], counts)
    starts = byte_offsets[word_idx]
    ends = byte_offsets[word_idx + np.repeat(widths, counts)] - 1
    shingles = (joined[start:end] for start, end in zip(starts.tolist(), ends.tolist()))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    return _majority_bits(np.fromiter(hashes, np.uint64, len(word_idx)), counts).view(
        np.int64
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            fingerprints = _compute_fingerprints(batch["text"], shingle_words)
            yield pa.record_batch({"key": batch["key"], "fingerprint": fingerprints})

    texts = docs.select(document_key(), "text")
    schema = StructType([texts.schema["key"], StructField("fingerprint", LongType())])
    return texts.mapInArrow(fingerprint_partition, schema)


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``root`` (its component's minimum fingerprint).

    Exact duplicates share a fingerprint, so they enter the self-join as a single value.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprints = materialize(
        _fingerprint_documents(docs, shingle_words), "fingerprints"
    )
    distinct_values = fingerprints.select(
        F.col("fingerprint").alias("value")
    ).distinct()
    roots = connected_components(find_hamming_edges(distinct_values, max_distance))
    return fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Shingles are ``shingle_words`` consecutive words with A-Z lower-cased; a shorter text is a single
    shingle. A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes,
    so a tie leaves it clear and a text without words has fingerprint zero. Fingerprints within
    Hamming distance ``max_distance`` are linked, and each connected component is identified by its
    minimum ``doc_id``.

    Duplicate rows are preserved. Rows with a null id are linked as usual, but ``component_id`` is
    null only if all ids in the component are null. Other columns are ignored.
    """
    clustered = _cluster_fingerprints(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", "root"
    )
    component_ids = aggregate_for_join(
        clustered, ["root"], F.min("doc_id").alias("component_id")
    )
    return clustered.join(component_ids, "root").drop("root")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate each of the ``near_duplicate_groups`` to one row with the minimum ``doc_id``."""
    sort_key = F.struct(F.col("key.doc_id").isNull(), "key")
    groups = _cluster_fingerprints(docs, shingle_words, max_distance).groupBy("root")
    canonical_keys = groups.agg(F.min(sort_key)["key"].alias("key"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    ranked = (
        pack_with_key(docs)
        .join(canonical_keys, "key", "left_semi")
        .withColumn("copy", row_number)
    )
    return unpack_row(ranked.filter("copy = 1"))
