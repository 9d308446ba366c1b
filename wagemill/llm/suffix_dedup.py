"""Deduplicate long substrings with a tiered suffix-array index, keeping the first occurrence.

1. Each block of documents builds its own suffix arrays and deduplicates locally, so a passage is
   shuffled once per block no matter how frequent it is.
2. Suffixes are partitioned into shards by their leading bytes, and each shard maintains a tiered
   index. A shard batches the incoming suffixes, merge-scans each batch against its levels for long
   matches, and compacts levels of equal size.
3. The duplicate spans are sent back to their blocks and removed from the texts.

The index can be persisted, so an incremental run is deduplicated against all previous runs without
rereading their texts. See ``suffix_arrays`` for the data structures.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagemill.folders import folder_exists, make_folder, qualify_path, write_and_read
from wagemill.llm.arrays import (
    TextBuffer,
    build_list_array,
    merge_spans,
    run_start_mask,
)
from wagemill.llm.blocks import (
    group_by_part,
    assign_blocks,
    sort_block,
    part_for_id,
    get_part_id,
    build_output_schema,
)
from wagemill.llm.files import unique_attempt_filename, create, open_file
from wagemill.llm.frames import choose_part_count, total_text_bytes, unpack_row
from wagemill.llm.parcels import (
    FAN_OUT,
    PACKET_SCHEMA,
    MessageBatch,
    ShuffleRouter,
    unpack_messages,
    pack,
    pack_messages,
    unpack,
)
from wagemill.llm.suffix_arrays import (
    ANCHOR_BYTES,
    SLOT_BITS,
    TieredSuffixIndex,
    IndexLevel,
    Suffixes,
    find_repeats,
    sliding_anchor_hashes,
    hashes_to_slots,
    suffix_array,
    generate_suffixes,
)
from wagemill.session import create_small_df

_NULL_ID = 2**63 - 1
# Sentinel sender id for packets that list a shard's saved levels.
_SAVED_LEVELS = -1
_LAYOUT_SCHEMA = "length int, shards int, common array<int>, last_id long"
_SHARD_BYTES = 12 << 20
_BLOCK_SUFFIXES = 1 << 18
_COMMON_FROM, _MOST_COMMON = 16, 1 << 16


def _extract_block_texts(block: pa.Table) -> tuple[TextBuffer, np.ndarray, np.ndarray]:
    """Return a sorted block's texts, their ids, and the offset of the first text with each id."""
    texts = TextBuffer.of(block["text"])
    ids = block["doc_id"].fill_null(_NULL_ID).to_numpy()
    return texts, ids, texts.offsets[np.searchsorted(ids, ids)]


def _find_frequent_slots(block: pa.Table) -> pa.Table:
    """Return the slots of the most frequent anchors, using one block as a sample of the corpus.

    Deprioritizing these anchors avoids skew, where every context of a short boilerplate phrase
    lands in the same shard. The choice of slots does not affect the result.
    """
    data = TextBuffer.of(sort_block(block)["text"]).data
    hashes = sliding_anchor_hashes(data)
    hashes.sort()
    frequent_hashes = hashes[_COMMON_FROM:][
        hashes[_COMMON_FROM:] == hashes[:-_COMMON_FROM]
    ]
    frequent_hashes, counts = np.unique(frequent_hashes, return_counts=True)
    slots = hashes_to_slots(
        frequent_hashes[np.argsort(-counts, kind="stable")[:_MOST_COMMON]]
    )
    return pa.table({"slot": slots.astype(np.int32)})


def _merge_spans(span_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Merge overlapping or adjacent ``(doc, start, end)`` spans within each document."""
    doc_ids, starts, ends = np.concatenate([np.empty((0, 3), np.int64), *span_arrays]).T
    unique_ids, doc_indices = np.unique(doc_ids, return_inverse=True)
    stride = ends.max(initial=0) + 1
    starts, ends = merge_spans(
        doc_indices * stride + starts, doc_indices * stride + ends
    )
    return np.column_stack(
        [unique_ids[starts // stride], starts % stride, ends % stride]
    )


def _align_to_utf8_boundaries(
    data: np.ndarray, offsets: np.ndarray, direction: int
) -> np.ndarray:
    """Move offsets that fall inside a UTF-8 character to its start (-1) or its end (1)."""
    for _ in range(3):
        is_continuation = (offsets < len(data)) & (
            data[np.minimum(offsets, len(data) - 1)] >> 6 == 0b10
        )
        offsets = offsets + direction * is_continuation
    return offsets


def _remove_spans(block: pa.Table, received: pa.Table) -> pa.Table:
    """Remove the duplicate spans reported by the shards from a block's texts."""
    block = sort_block(block)
    texts, ids, doc_offsets = _extract_block_texts(block)
    span_rows = (
        np.column_stack(messages.fields) for messages in unpack_messages(received)
    )
    span_rows = np.concatenate([np.empty((0, 3), np.int64), *span_rows])
    # A scan may report a span from a previous run again, so filter to this block's ids.
    doc_ids, starts, sizes = span_rows[np.isin(span_rows[:, 0], ids)].T
    starts = starts + doc_offsets[np.searchsorted(ids, doc_ids)]
    starts, ends = merge_spans(starts, starts + sizes)
    # Split spans that cross a text boundary.
    bounds = texts.offsets[run_start_mask(texts.offsets)]
    split_points = bounds[
        np.searchsorted(starts, bounds) > np.searchsorted(ends, bounds, "right")
    ]
    starts = np.sort(np.append(starts, split_points))
    ends = np.sort(np.append(ends, split_points))

    span_offsets = np.searchsorted(starts, texts.offsets)
    base = np.repeat(texts.offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays([starts - base, ends - base], ["start", "end"])
    aligned = _align_to_utf8_boundaries(
        texts.data, starts, -1
    ), _align_to_utf8_boundaries(texts.data, ends, 1)
    deduped_texts = texts.without(*merge_spans(*aligned)).to_arrow()
    return pa.table(
        {
            "row": block["row"],
            "text": pc.if_else(block["text"].is_valid(), deduped_texts, None),
            "kept_bytes": texts.without(starts, ends).to_arrow(pa.binary()),
            "n_bytes": np.diff(texts.offsets),
            "spans": build_list_array(spans, span_offsets),
        }
    )


@dataclass(frozen=True)
class _SuffixDedupJob:
    """The stages and index layout of one deduplication run."""

    length: int
    shards: int
    common: list[int]
    blocks: int
    batch_suffixes: int
    folder: str | None
    post: ShuffleRouter

    def index_block(self, block: pa.Table) -> pa.Table:
        """Sort a block's suffixes, drop local duplicates, and send the rest to their shards.

        Duplicate spans found locally are attached to one of the messages.
        """
        frequent_mask = np.zeros(1 << SLOT_BITS, bool)
        frequent_mask[self.common] = True
        texts = _extract_block_texts(sort_block(block))
        packets = [
            self.post.send(MessageBatch.of(get_part_id(block), np.empty(0, np.int64)))
        ]
        for suffixes in generate_suffixes(
            *texts, self.length, frequent_mask, _BLOCK_SUFFIXES
        ):
            array = suffix_array([suffixes])
            spans, keep_mask = find_repeats(array)
            shard_ids = array.shards(self.shards)
            rows = np.flatnonzero(keep_mask)[
                np.argsort(shard_ids[keep_mask], kind="stable")
            ]
            array = array.take(rows)
            context, *columns = array.to_arrays()
            messages = MessageBatch.of(get_part_id(block), shard_ids[rows], *columns)
            messages = messages.with_field(
                context, messages.totals(array.behind + array.ahead)
            )
            packets.append(
                self.post.send(messages.with_enclosure(_merge_spans([spans]).ravel()))
            )
        return pa.concat_tables(packets)

    def scan_shard(self, received: pa.Table) -> pa.Table:
        """Index a shard's suffixes in batches and send the duplicate spans to their blocks."""
        index = TieredSuffixIndex()
        span_arrays = []
        pending = []
        pending_size = 0
        for messages in unpack_messages(received):
            if messages.senders[0] == _SAVED_LEVELS:
                index = TieredSuffixIndex(
                    [self._load(bytes(path).decode()) for path in messages.fields]
                )
                continue
            *columns, context, spans = messages.fields
            span_arrays.append(spans.reshape(-1, 3))
            pending.append(Suffixes.from_arrays([context, *columns], self.length))
            pending_size += pending[-1].size
            if pending_size >= self.batch_suffixes:
                span_arrays.append(index.add(suffix_array(pending)))
                pending, pending_size = [], 0
        if pending:
            span_arrays.append(index.add(suffix_array(pending)))

        shard_id = get_part_id(received)
        doc_ids, starts, ends = _merge_spans(span_arrays).T
        block_ids = part_for_id(doc_ids, self.blocks)
        replies = self.post.send(
            MessageBatch.of(shard_id, block_ids, doc_ids, starts, ends - starts)
        )
        if self.folder is None:
            return replies
        manifest = MessageBatch.of(_SAVED_LEVELS, np.array([shard_id]))
        for level in index.levels:
            path = np.frombuffer(self._save(level).encode(), np.uint8)
            manifest = manifest.with_field(path, np.array([len(path)]))
        return pa.concat_tables([replies, pack_messages(manifest, manifest.receivers)])

    def _load(self, path: str) -> IndexLevel:
        with open_file(*path.rsplit("/", 1)) as source:
            return IndexLevel.of(
                Suffixes.from_arrays(unpack(source.read()), self.length), path
            )

    def _save(self, level: IndexLevel) -> str:
        """Persist a level and return its path. An unchanged level reuses its existing file."""
        if level.file:
            return level.file
        name = unique_attempt_filename(f"level-{level.array.size.bit_length()}", "zst")
        with create(self.folder, name) as sink:
            sink.write(pack(level.array.to_arrays()))
        return f"{self.folder}/{name}"


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 100,
    *,
    earlier: str | None = None,
    save_to: str | None = None,
    shards: int | None = None,
    block_bytes: int = 8 << 20,
    batch_suffixes: int = 1 << 15,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by byte offset. Substrings never cross documents,
    may overlap, and are matched in the original input. Returns every row with its original size
    ``n_bytes``, the maximal removed ``spans`` as byte offsets, and the remaining ``kept_bytes``.
    The spans are also removed from ``text``, along with any character they partially cover.

    Null texts stay null. Null ids sort last, and rows with the same id are ordered by text, so the
    second of two identical rows is the duplicate.

    ``save_to`` is a new folder to persist the index in. Pass it as ``earlier`` in the next
    incremental run, whose ids must all be greater. A saved index references unchanged levels of
    previous indexes and keeps the first run's number of ``shards``, so allow one shard per 12 MB of
    text expected across all runs.
    """
    if not ANCHOR_BYTES <= length <= 4096:
        raise ValueError(f"the length must be from {ANCHOR_BYTES} to 4096 bytes")
    spark = docs.sparkSession
    total_bytes = total_text_bytes(docs)
    num_blocks = choose_part_count(docs, total_bytes, block_bytes)
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID))

    def build_blocks() -> DataFrame:
        return assign_blocks(docs, num_blocks, part_for_id(doc_id, num_blocks))

    if earlier is None:
        shards = shards or choose_part_count(docs, total_bytes, _SHARD_BYTES)
        last_id = None
        sample = build_blocks().filter("part = 0").groupBy("part")
        frequent_slots = (
            sample.applyInArrow(_find_frequent_slots, "slot int")
            .toArrow()["slot"]
            .to_pylist()
        )
    else:
        saved_length, shards, frequent_slots, last_id = spark.read.parquet(
            f"{earlier}/layout"
        ).first()
        if (
            saved_length != length
            or not docs.filter(doc_id <= F.lit(last_id)).isEmpty()
        ):
            raise ValueError(
                f"{earlier} needs a length of {saved_length} and ids over {last_id}"
            )
    if save_to is not None:
        save_to = qualify_path(spark, save_to)
        if folder_exists(spark, save_to):
            raise FileExistsError(f"{save_to} exists already")
        make_folder(spark, save_to)

    router = ShuffleRouter(max(num_blocks, shards), fan_out)
    job = _SuffixDedupJob(
        length, shards, frequent_slots, num_blocks, batch_suffixes, save_to, router
    )
    packets = group_by_part(build_blocks(), num_blocks).applyInArrow(
        lambda block: job.index_block(block), PACKET_SCHEMA
    )
    packets = router.forwarded(packets)
    is_manifest = F.col("sender") == _SAVED_LEVELS
    if earlier is not None:
        packets = packets.unionByName(
            spark.read.parquet(f"{earlier}/shards").filter(is_manifest)
        )
    spans = group_by_part(packets, shards).applyInArrow(
        lambda received: job.scan_shard(received), PACKET_SCHEMA
    )
    if save_to is not None:
        spans = write_and_read(spans, f"{save_to}/shards").filter(~is_manifest)
        last_id = docs.agg(F.greatest(F.max(doc_id), F.lit(last_id))).first()[0]
        layout = [(length, shards, frequent_slots, last_id)]
        create_small_df(
            spark, layout, StructType.fromDDL(_LAYOUT_SCHEMA)
        ).write.parquet(f"{save_to}/layout")

    schema = build_output_schema(
        build_blocks(),
        "text string, kept_bytes binary, n_bytes long, spans array<struct<start: long, end: long>>",
    )
    cogrouped = group_by_part(build_blocks(), num_blocks).cogroup(
        router.delivered(spans, num_blocks)
    )
    deduped = cogrouped.applyInArrow(_remove_spans, schema)
    return unpack_row(deduped, **{name: F.col(name) for name in schema.names[1:]})
