"""Remove all occurrences of duplicated passages, using a count-min sketch as a prefilter.

1. Each block of documents counts its sliding word windows in a count-min sketch.
2. The sketches are summed. Their width scales with the corpus, so the merged sketch never
   saturates. No machine holds all of it: a block sends only its non-zero counters, and each task
   merges one slice of the counters and reports to each block which of its counters reached two.
3. A window whose counters all reached two is a duplicate candidate. Counters only overestimate, so
   there are no false negatives. Only candidates are shuffled and grouped by 128-bit fingerprint.
4. Each block drops the words in its confirmed duplicate windows.

A block sends each counter and each fingerprint once, which limits skew: even the most frequent
passage costs a task one entry per block. Texts are shuffled only once.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagemill.llm.arrays import (
    TextBuffer,
    WordSpans,
    sliding_uint64,
    merge_spans,
    lengths_to_offsets,
    uncovered_mask,
    concat_ranges,
    run_start_mask,
)
from wagemill.llm.blocks import (
    group_by_part,
    assign_blocks,
    sort_block,
    get_part_id,
    build_output_schema,
)
from wagemill.llm.frames import choose_part_count, total_text_bytes, unpack_row
from wagemill.llm.parcels import (
    FAN_OUT,
    PACKET_SCHEMA,
    MessageBatch,
    ShuffleRouter,
    gathered,
    unpack_messages,
)

# Two pairs of odd multipliers, one for each 64-bit half of a fingerprint.
_HASH_MULTIPLIERS = np.array(
    [
        [0xBF58476D1CE4E5B9, 0x94D049BB133111EB],
        [0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53],
    ],
    np.uint64,
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_COUNTERS_PER_SLICE = 1 << 25


def _combined(
    left: np.ndarray, right: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Hash ordered pairs of 64-bit values."""
    mixed = left * multipliers[0]
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    mixed *= multipliers[1]
    mixed ^= mixed >> np.uint64(32)
    return mixed


def window_fingerprints(
    texts: TextBuffer, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's starting word index and the two 64-bit halves of its fingerprint.

    Words are hashed eight bytes at a time. The hashes are then combined over runs of words that
    double in length, until two overlapping runs cover a window.
    """
    words = texts.words()
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - length + 1, 0)
    )
    fingerprints = np.empty((2, len(window_starts)), np.uint64)
    if not len(window_starts):
        return window_starts, fingerprints
    chunk_counts = (words.ends - words.starts + 7) >> 3
    chunk_starts = np.repeat(words.starts, chunk_counts) + 8 * concat_ranges(
        0, chunk_counts
    )
    remaining_bytes = np.repeat(words.ends, chunk_counts) - chunk_starts
    values = (
        sliding_uint64(texts.data)[chunk_starts]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    remaining_bytes = remaining_bytes.view(np.uint64)
    for half, multipliers in zip(fingerprints, _HASH_MULTIPLIERS):
        hashes = _combined(values, remaining_bytes * multipliers[1], multipliers)
        hashes = np.add.reduceat(hashes, lengths_to_offsets(chunk_counts)[:-1])
        run_length = 1
        while step := min(run_length, length - run_length):
            hashes = _combined(hashes[:-step], hashes[step:], multipliers)
            run_length = run_length + step
        half[:] = hashes[window_starts]
    return window_starts, fingerprints


def _find_duplicate_fingerprints(
    high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one representative per distinct fingerprint, and all non-unique entries."""
    order = np.argsort(high)
    if not np.array_equal(
        run_start_mask(high[order]), run_start_mask(high[order], low[order])
    ):
        order = np.lexsort((low, high))
    is_run_start = run_start_mask(high[order], low[order])
    is_representative, is_duplicate = np.empty((2, len(order)), bool)
    is_representative[order], is_duplicate[order] = is_run_start, ~(
        is_run_start & np.roll(is_run_start, -1)
    )
    return is_representative, is_duplicate


def _removed_byte_spans(
    texts: TextBuffer, words: WordSpans, keep_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte spans of removed words, including trailing whitespace in the same text."""
    removed = np.flatnonzero(~keep_mask)
    text_ends = texts.offsets[np.searchsorted(words.offsets, removed, side="right")]
    next_starts = np.append(words.starts[1:], len(texts.data))[removed]
    return merge_spans(words.starts[removed], np.minimum(next_starts, text_ends))


@dataclass(frozen=True)
class DuplicateWindowFinder:
    """The deduplication stages for a given window length and sketch dimensions."""

    window: int
    depth: int
    width: int
    slices: int
    post: ShuffleRouter

    @property
    def slice_size(self) -> int:
        return -(-self.depth * self.width // self.slices)

    def _windows(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's starting word, fingerprint and counter index in every sketch row."""
        window_starts, fingerprints = window_fingerprints(
            TextBuffer.of(sort_block(block)["text"]), self.window
        )
        rows = np.arange(self.depth, dtype=np.uint64)[:, None]
        width = np.uint64(self.width)
        counters = (fingerprints[0] + rows * fingerprints[1]) % width + rows * width
        return window_starts, fingerprints, counters.view(np.int64)

    def sketch(self, block: pa.Table) -> pa.Table:
        """Build a block's sparse sketch: the offsets and counts of non-zero counters, by slice."""
        counters, counts = np.unique(self._windows(block)[2], return_counts=True)
        counts = np.minimum(counts, 2).astype(np.uint8)
        slice_ids, offsets = np.divmod(counters, self.slice_size)
        return self.post.send(
            MessageBatch.of(
                get_part_id(block), slice_ids, offsets.astype(np.uint32), counts
            )
        )

    def merge_slice(self, sketches: pa.Table) -> pa.Table:
        """Sum one slice of all sketches and report to each block which of its counters reach two."""
        requests = gathered(sketches)
        offsets, counts = requests.fields
        merged = np.zeros(self.slice_size, np.uint32)
        np.add.at(merged, offsets, counts.astype(np.uint32))
        return self.post.send(
            requests.replies().with_field(merged[offsets] > 1, requests.sizes[0])
        )

    def nominate(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        """Send each distinct candidate fingerprint to the task that verifies it.

        Windows duplicated within the block need no verification, so one task just relays them back.
        """
        if not len(replies):
            return self.post.send(
                MessageBatch.of(get_part_id(block), np.empty(0, np.int64))
            )
        window_starts, fingerprints, counters = self._windows(block)
        (meets_threshold,) = gathered(replies).fields
        inverse = np.unique(counters.ravel(), return_inverse=True)[1]
        is_candidate = meets_threshold[inverse].reshape(counters.shape).all(axis=0)
        window_starts, (high, low) = (
            window_starts[is_candidate].astype(np.int32),
            fingerprints[:, is_candidate],
        )
        is_representative, is_duplicate = _find_duplicate_fingerprints(high, low)
        high, low, unverified = (
            a[is_representative]
            for a in (high, low, np.where(is_duplicate, -1, window_starts))
        )
        messages = MessageBatch.of(
            get_part_id(block), low % np.uint64(self.slices), high, low, unverified
        )
        return self.post.send(messages.with_enclosure(window_starts[is_duplicate]))

    def confirm(self, candidates: pa.Table) -> pa.Table:
        """Group candidates by exact fingerprint and send each block its duplicate window starts."""
        requests = gathered(candidates)
        high, low, unverified, local_duplicates = requests.fields
        is_confirmed = _find_duplicate_fingerprints(high, low)[1] & (unverified >= 0)
        replies = requests.replies().with_field(
            unverified[is_confirmed], requests.totals(is_confirmed)
        )
        return self.post.send(replies.with_field(local_duplicates, requests.sizes[-1]))

    def rewrite(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        """Drop the words covered by duplicate windows."""
        block = sort_block(block)
        texts = TextBuffer.of(block["text"])
        words = texts.words()
        start_arrays = (
            field for messages in unpack_messages(replies) for field in messages.fields
        )
        window_starts = np.concatenate([np.empty(0, np.int64), *start_arrays])
        keep_mask = uncovered_mask(
            *merge_spans(window_starts, window_starts + self.window), len(words.starts)
        )
        deduped_texts = texts.without(
            *_removed_byte_spans(texts, words, keep_mask)
        ).to_arrow()
        return pa.table(
            {
                "row": block["row"],
                "text": pc.if_else(block["text"].is_valid(), deduped_texts, None),
                "n_words": np.diff(words.offsets),
                "n_removed": np.diff(lengths_to_offsets(~keep_mask)[words.offsets]),
            }
        )


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 35,
    depth: int = 2,
    counters_per_byte: float = 1.0,
    block_bytes: int = 6 << 20,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every run of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including the first and those within one document. Matches are
    found in the original input. Returns every row with its deduplicated ``text``, the original word
    count ``n_words``, and ``n_removed``. A word is removed with its trailing whitespace; all other
    whitespace is preserved.

    The sketch has ``depth`` rows of ``counters_per_byte`` counters per byte of text. Its dimensions
    affect only the number of candidates, never the result. Each row is a separate document
    regardless of its id, so duplicate rows match each other. Null texts stay null, and texts
    shorter than a window are unchanged.
    """
    if window < 1 or depth < 1:
        raise ValueError("the window and the depth must be positive")
    total_bytes = total_text_bytes(docs)
    width = int(total_bytes * counters_per_byte) + 1
    num_slices = choose_part_count(
        docs, max(depth * width, 2 * total_bytes), _COUNTERS_PER_SLICE
    )
    num_blocks = choose_part_count(docs, total_bytes, block_bytes)
    router = ShuffleRouter(max(num_blocks, num_slices), fan_out)
    finder = DuplicateWindowFinder(window, depth, width, num_slices, router)

    def build_blocks() -> DataFrame:
        return assign_blocks(docs, num_blocks, F.xxhash64("doc_id", "text"))

    def apply_per_slice(packets: DataFrame, stage: Callable) -> DataFrame:
        return router.delivered(packets, num_slices).applyInArrow(
            lambda received: stage(received), PACKET_SCHEMA
        )

    def apply_per_block(
        packets: DataFrame, stage: Callable, schema: StructType | str
    ) -> DataFrame:
        cogrouped = group_by_part(build_blocks(), num_blocks).cogroup(
            router.delivered(packets, num_blocks)
        )
        return cogrouped.applyInArrow(
            lambda block, received: stage(block, received), schema
        )

    sketches = group_by_part(build_blocks(), num_blocks).applyInArrow(
        lambda block: finder.sketch(block), PACKET_SCHEMA
    )
    estimates = apply_per_slice(sketches, finder.merge_slice)
    candidates = apply_per_block(estimates, finder.nominate, PACKET_SCHEMA)
    duplicates = apply_per_slice(candidates, finder.confirm)
    schema = build_output_schema(
        build_blocks(), "text string, n_words long, n_removed long"
    )
    deduped = apply_per_block(duplicates, finder.rewrite, schema)
    return unpack_row(deduped, **{name: F.col(name) for name in schema.names[1:]})
