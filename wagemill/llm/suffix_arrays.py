"""Sparse suffix arrays, and the tiered (LSM-style) index of them that each task maintains.

Sorting the suffix at every byte would take many times the size of the text. Instead, each substring
of ``length`` bytes selects an *anchor* (a minimizer): its leftmost 16 bytes with the smallest hash.
Equal substrings select the same anchor at the same offset, and about forty adjacent substrings
share one. Only the suffixes at anchors are sorted, each with the surrounding bytes its substrings
cover. Every duplicate of ``length`` bytes is still found, by comparing bytes rather than hashes.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wagemill.llm.arrays import (
    TextBuffer,
    sliding_uint64,
    merge_spans,
    uncovered_mask,
    concat_ranges,
    run_start_mask,
)

ANCHOR_BYTES = 16
SLOT_BITS = 20

_CHUNK_SIZE = 1 << 15
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _hash_anchors(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash anchors that are given as two 64-bit halves."""
    hashes = first * _HASH_MULTIPLIERS[0]
    hashes ^= hashes >> np.uint64(32)
    hashes += second
    hashes *= _HASH_MULTIPLIERS[1]
    return hashes


def sliding_anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hash the candidate anchor at each byte offset."""
    values = sliding_uint64(data)[: max(len(data) - 7, 0)].copy()
    return _hash_anchors(values[:-8], values[8:])


def hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    """Map anchor hashes to slots in a table of ``2 ** SLOT_BITS`` flags."""
    return (hashes >> np.uint64(24)).view(np.int64) & (1 << SLOT_BITS) - 1


def _select_anchors(
    texts: TextBuffer, length: int, frequent_mask: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, per chunk, rows of an anchor and the first and last start of substrings selecting it.

    An anchor whose slot is set in ``frequent_mask`` is selected only if there is no alternative.
    """
    data, offsets = texts
    tail_starts = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_valid_start = uncovered_mask(tail_starts, offsets[1:], len(data))
    for base in range(0, len(data) - length + 1, _CHUNK_SIZE):
        hashes = sliding_anchor_hashes(data[base : base + _CHUNK_SIZE + length - 1])
        ranks = hashes >> np.uint64(33) << np.uint64(32)
        ranks |= np.arange(len(ranks), dtype=np.uint64)
        ranks[np.flatnonzero(frequent_mask.take(hashes_to_slots(hashes)))] |= np.uint64(
            1 << 63
        )
        width = 1
        while step := min(width, length - ANCHOR_BYTES + 1 - width):
            ranks = np.minimum(ranks[:-step], ranks[step:])
            width = width + step
        anchors = ranks.astype(np.uint32)
        valid = is_valid_start[base : base + len(ranks)]
        first_starts = np.flatnonzero(run_start_mask(anchors, valid))
        last_starts = np.append(first_starts[1:], len(ranks)) - 1
        yield base + np.column_stack(
            [anchors[first_starts], first_starts, last_starts]
        )[valid[first_starts]]


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _adjacent_lcp_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each byte row and the previous row."""
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=differs[1:, :-1])
    return differs.argmax(axis=1)


class Suffixes(NamedTuple):
    """Suffixes that start at anchors. In a suffix array they are sorted lexicographically.

    Each row of ``context`` has its anchor at a fixed column, with ``behind`` bytes of text before
    that column, ``ahead`` bytes starting at it, and zero padding on both sides. ``doc`` and
    ``position`` locate the anchor in the corpus.
    """

    context: np.ndarray
    behind: np.ndarray
    ahead: np.ndarray
    doc: np.ndarray
    position: np.ndarray

    @property
    def size(self) -> int:
        return len(self.doc)

    @property
    def length(self) -> int:
        """The substring length used to select these anchors."""
        return (self.context.shape[1] + ANCHOR_BYTES) // 2

    def leading(self, num_bytes: int) -> np.ndarray:
        """Return the first ``num_bytes`` bytes of each suffix."""
        return self.context[:, self.length - ANCHOR_BYTES :][:, :num_bytes]

    def take(self, rows: np.ndarray) -> Self:
        return type(self)(*(column[rows] for column in self))

    def shards(self, num_shards: int) -> np.ndarray:
        """Return each suffix's shard id, hash-partitioning by anchor."""
        halves = np.ascontiguousarray(self.leading(ANCHOR_BYTES)).view("<u8")
        return (_hash_anchors(halves[:, 1], halves[:, 0]) >> np.uint64(24)) % np.uint64(
            num_shards
        )

    def to_arrays(self) -> list[np.ndarray]:
        """Serialize to flat, unpadded arrays for shuffling or storage."""
        return [
            self.context[_text_mask(self.behind, self.ahead, self.length)],
            *self[1:],
        ]

    @classmethod
    def from_arrays(cls, arrays: Sequence[np.ndarray], length: int) -> Self:
        mask = _text_mask(arrays[1], arrays[2], length)
        context = np.zeros(mask.shape, np.uint8)
        context[mask] = arrays[0]
        return cls(context, *arrays[1:])


def _text_mask(behind: np.ndarray, ahead: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the ``context`` cells that hold text rather than padding."""
    columns = np.arange(ANCHOR_BYTES - length, length)
    counts = np.arange(length + 1)[:, None]
    return (columns >= -counts)[behind] & (columns < counts)[ahead]


def suffix_array(parts: Sequence[Suffixes]) -> Suffixes:
    """Concatenate and sort suffixes lexicographically. Presorted parts only need merging."""
    combined = Suffixes(*map(np.concatenate, zip(*parts)))
    return combined.take(
        np.argsort(_as_strings(combined.leading(combined.length)), kind="stable")
    )


def generate_suffixes(
    texts: TextBuffer,
    doc_ids: np.ndarray,
    doc_offsets: np.ndarray,
    length: int,
    frequent_mask: np.ndarray,
    batch_size: int,
) -> Iterator[Suffixes]:
    """Yield the suffixes at all anchors in ``texts``, in batches of about ``batch_size``.

    Text ``i`` belongs to document ``doc_ids[i]``, whose positions are relative to byte
    ``doc_offsets[i]``.
    """
    anchor_column = length - ANCHOR_BYTES
    context_windows = sliding_window_view(
        np.pad(texts.data, (anchor_column, length)), anchor_column + length
    )

    def extract_suffixes(anchor_chunks: list[np.ndarray]) -> Suffixes:
        anchors, first_starts, last_starts = np.concatenate(anchor_chunks).T
        behind = (anchors - first_starts).astype(np.int16)
        ahead = (last_starts + length - anchors).astype(np.int16)
        context = context_windows[anchors]
        context *= _text_mask(behind, ahead, length).view(np.uint8)
        text_indices = np.searchsorted(texts.offsets, anchors, side="right") - 1
        return Suffixes(
            context,
            behind,
            ahead,
            doc_ids[text_indices],
            anchors - doc_offsets[text_indices],
        )

    pending, pending_size = [], 0
    for anchor_chunk in _select_anchors(texts, length, frequent_mask):
        pending.append(anchor_chunk)
        pending_size += len(anchor_chunk)
        if pending_size >= batch_size:
            yield extract_suffixes(pending)
            pending, pending_size = [], 0
    if pending_size:
        yield extract_suffixes(pending)


def find_repeats(array: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Scan a suffix array for substrings that also occur earlier in the corpus.

    Returns the duplicate spans as ``(doc, start, end)`` rows, and a mask of the suffixes to keep
    because they cover at least one substring that is not a duplicate.

    Two substrings that start ``j`` bytes before their anchors are equal if their suffixes share
    ``length - j`` bytes and their left contexts share ``j``. Each condition holds over a contiguous
    range: the first in the suffix array, the second in the sorted reversed left contexts.
    """
    length = array.length
    anchor_column = array.length - ANCHOR_BYTES
    keep_mask = np.ones(array.size, bool)
    is_run_start = run_start_mask(
        *np.ascontiguousarray(array.leading(ANCHOR_BYTES)).view("<u8").T
    )
    rows = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
    if not len(rows):
        return np.empty((0, 3), np.int64), keep_mask
    candidates = array.take(rows)

    forward_lcp = _adjacent_lcp_lengths(candidates.leading(length))
    reversed_texts = np.ascontiguousarray(candidates.context[:, length - 1 :: -1])
    order = np.argsort(_as_strings(reversed_texts), kind="stable")
    backward_lcp = _adjacent_lcp_lengths(reversed_texts[order]) - ANCHOR_BYTES
    backward_rank = np.argsort(order)

    min_shift = length - np.minimum(
        np.maximum(forward_lcp, np.roll(forward_lcp, -1)), candidates.ahead
    )
    max_shift = np.minimum(
        np.maximum(backward_lcp, np.roll(backward_lcp, -1))[backward_rank],
        candidates.behind,
    )
    corpus_order = np.flatnonzero(min_shift <= max_shift)
    corpus_order = corpus_order[
        np.lexsort((candidates.position[corpus_order], candidates.doc[corpus_order]))
    ]
    min_shift = min_shift[corpus_order]
    max_shift = max_shift[corpus_order]

    duplicate_counts, first_shift, last_shift = np.zeros((3, candidates.size), np.int64)
    for j in range(min_shift.min(initial=anchor_column), max_shift.max(initial=-1) + 1):
        active = corpus_order[(min_shift <= j) & (j <= max_shift)]
        groups = np.cumsum(forward_lcp < length - j)[active] * (candidates.size + 1)
        groups += np.cumsum(backward_lcp < j)[backward_rank[active]]
        duplicates = np.delete(active, np.unique(groups, return_index=True)[1])
        first_shift[duplicates[duplicate_counts[duplicates] == 0]] = j
        last_shift[duplicates] = j
        duplicate_counts[duplicates] += 1

    keep_mask[rows] = duplicate_counts <= candidates.behind + candidates.ahead - length
    spans = np.column_stack(
        [
            candidates.doc,
            candidates.position - last_shift,
            candidates.position - first_shift + length,
        ]
    )
    return spans[duplicate_counts > 0], keep_mask


class IndexLevel(NamedTuple):
    """One level of a tiered index: its suffix array, each suffix's anchor, and its file if saved."""

    array: Suffixes
    anchors: np.ndarray
    file: str | None

    @classmethod
    def of(cls, array: Suffixes, file: str | None = None) -> Self:
        return cls(array, _as_strings(array.leading(ANCHOR_BYTES)), file)

    def starting_with(self, anchors: np.ndarray) -> Suffixes:
        """Return the suffixes that start with any of the sorted ``anchors``, preserving order."""
        starts = np.searchsorted(self.anchors, anchors)
        is_present = self.anchors.take(starts, mode="clip") == anchors
        ends = np.searchsorted(self.anchors, anchors[is_present], side="right")
        starts, ends = merge_spans(starts[is_present], ends)
        return self.array.take(concat_ranges(starts, ends - starts))


class TieredSuffixIndex:
    """An LSM-style index of suffix arrays whose sizes decrease by powers of two.

    There are O(log n) levels, and each suffix is merged O(log n) times.
    """

    def __init__(self, levels: Sequence[IndexLevel] = ()) -> None:
        self.levels = list(levels)

    def add(self, batch: Suffixes) -> np.ndarray:
        """Merge-scan a batch's suffix array against all levels, and index its new suffixes.

        Returns the spans from ``find_repeats``. Batches may arrive in any order: if a batch has the
        earlier of two equal substrings, the already indexed one is reported as the duplicate.
        """
        anchors = IndexLevel.of(batch).anchors
        parts = [batch, *(level.starting_with(anchors) for level in self.levels)]
        combined = Suffixes(*map(np.concatenate, zip(*parts)))
        order = np.argsort(
            _as_strings(combined.leading(combined.length)), kind="stable"
        )
        spans, keep_mask = find_repeats(combined.take(order))
        self._insert(batch.take(np.sort(order[keep_mask & (order < batch.size)])))
        return spans

    def _insert(self, array: Suffixes) -> None:
        while (
            self.levels
            and self.levels[-1].array.size.bit_length() <= array.size.bit_length()
        ):
            array = suffix_array([self.levels.pop().array, array])
        if array.size:
            self.levels.append(IndexLevel.of(array))
