"""NumPy views of Arrow data, for vectorized text processing within tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def uncovered_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions outside the given sorted, disjoint spans."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into balanced, contiguous slices of total size at most ``limit`` plus one item."""
    offsets = lengths_to_offsets(sizes)
    num_chunks = offsets[-1] // limit + 1
    starts = np.flatnonzero(
        run_start_mask(offsets[:-1] // (offsets[-1] // num_chunks + 1))
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def to_single_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return a batch or table column as a single array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened values and list lengths. Null lists are treated as empty."""
    lists = to_single_array(lists)
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class WordSpans(NamedTuple):
    """Start and end byte positions of words, with offsets that group the words by text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBuffer(NamedTuple):
    """A contiguous byte buffer of concatenated texts, with the offset of each."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Create a view of a string or binary column. Nulls are treated as empty texts."""
        array = to_single_array(column.cast(pa.large_binary())).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self, data_type: pa.DataType = pa.string()) -> pa.Array:
        """Convert the texts to an Arrow string or binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(data_type, len(self.offsets) - 1, buffers)

    def words(self) -> WordSpans:
        """Find all word spans. Words never cross text boundaries."""
        in_word = ~is_space(self.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Self:
        """Return a copy with the given sorted, disjoint byte spans removed."""
        removed_bytes = lengths_to_offsets(ends - starts)
        spans_started = np.searchsorted(starts, self.offsets)
        overhang = np.maximum(np.append(0, ends)[spans_started] - self.offsets, 0)
        remaining_data = self.data[uncovered_mask(starts, ends, len(self.data))]
        return type(self)(
            remaining_data, self.offsets - removed_bytes[spans_started] + overhang
        )


def split_words(column: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return a flat array of words with per-text offsets."""
    lists = pc.ascii_split_whitespace(to_single_array(column).fill_null(""))
    tokens = lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    words = tokens if non_empty.all() else tokens.filter(non_empty)
    return words, lengths_to_offsets(non_empty)[lists.offsets.to_numpy()]


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so each holds at most roughly ``max_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in chunk_slices(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


class EncodingCache:
    """Per-partition cache that encodes each distinct word once. Cleared when over capacity."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], capacity: int = 1 << 21
    ) -> None:
        self._encode = encode
        self._capacity = capacity
        self._clear()

    def _clear(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def joined_ids(self, words: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Return the concatenated token ids for each group of words delimited by ``offsets``."""
        if len(self._words) > self._capacity:
            self._clear()
        dict_encoded = words.cast(pa.string()).dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        uncached_words = dict_encoded.dictionary.filter(cache_indices < 0)
        if len(uncached_words):
            cache_indices[cache_indices < 0] = len(self._words) + np.arange(
                len(uncached_words)
            )
            self._words = pa.concat_arrays([self._words, uncached_words])
            self._ids = pa.concat_arrays([self._ids, self._encode(uncached_words)])
        ids_per_word = self._ids.take(cache_indices).take(dict_encoded.indices)
        return build_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[offsets]
        )
