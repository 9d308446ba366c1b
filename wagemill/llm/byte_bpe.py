"""Byte-level BPE implemented as recursive SQL on an embedded DuckDB in each partition.

Texts are pre-tokenized into words with the vocabulary's pattern. Each distinct word in a partition
is exploded to one row per byte. A recursive query joins these rows to the merge table and merges
each word's leftmost lowest-rank pair until no mergeable pair remains. Decoding is an ordered
aggregation. Neither encoding nor decoding requires a shuffle.
"""

import base64
import re
import sys
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from typing import NamedTuple, Self

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import NormalizedString, Regex

from wagemill.llm.arrays import (
    EncodingCache,
    TextBuffer,
    flatten_lists,
    is_space,
    build_list_array,
    merge_spans,
    lengths_to_offsets,
    to_single_array,
    concat_ranges,
    chunk_slices,
)
from wagemill.llm.frames import columns_except, unpack_row

# Pre-tokenization pattern used with byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_BATCH_BYTES = 3 << 20
_QUERY_ROWS = 200_000
_LONG_WORD_BYTES = 128

# Each row also stores the next token, so an iteration needs no window function.
_MERGE_LEFTMOST_PAIR_SQL = """
WITH RECURSIVE state AS (
    SELECT word, place, token, successor, false AS done FROM letters
    UNION ALL
    SELECT word,
           CASE WHEN place > chosen THEN place - 1 ELSE place END,
           CASE WHEN place = chosen + 1 THEN merged ELSE token END,
           CASE WHEN place = chosen - 1 THEN merged ELSE successor END,
           chosen IS NULL
    FROM state LEFT JOIN (
        SELECT word, (best >> 32)::INT AS merged, (best & 4294967295)::INT AS chosen
        FROM (SELECT word, min((merged::BIGINT << 32) + place) AS best
              FROM state JOIN merges USING (token, successor)
              WHERE NOT done GROUP BY word)
    ) USING (word)
    WHERE NOT done AND place IS DISTINCT FROM chosen
)
SELECT word, place, token FROM state WHERE done
"""

# A merge only creates higher-rank pairs, so the other occurrences of the leftmost pair would be
# merged next. Merging them in the same iteration (every second one where they overlap) gives the
# same tokens and avoids a million iterations for a million-byte word.
_MERGE_ALL_OCCURRENCES_SQL = """
WITH RECURSIVE state AS (
    SELECT word, place, token, false AS done FROM letters
    UNION ALL (
        WITH pairs AS (
            SELECT *, lead(token) OVER (PARTITION BY word ORDER BY place) AS successor
            FROM state WHERE NOT done
        ), ranked AS (
            SELECT *, min(merged) OVER (PARTITION BY word) AS best
            FROM pairs LEFT JOIN merges USING (token, successor)
        ), marked AS (
            SELECT *, (place - max(CASE WHEN merged = best THEN -1 ELSE place END)
                               OVER (PARTITION BY word ORDER BY place)) % 2 AS contracts
            FROM ranked
        )
        SELECT word, (place + contracts - sum(contracts) OVER along)::INT,
               CASE WHEN contracts = 1 THEN merged ELSE token END, best IS NULL
        FROM marked
        WINDOW along AS (PARTITION BY word ORDER BY place)
        QUALIFY lag(contracts, 1, 0) OVER along = 0
    )
)
SELECT word, place, token FROM state WHERE done
"""

_DECODE_SQL = """
SELECT line, list(spelling ORDER BY place) AS spellings
FROM tokens JOIN vocabulary USING (token)
GROUP BY line
"""


@cache
def _expand_unicode_classes(pattern: str) -> str:
    """Expand the pattern's Unicode classes into explicit code point ranges for ``re``.

    The ranges come from the tokenizers library, whose Unicode version matches other BPE encoders.
    Python's version is older and would split recently added letters differently.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))

    def class_to_ranges(unicode_class: str) -> str:
        class_chars = NormalizedString(all_chars)
        class_chars.replace(Regex(f"[^{unicode_class}]+"), "")
        code_points = np.array([*map(ord, class_chars.normalized)])
        ranges = zip(*merge_spans(code_points, code_points + 1))
        return "".join(f"\\U{start:08x}-\\U{stop - 1:08x}" for start, stop in ranges)

    def expand_match(match: re.Match) -> str:
        negated = r"\s" if match[0] == r"\S" else match[1]
        return (
            f"[^{class_to_ranges(negated)}]"
            if negated
            else f"[{class_to_ranges(match[0])}]"
        )

    return re.sub(r"\[\^(.*?)\]|\\p\{\w\}|\\[sS]", expand_match, pattern)


class Vocabulary(NamedTuple):
    """The token table, merge table and pre-tokenization pattern of a trained byte-level BPE."""

    tokens: pa.Table
    merges: pa.Table
    pattern: str

    @classmethod
    def from_rank_file(cls, path: str) -> Self:
        """Load a file with one Base64 token and its rank per line. The rank is also the token id."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token_b64): int(rank) for token_b64, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{path} lacks a token for some single byte")
        merges = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T
        return cls(
            pa.table(
                {"token": pa.array(ranks.values(), pa.int32()), "spelling": list(ranks)}
            ),
            pa.table(dict(zip(("token", "successor", "merged"), columns))),
            _expand_unicode_classes(SPLIT_PATTERN),
        )

    def connect(self) -> duckdb.DuckDBPyConnection:
        """Open a per-task in-memory database with the ``vocabulary`` and ``merges`` tables."""
        database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        database.from_arrow(self.tokens).create("vocabulary")
        database.from_arrow(self.merges).create("merges")
        return database


class Encoder:
    """Encodes the texts of one partition."""

    def __init__(
        self, vocabulary: Vocabulary, database: duckdb.DuckDBPyConnection
    ) -> None:
        self._database = database
        self._tokens = vocabulary.tokens
        self._byte_tokens = self._whole_tokens(
            pa.array([bytes([byte]) for byte in range(256)])
        )
        self._split = re.compile(vocabulary.pattern).findall
        self._phrases = EncodingCache(self._encode_phrases)
        self._words = EncodingCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text.

        No pattern match crosses from non-whitespace into whitespace. Splitting at those boundaries
        first yields short, repetitive phrases, so the pattern only runs on the distinct ones.
        """
        data, offsets = TextBuffer.of(texts)
        space_mask = is_space(data)
        splits = np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1
        is_ambiguous = (data[splits - 1] >= 0x80) & np.isin(
            data[splits - 2], _MULTIBYTE_SPACE_BYTES
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[splits[~is_ambiguous]] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        phrases = TextBuffer(data, boundaries).to_arrow()
        return self._phrases.joined_ids(phrases, np.searchsorted(boundaries, offsets))

    def _encode_phrases(self, phrases: pa.Array) -> pa.ListArray:
        words = pa.array(map(self._split, phrases.to_pylist()), pa.list_(pa.string()))
        return self._words.joined_ids(words.values, words.offsets.to_numpy())

    def _whole_tokens(self, words: pa.Array) -> np.ndarray:
        """Look up each word's token id, returning -1 if the word is not a single token."""
        indices = pc.index_in(
            words.cast(pa.binary()), to_single_array(self._tokens["spelling"])
        )
        return self._tokens["token"].take(indices).fill_null(-1).to_numpy()

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_tokens = self._whole_tokens(words)
        word_buffer = TextBuffer.of(words)
        lengths = np.diff(word_buffer.offsets)
        matched_indices = np.flatnonzero(word_tokens >= 0)
        results = [
            (
                matched_indices,
                np.zeros_like(matched_indices),
                word_tokens[matched_indices],
            )
        ]
        for query, length_mask in (
            (_MERGE_LEFTMOST_PAIR_SQL, lengths <= _LONG_WORD_BYTES),
            (_MERGE_ALL_OCCURRENCES_SQL, lengths > _LONG_WORD_BYTES),
        ):
            unmatched_indices = np.flatnonzero(length_mask & (word_tokens < 0))
            for chunk in chunk_slices(lengths[unmatched_indices], _QUERY_ROWS):
                results.append(
                    self._contract(query, word_buffer, unmatched_indices[chunk])
                )
        word_indices, positions, tokens = map(np.concatenate, zip(*results))
        offsets = lengths_to_offsets(np.bincount(word_indices, minlength=len(words)))
        ids = np.empty(len(tokens), np.int32)
        ids[offsets[word_indices] + positions] = tokens
        return build_list_array(ids, offsets)

    def _contract(
        self, query: str, words: TextBuffer, indices: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        lengths = np.diff(words.offsets)[indices]
        tokens = self._byte_tokens[
            words.data[concat_ranges(words.offsets[indices], lengths)]
        ]
        successors = np.roll(tokens, -1)
        successors[np.cumsum(lengths) - 1] = -1
        columns = {
            "word": np.repeat(indices, lengths).astype(np.int32),
            "place": concat_ranges(0, lengths).astype(np.int32),
            "token": tokens,
            "successor": successors,
        }
        self._database.register("letters", pa.table(columns))
        return tuple(self._database.execute(query).fetchnumpy().values())


def _decode_ids(database: duckdb.DuckDBPyConnection, ids: pa.Array) -> pa.Array:
    tokens, lengths = flatten_lists(ids)
    columns = {
        "line": np.repeat(np.arange(len(ids), dtype=np.int32), lengths),
        "place": np.arange(len(tokens), dtype=np.int32),
        "token": tokens,
    }
    database.register("tokens", pa.table(columns))
    decoded = database.sql(_DECODE_SQL).to_arrow_table()
    token_bytes = to_single_array(decoded["spellings"])
    token_buffer = TextBuffer.of(token_bytes.flatten())
    if len(token_buffer.offsets) - 1 != len(tokens):
        raise ValueError("some ids are not in the vocabulary")
    offsets = token_buffer.offsets[
        lengths_to_offsets(pc.list_value_length(token_bytes).to_numpy())
    ]
    order = pc.index_in(
        np.arange(len(ids), dtype=np.int32), to_single_array(decoded["line"])
    )
    return (
        TextBuffer(token_buffer.data, offsets)
        .to_arrow(pa.binary())
        .take(order)
        .fill_null(b"")
    )


def _decode_batches(
    database: duckdb.DuckDBPyConnection, batch: pa.RecordBatch, ids: pa.Array
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_slices(flatten_lists(ids)[1], _QUERY_ROWS):
        yield batch[chunk].append_column("decoded", _decode_ids(database, ids[chunk]))


def _with_arrow_columns(df: DataFrame, map_fn: Callable, added_ddl: str) -> DataFrame:
    """Add the columns that ``map_fn`` appends to Arrow batches of packed ``row`` structs."""
    added_schema = StructType.fromDDL(added_ddl)
    packed = df.select(F.struct(*columns_except(df)).alias("row"))
    mapped = packed.mapInArrow(map_fn, StructType([*packed.schema, *added_schema]))
    return unpack_row(mapped, **{name: F.col(name) for name in added_schema.names})


def encode(
    docs: DataFrame, vocabulary: Vocabulary, and_decode: bool = False
) -> DataFrame:
    """Tokenize each full ``text`` into an ``ids`` column, without special tokens.

    Rows are encoded independently, regardless of their id. Null or empty text yields no tokens.
    Ties between equal pairs in a word go to the leftmost. With ``and_decode``, the same pass also
    adds the output of ``decode``, for verifying a lossless round trip.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with vocabulary.connect() as database:
            encoder = Encoder(vocabulary, database)
            for batch in batches:
                texts = batch["row"].field("text")
                for chunk in chunk_slices(
                    pc.binary_length(texts).fill_null(0).to_numpy(), _BATCH_BYTES
                ):
                    encoded = batch[chunk].append_column(
                        "ids", encoder.encode(texts[chunk])
                    )
                    yield from (
                        _decode_batches(database, encoded, encoded["ids"])
                        if and_decode
                        else [encoded]
                    )

    added_ddl = "ids array<int>, decoded binary" if and_decode else "ids array<int>"
    return _with_arrow_columns(docs, encode_partition, added_ddl)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column.

    A null or empty list decodes to empty bytes. An out-of-vocabulary id fails the job.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with vocabulary.connect() as database:
            for batch in batches:
                yield from _decode_batches(database, batch, batch["row"].field("ids"))

    return _with_arrow_columns(df, decode_partition, "decoded binary")
