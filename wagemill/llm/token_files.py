"""Read and write training token ids as Arrow stream files of fixed-length sequences.

Documents are tokenized in ``doc_id`` order, each followed by an end-of-document (EOD) token, and
packed into sequences. A folder holds one file per shard and a Parquet ``manifest`` that lists them.
Each row of a file is one sequence:

- ``input_ids``: a fixed-size list of the narrowest unsigned type that holds the vocabulary;
- ``attention_mask``: a fixed-size list of bits, false only where a shard's last row is padded;
- ``end_mask``: a fixed-size list of bits, true at each EOD token (its id may also occur in texts);
- ``doc_ids``: the documents that end in this sequence.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wagemill.folders import folder_exists, make_folder, qualify_path, write_and_read
from wagemill.llm.arrays import (
    EncodingCache,
    flatten_lists,
    build_list_array,
    lengths_to_offsets,
    split_batches,
    split_words,
)
from wagemill.llm.files import unique_attempt_filename, create, open_file
from wagemill.llm.frames import total_text_bytes, text_or_empty

MANIFEST_SCHEMA = "shard long, file string, n_sequences long, n_tokens long"
DOCUMENTS_SCHEMA = "doc_id long, start long, ids array<int>"

_BATCH_BYTES = 6 << 20
_TEXTS_PER_CALL = 2048
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PROBE_TEXT = "Words, WORDS  and\nmore words.\tIt's déjà vu, 42 times... "


class _TokenChunk(NamedTuple):
    """A contiguous chunk of a shard: token ids, EOD mask, and ids of the documents ending in it."""

    ids: np.ndarray
    ends: np.ndarray
    doc_ids: pa.Array

    @classmethod
    def none(cls, id_type: type) -> Self:
        return cls(np.empty(0, id_type), np.empty(0, bool), pa.array([], pa.int64()))

    def followed_by(self, other: Self) -> Self:
        doc_ids = pa.concat_arrays([self.doc_ids, other.doc_ids])
        return type(self)(
            np.append(self.ids, other.ids), np.append(self.ends, other.ends), doc_ids
        )

    def split(self, index: int) -> tuple[Self, Self]:
        num_head_docs = np.count_nonzero(self.ends[:index])
        head = type(self)(
            self.ids[:index], self.ends[:index], self.doc_ids[:num_head_docs]
        )
        return head, type(self)(
            self.ids[index:], self.ends[index:], self.doc_ids[num_head_docs:]
        )

    def as_sequences(self, length: int) -> pa.RecordBatch:
        def to_padded_rows(values: np.ndarray) -> pa.Array:
            padded = np.pad(values, (0, -len(values) % length))
            return pa.FixedSizeListArray.from_arrays(pa.array(padded), length)

        row_bounds = np.arange(0, len(self.ids) + length, length)
        doc_id_offsets = np.searchsorted(np.flatnonzero(self.ends), row_bounds)
        return pa.record_batch(
            {
                "input_ids": to_padded_rows(self.ids),
                "attention_mask": to_padded_rows(np.ones(len(self.ids), bool)),
                "end_mask": to_padded_rows(self.ends),
                "doc_ids": build_list_array(self.doc_ids, doc_id_offsets),
            }
        )


class _DocumentEncoder:
    """Tokenizes batches of documents."""

    def __init__(self, tokenizer_json: str, end_id: int, word_by_word: bool) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        self._end_id = end_id
        self._word_by_word = word_by_word
        max_token_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.id_type = np.uint16 if max_token_id < 1 << 16 else np.uint32

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        def encode_batch(batch: pa.Array) -> pa.Array:
            results = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            return pa.array([result.ids for result in results], _TOKEN_IDS_TYPE)

        starts = range(0, len(texts) + 1, _TEXTS_PER_CALL)
        return pa.concat_arrays(
            [encode_batch(texts.slice(start, _TEXTS_PER_CALL)) for start in starts]
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode word pieces, with a fast path for those made only of lowercase letters.

        These need no splitting, so they are normalized by table lookup and passed to the model.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        char_map = {
            ord(letter): pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(letter)
            )[0][0]
            for letter in _LOWERCASE_LETTERS
        }
        is_lowercase = pc.match_substring_regex(pieces, f"^[{_LOWERCASE_LETTERS}]+$")
        is_lowercase = is_lowercase.to_numpy(zero_copy_only=False)
        normalized = (
            piece.translate(char_map)
            for piece in pieces.filter(is_lowercase).to_pylist()
        )
        tokenized = map(self._tokenizer.model.tokenize, normalized)
        fast_path_ids = pa.array(
            ([token.id for token in tokens] for tokens in tokenized), _TOKEN_IDS_TYPE
        )
        all_ids = pa.concat_arrays(
            [fast_path_ids, self._encode_each(pieces.filter(~is_lowercase))]
        )
        return all_ids.take(
            np.where(
                is_lowercase,
                np.cumsum(is_lowercase),
                len(fast_path_ids) + np.cumsum(~is_lowercase),
            )
            - 1
        )

    def _by_words(self) -> Callable[[pa.Array], pa.ListArray]:
        """Build an encoder that caches words and reuses work across case and punctuation variants."""
        piece_cache = EncodingCache(self._encode_pieces)

        def encode_words(uncached: pa.Array) -> pa.ListArray:
            normalized = pc.ascii_lower(uncached)
            for punctuation in ",.":
                normalized = pc.replace_substring(
                    normalized, punctuation, f" {punctuation}"
                )
            is_latin_word = pc.match_substring_regex(uncached, r"^\p{Latin}+[,.]?$")
            return piece_cache.joined_ids(
                *split_words(pc.if_else(is_latin_word, normalized, uncached))
            )

        word_cache = EncodingCache(encode_words)
        probe = pa.array([_PROBE_TEXT])
        has_preprocessing = None not in (
            self._tokenizer.normalizer,
            self._tokenizer.pre_tokenizer,
        )
        if not has_preprocessing or word_cache.joined_ids(
            *split_words(probe)
        ) != self._encode_each(probe):
            raise ValueError("this tokenizer cannot encode a text word by word")
        return lambda texts: word_cache.joined_ids(*split_words(texts))

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[_TokenChunk]:
        encode_texts = self._by_words() if self._word_by_word else self._encode_each
        for docs in batches:
            ids, lengths = flatten_lists(encode_texts(docs["text"]))
            ids = np.insert(ids.astype(self.id_type), np.cumsum(lengths), self._end_id)
            end_mask = np.zeros(len(ids), bool)
            end_mask[np.cumsum(lengths + 1) - 1] = True
            yield _TokenChunk(ids, end_mask, docs["doc_id"])


def _write_sequences(
    sink: pa.NativeFile, chunks: Iterable[_TokenChunk], id_type: type, length: int
) -> int:
    """Write one stream file, padding only its last sequence. Returns the number of tokens."""
    pending, num_tokens = _TokenChunk.none(id_type), 0
    with pa.ipc.new_stream(sink, pending.as_sequences(length).schema) as writer:
        for chunk in chunks:
            num_tokens += len(chunk.ids)
            pending = pending.followed_by(chunk)
            complete, pending = pending.split(len(pending.ids) // length * length)
            writer.write_batch(complete.as_sequences(length))
        writer.write_batch(pending.as_sequences(length))
    return num_tokens


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    shard_bytes: int = 72 << 20,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize all documents into a new folder, targeting at most ``shard_bytes`` of text per shard.

    Set ``word_by_word`` for a tokenizer that lowercases, drops whitespace and splits off
    punctuation: each distinct word in a shard is then encoded once, which gives the same ids
    several times faster. Special-token strings in the input are treated as ordinary text.

    A null or empty text produces only ``end_id``. Null ids sort last, rows with the same id are
    ordered by text, and duplicate rows are kept. Other columns are ignored. Returns the manifest.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    if folder_exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    make_folder(spark, folder)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = split_batches(batches, _BATCH_BYTES)
        if (first_batch := next(batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        name = unique_attempt_filename(f"shard-{shard_id:06d}", "arrows")
        encoder = _DocumentEncoder(tokenizer_json, end_id, word_by_word)
        with create(folder, name) as sink:
            chunks = encoder.encode(chain([first_batch], batches))
            num_tokens = _write_sequences(
                sink, chunks, encoder.id_type, sequence_length
            )
        # The Python worker is reused and would otherwise retain the memory of its word caches.
        pa.default_memory_pool().release_unused()
        num_sequences = -(-num_tokens // sequence_length)
        yield pa.record_batch(
            {
                "shard": [shard_id],
                "file": [name],
                "n_sequences": [num_sequences],
                "n_tokens": [num_tokens],
            }
        )

    num_shards = max(
        spark.sparkContext.defaultParallelism, -(-total_text_bytes(docs) // shard_bytes)
    )
    sort_key = F.col("doc_id").asc_nulls_last()
    manifest = (
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        .repartitionByRange(num_shards, sort_key)
        .sortWithinPartitions(sort_key, "text")
        .mapInArrow(write_shard, MANIFEST_SCHEMA)
    )
    return write_and_read(manifest, f"{folder}/manifest")


class TokenFile:
    """Random access to the sequences of one shard, for use in a training loop.

    Reads are zero-copy on a mounted file system: opening reads only the batch headers, and each
    sequence is a view of the memory-mapped file.
    """

    def __init__(self, folder: str, name: str) -> None:
        folder = folder if ":/" in folder else f"file:{os.path.abspath(folder)}"
        with open_file(folder, name) as source:
            self._batches = list(pa.ipc.open_stream(source))
        self._offsets = lengths_to_offsets([len(batch) for batch in self._batches])

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        index = range(len(self))[index]
        batch_index = np.searchsorted(self._offsets, index, side="right") - 1
        batch = self._batches[batch_index]
        row = index - self._offsets[batch_index]
        return {name: batch[name][row].values for name in batch.schema.names}


def _read_document_batches(
    source: pa.NativeFile, start: int
) -> Iterator[pa.RecordBatch]:
    pending = _TokenChunk.none(np.int32)
    for sequences in pa.ipc.open_stream(source):
        ids, attention_mask, end_mask = (
            flatten_lists(sequences[name])[0]
            for name in ("input_ids", "attention_mask", "end_mask")
        )
        chunk = _TokenChunk(
            ids[attention_mask].astype(np.int32),
            end_mask[attention_mask],
            sequences["doc_ids"].flatten(),
        )
        pending = pending.followed_by(chunk)
        bounds = np.append(0, np.flatnonzero(pending.ends) + 1)
        complete, pending = pending.split(bounds[-1])
        ids = build_list_array(complete.ids, bounds)
        yield pa.record_batch(
            {"doc_id": complete.doc_ids, "start": start + bounds[:-1], "ids": ids}
        )
        start += bounds[-1]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, its global token offset ``start``, and ``ids``."""
    return map_token_files(spark, folder, lambda documents: documents, DOCUMENTS_SCHEMA)


def map_token_files(
    spark: SparkSession,
    folder: str,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each batch of ``DOCUMENTS_SCHEMA`` rows, in the task that reads it.

    Only the results, which must match ``schema``, become Spark rows, so token ids need not be
    copied to the JVM.
    """
    folder = qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(folder, shard["file"]) as source:
                yield from map(function, _read_document_batches(source, shard["start"]))

    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    shard_window = Window.orderBy("shard")
    return (
        manifest.select(
            "file",
            (F.row_number().over(shard_window) - 1).alias("task"),
            (F.sum("n_tokens").over(shard_window) - F.col("n_tokens")).alias("start"),
        )
        .repartitionById(max(manifest.count(), 1), "task")
        .mapInArrow(read_shards, schema)
    )
