"""Predefined queries that each apply one operator, with standard settings, to a whole table.

They return counts and digests so that two runs can be compared without storing the text.
"""

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.folders import new_scratch_path
from wagemill.llm import byte_bpe, lm_scoring, quality
from wagemill.llm.arrays import flatten_lists
from wagemill.llm.frames import WORD_PATTERN, text_or_empty
from wagemill.llm.graph_search import search
from wagemill.llm.mixing import plan_mix
from wagemill.llm.neighbour_graph import build_graph
from wagemill.llm.simhash import near_duplicate_groups
from wagemill.llm.substring_dedup import remove_repeated_windows
from wagemill.llm.suffix_dedup import remove_duplicate_substrings
from wagemill.llm.token_files import map_token_files, write_token_files

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return _documents(spark, folder).select("doc_id", "text")


def _to_uint32_arrays(ids: pa.Array) -> list[np.ndarray]:
    """Convert each list of token ids to a little-endian uint32 array for hashing."""
    values, lengths = flatten_lists(ids)
    return np.split(values.astype("<u4"), np.cumsum(lengths))[:-1]


def _sha256_of_ids(ids: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(row).hexdigest() for row in _to_uint32_arrays(ids)], pa.string()
    )


def _with_checksums(documents: pa.RecordBatch) -> pa.RecordBatch:
    id_arrays = _to_uint32_arrays(documents["ids"])
    return (
        documents.drop_columns("ids")
        .append_column("n_tokens", pa.array(map(len, id_arrays), pa.int64()))
        .append_column("ids_crc32", pa.array(map(zlib.crc32, id_arrays), pa.int64()))
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and hash the ids and decoded text."""
    vocabulary = byte_bpe.Vocabulary.from_rank_file(tokenizer_path(RANK_FILE))
    return byte_bpe.encode(
        _read_texts(spark, folder), vocabulary, and_decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_sha256_of_ids, "string")("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files to the shared folder and return each document's offset, length and CRC."""
    output_path = new_scratch_path(spark, "token-files")
    tokenizer = tokenizer_path(WORD_TOKENIZER_FILE)
    write_token_files(
        _read_texts(spark, folder),
        output_path,
        tokenizer,
        EOS_TOKEN_ID,
        word_by_word=True,
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_token_files(spark, output_path, _with_checksums, schema)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours for each id divisible by 20."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    return search(build_graph(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20)


def repeated_byte_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing previously seen 100-byte substrings."""
    return remove_duplicate_substrings(_read_texts(spark, folder), length=100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group at a Hamming distance of up to 2."""
    groups = near_duplicate_groups(
        _read_texts(spark, folder), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language model with one of seven folds held out, then score all documents."""
    docs = _read_texts(spark, folder)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = lm_scoring.train(docs.filter(~held_out))
    return lm_scoring.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_word_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing 35-word windows repeated anywhere in the corpus."""
    remaining_words = F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)
    return remove_repeated_windows(_read_texts(spark, folder), window=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.concat_ws(" ", remaining_words), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word usage in a mix whose source weights cycle through 1, 2, 3."""
    return plan_mix(
        _documents(spark, folder), SOURCE_WEIGHTS, share=1.0, max_epochs=3
    ).usage()


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and whether it passes after boilerplate removal."""
    return quality.evaluate_quality(_documents(spark, folder))
