"""Token files store token ids in document order and support random access by sequence."""

import struct
import zlib

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import assert_rows_equal
from wagemill.llm import queries
from wagemill.llm.token_files import TokenFile, read_token_files, write_token_files


def encode_documents(rows, tokenizer_name):
    """Yield each document's id, start offset and token ids in token file order."""
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    start = 0
    for doc_id, text, _ in sorted(
        rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, start, ids
        start += len(ids)


def test_per_word_encoding_matches_full_text_encoding(spark, odd_folder, odd_rows):
    expected = (
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, start, ids in encode_documents(
            odd_rows, queries.WORD_TOKENIZER_FILE
        )
    )
    assert_rows_equal(queries.token_file_round_trip(spark, odd_folder), expected)


def test_empty_input_writes_no_files(spark, empty_folder):
    assert queries.token_file_round_trip(spark, empty_folder).count() == 0


def test_sequences_have_fixed_length_and_reads_are_zero_copy(
    spark, documents, odd_rows, tmp_path
):
    output_dir = str(tmp_path / "token files")
    tokenizer_name = "byte_bpe_50k.json"
    write_args = (
        documents(odd_rows),
        output_dir,
        queries.tokenizer_path(tokenizer_name),
        2,
    )
    manifest = (
        write_token_files(*write_args, sequence_length=100).orderBy("shard").collect()
    )
    expected = list(encode_documents(odd_rows, tokenizer_name))
    assert [
        *map(tuple, read_token_files(spark, output_dir).orderBy("start").collect())
    ] == expected

    allocated_before = pa.total_allocated_bytes()
    files = [TokenFile(output_dir, shard.file) for shard in manifest]
    sequences = [file[index] for file in files for index in range(len(file))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert [len(file) for file in files] == [shard.n_sequences for shard in manifest]
    assert {
        len(row[column]) for row in sequences for column in ("input_ids", "end_mask")
    } == {100}
    unpadded_ids = (row["input_ids"].filter(row["attention_mask"]) for row in sequences)
    assert pa.concat_arrays(unpadded_ids).to_pylist() == [
        token_id for *_, ids in expected for token_id in ids
    ]
    assert sum(row["attention_mask"].false_count > 0 for row in sequences) <= len(files)

    with pytest.raises(FileExistsError):
        write_token_files(*write_args)
