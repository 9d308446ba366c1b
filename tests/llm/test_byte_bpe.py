"""Tests that byte-level BPE matches tiktoken's token ids and decodes to the original bytes."""

import random
import struct
import sys

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import assert_rows_equal, sha256
from wagemill.llm import byte_bpe, queries


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.from_rank_file(queries.tokenizer_path(queries.RANK_FILE))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    tokens = vocabulary.tokens.to_pydict()
    ranks = dict(zip(tokens["spelling"], tokens["token"]))
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def encoder(vocabulary):
    with vocabulary.connect() as connection:
        yield byte_bpe.Encoder(vocabulary, connection)


def test_edge_cases_round_trip_and_match_tiktoken(
    spark, odd_folder, odd_rows, expected_ids
):
    def expected_row(doc_id, text, _):
        ids = expected_ids(text or "")
        return (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(text or ""),
        )

    assert_rows_equal(
        queries.byte_bpe_round_trip(spark, odd_folder),
        (expected_row(*row) for row in odd_rows),
    )


def test_empty_input_returns_no_rows(spark, empty_folder):
    assert queries.byte_bpe_round_trip(spark, empty_folder).count() == 0


@settings(max_examples=40, deadline=None)
@given(
    st.lists(st.text("ast' \n\t\xa0\u2009\u3000\x85\x1cé1.日") | st.text(), max_size=30)
)
def test_encoding_matches_tiktoken_for_arbitrary_text(encoder, expected_ids, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        *map(expected_ids, texts)
    ]


def test_unicode_character_classes_match_tiktoken(encoder, expected_ids):
    code_points = [
        *range(0x20, 0x3001, 7),
        *range(0xE000, sys.maxunicode, 601),
        0x88F,
        0x11DE0,
        0x323B0,
    ]
    texts = [
        f"a{chr(code_point)}'s {chr(code_point)} \n1" for code_point in code_points
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == [*map(expected_ids, texts)]


def test_encoding_matches_tiktoken_for_very_long_words(encoder, expected_ids):
    rng = random.Random(1)
    texts = [
        "a" * 100_001,
        " " * 3001,
        "=-" * 2000,
        "".join(rng.choices("abe", k=3000)),
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == [*map(expected_ids, texts)]


def test_preserves_extra_columns_and_overwrites_conflicting_columns(
    documents, vocabulary
):
    row = byte_bpe.decode(
        byte_bpe.encode(documents([(1, "hi")]), vocabulary), vocabulary
    ).first()
    assert (row["a.b"], row["row"], len(row.ids), row.decoded) == (
        "extra",
        "extra",
        1,
        b"hi",
    )


def test_decode_returns_empty_bytes_for_null_and_rejects_unknown_ids(spark, vocabulary):
    def decode_ids(ids):
        return byte_bpe.decode(
            spark.sql(f"SELECT {ids}::array<int> AS ids"), vocabulary
        ).first()[1]

    assert decode_ids("NULL") == b""
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode_ids("array(5, 999999)")
