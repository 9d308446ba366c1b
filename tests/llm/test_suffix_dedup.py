"""Suffix-array deduplication removes the same bytes as a brute-force substring search."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import assert_rows_equal, random_text, sha256
from wagemill.llm import queries
from wagemill.llm.arrays import TextBuffer
from wagemill.llm.suffix_arrays import (
    SLOT_BITS,
    TieredSuffixIndex,
    suffix_array,
    generate_suffixes,
)
from wagemill.llm.suffix_dedup import remove_duplicate_substrings


def mark_duplicate_bytes(texts, length):
    """Yield a mask per byte string, with 1 at each byte of a previously seen substring."""
    seen = set()
    for text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if text[start : start + length] in seen:
                mask[start : start + length] = b"\1" * length
            seen.add(text[start : start + length])
        yield mask


def brute_force_dedup(rows, length):
    """Yield each row's id, size in bytes, removed spans and remaining bytes."""
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, (r[1] or "").encode()))
    texts = [(row[1] or "").encode() for row in rows]
    for row, text, mask in zip(rows, texts, mark_duplicate_bytes(texts, length)):
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        yield row[0], len(text), spans, bytes(
            b for b, is_duplicate in zip(text, mask) if not is_duplicate
        )


def generate_overlapping_texts(rng, count):
    """Generate texts that share substrings of varying lengths."""
    base_text = random_text(rng, 400)
    starts_by_doc = [
        [rng.randrange(len(base_text)) for _ in range(6)] for _ in range(count)
    ]
    return [
        "".join(base_text[start : start + rng.randrange(90)] for start in starts)
        for starts in starts_by_doc
    ]


def test_dedup_matches_brute_force_for_edge_cases(spark, odd_folder, odd_rows):
    expected = (
        (doc_id, size, size - len(kept_bytes), len(spans), sha256(kept_bytes))
        for doc_id, size, spans, kept_bytes in brute_force_dedup(odd_rows, 100)
    )
    assert_rows_equal(queries.repeated_byte_spans(spark, odd_folder), expected)


def test_empty_input_returns_no_rows(spark, empty_folder):
    assert queries.repeated_byte_spans(spark, empty_folder).count() == 0


@settings(max_examples=60, deadline=None)
@given(
    st.randoms(use_true_random=True), st.integers(16, 40), st.sampled_from([1, 2, 50])
)
def test_tiered_index_finds_all_duplicates_in_any_batch_order(
    rng, length, num_fragments
):
    fragments = [
        bytes(rng.choices(b"\0ab\xff", k=rng.randint(1, 30)))
        for _ in range(num_fragments)
    ]
    texts = [b"".join(rng.choices(fragments, k=rng.randrange(15))) for _ in range(12)]
    avoided_slots = np.resize([False, rng.random() < 0.5], 1 << SLOT_BITS)
    index = TieredSuffixIndex()
    masks = [bytearray(len(text)) for text in texts]
    for doc_id in rng.sample(range(len(texts)), len(texts)):
        text = TextBuffer.of(pa.array([texts[doc_id]]))
        for batch in generate_suffixes(
            text, np.array([doc_id]), np.array([0]), length, avoided_slots, 1
        ):
            for duplicate_doc_id, start, end in index.add(suffix_array([batch])):
                masks[duplicate_doc_id][start:end] = b"\1" * (end - start)
        size_tiers = [level.array.size.bit_length() for level in index.levels]
        assert size_tiers == sorted(set(size_tiers), reverse=True)
    assert masks == list(mark_duplicate_bytes(texts, length))


@pytest.mark.parametrize("fan_out", [2, 100])
def test_incremental_dedup_with_saved_index_matches_single_run(
    documents, tmp_path, fan_out
):
    rows = list(enumerate(generate_overlapping_texts(random.Random(2), 90)))
    actual = []
    previous_index_dir = None
    options = {"batch_suffixes": 20, "fan_out": fan_out}
    for batch_id, batch in enumerate((rows[:70], rows[70:72], rows[72:])):
        index_dir = str(tmp_path / f"index-{batch_id}")
        deduped_df = remove_duplicate_substrings(
            documents(batch),
            40,
            earlier=previous_index_dir,
            save_to=index_dir,
            **options,
        )
        actual += deduped_df.select(
            "doc_id", "n_bytes", "spans", "kept_bytes"
        ).collect()
        previous_index_dir = index_dir
    assert sorted(map(tuple, actual)) == list(brute_force_dedup(rows, 40))

    def sum_level_bytes(batch_id):
        return sum(
            file.stat().st_size for file in tmp_path.glob(f"index-{batch_id}/level-*")
        )

    assert sum_level_bytes(1) < sum_level_bytes(0) / 2
    with pytest.raises(ValueError, match="ids over 89"):
        remove_duplicate_substrings(documents(rows[:1]), 40, earlier=previous_index_dir)


def test_more_blocks_than_tasks_and_multi_stage_shuffle_do_not_change_result(documents):
    rows = list(enumerate(generate_overlapping_texts(random.Random(3), 90)))
    deduped_df = remove_duplicate_substrings(
        documents(rows), 40, shards=11, block_bytes=400, fan_out=8
    )
    actual = deduped_df.select("doc_id", "n_bytes", "spans", "kept_bytes").collect()
    assert sorted(map(tuple, actual)) == list(brute_force_dedup(rows, 40))


def test_splitting_multibyte_character_leaves_valid_text(documents):
    shared = "0123456789abcdefghij"
    rows = [(1, f"é{shared}é"), (2, f"xĩ{shared}èy"), (3, None)]
    deduped = {
        row.doc_id: row
        for row in remove_duplicate_substrings(documents(rows), 20).collect()
    }
    assert (deduped[2].text, deduped[2].kept_bytes, deduped[2]["a.b"]) == (
        "xy",
        b"x\xc4\xa8y",
        "extra",
    )
    assert (deduped[1].text, deduped[3].text, deduped[3].spans) == (
        rows[0][1],
        None,
        [],
    )
