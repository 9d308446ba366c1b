"""The count-min prefilter causes no false negatives or false positives in window deduplication."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpora import assert_rows_equal, random_text, sha256, split_words
from wagemill.llm import queries
from wagemill.llm.parcels import ShuffleRouter, unpack_messages
from wagemill.llm.substring_dedup import DuplicateWindowFinder, remove_repeated_windows


def brute_force_dedup(rows, window):
    """Yield each row's id, its words and the words left after deduplication."""
    words_by_doc = [split_words(row[1]) for row in rows]
    ngrams_by_doc = [
        [tuple(w[pos : pos + window]) for pos in range(len(w) - window + 1)]
        for w in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for row, words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        duplicate_positions = {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(window)
        }
        yield row[0], words, [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]


def test_dedup_matches_brute_force_for_edge_cases(spark, odd_folder, odd_rows):
    expected = (
        (doc_id, len(words), len(words) - len(kept_words), sha256(" ".join(kept_words)))
        for doc_id, words, kept_words in brute_force_dedup(odd_rows, 35)
    )
    assert_rows_equal(queries.repeated_word_windows(spark, odd_folder), expected)


def test_empty_input_returns_no_rows(spark, empty_folder):
    assert queries.repeated_word_windows(spark, empty_folder).count() == 0


@pytest.mark.parametrize(("depth", "counters_per_byte"), [(1, 0.0), (3, 2.0)])
def test_sketch_dimensions_do_not_change_result(documents, depth, counters_per_byte):
    rng = random.Random(3)
    vocabulary = [
        "a",
        "a\0",
        "b",
        "a" * 8,
        "a" * 9,
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
    ]
    rows = [
        (n, " ".join(rng.choices(vocabulary, k=rng.randrange(60)))) for n in range(80)
    ]
    deduped_df = remove_repeated_windows(
        documents(rows), 5, depth, counters_per_byte, block_bytes=4000
    )
    actual = {row.doc_id: split_words(row.text) for row in deduped_df.collect()}
    assert actual == {
        doc_id: kept_words for doc_id, _, kept_words in brute_force_dedup(rows, 5)
    }


def test_multi_stage_shuffle_does_not_change_result(documents, odd_rows):
    deduped_rows = remove_repeated_windows(documents(odd_rows), fan_out=2).collect()
    expected = (
        (doc_id, *kept_words)
        for doc_id, _, kept_words in brute_force_dedup(odd_rows, 35)
    )
    assert Counter(
        (row.doc_id, *split_words(row.text)) for row in deduped_rows
    ) == Counter(expected)


def test_preserves_whitespace_nulls_and_other_columns(documents):
    rows = [(1, "keep\n\nx  y\nthis\tline"), (2, " x y"), (3, None)]
    deduped_df = remove_repeated_windows(documents(rows), window=2)
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_words", "row"),
        [
            (1, "keep\n\nthis\tline", 5, "extra"),
            (2, " ", 2, "extra"),
            (3, None, 0, "extra"),
        ],
    )


def test_sketch_filters_most_unique_windows_and_common_passage_is_shuffled_once():
    rng = random.Random(4)
    texts = [random_text(rng, 20_000), *[random_text(rng, 134)] * 300]
    block = pa.table(
        {"part": [0] * len(texts), "doc_id": range(len(texts)), "text": texts}
    )
    finder = DuplicateWindowFinder(
        window=35, depth=2, width=len(texts[0]), slices=1, post=ShuffleRouter(1)
    )
    candidates = finder.nominate(block, finder.merge_slice(finder.sketch(block)))
    assert (
        100
        <= sum(len(messages.fields[0]) for messages in unpack_messages(candidates))
        < 100 + 0.04 * 20_000
    )
