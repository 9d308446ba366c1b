"""Tests that source mixing meets its word targets and evenly interleaves fixed-size blocks."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import split_words
from wagemill.llm import queries
from wagemill.llm.mixing import plan_mix


def reference_source_targets(sizes):
    """Allocate words by weights 1, 2, 3, iteratively redistributing any excess over three epochs."""
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    capped = {}
    while True:
        rate = (sizes.total() - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * rate > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * rate for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def test_edge_cases_meet_redistributed_targets(spark, odd_folder, odd_rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in odd_rows:
        sizes[source] += len(split_words(text))
    targets = reference_source_targets(sizes)
    rows = queries.source_mix(spark, odd_folder).collect()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in odd_rows
    )
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_empty_input_returns_no_rows(spark, empty_folder):
    assert queries.source_mix(spark, empty_folder).count() == 0


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    sources = ["hot"] * 200 + ["b"] * 60 + ["c"] * 40 + ["unwanted"] * 10
    return [(n, "w " * rng.randint(1, 60), source) for n, source in enumerate(sources)]


WEIGHTS = {"hot": 2, "b": 1, "c": 1}


def test_blocks_are_fixed_size_evenly_interleaved_and_deterministic(documents, rows):
    segments, rerun_segments = (
        sorted(
            plan_mix(documents(input_rows), WEIGHTS, block_words=32).blocks().collect()
        )
        for input_rows in (rows, rows[::-1])
    )
    assert segments == rerun_segments
    block_sizes = Counter()
    for segment in segments:
        assert segment.offset == block_sizes[segment.slot, segment.source]
        block_sizes[segment.slot, segment.source] += segment.n_words
    assert max(block_sizes.values()) == 32 and sum(
        n < 32 for n in block_sizes.values()
    ) <= len(WEIGHTS)
    schedule = [source for _, source in block_sizes]
    for length in range(1, len(schedule)):
        for source, weight in WEIGHTS.items():
            assert abs(schedule[:length].count(source) - length * weight / 4) < 4


def test_resampling_repeats_or_drops_whole_documents(documents, rows):
    docs = documents(rows + rows[-30:-20])
    mix = plan_mix(docs, WEIGHTS)
    expected_counts = Counter()
    for row in mix.usage().collect():
        expected_counts[row.doc_id, rows[row.doc_id][1]] += int(
            row.taken / row.size + 0.5
        )
    assert mix.documents().columns == docs.columns
    assert (
        Counter((row.doc_id, row.text) for row in mix.documents().collect())
        == expected_counts
    )
    assert {0, 1, 2} <= set(expected_counts.values())
