"""Tests for language model counts, gradients, and held-out scores against a unigram baseline."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import ascii_lower, split_words
from wagemill.llm import gru, lm_scoring, queries


def tokenize(text):
    return [*split_words(ascii_lower(text)), None]


def random_weights(num_units=12):
    rng = np.random.default_rng(0)
    weights = gru.init_weights(np.ones(num_units), classes=3, hidden=4, seed=0)
    return {name: rng.normal(0, 0.6, values.shape) for name, values in weights.items()}


def reference_log_likelihood(weights, units):
    """Compute the log-likelihood one token at a time using the standard GRU equations."""

    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state = np.zeros(4)
    previous_unit = gru.END
    total = 0.0
    for unit in units:
        x = (
            weights["input"] @ weights["embedding"][:, previous_unit]
            + weights["gate_bias"][:, 0]
        )
        h = weights["recurrent"] @ state
        reset, update = np.split(1 / (1 + np.exp(-x[:8] - h[:8])), 2)
        state = update * state + (1 - update) * np.tanh(x[8:] + reset * h[8:])
        slot, class_id = divmod(unit, 3)
        total += log_softmax(weights["class"] @ state + weights["class_bias"][:, 0])[
            class_id
        ]
        slot_logits = (
            weights["slot"][class_id] @ state + weights["slot_bias"][class_id, :, 0]
        )
        total += log_softmax(slot_logits)[slot]
        previous_unit = unit
    return total


def test_gradients_match_finite_differences():
    weights = random_weights()
    rng = np.random.default_rng(1)
    window = *rng.integers(0, 12, (2, 6, 5)), rng.normal(size=(4, 5))
    _, gradients, _ = gru.window_gradients(weights, *window)
    for name, values in weights.items():
        step = 1e-6 * rng.normal(size=values.shape)
        loss_plus, loss_minus = (
            gru.window_gradients(weights | {name: values + sign * step}, *window)[0]
            for sign in (1, -1)
        )
        assert (gradients[name] * step).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5
        ), name


def test_hidden_state_resets_only_at_document_boundaries():
    weights = random_weights()
    rng = np.random.default_rng(2)
    docs = [
        np.append(rng.integers(1, 12, size), gru.END)
        for size in (0, 5, 2500, 40, 0, 900)
    ]
    scores = gru.log_likelihoods(
        weights, np.concatenate(docs), np.array([*map(len, docs)])
    )
    assert scores == pytest.approx(
        [reference_log_likelihood(weights, doc) for doc in docs]
    )


def test_counts_are_exact_for_in_memory_and_joined_words(documents, odd_rows):
    train_rows = odd_rows[5:]
    model = lm_scoring.train(
        documents(train_rows), lm_scoring.ModelConfig(carried_words=50)
    )
    counts = Counter(token for _, text, _ in train_rows for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1

    def expected_row(doc_id, text, _):
        tokens = tokenize(text)
        base_score = sum(
            math.log10((counts[token] + 1) / denominator) for token in tokens
        )
        return (
            str(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            base_score,
        )

    scored_rows = lm_scoring.score(documents(odd_rows), model).collect()
    actual = sorted((str(row.doc_id), *row[1:4]) for row in scored_rows)
    assert len(model.carried) <= 51 and model.train_tokens == counts.total()
    assert actual == [
        pytest.approx(row) for row in sorted(expected_row(*doc) for doc in odd_rows)
    ]
    assert all(-math.inf < row.score < 0 for row in scored_rows)

    # A unit's mass is the sum of its words' smoothed counts, plus one unknown word if it is shared.
    word_counts = model.counts.filter("word != ''").toArrow()
    words = word_counts["word"].combine_chunks()
    units = model.units.of_texts(words, np.array([0, len(words)]))
    known_mass = np.bincount(
        units, np.append(word_counts["count"], counts[None]) + 1, model.units.count
    )
    unknown_mass = model.unit_mass - known_mass
    assert set(unknown_mass[: len(model.units.own) + 1]) == {0} and set(
        unknown_mass[len(unknown_mass) // 2 :]
    ) == {1}


def test_handles_empty_training_and_scoring_inputs(documents):
    model = lm_scoring.train(documents([]))
    row = lm_scoring.score(documents([(1, "two words")]), model).first()
    assert row[:4] == (1, 3, 0, 0.0) and row.score == pytest.approx(
        -3 * math.log10(24 * 24)
    )
    assert lm_scoring.score(documents([]), model).count() == 0


def test_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    scores_df = queries.language_model_scores(spark, str(data_dir / "sf0.01"))
    held_out = scores_df.filter(F.col("held_out")).collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 7 == 2 for row in held_out)
    assert sum(row.n_known for row in held_out) < sum(row.n_tokens for row in held_out)
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.9
