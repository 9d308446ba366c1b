"""Score documents with a GRU language model trained on the corpus itself.

A text is tokenized into ASCII-lowercased words followed by an end-of-sequence (EOS) token. The
network (see ``gru``) predicts *units*: each frequent word has a dedicated unit, and other words are
hashed into shared units by word shape. A word's probability within its unit is proportional to its
smoothed count, with mass reserved for one unknown word, so that::

    P(word | history) = P(class | history) * P(unit | class, history) * P(word | unit)

Counts for the full training vocabulary stay in a DataFrame. A bounded number of the most frequent
words are shipped in the task closure, and the rest are looked up with a join. Training runs for one
epoch: in each phase, every partition trains on its own data from the same starting weights, and
Spark averages the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemill.folders import materialize
from wagemill.llm.arrays import (
    TextBuffer,
    build_list_array,
    lengths_to_offsets,
    to_single_array,
    chunk_slices,
    split_batches,
    split_words,
)
from wagemill.llm.frames import text_or_empty
from wagemill.llm.gru import END, Trainer, Weights, init_weights, log_likelihoods

# Words are never empty, so the empty string is a safe EOS sentinel.
EOS_WORD = ""

_BATCH_BYTES = 12 << 20
# Each phase's document hash buckets (out of 16) and learning rate multiplier. A short first phase
# lets the partitions converge on shared features before they train independently for longer.
_TRAINING_PHASES = (
    (range(0, 1), 1.0),
    (range(1, 4), 1.0),
    (range(4, 10), 0.5),
    (range(10, 16), 0.25),
)


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions and training hyperparameters.

    Half of the ``classes * slots`` units are single words. Backpropagation is truncated to
    ``window`` tokens. Counts for the ``carried_words`` most frequent words are sent to every task.
    """

    hidden: int = 16
    classes: int = 24
    slots: int = 24
    window: int = 16
    learning_rate: float = 0.02
    carried_words: int = 1 << 18
    seed: int = 0

    @property
    def units(self) -> int:
        return self.classes * self.slots


def _word_shapes(words: pa.Array, num_shapes: int) -> np.ndarray:
    """Hash words into ``num_shapes`` buckets by their first two bytes and trailing punctuation."""
    data, offsets = TextBuffer.of(words)
    first_idx = offsets[:-1]
    last_idx = offsets[1:] - 1
    trailing_byte = np.where(data[last_idx] < ord("a"), data[last_idx], 0).astype(
        np.uint32
    )
    second_byte = data[np.minimum(first_idx + 1, last_idx)].astype(np.uint32)
    hashes = (trailing_byte << 16 | second_byte << 8 | data[first_idx]) * np.uint32(
        0x9E3779B1
    )
    return ((hashes >> 16) * np.uint32(num_shapes) >> 16).astype(np.int32)


class UnitVocabulary(NamedTuple):
    """Maps words to unit IDs: EOS, then the ``own`` words, with shapes counting down from the end."""

    own: pa.Array
    count: int

    def of_texts(self, words: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Encode words as unit IDs, appending EOS after each text."""
        ranks = pc.index_in(words, self.own).fill_null(-1).to_numpy()
        shape_units = self.count - 1 - _word_shapes(words, self.count // 2)
        return np.insert(np.where(ranks < 0, shape_units, ranks + 1), offsets[1:], END)


def _batch_by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield small batches of similar-length texts, as the longest text sets the GRU step count."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        order = np.argsort(sizes)
        for chunk in chunk_slices(sizes[order], _BATCH_BYTES):
            yield batch.take(order[chunk])


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each batch with its lowercased words and per-text word offsets."""
    for batch in batches:
        yield batch, *split_words(pc.ascii_lower(batch["text"].cast(pa.string())))


def _count_words(texts: DataFrame, num_shapes: int) -> DataFrame:
    """Return each distinct token with its shape and count. EOS has shape -1."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, _ in _tokenize_batches(split_batches(batches, _BATCH_BYTES)):
            distinct, counts = pc.value_counts(words).flatten()
            columns = {
                "word": pa.concat_arrays([distinct, pa.array([EOS_WORD])]),
                "shape": np.append(_word_shapes(distinct, num_shapes), np.int32(-1)),
                "count": np.append(counts, len(batch)),
            }
            yield pa.record_batch(columns)

    partial_counts = texts.mapInArrow(
        count_partition, "word string, shape int, count long"
    )
    return partial_counts.groupBy("word", "shape").agg(F.sum("count").alias("count"))


def _train_phase(
    texts: DataFrame,
    vocab: UnitVocabulary,
    weights: Weights,
    window: int,
    learning_rate: float,
) -> Weights:
    """Train on each partition independently and average the parameters, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(weights, window, learning_rate)
        num_tokens = 0
        for _, words, offsets in _tokenize_batches(
            split_batches(batches, _BATCH_BYTES)
        ):
            unit_ids = vocab.of_texts(words, offsets)
            trainer.learn(unit_ids)
            num_tokens += len(unit_ids)
        if num_tokens:
            values = np.concatenate(
                [param.ravel() for param in trainer.weights.values()]
            )
            indices = np.arange(len(values))
            num_tokens = np.full(len(values), num_tokens)
            yield pa.record_batch(
                {"place": indices, "value": values, "tokens": num_tokens}
            )

    local_weights = texts.mapInArrow(
        train_partition, "place long, value float, tokens long"
    )
    mean = F.sum(F.col("value").cast("double") * F.col("tokens")) / F.sum("tokens")
    averaged = (
        local_weights.groupBy("place")
        .agg(mean.alias("value"))
        .toArrow()
        .sort_by("place")
    )
    if not len(averaged):
        return weights
    values = averaged["value"].to_numpy().astype(np.float32)
    params = np.split(values, np.cumsum([old.size for old in weights.values()]))
    return {
        name: new.reshape(old.shape)
        for (name, old), new in zip(weights.items(), params)
    }


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``unit_mass`` is the sum of the smoothed counts of each unit's words."""

    counts: DataFrame
    carried: pa.Table
    train_tokens: int
    distinct_tokens: int
    units: UnitVocabulary
    unit_mass: np.ndarray
    weights: Weights


def train(docs: DataFrame, config: ModelConfig = ModelConfig()) -> LanguageModel:
    """Train a language model on the full ``text`` of every row, including duplicates.

    A null or empty text is a single EOS token. With no input rows, the network stays uniform.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    num_shapes = config.units // 2
    counts = materialize(_count_words(texts.select("text"), num_shapes), "word-counts")
    shape_stats = counts.groupBy("shape").agg(F.sum("count"), F.count("*")).collect()
    sort_keys = F.col("word") != EOS_WORD, F.desc("count"), "word"
    top_words = (
        _select_frequent_words(counts, config.carried_words)
        .orderBy(*sort_keys)
        .toArrow()
    )

    unit_counts, words_per_unit = np.zeros((2, config.units))
    for shape_id, num_tokens, num_distinct in shape_stats:
        unit = END if shape_id < 0 else config.units - 1 - shape_id
        unit_counts[unit], words_per_unit[unit] = num_tokens, num_distinct
    train_tokens, distinct_tokens = (sum(row[i] for row in shape_stats) for i in (1, 2))
    in_vocab = top_words[1 : config.units - num_shapes]
    shape_units = config.units - 1 - in_vocab["shape"].to_numpy()
    np.subtract.at(unit_counts, shape_units, in_vocab["count"].to_numpy())
    np.subtract.at(words_per_unit, shape_units, 1)
    unit_counts[1 : len(in_vocab) + 1] = in_vocab["count"].to_numpy()
    # Add-one smoothing: a shared unit has its words plus an unknown word; other units have one word.
    words_per_unit[END] = 0
    unit_mass = unit_counts + words_per_unit + 1

    vocab = UnitVocabulary(
        to_single_array(in_vocab["word"].take(np.arange(len(in_vocab)))).cast(
            pa.string()
        ),
        config.units,
    )
    weights = init_weights(unit_counts, config.classes, config.hidden, config.seed)
    bucket = F.pmod(F.xxhash64(F.lit(config.seed), "doc_id"), F.lit(16))
    for phase_buckets, lr_scale in _TRAINING_PHASES:
        phase_texts = texts.filter(bucket.isin(*phase_buckets)).select("text")
        weights = _train_phase(
            phase_texts, vocab, weights, config.window, lr_scale * config.learning_rate
        )
    return LanguageModel(
        counts, top_words, train_tokens, distinct_tokens, vocab, unit_mass, weights
    )


def _select_frequent_words(counts: DataFrame, limit: int) -> DataFrame:
    """Select EOS and the words above the lowest count threshold that keeps at most ``limit``.

    The threshold comes from a log-scale histogram with 16 bins per doubling, which avoids ranking
    all words in a single task.
    """
    count_bin = F.floor(16 * F.log2("count"))
    histogram = sorted(
        counts.groupBy(count_bin).agg(F.count("*")).collect(), reverse=True
    )
    within_limit = np.cumsum([num_words for _, num_words in histogram]) <= limit
    cutoff_bin = max(
        (row[0] for row, fits in zip(histogram, within_limit) if not fits), default=-1
    )
    return counts.filter((count_bin > cutoff_bin) | (F.col("word") == EOS_WORD))


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the log10 probability of each document's full text.

    Returns one row per input row, including duplicates and null IDs, with ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``base_score`` (an add-one unigram baseline) and the
    model's ``score``. A null or empty text is a single EOS token. Other columns are ignored.
    """
    vocab = model.units
    weights = model.weights
    log_mass = np.log10(model.unit_mass)
    top_words = to_single_array(model.carried["word"]).cast(pa.string())
    # The last entry is the default for words not in top_words. The first is EOS, if seen in training.
    log_counts = np.append(np.log10(model.carried["count"].to_numpy() + 1), 0)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, offsets in _tokenize_batches(_batch_by_length(batches)):
            unit_ids = vocab.of_texts(words, offsets)
            lengths = np.diff(offsets) + 1
            doc_starts = lengths_to_offsets(lengths)[:-1]
            unit_log_probs = log_likelihoods(weights, unit_ids, lengths) / np.log(10)
            ranks = pc.index_in(words, top_words).fill_null(-1).to_numpy()
            rare_offsets = lengths_to_offsets(ranks < 0)[offsets]
            ranks_with_eos = np.insert(ranks, offsets[1:], 0 if len(top_words) else -1)
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": lengths,
                "n_carried": np.add.reduceat(
                    ranks_with_eos >= 0, doc_starts, dtype=np.int64
                ),
                "of_carried": np.add.reduceat(log_counts[ranks_with_eos], doc_starts),
                "of_units": unit_log_probs
                - np.add.reduceat(log_mass[unit_ids], doc_starts),
                "rare": build_list_array(words.filter(ranks < 0), rare_offsets),
            }
            yield pa.record_batch(columns)

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score_partition,
        "doc_id long, n_tokens long, n_carried long, of_carried double, of_units double, "
        "rare array<string>",
    )
    scored = materialize(
        scored.withColumn("row", F.monotonically_increasing_id()), "lm-scores"
    )
    # Use a hash as the leading join key so the sort mostly compares integers instead of strings.
    hash_column = {"hash": F.xxhash64("word")}
    rare_scores = (
        scored.select("row", F.explode("rare").alias("word"))
        .withColumns(hash_column)
        .join(model.counts.withColumns(hash_column), ["hash", "word"])
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("of_rare"),
        )
    )
    log_count_sum = F.col("of_carried") + F.zeroifnull("of_rare")
    log_normalizer = float(np.log10(model.train_tokens + model.distinct_tokens + 1))
    return scored.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_carried") + F.zeroifnull("n_rare")).alias("n_known"),
        (log_count_sum - log_normalizer * F.col("n_tokens")).alias("base_score"),
        (log_count_sum + F.col("of_units")).alias("score"),
    )
