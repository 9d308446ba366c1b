"""Mix sources to target weights using a low-discrepancy schedule, entirely in Spark SQL.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed
word count. Slot ``i`` of the mix maps to the ``i``-th van der Corput point, and is assigned to the
source whose cumulative weight interval contains it. A source's ``r``-th slot holds its ``r``-th
block. Every source therefore meets its target to the nearest word, and its share of any contiguous
range of the mix is accurate to within a few blocks.

Only the sources table (one row per source) is sorted in a single task. Documents and slots are
ranked within buckets, so heavy skew toward one source is safe.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagemill.folders import materialize
from wagemill.llm.frames import (
    WORD_PATTERN,
    document_key,
    pack_with_key,
    choose_part_count,
    unpack_row,
    text_or_empty,
    with_exclusive_prefix_sum,
)

_BUCKET_ROWS = 1 << 20


def _int_div(value: Column, divisor: Column | int) -> Column:
    return F.call_function("div", value, F.lit(divisor))


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    """Look up a source's weight by name in a mapping, or cyclically by ``number`` in a sequence."""
    if not isinstance(weights, Mapping):
        return F.lit([float(weight) for weight in weights])[
            F.col("number") % len(weights)
        ]
    matches = (
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    )
    return F.coalesce(*matches, F.lit(0.0))


def _compute_source_targets(
    sizes: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's index (``number``), and its ``source_size`` and ``target`` in words.

    Redistributing the excess from capped sources until none exceeds its cap converges to a single
    rate of words per unit of weight. Sources reach their caps in order of ``cap / weight``, so that
    rate is the maximum of the rates obtained by capping each prefix of this order.
    """
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .withColumn(
            "number",
            F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1,
        )
        .withColumn("weight", weight)
    )
    cap = F.when(F.col("weight") > 0, max_epochs * F.col("source_size")).otherwise(0)
    cap_window = Window.orderBy(F.try_divide(cap, "weight"), "number")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = F.sum(cap).over(cap_window) - cap
    uncapped_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(cap_window)
        + F.col("weight")
    )
    rate = F.try_divide(
        float(share) * F.sum("source_size").over(full_window) - capped_words,
        uncapped_weight,
    )
    target = F.least(
        cap.cast("double"), F.col("weight") * F.max("rate").over(full_window)
    )
    return sources.withColumn("rate", rate).withColumn("target", target).drop("rate")


def _reverse_bits(value: Column, num_bits: int) -> Column:
    """Reverse the low bits of ``value``: its van der Corput point, in units of ``2 ** -num_bits``."""
    terms = (
        F.shiftleft(F.shiftright(value, bit).bitwiseAND(1), num_bits - 1 - bit)
        for bit in range(num_bits)
    )
    return sum(terms, F.lit(0).cast("long"))


def _build_schedule(sources: DataFrame, num_blocks: int) -> DataFrame:
    """Map each ``slot`` to a source ``number`` and a ``block`` index within that source.

    The first ``2 ** num_bits`` points form a uniform grid. Each source gets an interval as wide as
    its block count, and slots whose points fall beyond the last interval are unused.
    """
    num_bits = max(num_blocks - 1, 0).bit_length()
    high = F.sum("blocks").over(Window.orderBy("number"))
    num_buckets = choose_part_count(sources, num_blocks, _BUCKET_ROWS)
    cell_width = max(num_blocks // (16 * num_buckets), 1)
    cells = F.sequence(
        _int_div(F.col("low"), cell_width), _int_div(F.col("high") - 1, cell_width)
    )
    intervals = (
        sources.select(
            "number", (high - F.col("blocks")).alias("low"), high.alias("high")
        )
        .filter("high > low")
        .withColumn("cell", F.explode(cells))
    )
    points = sources.sparkSession.range(1 << num_bits).select(
        F.col("id").alias("slot"), _reverse_bits(F.col("id"), num_bits).alias("point")
    )
    slots = (
        points.withColumn("cell", _int_div(F.col("point"), cell_width))
        .join(intervals, "cell")
        .filter("point >= low AND point < high")
        .select("slot", "number")
    )
    bucket = _int_div(F.col("slot"), (1 << num_bits) // num_buckets + 1)
    return with_exclusive_prefix_sum(
        slots, "block", F.lit(1), "number", bucket, ["slot"]
    )


def _sample_documents(documents: DataFrame, num_buckets: int, seed: int) -> DataFrame:
    """Return a row per sampled document and ``epoch``, with source ``start`` and words ``taken``."""
    epochs = F.sequence(F.lit(0), _int_div(F.col("quota") - 1, F.col("source_size")))
    shuffle_key = F.xxhash64(F.lit(seed), "key", "copy", "epoch")
    with_offsets = with_exclusive_prefix_sum(
        documents.filter("size > 0 AND quota > 0")
        .select(
            "key", "copy", "number", "size", "quota", F.explode(epochs).alias("epoch")
        )
        .withColumn("luck", shuffle_key),
        "start",
        F.col("size"),
        "number",
        F.col("epoch") * num_buckets + F.pmod("luck", F.lit(num_buckets)),
        ["luck", "key", "copy"],
    )
    sampled_words = F.least("size", F.col("quota") - F.col("start"))
    return (
        with_offsets.withColumn("taken", sampled_words)
        .filter("taken > 0")
        .drop("luck", "quota")
    )


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources. Planning shuffles only IDs and sizes, never document text."""

    _docs: DataFrame
    _documents: DataFrame
    _pieces: DataFrame

    def blocks(self) -> DataFrame:
        """Return each slot's document segments. ``slot`` and ``offset`` define the training order.

        Each row covers ``n_words`` words of a document, starting at the zero-based ``first_word``.
        """
        return self._pieces.select(
            "slot",
            "offset",
            "key.source",
            "key.doc_id",
            "epoch",
            "first_word",
            "n_words",
        )

    def usage(self) -> DataFrame:
        """Return each input row's size, source size and target, and words sampled (``taken``)."""
        doc_usage = self._pieces.groupBy("key", "copy").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self._documents.join(doc_usage, ["key", "copy"], "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "key.source",
            "first_slot",
        )

    def documents(self) -> DataFrame:
        """Return the input rows with their full text, once for each time they are sampled.

        The sample truncated by a source's target is included if at least half its words are used.
        """
        samples = (
            self._pieces.groupBy("key", "copy", "epoch", "size")
            .agg(F.sum("n_words").alias("taken"))
            .filter("2 * taken >= size")
            .select("key", F.col("copy").alias("used_copy"))
        )
        keyed_docs = pack_with_key(self._docs, "source").withColumn(
            "copy", _duplicate_index()
        )
        # A range predicate keeps "copy" out of the join key, so the text is shuffled only once.
        same_copy = F.col("copy").between(F.col("used_copy"), F.col("used_copy"))
        return unpack_row(keyed_docs.join(samples, "key").filter(same_copy))


def _duplicate_index() -> Column:
    """Return a row number that distinguishes rows with the same ID, text and source."""
    return F.row_number().over(Window.partitionBy("key").orderBy("key"))


def plan_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix whose target size is ``share`` times the corpus word count.

    ``weights`` is either a mapping by source, where missing sources get zero weight, or a sequence
    cycled over the sources in code-point order. Null is treated as a regular source and sorts last.
    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others
    by weight. Documents without words are never sampled. Every row is a separate document,
    regardless of its ID. The result is deterministic for the same rows and ``seed``, independent of
    partitioning.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "weights and share must not be negative, nor epochs and blocks empty"
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    sizes = docs.select(document_key("source"), word_count.alias("size"))
    sizes = materialize(sizes.withColumn("copy", _duplicate_index()), "mix-sizes")

    sources = materialize(
        _compute_source_targets(
            sizes.select("key.source", "size"),
            _source_weight(weights),
            share,
            max_epochs,
        )
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", _int_div(F.col("quota") + block_words - 1, block_words)),
        "mix-sources",
    )
    num_blocks, num_docs = sources.agg(
        *(F.zeroifnull(F.sum(c)) for c in ("blocks", "documents"))
    ).first()
    doc_metadata = sizes.join(sources, F.col("key.source").eqNullSafe(F.col("source")))

    start = F.col("start")
    end = F.col("start") + F.col("taken")
    spanned_blocks = F.sequence(
        _int_div(start, block_words), _int_div(end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    segment_start = F.greatest(start, block_start)
    segments = (
        _sample_documents(
            doc_metadata, choose_part_count(docs, num_docs, _BUCKET_ROWS), seed
        )
        .withColumn("block", F.explode(spanned_blocks))
        .join(_build_schedule(sources, num_blocks), ["number", "block"])
        .withColumns(
            {
                "offset": segment_start - block_start,
                "first_word": segment_start - start,
                "n_words": F.least(end, block_start + block_words) - segment_start,
            }
        )
    )
    return MixPlan(docs, doc_metadata, segments)
