"""Per-document quality signals and per-host boilerplate removal, implemented in Spark SQL.

Menus, footers and licence notices appear as the same line in many documents of one host. Lines are
normalised and hashed, and their document frequency is counted per host. Lines above the threshold
are removed, and documents with too little remaining text are rejected. Computing the verdicts scans
the text once and shuffles only hashes and counts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagemill.folders import materialize
from wagemill.llm.frames import (
    WORD_PATTERN,
    bind,
    document_key,
    pack_with_key,
    unpack_row,
    text_or_empty,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_REPEAT_WINDOW = 3
_POSITION_BITS = 30


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them are in repeated trigrams. A line is boilerplate if it appears in
    more than ``max_line_share`` of its host's documents, with that threshold clamped between
    ``line_limit_floor`` and ``line_limit_ceiling`` documents. A document is ``depleted`` if
    boilerplate removal leaves fewer than ``min_words`` words, or less than ``min_left_percent`` of
    the original words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_share: float = 0.01
    line_limit_floor: int = 5
    line_limit_ceiling: int = 1000
    min_left_percent: int = 50


def _positions(count: Column) -> Column:
    """Return the indices from 0 to ``count - 1``, or an empty array if ``count <= 0``."""
    return F.slice(F.sequence(F.lit(0), count), 1, F.greatest(count, F.lit(0)))


def _filter_to_duplicates(
    items: Column, equals: Callable[[Column, Column], Column]
) -> Column:
    """Sort the items and keep those that match an adjacent item according to ``equals``."""

    def is_duplicate(ordered: Column, i: Column) -> Column:
        return equals(ordered[i], F.get(ordered, i - 1)) | equals(
            ordered[i], F.get(ordered, i + 1)
        )

    return bind(
        F.sort_array(items),
        lambda ordered: F.filter(ordered, lambda _, i: is_duplicate(ordered, i)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram's hash and position are packed into an integer. Sorting these finds the few
    candidate duplicates, and only those are compared as text.
    """

    def ngram_at(pos: Column) -> list[Column]:
        return [
            words[pos],
            *(words[pos + offset] for offset in range(1, _REPEAT_WINDOW)),
        ]

    def decode_ngram(key: Column) -> Column:
        pos = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(pos)).alias("text"), pos.alias("place")
        )

    keys = F.transform(
        _positions(F.size(words) - _REPEAT_WINDOW + 1),
        lambda pos: F.shiftleft(F.xxhash64(*ngram_at(pos)), _POSITION_BITS).bitwiseOR(
            pos
        ),
    )
    candidates = _filter_to_duplicates(
        keys, lambda a, b: F.shiftright(a.bitwiseXOR(b), _POSITION_BITS) == 0
    )
    repeated = _filter_to_duplicates(
        F.transform(candidates, decode_ngram), lambda a, b: a["text"] == b["text"]
    )
    covered_positions = F.transform(
        repeated,
        lambda ngram: F.sequence(ngram["place"], ngram["place"] + _REPEAT_WINDOW - 1),
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _compute_signals(text: Column) -> Column:
    """Compute a text's ``SIGNALS``, plus the number, hash and word count of each line with words.

    Before hashing, a line's words are lower-cased and joined by single spaces, and every number is
    replaced with 0.
    """

    def split_line(line: Column, line_number: Column) -> Column:
        words = F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0)
        return F.struct(
            line_number.alias("number"), line.alias("text"), words.alias("words")
        )

    def hash_line(line: Column) -> Column:
        normalised = F.regexp_replace(
            F.lower(F.concat_ws(" ", line["words"])), "[0-9]+", "0"
        )
        size = F.size(line["words"]).alias("size")
        return F.struct(
            line["number"].alias("number"), F.xxhash64(normalised).alias("hash"), size
        )

    def build_signals(lines: Column, words: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            F.size(lines) - F.size(F.array_distinct(lines["text"])),
            _count_repeated_words(words),
        )
        signal_columns = (
            count.cast("long").alias(name) for name, count in zip(SIGNALS, counts)
        )
        return F.struct(*signal_columns, F.transform(lines, hash_line).alias("lines"))

    all_lines = F.transform(F.split(text, "\n"), split_line)
    return bind(
        F.filter(all_lines, lambda line: F.size(line["words"]) > 0),
        lambda lines: bind(
            F.flatten(lines["words"]), lambda words: build_signals(lines, words)
        ),
    )


def _find_boilerplate(
    lines: DataFrame, signals: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return the ``host`` and ``hash`` of lines above their host's document frequency limit."""
    hosts = signals.groupBy("host").agg(
        F.count_distinct("key.content").alias("host_documents")
    )
    counts = lines.groupBy("host", "hash").agg(
        F.count_distinct("key.content").alias("documents")
    )
    limit = F.least(
        rules.max_line_share * F.col("host_documents"), F.lit(rules.line_limit_ceiling)
    )
    frequent = counts.filter(F.col("documents") > rules.line_limit_floor).join(
        hosts, "host"
    )
    return frequent.filter(F.col("documents") > limit).select("host", "hash")


def _compute_verdicts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    raw_signals = docs.select(
        document_key("source"),
        F.xxhash64("source").alias("host"),
        F.inline(F.array(_compute_signals(text_or_empty()))),
    )
    signals = materialize(raw_signals, "quality-signals")
    lines = signals.select("key", "host", F.inline("lines"))
    # Materialize so that Spark knows the table's size and can split skewed keys in the join.
    boilerplate = materialize(_find_boilerplate(lines, signals, rules), "boilerplate")
    matched_lines = F.collect_set(F.struct("number", "size"))
    n_removed = F.aggregate(
        matched_lines["size"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    removed = (
        lines.join(boilerplate, ["host", "hash"], "left_semi")
        .groupBy("key")
        .agg(
            F.sort_array(matched_lines["number"]).alias("removed_lines"),
            n_removed.alias("lost"),
        )
    )

    n_words = F.col("n_words")
    n_remaining = F.col("n_words") - F.zeroifnull("lost")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_too_short = (n_remaining < rules.min_words) | (
        100 * n_remaining < rules.min_left_percent * n_words
    )
    is_depleted = (n_remaining < n_words) & is_too_short
    return signals.join(removed, "key", "left").select(
        "key",
        *SIGNALS,
        base_failed.alias("base_failed"),
        (~base_failed & ~is_depleted).alias("kept"),
        is_depleted.alias("depleted"),
        n_remaining.alias("n_words_left"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias(
            "removed_lines"
        ),
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, quality signals, ``kept`` flag and rejection reasons.

    The signals count words, code points in words, ``SYMBOL_PATTERN`` matches, duplicates of earlier
    lines (ignoring lines without words), and words in repeated trigrams. ``n_removed_lines`` and
    ``n_words_left`` report the effect of boilerplate removal.

    The host is the ``source`` column, and a null source is a separate host. Exact duplicates,
    including repeated rows, count as one document so that a widely copied text is not removed as
    boilerplate. Each still gets an output row. Null or empty text has no words and fails; a value
    exactly at a threshold passes.
    """
    verdicts = _compute_verdicts(docs, rules)
    return verdicts.select(
        "key.doc_id",
        *verdicts.columns[1:-1],
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with boilerplate removed from ``text``."""
    passed = (
        _compute_verdicts(docs, rules).filter("kept").select("key", "removed_lines")
    )

    def strip_boilerplate(lines: Column) -> Column:
        line_numbers = F.array_except(_positions(F.size(lines)), "removed_lines")
        return F.array_join(
            F.transform(F.sort_array(line_numbers), lambda i: lines[i]), "\n"
        )

    text = F.col("row.text")
    cleaned = F.when(
        F.size("removed_lines") > 0, bind(F.split(text, "\n"), strip_boilerplate)
    )
    rows = pack_with_key(docs, "source").join(passed.dropDuplicates(["key"]), "key")
    return unpack_row(rows, text=cleaned.otherwise(text))
