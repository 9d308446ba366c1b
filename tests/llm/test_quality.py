"""Quality signals match a pure-Python reference, and only per-host boilerplate is removed."""

import random
from collections import Counter

from tests.llm.corpora import assert_rows_equal, random_text, split_words
from wagemill.llm import queries
from wagemill.llm.quality import SIGNALS, evaluate_quality, filter_by_quality


def reference_signals(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_word_count = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        repeated_word_count,
        len(words) < 50 or 100 * repeated_word_count > 50 * len(words),
    )


def test_signals_match_reference_for_edge_cases_and_thresholds(documents, odd_rows):
    unique_words = [f"w{n}" for n in range(100)]
    rows = [
        *odd_rows,
        (90, "a $\n \na $\r\na $\n \n<b>|"),
        (91, " ".join(unique_words[:49])),
        (92, " ".join(unique_words[:50])),
        (93, " ".join(unique_words[:75] + unique_words[:25])),
        (94, " ".join(unique_words[:74] + unique_words[:26])),
    ]
    signals_df = evaluate_quality(documents(rows)).select(
        "doc_id", *SIGNALS, "base_failed"
    )
    assert_rows_equal(signals_df, (reference_signals(*row) for row in rows))


def test_empty_input_returns_no_rows(spark, empty_folder):
    assert queries.quality_verdicts(spark, empty_folder).count() == 0


def test_removes_host_boilerplate_and_drops_depleted_documents(documents):
    rng = random.Random(9)
    bodies = [random_text(rng, 60) for _ in range(20)]
    notice = random_text(rng, 70)
    with_footer = [
        (n, f"{bodies[n]}\n\nPAGE  {n * 7} of Us\nend {bodies[n][:20]}", None)
        for n in range(6)
    ]
    at_threshold = [(n, f"{bodies[n]}\npage 1 of us", "other") for n in range(6, 11)]
    depleted = [(n, f"{notice}\n{bodies[n]}", "legal") for n in range(11, 17)]
    duplicates = [(n // 2, bodies[17], "mirror") for n in range(40, 60)]
    docs_df = documents(
        [
            *with_footer,
            *at_threshold,
            *depleted,
            *duplicates,
            (99, "too short", "other"),
        ]
    )

    cleaned = [(n, f"{bodies[n]}\n\nend {bodies[n][:20]}", None) for n in range(6)]
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "source"),
        [*cleaned, *at_threshold, *duplicates],
    )
    assert_rows_equal(
        evaluate_quality(docs_df)
        .filter("NOT kept")
        .select("doc_id", "base_failed", "depleted", "n_words_left"),
        [*((n, False, True, 60) for n in range(11, 17)), (99, True, False, 2)],
    )
