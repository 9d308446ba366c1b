"""Tests that each corpus pipeline stage correctly transforms the previous stage's output."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import random_text, split_words
from wagemill.folders import write_and_read
from wagemill.llm import byte_bpe, queries


def test_stages_produce_expected_rows_and_preserve_schema(
    spark, documents, odd_rows, tmp_path
):
    clean_text = random_text(random.Random(11), 3000)
    rows = [*odd_rows, (100, clean_text, "s1"), (101, f"{clean_text} again", "s2")]
    docs = documents(rows).withColumn("n_chars", F.length("text").cast("long"))
    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = write_and_read(stage(spark, docs, ""), str(tmp_path / name))
        results.append(docs.collect())
    filtered, near_deduped, substring_deduped, mixed, _ = results

    filtered_ids, deduped_ids = (
        Counter(row.doc_id for row in output) for output in (filtered, near_deduped)
    )
    assert not filtered_ids.keys() & {1, 2, 3, 4, 70, 71} and filtered_ids[8] == 3
    assert filtered_ids - deduped_ids == {8: 2, 101: 1}
    texts = {row.doc_id: row.text for row in substring_deduped}
    passage = " ".join(split_words(texts[50])[10:40])
    assert texts[100] == clean_text and [i for i in texts if passage in texts[i]] == [
        50
    ]
    assert all(
        row.n_chars == len(row.text) and row.spans == "extra"
        for row in substring_deduped
    )
    sample_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) <= set(substring_deduped) and max(sample_counts.values()) == 3

    vocabulary = byte_bpe.Vocabulary.from_rank_file(
        queries.tokenizer_path(queries.RANK_FILE)
    )
    decoded = byte_bpe.decode(docs, vocabulary).collect()
    assert Counter(row.decoded.decode() for row in decoded) == Counter(
        row.text for row in mixed
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources]
)
def test_text_column_is_shuffled_once(spark, odd_folder, capsys, stage):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    stage(
        session, session.read.parquet(f"{odd_folder}/documents.parquet"), ""
    ).explain()
    above_scan, _, scan = capsys.readouterr().out.partition("FileScan")
    assert "text#" in scan.splitlines()[0] and above_scan.count("Exchange") == 1


def test_empty_input_returns_no_tokens(spark, empty_folder):
    tokens_df = corpus_pipeline.run(spark, empty_folder)
    assert tokens_df.count() == 0 and "n_tokens" in tokens_df.columns
