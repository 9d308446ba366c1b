"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the input directory. All
stages except the last preserve the input schema. The first stage drops rows with null or empty
text, and the second drops duplicate rows. Null ids, null sources and any extra columns pass
through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.folders import materialize
from wagemill.llm import byte_bpe
from wagemill.llm.frames import columns_except
from wagemill.llm.mixing import plan_mix
from wagemill.llm.quality import filter_by_quality
from wagemill.llm.queries import RANK_FILE, SOURCE_WEIGHTS, tokenizer_path
from wagemill.llm.simhash import drop_near_duplicates
from wagemill.llm.suffix_dedup import remove_duplicate_substrings


def _apply_text_edits(edited_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Project edited rows onto the columns of ``docs``, recomputing ``n_chars`` if present."""
    if "n_chars" in docs.columns:
        edited_df = edited_df.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return edited_df.select(*columns_except(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines; drop short, repetitive or heavily stripped documents."""
    return _apply_text_edits(filter_by_quality(docs), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest id in each SimHash group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of any 100-byte substring and drop documents this leaves empty."""
    other_columns = F.struct(*columns_except(docs, "text")).alias("rest")
    deduped_df = remove_duplicate_substrings(
        docs.select("doc_id", "text", other_columns), length=100
    )
    retained_df = deduped_df.filter((F.size("spans") == 0) | (F.col("text") != ""))
    return _apply_text_edits(retained_df.select("text", "rest.*"), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match source weights that cycle through 1, 2, 3, preserving ids."""
    return plan_mix(docs, SOURCE_WEIGHTS, share=1.0, max_epochs=3).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its byte-level BPE ``ids`` and the token count, ``n_tokens``."""
    vocabulary = byte_bpe.Vocabulary.from_rank_file(tokenizer_path(RANK_FILE))
    encoded_df = byte_bpe.encode(docs, vocabulary).drop("text")
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing each result in the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
