"""Small corpus fixtures for the text operator tests. All text is synthetic."""

import random
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.llm.corpora import random_text
from wagemill.session import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "part",
    "row",
    "key",
    "copy",
    "size",
    "ids",
    "spans",
    "N_WORDS",
    "word",
    "a.b",
)


@pytest.fixture(autouse=True, scope="module")
def few_partitions(spark: SparkSession) -> Iterator[None]:
    """Use three shuffle partitions to exercise partition boundaries with fewer Python tasks."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="session")
def documents(spark: SparkSession) -> Callable[[list[tuple]], DataFrame]:
    """Return a DataFrame factory for ``(id, text[, source])`` rows that adds conflicting columns."""

    def build_documents(rows: list[tuple]) -> DataFrame:
        rows = [(*row, "web")[:3] for row in rows]
        df = create_small_df(spark, rows, StructType.fromDDL(DOCUMENT_SCHEMA))
        return df.select(
            "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
        ).coalesce(3)

    return build_documents


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Return edge cases: nulls, blank or long text, unusual characters, duplicate passages/rows/ids."""
    rng = random.Random(5)
    passage = random_text(rng, 70)
    duplicate_text = random_text(rng, 120)
    return [
        *(
            (10 + n, random_text(rng, rng.randrange(30, 200)), f"s{n % 3}")
            for n in range(25)
        ),
        *(
            (50 + n, f"{random_text(rng, n)} {passage}\n{random_text(rng, 40)}", "s0")
            for n in range(9)
        ),
        (1, None, "s1"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r ", "s1"),
        (4, "One", "s2"),
        (5, "ÉA  two", "é"),
        (
            6,
            "it's <|endoftext|> 日本語\xa0 x\u3000 \n\n y\x00z\x1c \x85 # \u2028",
            "s2",
        ),
        (7, "🙂 12½ e\u0301 \u0301 ΟΔΟΣ", "s2"),
        (-7, duplicate_text, "s0"),
        (8, duplicate_text, "s1"),
        (8, duplicate_text, "s1"),
        (8, random_text(rng, 60), "s1"),
        (None, f"{passage} {random_text(rng, 60)}", None),
        (None, None, None),
        (2**62, random_text(rng, 12_000), "s2"),
        (70, "a" * 5000, "s0"),
        (71, "ab " * 2000, "s0"),
    ]


@pytest.fixture(scope="session")
def odd_folder(documents, odd_rows, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create an input directory whose documents table contains the edge-case rows."""
    input_dir = tmp_path_factory.mktemp("odd")
    documents(odd_rows).write.parquet(str(input_dir / "documents.parquet"))
    return str(input_dir)


@pytest.fixture(scope="session")
def empty_folder(documents, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create an input directory with an empty documents table."""
    input_dir = tmp_path_factory.mktemp("empty")
    documents([]).write.parquet(str(input_dir / "documents.parquet"))
    return str(input_dir)
