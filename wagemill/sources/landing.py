"""Landing folder I/O: JSON Lines files with one fetch attempt and its raw body per line."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill import schemas
from wagemill.folders import materialize, write_and_read
from wagemill.functions.clock import TIMESTAMP_FORMAT_OPTIONS
from wagemill.operators.responses import with_columns_no_pushdown, response_outcomes
from wagemill.session import configure_session
from wagemill.sources.inputs import read_table
from wagemill.sources.store import Store

_LINE_SCHEMA = schemas.struct_of(*schemas.RESPONSES_SCHEMA, broken_line=schemas.TEXT)

OUTCOME_COLUMNS = (
    "response_id",
    "occupation_code",
    "attempt",
    "fetched_at",
    "outcome",
    "status",
    "message",
    "series_count",
)


def write_landing(responses: DataFrame, folder: str) -> None:
    """Append responses to a landing folder."""
    df = responses.select(*schemas.RESPONSES_SCHEMA.names)
    df.write.mode("append").options(**TIMESTAMP_FORMAT_OPTIONS).json(folder)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON lines into responses, keeping corrupt or incomplete lines in ``broken_line``."""
    parsed = F.from_json(
        "value", _LINE_SCHEMA, {"columnNameOfCorruptRecord": "broken_line"}
    )
    df = with_columns_no_pushdown(lines.filter(F.trim("value") != ""), line=parsed)
    null_checks = (
        F.isnull(f"line.{name}")
        for name in schemas.RESPONSES_SCHEMA.names
        if name != "body"
    )
    is_malformed = F.greatest(F.isnotnull("line.broken_line"), *null_checks)
    columns = (f"line.{name}" for name in schemas.RESPONSES_SCHEMA.names)
    return df.select(
        *columns, F.when(is_malformed, F.col("value")).alias("broken_line")
    )


def quarantine_malformed_lines(store: Store, df: DataFrame) -> None:
    """Write non-null ``broken_line`` values to the store's quarantine."""
    malformed = df.select("broken_line", F.lit("broken_line").alias("reasons")).dropna()
    store.quarantine("landing", malformed, datetime.now(UTC))


def read_landing(
    spark: SparkSession, path: str, quarantine_in: Store | None = None
) -> DataFrame:
    """Read responses from a landing folder, or from a table if the path ends in .parquet or .csv.

    Malformed JSON lines are dropped without failing the job, and quarantined if a store is given.
    """
    if path.rstrip("/").endswith((".parquet", ".csv")):
        return read_table(spark, path, schemas.RESPONSES_SCHEMA)
    df = parse_lines(configure_session(spark).read.text(path))
    if quarantine_in:
        quarantine_malformed_lines(quarantine_in, df)
    return df.filter(F.isnull("broken_line")).drop("broken_line")


def read_responses_requested_at(
    store: Store, folder: str, requested_at: datetime
) -> DataFrame:
    """Read the landed responses with the given ``requested_at`` timestamp.

    The folder is parsed only once, both to select responses and to quarantine malformed lines.
    """
    predicate = F.isnotnull("broken_line") | (
        F.col("requested_at") == F.lit(requested_at)
    )
    df = materialize(
        parse_lines(store.spark.read.text(folder)).filter(predicate), "landed"
    )
    quarantine_malformed_lines(store, df)
    return df.filter(F.isnull("broken_line")).drop("broken_line")


def ingest_landing(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Parse a landing folder once and return one row per response with its outcome.

    Parsed rows are written to ``<out_dir>/responses``. Unparseable bodies and malformed lines
    are copied unchanged to ``<out_dir>/quarantine`` and do not fail the job.
    """
    unreadable_body = F.when(F.col("outcome") == "unreadable", F.col("body")).alias(
        "body"
    )
    df = response_outcomes(parse_lines(configure_session(spark).read.text(landing_dir)))
    parsed = write_and_read(
        df.select(*OUTCOME_COLUMNS, unreadable_body, "broken_line").distinct(),
        f"{out_dir}/responses",
    )
    malformed = parsed.filter(F.isnotnull("body") | F.isnotnull("broken_line"))
    malformed.select("response_id", "body", "broken_line").write.parquet(
        f"{out_dir}/quarantine"
    )
    return parsed.filter(F.isnull("broken_line")).select(*OUTCOME_COLUMNS)
