"""Readers that load input tables with explicit schemas."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagemill import schemas
from wagemill.domain import CATALOG_DEFAULTS
from wagemill.session import configure_session

# Quotes are escaped by doubling, and quoted fields may span lines. Only an unquoted empty field is
# read as null; "" stays an empty string.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "nullValue": "\0",
    "mode": "FAILFAST",
}


def resolve_read_schema(
    schema: StructType,
    actual_cols: Collection[str],
    table: str,
    optional: Collection[str] = (),
) -> StructType:
    """Restrict ``schema`` to the columns present in the table.

    A missing required column raises ``ValueError`` instead of being read as all nulls.
    """
    if missing_cols := sorted(set(schema.names) - set(optional) - set(actual_cols)):
        raise ValueError(
            f"the table {table} lacks the columns {', '.join(missing_cols)}"
        )
    return StructType([field for field in schema if field.name in actual_cols])


def _detect_json_fields(
    spark: SparkSession, path: str, schema: StructType
) -> list[str]:
    """Return the schema fields found in any JSON line, or all fields if there are no objects."""
    keys = F.json_object_keys("value")
    flags = spark.read.text(path).agg(
        *(F.bool_or(F.array_contains(keys, n)) for n in schema.names)
    )
    return [
        name for name, found in zip(schema.names, flags.first()) if found is not False
    ]


def read_table(
    spark: SparkSession, path: str, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Read Parquet or CSV (with a header) based on the file extension, defaulting to JSON Lines.

    A file missing a required column is rejected, since the resulting nulls could overwrite stored
    values. Missing ``optional`` columns are omitted. A record that does not match the schema
    fails the job.
    """
    spark = configure_session(spark)
    normalized_path = path.rstrip("/")
    if normalized_path.endswith(".parquet"):
        read_schema = resolve_read_schema(
            schema, spark.read.parquet(path).columns, path, optional
        )
        df = spark.read.schema(read_schema).parquet(path)
    elif normalized_path.endswith(".csv"):
        header = spark.read.csv(path, **_CSV_OPTIONS).columns
        read_schema = resolve_read_schema(schema, header, path, optional)
        types = {name: schemas.TEXT for name in header} | {
            c.name: c.dataType for c in read_schema
        }
        df = spark.read.csv(
            path, schemas.struct_of(**types), enforceSchema=False, **_CSV_OPTIONS
        )
    else:
        read_schema = resolve_read_schema(
            schema, _detect_json_fields(spark, path, schema), path, optional
        )
        df = spark.read.json(path, read_schema, mode="FAILFAST")
    return df.selectExpr(*read_schema.names)


def read_intake(spark: SparkSession, path: str) -> DataFrame:
    """Read an occupation intake file. Missing optional columns get their defaults at load time."""
    return read_table(
        spark, path, schemas.CATALOG_INTAKE_SCHEMA, optional=CATALOG_DEFAULTS
    )


class InputTables:
    """The input tables in a folder, each a file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/{table}.parquet", schema)

    @property
    def catalog(self) -> DataFrame:
        """The occupation catalog, with one row per occupation."""
        return self._read("occupation_definitions", schemas.CATALOG_SCHEMA)

    @property
    def facts(self) -> DataFrame:
        """Wage facts, with one row per occupation and year and no derived columns."""
        return self._read("wage_facts", schemas.FACTS_SCHEMA)

    @property
    def log(self) -> DataFrame:
        """The refresh log, with one row per completed load."""
        return self._read("data_refresh_log", schemas.REFRESH_LOG_SCHEMA)

    @property
    def responses(self) -> DataFrame:
        """Landed responses, with one row per delivered fetch attempt."""
        return self._read("landed_responses", schemas.RESPONSES_SCHEMA)

    @property
    def calls(self) -> DataFrame:
        """Landed responses without the ``body`` column."""
        return self._read("landed_responses", schemas.RESPONSES_SCHEMA).drop("body")

    @property
    def staged(self) -> DataFrame:
        """Parsed records and corrections staged for merging."""
        return self._read("staged_wages", schemas.STAGED_WAGES_SCHEMA)

    @property
    def intake(self) -> DataFrame:
        """Intake records for occupations to add to the catalog."""
        return read_intake(self.spark, f"{self.folder}/catalog_intake.parquet")

    @property
    def changes(self) -> DataFrame:
        """Requested catalog updates and deletes."""
        return self._read("catalog_changes", schemas.CATALOG_CHANGES_SCHEMA)

    @property
    def replies(self) -> DataFrame:
        """Recorded API responses, by payload and attempt."""
        return self._read("service_replies", schemas.SERVICE_REPLIES_SCHEMA)

    @property
    def queue(self) -> DataFrame:
        """Queued load requests with their raw arguments."""
        return self._read("load_queue", schemas.LOAD_QUEUE_SCHEMA)
