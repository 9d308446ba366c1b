"""Lossless export and import of tables to and from an external store.

The external store is a relational database if the settings contain a JDBC ``url``, and otherwise
a ``folder`` of Parquet tables. Exports upsert by key and never delete, so they are idempotent and
an interrupted export can be completed by rerunning it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wagemill import schemas
from wagemill.domain import FACT_KEY
from wagemill.folders import folder_exists, materialize, read_json_file, write_json_file
from wagemill.operators.facts import IDENTITY_COLUMNS
from wagemill.operators.sieves import prefilter_by_keys, exclude_keys
from wagemill.sources.database import Database
from wagemill.sources.inputs import resolve_read_schema
from wagemill.sources.store import COMPRESSION, MissingTableError


@dataclass(frozen=True)
class ExchangeTable:
    """The name, schema and upsert key of a table that is exported and imported."""

    name: str
    schema: StructType
    key: Sequence[str]


EXCHANGE_TABLES = (
    ExchangeTable(
        "occupation_definitions", schemas.CATALOG_SCHEMA, ("occupation_code",)
    ),
    ExchangeTable("wage_facts", schemas.STORED_FACTS_SCHEMA, FACT_KEY),
    ExchangeTable("data_refresh_log", schemas.REFRESH_LOG_SCHEMA, ("id",)),
)

# Stored fact columns that an external table may omit because they can be derived or left null.
OPTIONAL_COLUMNS = set(schemas.STORED_FACTS_SCHEMA.names) - set(
    schemas.FACTS_SCHEMA.names
)


@dataclass(frozen=True)
class ParquetFolder:
    """A folder with one Parquet table per subfolder.

    New tables are hash-partitioned by key into ``buckets`` partitions, one per core by default.
    Later exports overwrite only the partitions that contain changes.
    """

    path: str
    buckets: int | None = None

    def _table(self, table: str) -> str:
        return f"{self.path}/{table}.parquet"

    def has(self, spark: SparkSession, table: str) -> bool:
        """Return whether a table exists. A partially created table counts as missing."""
        layout = read_json_file(spark, f"{self._table(table)}/_layout.json")
        return layout["created"] if layout else folder_exists(spark, self._table(table))

    def scan(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a Parquet table."""
        return spark.read.parquet(self._table(table))

    def put(self, table: str, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert rows by key, creating the table if it does not exist."""
        spark, path = df.sparkSession, self._table(table)
        is_new = not self.has(spark, table)
        if is_new:
            layout = {"buckets": self.buckets or spark.sparkContext.defaultParallelism}
            write_json_file(spark, f"{path}/_layout.json", layout | {"created": False})
            df.limit(0).write.mode("append").parquet(f"{path}/bucket=0")
            write_json_file(spark, f"{path}/_layout.json", layout | {"created": True})
        elif (layout := read_json_file(spark, f"{path}/_layout.json")) is None:
            raise ValueError(
                f"{path} was not made by an export, and cannot be updated safely"
            )

        df = df.withColumn(
            "bucket", F.pmod(F.xxhash64(*key_cols), F.lit(layout["buckets"]))
        )
        output = df.hint("rebalance", "bucket")
        if not is_new:
            affected_buckets = [
                bucket for (bucket,) in df.select("bucket").distinct().collect()
            ]
            if not affected_buckets:
                return
            existing = self.scan(spark, table).filter(
                F.col("bucket").isin(affected_buckets)
            )
            output = output.unionByName(
                exclude_keys(existing, df.select(*key_cols), ["bucket"])
            )
        writer = output.write.partitionBy("bucket").mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            path, compression=COMPRESSION
        )


ExternalStore = ParquetFolder | Database


def create_external_store(settings: Mapping[str, str]) -> ExternalStore:
    """Create an external store from settings. Extra settings are passed as JDBC properties."""
    properties = dict(settings)
    if "url" in properties:
        url = properties.pop("url")
        connections = int(properties.pop("connections", 8))
        return Database(url, properties, connections)
    if "folder" in properties:
        return ParquetFolder(
            properties["folder"].rstrip("/"), int(properties.get("buckets", 0)) or None
        )
    raise ValueError("the settings must have a JDBC 'url' or a 'folder'")


def _read(
    spark: SparkSession, source: ExternalStore, table: str, schema: StructType
) -> DataFrame:
    """Read an external table, selecting and casting its columns according to ``schema``."""
    if not source.has(spark, table):
        raise MissingTableError(f"the outside store has no table {table}")
    df = source.scan(spark, table)
    read_schema = resolve_read_schema(schema, df.columns, table, OPTIONAL_COLUMNS)
    return df.select(
        *(F.col(column.name).cast(column.dataType) for column in read_schema)
    )


def _row_hash(fields: Sequence[StructField]) -> Column:
    """Return two differently seeded 64-bit hashes of ``fields``, cast to their declared types.

    Spark's hash functions skip nulls, so a null flag for each field is hashed as well.
    """
    values = [F.col(field.name).cast(field.dataType) for field in fields]
    inputs = [*map(F.isnull, values), *values]
    return F.struct(
        *(F.xxhash64(F.lit(seed), *inputs).alias(seed) for seed in ("low", "high"))
    )


def find_changed_rows(
    target: DataFrame, source: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows that an export would insert or update, with their final values.

    Matched rows take the source values, including nulls, but keep their identity columns and any
    columns missing from the source. Rows are compared by hash to avoid shuffling unchanged rows.
    """
    cols = [name for name in target.columns if name not in key_cols]
    preserved = [
        name for name in cols if name in IDENTITY_COLUMNS or name not in source.columns
    ]
    fingerprint = _row_hash(
        [target.schema[name] for name in cols if name not in preserved]
    )
    old, new = (
        df.select(*key_cols, fingerprint.alias("fingerprint"))
        for df in (target, source)
    )
    diff_keys = materialize(
        new.join(old, new.columns, "left_anti").select(*key_cols), "differing"
    )
    if diff_keys.isEmpty():
        return target.limit(0)

    def merge_column(name: str) -> Column:
        if name not in preserved:
            return F.col(name)
        if name not in source.columns:
            return F.col("before")[name].alias(name)
        when_matched = F.when(F.isnotnull("before"), F.col("before")[name])
        return when_matched.otherwise(F.col(name)).alias(name)

    before_struct = F.struct(*preserved, fingerprint.alias("fingerprint")).alias(
        "before"
    )
    existing = prefilter_by_keys(target, diff_keys).select(*key_cols, before_struct)
    joined = prefilter_by_keys(source, diff_keys).join(existing, list(key_cols), "left")
    changed = joined.filter(~fingerprint.eqNullSafe(F.col("before.fingerprint")))
    return changed.select(*map(merge_column, target.columns))


def export_tables(
    target: ExternalStore,
    catalog: DataFrame,
    facts: DataFrame,
    refresh_log: DataFrame,
    name_overrides: Mapping[str, str] | None = None,
) -> None:
    """Upsert new and changed catalog, fact and refresh log rows into the external store.

    The catalog is written first, so an interrupted export never leaves orphaned facts.
    ``name_overrides`` maps default table names to their names in the external store.
    """
    spark = catalog.sparkSession
    for table, df in zip(EXCHANGE_TABLES, (catalog, facts, refresh_log)):
        external_name = (name_overrides or {}).get(table.name, table.name)
        if target.has(spark, external_name):
            existing = _read(spark, target, external_name, table.schema)
            if not existing.isEmpty():
                df = materialize(find_changed_rows(existing, df, table.key), "exported")
            df = df.select(
                *(column for column in existing.columns if column in df.columns)
            )
        target.put(external_name, df, table.key)


def import_tables(
    spark: SparkSession,
    source: ExternalStore,
    name_overrides: Mapping[str, str] | None = None,
) -> tuple[DataFrame, ...]:
    """Read the catalog, facts and refresh log, cast to their declared schemas.

    ``name_overrides`` maps default table names to their names in the external store.
    """
    return tuple(
        _read(
            spark,
            source,
            (name_overrides or {}).get(table.name, table.name),
            table.schema,
        )
        for table in EXCHANGE_TABLES
    )
