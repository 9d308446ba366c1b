"""The wage store: partitioned Parquet tables under one folder, registered in Spark's catalog.

Every write is a Spark insert. Rows are replaced by dynamic partition overwrite, which stages its
output and commits the partitions only after the whole job succeeds, so lost executors and failed
jobs leave a table unchanged. The commit is not atomic across partitions or tables: run one writer
at a time, and rerun any job that was interrupted.

Facts are partitioned by year and by a hash bucket of the occupation code to limit write
amplification. The bucket count is set at initialization and persisted in ``store.json``.
"""

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagemill import schemas
from wagemill.folders import (
    folder_exists,
    make_folder,
    qualify_path,
    read_json_file,
    write_json_file,
)
from wagemill.functions.clock import TIMESTAMP_FORMAT_OPTIONS
from wagemill.operators.sieves import exclude_keys
from wagemill.session import configure_session

BUCKET = "code_bucket"

# Fact rows are mostly raw JSON, which zstd compresses much better than the default codec.
COMPRESSION = "zstd"


class MissingTableError(LookupError):
    """Raised when the requested table does not exist in the store."""


@dataclass(frozen=True)
class Table:
    """A table definition with a low-cardinality partition column and a per-file ``sort_key``."""

    name: str
    schema: StructType
    partition: str
    sort_key: str
    bucketed: bool = False

    @property
    def partition_columns(self) -> list[str]:
        """The partition column, followed by the bucket column if the table is bucketed."""
        return [self.partition, BUCKET] if self.bucketed else [self.partition]

    @property
    def data_columns(self) -> list[str]:
        """The non-partition columns, which are stored in the data files."""
        return [name for name in self.schema.names if name != self.partition]


CATALOG = Table(
    "occupation_definitions",
    schemas.CATALOG_SCHEMA,
    "occupation_category",
    "occupation_code",
)
FACTS = Table(
    "wage_facts",
    schemas.STORED_FACTS_SCHEMA,
    "data_year",
    "occupation_code",
    bucketed=True,
)
LOG = Table("data_refresh_log", schemas.REFRESH_LOG_SCHEMA, "data_year", "id")
JOURNAL = Table("load_journal", schemas.LOAD_JOURNAL_SCHEMA, "data_year", "started_at")
QUARANTINE = Table("quarantine", schemas.QUARANTINE_SCHEMA, "source", "reasons")

# Facts precede the occupation catalog so that truncating in this order leaves no orphaned facts.
TABLES = (FACTS, CATALOG, JOURNAL, LOG, QUARANTINE)


class Store:
    """A handle to the store at ``location``. It holds identifiers and caches no table state."""

    def __init__(
        self, spark: SparkSession, location: str, database: str | None = None
    ) -> None:
        self.spark = configure_session(spark)
        self.location = qualify_path(spark, str(location))
        digest = hashlib.sha256(self.location.encode()).hexdigest()
        self.database = database or f"wages_{digest[:16]}"
        if not self.database.isidentifier():
            raise ValueError(f"not a plain database name: {self.database!r}")

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        buckets: int | None = None,
    ) -> "Store":
        """Open the store, initializing it with ``buckets`` hash buckets if it does not exist.

        Tables missing from Spark's catalog are registered from storage. A table whose folder was
        deleted is not recreated, so it cannot be mistaken for an empty table.
        """
        store = cls(spark, location, database)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {store.database} LOCATION :folder",
            args={"folder": store.location},
        )
        if (
            unquote(spark.catalog.getDatabase(store.database).locationUri)
            != store.location
        ):
            raise ValueError(
                f"the database {store.database} does not lie in {store.location}"
            )
        if store._settings() is None:
            if store.has(FACTS):
                raise ValueError(
                    f"{store.location} has facts, but no store.json to describe them"
                )
            store._start_afresh(buckets)
        for table in filter(store.has, TABLES):
            if spark.catalog.tableExists(store.name_of(table)):
                store.refresh(table)
            else:
                store._register(table)
        return store

    def _settings(self) -> dict | None:
        return read_json_file(self.spark, f"{self.location}/store.json")

    @property
    def setup_id(self) -> str:
        """An ID regenerated on every reset, used to scope state that must not survive one."""
        return self._settings()["setup_id"]

    def _start_afresh(self, buckets: int | None) -> None:
        """Initialize settings and table folders.

        Defaults to one bucket per four cores so that the count scales with the cluster.
        """
        buckets = buckets or max(self.spark.sparkContext.defaultParallelism // 4, 1)
        settings = {"buckets": buckets, "setup_id": uuid.uuid4().hex}
        write_json_file(self.spark, f"{self.location}/store.json", settings)
        for table in TABLES:
            make_folder(self.spark, f"{self.location}/{table.name}")

    def _register(self, table: Table) -> None:
        columns_ddl = table.schema.toDDL() + f", {BUCKET} INT" * table.bucketed
        self.spark.sql(
            f"CREATE TABLE {self.name_of(table)} ({columns_ddl}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic', compression '{COMPRESSION}') "
            f"PARTITIONED BY ({', '.join(table.partition_columns)}) LOCATION :folder",
            args={"folder": f"{self.location}/{table.name}"},
        )
        self.spark.catalog.recoverPartitions(self.name_of(table))

    def reset(self, buckets: int | None = None) -> None:
        """Drop and recreate every table, deleting all data."""
        for table in TABLES:
            if self.has(table):
                self.drop_partitions(table, self.partitions(table))
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name_of(table)}")
        self._start_afresh(buckets or self._settings()["buckets"])
        for table in TABLES:
            self._register(table)

    def has(self, table: Table) -> bool:
        """Return whether the table's folder exists, even if it is empty."""
        return folder_exists(self.spark, f"{self.location}/{table.name}")

    def refresh(self, *tables: Table) -> None:
        """Invalidate cached file listings for tables that another session may have written to."""
        for table in tables:
            self.spark.catalog.refreshTable(self.name_of(table))

    def name_of(self, table: Table) -> str:
        """Return the table's qualified name in Spark's catalog."""
        return f"{self.database}.{table.name}"

    def _scan(self, table: Table) -> DataFrame:
        if not self.has(table):
            raise MissingTableError(
                f"the table {table.name} is missing from {self.location}"
            )
        return self.spark.table(self.name_of(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table with its columns in schema order."""
        return self._scan(table).selectExpr(*table.schema.names)

    def _scan_partitions(self, table: Table, partitions: Iterable[tuple]) -> DataFrame:
        subpartitions = defaultdict(list)
        for values in partitions:
            subpartitions[values[0]].append(values[-1])
        outer_col, inner_col = (F.col(table.partition_columns[i]) for i in (0, -1))
        predicates = (
            (outer_col == key) & inner_col.isin(values)
            for key, values in subpartitions.items()
        )
        return self._scan(table).filter(reduce(or_, predicates, F.lit(False)))

    def read_partitions(self, table: Table, partitions: Iterable[tuple]) -> DataFrame:
        """Read the given partitions, each a tuple of ``partition_columns`` values."""
        return self._scan_partitions(table, partitions).selectExpr(*table.schema.names)

    def read_without(
        self, table: Table, partitions: Iterable[tuple], keys_df: DataFrame
    ) -> DataFrame:
        """Read the partitions, excluding rows that match ``keys_df``.

        The result is already distributed for writing, as by ``gathered``.
        """
        return exclude_keys(
            self._scan_partitions(table, partitions), keys_df, table.partition_columns
        )

    def placed(self, table: Table, df: DataFrame) -> DataFrame:
        """Add the hash bucket partition column if the table is bucketed."""
        if not table.bucketed:
            return df
        num_buckets = F.lit(self._settings()["buckets"])
        return df.withColumn(
            BUCKET, F.pmod(F.xxhash64("occupation_code"), num_buckets).cast("int")
        )

    def gathered(self, table: Table, df: DataFrame) -> DataFrame:
        """Assign buckets and rebalance, if bucketed, so not every task writes to every bucket."""
        df = self.placed(table, df)
        return df.hint("rebalance", *table.partition_columns) if table.bucketed else df

    @property
    def catalog(self) -> DataFrame:
        """The occupation catalog, with one row per occupation."""
        return self.read(CATALOG)

    @property
    def facts(self) -> DataFrame:
        """The fact table: one row per occupation and year, with derived fields and series IDs."""
        return self.read(FACTS)

    @property
    def log(self) -> DataFrame:
        """The refresh log, with one row per completed load."""
        return self.read(LOG)

    def _listed(self, table: Table) -> list[tuple[str, ...]]:
        specs = self.spark.sql(f"SHOW PARTITIONS {self.name_of(table)}").collect()
        return [
            tuple(part.partition("=")[2] for part in spec.split("/"))
            for (spec,) in specs
        ]

    def partitions(self, table: Table) -> list[str]:
        """Return the top-level partition values as strings, without scanning any data."""
        return sorted({values[0] for values in self._listed(table)})

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table."""
        self._insert(table, self.gathered(table, df), overwrite=False)

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which may be read from the same table.

        The input should already be distributed for writing; see ``gathered``.
        """
        self._insert(table, df, overwrite=True)

    def _insert(self, table: Table, df: DataFrame, overwrite: bool) -> None:
        df = self.placed(table, df).selectExpr(
            *table.data_columns, *table.partition_columns
        )
        df.sortWithinPartitions(
            *table.partition_columns, table.sort_key
        ).write.insertInto(self.name_of(table), overwrite=overwrite)

    def drop_partitions(
        self, table: Table, values: Iterable[int | str | tuple]
    ) -> None:
        """Permanently delete partitions, given as top-level values or (value, bucket) pairs.

        Dropping a partition of an external table only removes metadata, so each is emptied first.
        """
        to_drop = {
            tuple(map(str, v)) if isinstance(v, tuple) else (str(v),) for v in values
        }
        table_name = self.name_of(table)
        spec = (
            f"PARTITION ({', '.join(f'{c} = :{c}' for c in table.partition_columns)})"
        )
        empty_query = (
            f"SELECT {', '.join('NULL' for _ in table.data_columns)} WHERE false"
        )
        for partition in self._listed(table) if to_drop else ():
            if partition in to_drop or partition[:1] in to_drop:
                params = dict(zip(table.partition_columns, partition))
                self.spark.sql(
                    f"INSERT OVERWRITE {table_name} {spec} {empty_query}", args=params
                )
                self.spark.sql(
                    f"ALTER TABLE {table_name} DROP IF EXISTS {spec}", args=params
                )

    def quarantine(
        self, source: str, rejected_df: DataFrame, run_time: datetime
    ) -> None:
        """Quarantine rows with their ``reasons``, serializing all other columns as a JSON record.

        Records already quarantined for the same source and reasons are skipped, so reruns are
        idempotent.
        """
        payload = F.struct(*(name for name in rejected_df.columns if name != "reasons"))
        record_json = F.to_json(
            payload, {**TIMESTAMP_FORMAT_OPTIONS, "ignoreNullFields": "false"}
        )
        entries_df = rejected_df.select(
            "reasons", record_json.alias("record")
        ).distinct()
        existing_df = self.read(QUARANTINE).filter(F.col("source") == source)
        new_df = entries_df.join(existing_df, ["reasons", "record"], "left_anti")
        audit_columns = {"source": F.lit(source), "quarantined_at": F.lit(run_time)}
        self.append(QUARANTINE, new_df.withColumns(audit_columns))
