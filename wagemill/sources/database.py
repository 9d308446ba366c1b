"""JDBC-backed external store.

Rows are written in parallel to a staging table, then upserted by key in a single transaction. The
target table is never partially updated, and a retried task cannot add duplicate rows to it.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagemill.domain import MAX_CODE_LENGTH

# SQLSTATE codes for "table not found" in MySQL, Derby and PostgreSQL.
_TABLE_NOT_FOUND_SQLSTATES = ("42S02", "42X05", "42P01")

# Occupation codes need a comparable type for partition predicates and key matching. The length is
# doubled because some databases count an emoji as two characters.
_CODE_TYPE = f"VARCHAR({2 * MAX_CODE_LENGTH})"

# Spark's default MySQL mapping uses TIMESTAMP, which drops microseconds.
_MYSQL_TYPES = {"string": "LONGTEXT", "timestamp": "DATETIME(6)"}


@dataclass(frozen=True)
class Database:
    """A relational database, accessed with at most ``connections`` JDBC connections per table.

    ``url`` and ``properties`` may contain credentials, so both are excluded from the ``repr``.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @property
    def _is_mysql(self) -> bool:
        return self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))

    @contextmanager
    def _statement(self, spark: SparkSession) -> Iterator[Any]:
        """Yield a JDBC statement in a transaction, for SQL that Spark's JDBC source cannot run."""
        jvm_sql = spark._jvm.org.apache.spark.sql
        try:
            properties = spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
            options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
                self.url, "none", properties
            )
            factory = jvm_sql.jdbc.JdbcDialects.get(self.url).createConnectionFactory(
                options
            )
            connection = factory.apply(-1)
        except (Py4JJavaError, PySparkException) as error:
            cause = getattr(error, "java_exception", error)
            reason = str(cause).replace(self.url, "its address")
            raise ConnectionError(f"cannot connect to the database: {reason}") from None
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            finally:
                connection.rollback()

    def has(self, spark: SparkSession, table: str) -> bool:
        """Return whether a table exists. Errors other than "table not found" are re-raised."""
        with self._statement(spark) as statement:
            try:
                statement.execute(f"SELECT 1 FROM {table} WHERE 1 = 0")
            except Py4JJavaError as error:
                if error.java_exception.getSQLState() not in _TABLE_NOT_FOUND_SQLSTATES:
                    raise
                return False
        return True

    def scan(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table in parallel, partitioned by ``id`` if present, otherwise by code prefix."""
        read_jdbc = partial(spark.read.jdbc, self.url, properties=dict(self.properties))
        if "id" in read_jdbc(table).columns:
            id_col = self._quoted("id")
            bounds_query = (
                f"(SELECT MIN({id_col}) AS low, MAX({id_col}) AS high FROM {table}) ids"
            )
            lower, upper = (bound or 0 for bound in read_jdbc(bounds_query).first())
            df = read_jdbc(table, "id", lower, upper, self.connections)
        else:
            df = read_jdbc(table, predicates=self._code_ranges())
        if ("data_year", "date") in df.dtypes:  # JDBC reads MySQL's YEAR type as a date
            df = df.withColumn("data_year", F.year("data_year"))
        return df

    def put(self, table: str, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert rows by key, creating the table if it does not exist."""
        spark = df.sparkSession
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        if not self.has(spark, table):
            self._create(table, df)
        if not (expected_count := df.count()):
            return
        self._create(staging_table, df)
        try:
            self._append(staging_table, df)
            if self.scan(spark, staging_table).count() != expected_count:
                raise OSError(
                    f"a repeated task sent rows for {table} twice; export again"
                )
            with self._statement(spark) as statement:
                for sql in self.merge_statements(
                    table, staging_table, df.columns, key_cols
                ):
                    statement.execute(sql)
        finally:
            with self._statement(spark) as statement:
                statement.execute(f"DROP TABLE {staging_table}")

    def _create(self, table: str, template_df: DataFrame) -> None:
        if self._is_mysql:
            with self._statement(template_df.sparkSession) as statement:
                statement.execute(self.mysql_definition(table, template_df.schema))
        else:
            self._append(table, template_df.limit(0))

    def _append(self, table: str, df: DataFrame) -> None:
        writer = df.write.mode("append").option("numPartitions", self.connections)
        if "occupation_code" in df.columns:
            writer = writer.option(
                "createTableColumnTypes", f"occupation_code {_CODE_TYPE}"
            )
        writer.jdbc(self.url, table, properties=dict(self.properties))

    def mysql_definition(self, table: str, schema: StructType) -> str:
        """Build a MySQL CREATE TABLE statement that preserves microseconds and full Unicode."""
        types = {column.name: column.dataType.simpleString() for column in schema}
        types = {
            column: _MYSQL_TYPES.get(dtype, dtype) for column, dtype in types.items()
        }
        if "occupation_code" in types:
            types["occupation_code"] = _CODE_TYPE
        col_defs = ", ".join(
            f"{self._quoted(column)} {dtype}" for column, dtype in types.items()
        )
        return f"CREATE TABLE {table} ({col_defs}) CHARACTER SET utf8mb4 COLLATE utf8mb4_bin"

    def merge_statements(
        self,
        table: str,
        staging_table: str,
        columns: Sequence[str],
        key_cols: Sequence[str],
    ) -> list[str]:
        """Build the SQL statements that upsert a staging table into the target table.

        No rows are deleted, so foreign key cascades are never triggered.
        """
        conditions = [
            f"t.{column} = s.{column}" for column in map(self._quoted, key_cols)
        ]
        if "occupation_code" in key_cols:
            # Collations may ignore trailing spaces or case, but codes must match exactly.
            sql_func = "HEX" if self._is_mysql else "LENGTH"
            code = self._quoted("occupation_code")
            conditions.append(f"{sql_func}(t.{code}) = {sql_func}(s.{code})")
        on_clause = " AND ".join(conditions)
        insert_cols = ", ".join(map(self._quoted, columns))
        source_cols = ", ".join(f"s.{self._quoted(column)}" for column in columns)
        update_cols = [
            self._quoted(column) for column in columns if column not in key_cols
        ]
        target_prefix = "t." if self._is_mysql else ""
        set_clause = ", ".join(
            f"{target_prefix}{column} = s.{column}" for column in update_cols
        )
        if self._is_mysql:
            return [
                f"UPDATE {table} t JOIN {staging_table} s ON {on_clause} SET {set_clause}",
                f"INSERT INTO {table} ({insert_cols}) SELECT {source_cols} FROM {staging_table} s "
                f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {on_clause})",
            ]
        return [
            f"MERGE INTO {table} t USING {staging_table} s ON {on_clause} "
            f"WHEN MATCHED THEN UPDATE SET {set_clause} "
            f"WHEN NOT MATCHED THEN INSERT ({insert_cols}) VALUES ({source_cols})"
        ]

    def _code_ranges(self) -> list[str] | None:
        """Build non-overlapping partition predicates that cover every code, including null."""
        code = self._quoted("occupation_code")
        num_partitions = min(self.connections, 100)
        bounds = [f"'{100 * i // num_partitions:02}'" for i in range(1, num_partitions)]
        if not bounds:
            return None
        inner_ranges = [
            f"{code} >= {low} AND {code} < {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{code} IS NULL OR {code} < {bounds[0]}",
            *inner_ranges,
            f"{code} >= {bounds[-1]}",
        ]

    def _quoted(self, column: str) -> str:
        return f"`{column}`" if self._is_mysql else f'"{column}"'
