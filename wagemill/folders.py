"""Helpers for Hadoop file systems and for intermediate tables in the shared scratch folder."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a fresh folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that the cluster shares"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wagemill-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/wagemill/{label}-{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, folder: str) -> tuple[Any, Any]:
    """Get the Hadoop ``FileSystem`` and ``Path`` from the JVM, as PySpark has no API for them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def folder_exists(spark: SparkSession, folder: str) -> bool:
    """Check whether a path exists. Supports any Hadoop-compatible file system."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.exists(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and any missing parents."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified absolute path, including its file system scheme."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(path).toString()


def list_committed_outputs(spark: SparkSession, folder: str) -> Iterator[str]:
    """Return the names of subfolders with a ``_SUCCESS`` marker, in descending order."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    statuses = file_system.listStatus(path) if file_system.exists(path) else []
    names = sorted((status.getPath().getName() for status in statuses), reverse=True)
    return (name for name in names if folder_exists(spark, f"{folder}/{name}/_SUCCESS"))


def read_json_file(spark: SparkSession, file: str) -> dict | None:
    """Read a small JSON file, or return None if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, file)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return json.loads(stream.readAllBytes())


def write_json_file(spark: SparkSession, file: str, content: dict) -> None:
    """Write a small JSON file."""
    file_system, path = _resolve_hadoop_path(spark, file)
    with closing(file_system.create(path)) as stream:
        stream.write(json.dumps(content).encode())


def write_and_read(df: DataFrame, folder: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. The folder must not already exist."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate DataFrame to a unique path in the shared scratch folder.

    The result survives executor loss and is unaffected by later changes to its source tables. Only
    that path is deleted when the application exits.
    """
    folder = new_scratch_path(df.sparkSession, label)
    materialized_df = write_and_read(df, folder)
    file_system, path = _resolve_hadoop_path(df.sparkSession, folder)
    file_system.deleteOnExit(path)
    return materialized_df
