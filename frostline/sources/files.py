"""Listing, marker file and staged write helpers for any file system Spark is configured for."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from frostline.sources.tables import create_literal_df


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` via the JVM, as PySpark has no API for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories matching a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(file_system.globStatus(hadoop_path) or [])


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base name of each path matching a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        match.getPath().getName() for match in file_system.globStatus(hadoop_path) or []
    ]


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist, and return its fully qualified path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return file_system.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, raising `OSError` if `target` exists or the rename fails."""
    (file_system, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not rename {source} to {target}")


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a new directory whose path starts with `prefix`, and delete it recursively on exit."""
    path = f"{prefix}-{uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


@contextmanager
def staging(spark: SparkSession, table_path: str) -> Iterator[str]:
    """Yield a new staging path under `table_path`, hidden from readers and deleted on exit."""
    with temporary_folder(spark, f"{table_path}/_staging") as staging_dir:
        yield f"{staging_dir}/rows"


def write_once(
    spark: SparkSession, parent: str, name: str, write: Callable[[str], None]
) -> str:
    """Create `parent/name` if absent, calling `write` on a staging path and committing by rename."""
    target = f"{parent}/{name}"
    if not exists(spark, target):
        with staging(spark, parent) as staging_path:
            write(staging_path)
            rename(spark, staging_path, target)
    return target


def read_or_empty(
    spark: SparkSession, pattern: str, schema: str, **options: str
) -> DataFrame:
    """Read Parquet from a path or glob pattern, or return an empty DataFrame if nothing matches."""
    if not count_matches(spark, pattern):
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).options(**options).parquet(pattern)
