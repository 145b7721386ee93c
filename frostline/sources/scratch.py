"""Intermediate results, stored in a shared scratch directory to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from frostline.sources.files import temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Materializes a DataFrame and returns a new one backed by the stored result.
Materializer = Callable[[DataFrame], DataFrame]

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="frostline-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_temporary_folder.get() or get_scratch_root(spark)}/{label}-{uuid4().hex}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate lineage, preserving partitioning and ordering."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer accurate size
    statistics for choosing between a broadcast join and a shuffle join.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are scoped to the `with` block.

    The tables are written to a temporary directory that is deleted on exit.
    """
    with temporary_folder(spark, f"{get_scratch_root(spark)}/{label}") as temp_dir:
        yield lambda rows: _write_and_read_back(rows, f"{temp_dir}/{uuid4().hex}")


@contextmanager
def materialization_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every table that `materialize` created inside the `with` block.

    Streaming queries wrap each micro-batch in this scope so scratch tables do not accumulate.
    """
    with temporary_folder(spark, f"{get_scratch_root(spark)}/batch") as temp_dir:
        token = _temporary_folder.set(temp_dir)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to Parquet and read the result back.

    Shuffle file cleanup is enabled for the write, since the table makes those files redundant.
    """
    spark = rows.sparkSession
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        rows.write.parquet(path)
    finally:
        if previous_setting != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)
