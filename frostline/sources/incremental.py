"""Plain Parquet tables with idempotent writes, so a retried batch is applied exactly once.

The cost of a batch scales with the partitions it affects, not the length of the table's history.
Each table supports one writer at a time.
"""

import operator
from collections.abc import Callable, Collection
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, lit, pmod, xxhash64

from frostline.functions.times import to_partition_date
from frostline.sources import files
from frostline.sources.scratch import cached
from frostline.sources.tables import create_literal_df
from frostline.sources.warehouse import build_overwrite_writer

# Maximum number of ranges in a time filter. Above this limit, adjacent ranges are merged.
MAX_TIME_RANGES = 32
# Number of `MergeOnReadTable` layers that are compacted into one.
COMPACTION_FANOUT = 4

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_READY_MARKER_PREFIX = "_ready-"


def hash_bucket(*keys: str, buckets: int) -> Column:
    """Hash `keys` to a partition for tables without a date. A table's `buckets` must not change."""
    return pmod(xxhash64(*keys), lit(buckets)).cast("int")


def get_affected_partitions(df: DataFrame, partition: Column | str) -> list:
    """Collect the distinct partition values in `df`. Buckets and dates both have low cardinality."""
    return [value for (value,) in df.select(partition).distinct().collect()]


def build_partition_glob(column: str, values: Collection) -> str:
    """Build a glob pattern matching the partition directories for the given values of `column`."""
    return f"{column}={{{','.join(_NULL_PARTITION if v is None else str(v) for v in values)}}}"


class AffectedTimeRanges(NamedTuple):
    """The partition dates, pushdown filter and row count for a set of timestamps."""

    dates: list[date | None]
    within: Column
    row_count: int


def get_affected_time_ranges(df: DataFrame, column: str) -> AffectedTimeRanges:
    """Return the partition dates of `column`, a filter on its per-date ranges, and the row count."""
    bounds = [aggregate(column).cast("string") for aggregate in (F.min, F.max)]
    daily_stats = (
        df.groupBy(to_partition_date(column))
        .agg(*bounds, F.count("*").alias("rows"))
        .collect()
    )
    non_null_stats = sorted(row for row in daily_stats if row[0] is not None)
    chunk_size = len(non_null_stats) // MAX_TIME_RANGES + 1
    range_filters = [
        expr(
            f"`{column}` BETWEEN TIMESTAMP_NTZ '{chunk[0][1]}' AND TIMESTAMP_NTZ '{chunk[-1][2]}'"
        )
        for chunk in (
            non_null_stats[start : start + chunk_size]
            for start in range(0, len(non_null_stats), chunk_size)
        )
    ]
    null_filter = (
        isnull(column) if len(non_null_stats) < len(daily_stats) else lit(False)
    )
    time_filter = reduce(operator.or_, range_filters, null_filter)
    return AffectedTimeRanges(
        [row[0] for row in daily_stats],
        time_filter,
        sum(row.rows for row in daily_stats),
    )


class PartitionedTable:
    """A Parquet table partitioned by `partition`, which must be the last column of `schema`."""

    def __init__(self, spark: SparkSession, path: str, schema: str, partition: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = partition

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only `partitions` without listing files in the others."""
        if partitions is None:
            return files.read_or_empty(self.spark, self.path, self.schema)
        pattern = f"{self.path}/{build_partition_glob(self.partition, partitions)}"
        return files.read_or_empty(self.spark, pattern, self.schema, basePath=self.path)


class AppendOnlyTable(PartitionedTable):
    """An append-only table subpartitioned by batch ID, so a retry overwrites its earlier output."""

    def __init__(self, spark: SparkSession, path: str, schema: str, partition: str):
        super().__init__(spark, path, f"{schema}, batch_id bigint", partition)

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append the rows of one batch."""
        batch = df.withColumn("batch_id", lit(batch_id))
        build_overwrite_writer(
            batch, self.partition, "batch_id", only_touched=True
        ).parquet(self.path)


class CopyOnWriteTable(PartitionedTable):
    """A table whose rows are updated in place by rewriting partitions.

    Partition overwrites are not atomic, and merging a batch into a partially overwritten table
    would double-count rows. The new data is therefore fully staged first, and recovery copies it
    again instead of recomputing it. An empty marker file records each committed batch.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition: str):
        super().__init__(spark, path, schema, partition)
        self._staged = f"{path}/_batches/staged"
        self._applied = f"{path}/_batches/applied"

    def is_new(self) -> bool:
        """Return whether no batch has been committed yet. The first batch skips staging."""
        return not files.exists(self.spark, self._applied)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table or the given partitions, returning no rows until the first commit."""
        if self.is_new():
            return create_literal_df(self.spark, [], self.schema)
        return super().read(partitions)

    def merge(
        self,
        batch_id: int | str,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert `changes`, which must have the table's columns.

        `combine` reduces its input to one row per key. It is applied to the changes, then to their
        union with the existing rows of the affected partitions.
        """
        changes = combine(changes)
        if self.is_new():
            self.rewrite(batch_id, lambda: changes)
            return
        with cached(changes):
            affected_partitions = get_affected_partitions(changes, self.partition)
            self.rewrite(
                batch_id,
                lambda: combine(self.read(affected_partitions).unionByName(changes)),
            )

    def rewrite(self, batch_id: int | str, build_df: Callable[[], DataFrame]) -> None:
        """Overwrite the partitions present in `build_df()`, unless the batch is already committed."""
        self._finish_staged_batch()
        if files.exists(self.spark, f"{self._applied}/{batch_id}"):
            return
        if self.is_new():
            self._apply(batch_id, build_df())
            return
        build_overwrite_writer(build_df()).parquet(self._staged)
        files.touch(self.spark, f"{self._staged}/{_READY_MARKER_PREFIX}{batch_id}")
        self._finish_staged_batch()

    def _finish_staged_batch(self) -> None:
        for marker in files.list_matching_names(
            self.spark, f"{self._staged}/{_READY_MARKER_PREFIX}*"
        ):
            batch_id = marker.removeprefix(_READY_MARKER_PREFIX)
            if not files.exists(self.spark, f"{self._applied}/{batch_id}"):
                self._apply(
                    batch_id, self.spark.read.schema(self.schema).parquet(self._staged)
                )

    def _apply(self, batch_id: int | str, df: DataFrame) -> None:
        build_overwrite_writer(df, self.partition, only_touched=True).parquet(self.path)
        files.touch(self.spark, f"{self._applied}/{batch_id}")


class MergeOnReadTable:
    """A table with one row per key, for keys that any batch may update, such as container IDs.

    Copy-on-write would rewrite the whole table for every batch. Instead, each batch writes a delta
    layer, and layers are merged on read. Compaction is tiered: every `COMPACTION_FANOUT` layers at
    one level are merged into one at the next. After n batches there are about log(n) layers, and
    each row has been rewritten about log(n) times.

    `combine` reduces its input to one row per key. The committed batch count alone determines which
    layers are live. A batch writes only to an inactive slot, then commits by creating its marker.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._combine = combine
        self._applied = f"{path}/_batches/applied"

    def add(self, batch_id: int | str, changes: DataFrame) -> None:
        """Upsert `changes`, which must have the table's columns. Skip already committed batches."""
        if files.exists(self.spark, f"{self._applied}/{batch_id}"):
            return
        layer_counts = self._live_slots()
        level = next(
            level
            for level, count in enumerate(layer_counts)
            if count < COMPACTION_FANOUT - 1
        )
        layer_df = (
            changes.unionByName(self._layers(layer_counts[:level]))
            if level
            else changes
        )
        build_overwrite_writer(self._combine(layer_df)).parquet(
            f"{self.path}/layer-{level}-{layer_counts[level]}"
        )
        files.touch(self.spark, f"{self._applied}/{batch_id}")

    def read(self) -> DataFrame:
        """Return one row per key, as of the last committed batch."""
        layer_counts = self._live_slots()
        return (
            self._combine(self._layers(layer_counts))
            if sum(layer_counts) > 1
            else self._layers(layer_counts)
        )

    def _live_slots(self) -> list[int]:
        """Return the live layer count per level, lowest level first, with a trailing zero.

        These are the digits of the committed batch count in base `COMPACTION_FANOUT`.
        """
        remaining = files.count_matches(self.spark, f"{self._applied}/*")
        digits = []
        while remaining:
            remaining, digit = divmod(remaining, COMPACTION_FANOUT)
            digits.append(digit)
        return [*digits, 0]

    def _layers(self, layer_counts: list[int]) -> DataFrame:
        layer_ids = ",".join(
            f"{level}-{slot}"
            for level, count in enumerate(layer_counts)
            for slot in range(count)
        )
        return files.read_or_empty(
            self.spark, f"{self.path}/layer-{{{layer_ids}}}", self.schema
        )
