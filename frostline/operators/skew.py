"""Detect hot keys that are too large for one task, and estimate partition counts for scans."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, when, xxhash64

from frostline.functions.columns import all_of
from frostline.sources.scratch import materialize

HOT_KEY_ROWS_SETTING = "spark.frostline.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000
# Maximum number of hot keys inlined in the query plan. Larger sets are materialized and joined.
LISTED_HOT_KEYS = 1000
_SAMPLED_ROWS_PER_HOT_KEY = 100
SCAN_TASK_ROWS_SETTING = "spark.frostline.scanTaskRows"
DEFAULT_SCAN_TASK_ROWS = 250_000


class KeySkewStats(NamedTuple):
    """The `hot_keys` predicate, with estimated row counts for hot and non-hot keys."""

    hot: Column | None
    hot_rows: float
    ordinary_rows: float


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def estimate_scan_partitions(spark: SparkSession, rows: float) -> int | None:
    """Return the partition count for an ordered scan of `rows` rows, or None if one is enough.

    Spark sizes partitions by compressed bytes. A scan holds its rows uncompressed, once per sort
    and aggregate, which takes dozens of times more memory. The count is rounded up to a multiple
    of the default parallelism to load all cores evenly.
    """
    needed = rows / int(
        spark.conf.get(SCAN_TASK_ROWS_SETTING, str(DEFAULT_SCAN_TASK_ROWS))
    )
    parallelism = spark.sparkContext.defaultParallelism
    return parallelism * math.ceil(needed / parallelism) if needed > 1 else None


def repartition_for_scan(
    rows: DataFrame, keys: Sequence[str], count: float
) -> DataFrame:
    """Repartition by `keys`, sized by `estimate_scan_partitions` for about `count` rows."""
    num_tasks = estimate_scan_partitions(rows.sparkSession, count)
    return (
        rows.repartition(*keys)
        if num_tasks is None
        else rows.repartition(num_tasks, *keys)
    )


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a non-nullable predicate on `keys` matching all hot keys, or None if none is hot."""
    return estimate_key_skew(rows, keys).hot


def estimate_key_skew(rows: DataFrame, keys: Sequence[str]) -> KeySkewStats:
    """Detect hot keys and estimate the row counts for hot and non-hot keys.

    Counts are estimated from a sample of the key columns. The estimate only selects between exact
    execution strategies, so an error affects performance but not correctness.
    """
    threshold = hot_key_rows(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    fingerprint = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    # All non-hot keys are aggregated into one row with a null fingerprint.
    hot_fingerprint = when(col("count") > threshold * fraction, col("_fingerprint"))
    counts_df = (
        rows.sample(fraction, seed=0)
        .groupBy(expr(fingerprint).alias("_fingerprint"))
        .count()
        .groupBy(hot_fingerprint.alias("_fingerprint"))
        .agg((F.sum("count") / fraction).alias("_rows"))
    )
    key_counts = dict(counts_df.take(LISTED_HOT_KEYS + 2))
    ordinary_rows = key_counts.pop(None, 0)
    if not key_counts:
        return KeySkewStats(None, 0, ordinary_rows)
    if len(key_counts) <= LISTED_HOT_KEYS:
        is_hot = expr(
            f"{fingerprint} IN ({', '.join(f'{value}L' for value in key_counts)})"
        )
        return KeySkewStats(is_hot, sum(key_counts.values()), ordinary_rows)
    counts_df = materialize(counts_df, "hot-keys")
    totals = dict(
        counts_df.groupBy(isnotnull("_fingerprint")).agg(F.sum("_rows")).collect()
    )
    outer_fingerprint = xxhash64(*(col(key).outer() for key in keys))
    is_hot = counts_df.filter(col("_fingerprint") == outer_fingerprint).exists()
    return KeySkewStats(is_hot, totals.get(True, 0), totals.get(False, 0))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on `keys` using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition).drop(
        *aliases.values()
    )


def join_group_values(
    rows: DataFrame, group_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join `rows` to `group_values`, which has one row per key, using null-safe equality.

    Values for hot keys are materialized separately so that Spark knows their size and, when they
    are small enough, broadcasts them instead of shuffling the hot rows.
    """
    is_hot = hot_keys(rows, keys)
    if is_hot is None:
        return null_safe_join(rows, group_values, keys)
    hot_values = materialize(group_values.filter(is_hot), "hot-partners")
    return null_safe_join(rows.filter(~is_hot), group_values, keys).unionByName(
        null_safe_join(rows.filter(is_hot), hot_values, keys)
    )
