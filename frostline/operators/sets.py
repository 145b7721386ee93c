"""Set difference between tables that may both contain any number of duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, xxhash64

# Maximum number of incoming rows whose 8-byte hashes are broadcast to prefilter the existing rows.
MAX_BROADCAST_HASHES = 2_000_000


def aggregate_new_keys(
    incoming: DataFrame,
    existing: DataFrame | None,
    keys: Sequence[str],
    *values: Column,
    offered_count: int | None = None,
) -> DataFrame:
    """Aggregate `incoming` by `keys`, keeping only the keys that are absent from `existing`.

    Key comparison is null-safe. Grouping the union takes one shuffle and deduplicates both sides
    map-side, whereas an anti-join would send all duplicates of a row to one task. `incoming` is
    read more than once: if it is small, only the existing rows that may match it are shuffled.
    Pass its row count as `offered_count` to skip counting it. Without `existing`, it is read once.
    """
    if existing is None:
        combined = incoming.withColumn("_known", lit(None))
    else:
        if (
            incoming.count() if offered_count is None else offered_count
        ) <= MAX_BROADCAST_HASHES:
            hashes = broadcast(incoming.select(xxhash64(*keys).alias("_hash")))
            existing = existing.join(hashes, xxhash64(*keys) == col("_hash"), "semi")
        existing_keys = existing.select(*keys, lit(True).alias("_known"))
        combined = incoming.unionByName(existing_keys, allowMissingColumns=True)
    return (
        combined.groupBy(*keys)
        .agg(count("_known").alias("_known"), *values)
        .filter("_known = 0")
        .drop("_known")
    )
