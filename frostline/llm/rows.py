"""Helpers for joining findings back to documents with arbitrary additional columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

# Maximum number of 64-bit rows in the `mark_possible_matches` bitmap.
BITMAP_BUCKETS = 1 << 20


def row_key() -> Column:
    """Build a join key that handles null or reused ids. Rows with equal id and text share a key."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash")).alias("key")


def wrap_row() -> Column:
    """Wrap all columns in a `row` struct to avoid column name collisions."""
    return struct("*").alias("row")


def unwrap_rows(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the `wrap_row` struct, adding or replacing columns from `new_columns`."""
    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def drop_matched_rows(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose `row_key` matches a `key` in `findings`."""
    keyed = docs.select(row_key(), wrap_row())
    return keyed.join(findings.select("key"), "key", "left_anti").select("row.*")


def mark_possible_matches(df: DataFrame, findings: DataFrame, column: str) -> DataFrame:
    """Add a `possible` flag that is false only if no finding matches the row on `column`.

    Rows flagged false can skip the shuffle join with `findings`. Only a bounded-size bitmap (a
    single-hash Bloom filter) is broadcast; saturation adds false positives but no false negatives.
    """
    bucket = shiftright(xxhash64(column), 6).bitwiseAND(BITMAP_BUCKETS - 1)
    bit_mask = expr(f"shiftleft(1L, int(xxhash64(`{column}`) & 63))")
    bitmap = findings.groupBy(bucket.alias("cell")).agg(bit_or(bit_mask).alias("bits"))
    joined = df.withColumn("cell", bucket).join(broadcast(bitmap), "cell", "left")
    may_match = zeroifnull("bits").bitwiseAND(bit_mask) != 0
    return joined.select(*df.columns, may_match.alias("possible"))
