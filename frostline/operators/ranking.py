"""Top-N selection per group and global row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from frostline.sources.scratch import checkpoint
from frostline.sources.tables import create_literal_df


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def desc_nulls_last(*columns: str) -> list[Column]:
    """Return descending sort expressions with nulls last."""
    return [F.desc_nulls_last(column) for column in columns]


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `rank_col`.

    Spark also applies the limit before the shuffle, so even the largest group shuffles only
    `limit` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group. Null keys are grouped like any other value."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def add_global_row_number(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Prepend a 1-based row number column following the given total order.

    An unpartitioned window would sort everything in one task. Here the sort is distributed, and
    only each sorted partition's size and first id are collected to compute its offset.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_partition": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_partition").agg(F.min("_id"), count("*")).collect()
    )
    offsets, next_number = [], 1
    for partition, first_id, size in sorted(partition_stats):
        offsets.append((partition, next_number - first_id))
        next_number += size
    offsets_df = create_literal_df(
        df.sparkSession, offsets, "_partition int, _shift bigint"
    )
    return sorted_df.join(broadcast(offsets_df), "_partition").select(
        (col("_id") + col("_shift")).alias(output_col), *df.columns
    )
