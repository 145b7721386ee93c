"""Column expressions shared by the text operators. All are evaluated entirely in the JVM."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sqrt,
    transform,
)

from frostline.functions.columns import let

WHITESPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(name), lit(""))


def find_all_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping regex matches, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def nested_literal(value: object, schema: str) -> Column:
    """Build a single literal column from nested lists and dictionaries."""
    return from_json(lit(json.dumps(value)), schema)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], fields: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded as a literal in the query plan."""
    return spark.sql("SELECT 1").select(
        inline(nested_literal(list(rows), f"array<struct<{fields}>>"))
    )


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array with `combine`, starting from zero.

    Appending to an array copies it, so a plain fold would take quadratic time. Instead, this folds
    groups of about sqrt(n) values, then combines the group totals and remaining values that precede
    each position.
    """

    def fold_slice(array: Column, start: Column | int, length: Column) -> Column:
        return aggregate(
            F.slice(array, start, length), lit(0), lambda acc, x: combine(acc, x)
        )

    def scan_in_groups(array: Column, group_size: Column) -> Column:
        group_totals = transform(
            sequence(lit(0), group_size - 1),
            lambda group: fold_slice(array, group * group_size + 1, group_size),
        )

        def compute_prefix(totals: Column, index: Column) -> Column:
            offset = index % group_size
            group_prefix = fold_slice(totals, 1, (index / group_size).cast("int"))
            return combine(group_prefix, fold_slice(array, index - offset + 1, offset))

        return let(
            group_totals,
            lambda totals: transform(array, lambda _, i: compute_prefix(totals, i)),
        )

    return let(
        values, lambda array: scan_in_groups(array, sqrt(size(array)).cast("int") + 1)
    )
