"""Audits of the route and price lookup tables that readings are joined with."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    upper,
    when,
    zeroifnull,
)

from frostline.functions.columns import all_not_null
from frostline.plans.models.margin import price_book
from frostline.sources.tables import (
    MARKET_PRICES,
    RAW_TELEMETRY,
    ROUTE_DISTANCES,
    read_route_inputs,
)

DEFAULT_COVERAGE_DATE = date(2025, 3, 31)


def compute_price_book_coverage(
    readings: DataFrame, price_book: DataFrame
) -> DataFrame:
    """Return list prices and reading and container counts for each listed or shipped commodity."""
    commodity_counts = readings.groupBy("commodity").agg(
        count("*").alias("readings"),
        count_distinct(upper("container_id")).alias("containers"),
    )
    return price_book.join(commodity_counts, "commodity", "full").fillna(
        0, ["readings", "containers"]
    )


def find_lookup_gaps(
    readings: DataFrame, routes: DataFrame, prices: DataFrame
) -> DataFrame:
    """Find route and price lookups with no match or only nulls, and count the affected readings."""
    lookups = [
        ("route", routes, "origin", "travel_time_hours"),
        ("price", prices, "commodity", "price_per_kg"),
    ]
    lookup_results = []
    for lookup_name, lookup_df, key_col, value_col in lookups:
        value_counts = lookup_df.groupBy(
            key_col, col("market").alias("destination")
        ).agg(count(value_col).alias(f"{lookup_name}_values"))
        readings = readings.join(value_counts, [key_col, "destination"], "left")
        non_null_count = col(f"{lookup_name}_values")
        problem = when(non_null_count.isNull(), "no_row").when(
            non_null_count == 0, "no_value"
        )
        lookup_results.append(
            struct(
                lit(lookup_name).alias("lookup"),
                col(key_col).alias("lookup_key"),
                "destination",
                problem.alias("problem"),
            )
        )
    return (
        readings.select(
            "container_id", "event_timestamp", inline(array(*lookup_results))
        )
        .filter(all_not_null("problem"))
        .groupBy("lookup", "lookup_key", "destination", "problem")
        .agg(
            count("*").alias("readings"),
            count_distinct("container_id").alias("containers"),
            F.max("event_timestamp").alias("last_event_at"),
        )
    )


def find_duplicate_keys(
    readings: DataFrame, lookup_df: DataFrame, table_name: str, key_col: str
) -> DataFrame:
    """Find duplicate (`key_col`, market) keys in a lookup table and count the matching readings."""
    value_struct = struct(
        *[column for column in lookup_df.columns if column not in (key_col, "market")]
    )
    duplicate_keys = (
        lookup_df.filter(all_not_null(key_col, "market"))
        .groupBy(key_col, "market")
        .agg(
            count("*").alias("row_count"),
            count_distinct(value_struct).alias("variants"),
        )
        .filter("row_count > 1")
    )
    reading_counts = readings.groupBy(
        key_col, col("destination").alias("market")
    ).count()
    return duplicate_keys.join(reading_counts, [key_col, "market"], "left").select(
        lit(table_name).alias("source_table"),
        col(key_col).alias("lookup_key"),
        "market",
        "row_count",
        "variants",
        zeroifnull("count").alias("readings"),
    )


def price_book_coverage(
    spark: SparkSession,
    data_dir: str,
    effective_date: date | None = DEFAULT_COVERAGE_DATE,
) -> DataFrame:
    """Compare the price book with shipped commodities to show the readings the margin models drop.

    With `effective_date=None`, the price book uses the run date.
    """
    return compute_price_book_coverage(
        RAW_TELEMETRY.read(spark, data_dir), price_book(spark, effective_date)
    )


def reference_data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing routes and prices that cause the models to report no risk or no value."""
    return find_lookup_gaps(*read_route_inputs(spark, data_dir))


def reference_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate route and price keys that cause join fan-out in the assessment."""
    readings, routes, prices = read_route_inputs(spark, data_dir)
    return find_duplicate_keys(
        readings, routes, ROUTE_DISTANCES.name, "origin"
    ).unionByName(
        find_duplicate_keys(readings, prices, MARKET_PRICES.name, "commodity")
    )
