"""Price history: validity periods, as-of joins to readings, and daily spreads."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    unix_date,
    when,
)

from frostline.functions.times import date_of, to_partition_date, from_micros, to_micros
from frostline.operators.ranking import desc_nulls_last, first_per_group
from frostline.operators.timeline import Timeline, apply_per_timeline
from frostline.plans.prices.current import (
    QUOTE_KEYS,
    QUOTE_VALUES,
    filter_valid_updates,
)
from frostline.sources.tables import PRICE_UPDATES, RAW_TELEMETRY
from frostline.sources.warehouse import Warehouse

# To avoid skew, readings after the feed's last day are salted across this many synthetic days,
# each forward-filled with the feed's final quotes.
_DAYS_AFTER_FEED = 16


def _to_sortable_updates(updates: DataFrame) -> DataFrame:
    """Pack valid updates into structs that sort by precedence; withdrawals have a null `quote`."""
    quote = when(~col("withdrawn"), struct(*QUOTE_VALUES)).alias("quote")
    return filter_valid_updates(updates).select(
        *QUOTE_KEYS,
        to_micros("effective_at").alias("at"),
        struct("effective_at", "update_id", quote).alias("update"),
    )


def _quote_values(quote: Column) -> list[Column]:
    return [quote[name].alias(name) for name in QUOTE_VALUES]


def build_validity_periods(updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows for each quote; `valid_to` is exclusive, or null if still current."""

    def build_periods(df: DataFrame, timeline: Timeline) -> DataFrame:
        deduplicated = timeline.points(df, F.max("update")["quote"].alias("quote"))
        changes = timeline.neighbours(deduplicated, "quote").filter(
            "previous IS NULL OR NOT previous.quote <=> quote"
        )
        return (
            timeline.neighbours(changes)
            .filter("quote IS NOT NULL")
            .select(
                *QUOTE_KEYS,
                from_micros("at").alias("valid_from"),
                from_micros("following.at").alias("valid_to"),
                *_quote_values(col("quote")),
            )
        )

    return apply_per_timeline(_to_sortable_updates(updates), QUOTE_KEYS, build_periods)


def _get_start_of_day_updates(dated_updates: DataFrame, last_day: int) -> DataFrame:
    """Return the update in effect at the start of each `day` after a key's first update."""
    next_update_day = lead("day").over(Window.partitionBy(*QUOTE_KEYS).orderBy("day"))
    return (
        first_per_group(
            dated_updates,
            [*QUOTE_KEYS, "day"],
            desc_nulls_last("at", "update.update_id"),
        )
        .withColumn(
            "until", coalesce(next_update_day, lit(last_day + _DAYS_AFTER_FEED))
        )
        .withColumn("day", explode(sequence(col("day") + 1, "until")))
        .drop("until")
    )


def join_prices_as_of_event_time(readings: DataFrame, updates: DataFrame) -> DataFrame:
    """Join each reading to the quote in effect at its destination as of its event time.

    Readings and updates are unioned and sorted per commodity, market and day, and the latest update
    is forward-filled. Start-of-day state is derived from the updates alone, so the readings are
    scanned and shuffled once, and a skewed market is split into one window partition per day.
    """
    dated_updates = _to_sortable_updates(updates).withColumn(
        "day", unix_date(to_partition_date("update.effective_at"))
    )
    last_day = dated_updates.agg(F.max("day")).first()[0] or 0
    event_day = unix_date(to_partition_date("event_timestamp"))
    salted_day = (
        last_day + 1 + pmod(F.hash("container_id", "at"), lit(_DAYS_AFTER_FEED))
    )
    dated_readings = (
        readings.selectExpr(
            "container_id", "commodity", "destination AS market", "event_timestamp"
        )
        .withColumn("at", to_micros("event_timestamp"))
        .withColumn("day", when(event_day <= last_day, event_day).otherwise(salted_day))
    )
    # Updates sort before readings with the same timestamp; readings with no timestamp sort first.
    as_of_window = (
        Window.partitionBy(*QUOTE_KEYS, "day")
        .orderBy("at", isnull("update"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    quotes = dated_updates.unionByName(
        _get_start_of_day_updates(dated_updates, last_day)
    )
    quote = col("in_force.quote")
    return (
        dated_readings.unionByName(quotes, allowMissingColumns=True)
        .withColumn("in_force", F.max("update").over(as_of_window))
        .filter("update IS NULL")
        .select(
            "container_id",
            "commodity",
            col("market").alias("destination"),
            "event_timestamp",
            *_quote_values(quote),
            when(quote.isNotNull(), col("in_force.effective_at")).alias(
                "price_effective_at"
            ),
        )
    )


def compute_daily_spreads(updates: DataFrame) -> DataFrame:
    """Compute the closing price range per commodity and day across markets updated that day."""
    dated_updates = filter_valid_updates(updates).withColumn(
        "price_date", date_of("effective_at")
    )
    closing_prices = first_per_group(
        dated_updates,
        [*QUOTE_KEYS, "price_date"],
        desc_nulls_last("effective_at", "update_id"),
    )
    return (
        closing_prices.filter("NOT withdrawn AND price_per_kg IS NOT NULL")
        .groupBy("commodity", "price_date")
        .agg(
            count("*").alias("markets"),
            expr("min_by(market, struct(price_per_kg, market))").alias("low_market"),
            F.min("price_per_kg").alias("low_price"),
            expr("min_by(market, struct(-price_per_kg, market))").alias("high_market"),
            F.max("price_per_kg").alias("high_price"),
        )
        .withColumn("spread", expr("high_price - low_price"))
    )


def price_history_periods(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the change feed as an SCD Type 2 table with one validity period per quote version."""
    periods = build_validity_periods(PRICE_UPDATES.read(spark, data_dir))
    return Warehouse(spark, out_dir).replace("price_history", periods)


def readings_priced_at_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each reading as of its event time rather than at the current price."""
    readings = RAW_TELEMETRY.read(spark, data_dir)
    updates = PRICE_UPDATES.read(spark, data_dir)
    return join_prices_as_of_event_time(readings, updates)


def market_price_spread_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each commodity's daily price spread across markets to show arbitrage potential."""
    return compute_daily_spreads(PRICE_UPDATES.read(spark, data_dir))
