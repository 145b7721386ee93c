"""Maintain the current market price table by upserting its change feed."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from frostline.functions.columns import all_not_null
from frostline.operators.ranking import desc_nulls_last, first_per_group
from frostline.sources.incremental import CopyOnWriteTable, hash_bucket
from frostline.sources.tables import MARKET_PRICES, PRICE_UPDATES
from frostline.sources.warehouse import Warehouse

QUOTE_KEYS = ("commodity", "market")
QUOTE_VALUES = ("price_per_kg", "quality_premium")


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Drop updates with a null key or `effective_at`, and default a null `withdrawn` to false."""
    return updates.filter(all_not_null(*QUOTE_KEYS, "effective_at")).fillna(
        False, "withdrawn"
    )


class CurrentPriceTable:
    """A table holding the latest update for each commodity and market.

    Withdrawals are kept as tombstones so that a late-arriving update cannot restore the quote. The
    table has one row per key and does not grow with the feed, so it defaults to a single bucket.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 1):
        self._table = CopyOnWriteTable(
            spark, path, f"{PRICE_UPDATES.schema}, bucket int", "bucket"
        )
        self._bucket = hash_bucket(*QUOTE_KEYS, buckets=buckets)

    def add_opening_prices(self, prices: DataFrame) -> None:
        """Seed undated prices that any update supersedes. Duplicate keys keep the highest price."""
        default_columns = {
            "update_id": lit(None).cast("long"),
            "effective_at": lit(None).cast("timestamp_ntz"),
            "withdrawn": lit(False),
        }
        self._merge(
            prices.filter(all_not_null(*QUOTE_KEYS)).withColumns(default_columns)
        )

    def apply(self, updates: DataFrame) -> None:
        """Upsert a batch of updates. Batches may overlap, be replayed or arrive out of order."""
        self._merge(filter_valid_updates(updates))

    def read(self) -> DataFrame:
        """Return the current quotes, excluding withdrawals."""
        active_quotes = self._table.read().filter("NOT withdrawn")
        return active_quotes.select(*QUOTE_KEYS, *QUOTE_VALUES, "effective_at")

    def _merge(self, changes: DataFrame) -> None:
        self._table.merge(uuid4().hex, changes, self._newest)

    def _newest(self, df: DataFrame) -> DataFrame:
        order = desc_nulls_last("effective_at", "update_id", *QUOTE_VALUES)
        return first_per_group(df, QUOTE_KEYS, order).withColumn("bucket", self._bucket)


def price_updates_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to a stored copy of the price table and return the current quotes."""
    price_table = CurrentPriceTable(
        spark, Warehouse(spark, out_dir).path("current_prices")
    )
    price_table.add_opening_prices(MARKET_PRICES.read(spark, data_dir))
    price_table.apply(PRICE_UPDATES.read(spark, data_dir))
    return price_table.read()
