"""Filter raw readings by ingestion time for point-in-time and incremental reads."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from frostline.functions.times import timestamp_literal

DEFAULT_REFRESH_FROM = datetime(2025, 3, 22)


def split_by_load_time(
    readings: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split readings into those ingested before `cutoff` and the rest, including null `ingested_at`."""
    ingested_at = col("ingested_at")
    cutoff_ts = timestamp_literal(cutoff)
    return readings.filter(ingested_at < cutoff_ts), readings.filter(
        (ingested_at >= cutoff_ts) | ingested_at.isNull()
    )


def get_readings_as_of(
    readings: DataFrame, as_of: datetime | None
) -> tuple[DataFrame, Column]:
    """Return the readings ingested at or before `as_of`, and that timestamp as a literal.

    If `as_of` is None, return all readings and the latest ingestion time.
    """
    if as_of is not None:
        as_of_ts = timestamp_literal(as_of)
        return readings.filter(col("ingested_at") <= as_of_ts), as_of_ts
    [(max_ingested_at,)] = readings.agg(F.max("ingested_at").cast("string")).collect()
    return readings, lit(max_ingested_at).cast("timestamp_ntz")
