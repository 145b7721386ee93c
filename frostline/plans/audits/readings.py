"""Audits of how the models classify readings and identify containers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, get, lit, row_number, trim, upper

from frostline.functions import health, risk
from frostline.functions.columns import all_not_null
from frostline.sources.tables import RAW_TELEMETRY


def compare_classifications(readings: DataFrame) -> DataFrame:
    """Count readings by commodity, risk class and health status, and flag matching severities."""
    # After aggregation, each commodity's window partition has at most nine rows.
    commodity_total = F.sum("readings").over(Window.partitionBy("commodity"))
    expected_risk_class = get(lit(list(risk.RISK_CLASSES)), "level")
    return (
        readings.groupBy(
            "commodity",
            risk.risk_class().alias("environmental_risk"),
            health.health_level().alias("level"),
        )
        .agg(count("*").alias("readings"))
        .select(
            "commodity",
            "environmental_risk",
            health.health_label("level").alias("container_health_status"),
            "readings",
            (col("readings") / commodity_total).alias("share"),
            (expected_risk_class == col("environmental_risk")).alias("agrees"),
        )
    )


def canonical_id() -> Column:
    """Return the trimmed, upper-case container id."""
    return upper(trim("container_id"))


def find_id_variants(readings: DataFrame) -> DataFrame:
    """Find id variants that differ only in case or padding; flag the most frequent as `is_main`."""
    variants = (
        readings.filter(all_not_null("container_id"))
        .groupBy("container_id")
        .agg(
            count("*").alias("readings"),
            F.min("event_timestamp").alias("first_event_at"),
            F.max("event_timestamp").alias("last_event_at"),
        )
        .withColumn("canonical_id", canonical_id())
    )
    container_window = Window.partitionBy("canonical_id")
    frequency_window = container_window.orderBy(desc("readings"), "container_id")
    return variants.select(
        "container_id",
        "canonical_id",
        count("*").over(container_window).alias("spellings"),
        "readings",
        "first_event_at",
        "last_event_at",
        (row_number().over(frequency_window) == 1).alias("is_main"),
    ).filter("spellings > 1")


def risk_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the route and margin models' classifications to show where they disagree."""
    return compare_classifications(RAW_TELEMETRY.read(spark, data_dir))


def container_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find containers whose history is split across several variants of their id."""
    return find_id_variants(RAW_TELEMETRY.read(spark, data_dir))
