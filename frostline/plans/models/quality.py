"""Run data quality tests on the route and margin models, and quarantine invalid readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, isnull

from frostline.functions.columns import concat_matching_names, all_not_null
from frostline.plans.models import margin, route
from frostline.plans.models.data_tests import QualityReport, run_tests
from frostline.sources.tables import RAW_TELEMETRY
from frostline.sources.warehouse import Warehouse, publish_view


def check_models(readings: DataFrame) -> QualityReport:
    """Run all route and margin model tests against the same readings.

    The report's `passed` property is true only if every test passes.
    """
    spoilage_df = margin.with_spoilage_rate(margin.normalize_readings(readings))
    margins = margin.compute_margins(
        spoilage_df, margin.price_book(readings.sparkSession)
    )
    return (
        run_tests(route.stage_readings(readings), route.STAGING_TESTS)
        + run_tests(spoilage_df, margin.SPOILAGE_RISK_TESTS)
        + run_tests(margins, margin.ARBITRAGE_TESTS)
    )


def split_by_quality(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the readings that pass the staging tests, and the invalid ones with `failed_columns`."""
    is_valid = all_not_null(*route.REQUIRED_COLUMNS)
    failed_columns = concat_matching_names(
        {name: isnull(name) for name in route.REQUIRED_COLUMNS}
    )
    invalid_df = readings.filter(~is_valid).withColumn("failed_columns", failed_columns)
    return readings.filter(is_valid), invalid_df


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per data test and publish the overall result as the `quality_verdict` view."""
    report = check_models(RAW_TELEMETRY.read(spark, data_dir)).to_frame(spark)
    publish_view("quality_verdict", report.agg(bool_and("passed").alias("passed")))
    return report


def quality_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split readings into clean and quarantine tables so invalid rows cannot block all alerts.

    Returns the quarantined readings. A rerun overwrites both tables.
    """
    warehouse = Warehouse(spark, out_dir)
    valid_df, invalid_df = split_by_quality(RAW_TELEMETRY.read(spark, data_dir))
    warehouse.replace("clean_telemetry", valid_df)
    return warehouse.replace("quarantined_telemetry", invalid_df)
