"""Risk and margin trends by lane, market and container."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from frostline.functions import risk
from frostline.functions.columns import all_not_null
from frostline.functions.times import date_of
from frostline.operators.ranking import asc_nulls_last, desc_nulls_last, top_per_group
from frostline.plans.models.margin import compute_margins_from_readings
from frostline.plans.models.route import with_worst_case_status
from frostline.sources.tables import RAW_TELEMETRY, ROUTE_DISTANCES


def aggregate_lane_risk(readings: DataFrame, routes: DataFrame) -> DataFrame:
    """Count readings and containers per day and lane, both in total and at risk.

    Pre-aggregating by container yields both distinct counts without duplicating the input rows.
    """
    status = col("container_status")
    count_exprs = {
        "readings": count("*"),
        "at_risk_readings": count_if(status == risk.AT_RISK),
        "warning_readings": count_if(status == risk.WARNING),
    }
    group_keys = ("event_date", "origin", "destination")
    return (
        with_worst_case_status(readings, routes)
        .withColumn("event_date", date_of("event_timestamp"))
        .groupBy(*group_keys, "container_id")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .groupBy(*group_keys)
        .agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            count("container_id").alias("containers"),
            F.expr(
                "count(container_id) FILTER (WHERE at_risk_readings > 0) AS at_risk_containers"
            ),
        )
    )


def aggregate_margin_opportunities(margins: DataFrame) -> DataFrame:
    """Compute the mean margin and profitable reroute counts per day, commodity and destination."""
    margin = col("arbitrage_margin_usd")
    event_date = date_of("telemetry_at").alias("event_date")
    return margins.groupBy(event_date, "commodity", "destination").agg(
        count("*").alias("readings"),
        (F.sum(margin).cast("double") / count("*")).alias("avg_margin_usd"),
        count_if(margin > 0).alias("reroute_readings"),
        count_distinct(when(margin > 0, col("container_id"))).alias(
            "reroute_containers"
        ),
    )


def rank_containers_by_risk(
    readings: DataFrame, top_n: int = 10, min_readings: int = 20
) -> DataFrame:
    """Return the `top_n` containers per commodity, ranked by their share of high-risk readings."""
    high_risk_shares = (
        readings.filter(all_not_null("commodity", "container_id"))
        .groupBy("commodity", "container_id")
        .agg(
            count("*").alias("readings"),
            count_if(risk.exceeds_high_limits()).alias("high_readings"),
        )
        .filter((col("readings") >= min_readings) & (col("high_readings") > 0))
        .withColumn("high_share", F.expr("high_readings / readings"))
    )
    sort_order = [
        *desc_nulls_last("high_share", "readings"),
        *asc_nulls_last("container_id"),
    ]
    return top_per_group(
        high_risk_shares, ["commodity"], sort_order, top_n, "risk_rank"
    ).select(
        "commodity",
        "risk_rank",
        "container_id",
        "readings",
        "high_readings",
        "high_share",
    )


def lane_risk_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track at-risk and warning readings per lane and day to identify high-risk lanes."""
    return aggregate_lane_risk(
        RAW_TELEMETRY.read(spark, data_dir), ROUTE_DISTANCES.read(spark, data_dir)
    )


def margin_opportunity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the arbitrage margin per commodity, destination and day."""
    return aggregate_margin_opportunities(
        compute_margins_from_readings(RAW_TELEMETRY.read(spark, data_dir))
    )


def top_risk_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten repair candidates per commodity, by temperature or humidity breach rate."""
    return rank_containers_by_risk(RAW_TELEMETRY.read(spark, data_dir))
