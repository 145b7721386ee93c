"""Per-reading alerts for cargo that is degrading and would earn more in the secondary market."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, lit

from frostline.functions import health
from frostline.plans.alerts.digest import NULL_TEXT
from frostline.plans.models.margin import compute_margins_from_readings
from frostline.sources.tables import RAW_TELEMETRY

# Alert message template, with placeholders for the container id and the margin.
MESSAGE_FORMAT = (
    "[ARBITRAGE ALERT] Container %s is degrading! "
    "Rerouting to secondary market secures financial gain of $%s/kg."
)


def build_arbitrage_alerts(margins: DataFrame) -> DataFrame:
    """Return the high-risk rows with an arbitrage margin of at least a cent, adding a `message`."""
    margin = col("arbitrage_margin_usd")
    container_id = coalesce("container_id", lit(NULL_TEXT))
    message = format_string(MESSAGE_FORMAT, container_id, margin.cast("string"))
    is_high_risk = col("container_health_status") == health.HIGH_RISK
    return margins.filter(is_high_risk & (margin > 0)).select(
        "container_id", "commodity", "telemetry_at", margin, message.alias("message")
    )


def alert_on_readings(readings: DataFrame) -> DataFrame:
    """Build alerts from raw batch or streaming readings, filtering to high risk at the scan."""
    return build_arbitrage_alerts(
        compute_margins_from_readings(readings.filter(health.is_high_risk()))
    )


def arbitrage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List arbitrage alerts over the full history, for audits and to rebuild the alert log."""
    return alert_on_readings(RAW_TELEMETRY.read(spark, data_dir))
