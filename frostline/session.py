"""Build a Spark session with the settings the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Joins on data of unknown size use no hints. Adaptive query execution measures each side,
    # broadcasts it only if it is small and otherwise splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "frostline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Set master and memory through `spark-submit` or `settings`.

    `DEFAULT_SETTINGS` overrides the `spark-submit` configuration, and `settings` overrides both.
    Job results do not depend on how the session is built.
    """
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
