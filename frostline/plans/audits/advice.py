"""An audit of the rerouting alerts before anyone acts on them.

A recommendation may be based on a stale reading from a completed trip, and its market is chosen
without considering shelf life or price.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from frostline.functions import risk
from frostline.functions.columns import concat_matching_names
from frostline.functions.times import hours_between
from frostline.plans.models import route
from frostline.plans.models.loads import get_readings_as_of
from frostline.sources.tables import read_route_inputs


def find_suspect_alerts(
    readings: DataFrame,
    routes: DataFrame,
    prices: DataFrame,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the actionable recommendations with audit flags, listed comma-separated in `doubts`:

    - `stale`: at `as_of`, the reading's age exceeds the cargo's shelf life;
    - `undated`: the reading's timestamp is null or after `as_of`, so its age is unknown;
    - `untimed`: the travel time to the alternative market is unknown;
    - `too_slow`: the cargo would also spoil on the way to the alternative market;
    - `unpriced`: the alternative market has no price for the commodity.
    """
    readings, reference_time = get_readings_as_of(readings, as_of)
    candidates = route.build_reroute_candidates(
        route.prune_redundant_readings(readings), routes
    )
    recommendations = route.build_recommendations(
        route.select_best_candidates(candidates), prices, "event_timestamp"
    )
    actionable = recommendations.filter(col("reroute_recommendation") != risk.NO_ACTION)
    age = hours_between("event_timestamp", reference_time)
    shelf_life = risk.shelf_life_hours()
    audit_flags = {
        "stale": age > shelf_life,
        "undated": age.isNull() | (age < 0),
        "untimed": isnull("travel_time_hours"),
        "too_slow": col("travel_time_hours") >= shelf_life,
        "unpriced": isnull("price_per_kg"),
    }
    return actionable.select(
        "container_id",
        "reroute_recommendation",
        "alternative_market",
        age.alias("reading_age_hours"),
        shelf_life.alias("time_to_spoilage_hours"),
        "travel_time_hours",
        concat_matching_names(audit_flags).alias("doubts"),
    ).filter("doubts <> ''")


def reroute_alert_audit(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """List the alerts that are stale, or whose market is too far away or has no price.

    Alerts are evaluated at `as_of`, which defaults to the latest ingestion time.
    """
    return find_suspect_alerts(*read_route_inputs(spark, data_dir), as_of)
