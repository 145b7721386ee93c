"""Jobs that turn the published recommendations into alerts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, when

from frostline.functions.columns import all_not_null, null_safe_join_condition
from frostline.plans.alerts.digest import (
    DEFAULT_TITLE,
    prioritize_alerts,
    summarize_alerts,
)
from frostline.plans.alerts.outbox import Outbox, new_run_id
from frostline.plans.models import route
from frostline.plans.models.loads import DEFAULT_REFRESH_FROM, split_by_load_time
from frostline.sources.scratch import materialize
from frostline.sources.tables import read_route_inputs
from frostline.sources.warehouse import Warehouse


def compare_recommendations(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the containers that are new or whose recommendation or market has changed.

    In `change_type`, a recommendation change takes precedence over a market change.
    """
    compare_cols = ("container_id", "alternative_market", "reroute_recommendation")
    old_df = old_df.select(*compare_cols).toDF(
        "container_id", "old_market", "old_recommendation"
    )
    new_df = new_df.select(*compare_cols).toDF(
        "container_id", "new_market", "new_recommendation"
    )
    change_type = (
        when(isnull("old_recommendation"), "new")
        .when(expr("old_recommendation <> new_recommendation"), "advice_changed")
        .when(expr("old_market <> new_market"), "market_changed")
    )
    return (
        new_df.join(
            old_df, null_safe_join_condition(new_df, old_df, ["container_id"]), "left"
        )
        .select(
            new_df["container_id"],
            change_type.alias("change_type"),
            "old_market",
            "new_market",
            "old_recommendation",
            "new_recommendation",
        )
        .filter(all_not_null("change_type"))
    )


def reroute_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the actionable recommendations, urgent ones first."""
    route.publish_route_models(*read_route_inputs(spark, data_dir))
    return prioritize_alerts(spark.table("reroute_recommendations"))


def alert_digest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    title: str = DEFAULT_TITLE,
    run_id: str | None = None,
) -> DataFrame:
    """Write the current rerouting alerts to the outbox as one notification."""
    alert_set = summarize_alerts(reroute_alerts(spark, data_dir))
    return Outbox(Warehouse(spark, out_dir), title).send(
        run_id or new_run_id(), alert_set
    )


def recommendation_changes(
    spark: SparkSession, data_dir: str, since: datetime = DEFAULT_REFRESH_FROM
) -> DataFrame:
    """List the recommendations that differ from those a run at `since` would have produced."""
    readings, routes, prices = read_route_inputs(spark, data_dir)
    earlier_candidates, later_candidates = (
        route.build_reroute_candidates(route.prune_redundant_readings(batch), routes)
        for batch in split_by_load_time(readings, since)
    )
    # Only the best earlier candidates can outrank later ones, so the rest are not ranked again.
    old_best = materialize(
        route.select_best_candidates(earlier_candidates), "earlier-candidates"
    )
    new_best = route.select_best_candidates(old_best.unionByName(later_candidates))
    return compare_recommendations(
        route.build_recommendations(old_best, prices),
        route.build_recommendations(new_best, prices),
    )
