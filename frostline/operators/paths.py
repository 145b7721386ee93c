"""Shortest paths by travel time through the route network, using iterative edge relaxation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from frostline.sources.scratch import checkpoint, materialize

_LEGS_PER_CHECKPOINT = 4


def get_valid_legs(routes: DataFrame) -> DataFrame:
    """Return the fastest leg per origin and market, excluding nulls, loops and negative times."""
    return (
        routes.filter("origin <> market AND travel_time_hours >= 0")
        .groupBy("origin", "market")
        .agg(F.min("travel_time_hours").alias("travel_time_hours"))
    )


def fastest_paths(routes: DataFrame, horizons: DataFrame | None = None) -> DataFrame:
    """Return the best `travel_time_hours` and its `next_stop` per `origin` and reachable `market`.

    `horizons` restricts the search to its origins and to paths shorter than each origin's
    `horizon_hours`. Each iteration adds one leg to the paths that improved in the previous
    iteration, and the search ends when no path improves.
    """
    legs = get_valid_legs(routes)
    transitions = materialize(_build_transitions(legs), "moves")
    if horizons is None:
        initial_paths = legs.withColumn("horizon_hours", lit(float("inf")))
    else:
        initial_paths = legs.join(horizons, "origin").filter(
            "travel_time_hours < horizon_hours"
        )
    paths = initial_paths.withColumns(
        {"next_stop": col("market"), "improved": lit(True)}
    )
    parallelism = routes.sparkSession.sparkContext.defaultParallelism
    while True:
        # An origin has at most one path per destination. As long as the transitions are small
        # enough for Spark to broadcast, this is the only shuffle until the next checkpoint.
        paths = paths.repartition(parallelism, "origin")
        for _ in range(_LEGS_PER_CHECKPOINT):
            paths = _extend_paths(paths, transitions)
        paths = checkpoint(paths)
        if paths.filter("improved").isEmpty():
            return paths.select("origin", "market", "travel_time_hours", "next_stop")


def _build_transitions(legs: DataFrame) -> DataFrame:
    """Return each market's outgoing legs plus a zero-cost self-loop to preserve existing paths."""
    outgoing = legs.selectExpr(
        "origin AS market", "market AS onto", "travel_time_hours AS hours"
    )
    self_loops = legs.selectExpr("market", "market AS onto", "0D AS hours").distinct()
    return outgoing.unionByName(self_loops)


def _extend_paths(paths: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one relaxation step. Ties keep the existing path, so cycles cannot loop forever."""
    candidate = "struct(travel_time_hours + hours AS hours, onto <> market AS improved, next_stop)"
    return (
        paths.join(transitions, "market")
        .filter("(improved OR onto = market) AND onto <> origin")
        .filter("travel_time_hours + hours < horizon_hours")
        .groupBy("origin", "horizon_hours", "onto")
        .agg(expr(f"min({candidate}) AS best"))
        .selectExpr(
            "origin",
            "horizon_hours",
            "onto AS market",
            "best.hours AS travel_time_hours",
            "best.improved",
            "best.next_stop",
        )
    )
