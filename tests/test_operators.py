"""Tests for the generic operators against brute-force results, with and without hot keys."""

import heapq
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from frostline.operators import sets, skew
from frostline.operators.intervals import (
    DIRECT_INTERVALS_SETTING,
    OPEN_END,
    aggregate_intervals,
)
from frostline.operators.measures import max_measure, min_measure, total
from frostline.operators.paths import fastest_paths
from frostline.operators.ranking import asc_nulls_last, add_global_row_number
from frostline.operators.timeline import Timeline, apply_per_timeline
from frostline.sources.tables import ROUTE_DISTANCES, create_literal_df
from tests.support import create_df, session_settings

POINTS_SCHEMA = "key string, at bigint, value bigint"
MEASURES = {
    "sum": total("value"),
    "min": min_measure("value"),
    "max": max_measure("value"),
}
SLICINGS = [None, 1, 16]
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def generate_points(count=300):
    rng = random.Random(7)
    values = [None, *range(-5, 20)]
    return [
        (rng.choice("aab"), rng.randint(-90, 200), rng.choice(values))
        for _ in range(count)
    ]


def brute_force_aggregates(points, key, start, end):
    values = [
        v
        for k, position, v in points
        if k == key and start <= position <= end and v is not None
    ]
    return (sum(values), min(values), max(values)) if values else (None, None, None)


def get_measure_values(row):
    return tuple(row[name] for name in MEASURES)


@pytest.mark.parametrize("slice_width", SLICINGS)
def test_neighbours_returns_previous_and_next_rows(spark, slice_width):
    points = sorted({(key, position) for key, position, _ in generate_points()})
    points_df = create_literal_df(spark, points, "key string, at bigint")
    rows = Timeline(("key",), slice_width=slice_width).neighbours(points_df).collect()
    assert len(rows) == len(points)
    for row in rows:
        key_positions = [position for key, position in points if key == row.key]
        expected_previous = max(
            (position for position in key_positions if position < row.at), default=None
        )
        expected_next = min(
            (position for position in key_positions if position > row.at), default=None
        )
        assert (row.previous and row.previous.at) == expected_previous
        assert (row.following and row.following.at) == expected_next


@pytest.mark.parametrize("slice_width", SLICINGS)
@pytest.mark.parametrize("strict", [False, True])
def test_running_aggregates_with_skewed_position(spark, slice_width, strict):
    points = generate_points() + [("a", 40, 3)] * 100
    timeline = Timeline(("key",), slice_width=slice_width)
    with session_settings(spark, {skew.HOT_KEY_ROWS_SETTING: "50"}):
        points_df = create_literal_df(spark, points, POINTS_SCHEMA)
        rows = timeline.despite_crowds(
            timeline.running, points_df, MEASURES, strict=strict
        ).collect()
    assert len(rows) == len(points)
    for row in rows:
        assert get_measure_values(row) == brute_force_aggregates(
            points, row.key, -999, row.at - strict
        )


@pytest.mark.parametrize("slice_width", SLICINGS)
@pytest.mark.parametrize("width", [1, 25])
def test_trailing_windows_with_skewed_position(spark, slice_width, width):
    points = generate_points() + [("a", 40, 3)] * 100
    timeline = Timeline(("key",), slice_width=slice_width)
    with session_settings(spark, {skew.HOT_KEY_ROWS_SETTING: "50"}):
        points_df = create_literal_df(spark, points, POINTS_SCHEMA)
        rows = timeline.despite_crowds(
            timeline.trailing, points_df, MEASURES, width=width
        ).collect()
    assert len(rows) == len(points)
    for row in rows:
        assert get_measure_values(row) == brute_force_aggregates(
            points, row.key, row.at - width + 1, row.at
        )


def test_hot_key_is_distributed_across_partitions(spark):
    def add_rank_and_partition_id(df, timeline):
        ranked_df = timeline.running(df, {"rank": total("one")})
        return ranked_df.withColumn("task", spark_partition_id())

    skewed_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) key", "id at", "1 one"
    )
    with session_settings(spark, {skew.HOT_KEY_ROWS_SETTING: "5000", **NO_COALESCING}):
        hot_key_df = apply_per_timeline(
            skewed_df, ["key"], add_rank_and_partition_id, slice_width=100
        ).filter("key = -1")
        partition_stats = (
            hot_key_df.groupBy("task").agg(F.count("*"), F.max("rank")).collect()
        )
    assert max(rank for _, _, rank in partition_stats) == 30_000
    assert max(count for _, count, _ in partition_stats) < 30_000 / 4


@pytest.mark.parametrize("hot_count", [3, 12_000])
def test_all_hot_keys_are_split_regardless_of_count(spark, hot_count):
    def add_sliced_flag(df, timeline):
        return df.withColumn("sliced", lit(timeline.slice_width is not None))

    key_expr = f"if(id < {12 * hot_count}, id % {hot_count}, id) AS key"
    skewed_df = spark.range(12 * hot_count + 500).selectExpr(key_expr, "id AS at")
    assert skew.hot_keys(skewed_df, ["key"]) is None
    with session_settings(spark, {skew.HOT_KEY_ROWS_SETTING: "10"}):
        row_counts = (
            apply_per_timeline(skewed_df, ["key"], add_sliced_flag)
            .groupBy("sliced")
            .count()
            .collect()
        )
    assert dict(row_counts) == {True: 12 * hot_count, False: 500}


def test_aggregates_and_joins_are_correct_with_hot_key_lookup_table(spark, monkeypatch):
    def add_running_aggregates(df, timeline):
        return timeline.despite_crowds(timeline.running, df, MEASURES)

    monkeypatch.setattr(skew, "LISTED_HOT_KEYS", 0)
    points = generate_points() + [("a", 40, 3)] * 100 + [("c", 1, 1)]
    points_df = create_literal_df(spark, points, POINTS_SCHEMA)
    intervals_df = create_literal_df(
        spark, [("a", 0, 50), ("c", 0, 50)], "key string, first long, last long"
    )
    with session_settings(spark, {skew.HOT_KEY_ROWS_SETTING: "50"}):
        running_rows = apply_per_timeline(
            points_df, ["key"], add_running_aggregates, slice_width=16
        ).collect()
        interval_rows = aggregate_intervals(
            points_df, intervals_df, ["key"], MEASURES
        ).collect()
        joined_count = skew.join_group_values(
            points_df, points_df.groupBy("key").count(), ["key"]
        ).count()
    assert (len(running_rows), len(interval_rows), joined_count) == (
        len(points),
        2,
        len(points),
    )
    assert all(
        get_measure_values(row) == brute_force_aggregates(points, row.key, -999, row.at)
        for row in running_rows
    )
    assert all(
        get_measure_values(row) == brute_force_aggregates(points, row.key, 0, 50)
        for row in interval_rows
    )


@pytest.mark.parametrize("direct_limit", ["0", "150", "1000"])
def test_interval_aggregates_at_bucket_boundaries(spark, direct_limit):
    rng = random.Random(3)

    def sample_position():
        return rng.randint(-3, 3) * 256 ** rng.randrange(8) + rng.randint(-1, 1)

    points = [
        (key, sample_position(), value) for key, _, value in generate_points()
    ] + [(None, 0, 1)]
    intervals = [
        (
            interval_id,
            rng.choice([*"aaab", None]),
            sample_position(),
            rng.choice([sample_position(), OPEN_END, None]),
        )
        for interval_id in range(600)
    ]
    with session_settings(spark, {DIRECT_INTERVALS_SETTING: direct_limit}):
        rows = aggregate_intervals(
            create_literal_df(spark, points, POINTS_SCHEMA),
            create_literal_df(
                spark, intervals, "number int, key string, first bigint, last bigint"
            ),
            ["key"],
            MEASURES,
        ).collect()
    assert sorted((row.number, get_measure_values(row)) for row in rows) == [
        (interval_id, brute_force_aggregates(points, key, start, end))
        for interval_id, key, start, end in intervals
        if key
        and end is not None
        and any(k == key and start <= position <= end for k, position, _ in points)
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_aggregate_new_keys_matches_nulls_and_signed_zeros(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(sets, "MAX_BROADCAST_HASHES", broadcast_limit)
    schema = "a double, b double"
    incoming = [(None, 1.0), (1.0, None), (1.0, None), (0.0, 2.0), (None, None)]
    existing_df = create_literal_df(
        spark, [(None, 1.0), (-0.0, 2.0), (None, None), (5.0, 5.0)], schema
    )
    new_keys_df = sets.aggregate_new_keys(
        create_literal_df(spark, incoming, schema), existing_df, "ab", F.count("*")
    )
    assert new_keys_df.collect() == [(1.0, None, 2)]


def test_rows_are_numbered_across_partitions(spark):
    values_df = spark.range(5000).selectExpr("nullif(id * 7919 % 5000, 4999) AS value")
    with session_settings(spark, NO_COALESCING):
        numbered_df = add_global_row_number(
            values_df, asc_nulls_last("value"), "number"
        )
        assert numbered_df.rdd.getNumPartitions() > 1
    assert sorted(map(tuple, numbered_df.collect())) == [
        *enumerate([*range(4999), None], start=1)
    ]


def dijkstra(graph, origin):
    hours, queue = {}, [(0.0, origin)]
    while queue:
        elapsed, node = heapq.heappop(queue)
        if node not in hours:
            hours[node] = elapsed
            for neighbour, edge_hours in graph[node].items():
                heapq.heappush(queue, (elapsed + edge_hours, neighbour))
    return hours


def test_fastest_paths_handles_long_chains_ties_and_zero_weight_cycles(spark):
    rng = random.Random(5)
    nodes = [f"p{i}" for i in range(14)]
    routes = [(a, b, None, 0.5) for a, b in zip(nodes, nodes[1:])]
    routes += [("p3", "x", None, 0.0), ("x", "p3", None, 0.0), ("y", "z", None, 1.0)]
    routes += [
        (
            rng.choice(nodes),
            rng.choice([*nodes, None]),
            None,
            rng.choice([None, -1.0, 6.5, 9.0]),
        )
        for _ in range(30)
    ]
    graph = defaultdict(dict)
    for origin, market, _, hours in routes:
        if market not in (None, origin) and hours is not None and hours >= 0:
            graph[origin][market] = min(hours, graph[origin].get(market, hours))
    min_hours = {origin: dijkstra(graph, origin) for origin in [*nodes, *"xyz"]}

    rows = fastest_paths(create_df(spark, ROUTE_DISTANCES, routes)).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (a, b, hours) for a in min_hours for b, hours in min_hours[a].items() if a != b
    )
    for origin, market, hours, next_stop in rows:
        assert graph[origin][next_stop] + min_hours[next_stop][market] == hours
