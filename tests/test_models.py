"""Tests for the route models and for the views and tables that the model jobs produce."""

from decimal import Decimal

import pytest

from frostline import jobs
from frostline.plans.models import margin, route
from frostline.plans.models.data_tests import run_tests
from frostline.plans.models.quality import check_models
from frostline.sources.tables import RAW_TELEMETRY, create_literal_df
from tests.support import create_df, timestamp_at_minute, make_reading, write_tables

ROUTES = [
    ("Near", "Port", 150.0, 4.0),
    ("Near", "Closest", 170.0, 5.0),
    ("Near", "Fastest", 280.0, 4.5),
    ("Far", "Port", 170.0, 8.0),
    ("Far", "Closest", 210.0, 7.0),
    ("Far", "Fastest", 240.0, 6.0),
    ("Tied", "Port", 570.0, 16.0),
    ("Tied", "Beta", 150.0, 9.0),
    ("Tied", "Alpha", 350.0, 9.0),
    ("Slow", "Port", 280.0, 24.0),
    ("Slow", "Untimed", 230.0, None),
    ("Slow", "Slower", 550.0, 30.0),
    ("Unlisted", "Closest", 210.0, 7.0),
]
# Each case is a container with destination Port:
# (origin, temperatures oldest first, expected market, expected recommendation).
CASES = {
    "safe loads look at distance": ("Near", [5], "Closest", "NO ACTION"),
    "bad conditions on a short trip": ("Near", [16], "Closest", "CONSIDER REROUTE"),
    "the newest reading wins a tie": ("Near", [16, 5], "Closest", "NO ACTION"),
    "an old risk outranks a new calm": (
        "Far",
        [16, 5],
        "Fastest",
        "REROUTE RECOMMENDED",
    ),
    "equal times go by name": ("Tied", [13], "Alpha", "REROUTE RECOMMENDED"),
    "an unknown time comes last": ("Slow", [11], "Slower", "REROUTE RECOMMENDED"),
    "an unlisted lane is never at risk": (
        "Unlisted",
        [16],
        "Closest",
        "CONSIDER REROUTE",
    ),
}


def test_reroute_recommendations_match_hand_computed_cases(spark, tmp_path):
    readings = [
        make_reading(
            container_id=case,
            origin=origin,
            temperature_c=t,
            event_timestamp=timestamp_at_minute(i),
        )
        for case, (origin, temperatures, *_) in CASES.items()
        for i, t in enumerate(temperatures)
    ]
    readings.append(
        make_reading(container_id="nowhere to go", origin="Isle", temperature_c=20)
    )
    prices = [
        ("Avocado", "Fastest", Decimal(price), Decimal("1.10"))
        for price in ("4.70", "4.60")
    ]
    data_dir = write_tables(
        tmp_path, raw_telemetry=readings, route_distances=ROUTES, market_prices=prices
    )
    rows = jobs.reroute_recommendations(spark, data_dir).collect()
    actual = {
        row.container_id: (row.alternative_market, row.reroute_recommendation)
        for row in rows
    }
    assert actual == {
        case: tuple(expected) for case, (_, _, *expected) in CASES.items()
    }
    assert {row.price_per_kg for row in rows} == {None, Decimal("4.60")}


@pytest.mark.parametrize(
    ("job", "views"),
    [
        ("environmental_risk", ["environmental_risk_tests"]),
        ("reroute_recommendations", ["environmental_risk", "spoilage_assessment"]),
        ("spoilage_risk", ["normalized_telemetry", "spoilage_risk_tests"]),
        ("arbitrage_margin", ["price_book", "spoilage_risk", "arbitrage_margin_tests"]),
        ("container_summary", []),
        ("latest_container_status", []),
    ],
)
def test_models_are_registered_as_temp_views(spark, awkward_dir, job, views):
    for view in [job, *views]:
        spark.catalog.dropTempView(view)
    result_df = getattr(jobs, job)(spark, awkward_dir)
    assert spark.sql(f"SELECT * FROM {job}").count() == result_df.count()
    assert not any(spark.sql(f"SELECT * FROM {view}").isEmpty() for view in views)


def test_single_null_fails_quality_report(spark):
    assert check_models(
        create_df(spark, RAW_TELEMETRY, [make_reading(container_id="")])
    ).passed
    report = check_models(
        create_df(
            spark, RAW_TELEMETRY, [make_reading(), make_reading(humidity_pct=None)]
        )
    )
    assert not report.passed
    assert [test.column for test in report.failed_tests] == ["humidity_pct"]


def test_quarantine_splits_input_and_rerun_overwrites_both_tables(
    spark, awkward_dir, tmp_path
):
    jobs.quality_quarantine(spark, awkward_dir, tmp_path)
    quarantined_df = jobs.quality_quarantine(spark, awkward_dir, tmp_path).drop(
        "failed_columns"
    )
    clean_df = spark.read.parquet(str(tmp_path / "clean_telemetry"))
    input_rows = RAW_TELEMETRY.read(spark, awkward_dir).collect()
    assert sorted(map(repr, clean_df.union(quarantined_df).collect())) == sorted(
        map(repr, input_rows)
    )
    assert check_models(clean_df).passed


@pytest.mark.parametrize(
    "test", [route.STAGING_TESTS[-1], margin.SPOILAGE_RISK_TESTS[-1]]
)
def test_accepted_values_rejects_unknown_labels_and_allows_null(spark, test):
    labels = [*test.accepted, test.accepted[0].lower(), "UNHEARD_OF", None]
    model_df = create_literal_df(spark, zip(labels), f"{test.column} string")
    assert (test.name, run_tests(model_df, [test]).failures) == (
        "accepted_values",
        {test: 2},
    )
