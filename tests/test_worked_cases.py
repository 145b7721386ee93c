"""Test each report against hand-calculated results, independent of its reference SQL."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from frostline import jobs
from tests.support import START, write_tables
from tests.worked_cases import CASES


def normalize_value(value):
    if isinstance(value, datetime):
        return (value - START) / timedelta(minutes=1)
    if isinstance(value, date):
        return (value - START.date()).days + 1
    return round(float(value), 4) if isinstance(value, float | Decimal) else value


def assert_job_matches_expected(spark, folder, name):
    readings, other_tables, expected = CASES[name]
    data_dir = write_tables(folder, raw_telemetry=readings, **other_tables)
    actual = getattr(jobs, name)(spark, data_dir).collect()
    actual_counts, expected_counts = (
        Counter(tuple(map(normalize_value, row)) for row in rows)
        for rows in (actual, expected)
    )
    assert actual_counts == expected_counts


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_calculated_result(request, side_by_side, name):
    side_by_side(request, assert_job_matches_expected)
