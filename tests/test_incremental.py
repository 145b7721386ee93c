"""Tests for incremental tables under retries, failures and out-of-order batches."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frostline import jobs
from frostline.plans.conditions.hourly import HourlyConditions
from frostline.plans.prices.current import CurrentPriceTable
from frostline.sources import files
from frostline.sources.incremental import (
    AppendOnlyTable,
    MergeOnReadTable,
    CopyOnWriteTable,
)
from frostline.sources.tables import (
    MARKET_PRICES,
    PRICE_UPDATES,
    RAW_TELEMETRY,
    create_literal_df,
)
from tests.expected_results import EXPECTED_SQL_BY_JOB
from tests.support import (
    assert_matches_sql,
    inject_failure,
    create_df,
    timestamp_at_minute,
    make_reading,
)

COUNTS_SCHEMA = "key string, total bigint, bucket int"


def sum_totals(rows):
    return rows.groupBy("key", "bucket").agg(F.sum("total").alias("total"))


@pytest.mark.parametrize("unwritten_marker", ["applied/0", "_ready-1", "applied/1"])
def test_copy_on_write_applies_batch_once_after_marker_failure(
    spark, tmp_path, monkeypatch, unwritten_marker
):
    table = CopyOnWriteTable(spark, str(tmp_path / "counts"), COUNTS_SCHEMA, "bucket")
    batches = [[("a", 1, 0), ("b", 2, 1)], [("a", 10, 0), ("c", 20, 2)]]
    original_touch = files.touch

    def touch_or_fail(session, path):
        if path.endswith(unwritten_marker):
            raise OSError("failure made up for the test")
        original_touch(session, path)

    def merge_all():
        for batch_id, rows in enumerate(batches):
            table.merge(
                batch_id, create_literal_df(spark, rows, COUNTS_SCHEMA), sum_totals
            )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "touch", touch_or_fail)
        merge_all()
    merge_all()
    stored_rows = spark.read.parquet(table.path).collect()
    assert sorted((row.key, row.total) for row in stored_rows) == [
        ("a", 11),
        ("b", 2),
        ("c", 20),
    ]


def test_merge_on_read_limits_write_amplification_for_small_batches(spark, tmp_path):
    def count_rows_in_new_files():
        new_files = set(tmp_path.glob("layer-*/part-*")) - seen_files
        seen_files.update(new_files)
        return sum(pq.read_metadata(path).num_rows for path in new_files)

    table = MergeOnReadTable(spark, str(tmp_path), COUNTS_SCHEMA, sum_totals)
    seen_files = set()
    base_df = spark.range(5000).selectExpr(
        "string(id) AS key", "1L AS total", "0 AS bucket"
    )
    rows_written = []
    for batch_id in range(9):
        table.add(batch_id, base_df if batch_id == 0 else base_df.filter("key = '7'"))
        rows_written.append(count_rows_in_new_files())
    assert rows_written == [5000, 1, 1, 5000, 1, 1, 1, 1, 1]
    assert (table.read().count(), table.read().filter("key = '7'").first().total) == (
        5000,
        9,
    )


def test_merge_on_read_applies_batch_once_despite_failures_and_retries(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), COUNTS_SCHEMA, sum_totals)
    batch_df = create_literal_df(spark, [("a", 1, 0)], COUNTS_SCHEMA)
    for batch_id in range(5):
        with inject_failure(files, "touch"), pytest.raises(OSError):
            table.add(batch_id, batch_df)
        assert sum(row.total for row in table.read().collect()) == batch_id
        table.add(batch_id, batch_df)
        table.add(batch_id, batch_df)


def test_append_retry_overwrites_only_its_own_batch(spark, tmp_path):
    schema = "name string, day date"
    day = date(2025, 3, 1)
    table = AppendOnlyTable(spark, str(tmp_path / "log"), schema, "day")
    for batch_id, rows in [
        (0, [("a", day), ("b", None)]),
        (1, [("c", day)]),
        (1, [("c", day)]),
    ]:
        table.append(batch_id, create_literal_df(spark, rows, schema))
    assert sorted(
        row.name for row in table.read([day, date(2025, 3, 2)]).collect()
    ) == ["a", "c"]
    assert [row.name for row in table.read([None]).collect()] == ["b"]
    assert table.read([]).isEmpty()


def test_late_reading_rewrites_only_its_date_partition(spark, tmp_path):
    def list_partition_files(day):
        return set(tmp_path.glob(f"event_date={day}/part-*"))

    rollup = HourlyConditions(spark, str(tmp_path))
    rollup.add(
        create_df(
            spark,
            RAW_TELEMETRY,
            [make_reading(), make_reading(event_timestamp=timestamp_at_minute(1440))],
        ),
        0,
    )
    first_day_files = list_partition_files("2025-03-01")
    second_day_files = list_partition_files("2025-03-02")
    rollup.add(create_df(spark, RAW_TELEMETRY, [make_reading(temperature_c=9.0)]), 1)
    assert list_partition_files("2025-03-01") != first_day_files
    assert list_partition_files("2025-03-02") == second_day_files
    assert [
        row.avg_temp_c for row in rollup.read().orderBy("hour_start").collect()
    ] == [7.0, 5.0]


@pytest.mark.parametrize(
    "name",
    ["container_summary_refresh", "hourly_container_conditions", "price_updates_merge"],
)
def test_refresh_is_idempotent(spark, awkward_dir, tmp_path, name):
    getattr(jobs, name)(spark, awkward_dir, tmp_path)
    rerun_df = getattr(jobs, name)(spark, awkward_dir, tmp_path)
    assert_matches_sql(rerun_df, awkward_dir, EXPECTED_SQL_BY_JOB[name])


def test_late_updates_do_not_overwrite_newer_or_restore_deleted_quotes(spark, tmp_path):
    one, two = Decimal("1.00"), Decimal("2.00")
    newer_updates = [
        (1, "Mango", "Port", two, one, timestamp_at_minute(9), False),
        (2, "Mango", "Hall", None, None, timestamp_at_minute(9), True),
    ]
    late_updates = [
        (update_id + 2, *key, one, one, timestamp_at_minute(1), False)
        for update_id, *key, _, _, _, _ in newer_updates
    ]
    price_table = CurrentPriceTable(spark, str(tmp_path / "prices"))
    price_table.add_opening_prices(
        create_df(spark, MARKET_PRICES, [("Mango", "Hall", one, one)])
    )
    price_table.apply(create_df(spark, PRICE_UPDATES, newer_updates))
    price_table.apply(create_df(spark, PRICE_UPDATES, late_updates))
    assert [tuple(row) for row in price_table.read().collect()] == [
        newer_updates[0][1:-1]
    ]
