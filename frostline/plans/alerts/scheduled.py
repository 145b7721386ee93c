"""The scheduled run: build the route models, test them, and alert only if the tests pass."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from frostline.functions.times import utc_now
from frostline.plans.alerts.digest import (
    DEFAULT_TITLE,
    prioritize_alerts,
    summarize_alerts,
)
from frostline.plans.alerts.outbox import Outbox, RunStatus, new_run_id
from frostline.plans.models.data_tests import run_tests
from frostline.plans.models.quality import split_by_quality
from frostline.plans.models.route import STAGING_TESTS, publish_route_models
from frostline.sources.tables import create_literal_df, read_route_inputs
from frostline.sources.warehouse import Warehouse

RUN_RESULT_SCHEMA = (
    "readings bigint, failed_tests int, violations bigint, status string, "
    "urgent_alerts bigint, total_alerts bigint"
)


class RunResult(NamedTuple):
    """The metrics and status of a run. The alert counts are None if its tests failed."""

    readings: int
    failed_tests: int
    violations: int
    status: RunStatus
    urgent_alerts: int | None = None
    total_alerts: int | None = None


class StagingTestsFailed(RuntimeError):
    """Raised when the readings fail a staging test, in which case no alerts are sent."""

    def __init__(self, result: RunResult):
        super().__init__(
            f"{result.failed_tests} staging tests failed with {result.violations} violations; "
            "no alerts were sent"
        )
        self.result = result


class AlertRun:
    """One run of the scheduled job. A retry uses the same `run_id`."""

    def __init__(self, warehouse: Warehouse, run_id: str, title: str = DEFAULT_TITLE):
        self.warehouse = warehouse
        self.run_id = run_id
        self.outbox = Outbox(warehouse, title)

    def execute(
        self, readings: DataFrame, routes: DataFrame, prices: DataFrame
    ) -> RunResult:
        """Run the job and log its start, outcome and end.

        Raises `StagingTestsFailed` if a test fails.
        """
        self._log(("START", None))
        try:
            result = self._test_and_alert(readings, routes, prices)
        except Exception as error:
            self._log(("OUTCOME", f"ERROR: {error}"), ("END", None))
            raise
        self._log(("OUTCOME", result.status.value), ("END", None))
        if result.status is RunStatus.BUILD_FAILED:
            raise StagingTestsFailed(result)
        return result

    def _test_and_alert(
        self, readings: DataFrame, routes: DataFrame, prices: DataFrame
    ) -> RunResult:
        # Tests and alerts use the same file listing, even if new data is loaded during the run.
        models = publish_route_models(readings, routes, prices)
        report = run_tests(models.environmental_risk, STAGING_TESTS)
        test_metrics = (
            report.rows,
            len(report.failed_tests),
            sum(report.failures.values()),
        )
        if not report.passed:
            return RunResult(*test_metrics, RunStatus.BUILD_FAILED)
        alert_set = summarize_alerts(prioritize_alerts(models.reroute_recommendations))
        status = self.outbox.send_if_changed(self.run_id, alert_set)
        return RunResult(*test_metrics, status, alert_set.urgent, alert_set.total)

    def _log(self, *events: tuple[str, str | None]) -> None:
        rows = [(self.run_id, event, detail) for event, detail in events]
        schema = "run_id string, event string, detail string"
        entries = create_literal_df(self.warehouse.spark, rows, schema).coalesce(1)
        timestamped = entries.withColumn("logged_at", utc_now())
        timestamped.write.mode("append").parquet(self.warehouse.path("run_log"))


def gated_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    title: str = DEFAULT_TITLE,
    run_id: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine incomplete readings, test the rest and send the alerts if they have changed.

    With `strict`, nothing is quarantined and one incomplete reading fails the run.
    """
    warehouse = Warehouse(spark, out_dir)
    readings, routes, prices = read_route_inputs(spark, data_dir)
    if not strict:
        readings, invalid_readings = split_by_quality(readings)
        warehouse.replace("quarantined_telemetry", invalid_readings)
    result = AlertRun(warehouse, run_id or new_run_id(), title).execute(
        readings, routes, prices
    )
    return create_literal_df(spark, [result], RUN_RESULT_SCHEMA)
