"""Declarative data quality tests for model columns."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from frostline.sources.tables import create_literal_df
from frostline.sources.warehouse import publish_view

logger = logging.getLogger(__name__)

REPORT_SCHEMA = "model_name string, column_name string, test_name string, failures bigint, passed boolean"


class DataTest(NamedTuple):
    """A test on a model column: `accepted_values` if `accepted` is given, otherwise `not_null`."""

    model: str
    column: str
    accepted: tuple[str, ...] | None = None

    @property
    def name(self) -> str:
        """The test type shown in reports."""
        return "not_null" if self.accepted is None else "accepted_values"

    def violated(self) -> Column:
        """Return a predicate that matches failing rows. Nulls fail only the `not_null` test."""
        column = col(self.column)
        return (
            column.isNull() if self.accepted is None else ~column.isin(*self.accepted)
        )


def not_null(model_name: str, *columns: str) -> tuple[DataTest, ...]:
    """Create a `not_null` test for each column."""
    return tuple(DataTest(model_name, column) for column in columns)


@dataclass(frozen=True)
class QualityReport:
    """The number of rows tested and the failure count for each test."""

    rows: int
    failures: dict[DataTest, int]

    @property
    def failed_tests(self) -> list[DataTest]:
        """The tests with at least one violation."""
        return [test for test, failure_count in self.failures.items() if failure_count]

    @property
    def passed(self) -> bool:
        """Whether all tests passed."""
        return not self.failed_tests

    def __add__(self, other: "QualityReport") -> "QualityReport":
        return QualityReport(
            self.rows + other.rows, {**self.failures, **other.failures}
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with one row per test."""
        rows = [
            (test.model, test.column, test.name, failure_count, failure_count == 0)
            for test, failure_count in self.failures.items()
        ]
        return create_literal_df(spark, rows, REPORT_SCHEMA)


def run_tests(model_df: DataFrame, tests: Sequence[DataTest]) -> QualityReport:
    """Run all of a model's tests in one scan, and log those that fail."""
    count_exprs = [count_if(test.violated()) for test in tests]
    [(row_count, *failure_counts)] = model_df.agg(F.count("*"), *count_exprs).collect()
    report = QualityReport(row_count, dict(zip(tests, failure_counts, strict=True)))
    for test in report.failed_tests:
        count = report.failures[test]
        logger.warning(
            "%s.%s fails %s in %d rows", test.model, test.column, test.name, count
        )
    return report


def publish_test_results(
    name: str, model_df: DataFrame, tests: Sequence[DataTest]
) -> None:
    """Run a model's tests and publish the results as the `<name>_tests` view."""
    publish_view(
        f"{name}_tests", run_tests(model_df, tests).to_frame(model_df.sparkSession)
    )
