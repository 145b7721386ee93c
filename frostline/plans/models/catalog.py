"""Publish the raw tables and the route and margin models for other sessions to query by name."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from frostline.plans.ingest.loading import copy_new_readings
from frostline.plans.models.summary import SUMMARY_SCHEMA, IncrementalSummary
from frostline.plans.models.views import MODEL_VIEWS
from frostline.sources.catalog import refresh_and_read_table
from frostline.sources.feeds import run_available_now, build_foreach_batch_writer
from frostline.sources.tables import MARKET_PRICES, ROUTE_DISTANCES
from frostline.sources.telemetry_store import TelemetryStore
from frostline.sources.warehouse import Warehouse

# Maps each model counted on dashboards to the label column it is grouped by, if any.
LABEL_COLUMNS = {
    "environmental_risk": "environmental_risk",
    "spoilage_assessment": "container_status",
    "reroute_recommendations": "reroute_recommendation",
    "normalized_telemetry": None,
    "spoilage_risk": "container_health_status",
    "arbitrage_margin": "decision_action",
    "container_summary": None,
}
_LOOKUPS = (ROUTE_DISTANCES, MARKET_PRICES)
_SUMMARY = "container_summary"
_SUMMARY_TOTALS = "container_summary_totals"


class ModelCatalog:
    """A catalog namespace backed by a warehouse. Readings, routes, prices and the container summary
    are tables; the other models are views over those tables.

    Initialization registers the tables and views without reading or writing rows. A metastore
    persists them; without one, a later process restores them by opening the same warehouse under
    the same namespace.
    """

    def __init__(self, warehouse: Warehouse, namespace: str | None = None):
        self.warehouse = warehouse
        self.store = TelemetryStore.inside(warehouse, namespace)
        self.name = self.store.namespace.name
        for name, schema in [
            *(table[:2] for table in _LOOKUPS),
            (_SUMMARY, SUMMARY_SCHEMA),
        ]:
            self.store.namespace.add_table(name, warehouse.path(name), schema)
        for name, query in MODEL_VIEWS.items():
            self.store.namespace.replace_view(name, query)

    def replace_lookups(self, data_dir: str) -> None:
        """Overwrite the route and price lookup tables with the data in `data_dir`."""
        for table in _LOOKUPS:
            self.warehouse.replace(
                table.name, table.read(self.warehouse.spark, data_dir)
            )

    def refresh_summary(self) -> None:
        """Refresh the summary table, reading only the data ingested since the last refresh."""
        summary = IncrementalSummary(
            self.warehouse.spark, self.warehouse.path(_SUMMARY_TOTALS)
        )
        checkpoint_path = self.warehouse.progress_path(_SUMMARY_TOTALS)
        run_available_now(
            build_foreach_batch_writer(
                self.store.follow_readings(), summary.add, checkpoint_path
            )
        )
        self.warehouse.replace(_SUMMARY, summary.read())


def count_model_rows(spark: SparkSession, namespace: str) -> DataFrame:
    """Count rows and distinct containers per published model and label, reading from the catalog."""

    def count_by_label(model_name: str, label_column: str | None) -> DataFrame:
        label = col(label_column) if label_column else lit(None).cast("string")
        return (
            refresh_and_read_table(spark, f"{namespace}.{model_name}")
            .groupBy(lit(model_name).alias("model_name"), label.alias("label"))
            .agg(
                count("*").alias("row_count"),
                count_distinct("container_id").alias("containers"),
            )
        )

    return reduce(
        DataFrame.union, (count_by_label(*model) for model in LABEL_COLUMNS.items())
    )


def publish_model_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Publish the raw tables and all models to a namespace that other sessions can query.

    The tables are stored in `out_dir`. A rerun appends new readings and replaces routes, prices
    and models. Returns the row and container counts per model and label.
    """
    catalog = ModelCatalog(Warehouse(spark, out_dir), namespace)
    copy_new_readings(data_dir, catalog.store, catalog.warehouse)
    catalog.replace_lookups(data_dir)
    catalog.refresh_summary()
    return count_model_rows(spark, catalog.name)
