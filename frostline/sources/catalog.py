"""Register tables and views in the Spark catalog for use by any session that shares it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from frostline.sources import files


class Namespace:
    """A database, created if absent. Its tables are external: dropping one keeps its files."""

    def __init__(self, spark: SparkSession, name: str, database_path: str):
        if not name.isidentifier():
            raise ValueError(
                f"A namespace is named with letters, digits and underscores: {name!r}"
            )
        self.spark = spark
        self.name = name
        location = files.make_folder(spark, database_path)
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?", [name, location]
        )

    def add_table(self, name: str, path: str, schema: str) -> str:
        """Register an external Parquet table at `path` if absent, and return its qualified name."""
        qualified_name = f"{self.name}.{name}"
        location = files.make_folder(self.spark, path)
        if not self.spark.catalog.tableExists(qualified_name):
            self.spark.catalog.createTable(
                qualified_name,
                location,
                "parquet",
                StructType.fromDDL(schema),
                recursiveFileLookup="true",
            )
            return qualified_name
        # DESCRIBE is metadata-only. Filter its few rows on the driver to avoid launching Spark jobs.
        metadata = self.spark.sql(
            "DESCRIBE TABLE EXTENDED IDENTIFIER(?)", [qualified_name]
        ).collect()
        registered_location = next(
            row.data_type for row in metadata if row.col_name == "Location"
        )
        if registered_location != location:
            raise ValueError(
                f"{qualified_name} already exists at {registered_location}, not at {location}"
            )
        return qualified_name

    def replace_view(self, name: str, query: str) -> None:
        """Create or replace a view, substituting this namespace for `{namespace}` in `query`."""
        view_sql = query.replace("{namespace}", self.name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name}.{name} AS {view_sql}")


def refresh_and_read_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a table or view, since the session's cached file listing may be stale."""
    spark.catalog.refreshTable(name)
    return spark.table(name)
