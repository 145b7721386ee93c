"""Output table storage and helpers for publishing results as SQL views."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from frostline.sources import files
from frostline.sources.scratch import new_scratch_path


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Register `df` as a session-scoped temporary view and return it."""
    df.createOrReplaceTempView(name)
    return df


def build_overwrite_writer(
    df: DataFrame, *partition_by: str, only_touched: bool = False
) -> DataFrameWriter:
    """Build a writer that overwrites a table, or only the partitions in `df` if `only_touched`.

    Rebalancing writes each small partition as one file and splits large ones across tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").partitionBy(*partition_by)
    return writer.option(
        "partitionOverwriteMode", "dynamic" if only_touched else "static"
    )


class Warehouse:
    """An output directory with one subdirectory per table.

    `root` defaults to a new directory in the shared scratch space. To resume from a previous run,
    a job must use the same root.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else new_scratch_path(spark, "warehouse")
        )

    def path(self, table_name: str) -> str:
        """Return the path of the given table."""
        return f"{self.root}/{table_name}"

    def progress_path(self, table_name: str) -> str:
        """Return the checkpoint location of the stream that writes to the given table.

        Raises `ValueError` if the table exists without its checkpoint. The stream would otherwise
        reuse batch IDs, which the table would skip as already applied.
        """
        checkpoint_path = f"{self.root}/progress/{table_name}"
        if files.exists(self.spark, self.path(table_name)) and not files.exists(
            self.spark, checkpoint_path
        ):
            raise ValueError(
                f"{self.path(table_name)} cannot be continued without {checkpoint_path}"
            )
        return checkpoint_path

    def replace(self, table_name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite the table with `df` and read it back."""
        build_overwrite_writer(df, *partition_by).parquet(self.path(table_name))
        return self.spark.read.schema(df.schema).parquet(self.path(table_name))
