"""Structured Streaming helpers for processing each file of a table exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from frostline.sources import files
from frostline.sources.tables import InputTable
from frostline.sources.warehouse import Warehouse

BATCH_BYTES_PER_CORE = 2**30
# Processing-time trigger interval for long-running streams.
POLL_INTERVAL_SETTING = "spark.frostline.pollInterval"
DEFAULT_POLL_INTERVAL = "1 second"


def build_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a stream reader that discovers files recursively, regardless of their age."""
    return spark.readStream.options(
        recursiveFileLookup="true",
        # By default, files a week older than the newest one are skipped.
        maxFileAge="36500d",
        # Split a large backlog into micro-batches so a failure loses only one batch of work.
        maxBytesPerTrigger=str(
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        ),
    )


def follow(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory as a streaming DataFrame."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No table to follow at {path}")
    # The file source only accepts a single file if its path is a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return (
        build_file_stream_reader(spark)
        .schema(schema)
        .parquet(f"{parent}{separator}{{{name}}}")
    )


def build_foreach_batch_writer(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
) -> DataStreamWriter:
    """Build a `foreachBatch` writer. A failed batch is replayed with the same rows and ID."""
    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )


def get_batch_name(batch: DataFrame, batch_id: int) -> str:
    """Return a batch name that is stable across retries and unique across streams."""
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def build_append_writer(
    stream: DataFrame, path: str, checkpoint_path: str
) -> DataStreamWriter:
    """Build a writer that appends to a Parquet sink, whose commit log hides uncommitted batches."""
    return stream.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint_path
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all input that has arrived since the last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


@contextmanager
def running(
    spark: SparkSession, *writers: DataStreamWriter
) -> Iterator[list[StreamingQuery]]:
    """Run streaming queries for the duration of a `with` block and stop them on exit."""
    interval = spark.conf.get(POLL_INTERVAL_SETTING, DEFAULT_POLL_INTERVAL)
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(processingTime=interval).start())
        yield queries
    finally:
        for query in queries:
            query.stop()


def run_streams(
    spark: SparkSession, *writers: DataStreamWriter, keep_running: bool
) -> None:
    """Run the streams sequentially over the available input.

    With `keep_running`, run them concurrently instead, until one stops or fails.
    """
    if not keep_running:
        for writer in writers:
            run_available_now(writer)
        return
    with running(spark, *writers) as queries:
        while not any(query.awaitTermination(1) for query in queries):
            pass


class StreamRunner:
    """Runs a stream that incrementally updates the table `name` from tables in `data_dir`.

    Input tables are streamed in place, and a later run with the same `out_dir` reads only new
    files. Processed files must not be modified. With `keep_running`, the stream waits for new
    files instead of stopping once it has caught up.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        out_dir: str | None,
        keep_running: bool = False,
    ):
        self.spark = spark
        self.warehouse = Warehouse(spark, out_dir)
        self.target_path = self.warehouse.path(name)
        self.progress_path = self.warehouse.progress_path(name)
        self._data_dir = data_dir
        self._keep_running = keep_running

    def follow(self, table: InputTable) -> DataFrame:
        """Read a table in the data directory as a stream."""
        return follow(self.spark, table.path(self._data_dir), table.schema)

    def run(self, writer: DataStreamWriter) -> None:
        """Run a writer that checkpoints to `progress_path`."""
        run_streams(self.spark, writer, keep_running=self._keep_running)

    def run_batches(
        self, process_batch: Callable[[DataFrame, int], None], table: InputTable
    ) -> None:
        """Stream one table, calling `process_batch` with each micro-batch and its ID."""
        self.run(
            build_foreach_batch_writer(
                self.follow(table), process_batch, self.progress_path
            )
        )
