"""File sources and a restartable job runner shared by the streaming jobs.

Each job stores its checkpoint and tables in one output folder. Writes are keyed by batch ID, which
makes them idempotent: a batch replayed after a restart overwrites its own output. Watermarks are
not used because claims can arrive months late and must never be dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from claimrisk.schema import TABLE_SCHEMAS
from claimrisk.session import configure
from claimrisk.sources.files import HadoopPath
from claimrisk.sources.warehouse import Warehouse

FILES_PER_BATCH = 10_000


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a reader that processes each new file once, regardless of its modification time."""
    return configure(spark).readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_table_stream(
    warehouse: Warehouse, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a warehouse table's Parquet files as a stream, using the table's fixed schema."""
    path = warehouse.path(table)
    if HadoopPath(warehouse.spark, path).is_file():
        # A file source accepts a directory or a glob pattern, but not a single file path.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        create_file_stream_reader(warehouse.spark, files_per_batch)
        .schema(TABLE_SCHEMAS[table])
        .parquet(path)
    )


@dataclass(frozen=True)
class StreamJob:
    """A stream with a ``foreachBatch`` handler for new or updated rows and a result reader."""

    stream: DataFrame
    on_batch: Callable[[DataFrame, int], None]
    output: str
    result: Callable[[], DataFrame]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the streaming query.

        ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes
        all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .foreachBatch(self.on_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start().awaitTermination()
        return self.result()
