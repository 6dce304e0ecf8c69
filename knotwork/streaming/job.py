"""Shared infrastructure for streaming jobs: micro-batch sources, checkpointing and incremental output tables."""

import time
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from knotwork import files
from knotwork.plans.workspace import run_concurrently, scratch_scope
from knotwork.streaming.tables import IncrementalTable, MergeFunction, appended

INCREMENT_BYTES = 2**30
# Split a replayed backlog into this many micro-batches, even if it would fit in one.
REPLAY_STEPS = 3
RANGE = "_range"
# Polling interval while a job waits for new input.
POLL_SECONDS = 0.25
# Spark skips files much older than the newest one it has seen, but late files must still be processed.
UNLIMITED_FILE_AGE = "36500d"


class StreamJob(ABC):
    """Base class for jobs that incrementally update tables in `folder` from a stream.

    Stopping the query pauses the job, and restarting it with the same folder resumes it. Replaying a micro-batch
    is idempotent, and late rows are never dropped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def plan(self, stream: DataFrame) -> DataFrame:
        """Define the streaming transformations. New and updated output rows are passed to `update`."""
        return stream

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last completed micro-batch."""

    def start(self, stream: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the query in the background, passing any keyword arguments to `DataStreamWriter.trigger`."""
        writer = (
            self.plan(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.process)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def follow(self, stream: DataFrame, idle_seconds: float) -> DataFrame:
        """Process the stream until no new data arrives for `idle_seconds`, then stop and return the result."""
        query = self.start(stream, processingTime=f"{POLL_SECONDS} seconds")
        try:
            last_offsets, deadline = None, time.monotonic() + idle_seconds
            while True:
                polled_at = time.monotonic()
                query.processAllAvailable()
                offsets = query.lastProgress and [
                    source.endOffset for source in query.lastProgress.sources
                ]
                if offsets != last_offsets:
                    last_offsets, deadline = offsets, time.monotonic() + idle_seconds
                elif polled_at >= deadline or query.awaitTermination(POLL_SECONDS):
                    break
        finally:
            query.stop()
        return self.result()

    def keep_settings(self, **settings) -> None:
        """Persist the settings that the stored state depends on, and fail if they differ on restart."""
        files.write_or_verify_manifest(
            self.spark, f"{self.folder}/settings.json", settings
        )

    def table(
        self,
        name: str,
        columns: str,
        merge: MergeFunction = appended,
        lookup: Sequence[str] = (),
    ) -> IncrementalTable:
        return IncrementalTable(
            self.spark, f"{self.folder}/{name}", columns, merge, lookup=lookup
        )

    def add_all(
        self, batch_id: int, rows_by_table: Mapping[IncrementalTable, DataFrame]
    ) -> None:
        run_concurrently(
            self.spark,
            [
                partial(table.add, batch_id, rows)
                for table, rows in rows_by_table.items()
            ],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and drop its intermediate tables so they do not accumulate in a long-running job."""
        with scratch_scope():
            self.update(batch_df, batch_id)


def file_stream(
    spark: SparkSession, path: str, columns: str, increment_bytes: int = INCREMENT_BYTES
) -> DataFrame:
    """Stream existing and new Parquet files at `path`, in micro-batches of one file or up to `increment_bytes`."""
    reader = spark.readStream.schema(columns).option("maxFileAge", UNLIMITED_FILE_AGE)
    return reader.option("maxBytesPerTrigger", increment_bytes).parquet(path)


def replay_as_stream(
    spark: SparkSession,
    path: str,
    columns: str,
    folder: str,
    increment_bytes: int = INCREMENT_BYTES,
) -> DataFrame:
    """Replay a Parquet table as a stream of several micro-batches without copying it.

    A directory is streamed file by file and may keep receiving files. Spark cannot stream part of a file, so for a
    single-file table, row range IDs are written to `folder`, streamed from there, and joined to the table's rows.
    """
    if not files.is_file(spark, path):
        batch_bytes = files.total_size(spark, path) // REPLAY_STEPS + 1
        return file_stream(spark, path, columns, min(increment_bytes, batch_bytes))
    for range_id in range(
        len(files.list_names(spark, f"{folder}/ranges")), REPLAY_STEPS
    ):
        files.publish_json(spark, f"{folder}/ranges/{range_id}.json", {RANGE: range_id})
    range_reader = spark.readStream.schema(f"{RANGE} bigint").options(
        multiLine=True, maxFilesPerTrigger=1
    )
    source_df = spark.read.schema(columns).parquet(path)
    ranged_df = source_df.withColumn(
        RANGE,
        F.expr(f"_metadata.row_index div {source_df.count() // REPLAY_STEPS + 1}"),
    )
    return ranged_df.join(
        F.broadcast(range_reader.json(f"{folder}/ranges")), RANGE
    ).select(*source_df.columns)
