"""Shared streaming job logic: file source setup and exactly-once micro-batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from visitlake.scratch import StagingArea
from visitlake.sources import storage


def build_stream_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    """Build a recursive file stream reader that reads up to `max_files` files per micro-batch."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


class StreamJob(ABC):
    """A streaming job whose sink is `apply_batch`, which must be idempotent for each batch ID."""

    input_schema: StructType
    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._staging = StagingArea(spark)

    def watch(self, input_dir: str, max_files: int | None = None) -> DataFrame:
        """Stream Parquet files from a directory using the job's input schema."""
        return (
            build_stream_reader(self.spark, max_files)
            .schema(self.input_schema)
            .parquet(input_dir)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches `foreachBatch`."""
        return stream_df

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current state of the job's main table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger `interval`, e.g. '5 minutes', or `availableNow` if unset."""
        checkpoint = f"{self.root}/checkpoint"
        is_first_start = not storage.exists(self.spark, checkpoint)
        if is_first_start and storage.glob(self.spark, f"{self.root}/*"):
            # Batch IDs would restart at 0, so new batches would be mistaken for committed ones.
            raise FileExistsError(
                f"{self.root} is not empty, but has no checkpoint to go on from"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(self._apply_in_staging)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, input_dir: str, max_files: int | None = None) -> None:
        """Process the files that have arrived in a directory since the last run, then stop."""
        self.start(self.watch(input_dir, max_files)).awaitTermination()

    def _apply_in_staging(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._staging.reused():
            self.apply_batch(batch_df, batch_id)
