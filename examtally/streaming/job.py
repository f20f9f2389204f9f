"""Shared streaming job infrastructure: root folder, checkpointing and archive replay."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from examtally import schemas
from examtally.folders import set_sequential_mtimes, list_names, allocate_temp_folder
from examtally.operators.skew import get_shuffle_partitions
from examtally.plans.exam_data import ExamData


class StreamingJob(ABC):
    """Base class for resumable jobs that store their tables and checkpoint under ``root``."""

    feed_schema = schemas.RESULT_UPDATES
    arrival_column = "received_at"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def over(cls, data: ExamData, root: str) -> "StreamingJob":
        """Create the job, taking any static tables it needs from the raw tables."""
        return cls(data.spark, root)

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def watch(self, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the feed as a stream of the Parquet files in ``landing_dir``.

        ``files_per_batch`` splits a backlog into batches, so a restart skips the completed ones.
        """
        reader = self.spark.readStream.schema(self.feed_schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(landing_dir)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or trigger at an interval such as ``1 minute``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream_df.writeStream.foreachBatch(self.store_batch).trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.root}/checkpoint")


def replay(job: StreamingJob, archive: DataFrame, deliveries: int = 3) -> DataFrame:
    """Backfill a new job from an archive and return its result.

    The archive is written once, in arrival order, and then streamed in about ``deliveries``
    equally sized micro-batches.
    """
    landing_dir = f"{allocate_temp_folder(job.spark, 'landing')}/files"
    num_files = deliveries * math.ceil(get_shuffle_partitions(archive) / deliveries)
    # Include the source partition ID to avoid skew when many duplicates share one arrival time.
    with_partition_id = archive.withColumn("_origin", spark_partition_id())
    partitioned = with_partition_id.repartitionByRange(
        num_files, job.arrival_column, archive.columns[0], "_origin"
    )
    partitioned.drop("_origin").write.parquet(landing_dir)
    files = [
        name for name in list_names(job.spark, landing_dir) if name.startswith("part-")
    ]
    set_sequential_mtimes(job.spark, landing_dir, files)
    job.start(
        job.watch(landing_dir, math.ceil(len(files) / deliveries))
    ).awaitTermination()
    return job.result()
