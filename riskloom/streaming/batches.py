"""Shared streaming utilities: a file source, a foreachBatch sink and a batch-partitioned output table."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.schemas import TABLES
from riskloom.sources.files import AnyPath, Location
from riskloom.sources.scratch import scratch_scope

BATCH_BYTES_SETTING = "spark.riskloom.batchBytes"


def read_parquet_stream(
    spark: SparkSession, folder: AnyPath, table: str, *, whole_backlog: bool = False
) -> DataFrame:
    """Stream Parquet files recursively from a folder, using the given table's schema.

    If ``BATCH_BYTES_SETTING`` is set, a backlog is processed in micro-batches of that size, oldest file first.
    Use it for sources where individual files, not just whole deliveries, arrive in order.
    """
    reader = spark.readStream.schema(TABLES[table]).option("recursiveFileLookup", True)
    if (max_bytes := spark.conf.get(BATCH_BYTES_SETTING, None)) and not whole_backlog:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(str(folder))


def start(
    writer: DataStreamWriter, checkpoint: Location, *, drain: bool = False
) -> StreamingQuery:
    """Start a streaming query. With ``drain``, it stops after processing the currently available files."""
    writer = writer.option("checkpointLocation", str(checkpoint))
    return (writer.trigger(availableNow=True) if drain else writer).start()


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: Location,
    *,
    drain: bool = False,
) -> StreamingQuery:
    """Run ``handler`` on each micro-batch. The last batch may be replayed after a restart."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    return start(
        stream_df.writeStream.foreachBatch(process_batch), checkpoint, drain=drain
    )


class BatchTable:
    """A streaming output folder containing ``rows``, partitioned by batch, and the query's ``checkpoint``."""

    def __init__(self, spark: SparkSession, folder: AnyPath):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.checkpoint = self.folder / "checkpoint"
        self._rows = self.folder / "rows"

    def append_once(self, batch_df: DataFrame, batch_id: int) -> None:
        """Atomically append a batch unless it already exists. Committed rows are never modified."""
        target_path = self._rows / f"batch={batch_id}"
        staging_path = self._rows / f"_draft-{uuid4().hex}"
        if not target_path.exists():
            batch_df.write.parquet(str(staging_path))
            staging_path.move_to(target_path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(str(self._rows)).drop("batch")
