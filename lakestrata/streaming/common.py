"""Stream sources, triggers and the run loop shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BatchFunction = Callable[[DataFrame, int], None]


def file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the files under ``path`` (a folder or glob),
    taken in file order; new files are picked up as they arrive."""
    reader = spark.readStream.format(format).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def run_batches(
    stream: DataFrame,
    apply: BatchFunction,
    checkpoint_location: str,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``apply`` on every micro-batch with checkpointed progress.

    With ``available_now`` the query processes everything present and stops
    (a scheduled incremental run) and this call waits for it; otherwise it
    keeps running on ``processing_time`` and the query handle is returned.
    """
    writer = stream.writeStream.foreachBatch(apply).option(
        "checkpointLocation", checkpoint_location
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query
    return writer.trigger(processingTime=processing_time or "1 minute").start()
