"""Land rental rows arriving as a stream into a day-partitioned bronze dataset.

Each micro-batch gets ``partition_date`` (the rental day) and appends only
rows not already landed: the batch's distinct rows minus the stored rows of
the days it touches (``EXCEPT DISTINCT`` compares NULLs as equal, so an open
rental's repeat is recognised).  Versions of a rental differ in their
stamps and are all kept; exact repeats land once, whether they arrive in the
same batch, a later batch or a replayed batch after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakestrata.functions.columns import derive_partition_date
from lakestrata.schemas import RENTAL
from lakestrata.sources.lake import append_lake, read_lake, write_lake
from lakestrata.streaming.common import file_stream, run_batches

LANDED = T.StructType(RENTAL.fields + [T.StructField("partition_date", T.DateType())])


def ensure_dataset(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str]) -> None:
    """Give a dataset its folder so it reads as empty before the first batch."""
    write_lake(spark.createDataFrame([], schema), path, partition_by=partition_by, mode="append")


def new_rows(batch: DataFrame, landed: DataFrame, partition: str) -> DataFrame:
    """Distinct rows of ``batch`` that ``landed`` does not hold yet; only the
    landed partitions the batch touches are read."""
    rows = batch.distinct()
    # Partition values are calendar days, bounded by the calendar, so they
    # are broadcast and dynamic partition pruning reads only those days.
    touched = F.broadcast(rows.select(partition).distinct())
    stored = landed.join(touched, partition, "left_semi").select(*rows.columns)
    return rows.subtract(stored)


def land_batch(spark: SparkSession, target: str):
    """The micro-batch function that lands new rental rows in ``target``."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = derive_partition_date(batch.select([f.name for f in RENTAL.fields]))
        landed = read_lake(spark, target, schema=LANDED)
        append_lake(
            new_rows(rows, landed, "partition_date").hint("rebalance", "partition_date"),
            target,
            partition_by=["partition_date"],
        )

    return apply


def land_rental_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Run the landing stream from ``source`` into ``target``."""
    ensure_dataset(spark, target, LANDED, ["partition_date"])
    stream = file_stream(spark, source, RENTAL, max_files_per_trigger=max_files_per_trigger)
    return run_batches(stream, land_batch(spark, target), checkpoint_location, available_now)


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    """The landed rows with their partition day."""
    return read_lake(spark, target, schema=LANDED).select([f.name for f in LANDED.fields])

