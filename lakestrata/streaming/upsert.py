"""Upsert rental versions arriving as a stream into a current-state table.

Each micro-batch is merged into a ``CurrentStateTable`` keyed by
``rental_id``: a row replaces the stored row only when its ``last_update``
is greater.  Older or repeated versions arriving later change nothing, so a
batch replayed after a restart leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakestrata.operators.merge import CurrentStateTable
from lakestrata.schemas import RENTAL
from lakestrata.streaming.common import file_stream, run_batches


# Rental ids are handed out in increasing order, so range buckets keep the
# rewrite of each batch to the recent id ranges plus those of late versions.
RENTAL_BUCKET_WIDTH = 500_000


def rental_state_table(spark: SparkSession, path: str) -> CurrentStateTable:
    """The current-state rental table stored at ``path``."""
    return CurrentStateTable(
        spark, path, RENTAL, key="rental_id", version="last_update",
        bucket_width=RENTAL_BUCKET_WIDTH,
    )


def upsert_rental_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Run the upsert stream from ``source`` into the table at ``target``."""
    table = rental_state_table(spark, target)
    table.create_if_absent()

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch)

    stream = file_stream(spark, source, RENTAL, max_files_per_trigger=max_files_per_trigger)
    return run_batches(stream, apply, checkpoint_location, available_now)
