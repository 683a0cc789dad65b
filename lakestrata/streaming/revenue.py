"""Maintain daily revenue from payments arriving as a stream.

A payment counts the first time its ``payment_id`` arrives.  The payments
already counted form a ledger partitioned by payment day (repeats of a
payment are identical, so they fall on the same day): each micro-batch keeps
its payments whose id the ledger's touched days do not hold, appends them,
and recomputes the totals of the touched days from the ledger, replacing
only those days of the revenue table.  No watermark is used, so a payment
arriving late still counts; a replayed batch finds its payments in the
ledger and leaves every total as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakestrata.schemas import PAYMENT
from lakestrata.sources.lake import append_lake, overwrite_partitions, read_lake
from lakestrata.streaming.common import file_stream, run_batches
from lakestrata.streaming.landing import ensure_dataset

LEDGER = T.StructType(PAYMENT.fields + [T.StructField("day", T.DateType())])
DAILY_REVENUE = T.StructType(
    [
        T.StructField("payments", T.LongType()),
        T.StructField("revenue", T.DecimalType(15, 2)),
        T.StructField("refunds", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)


def daily_totals(payments: DataFrame) -> DataFrame:
    """Payments, revenue and refunds per ``day`` of distinct payments."""
    return payments.groupBy("day").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(15,2)").alias("revenue"),
        F.count_if(F.col("amount") < 0).alias("refunds"),
    )


def revenue_batch(spark: SparkSession, ledger: str, revenue: str):
    """The micro-batch function that counts new payments and refreshes the
    totals of the days they touch."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        payments = (
            batch.select([f.name for f in PAYMENT.fields])
            .dropDuplicates(["payment_id"])
            .withColumn("day", F.to_date("payment_date"))
        )
        # Calendar days are few, so they are broadcast and dynamic partition
        # pruning reads only the touched days of the ledger.
        touched = F.broadcast(payments.select("day").distinct())
        counted = read_lake(spark, ledger, schema=LEDGER).join(touched, "day", "left_semi")
        fresh = payments.join(counted.select("payment_id"), "payment_id", "left_anti")
        append_lake(fresh.hint("rebalance", "day"), ledger, partition_by=["day"])
        ledger_days = read_lake(spark, ledger, schema=LEDGER).join(touched, "day", "left_semi")
        overwrite_partitions(daily_totals(ledger_days), revenue, ["day"], rebalance=False)

    return apply


def maintain_daily_revenue(
    spark: SparkSession,
    source: str,
    ledger: str,
    revenue: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Run the revenue stream from ``source``; totals live under ``revenue``."""
    ensure_dataset(spark, ledger, LEDGER, ["day"])
    ensure_dataset(spark, revenue, DAILY_REVENUE, ["day"])
    stream = file_stream(spark, source, PAYMENT, max_files_per_trigger=max_files_per_trigger)
    return run_batches(stream, revenue_batch(spark, ledger, revenue), checkpoint_location, available_now)


def read_daily_revenue(spark: SparkSession, revenue: str) -> DataFrame:
    """The maintained daily totals."""
    return read_lake(spark, revenue, schema=DAILY_REVENUE).select(
        "day", "payments", "revenue", "refunds"
    )
