"""Reducing delivered rows to one current row per key.

The rental feed delivers several versions of a rental (first open, later
returned) plus exact repeats; the payment feed repeats whole rows.  These
operators give the current state the reports and layers are built on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str, version: str, *ties: Column) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Planned as a ranked window with ``row_number() = 1``; Spark inserts a
    partial group limit before the shuffle, so each map task already keeps a
    single row per key and the exchange carries at most one row per key and
    task.  Rows that tie on (key, version) are copies, so any of them may win
    unless ``ties`` orders them.
    """
    order = Window.partitionBy(key).orderBy(F.col(version).desc(), *ties)
    return (
        df.withColumn("_version_rank", F.row_number().over(order))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def latest_versions_where(
    df: DataFrame, key: str, version: str, predicate: Column
) -> DataFrame:
    """``latest_versions(df, key, version).where(predicate)`` without moving
    every full row through a shuffle.

    Rows outside ``predicate`` only take part with their key and version; their
    other columns are emptied before the shuffle.  Each row is read, shuffled
    and sorted once within its task, whose memory therefore holds nothing but
    that sort; later joins on ``key`` reuse partitioning and order.  Rows equal
    in key and version are copies, so one of them is kept.  Rows without a key
    or version are left out.
    """
    known = df.where(F.col(key).isNotNull() & F.col(version).isNotNull())
    marked = known.withColumn("_wanted", F.coalesce(predicate, F.lit(False)))
    rows = marked.select(
        *[c if c in (key, version) else F.when(F.col("_wanted"), F.col(c)).alias(c) for c in df.columns], "_wanted"
    )
    order = Window.partitionBy(key).orderBy(F.col(version).desc(), F.col("_wanted").desc())
    return (
        rows.repartition(key)
        .withColumn("_version_rank", F.row_number().over(order))
        .where((F.col("_version_rank") == 1) & F.col("_wanted"))
        .drop("_version_rank", "_wanted")
    )


def current_rentals(rental: DataFrame) -> DataFrame:
    """Rentals reduced to their newest delivered version per ``rental_id``."""
    return latest_versions(rental, "rental_id", "last_update")


def unique_payments(payment: DataFrame) -> DataFrame:
    """Payments reduced to one row per ``payment_id`` (repeats are identical).

    A hash aggregate with a map-side partial step: repeats collapse before
    the shuffle.
    """
    return payment.dropDuplicates(["payment_id"])


def unique_payments_by_rental(payment: DataFrame) -> DataFrame:
    """Unique payments that carry a rental, hash-partitioned by ``rental_id``.

    Payments without a rental never join a rental, so they are left out
    before the shuffle (a NULL key would otherwise land in one task).  The
    de-duplication runs inside the ``rental_id`` partitioning, so the later
    join with rentals (also partitioned by ``rental_id``) needs no second
    exchange of the payment side.
    """
    return (
        payment.where(F.col("rental_id").isNotNull())
        .repartition("rental_id")
        .dropDuplicates(["rental_id", "payment_id"])
    )


def unique_payments_of(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Unique payments of the given rentals only.

    Payments of other rentals are left out by a semi-join with the rental ids.
    Where Spark finds these small enough to broadcast, that happens before any
    payment is shuffled; else payments are shuffled once, by ``rental_id``,
    and the de-duplication and the later join with rentals stay within that
    partitioning.  Repeats are found next to each other in the order of
    ``payment_id``, so that tasks keep no table of all payments.
    """
    order = Window.partitionBy("rental_id").orderBy("payment_id")
    repeated = (F.row_number().over(order) > 1) & F.lag("payment_id").over(order).eqNullSafe(F.col("payment_id"))
    return (
        payment.join(rental.select("rental_id"), "rental_id", "left_semi")
        .withColumn("_repeated", repeated)
        .where(~F.col("_repeated"))
        .drop("_repeated")
    )
