"""Approximate answers from mergeable sketches.

Sketches are built per task and merged, so the shuffle carries one small
sketch per task and group instead of raw rows; a hot day, staff member or
account costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog sketch size (log2 of its buckets): about 0.8% relative standard
# error, and exact coupon counting while a day has few distinct accounts.
HLL_LG_K = 14

# percentile_approx accuracy: rank error at most 1/accuracy of the rows.
PERCENTILE_ACCURACY = 10_000
MICROS_PER_HOUR = 3_600_000_000


def approx_distinct_per_day(
    df: DataFrame, key: str = "customer_id", timestamp: str = "rental_date", lg_k: int = HLL_LG_K
) -> DataFrame:
    """Estimated distinct ``key`` values per calendar day of ``timestamp``.

    Uses HyperLogLog sketches, which stay exact for small counts (coupon
    mode) and can be stored and merged for roll-ups.
    """
    return df.groupBy(F.to_date(F.col(timestamp)).alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(key), lg_k)).alias("distinct_customers")
    )


def approx_duration_quantiles(
    rentals: DataFrame,
    group: str = "staff_id",
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Approximate rental-duration quantiles in hours per ``group``.

    Only returned rentals with ``return_date >= rental_date`` count.  Each
    result is an actual duration whose rank is within ``1/accuracy`` of the
    rows from the exact rank.
    """
    hours = F.timestamp_diff("MICROSECOND", F.col("rental_date"), F.col("return_date")) / F.lit(
        float(MICROS_PER_HOUR)
    )
    returned = rentals.where(F.col("return_date") >= F.col("rental_date")).select(
        group, hours.alias("hours")
    )
    values = F.percentile_approx("hours", list(quantiles), accuracy)
    names = [f"p{round(q * 100)}_hours" for q in quantiles]
    return returned.groupBy(group).agg(values.alias("_q")).select(
        group, *[F.col("_q")[i].alias(name) for i, name in enumerate(names)]
    )


#: Accounts that the heavy-hitter sketch reports and counts at a time.
TOP_ACCOUNTS, COUNTED_ACCOUNTS = 200, 50_000


def approx_heavy_hitters(rentals: DataFrame, report_share: float = 0.0075) -> DataFrame:
    """Accounts holding a large share of ``rentals`` with estimated counts.

    One frequent-items sketch per task, merged: exact up to tens of thousands
    of accounts, beyond that within a small fraction of a percent of the rows.
    With the defaults every account holding at least 1% of the rows is
    reported and none under 0.5%.
    """
    top = F.expr(f"approx_top_k(customer_id, {TOP_ACCOUNTS}, {COUNTED_ACCOUNTS})")
    found = rentals.agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    return (
        found.select("total", F.explode("top").alias("account"))
        .where((F.col("account.count") >= F.lit(report_share) * F.col("total")) & F.col("account.item").isNotNull())
        .select(F.col("account.item").alias("customer_id"), F.col("account.count").cast("bigint").alias("est_rentals"))
    )
