"""Data profiles of the delivered tables: ranges, daily counts, NULLs and
blanks, key skew, late deliveries and orphan keys.

Each profile is one or a few aggregations with map-side partial steps, so a
hot key or day never funnels raw rows into a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.operators.versions import current_rentals, unique_payments

MICROS_PER_HOUR = 3_600_000_000
LATE_AFTER_HOURS = 24

# Blank text: empty, or only spaces, tabs, line breaks, vertical tabs and
# form feeds.
BLANK_PATTERN = r"^[ \t\n\r\f\x0B]*$"


def date_range_profile(df: DataFrame, column: str = "rental_date") -> DataFrame:
    """Earliest and latest value of a column (NULLs ignored)."""
    return df.agg(
        F.min(column).alias(f"min_{column}"), F.max(column).alias(f"max_{column}")
    )


def daily_counts(df: DataFrame, column: str = "rental_date") -> DataFrame:
    """Rows per calendar day, ascending, a NULL day last."""
    return (
        df.groupBy(F.to_date(F.col(column)).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("day").asc_nulls_last())
    )


def _is_blank(field: T.StructField) -> Column:
    if isinstance(field.dataType, T.StringType):
        return F.col(field.name).rlike(BLANK_PATTERN)
    return F.lit(False)


def column_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, NULLs and blank strings.

    One aggregation pass per table; the single result row is unpivoted.
    """
    parts = []
    for table_name, df in tables.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, field in enumerate(fields):
            aggs.append(F.count_if(F.col(field.name).isNull()).alias(f"n{i}"))
            aggs.append(F.count_if(_is_blank(field)).alias(f"b{i}"))
        entries = F.array(
            *[
                F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.col(f"n{i}").alias("nulls"),
                    F.col(f"b{i}").alias("blanks"),
                )
                for i, field in enumerate(fields)
            ]
        )
        parts.append(
            df.agg(*aggs)
            .select(F.lit(table_name).alias("table_name"), "rows", F.inline(entries))
            .select("table_name", "column_name", "rows", "nulls", "blanks")
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def key_skew_profile(
    df: DataFrame, columns: Sequence[str] = ("customer_id", "inventory_id"), top: int = 5
) -> DataFrame:
    """The ``top`` most frequent values of each key column and their share.

    Counts are a partial aggregation; the top values come from a per-task
    top-k merged on the driver side of the plan (no global sort), and the
    table's row count is a scalar subquery.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    parts = []
    for column in columns:
        counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        leaders = counts.orderBy(F.col("rows").desc(), F.col("value").asc()).limit(top)
        order = Window.orderBy(F.col("rows").desc(), F.col("value").asc())
        parts.append(
            leaders.select(
                F.lit(column).alias("column_name"),
                F.row_number().over(order).alias("rank"),
                F.col("value").cast("bigint").alias("value"),
                "rows",
                (F.col("rows") / total).alias("share"),
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def late_arrival_report(rental: DataFrame) -> DataFrame:
    """Per rental day: delivered rows, late rows and the greatest delay.

    A row's delay runs from the later of its rental and return stamps to its
    ``last_update``; it is late beyond 24 hours.
    """
    start = F.greatest(F.col("rental_date"), F.coalesce(F.col("return_date"), F.col("rental_date")))
    delay = F.timestamp_diff("MICROSECOND", start, F.col("last_update"))
    return (
        rental.select(F.to_date("rental_date").alias("day"), delay.alias("delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay") > LATE_AFTER_HOURS * MICROS_PER_HOUR).alias("late_rows"),
            (F.max("delay") / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
        )
    )


def orphan_keys(left: DataFrame, key: str, right: DataFrame, right_key: str, relation: str) -> DataFrame:
    """Rows of ``left`` whose non-NULL ``key`` matches no ``right_key``.

    Left rows are first counted per key (a partial aggregation, so a hot key
    becomes one row before any shuffle), then the per-key counts meet the
    distinct referenced keys in a left join and are summed.
    """
    per_key = left.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    referenced = (
        right.select(F.col(right_key).alias("_ref_key")).distinct().withColumn("_found", F.lit(True))
    )
    return (
        per_key.join(referenced, F.col("_key") == F.col("_ref_key"), "left")
        .agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("checked_rows"),
            F.coalesce(
                F.sum(F.when(F.col("_key").isNotNull() & F.col("_found").isNull(), F.col("_rows"))),
                F.lit(0),
            )
            .cast("bigint")
            .alias("unmatched_rows"),
        )
        .select(F.lit(relation).alias("relation"), "checked_rows", "unmatched_rows")
    )


def orphan_key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan counts for every join of the rental extract."""
    rentals = current_rentals(tables["rental"])
    payments = unique_payments(tables["payment"])
    checks = [
        (rentals, "customer_id", tables["customer_account"], "customer_id", "rental.customer_id"),
        (tables["customer_account"], "address_id", tables["address"], "address_id", "customer_account.address_id"),
        (tables["address"], "city_id", tables["city"], "city_id", "address.city_id"),
        (rentals, "inventory_id", tables["inventory"], "inventory_id", "rental.inventory_id"),
        (tables["inventory"], "film_id", tables["film"], "film_id", "inventory.film_id"),
        (tables["film_category"], "category_id", tables["category"], "category_id", "film_category.category_id"),
        (payments, "rental_id", tables["rental"], "rental_id", "payment.rental_id"),
    ]
    parts = [orphan_keys(*check) for check in checks]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
