"""Reading the operational source tables.

Each source table is one Parquet dataset named after the table inside a
source folder (a local path or any Hadoop-compatible URI).  Readers stay lazy:
column pruning and filters reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RENTAL_TABLES = (
    "rental",
    "payment",
    "customer_account",
    "address",
    "city",
    "category",
    "film",
    "film_category",
    "inventory",
)


def table_path(source_dir: str, name: str) -> str:
    """The Parquet dataset of one source table in a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table as a lazy DataFrame."""
    return spark.read.parquet(table_path(source_dir, name))


def read_tables(
    spark: SparkSession, source_dir: str, names: tuple[str, ...] = RENTAL_TABLES
) -> dict[str, DataFrame]:
    """Several source tables by name."""
    return {name: read_table(spark, source_dir, name) for name in names}
