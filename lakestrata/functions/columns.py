"""Whole-row column rewrites used between the layers.

Each takes and returns a DataFrame and compiles to a single projection.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.functions.predicates import as_date

NOT_APPLICABLE = "Not Applicable"
ADDRESS_DEFAULTS = {"postal_code": NOT_APPLICABLE, "address2": NOT_APPLICABLE}


def cast_all_to_string(df: DataFrame) -> DataFrame:
    """Render every column with Spark's string cast; NULL stays NULL."""
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def stamp_report_date(
    df: DataFrame, as_of: dt.date | str, column: str = "report_date"
) -> DataFrame:
    """Add the run's as-of date as a constant ``yyyy-MM-dd`` text column."""
    return df.withColumn(column, F.lit(as_date(as_of).isoformat()))


def derive_partition_date(
    df: DataFrame, source: str = "rental_date", name: str = "partition_date"
) -> DataFrame:
    """Add the calendar day of a timestamp column."""
    return df.withColumn(name, F.to_date(F.col(source)))


def blank_to_null(df: DataFrame) -> DataFrame:
    """Turn exactly-empty strings into NULL in every string column.

    A single space, tabs and other text stay as they are.
    """
    string_columns = {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    }
    return df.select(
        [
            F.nullif(F.col(c), F.lit("")).alias(c) if c in string_columns else F.col(c)
            for c in df.columns
        ]
    )


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, str] = ADDRESS_DEFAULTS
) -> DataFrame:
    """Replace NULL in the named columns with their default values."""
    return df.select(
        [
            F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
            for c in df.columns
        ]
    )


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns; the others keep their order."""
    return df.drop(*names)


def rename_by_dictionary(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all columns at once; unmapped names and the order are kept.

    Renames are simultaneous (``a->b, b->c`` gives ``b, c``), never chained.
    """
    return df.toDF(*[mapping.get(c, c) for c in df.columns])
