"""Caller-supplied logic: SQL expressions, predicates and DataFrame functions.

These are the extension points of the toolkit: analysts pass SQL text or a
Python function of a DataFrame, and the work still runs as a Spark plan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows and the text ``Row Count: n``."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "message", F.concat(F.lit("Row Count: "), F.col("row_count").cast("string"))
    )


def aggregate_expression(df: DataFrame, expression: str | Sequence[str]) -> DataFrame:
    """Evaluate SQL select-list text over the whole table.

    ``expression`` is a select list such as ``"sum(amount) AS total, count(*)
    AS n"`` (or a sequence of single expressions); aggregates give one row.
    The caller's text is SQL by design; it becomes the select list of a
    query over the DataFrame, which is bound as a table reference.
    """
    if not isinstance(expression, str):
        return df.selectExpr(*expression)
    select_list = expression.replace("{", "{{").replace("}", "}}")
    return df.sparkSession.sql(f"SELECT {select_list} FROM {{table}}", table=df)


def filter_expression(df: DataFrame, predicate: str) -> DataFrame:
    """Rows for which the SQL predicate is true (NULL counts as false)."""
    return df.where(F.expr(predicate))


def apply_transform(df: DataFrame, function: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a caller-supplied DataFrame-to-DataFrame function."""
    return df.transform(function)


def add_column_expression(df: DataFrame, column_name: str, expression: str) -> DataFrame:
    """Add (or replace) a column computed from SQL expression text."""
    return df.withColumn(column_name, F.expr(expression))
