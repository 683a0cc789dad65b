"""Differences between two versions of a stored layer, per partition.

Used to check what a new run changes before it replaces the published
layer: rows are compared as multisets on every column except the ones
that only label a run (such as the report date), with NULLs equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_diff(
    before: DataFrame,
    after: DataFrame,
    partition: str,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Per value of ``partition``: rows before and after, rows added (in
    ``after`` but not ``before``, repeats counted) and rows removed.

    Both sides are read once: equal rows meet in one group, NULLs included,
    and the groups are summed per partition.
    """
    columns = [c for c in after.columns if c not in ignore]
    sides = before.select(*columns, F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionByName(
        after.select(*columns, F.lit(0).alias("_before"), F.lit(1).alias("_after"))
    )
    rows = sides.groupBy(*columns).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    more = F.col("_after") - F.col("_before")
    return rows.groupBy(F.col(partition).alias("partition_date")).agg(
        F.sum("_before").alias("rows_before"),
        F.sum("_after").alias("rows_after"),
        F.sum(F.greatest(more, F.lit(0))).alias("added"),
        F.sum(F.greatest(-more, F.lit(0))).alias("removed"),
    )
