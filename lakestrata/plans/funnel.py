"""Row counts left after each join and filter step of one medallion run."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.functions.predicates import in_lookback_window
from lakestrata.plans.medallion import (
    DEFAULT_AS_OF,
    DEFAULT_LOOKBACK_DAYS,
    default_cutoff_year,
    extract_frame,
    gold_filters,
    silver_checks,
)

STEP_NAMES = ("joined", "window", "flags", "released", "title", "length", "category", "city")


def layer_filter_funnel(
    tables: Mapping[str, DataFrame],
    as_of: dt.date | str = DEFAULT_AS_OF,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    cutoff_year: int | None = None,
) -> DataFrame:
    """One row per step with the rows remaining after it, steps cumulative.

    The joined extract (no window) is scanned once and every count comes from
    one aggregation.  Each step applies the layer's own predicate; gold's
    rules see the text silver renders, so those three columns are cast first.
    """
    year = default_cutoff_year() if cutoff_year is None else cutoff_year
    joined = extract_frame(tables, as_of, lookback_days=None)
    date_type = joined.schema["rental_date"].dataType
    frame = joined.withColumns(
        {c: F.col(c).cast("string") for c in ("length", "category_name", "city")}
    )
    rules = [in_lookback_window("rental_date", date_type, as_of, lookback_days)]
    rules += [passes for _, passes in silver_checks(year)]
    rules += [passes for _, passes in gold_filters()]
    cumulative, current = [], F.lit(True)
    for rule in rules:
        current = current & F.coalesce(rule, F.lit(False))
        cumulative.append(current)
    counts = frame.agg(
        F.count(F.lit(1)).alias("s0"),
        *[F.count_if(cond).alias(f"s{i + 1}") for i, cond in enumerate(cumulative)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("step_no"),
                F.lit(name).alias("step"),
                F.col(f"s{i}").alias("rows"),
            )
            for i, name in enumerate(STEP_NAMES)
        ]
    )
    return counts.select(F.inline(entries))
