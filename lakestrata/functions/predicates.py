"""Row predicates used by the layer rules.

Every predicate uses SQL three-valued logic: a NULL operand yields NULL and
the row is dropped by ``where``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cities the gold view keeps, matched exactly (case, spaces and look-alike
# characters count).
GOLD_CITIES = (
    "Aurora",
    "London",
    "Saint-Denis",
    "Cape Coral",
    "Molodetno",
    "Tanza",
    "Changzhou",
    "Ourense (Orense)",
)

# Titles must be 3 to 60 ASCII letters or digits once white space is removed.
TITLE_PATTERN = r"^[a-zA-Z0-9]{3,60}\z"

# Java's \s: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"\s+"


def as_date(value: dt.date | str) -> dt.date:
    """Accept a date or an ISO ``yyyy-MM-dd`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def midnight_literal(day: dt.date, data_type: T.DataType) -> Column:
    """Midnight of ``day`` as a literal of the column's own type.

    Building the literal in the column's type keeps the comparison free of
    casts on the column, so Parquet and JDBC scans receive it as a pushed
    filter, and keeps zone-free timestamps independent of the session zone.
    """
    text = day.isoformat()
    if isinstance(data_type, T.DateType):
        return F.lit(text).cast("date")
    if isinstance(data_type, T.TimestampNTZType):
        return F.lit(f"{text} 00:00:00").cast("timestamp_ntz")
    return F.lit(f"{text} 00:00:00").cast("timestamp")


def window_bounds(as_of: dt.date | str, lookback_days: int) -> tuple[dt.date, dt.date]:
    """First and last day of the lookback window ending at ``as_of``."""
    end = as_date(as_of)
    return end - dt.timedelta(days=lookback_days), end


def in_lookback_window(
    column: str, data_type: T.DataType, as_of: dt.date | str, lookback_days: int = 100
) -> Column:
    """``column`` between midnight of ``as_of - lookback_days`` and midnight of
    ``as_of``, both inclusive; later times on the last day fall out."""
    start, end = window_bounds(as_of, lookback_days)
    return F.col(column).between(
        midnight_literal(start, data_type), midnight_literal(end, data_type)
    )


def flags_agree(bool_column: str, int_column: str) -> Column:
    """The boolean flag, read as 1 or 0, equals the integer status.

    Casting the boolean (not the integer) keeps a status of 2 from matching.
    """
    return F.col(bool_column).cast("int") == F.col(int_column)


def released_before(column: str, cutoff_year: int) -> Column:
    """Release year strictly before the cutoff; NULL drops."""
    return F.col(column) < F.lit(cutoff_year)


def title_is_clean(column: str) -> Column:
    """White space removed, the title is 3 to 60 ASCII letters or digits."""
    return F.regexp_replace(F.col(column), WHITE_SPACE, "").rlike(TITLE_PATTERN)


def numeric_text_above(column: str, threshold: int) -> Column:
    """Text read as a decimal number, truncated toward zero, exceeds
    ``threshold`` (0 or more); text that is not a number gives NULL, never an
    error.  Numbers may have any length: their digits are compared as text."""
    if threshold < 0:
        raise ValueError("threshold must not be negative")
    text = F.regexp_replace(F.col(column), r"^\s+|\s+\z", "")
    digits = F.regexp_extract(text, r"^\+?0*(\d*)", 1)
    limit = str(threshold)
    above = (F.length(digits) > len(limit)) | ((F.length(digits) == len(limit)) & (digits > limit))
    return (
        F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)\z"), ~text.startswith("-") & above)
        .when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)[eE][+-]?\d+\z"), text.try_cast("double") >= threshold + 1)
    )


def differs_from(column: str, value: str) -> Column:
    """The value differs from ``value``, case-sensitively; NULL drops."""
    return F.col(column) != F.lit(value)


def one_of(column: str, values: tuple[str, ...] | list[str]) -> Column:
    """The value is exactly one of ``values``; NULL drops."""
    return F.col(column).isin(list(values))
