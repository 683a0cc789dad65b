"""Edge cases of the layer rules on small rows built here (made up for the
tests): legacy coercions, white space, window bounds, renames, rendering."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.functions import columns as C
from lakestrata.functions import predicates as P
from lakestrata.operators.contracts import TRANSACTION_INTAKE_CONTRACT, validate_contract
from lakestrata.operators.versions import latest_versions


def kept(df, predicate, column):
    return sorted(
        (r[0] for r in df.where(predicate).select(column).collect()),
        key=lambda v: (v is None, str(v)),
    )


def test_flags_agree(spark):
    rows = [(True, 1), (False, 0), (True, 0), (False, 1), (True, 2), (None, 1), (True, None)]
    df = spark.createDataFrame(rows, "activebool boolean, active int")
    got = df.where(P.flags_agree("activebool", "active")).collect()
    assert sorted((r.activebool, r.active) for r in got) == [(False, 0), (True, 1)]


def test_numeric_text_above(spark):
    values = ["91", "100", "91.5", "90", "90.5", "", "abc", None, "-100"]
    df = spark.createDataFrame([(v,) for v in values], "length string")
    assert kept(df, P.numeric_text_above("length", 90), "length") == ["100", "91", "91.5"]


def test_title_is_clean(spark):
    titles = [
        "a b c",
        "A" * 60,
        "ab",
        "A" * 61,
        "ACE-GOLDFINGER",
        "NO#1",
        "CAFÉ",
        "NO BREAK",
        None,
        "TAB\tAND\nLINE",
        "VT\x0bSPACE",
    ]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    assert kept(df, P.title_is_clean("title"), "title") == sorted(
        ["a b c", "A" * 60, "TAB\tAND\nLINE", "VT\x0bSPACE"], key=str
    )


def test_lookback_window_bounds(spark):
    stamps = [
        dt.datetime(2005, 5, 16, 0, 0, 0),
        dt.datetime(2005, 5, 15, 23, 59, 59),
        dt.datetime(2005, 8, 24, 0, 0, 0),
        dt.datetime(2005, 8, 24, 0, 0, 1),
        None,
    ]
    df = spark.createDataFrame([(s,) for s in stamps], "rental_date timestamp_ntz")
    predicate = P.in_lookback_window("rental_date", T.TimestampNTZType(), "2005-08-24", 100)
    got = [r[0] for r in df.where(predicate).orderBy("rental_date").collect()]
    assert got == [dt.datetime(2005, 5, 16), dt.datetime(2005, 8, 24)]


def test_rename_is_simultaneous(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, keep int")
    renamed = C.rename_by_dictionary(df, {"a": "b", "b": "c"})
    assert renamed.columns == ["b", "c", "keep"]
    assert renamed.first() == (1, 2, 3)


def test_blank_to_null_and_defaults(spark):
    df = spark.createDataFrame([("", " ", "x", 1), (None, "\t", "", 2)], "p string, q string, r string, n int")
    cleaned = C.fill_defaults(C.blank_to_null(df), {"p": "Not Applicable"})
    assert sorted(cleaned.collect(), key=lambda r: r.n) == [
        ("Not Applicable", " ", "x", 1),
        ("Not Applicable", "\t", None, 2),
    ]


def test_cast_all_to_string_rendering(spark):
    schema = "t timestamp_ntz, d date, b boolean, m decimal(5,2), a array<string>, s string"
    rows = [
        (dt.datetime(2005, 5, 24, 22, 53, 30), dt.date(2005, 5, 24), True, -1.5, ["x", "y"], " s "),
        (dt.datetime(2005, 5, 24, 22, 53, 30, 250000), None, False, 0, [], ""),
    ]
    rows = [(t, d, b, Decimal(str(m)), a, s) for t, d, b, m, a, s in rows]
    got = C.cast_all_to_string(spark.createDataFrame(rows, schema)).collect()
    assert [tuple(r) for r in got] == [
        ("2005-05-24 22:53:30", "2005-05-24", "true", "-1.50", "[x, y]", " s "),
        ("2005-05-24 22:53:30.25", None, "false", "0.00", "[]", ""),
    ]


def test_contract_violations(spark):
    dates = ["2025-01-02", "2025-01-01", "2024-12-31", "", "2025-1-3", "2025-02-30",
             " 2025-01-02", "05/01/2025", None, None, "2025-03-01", "2025-03-01"]
    df = spark.createDataFrame([(d, "t") for d in dates], "created_date string, transaction_id string")
    got = {(r.column_name, r.check_name): r.violations
           for r in validate_contract(df, TRANSACTION_INTAKE_CONTRACT).collect()}
    assert got == {
        ("created_date", "nullability"): 2,
        ("created_date", "format"): 5,
        ("created_date", "rule"): 2,
    }


def test_latest_versions_keeps_newest(spark):
    rows = [(1, 1, "old"), (1, 3, "new"), (1, 2, "mid"), (2, 5, "only"), (3, 4, "a"), (3, 4, "a")]
    df = spark.createDataFrame(rows, "k int, v int, payload string")
    got = sorted(tuple(r) for r in latest_versions(df, "k", "v").collect())
    assert got == [(1, 3, "new"), (2, 5, "only"), (3, 4, "a")]


def test_released_before_cutoff(spark):
    df = spark.createDataFrame([(2024,), (2025,), (None,), (2026,)], "release_year int")
    assert kept(df, P.released_before("release_year", 2025), "release_year") == [2024]


def test_exclude_value_is_case_sensitive(spark):
    df = spark.createDataFrame([("Horror",), ("horror",), (None,), ("Drama",)], "name string")
    assert kept(df, P.differs_from("name", "Horror"), "name") == ["Drama", "horror"]


def test_allowlist_is_exact(spark):
    cities = ["London", "london", "London ", "Saint‑Denis", "Saint-Denis", None, "Ourense (Orense)"]
    df = spark.createDataFrame([(c,) for c in cities], "city string")
    assert kept(df, P.one_of("city", P.GOLD_CITIES), "city") == sorted(
        ["London", "Saint-Denis", "Ourense (Orense)"]
    )


def test_payments_multiply_rentals(spark):
    from lakestrata.operators.joins import join_payments

    rentals = spark.createDataFrame([(1,), (2,)], "rental_id bigint")
    payments = spark.createDataFrame(
        [(10, 1, Decimal("1.00"), None), (11, 1, Decimal("2.00"), None), (12, None, Decimal("3.00"), None)],
        "payment_id bigint, rental_id bigint, amount decimal(5,2), payment_date timestamp_ntz",
    )
    got = sorted((r.rental_id, r.payment_id) for r in join_payments(rentals, payments).collect())
    assert got == [(1, 10), (1, 11), (2, None)]


def test_long_numbers_are_compared_exactly(spark):
    rows = {
        "10000000000000000000": True,
        "100000000000000000000": True,
        "1e25": True,
        "90.9999999999999999999": False,
        " 0091.5 ": True,
        "-91": False,
        "9": False,
        ".5": False,
        "": None,
        "12a": None,
    }
    df = spark.createDataFrame([(k,) for k in rows], "n string")
    assert {r.n: r.above for r in df.select("n", P.numeric_text_above("n", 90).alias("above")).collect()} == rows


def test_line_separators_make_a_title_unclean(spark):
    df = spark.createDataFrame([("A B\nC\n",), ("ABC ",), ("ABC\u0085",)], "title string")
    assert [r[0] for r in df.select(P.title_is_clean("title")).collect()] == [True, False, False]
