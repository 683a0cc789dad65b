"""Approximate answers checked against exact brute-force answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakestrata.operators import sketches as K
from lakestrata.operators.versions import current_rentals
from lakestrata.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def rentals(spark, request):
    return current_rentals(read_table(spark, str(data_root() / request.param), "rental"))


def test_distinct_per_day(rentals):
    exact = {
        r.day: r.n
        for r in rentals.groupBy(F.to_date("rental_date").alias("day"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    approx = {r.day: r.distinct_customers for r in K.approx_distinct_per_day(rentals).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        if n < 100:
            assert approx[day] == n
        else:
            assert abs(approx[day] - n) <= 0.05 * n


def test_duration_quantiles(rentals):
    got = {r.staff_id: r for r in K.approx_duration_quantiles(rentals).collect()}
    hours = (
        F.timestamp_diff("MICROSECOND", "rental_date", "return_date") / F.lit(3.6e9)
    )
    returned = rentals.where(F.col("return_date") >= F.col("rental_date"))
    for staff, row in got.items():
        values = sorted(
            r[0] for r in returned.where(F.col("staff_id") == staff).select(hours).collect()
        )
        n = len(values)
        for q, value in ((0.5, row.p50_hours), (0.9, row.p90_hours), (0.99, row.p99_hours)):
            ranks = [i for i, v in enumerate(values, start=1) if v == value]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters(rentals):
    n = rentals.count()
    exact = {r.customer_id: r[1] for r in rentals.groupBy("customer_id").count().collect()}
    got = {r.customer_id: r.est_rentals for r in K.approx_heavy_hitters(rentals).collect()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
        if count < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * n
