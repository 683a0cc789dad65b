"""Peaks, similar films, forecasts and snapshot expiry on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakestrata.plans import demand as D
from lakestrata.sources.tables import read_table
from tests.conftest import data_root, spark_rows


def test_accounts_with_many_films_are_split(spark, sf_dir, monkeypatch):
    tables = [read_table(spark, sf_dir, t) for t in ("rental", "inventory", "film")]
    whole = sorted(spark_rows(D.films_rented_together(*tables)))
    monkeypatch.setattr(D, "FILMS_PER_PART", 3)
    assert sorted(spark_rows(D.films_rented_together(*tables))) == whole


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_forecast_beats_the_weekly_repeat_and_ignores_later_rows(spark, size):
    rental, inventory = (read_table(spark, str(data_root() / size), t) for t in ("rental", "inventory"))
    found = {(r.store_id, r.day): r for r in D.store_demand_forecast(rental, inventory).collect()}
    stores = [r.store_id for r in inventory.select("store_id").distinct().collect()]
    as_of = dt.date(2005, 8, 14)
    assert {*found} == {(s, as_of + dt.timedelta(days=i)) for s in stores for i in range(1, 15)}
    daily = {(r.store_id, r.day): r["count"] for r in D._by_copy(rental, inventory).groupBy("store_id", F.to_date("rental_date").alias("day")).count().collect()}
    missed = repeated = 0
    for (store, day), row in found.items():
        assert row.rentals == daily.get((store, day), 0) and row.forecast >= 0
        same_weekday = as_of - dt.timedelta(days=(as_of - day).days % 7)
        missed += abs(row.forecast - row.rentals)
        repeated += abs(daily.get((store, same_weekday), 0) - row.rentals)
    assert missed <= repeated
    earlier = D.store_demand_forecast(rental.where("rental_date < '2005-08-15'"), inventory).collect()
    assert {(r.store_id, r.day): r.forecast for r in earlier} == {k: r.forecast for k, r in found.items()}
