"""Physical plans: filters and projections reach the Parquet scans, stored
layers prune partitions, and the rental dedup needs a single exchange."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakestrata.operators import joins as J
from lakestrata.operators.versions import latest_versions_where, unique_payments_of
from lakestrata.plans import jobs
from lakestrata.plans import medallion as M
from lakestrata.sources.lake import read_lake, write_lake
from lakestrata.sources.tables import read_tables


def plan_of(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_window_filter_is_pushed(spark, sf_dir):
    plan = plan_of(jobs.rentals_in_lookback_window(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(rental_date), GreaterThanOrEqual(rental_date" in plan


def test_template_filter_is_pushed(spark, sf_dir):
    plan = plan_of(jobs.payments_of_june(spark, sf_dir))
    assert "GreaterThanOrEqual(payment_date" in plan and "LessThanOrEqual(payment_date" in plan


def test_projection_is_pruned(spark, sf_dir):
    plan = plan_of(jobs.daily_revenue(spark, sf_dir))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "customer_id" not in schema and "staff_id" not in schema


def test_layer_read_prunes_days(spark, sf_dir):
    path = tempfile.mkdtemp(prefix="plans-") + "/bronze"
    bronze = M.bronze_frame(read_tables(spark, sf_dir))
    write_lake(bronze, path, ["partition_date"], rebalance=True)
    one_day = read_lake(spark, path, schema=M.BRONZE).where(
        F.col("partition_date") == F.lit("2005-07-01").cast("date")
    )
    plan = plan_of(one_day)
    assert "PartitionFilters: [isnotnull(partition_date" in plan


def test_current_rentals_use_partial_limit(spark, sf_dir):
    plan = plan_of(jobs.daily_counts(spark, sf_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_payments_are_limited_to_the_window_before_they_are_shuffled(spark, sf_dir):
    lines = plan_of(M.extract_frame(read_tables(spark, sf_dir)), "simple").splitlines()
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    scan = next(i for i, line in enumerate(lines) if "FileScan parquet" in line and "payment_id" in line)
    above, level = [], depth(lines[scan])
    for line in reversed(lines[:scan]):
        if depth(line) < level:
            above.append(line)
            level = depth(line)
    semi = next(i for i, line in enumerate(above) if "LeftSemi" in line)
    assert not any("Exchange" in line for line in above[:semi]) and any("Exchange" in line for line in above[semi:])


def test_current_rows_of_a_window_take_one_shuffle_and_one_sort(spark):
    rows = [(1, 1, "in"), (1, 2, "out"), (2, 1, "out"), (2, 3, "in"), (2, 3, "in"), (3, 1, "in"), (None, 1, "in"), (4, None, "in"), (5, 1, None)]
    df = spark.createDataFrame(rows, "k int, v int, place string")
    found = latest_versions_where(df, "k", "v", F.col("place") == "in")
    plan = plan_of(found, "simple")
    assert plan.count("Exchange") == plan.count("Sort ") == 1 and "Join" not in plan and "HashAggregate" not in plan
    assert sorted(map(tuple, found.collect())) == [(2, 3, "in"), (3, 1, "in")]


def test_current_rows_of_a_window_are_read_once(spark, sf_dir):
    rental = read_tables(spark, sf_dir)["rental"]
    found = latest_versions_where(rental, "rental_id", "last_update", F.col("rental_date") >= F.lit("2005-07-01").cast("date"))
    assert plan_of(found, "simple").count("FileScan") == 1
    assert found.columns == rental.columns


def test_unique_payments_keep_no_table_in_memory(spark):
    payments = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (None, 7), (None, 7), (3, 8), (4, None)], "payment_id int, rental_id int")
    found = unique_payments_of(payments, spark.createDataFrame([(7,), (7,), (None,)], "rental_id int"))
    assert sorted((r.payment_id or 0, r.rental_id) for r in found.collect()) == [(0, 7), (1, 7), (2, 7)]
    assert "HashAggregate" not in plan_of(found, "simple")


def test_hot_account_is_split_without_broadcast(spark):
    """With broadcasts off, the shuffle join on the account key meets the
    hot account (a tenth of all rentals) and adaptive execution splits it."""
    from tests.conftest import data_root

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.shuffle.partitions": "32",
    }
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        df = M.extract_frame(read_tables(spark, str(data_root() / "sf0.1")))
        df.collect()
        plan = plan_of(df, "simple")
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert "isFinalPlan=true" in plan
    assert "SortMergeJoin(skew=true) [customer_id" in plan


@pytest.mark.parametrize("held", [1 << 20, 0])
def test_film_texts_are_shuffled_only_if_tasks_cannot_hold_them(spark, monkeypatch, held):
    monkeypatch.setattr(J, "HELD_FILM_BYTES", held)
    names = [f.name for f in M.BRONZE]
    own = names[names.index("title") : names.index("partition_date")]
    film = spark.createDataFrame(
        [(7, *[{"title": "A", "description": "long"}.get(c) for c in own])],
        StructType([M.BRONZE["film_id"], *[M.BRONZE[c] for c in own]]),
    )
    fields = StructType([f for f in M.BRONZE if f.name not in own])
    day = dt.date(2005, 7, 1)
    rows = [tuple({"rental_id": i, "film_id": f, "partition_date": day}.get(c) for c in fields.names) for i, f in enumerate((7, 7, 8, None))]
    bronze = J.bronze_by_day(spark.createDataFrame(rows, fields), film)
    (dealt,) = re.findall(r"Exchange\nInput \[\d+\]: (.*)\nArguments: .*REBALANCE", plan_of(bronze))
    assert ("description" in dealt) == (held == 0)
    assert bronze.columns == names
    found = {(r.rental_id, r.film_id, r.description, r.partition_date) for r in bronze.collect()}
    assert found == {(0, 7, "long", day), (1, 7, "long", day), (2, 8, None, day), (3, None, None, day)}
