"""Layers kept current by deliveries, erasure, and files merged in place, each
also with the driver stopped midway."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from lakestrata.operators.versions import current_rentals
from lakestrata.plans import medallion as M
from lakestrata.schemas import GOLD
from lakestrata.sources import lake as L
from lakestrata.sources.tables import read_tables
from lakestrata.streaming.upsert import rental_state_table
from tests.conftest import spark_rows


class Stop(Exception):
    """Stands for the end of the driver."""


def scratch() -> str:
    return tempfile.mkdtemp(prefix="refresh-")


def database() -> M.DatabaseTarget:
    return M.DatabaseTarget(url=f"jdbc:derby:memory:r{uuid.uuid4().hex[:8]};create=true")


def same(a, b):
    assert sorted(spark_rows(a)) == sorted(spark_rows(b))


@pytest.fixture(scope="module")
def tables(spark, sf_dir):
    """The source tables with the rentals of a few weeks only."""
    tables = read_tables(spark, sf_dir)
    tables["rental"] = tables["rental"].where("rental_date BETWEEN '2005-07-25' AND '2005-08-03'").cache()
    tables["payment"] = tables["payment"].join(tables["rental"].select("rental_id"), "rental_id", "left_semi").cache()
    return tables


def test_files_are_merged_in_place(spark, tables, monkeypatch):
    path = f"{scratch()}/rentals"
    rows = tables["rental"].unionByName(tables["rental"].limit(7)).withColumn("rental_day", F.to_date("rental_date"))
    rows = rows.withColumn("rental_day", F.when(F.col("staff_id") == 1, F.col("rental_day"))).cache()
    L.write_lake(rows.repartition(5), path, ["rental_day"])
    with monkeypatch.context() as patch:
        patch.setattr(L, "overwrite_partitions", lambda *_, **__: (_ for _ in ()).throw(Stop()))
        with pytest.raises(Stop):
            L.compact_files(spark, path, "rental_day", rows.schema)
    # the stop may also leave a day without its files; another task's rows stand for that
    L.overwrite_partitions(rows.where("rental_day = '2005-08-01'").limit(1), path, ["rental_day"])
    monkeypatch.setattr(L, "_RECORDS_PER_SHARE", 20)
    found = L.compact_files(spark, path, "rental_day", rows.schema).collect()
    same(L.read_lake(spark, path, schema=rows.schema), rows)
    counts = {r.rental_day: r["count"] for r in rows.groupBy("rental_day").count().collect()}
    assert {r.rental_day: r.records for r in found} == counts and None in counts
    assert all(1 <= r.files_after <= -(-r.records // 20) for r in found)
    again = L.compact_files(spark, path, "rental_day", rows.schema).collect()
    assert [r.files_before for r in again] == [r.files_after for r in again]


def test_an_upsert_stopped_between_buckets_loses_no_row(spark, tables, monkeypatch):
    table = rental_state_table(spark, f"{scratch()}/state")
    table.create_if_absent()
    older = tables["rental"].where("rental_id % 2 = 0")
    table.upsert(older)
    overwrite = L.overwrite_partitions
    with monkeypatch.context() as patch:

        def emptied(df, path, *args, **settings):
            """The old buckets are gone and the new ones not in place."""
            overwrite(df.limit(1), path, *args, **{**settings, "options": {"partitionOverwriteMode": "static"}})
            raise Stop

        patch.setattr(L, "overwrite_partitions", emptied)
        with pytest.raises(Stop):
            table.upsert(tables["rental"])
    same(table.read(), current_rentals(tables["rental"]))


def test_a_batch_without_news_leaves_the_stored_files_in_place(spark, tables):
    table = rental_state_table(spark, f"{scratch()}/state")
    table.create_if_absent()
    files = lambda: set(L.read_lake(spark, table.path, schema=table.stored_schema).inputFiles())
    rental = tables["rental"]
    table.upsert(rental)
    before = files()
    table.upsert(rental)
    table.upsert(rental.withColumn("last_update", F.col("last_update") - F.expr("INTERVAL 1 DAY")))
    assert files() == before
    same(table.read(), current_rentals(rental))
    assert spark.read.schema(table.stored_schema).parquet(f"{table.path}.staged").isEmpty()
    newer = rental.limit(1).withColumn("last_update", F.lit("2030-01-01").cast("timestamp_ntz"))
    table.upsert(newer)
    same(table.read(), current_rentals(rental.unionByName(newer)))


def test_an_upsert_keeps_rows_without_a_key_or_version(spark, tables):
    table = rental_state_table(spark, f"{scratch()}/state")
    table.create_if_absent()
    some = tables["rental"].where("rental_id < 4")
    odd = some.limit(1).withColumn("rental_id", F.lit(None).cast("long")).unionByName(
        some.withColumn("last_update", F.lit(None).cast("timestamp_ntz")).withColumn("rental_id", F.col("rental_id") + 10**9)
    )
    for _ in range(2):
        table.upsert(some.unionByName(odd))
        same(table.read(), current_rentals(some.unionByName(odd)))
