"""Lake writers and the stored layers: overwrite modes, CSV landing, file
listings, the medallion run through storage, reruns, empty windows, the
incremental merge and the quarantine."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakestrata.plans import medallion as M
from lakestrata.schemas import RENTAL
from lakestrata.sources import lake as L
from lakestrata.sources.tables import read_tables
from tests.conftest import spark_rows


def scratch() -> str:
    return tempfile.mkdtemp(prefix="layers-")


def same(a, b):
    assert sorted(spark_rows(a)) == sorted(spark_rows(b))


@pytest.fixture(scope="module")
def tables(spark, sf_dir):
    return read_tables(spark, sf_dir)


def test_static_and_dynamic_overwrite(spark, tables):
    path = scratch() + "/pay"
    pay = tables["payment"].withColumn("pay_day", F.to_date("payment_date"))
    L.write_lake(pay, path, ["pay_day"])
    july = pay.where(F.month("pay_day") == 7).where(F.col("amount") > 0)
    L.overwrite_partitions(july, path, ["pay_day"])
    july_days = july.select("pay_day").distinct()
    kept = pay.join(july_days, "pay_day", "left_anti").select(*pay.columns)
    same(L.read_lake(spark, path).select(*pay.columns), kept.unionByName(july))
    L.write_lake(july, path, ["pay_day"], mode="overwrite")
    same(L.read_lake(spark, path).select(*pay.columns), july)


def test_partitions_are_written_while_rows_arrive(spark):
    """A task doesn't hold and sort its rows first."""
    path = scratch() + "/parts"

    def run(batches):
        for _ in batches:
            for last in range(400):
                files = len(list(Path(path).rglob("part-*"))) if last == 399 else 0
                yield pa.RecordBatch.from_pydict({"part": [0, 1] * 5000, "n": [files] * 10000})

    L.write_lake(spark.range(1).coalesce(1).mapInArrow(run, "part long, n long"), path, ["part"])
    written = L.read_lake(spark, path)
    assert written.count() == 4_000_000
    assert written.agg(F.max("n")).first()[0] == 2


def test_writing_tasks_take_bounded_shares_of_a_shuffle(spark):
    """Large inputs get more tasks, not tasks that spill; the session's own
    settings are as before afterwards."""
    path = scratch() + "/shares"
    keys = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.maxConcurrentOutputFileWriters")
    before = [spark.conf.get(key, None) for key in keys]
    rows = spark.range(4_000_000).select("id", F.rand(1).alias("a"), F.rand(2).alias("b"), F.rand(3).alias("c"))
    L.write_lake(rows.repartition("id"), path, options={"compression": "none"})
    files = list(Path(path).glob("part-*"))
    assert len(files) == 8 and sum(f.stat().st_size for f in files) > 5 * L.TASK_BYTES
    assert [spark.conf.get(key, None) for key in keys] == before


def test_land_csv(spark, tables):
    root = scratch()
    fmt = "yyyy-MM-dd HH:mm:ss"
    tables["rental"].write.options(header="true", timestampNTZFormat=fmt).csv(f"{root}/csv")
    landed = L.land_csv(spark, f"{root}/csv", f"{root}/new/folder", RENTAL)
    same(landed, tables["rental"])


def test_empty_window(spark, tables):
    paths = M.LayerPaths.under(scratch())
    gold = M.run_medallion(spark, tables, paths, as_of=dt.date(1990, 1, 1), lookback_days=10)
    assert gold.count() == 0
    assert M.read_layer(spark, paths.bronze, M.BRONZE).count() == 0
