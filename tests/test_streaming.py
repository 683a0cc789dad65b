"""Streaming jobs over a feed split into several files: results equal the
batch answers, and a restart (including a replayed batch whose commit was
lost) neither loses nor repeats anything."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakestrata.operators.versions import current_rentals
from lakestrata.sources.tables import read_table
from lakestrata.streaming.landing import land_rental_stream, read_landed
from lakestrata.streaming.upsert import rental_state_table, upsert_rental_stream
from tests.conftest import spark_rows


def split_feed(df, column, folder: str, parts: int) -> list[str]:
    """Write the feed as ``parts`` files in ``column`` order; returns their
    staging folders (moved into the feed folder one by one by the test)."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(column)))
    folders = []
    for i in range(1, parts + 1):
        target = f"{folder}/stage_{i}"
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(target)
        folders.append(target)
    return folders


def deliver(stage: str, feed: str) -> None:
    os.makedirs(feed, exist_ok=True)
    for name in os.listdir(stage):
        if name.endswith(".parquet"):
            os.link(f"{stage}/{name}", f"{feed}/{Path(stage).name}-{name}")


def drop_last_commit(checkpoint: str) -> None:
    commits = Path(checkpoint) / "commits"
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    checksum = commits / f".{last.name}.crc"
    if checksum.exists():
        checksum.unlink()


def rows(df):
    return sorted(spark_rows(df))


@pytest.fixture(scope="module")
def rental(spark, sf_dir):
    return read_table(spark, sf_dir, "rental")


@pytest.fixture(scope="module")
def payment(spark, sf_dir):
    return read_table(spark, sf_dir, "payment")


def test_rental_landing_restart(spark, rental):
    root = tempfile.mkdtemp(prefix="stream-land-")
    stages = split_feed(rental, "last_update", root, 3)
    feed, target, ckpt = f"{root}/feed", f"{root}/landed", f"{root}/ckpt"
    for stage in stages[:2]:
        deliver(stage, feed)
    land_rental_stream(spark, feed, target, ckpt, max_files_per_trigger=1)
    drop_last_commit(ckpt)
    deliver(stages[2], feed)
    land_rental_stream(spark, feed, target, ckpt, max_files_per_trigger=1)
    expected = rental.distinct().withColumn("partition_date", F.to_date("rental_date"))
    assert rows(read_landed(spark, target)) == rows(expected)


def test_version_upsert_restart(spark, rental):
    root = tempfile.mkdtemp(prefix="stream-upsert-")
    stages = split_feed(rental, "last_update", root, 3)
    feed, target, ckpt = f"{root}/feed", f"{root}/table", f"{root}/ckpt"
    deliver(stages[2], feed)
    upsert_rental_stream(spark, feed, target, ckpt, max_files_per_trigger=1)
    deliver(stages[0], feed)
    upsert_rental_stream(spark, feed, target, ckpt, max_files_per_trigger=1)
    drop_last_commit(ckpt)
    deliver(stages[1], feed)
    upsert_rental_stream(spark, feed, target, ckpt, max_files_per_trigger=1)
    got = rental_state_table(spark, target).read()
    assert rows(got) == rows(current_rentals(rental))
