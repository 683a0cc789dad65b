"""Every job runs over empty source tables (same schemas, no rows) and
returns its columns without raising."""

from __future__ import annotations

import inspect
import tempfile

import pytest

from lakestrata.plans import jobs
from tests.conftest import SOURCE_TABLES

JOBS = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn)
    and fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    and name not in ("default_database", "gold_view")
)


@pytest.fixture(scope="module")
def empty_dir(spark, sf_dir):
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for name in SOURCE_TABLES:
        spark.read.parquet(f"{sf_dir}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty_dir, name):
    df = getattr(jobs, name)(spark, empty_dir)
    rows = df.collect()
    assert df.columns
    if name in ("row_count", "date_range_profile", "payment_totals"):
        assert len(rows) == 1
