"""Catalog tables in the session catalog: publish, append by name, rename
(partitioned too), properties, column renames and the inventory."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakestrata.sources import catalog as CT
from lakestrata.sources.tables import read_table
from tests.conftest import spark_rows

NEW = {"first_name": "firstname", "last_name": "lastname"}


@pytest.fixture(scope="module")
def accounts(spark, sf_dir):
    return read_table(spark, sf_dir, "customer_account")


def same(a, b):
    assert a.columns == b.columns
    assert sorted(spark_rows(a)) == sorted(spark_rows(b))


def halves(accounts):
    return accounts.where(F.col("store_id") == 1), accounts.where(F.col("store_id") != 1)


def test_create_or_replace_replaces_schema(spark, accounts):
    CT.create_or_replace_table(accounts.select("customer_id"), "cat_t.copy")
    got = CT.create_or_replace_table(accounts, "cat_t.copy")
    same(got, accounts)
    same(CT.read_catalog_table_sql(spark, "cat_t.copy", accounts.columns), accounts)


def test_append_by_name(spark, accounts):
    first, rest = halves(accounts)
    CT.create_or_replace_table(first, "cat_t.appended", partition_by=["store_id"])
    CT.append_table(rest.select(*reversed(rest.columns)), "cat_t.appended")
    same(CT.read_catalog_table(spark, "cat_t.appended", accounts.columns), accounts)


def test_rename_partitioned(spark, accounts):
    spark.sql("DROP TABLE IF EXISTS cat_t.renamed")
    CT.create_or_replace_table(accounts, "cat_t.to_rename", partition_by=["store_id"])
    CT.rename_table(spark, "cat_t.to_rename", "cat_t.renamed")
    assert not CT.table_exists(spark, "cat_t.to_rename")
    same(CT.read_catalog_table(spark, "cat_t.renamed", accounts.columns), accounts)


def test_properties(spark, accounts):
    CT.create_or_replace_table(accounts, "cat_t.props")
    CT.set_table_properties(spark, "cat_t.props", {"comment": "rental accounts", "owner": "etl"})
    got = {r.property_key: r.property_value for r in CT.table_properties(spark, "cat_t.props").collect()}
    assert got["comment"] == "rental accounts" and got["owner"] == "etl"
    assert spark.catalog.getTable("cat_t.props").description == "rental accounts"


def test_column_rename_keeps_properties(spark, accounts):
    CT.create_or_replace_table(accounts, "cat_t.kept")
    CT.set_table_properties(spark, "cat_t.kept", {"comment": "accounts", "owner": "etl", "source": "rentals"})
    before = spark_rows(CT.table_properties(spark, "cat_t.kept"))
    CT.rename_table_columns(spark, "cat_t.kept", NEW)
    assert sorted(spark_rows(CT.table_properties(spark, "cat_t.kept"))) == sorted(before)


def test_failed_write_keeps_the_table(spark, accounts):
    CT.create_or_replace_table(accounts, "cat_t.safe")
    broken = accounts.withColumn("email", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        CT.create_or_replace_table(broken, "cat_t.safe")
    same(CT.read_catalog_table(spark, "cat_t.safe", accounts.columns), accounts)


def test_lifecycle_keeps_every_row(spark, accounts):
    first, rest = halves(accounts)
    got = CT.table_lifecycle(spark, first, rest, "cat_t.people", "cat_t.people_v2", "accounts", NEW)
    expected = accounts.toDF(*[NEW.get(c, c) for c in accounts.columns])
    same(got.select(*expected.columns), expected)
    assert not CT.table_exists(spark, "cat_t.people")
    assert spark.catalog.getTable("cat_t.people_v2").description == "accounts"


def test_inventory_lists_tables_not_views(spark, accounts):
    spark.sql("DROP NAMESPACE IF EXISTS cat_inv CASCADE")
    CT.create_or_replace_table(accounts, "cat_inv.a")
    CT.create_or_replace_table(accounts, "cat_inv.b")
    accounts.createOrReplaceTempView("not_a_table")
    rows = {tuple(r) for r in CT.catalog_inventory(spark, ["cat_inv"]).collect()}
    catalog = spark.catalog.currentCatalog()
    assert rows == {(catalog, "cat_inv", "a", False), (catalog, "cat_inv", "b", False)}
