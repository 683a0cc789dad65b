"""Catalog tables: publish, append, read, rename, set properties, rename
columns and list what a catalog holds.

Tables are created as external tables whose files live under a location the
caller chooses (by default a fresh folder under the session's storage root),
so the data never lands in a machine-local warehouse folder and renaming a
table never moves its files.  Every operation here is a catalog command or
an ordinary DataFrame write; reads stay lazy and go through Catalyst.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.functions.columns import rename_by_dictionary
from lakestrata.session import run_path

# Keys the session catalog reserves for itself (it would drop them silently);
# they are kept under this prefix and read back under their own name.
RESERVED_PROPERTIES = ("owner", "provider", "location")
RESERVED_PREFIX = "lakestrata.property."

INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("catalog", T.StringType()),
        T.StructField("namespace", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)


def _namespace_of(table: str) -> str | None:
    parts = table.split(".")
    return ".".join(parts[:-1]) or None


def _quote(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _literal(text: str) -> str:
    """A SQL string literal (property lists take no parameter markers)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_location(spark: SparkSession, table: str) -> str:
    """A fresh folder for a table's files under the storage root."""
    return run_path(spark, "warehouse", *table.split("."))


def create_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the namespace unless it exists."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)}")


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """The table's partition columns, in order."""
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def _staged(df: DataFrame, table: str, partition_by: Sequence[str] | None, location: str | None) -> str:
    """Write ``df`` as a table beside ``table``, which stays as it is, and
    return its name."""
    spark = df.sparkSession
    staging = f"{table}__staging"
    spark.sql(f"DROP TABLE IF EXISTS {_quote(staging)}")
    writer = df.write.mode("overwrite").format("parquet").option(
        "path", location or table_location(spark, table)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(staging)
    return staging


def create_or_replace_table(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] | None = None,
    location: str | None = None,
) -> DataFrame:
    """Create the namespace if absent and publish ``df`` as ``table``,
    replacing any earlier data and schema once all rows are written.  Returns
    the table read back."""
    spark = df.sparkSession
    namespace = _namespace_of(table)
    if namespace:
        create_namespace(spark, namespace)
    staging = _staged(df, table, partition_by, location)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")
    rename_table(spark, staging, table)
    return read_catalog_table(spark, table, df.columns)


def append_table(df: DataFrame, table: str) -> None:
    """Append rows, matching columns by name (their order may differ)."""
    spark = df.sparkSession
    target = spark.table(table).columns
    missing = sorted(set(target) - set(df.columns))
    extra = sorted(set(df.columns) - set(target))
    if missing or extra:
        raise ValueError(
            f"columns do not match {table}: missing {missing}, unexpected {extra}"
        )
    writer = df.select(*target).write.mode("append").format("parquet")
    parts = partition_columns(spark, table)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.saveAsTable(table)


def read_catalog_table(
    spark: SparkSession, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """A table by qualified name; ``columns`` restores a column order (a
    partitioned table otherwise lists its partition columns last)."""
    df = spark.read.table(table)
    return df.select(*columns) if columns else df


def read_catalog_table_sql(
    spark: SparkSession, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """The same table through SQL: ``SELECT * FROM IDENTIFIER(:t)``."""
    df = spark.sql("SELECT * FROM IDENTIFIER(:t)", args={"t": table})
    return df.select(*columns) if columns else df


def table_exists(spark: SparkSession, table: str) -> bool:
    """Whether the name resolves to a table."""
    return spark.catalog.tableExists(table)


def rename_table(spark: SparkSession, old: str, new: str) -> None:
    """Rename a table, keeping all of its rows, partitioned or not.

    Partitions are re-synchronised with the files afterwards, so a
    partitioned table never reads as empty under its new name.
    """
    spark.sql(f"ALTER TABLE {_quote(old)} RENAME TO {_quote(new)}")
    if partition_columns(spark, new):
        spark.sql(f"MSCK REPAIR TABLE {_quote(new)} SYNC PARTITIONS")


def set_table_properties(
    spark: SparkSession, table: str, properties: Mapping[str, str]
) -> None:
    """Set table properties; ``comment`` also becomes the table description."""
    stored = {
        (RESERVED_PREFIX + k if k in RESERVED_PROPERTIES else k): v
        for k, v in properties.items()
    }
    assignments = ", ".join(f"{_literal(k)}={_literal(v)}" for k, v in stored.items())
    spark.sql(f"ALTER TABLE {_quote(table)} SET TBLPROPERTIES ({assignments})")


def table_properties(spark: SparkSession, table: str) -> DataFrame:
    """``(property_key, property_value)`` as stored, reserved keys under
    their own names, and the comment taken from the table description."""
    stored = spark.sql(f"SHOW TBLPROPERTIES {_quote(table)}")
    key = F.col("key")
    props = stored.select(
        F.when(key.startswith(RESERVED_PREFIX), F.substr(key, F.lit(len(RESERVED_PREFIX) + 1)))
        .otherwise(key)
        .alias("property_key"),
        F.col("value").alias("property_value"),
    ).where(F.col("property_key") != "comment")
    description = spark.catalog.getTable(table).description
    if description is None:
        return props
    comment = spark.createDataFrame(
        [("comment", description)], "property_key string, property_value string"
    )
    return props.unionByName(comment)


def rename_table_columns(
    spark: SparkSession, table: str, mapping: Mapping[str, str], location: str | None = None
) -> None:
    """Rename columns of a stored table; old rows stay readable under the new
    names and later appends use them.

    The session catalog cannot rename columns of file tables in place, so
    the rows are rewritten under the new names to a staging table at a new
    location, the staging table is checked to hold every row, and only then
    the names are swapped.  The table keeps its properties.  The old table's files are left where they were.
    """
    parts = partition_columns(spark, table)
    source = spark.table(table)
    renamed = rename_by_dictionary(source, mapping)
    new_parts = [mapping.get(p, p) for p in parts]
    staging = _staged(renamed, table, new_parts, location)
    before, after = source.count(), spark.table(staging).count()
    if before != after:
        raise RuntimeError(f"column rename of {table} lost rows: {before} -> {after}")
    properties = {p.property_key: p.property_value for p in table_properties(spark, table).collect()}
    spark.sql(f"DROP TABLE {_quote(table)}")
    rename_table(spark, staging, table)
    if properties:
        set_table_properties(spark, table, properties)


def catalog_inventory(
    spark: SparkSession, namespaces: Sequence[str] | None = None
) -> DataFrame:
    """One row per table of the listed namespaces (all by default) of the
    current catalog, flagging the current namespace.  Temporary views are
    not listed.  The listing is catalog metadata, not table data."""
    catalog = spark.catalog.currentCatalog()
    current = spark.catalog.currentDatabase()
    names = namespaces or [d.name for d in spark.catalog.listDatabases()]
    rows = [
        (catalog, ns, t.name, ns == current)
        for ns in names
        for t in spark.catalog.listTables(ns)
        if not t.isTemporary
    ]
    return spark.createDataFrame(rows, INVENTORY_SCHEMA)


def table_lifecycle(
    spark: SparkSession,
    initial: DataFrame,
    later: DataFrame,
    name: str,
    new_name: str,
    comment: str,
    column_names: Mapping[str, str],
) -> DataFrame:
    """Create ``name`` from ``initial``, rename it to ``new_name``, set its
    comment, rename columns, then append ``later`` under the new column
    names.  Returns the table read back; ``name`` no longer exists."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(new_name)}")
    create_or_replace_table(initial, name)
    rename_table(spark, name, new_name)
    set_table_properties(spark, new_name, {"comment": comment})
    rename_table_columns(spark, new_name, column_names)
    append_table(later.toDF(*[column_names.get(c, c) for c in later.columns]), new_name)
    if table_exists(spark, name):
        raise RuntimeError(f"{name} still resolves after the rename")
    return read_catalog_table(spark, new_name)
