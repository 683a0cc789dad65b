"""The bronze -> silver -> gold pipeline of the rental warehouse.

bronze  current rentals of the lookback window, denormalized through the
        eight left joins, stored by rental day (typed values)
silver  every bronze row that passes the account, release and title checks,
        rendered as text and stamped with the run's report date
gold    long, non-horror films rented in the eight gold cities, blanks
        cleaned, audit stamps dropped, columns renamed to warehouse names;
        stored in the lake and published to the database table

Each stage reads the previous stage back from storage with its declared
schema and replaces its own dataset entirely (static overwrite), so a rerun
with the same parameters always ends with exactly one run's rows, whatever an
interrupted run left behind.  The database copy is truncated and rewritten
from the stored gold files, never recomputed and never appended twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.functions.columns import (
    ADDRESS_DEFAULTS,
    blank_to_null,
    cast_all_to_string,
    derive_partition_date,
    fill_defaults,
    rename_by_dictionary,
    stamp_report_date,
)
from lakestrata.functions.predicates import (
    GOLD_CITIES,
    as_date,
    differs_from,
    flags_agree,
    in_lookback_window,
    numeric_text_above,
    one_of,
    released_before,
    title_is_clean,
)
from lakestrata.operators.joins import (
    bronze_by_day,
    copy_catalog,
    customer_geography,
    film_details,
    join_film_details,
    rentals_with_lookups,
)
from lakestrata.operators.versions import (
    current_rentals,
    latest_versions_where,
    unique_payments_by_rental,
    unique_payments_of,
)
from lakestrata.schemas import AUDIT_COLUMNS, BRONZE, EXTRACT, GOLD, SILVER, WAREHOUSE_NAMES
from lakestrata.sources.jdbc import read_rental_extract, write_jdbc
from lakestrata.sources.lake import append_lake, read_lake, write_lake

DEFAULT_AS_OF = dt.date(2005, 8, 24)
DEFAULT_LOOKBACK_DAYS = 100
LENGTH_THRESHOLD = 90
EXCLUDED_CATEGORY = "Horror"
GOLD_TABLE = "rental_gold"

# Rows per stored file, and the database write shape of the gold table.
MAX_RECORDS_PER_FILE = 1_000_000
GOLD_WRITE_OPTIONS = {"batchsize": "20000", "numPartitions": "5", "truncate": "true"}

# One audit row per layer and run: the rows the layer received.
AUDIT = T.StructType(
    [
        T.StructField("as_of", T.DateType()),
        T.StructField("lookback_days", T.IntegerType()),
        T.StructField("layer", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def default_cutoff_year() -> int:
    """Films released from this year on are treated as not yet released."""
    return dt.date.today().year


@dataclass(frozen=True)
class LayerPaths:
    """Folders of the bronze, silver and gold datasets."""
    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> "LayerPaths":
        """The three layer folders under one root folder."""
        root = root.rstrip("/")
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold")


@dataclass(frozen=True)
class DatabaseTarget:
    """Where gold is published: a JDBC URL, a table and connection options."""

    url: str
    table: str = GOLD_TABLE
    options: Mapping[str, str] = field(default_factory=dict)


# ---------------------------------------------------------------- bronze --


def _window_rows(
    tables: Mapping[str, DataFrame], as_of: dt.date | str, lookback_days: int | None
) -> DataFrame:
    """The extract's rows without the film's own columns."""
    if lookback_days is None:
        rentals = current_rentals(tables["rental"])
        payments = unique_payments_by_rental(tables["payment"])
    else:
        date_type = tables["rental"].schema["rental_date"].dataType
        in_window = in_lookback_window("rental_date", date_type, as_of, lookback_days)
        rentals = latest_versions_where(tables["rental"], "rental_id", "last_update", in_window)
        payments = unique_payments_of(tables["payment"], tables["rental"].where(in_window))
    return rentals_with_lookups(
        rentals,
        payments,
        customer_geography(tables["customer_account"], tables["address"], tables["city"]),
        copy_catalog(
            tables["inventory"], tables["film"], tables["film_category"], tables["category"]
        ),
    )


def extract_frame(
    tables: Mapping[str, DataFrame],
    as_of: dt.date | str = DEFAULT_AS_OF,
    lookback_days: int | None = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Current rentals of the window, denormalized (no partition column).

    ``lookback_days=None`` keeps every rental date.
    """
    rows = _window_rows(tables, as_of, lookback_days)
    return join_film_details(rows, film_details(tables["film"])).select([f.name for f in EXTRACT.fields])


def bronze_frame(
    tables: Mapping[str, DataFrame],
    as_of: dt.date | str = DEFAULT_AS_OF,
    lookback_days: int | None = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Bronze rows: the extract plus ``partition_date``, the rental day."""
    return derive_partition_date(extract_frame(tables, as_of, lookback_days))


# ---------------------------------------------------------------- silver --


def silver_checks(cutoff_year: int) -> list[tuple[str, Column]]:
    """Silver's checks in the order they are reported, each as a predicate
    that is true when the row passes."""
    return [
        ("flag_mismatch", flags_agree("activebool", "active")),
        ("unreleased", released_before("release_year", cutoff_year)),
        ("bad_title", title_is_clean("title")),
    ]


def silver_frame(
    bronze: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, cutoff_year: int | None = None
) -> DataFrame:
    """Validated bronze rows as text, stamped with the report date.

    The as-of date only labels the rows: silver covers all of bronze.
    """
    year = default_cutoff_year() if cutoff_year is None else cutoff_year
    kept = bronze
    for _, passes in silver_checks(year):
        kept = kept.where(passes)
    return stamp_report_date(cast_all_to_string(kept), as_of)


def quarantine_frame(bronze: DataFrame, cutoff_year: int | None = None) -> DataFrame:
    """Bronze rows silver drops, each with the first check it fails.

    A check that evaluates to NULL counts as failed.
    """
    year = default_cutoff_year() if cutoff_year is None else cutoff_year
    reason: Column | None = None
    for name, passes in silver_checks(year):
        failed = ~F.coalesce(passes, F.lit(False))
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return (
        bronze.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("rental_id", "payment_id", "film_id", "category_name", "partition_date", "reason")
    )


# ------------------------------------------------------------------ gold --


def gold_filters() -> list[tuple[str, Column]]:
    """Gold's rules in the order they apply, each true when the row is kept."""
    return [
        ("length", numeric_text_above("length", LENGTH_THRESHOLD)),
        ("category", differs_from("category_name", EXCLUDED_CATEGORY)),
        ("city", one_of("city", GOLD_CITIES)),
    ]


def gold_frame(silver: DataFrame) -> DataFrame:
    """Curate silver rows into the warehouse view."""
    kept = silver
    for _, passes in gold_filters():
        kept = kept.where(passes)
    cleaned = fill_defaults(blank_to_null(kept), ADDRESS_DEFAULTS)
    renamed = rename_by_dictionary(
        cast_all_to_string(cleaned).drop(*AUDIT_COLUMNS), WAREHOUSE_NAMES
    )
    return renamed.select([f.name for f in GOLD.fields])


# --------------------------------------------------------------- storage --


def write_layer(df: DataFrame, path: str, partition_column: str, rebalance: bool = False) -> int:
    """Replace a layer: gzip Parquet partitioned by day.  Returns the rows
    written, counted by an observation during the write (no second pass).

    ``rebalance`` on the day column gives each day a few well-filled files
    while adaptive execution splits an oversized day across tasks; rows read
    from a layer that is laid out by day need no such shuffle.
    """
    observation = Observation("layer_rows")
    write_lake(
        df.observe(observation, F.count(F.lit(1)).alias("rows")),
        path,
        partition_by=[partition_column],
        mode="overwrite",
        options={"maxRecordsPerFile": str(MAX_RECORDS_PER_FILE)},
        rebalance=rebalance,
    )
    try:
        return int(observation.get.get("rows", 0))
    except Py4JJavaError:
        # An input without partitions reports no metrics; count the files.
        return df.sparkSession.read.schema(df.schema).parquet(path).count()


def read_layer(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a layer back with its declared schema and column order."""
    return read_lake(spark, path, schema=schema).select([f.name for f in schema.fields])


def run_bronze(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    paths: LayerPaths,
    as_of: dt.date | str = DEFAULT_AS_OF,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    counts: dict[str, int] | None = None,
) -> DataFrame:
    """Replace bronze with the run's rows and read it back with its schema;
    ``counts`` receives the rows written."""
    dealt = bronze_by_day(derive_partition_date(_window_rows(tables, as_of, lookback_days)), tables["film"])
    rows = write_layer(dealt, paths.bronze, "partition_date")
    if counts is not None:
        counts["bronze"] = rows
    return read_layer(spark, paths.bronze, BRONZE)


def run_bronze_from_database(
    spark: SparkSession,
    url: str,
    paths: LayerPaths,
    as_of: dt.date | str = DEFAULT_AS_OF,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    num_partitions: int = 5,
    whole_last_day: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace bronze with the extract that the operational database joins,
    read in ``num_partitions`` parallel ranges of the rental date.

    The ranges only divide the read: every row of the window arrives once.
    """
    extract = read_rental_extract(
        spark, url, as_of, lookback_days, options, num_partitions=num_partitions, whole_last_day=whole_last_day
    )
    write_layer(derive_partition_date(extract), paths.bronze, "partition_date", rebalance=True)
    return read_layer(spark, paths.bronze, BRONZE)


def run_silver(
    spark: SparkSession,
    paths: LayerPaths,
    as_of: dt.date | str = DEFAULT_AS_OF,
    cutoff_year: int | None = None,
    counts: dict[str, int] | None = None,
) -> DataFrame:
    """Replace silver from the stored bronze and read it back with its
    schema; ``counts`` receives the rows written."""
    bronze = read_layer(spark, paths.bronze, BRONZE)
    rows = write_layer(silver_frame(bronze, as_of, cutoff_year), paths.silver, "partition_date")
    if counts is not None:
        counts["silver"] = rows
    return read_layer(spark, paths.silver, SILVER)


def run_gold(
    spark: SparkSession,
    paths: LayerPaths,
    database: DatabaseTarget | None = None,
    counts: dict[str, int] | None = None,
) -> DataFrame:
    """Replace gold from the stored silver, publish it when a database is
    given, and read it back with its schema; ``counts`` receives the rows
    written."""
    silver = read_layer(spark, paths.silver, SILVER)
    rows = write_layer(gold_frame(silver), paths.gold, "partitionDate")
    if counts is not None:
        counts["gold"] = rows
    gold = read_layer(spark, paths.gold, GOLD)
    if database is not None:
        publish_gold(gold, database)
    return gold


def publish_gold(gold: DataFrame, database: DatabaseTarget) -> None:
    """Replace the database table's content with the stored gold rows.

    Truncate-and-insert keeps the table's definition and makes reruns
    idempotent; batches of 20,000 rows over at most five connections.  A
    failed write raises.
    """
    options = {**GOLD_WRITE_OPTIONS, **dict(database.options)}
    write_jdbc(gold, database.url, database.table, mode="overwrite", options=options)


def run_medallion(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    paths: LayerPaths,
    as_of: dt.date | str = DEFAULT_AS_OF,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    cutoff_year: int | None = None,
    database: DatabaseTarget | None = None,
    audit_path: str | None = None,
) -> DataFrame:
    """Run bronze, silver and gold in order; stop at the first failing stage.

    With ``audit_path`` the rows each layer received (counted while it was
    written) are appended there, one row per layer, once all stages have
    succeeded.  Returns gold as read back from the lake.
    """
    counts: dict[str, int] = {}
    run_bronze(spark, tables, paths, as_of, lookback_days, counts)
    run_silver(spark, paths, as_of, cutoff_year, counts)
    gold = run_gold(spark, paths, database, counts)
    if audit_path is not None:
        day = as_date(as_of)
        rows = [(day, lookback_days, layer, counts[layer]) for layer in ("bronze", "silver", "gold")]
        append_lake(spark.createDataFrame(rows, AUDIT), audit_path)
    return gold


def read_audit(spark: SparkSession, audit_path: str) -> DataFrame:
    """The audit rows: as-of date, lookback, layer and rows written."""
    return read_lake(spark, audit_path, schema=AUDIT).select([f.name for f in AUDIT.fields])
