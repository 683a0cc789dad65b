"""Jobs bound to a source folder.

Each function takes a session and the folder holding the source tables and
returns the job's result as a DataFrame.  Jobs that store layers write under
the session's storage root (``spark.checkpoint.dir``).  Parameters default
to the production run: as-of date 2005-08-24 with a 100-day lookback.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.functions import columns as C
from lakestrata.functions import predicates as P
from lakestrata.operators import expressions as X
from lakestrata.operators import joins as J
from lakestrata.operators import profiles as R
from lakestrata.operators import sketches as K
from lakestrata.operators.contracts import TRANSACTION_INTAKE_CONTRACT, validate_contract
from lakestrata.operators.versions import current_rentals, unique_payments
from lakestrata.plans import demand as D
from lakestrata.plans import medallion as M
from lakestrata.plans import reports as Q
from lakestrata.plans.compare import partition_diff
from lakestrata.plans.erasure import erase_accounts
from lakestrata.plans.funnel import layer_filter_funnel
from lakestrata.plans.incremental import IncrementalBronze
from lakestrata.plans.quarantine import run_quarantine
from lakestrata.plans.refresh import LayerRefresh, take_monthly
from lakestrata.schemas import AUDIT_COLUMNS, WAREHOUSE_NAMES
from lakestrata.session import job_path, run_path, source_key
from lakestrata.sources import catalog as CT
from lakestrata.sources.inspection import (
    history,
    metadata_log,
    metadata_summary,
    parse_metadata_documents,
    snapshots,
)
from lakestrata.sources.jdbc import read_jdbc
from lakestrata.sources.sql_text import run_sql_template
from lakestrata.sources.tables import RENTAL_TABLES, read_table, read_tables
from lakestrata.streaming.landing import land_rental_stream, read_landed
from lakestrata.streaming.revenue import maintain_daily_revenue, read_daily_revenue
from lakestrata.streaming.upsert import rental_state_table, upsert_rental_stream

PAYMENT_TOTALS = "sum(amount) AS total_amount, count(*) AS n, count(rental_id) AS with_rental"
LARGE_STAFF_TWO_PAYMENTS = "amount > 5 AND staff_id = 2"
FULL_NAME = "concat_ws(' ', trim(first_name), trim(last_name))"
PROFILED_TABLES = RENTAL_TABLES + ("table_metadata", "txn_intake")


def _t(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table of the folder."""
    return read_table(spark, source_dir, name)


# ------------------------------------------------------------- profiles --


def date_range_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest rental timestamp over all delivered rows."""
    return R.date_range_profile(_t(spark, source_dir, "rental"), "rental_date")


def daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rentals per calendar day, ascending, to spot gaps and spikes in the
    feed."""
    return R.daily_counts(current_rentals(_t(spark, source_dir, "rental")), "rental_date")


def row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered rental rows (repeats and versions counted) with a printable message."""
    return X.row_count(_t(spark, source_dir, "rental"))


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs and blank strings per column of every source table, for data-quality
    review."""
    return R.column_null_profile(read_tables(spark, source_dir, PROFILED_TABLES))


def key_skew_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most frequent accounts and copies of the rental feed and their share of
    rows, which shows where joins and groupings meet hot keys."""
    return R.key_skew_profile(_t(spark, source_dir, "rental"))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rental day, rows delivered more than a day after their last event and
    the longest delay."""
    return R.late_arrival_report(_t(spark, source_dir, "rental"))


def orphan_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each join of the extract whose key finds no partner, per relation."""
    return R.orphan_key_report(read_tables(spark, source_dir))


def layer_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows left after each join and filter step from the joined extract to gold,
    for one run."""
    return layer_filter_funnel(read_tables(spark, source_dir))


# ---------------------------------------------------------- expressions --


def payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """An analyst's aggregate over all payment rows, given as SQL text."""
    return X.aggregate_expression(_t(spark, source_dir, "payment"), PAYMENT_TOTALS)


def large_payments_of_staff_two(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment rows selected by a SQL predicate given as text."""
    return X.filter_expression(_t(spark, source_dir, "payment"), LARGE_STAFF_TWO_PAYMENTS)


def payment_cents(df: DataFrame) -> DataFrame:
    """Payment id, account and the amount in cents."""
    return df.select(
        "payment_id", "customer_id", (F.col("amount") * 100).cast("bigint").alias("cents")
    )


def payments_in_cents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments passed through a caller-supplied DataFrame function."""
    return X.apply_transform(_t(spark, source_dir, "payment"), payment_cents)


def accounts_with_full_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with a column computed from SQL expression text."""
    return X.add_column_expression(_t(spark, source_dir, "customer_account"), "full_name", FULL_NAME)


def intake_contract_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the landed transactions' schema contract, per check."""
    return validate_contract(_t(spark, source_dir, "txn_intake"), TRANSACTION_INTAKE_CONTRACT)


# --------------------------------------------------------------- reports --


def payment_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments with repeated deliveries removed, one row per payment."""
    return unique_payments(_t(spark, source_dir, "payment"))


def daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, revenue and refunds per day, each payment once."""
    return Q.daily_revenue(_t(spark, source_dir, "payment"))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments and revenue per film category, each payment once in every category
    of its film."""
    t = read_tables(spark, source_dir)
    return Q.revenue_by_category(t["payment"], t["rental"], t["inventory"], t["film_category"], t["category"])


def customer_rental_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account: current rentals, first and last rental, total paid."""
    t = read_tables(spark, source_dir)
    return Q.customer_rental_summary(t["customer_account"], t["rental"], t["payment"])


def top_films_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most rented films of each month."""
    t = read_tables(spark, source_dir)
    return Q.top_films_by_month(t["rental"], t["inventory"], t["film"])


def overdue_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rentals past their due date and not returned as of 2005-08-24."""
    t = read_tables(spark, source_dir)
    return Q.overdue_rentals(t["rental"], t["inventory"], t["film"])


def unpaid_rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rentals that no payment refers to."""
    t = read_tables(spark, source_dir)
    return Q.unpaid_rentals(t["rental"], t["payment"])


def inventory_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per copy: current rentals, distinct renting accounts and the last rental."""
    t = read_tables(spark, source_dir)
    return Q.inventory_utilization(t["inventory"], t["rental"])


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current rental's payments against its film's rental rate, classified."""
    t = read_tables(spark, source_dir)
    return Q.payment_reconciliation(t["rental"], t["payment"], t["inventory"], t["film"])


def store_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals and revenue per store of the rented copy and rental day."""
    t = read_tables(spark, source_dir)
    return Q.store_daily_summary(t["rental"], t["inventory"], t["payment"])


def film_peak_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copies owned and most rentals out at once per store and film."""
    return D.film_peak_demand(_t(spark, source_dir, "rental"), _t(spark, source_dir, "inventory"))


def films_rented_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten films most often rented by the same accounts, for each film."""
    return D.films_rented_together(*(_t(spark, source_dir, t) for t in ("rental", "inventory", "film")))


def store_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals per store and day expected for the two weeks after 2005-08-14."""
    return D.store_demand_forecast(_t(spark, source_dir, "rental"), _t(spark, source_dir, "inventory"))


def rental_return_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per store and month: rentals returned on time, late, not at all, or without
    a due date."""
    t = read_tables(spark, source_dir)
    return Q.return_punctuality(t["rental"], t["inventory"], t["film"])


def staff_monthly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staff member and month: rentals handled, payments taken, revenue."""
    t = read_tables(spark, source_dir)
    return Q.staff_monthly_performance(t["rental"], t["payment"])


def customer_churn_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account: last rental up to the as-of date, days since, total paid and a
    churn status."""
    t = read_tables(spark, source_dir)
    return Q.customer_churn_flags(t["customer_account"], t["rental"], t["payment"])


PREVIOUS_AS_OF = "2005-08-17"


def gold_partition_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the default run changes in gold, per rental day, against the run
    a week earlier (same lookback); the report date is ignored."""
    tables = read_tables(spark, source_dir)
    before = M.gold_frame(M.silver_frame(M.bronze_frame(tables, as_of=PREVIOUS_AS_OF), PREVIOUS_AS_OF))
    after = M.gold_frame(M.silver_frame(M.bronze_frame(tables)))
    return partition_diff(before, after, "partitionDate", ignore=("reportDate",))


def gold_city_category_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals, payments and amount per city and category of the gold view."""
    return Q.gold_city_category_summary(gold_view(spark, source_dir))


def approx_daily_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct renting accounts per day from mergeable sketches."""
    return K.approx_distinct_per_day(current_rentals(_t(spark, source_dir, "rental")))


def approx_rental_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile rental hours per staff member."""
    return K.approx_duration_quantiles(current_rentals(_t(spark, source_dir, "rental")))


def approx_top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts holding a large share of current rentals, with estimated counts."""
    return K.approx_heavy_hitters(current_rentals(_t(spark, source_dir, "rental")))


# --------------------------------------------------- column rewrites ------


def payments_with_report_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments stamped with the run's report date."""
    return C.stamp_report_date(_t(spark, source_dir, "payment"), M.DEFAULT_AS_OF)


def addresses_blank_to_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Addresses with empty strings turned into NULL."""
    return C.blank_to_null(_t(spark, source_dir, "address"))


def addresses_with_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Addresses with blanks cleaned and missing postal codes and second lines
    defaulted."""
    return C.fill_defaults(C.blank_to_null(_t(spark, source_dir, "address")), C.ADDRESS_DEFAULTS)


def bronze_without_audit_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bronze rows without the rental, account, address and copy update stamps."""
    bronze = M.bronze_frame(read_tables(spark, source_dir))
    return C.drop_columns(bronze, AUDIT_COLUMNS)


def accounts_with_warehouse_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts renamed through the warehouse name dictionary."""
    return C.rename_by_dictionary(_t(spark, source_dir, "customer_account"), WAREHOUSE_NAMES)


def rentals_with_partition_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered rentals with their calendar day as the partition column."""
    return C.derive_partition_date(_t(spark, source_dir, "rental"), "rental_date", "partition_date")


def accounts_as_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with every value rendered as text."""
    return C.cast_all_to_string(_t(spark, source_dir, "customer_account"))


# ----------------------------------------------------------------- joins --


def rental_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current rental with its account's address and city."""
    t = read_tables(spark, source_dir)
    return J.join_customer_geography(current_rentals(t["rental"]), t["customer_account"], t["address"], t["city"])


def rental_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rentals with one row per payment (unpaid rentals once)."""
    t = read_tables(spark, source_dir)
    return J.join_payments(current_rentals(t["rental"]), unique_payments(t["payment"]))


def rental_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current rental with its copy's film and title."""
    t = read_tables(spark, source_dir)
    return J.join_inventory_film(current_rentals(t["rental"]), t["inventory"], t["film"])


def film_category_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films with their category names through the bridge table."""
    t = read_tables(spark, source_dir)
    return J.film_categories(t["film"], t["film_category"], t["category"])


def rental_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide extract of the default window, denormalized through the eight left
    joins."""
    return M.extract_frame(read_tables(spark, source_dir))


def rental_account_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rentals with account and address columns picked by qualified name."""
    t = read_tables(spark, source_dir)
    return J.qualified_projection(current_rentals(t["rental"]), t["customer_account"], t["address"])


# --------------------------------------------------------------- filters --


def rentals_in_lookback_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered rentals inside the default 100-day window."""
    rental = _t(spark, source_dir, "rental")
    date_type = rental.schema["rental_date"].dataType
    return rental.where(P.in_lookback_window("rental_date", date_type, M.DEFAULT_AS_OF, M.DEFAULT_LOOKBACK_DAYS))


def accounts_with_consistent_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts whose boolean and integer activity flags agree."""
    return _t(spark, source_dir, "customer_account").where(P.flags_agree("activebool", "active"))


def films_released_before(spark: SparkSession, source_dir: str, cutoff_year: int | None = None) -> DataFrame:
    """Films released before the cutoff year (default: the current year)."""
    year = M.default_cutoff_year() if cutoff_year is None else cutoff_year
    return _t(spark, source_dir, "film").where(P.released_before("release_year", year))


def films_with_clean_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films whose title, white space removed, is 3 to 60 ASCII letters or digits."""
    return _t(spark, source_dir, "film").where(P.title_is_clean("title"))


def films_with_long_length_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Films whose length, rendered as text, reads as more than 90 minutes."""
    films = _t(spark, source_dir, "film")
    as_text = films.withColumn("length", F.col("length").cast("string"))
    return as_text.where(P.numeric_text_above("length", M.LENGTH_THRESHOLD))


def film_categories_without_horror(spark: SparkSession, source_dir: str) -> DataFrame:
    """Film-category rows without the Horror category."""
    t = read_tables(spark, source_dir, ("film_category", "category"))
    names = t["category"].select(F.col("category_id").alias("cat_id"), "name")
    return (
        t["film_category"]
        .join(names, F.col("category_id") == F.col("cat_id"), "left")
        .select("film_id", "category_id", "name")
        .where(P.differs_from("name", M.EXCLUDED_CATEGORY))
    )


def gold_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cities in the gold allowlist, matched exactly."""
    return _t(spark, source_dir, "city").where(P.one_of("city", P.GOLD_CITIES))


# -------------------------------------------------------------- medallion --


def gold_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gold rows as one lazy plan from the sources, nothing stored."""
    tables = read_tables(spark, source_dir)
    return M.gold_frame(M.silver_frame(M.bronze_frame(tables)))


def _layers(spark: SparkSession, source_dir: str) -> M.LayerPaths:
    """The layer folders of a source folder; each run replaces its layers."""
    return M.LayerPaths.under(job_path(spark, "medallion", source_key(source_dir)))


def default_database(spark: SparkSession, source_dir: str, table: str = M.GOLD_TABLE) -> M.DatabaseTarget:
    """The database gold is published to.

    ``lakestrata.jdbc.url`` names it; without that setting a local session
    uses an in-process Derby database that only this process can see.
    """
    url = spark.conf.get("lakestrata.jdbc.url", None)
    if url is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set lakestrata.jdbc.url to publish gold on a cluster")
        url = f"jdbc:derby:memory:lakestrata_{source_key(source_dir)};create=true"
    return M.DatabaseTarget(url=url, table=table)


def bronze_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store bronze for the default run and read it back."""
    paths = _layers(spark, source_dir)
    return M.run_bronze(spark, read_tables(spark, source_dir), paths)


def silver_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store bronze and silver for the default run and read silver back."""
    paths = _layers(spark, source_dir)
    M.run_bronze(spark, read_tables(spark, source_dir), paths)
    return M.run_silver(spark, paths)


def gold_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all three layers, publish gold to the database and read gold back."""
    paths = _layers(spark, source_dir)
    return M.run_medallion(
        spark, read_tables(spark, source_dir), paths, database=default_database(spark, source_dir)
    )


def medallion_end_to_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """The layered load into stable folders, so a rerun replaces each layer."""
    paths = _layers(spark, source_dir)
    return M.run_medallion(
        spark, read_tables(spark, source_dir), paths, database=default_database(spark, source_dir)
    )


def medallion_run_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the layered load with its audit and return the audit rows: the
    rows each layer received, counted while it was written."""
    root = run_path(spark, "medallion_audit", source_key(source_dir))
    M.run_medallion(
        spark, read_tables(spark, source_dir), M.LayerPaths.under(root), audit_path=f"{root}/audit"
    )
    return M.read_audit(spark, f"{root}/audit")


def gold_publish_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the stored gold layer and read the database table back; without
    one, the layers are stored first."""
    paths = _layers(spark, source_dir)
    database = default_database(spark, source_dir)
    try:
        gold = M.read_layer(spark, paths.gold, M.GOLD)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        gold = M.run_medallion(spark, read_tables(spark, source_dir), paths)
    M.publish_gold(gold, database)
    return read_jdbc(spark, database.url, database.table)


def silver_reject_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the bronze rows silver rejects, with their first failing check."""
    paths = _layers(spark, source_dir)
    bronze = M.run_bronze(spark, read_tables(spark, source_dir), paths)
    return run_quarantine(spark, bronze, f"{paths.bronze.rsplit('/', 1)[0]}/quarantine")


def bronze_incremental_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """One incremental bronze run from the stored high-water mark."""
    root = job_path(spark, "incremental", source_key(source_dir))
    job = IncrementalBronze(spark, root)
    job.run(read_tables(spark, source_dir))
    return job.read()


def medallion_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold after rentals and payments came in month by month, each delivery
    carried through all layers and the published table."""
    database = default_database(spark, f"{source_dir.rstrip('/')}/monthly")
    refresh = LayerRefresh(spark, job_path(spark, "refresh", source_key(source_dir)), database=database)
    return take_monthly(refresh, read_tables(spark, source_dir))


def erase_inactive_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze after the layered load and the erasure of inactive accounts from
    all layers and the published table."""
    paths = M.LayerPaths.under(job_path(spark, "erasure", source_key(source_dir)))
    database = default_database(spark, f"{source_dir.rstrip('/')}/erasure")
    M.run_medallion(spark, read_tables(spark, source_dir), paths, database=database)
    inactive = _t(spark, source_dir, "customer_account").where(~F.col("activebool"))
    return erase_accounts(spark, paths, inactive, database=database)


def payments_of_june(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored range-query template bound to payment dates in June 2005."""
    _t(spark, source_dir, "payment").createOrReplaceTempView("payment")
    return run_sql_template(
        spark,
        "range_select.sql",
        table_name="payment",
        partition_column="payment_date",
        from_dt="2005-06-01",
        to_dt="2005-06-30",
    )


# ------------------------------------------------------ table inspection --


def _metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table metadata documents, parsed."""
    return parse_metadata_documents(_t(spark, source_dir, "table_metadata"))


def table_metadata_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per metadata document with its main fields."""
    return metadata_summary(_metadata(spark, source_dir))


def table_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every commit of each table from its newest document."""
    return snapshots(_metadata(spark, source_dir))


def table_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each snapshot became current and whether it is a current ancestor."""
    return history(_metadata(spark, source_dir))


def table_metadata_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every metadata version of each table with the snapshot current at that time."""
    return metadata_log(_metadata(spark, source_dir))


# -------------------------------------------------------- catalog tables --

ACCOUNT_COPY = "dvd.customer_copy"
INVENTORY_NAMESPACE = "dvd_inv"


def table_create_or_replace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the account table as ``dvd.customer_copy`` and read it back."""
    return CT.create_or_replace_table(_t(spark, source_dir, "customer_account"), ACCOUNT_COPY)


def table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published account table read by qualified name through SQL; the
    API read gives the same rows."""

    accounts = _t(spark, source_dir, "customer_account")
    CT.create_or_replace_table(accounts, ACCOUNT_COPY)
    return CT.read_catalog_table_sql(spark, ACCOUNT_COPY, accounts.columns)


def catalog_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the accounts twice in namespace ``dvd_inv``, make it current
    and list its tables; the previous current namespace is restored
    afterwards."""

    accounts = _t(spark, source_dir, "customer_account")
    for name in ("accounts_a", "accounts_b"):
        CT.create_or_replace_table(accounts, f"{INVENTORY_NAMESPACE}.{name}")
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(INVENTORY_NAMESPACE)
    try:
        return CT.catalog_inventory(spark, [INVENTORY_NAMESPACE])
    finally:
        spark.catalog.setCurrentDatabase(previous)


# ------------------------------------------------------------- streaming --


def _stream_source(source_dir: str, name: str) -> str:
    """The file glob of a source table, whether it is one file or a folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet*"


def rental_stream_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the rental feed as a stream into day-partitioned bronze files."""
    root = job_path(spark, "streams", "rental_bronze", source_key(source_dir))
    land_rental_stream(spark, _stream_source(source_dir, "rental"), f"{root}/data", f"{root}/checkpoint")
    return read_landed(spark, f"{root}/data")


def payment_stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue maintained from the payment feed read as a stream."""
    root = job_path(spark, "streams", "daily_revenue", source_key(source_dir))
    maintain_daily_revenue(
        spark,
        _stream_source(source_dir, "payment"),
        f"{root}/ledger",
        f"{root}/revenue",
        f"{root}/checkpoint",
    )
    return read_daily_revenue(spark, f"{root}/revenue")


def rental_stream_version_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current rental state maintained from the rental feed read as a stream."""
    root = job_path(spark, "streams", "rental_state", source_key(source_dir))
    upsert_rental_stream(spark, _stream_source(source_dir, "rental"), f"{root}/table", f"{root}/checkpoint")
    return rental_state_table(spark, f"{root}/table").read()
