"""Denormalizing joins of the rental extract.

The extract left-joins a rental to its account, address, city, payments,
copy, film, film categories and category names.  Left joins whose condition
touches only lookup tables associate, so the lookups are joined among
themselves first into two dimensions keyed like the fact:

* customer geography, one row per account (account, address, city), and
* copy catalog, one row per copy and film category (copy, film, bridge,
  category name).

The fact then meets three relations instead of eight: payments on
``rental_id`` (co-partitioned with the de-duplicated rentals, so only the
payment side shuffles), the geography on ``customer_id`` and the catalog on
``inventory_id``.  Spark broadcasts a dimension when its statistics or the
measured size of its shuffle show that it is small; else adaptive execution
splits hot keys (one account or copy may hold a large share of rentals).
Building the plan runs no job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.schemas import BRONZE, EXTRACT

#: A film table up to this size, written as JSON, is sent to every task.
HELD_FILM_BYTES = 64 << 20


def customer_geography(
    customer_account: DataFrame, address: DataFrame, city: DataFrame
) -> DataFrame:
    """Account -> address -> city, one row per account.

    ``address_id`` is the account's and ``city_id`` the address's; a missing
    address or city leaves the rest of the chain NULL.
    """
    account = customer_account.select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "activebool",
        "active",
        "create_date",
        F.col("last_update").alias("last_customer_update"),
        "address_id",
    )
    addr = address.select(
        F.col("address_id").alias("addr_address_id"),
        "address",
        "address2",
        "district",
        "postal_code",
        "phone",
        F.col("last_update").alias("last_address_update"),
        "city_id",
    )
    cty = city.select(F.col("city_id").alias("cty_city_id"), "city")
    return (
        account.join(addr, F.col("address_id") == F.col("addr_address_id"), "left")
        .join(cty, F.col("city_id") == F.col("cty_city_id"), "left")
        .drop("addr_address_id", "cty_city_id")
    )


def film_categories(
    film: DataFrame, film_category: DataFrame, category: DataFrame
) -> DataFrame:
    """Films with their category names through the bridge table.

    One row per film and bridge row; a film without bridge rows gives one row
    with NULL category, a bridge row naming an unknown category keeps its
    ``category_id`` with a NULL name.
    """
    bridge = film_category.select(
        F.col("film_id").alias("bridge_film_id"), "category_id"
    )
    names = category.select(
        F.col("category_id").alias("cat_category_id"),
        F.col("name").alias("category_name"),
    )
    return (
        film.select("film_id")
        .join(bridge, F.col("film_id") == F.col("bridge_film_id"), "left")
        .join(names, F.col("category_id") == F.col("cat_category_id"), "left")
        .select("film_id", "category_id", "category_name")
    )


def copy_catalog(
    inventory: DataFrame, film: DataFrame, film_category: DataFrame, category: DataFrame
) -> DataFrame:
    """Copy -> film -> bridge -> category name, one row per copy and bridge row.

    Narrow on purpose: ``(copy_inventory_id, last_inventory_update, film_id,
    category_name)``.  ``film_id`` is the film table's (NULL when the copy's
    film is unknown); the film's wide text columns are joined later by
    ``film_id`` so they never ride along in a copy-sized dimension.
    """
    copy = inventory.select(
        F.col("inventory_id").alias("copy_inventory_id"),
        F.col("film_id").alias("copy_film_id"),
        F.col("last_update").alias("last_inventory_update"),
    )
    known = film.select("film_id")
    bridge = film_category.select(
        F.col("film_id").alias("bridge_film_id"),
        F.col("category_id").alias("bridge_category_id"),
    )
    names = category.select(
        F.col("category_id").alias("cat_category_id"),
        F.col("name").alias("category_name"),
    )
    return (
        copy.join(known, F.col("copy_film_id") == known["film_id"], "left")
        .join(bridge, known["film_id"] == F.col("bridge_film_id"), "left")
        .join(names, F.col("bridge_category_id") == F.col("cat_category_id"), "left")
        .select("copy_inventory_id", "last_inventory_update", known["film_id"], "category_name")
    )


def film_details(film: DataFrame) -> DataFrame:
    """The film's own columns keyed by ``details_film_id``."""
    return film.select(
        F.col("film_id").alias("details_film_id"),
        *[c for c in film.columns if c != "film_id"],
    )


def rentals_with_lookups(
    rentals: DataFrame,
    payments_by_rental: DataFrame,
    geography: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """The extract without the film's own columns: rental x matching payment x
    matching category row.

    ``rentals`` should already be reduced to current versions and filtered;
    ``payments_by_rental`` comes from ``unique_payments_by_rental``; the
    catalog from ``copy_catalog``.
    """
    fact = rentals.select(
        "rental_id",
        "rental_date",
        "return_date",
        F.col("last_update").alias("last_rental_update"),
        "customer_id",
        F.col("inventory_id").alias("rented_inventory_id"),
    )
    pay = payments_by_rental.select("rental_id", "payment_id", "amount", "payment_date")
    geo = geography.withColumnRenamed("customer_id", "geo_customer_id")
    return (
        fact.join(pay, "rental_id", "left")
        .join(geo, F.col("customer_id") == F.col("geo_customer_id"), "left")
        .join(catalog, F.col("rented_inventory_id") == F.col("copy_inventory_id"), "left")
        .withColumnRenamed("copy_inventory_id", "inventory_id")
        .drop("geo_customer_id", "rented_inventory_id")
    )


def join_film_details(rows: DataFrame, details: DataFrame) -> DataFrame:
    """Rows with the film's own columns, as ``film_details`` gives them."""
    return rows.join(details, F.col("film_id") == F.col("details_film_id"), "left").drop("details_film_id")


def denormalize_rentals(
    rentals: DataFrame,
    payments_by_rental: DataFrame,
    geography: DataFrame,
    catalog: DataFrame,
    film: DataFrame,
) -> DataFrame:
    """The wide extract: ``rentals_with_lookups`` and the film's columns."""
    rows = rentals_with_lookups(rentals, payments_by_rental, geography, catalog)
    return join_film_details(rows, film_details(film)).select([f.name for f in EXTRACT.fields])


def bronze_by_day(rows: DataFrame, film: DataFrame) -> DataFrame:
    """Bronze rows dealt by ``partition_date``, so that each day gets few files.

    ``rows`` come from ``rentals_with_lookups`` and have their day.  The film's
    texts are most of a bronze row.  A film table that every task can hold is
    therefore joined after the rows are dealt, and its texts are never
    shuffled; a larger one is joined before, as its join would take the rows
    out of their days again.
    """
    details = film_details(film)
    size = details.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    if size <= HELD_FILM_BYTES:
        found = join_film_details(rows.hint("rebalance", "partition_date"), F.broadcast(details))
    else:
        found = join_film_details(rows, details).hint("rebalance", "partition_date")
    return found.select([f.name for f in BRONZE.fields])


def join_customer_geography(
    rentals: DataFrame, customer_account: DataFrame, address: DataFrame, city: DataFrame
) -> DataFrame:
    """Each rental with its account's address and city (left joins)."""
    geo = customer_geography(customer_account, address, city).select(
        F.col("customer_id").alias("geo_customer_id"), "address_id", "city_id", "city"
    )
    return (
        rentals.select("rental_id", "customer_id")
        .join(geo, F.col("customer_id") == F.col("geo_customer_id"), "left")
        .select("rental_id", "customer_id", "address_id", "city_id", "city")
    )


def join_payments(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Rentals with one row per matching payment; unpaid rentals stay once."""
    pay = payments.where(F.col("rental_id").isNotNull()).select(
        "rental_id", "payment_id", "amount", "payment_date"
    )
    return rentals.select("rental_id").join(pay, "rental_id", "left")


def join_inventory_film(
    rentals: DataFrame, inventory: DataFrame, film: DataFrame
) -> DataFrame:
    """Each rental with its copy's film id and the film's title."""
    copy = inventory.select(
        F.col("inventory_id").alias("copy_inventory_id"), "film_id"
    )
    titles = film.select(F.col("film_id").alias("title_film_id"), "title")
    return (
        rentals.select("rental_id", "inventory_id")
        .join(copy, F.col("inventory_id") == F.col("copy_inventory_id"), "left")
        .join(titles, F.col("film_id") == F.col("title_film_id"), "left")
        .select("rental_id", "inventory_id", "film_id", "title")
    )


def qualified_projection(
    rentals: DataFrame, customer_account: DataFrame, address: DataFrame
) -> DataFrame:
    """Columns picked from rental, account and address by qualified name,
    clashing update stamps renamed after their table."""
    r = rentals.alias("r")
    c = customer_account.alias("c")
    a = address.alias("a")
    return (
        r.join(c, F.col("r.customer_id") == F.col("c.customer_id"), "left")
        .join(a, F.col("c.address_id") == F.col("a.address_id"), "left")
        .select(
            F.col("r.rental_id").alias("rental_id"),
            F.col("r.rental_date").alias("rental_date"),
            F.col("r.last_update").alias("last_rental_update"),
            F.col("c.customer_id").alias("customer_id"),
            F.col("c.first_name").alias("first_name"),
            F.col("c.last_update").alias("last_customer_update"),
            F.col("c.address_id").alias("address_id"),
            F.col("a.address").alias("address"),
            F.col("a.last_update").alias("last_address_update"),
        )
    )
