"""Schemas of the source tables and of the stored layers.

Layers are always read back with their declared schema, so a partition
column keeps its declared type and an empty layer still reads as an empty
table instead of failing schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

RENTAL = T.StructType(
    [
        T.StructField("rental_id", T.LongType()),
        T.StructField("rental_date", T.TimestampNTZType()),
        T.StructField("inventory_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("return_date", T.TimestampNTZType()),
        T.StructField("staff_id", T.IntegerType()),
        T.StructField("last_update", T.TimestampNTZType()),
    ]
)

PAYMENT = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("staff_id", T.IntegerType()),
        T.StructField("rental_id", T.LongType()),
        T.StructField("amount", T.DecimalType(5, 2)),
        T.StructField("payment_date", T.TimestampNTZType()),
    ]
)

CUSTOMER_ACCOUNT = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("store_id", T.IntegerType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("address_id", T.LongType()),
        T.StructField("activebool", T.BooleanType()),
        T.StructField("create_date", T.DateType()),
        T.StructField("last_update", T.TimestampNTZType()),
        T.StructField("active", T.IntegerType()),
    ]
)

# The wide, denormalized extract: one row per rental x payment x film category.
EXTRACT = T.StructType(
    [
        T.StructField("rental_id", T.LongType()),
        T.StructField("rental_date", T.TimestampNTZType()),
        T.StructField("return_date", T.TimestampNTZType()),
        T.StructField("last_rental_update", T.TimestampNTZType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("activebool", T.BooleanType()),
        T.StructField("active", T.IntegerType()),
        T.StructField("create_date", T.DateType()),
        T.StructField("last_customer_update", T.TimestampNTZType()),
        T.StructField("address_id", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("address2", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("last_address_update", T.TimestampNTZType()),
        T.StructField("city_id", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("payment_id", T.LongType()),
        T.StructField("amount", T.DecimalType(5, 2)),
        T.StructField("payment_date", T.TimestampNTZType()),
        T.StructField("inventory_id", T.LongType()),
        T.StructField("last_inventory_update", T.TimestampNTZType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("film_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("language_id", T.IntegerType()),
        T.StructField("rental_duration", T.IntegerType()),
        T.StructField("rental_rate", T.DecimalType(4, 2)),
        T.StructField("length", T.IntegerType()),
        T.StructField("replacement_cost", T.DecimalType(5, 2)),
        T.StructField("rating", T.StringType()),
        T.StructField("last_update", T.TimestampNTZType()),
        T.StructField("special_features", T.ArrayType(T.StringType())),
        T.StructField("fulltext", T.StringType()),
    ]
)

BRONZE = T.StructType(EXTRACT.fields + [T.StructField("partition_date", T.DateType())])

SILVER = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in BRONZE.fields]
    + [T.StructField("report_date", T.StringType())]
)

# Warehouse (gold) names of the lake columns.  These names are the published
# interface of the gold table, listed in extract order.
WAREHOUSE_NAMES: dict[str, str] = {
    "rental_id": "transactionId",
    "rental_date": "transactionDate",
    "return_date": "returnDate",
    "customer_id": "customerId",
    "first_name": "customerName",
    "last_name": "customerSurname",
    "email": "customerEmail",
    "activebool": "activeBool",
    "create_date": "customerJoinDate",
    "address_id": "customerAddressId",
    "address": "customerAddress",
    "address2": "customerAddress2",
    "district": "customerDistrict",
    "postal_code": "customerPostal",
    "phone": "customerPhone",
    "city_id": "customerCityId",
    "city": "customerCity",
    "payment_id": "paymentId",
    "amount": "paymentAmount",
    "payment_date": "paymentDate",
    "inventory_id": "inventoryId",
    "category_name": "categoryName",
    "film_id": "filmId",
    "title": "filmTitle",
    "description": "filmDesc",
    "release_year": "filmRelease",
    "language_id": "filmLanguage",
    "rental_duration": "transactionDuration",
    "rental_rate": "transactionRate",
    "length": "filmLength",
    "replacement_cost": "filmCost",
    "rating": "filmRating",
    "last_update": "filmUpdate",
    "special_features": "filmFeatures",
    "fulltext": "filmFulltext",
    "report_date": "reportDate",
    "partition_date": "partitionDate",
}

# Update stamps of the rental, account, address and copy that gold drops;
# the film's own stamp stays.
AUDIT_COLUMNS = (
    "last_rental_update",
    "last_customer_update",
    "last_address_update",
    "last_inventory_update",
)

GOLD = T.StructType(
    [
        T.StructField(WAREHOUSE_NAMES.get(f.name, f.name), T.StringType())
        for f in SILVER.fields
        if f.name not in AUDIT_COLUMNS
    ]
)

# Gold keeps silver order except that the day partition closes the row.
GOLD = T.StructType(
    [f for f in GOLD.fields if f.name != "partitionDate"]
    + [T.StructField("partitionDate", T.StringType())]
)
