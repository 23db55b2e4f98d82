"""Mapping source feeds onto the shared order and customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.functions.codes import (
    TRIP_COUNTRY, TRIP_PRODUCT_CATEGORY, TRIP_SIGNUP_DATE, UNKNOWN_LOCATION,
    payment_channel, vendor_key,
)
from orderwell.functions.money import clean_double
from orderwell.operators.ranking import assign_surrogate_key, number_rows
from orderwell.schemas import CUSTOMER_COLUMNS, RAW_ORDER_SCHEMA, TRIP_ONLY_ORDER_COLUMNS


# The trip columns that an order is made of.
ORDER_SOURCES = ["VendorID", "tpep_pickup_datetime", "payment_type", "fare_amount", "total_amount", "trip_distance",
                 "PULocationID", "DOLocationID"]


def _zero_if_missing(c: str):
    return F.coalesce(clean_double(c), F.lit(0.0))


def _location(c: str):
    return F.coalesce(F.col(c).cast("bigint"), F.lit(UNKNOWN_LOCATION).cast("bigint"))


def trips_to_orders(trips: DataFrame, id_col: str | None = "order_id") -> DataFrame:
    """Map keyed trip rows (with ``id_col``) to the 14-column raw order record.

    Missing vendor becomes customer 0, missing fare, total and distance become
    0, missing zones -1; the payment code becomes the channel. With ``id_col``
    None the order id is left NULL: aggregates that only count trips do not
    need the dense key and so skip the shuffles that build it.
    """
    order_id = F.col(id_col) if id_col else F.lit(None)
    return trips.select(
        order_id.cast("bigint").alias("order_id"),
        vendor_key("VendorID").alias("customer_id"),
        F.col("tpep_pickup_datetime").alias("order_date"),
        F.lit(TRIP_PRODUCT_CATEGORY).alias("product_category"),
        payment_channel("payment_type").alias("channel"),
        F.lit(1).cast("bigint").alias("quantity"),
        _zero_if_missing("fare_amount").alias("unit_price"),
        _zero_if_missing("fare_amount").alias("gross_revenue"),
        F.lit(0.0).alias("discount_rate"),
        _zero_if_missing("total_amount").alias("net_revenue"),
        _zero_if_missing("trip_distance").alias("trip_distance"),
        _location("PULocationID").alias("pu_location_id"),
        _location("DOLocationID").alias("do_location_id"),
        F.to_date(F.col("tpep_pickup_datetime")).alias("pickup_date"),
    )


def conform_trip_orders(trips: DataFrame, total: int | None = None) -> DataFrame:
    """Raw orders layer of a trip build: dense order ids 1..N, then the order mapping."""
    return trips_to_orders(assign_surrogate_key(trips, "order_id", total=total))


def number_trip_orders(trips: DataFrame) -> DataFrame:
    """Raw orders as from :func:`conform_trip_orders`, with ids in another order.

    They follow from the values that make an order, so the other trip columns are not read.
    """
    return trips_to_orders(number_rows(trips.select(*ORDER_SOURCES), "order_id"))


def trips_to_customers(trips: DataFrame) -> DataFrame:
    """One customer row per distinct (vendor, payment segment) seen in any trip.

    A vendor seen with several payment types gets several rows.
    """
    return trips.select(
        vendor_key("VendorID").alias("customer_id"),
        F.to_timestamp_ntz(F.lit(TRIP_SIGNUP_DATE)).alias("signup_date"),
        payment_channel("payment_type").alias("segment"),
        F.lit(TRIP_COUNTRY).alias("country"),
    ).distinct()


def pad_order_columns(orders: DataFrame) -> DataFrame:
    """Give an order feed every raw-order column, trip-only ones as typed NULLs."""
    present = set(orders.columns)
    cols = []
    for field in RAW_ORDER_SCHEMA.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in TRIP_ONLY_ORDER_COLUMNS:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"order feed lacks required column {field.name}")
    return orders.select(*cols)


def land_retail_orders(orders: DataFrame) -> DataFrame:
    """Raw orders layer of a retail build: the export in the order record.

    Values are unchanged except NaN net revenue becomes NULL; labels are not
    trimmed or recased; trip-only columns are typed NULLs.
    """
    return pad_order_columns(orders.withColumn("net_revenue", clean_double("net_revenue")))


def retail_customers_layer(customers: DataFrame) -> DataFrame:
    """Raw and dimension customer layer of a retail build: the export, projected."""
    return customers.select(*CUSTOMER_COLUMNS)
