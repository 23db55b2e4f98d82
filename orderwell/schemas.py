"""Table schemas of the warehouse, as explicit Spark schemas and column lists."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 columns of a monthly trip file and the type each is read as.
TRIP_SCHEMA = T.StructType([
    T.StructField("VendorID", T.LongType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.DoubleType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.LongType()),
    T.StructField("DOLocationID", T.LongType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("airport_fee", T.DoubleType()),
])
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

# Raw orders layer: the 14-column order record shared by both build modes.
RAW_ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("gross_revenue", T.DoubleType()),
    T.StructField("discount_rate", T.DoubleType()),
    T.StructField("net_revenue", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("pu_location_id", T.LongType()),
    T.StructField("do_location_id", T.LongType()),
    T.StructField("pickup_date", T.DateType()),
])
RAW_ORDER_COLUMNS = [f.name for f in RAW_ORDER_SCHEMA.fields]

# Columns a retail export lacks; they are padded with typed NULLs.
TRIP_ONLY_ORDER_COLUMNS = ["trip_distance", "pu_location_id", "do_location_id", "pickup_date"]

STAGED_ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "pickup_date", "product_category",
    "channel", "quantity", "trip_distance", "unit_price", "gross_revenue",
    "discount_rate", "net_revenue", "pu_location_id", "do_location_id",
]

FACT_ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "order_month", "pickup_hour",
    "product_category", "channel", "quantity", "trip_distance", "unit_price",
    "discount_rate", "net_revenue", "pu_location_id", "do_location_id",
    "segment", "country",
]

CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("signup_date", T.TimestampNTZType()),
    T.StructField("segment", T.StringType()),
    T.StructField("country", T.StringType()),
])
CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_SCHEMA.fields]

RETAIL_ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "product_category", "channel",
    "quantity", "unit_price", "gross_revenue", "discount_rate", "net_revenue",
]

WEATHER_DAILY_SCHEMA = T.StructType([
    T.StructField("pickup_date", T.DateType()),
    T.StructField("temp_c_mean", T.DoubleType()),
    T.StructField("precip_mm", T.DoubleType()),
    T.StructField("snow_mm", T.DoubleType()),
])

# Measures of a weather document's ``daily`` member, in document order.
WEATHER_MEASURES = ["temperature_2m_mean", "precipitation_sum", "snowfall_sum"]

WEATHER_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("daily_units", T.StructType(
        [T.StructField("time", T.StringType())]
        + [T.StructField(m, T.StringType()) for m in WEATHER_MEASURES])),
    T.StructField("daily", T.StructType(
        [T.StructField("time", T.ArrayType(T.StringType()))]
        + [T.StructField(m, T.ArrayType(T.DoubleType())) for m in WEATHER_MEASURES])),
])

KPI_SCHEMA = T.StructType([
    T.StructField("order_month", T.DateType()),
    T.StructField("orders", T.LongType()),
    T.StructField("active_customers", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("avg_order_value", T.DoubleType()),
    T.StructField("avg_trip_distance", T.DoubleType()),
])

SEGMENT_SCHEMA = T.StructType([
    T.StructField("payment_channel", T.StringType()),
    T.StructField("pickup_zone", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("orders", T.LongType()),
    T.StructField("avg_order_value", T.DoubleType()),
    T.StructField("avg_trip_distance", T.DoubleType()),
])

WEATHER_IMPACT_SCHEMA = T.StructType([
    T.StructField("order_month", T.DateType()),
    T.StructField("avg_temp_c", T.DoubleType()),
    T.StructField("avg_precip_mm", T.DoubleType()),
    T.StructField("rides", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("avg_trip_distance", T.DoubleType()),
])

CHECK_SCHEMA = T.StructType([
    T.StructField("test", T.StringType()),
    T.StructField("value", T.LongType()),
])
