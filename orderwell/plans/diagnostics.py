"""Diagnostic jobs over the raw inputs: defect profiles, dimension fan-out and
layer row counts, each as a job of (spark, source_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.functions.codes import payment_channel, vendor_key
from orderwell.functions.money import to_units
from orderwell.operators import quality
from orderwell.operators.drift import value_drift
from orderwell.plans import inputs
from orderwell.plans.sql_text import ALL_TRIPS, CHANNEL, TRIPS, units
from orderwell.sources.trips import DEFAULT_TRIP_TABLES, file_month


def raw_trip_exception_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per monthly trip file: rows, missing pickup, vendor and total, negative
    distance, and pickups outside the month the file is named for."""
    trips = inputs.trips(spark, source_dir, with_source=True)
    return quality.raw_trip_exception_counts(trips, {t: file_month(t) for t in DEFAULT_TRIP_TABLES})


RAW_TRIP_EXCEPTION_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS source, count(*) AS rows,
       count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickup,
       count(*) FILTER (WHERE VendorID IS NULL) AS null_vendor,
       count(*) FILTER (WHERE total_amount IS NULL) AS null_total_amount,
       count(*) FILTER (WHERE trip_distance < 0) AS negative_distance,
       count(*) FILTER (WHERE CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) <> DATE '{file_month(t)}')
         AS pickup_outside_file_month
FROM ({TRIPS.format(table=t)})""" for t in DEFAULT_TRIP_TABLES)


def dimension_key_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer keys with more than one dimension row, in trip and retail mode."""
    trips = quality.dimension_key_fanout(quality.trip_dimension_pairs(inputs.trips(spark, source_dir)), "trips")
    retail = quality.dimension_key_fanout(inputs.retail_customers(spark, source_dir), "retail")
    return trips.unionByName(retail)


DIMENSION_KEY_FANOUT_SQL = f"""WITH trips AS ({ALL_TRIPS}),
p AS (SELECT DISTINCT coalesce(VendorID, 0) AS customer_id, {CHANNEL} AS segment FROM trips)
SELECT 'trips' AS mode, customer_id, count(*) AS dimension_rows FROM p GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'retail', customer_id, count(*) FROM retail_customers GROUP BY 2 HAVING count(*) > 1"""


def layer_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the raw customer, raw order, staged order and fact layers of a
    trip build, counted in one pass without materialising the layers.

    A customer row is a pair of vendor and segment, and a staged trip has one
    fact row per segment of its vendor.
    """
    pairs = inputs.trips(spark, source_dir).groupBy(
        vendor_key("VendorID").alias("customer_id"), payment_channel("payment_type").alias("segment")).agg(
        F.count(F.lit(1)).alias("trips"), F.count("tpep_pickup_datetime").alias("staged"))
    vendors = pairs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("segments"), F.sum("trips").alias("trips"), F.sum("staged").alias("staged"))
    rows = lambda total, layer: F.coalesce(F.sum(total), F.lit(0)).cast("bigint").alias(layer)
    totals = vendors.agg(rows("segments", "raw_customers"), rows("trips", "raw_orders"), rows("staged", "stg_orders"),
                         rows(F.col("staged") * F.col("segments"), "fct_orders"))
    return totals.unpivot([], totals.columns, "layer", "rows")


LAYER_ROW_COUNTS_SQL = f"""WITH trips AS ({ALL_TRIPS}),
p AS (SELECT DISTINCT coalesce(VendorID, 0) AS customer_id, {CHANNEL} AS segment FROM trips),
k AS (SELECT customer_id, count(*) AS k FROM p GROUP BY 1),
st AS (SELECT coalesce(VendorID, 0) AS customer_id FROM trips WHERE tpep_pickup_datetime IS NOT NULL)
SELECT 'raw_customers' AS layer, CAST(count(*) AS BIGINT) AS rows FROM p
UNION ALL SELECT 'raw_orders', count(*) FROM trips
UNION ALL SELECT 'stg_orders', count(*) FROM st
UNION ALL SELECT 'fct_orders', CAST(coalesce(sum(k), 0) AS BIGINT) FROM st JOIN k USING (customer_id)"""


# Fare parts and surcharges that make up a trip's total, in file order.
FARE_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
              "congestion_surcharge", "airport_fee"]


def fare_component_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per monthly trip file: trips whose total differs from the sum of its fare
    parts and surcharges (a missing part counts as 0) by more than half a cent,
    and refunds (negative totals). Sums are exact in integer units."""
    trips = inputs.trips(spark, source_dir, with_source=True)
    parts = None
    for p in FARE_PARTS:
        u = F.coalesce(to_units(p), F.lit(0).cast("bigint"))
        parts = u if parts is None else parts + u
    total = to_units("total_amount")
    return trips.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count(total).cast("bigint").alias("with_total"),
        F.count_if(F.abs(total - parts) > 50).cast("bigint").alias("total_mismatch"),
        F.count_if(total < 0).cast("bigint").alias("refunds"),
    )


_PARTS_SQL = " + ".join(f"coalesce({units(p)}, 0)" for p in FARE_PARTS)

FARE_COMPONENT_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS source, count(*) AS rows, count(total_amount) AS with_total,
       count(*) FILTER (WHERE abs({units('total_amount')} - ({_PARTS_SQL})) > 50) AS total_mismatch,
       count(*) FILTER (WHERE total_amount < 0) AS refunds
FROM ({TRIPS.format(table=t)})""" for t in DEFAULT_TRIP_TABLES)


def trip_duration_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per monthly trip file and pickup month: trips with both times, mean
    duration in minutes over trips that end after they start (exact, rounded
    half away from zero to two places), drop-offs before the pickup, and trips
    lasting more than a day."""
    trips = inputs.trips(spark, source_dir, with_source=True).where(
        F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull())
    secs = F.timestamp_diff("SECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
    agg = trips.groupBy("source", F.trunc("tpep_pickup_datetime", "month").alias("pickup_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.sum(F.when(secs >= 0, secs)).alias("_secs"),
        F.count_if(secs >= 0).alias("_n"),
        F.count_if(secs < 0).cast("bigint").alias("dropoff_before_pickup"),
        F.count_if(secs > 86400).cast("bigint").alias("over_one_day"),
    )
    # minutes to two places: seconds x 100 / 60, rounded half away from zero
    mean = F.expr("CASE WHEN _n = 0 THEN NULL ELSE "
                  "CAST((2 * 100 * _secs + 60 * _n) div (2 * 60 * _n) AS DOUBLE) / 100 END")
    return agg.select("source", "pickup_month", "trips", mean.alias("avg_duration_min"),
                      "dropoff_before_pickup", "over_one_day")


TRIP_DURATION_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS source, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) AS pickup_month,
       count(*) AS trips,
       CASE WHEN count(*) FILTER (WHERE d >= 0) = 0 THEN NULL
            ELSE CAST((2 * 100 * sum(d) FILTER (WHERE d >= 0) + 60 * count(*) FILTER (WHERE d >= 0))
                      // (2 * 60 * count(*) FILTER (WHERE d >= 0)) AS DOUBLE) / 100 END AS avg_duration_min,
       count(*) FILTER (WHERE d < 0) AS dropoff_before_pickup,
       count(*) FILTER (WHERE d > 86400) AS over_one_day
FROM (SELECT *, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS d
      FROM ({TRIPS.format(table=t)})
      WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL)
GROUP BY 2""" for t in DEFAULT_TRIP_TABLES)


DRIFT_COLUMNS = ["passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee"]


def trip_value_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per numeric column, how far its values in the newest monthly file lie from those in the one before."""
    before, after = (inputs.trips(spark, source_dir, tables=(table,)) for table in DEFAULT_TRIP_TABLES)
    return value_drift(before, after, DRIFT_COLUMNS)


TRIP_VALUE_DRIFT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, any_value(na) AS values_before, any_value(nb) AS values_after,
       max(abs(ca / nullif(na, 0) - cb / nullif(nb, 0))) AS distance
FROM (SELECT sum(a) OVER (ORDER BY v) AS ca, sum(b) OVER (ORDER BY v) AS cb, sum(a) OVER () AS na, sum(b) OVER () AS nb
      FROM (SELECT v, CAST(sum(a) AS BIGINT) AS a, CAST(sum(1 - a) AS BIGINT) AS b FROM (
              SELECT CAST({c} AS DOUBLE) AS v, 1 AS a FROM trips_2023_01 UNION ALL
              SELECT CAST({c} AS DOUBLE), 0 FROM trips_2023_02) WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY v))""" for c in DRIFT_COLUMNS)
