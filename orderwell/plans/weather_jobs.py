"""Weather jobs: document scanning, the daily dimension and weather-demand
analytics, each as a job of (spark, source_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.operators import analytics, dimensions, marts, quality
from orderwell.operators.joins import dimension_join
from orderwell.plans import inputs
from orderwell.plans.sql_text import ALL_TRIPS, DIM_WEATHER, TRIP_CTES, WEATHER_DAYS, round_sum, units
from orderwell.plans.trip_layers import TRIP_MODE, staged_trips_unkeyed
from orderwell.sources.tables import Warehouse


def scan_weather_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per weather document and listed day."""
    return inputs.weather_days(spark, source_dir)


SCAN_WEATHER_DOCUMENTS_SQL = f"""
SELECT fetched_at, day, temp AS temperature_2m_mean, precip AS precipitation_sum, snow AS snowfall_sum
FROM ({WEATHER_DAYS})"""


def dim_weather_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily weather dimension from the latest fetch per day, stored as ``dim_weather_daily``."""
    dim = dimensions.dim_weather_daily(inputs.weather_days(spark, source_dir))
    return Warehouse.for_mode(spark, TRIP_MODE).replace(dim, "dim_weather_daily")


DIM_WEATHER_DAILY_SQL = DIM_WEATHER


def _daily(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = staged_trips_unkeyed(inputs.trips(spark, source_dir))
    weather = dimensions.dim_weather_daily(inputs.weather_days(spark, source_dir))
    return marts.daily_rides_weather(staged, weather)


def daily_rides_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides and revenue per pickup day beside that day's weather."""
    return _daily(spark, source_dir).drop("revenue_exact")


DAILY_RIDES_WEATHER_SQL = f"""{TRIP_CTES},
w AS ({DIM_WEATHER}),
d AS (SELECT order_date AS pickup_date, count(*) AS rides,
             {round_sum(f"sum({units('net_revenue')})", 2)} AS revenue
      FROM st GROUP BY 1)
SELECT d.pickup_date, d.rides, d.revenue, w.temp_c_mean, w.precip_mm, w.snow_mm
FROM d LEFT JOIN w USING (pickup_date)"""


def weather_demand_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlations of daily rides and revenue with precipitation and temperature."""
    return analytics.weather_correlation(_daily(spark, source_dir))


WEATHER_DEMAND_CORRELATION_SQL = f"""{TRIP_CTES},
w AS ({DIM_WEATHER}),
d AS (SELECT order_date AS pickup_date, count(*) AS rides,
             CAST(sum({units('net_revenue')}) AS DOUBLE) / 10000 AS revenue
      FROM st GROUP BY 1),
j AS (SELECT d.rides, d.revenue, w.temp_c_mean, w.precip_mm FROM d JOIN w USING (pickup_date)
      WHERE w.temp_c_mean IS NOT NULL AND w.precip_mm IS NOT NULL)
SELECT count(*) AS days,
       CASE WHEN count(*) >= 2 AND var_pop(rides) > 0 AND var_pop(precip_mm) > 0 THEN corr(rides, precip_mm) END
         AS corr_rides_precip,
       CASE WHEN count(*) >= 2 AND var_pop(revenue) > 0 AND var_pop(precip_mm) > 0 THEN corr(revenue, precip_mm) END
         AS corr_revenue_precip,
       CASE WHEN count(*) >= 2 AND var_pop(rides) > 0 AND var_pop(temp_c_mean) > 0 THEN corr(rides, temp_c_mean) END
         AS corr_rides_temp
FROM j"""


def weather_demand_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares fit of daily rides on precipitation and temperature."""
    return analytics.weather_regression(_daily(spark, source_dir))


def unmatched_weather_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pickup days with trips but no weather document listing the day."""
    staged = staged_trips_unkeyed(inputs.trips(spark, source_dir)).select(
        F.col("order_date").alias("pickup_date"))
    listed = inputs.weather_days(spark, source_dir).selectExpr("day AS pickup_date")
    return quality.unmatched_days(staged, listed)


UNMATCHED_WEATHER_DAYS_SQL = f"""{TRIP_CTES},
listed AS (SELECT DISTINCT day FROM ({WEATHER_DAYS}))
SELECT order_date AS pickup_date, count(*) AS rides FROM st
WHERE order_date NOT IN (SELECT day FROM listed)
GROUP BY 1"""


# Days that weather may be carried forward.
CARRIED_DAYS = 7


def fill_trip_weather_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trip with the weather of its day, or of the newest earlier day within a week."""
    trips = inputs.trips(spark, source_dir).where("tpep_pickup_datetime is not null").select(
        F.col("tpep_pickup_datetime").alias("pickup_at"), "PULocationID", "total_amount",
        F.to_date("tpep_pickup_datetime").alias("pickup_date"))
    carried = dimensions.carried_weather(dimensions.dim_weather_daily(inputs.weather_days(spark, source_dir)), CARRIED_DAYS)
    return dimension_join(trips, carried, ["pickup_date"], "left").select(
        "pickup_at", "PULocationID", "total_amount", "weather_date", "temp_c_mean", "precip_mm")


FILL_TRIP_WEATHER_GAPS_SQL = f"""WITH w AS (
  SELECT pickup_date, temp_c_mean, precip_mm FROM ({DIM_WEATHER}) WHERE temp_c_mean IS NOT NULL AND precip_mm IS NOT NULL)
SELECT t.tpep_pickup_datetime AS pickup_at, t.PULocationID, t.total_amount,
       CASE WHEN w.pickup_date >= CAST(t.tpep_pickup_datetime AS DATE) - {CARRIED_DAYS} THEN w.pickup_date END AS weather_date,
       CASE WHEN w.pickup_date >= CAST(t.tpep_pickup_datetime AS DATE) - {CARRIED_DAYS} THEN w.temp_c_mean END AS temp_c_mean,
       CASE WHEN w.pickup_date >= CAST(t.tpep_pickup_datetime AS DATE) - {CARRIED_DAYS} THEN w.precip_mm END AS precip_mm
FROM (SELECT * FROM ({ALL_TRIPS}) WHERE tpep_pickup_datetime IS NOT NULL) t
ASOF LEFT JOIN w ON CAST(t.tpep_pickup_datetime AS DATE) >= w.pickup_date"""
