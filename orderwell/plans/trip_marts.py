"""Trip-mode marts and report analytics, each as a job of (spark, source_dir).

Marts read the trips once, into a cube of sums per day, vendor, channel and
zone. The fan-out of the vendor dimension (a trip repeats once per payment
segment of its vendor) is applied to the sums instead of by multiplying rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwell.functions.codes import TRIP_DATASET_KEY
from orderwell.functions.money import rounded_mean, rounded_units, to_units
from orderwell.operators import analytics, dimensions, marts, quality, staging
from orderwell.plans import inputs, trip_layers
from orderwell.plans.sql_text import (
    DIM_WEATHER, TRIP_CTES, exact_mean, round_mean, round_sum, units,
)
from orderwell.plans.trip_layers import (
    TRIP_MODE, staged_trips_unkeyed, staged_trips_with_hour, trip_cube, weighted_trip_cube,
)
from orderwell.sources.tables import Warehouse


def _kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.mart_kpis(weighted_trip_cube(inputs.trips(spark, source_dir)), unique_order_ids=True)


def trip_monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly KPI mart over the trip fact, stored as ``mart_kpis``."""
    return Warehouse.for_mode(spark, TRIP_MODE).replace(_kpis(spark, source_dir), "mart_kpis")


TRIP_MONTHLY_KPIS_SQL = f"""{TRIP_CTES}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       count(*) AS orders,
       count(DISTINCT customer_id) AS active_customers,
       {round_sum(f"sum(k * {units('net_revenue')})", 2)} AS revenue,
       {round_mean(f"sum(k * {units('net_revenue')})", "sum(k)", 2)} AS avg_order_value,
       {round_mean(f"sum(k * {units('trip_distance')})", "sum(CASE WHEN trip_distance IS NOT NULL THEN k END)", 3)}
         AS avg_trip_distance
FROM f GROUP BY 1"""


def trip_monthly_kpis_matched_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly KPIs over the segment-matched fact: each trip counts once.

    Every trip has exactly one match, so the join would change nothing.
    """
    cube = trip_cube(inputs.trips(spark, source_dir)).where(F.col("order_date").isNotNull())
    return marts.mart_kpis(cube, unique_order_ids=True)


MONTHLY_KPIS_ONE_ROW_PER_TRIP_SQL = f"""{TRIP_CTES}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       count(*) AS orders,
       count(DISTINCT customer_id) AS active_customers,
       {round_sum(f"sum({units('net_revenue')})", 2)} AS revenue,
       {round_mean(f"sum({units('net_revenue')})", "count(*)", 2)} AS avg_order_value,
       {round_mean(f"sum({units('trip_distance')})", "count(trip_distance)", 3)} AS avg_trip_distance
FROM st GROUP BY 1"""


def _segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.mart_segment_performance(weighted_trip_cube(inputs.trips(spark, source_dir)),
                                          unique_order_ids=True)


def trip_segment_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment mart per payment channel and pickup zone, stored as
    ``mart_segment_performance``."""
    return Warehouse.for_mode(spark, TRIP_MODE).replace(_segments(spark, source_dir),
                                                       "mart_segment_performance")


TRIP_SEGMENT_PERFORMANCE_SQL = f"""{TRIP_CTES}
SELECT channel AS payment_channel, CAST(pu_location_id AS VARCHAR) AS pickup_zone,
       {round_sum(f"sum(k * {units('net_revenue')})", 2)} AS revenue,
       count(*) AS orders,
       {round_mean(f"sum(k * {units('net_revenue')})", "sum(k)", 2)} AS avg_order_value,
       {round_mean(f"sum(k * {units('trip_distance')})", "sum(CASE WHEN trip_distance IS NOT NULL THEN k END)", 3)}
         AS avg_trip_distance
FROM f GROUP BY 1, 2"""


def top_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 highest-revenue segment rows with their position."""
    return marts.top_segments(_segments(spark, source_dir), 100)


TOP_SEGMENTS_SQL = f"""WITH m AS ({TRIP_SEGMENT_PERFORMANCE_SQL})
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, payment_channel, pickup_zone) AS INTEGER)
         AS position, *
FROM m ORDER BY position LIMIT 100"""


def _weather(spark: SparkSession, source_dir: str) -> DataFrame:
    return dimensions.dim_weather_daily(inputs.weather_days(spark, source_dir))


def _weather_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = weighted_trip_cube(inputs.trips(spark, source_dir))
    return marts.mart_weather_impact(fact, _weather(spark, source_dir))


def trip_weather_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather mart per pickup month, stored as ``mart_weather_impact``."""
    return Warehouse.for_mode(spark, TRIP_MODE).replace(_weather_impact(spark, source_dir),
                                                       "mart_weather_impact")


TRIP_WEATHER_IMPACT_SQL = f"""{TRIP_CTES},
w AS ({DIM_WEATHER}),
fw AS (SELECT f.*, w.temp_c_mean, w.precip_mm FROM f LEFT JOIN w ON f.order_date = w.pickup_date)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       {exact_mean(f"sum(k * {units('temp_c_mean')})", "sum(CASE WHEN temp_c_mean IS NOT NULL THEN k END)")}
         AS avg_temp_c,
       {exact_mean(f"sum(k * {units('precip_mm')})", "sum(CASE WHEN precip_mm IS NOT NULL THEN k END)")}
         AS avg_precip_mm,
       CAST(sum(k) AS BIGINT) AS rides,
       {round_sum(f"sum(k * {units('net_revenue')})", 2)} AS revenue,
       {round_mean(f"sum(k * {units('trip_distance')})", "sum(CASE WHEN trip_distance IS NOT NULL THEN k END)", 3)}
         AS avg_trip_distance
FROM fw GROUP BY 1"""


def hourly_pickup_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides, revenue and mean distance per hour of pickup."""
    return marts.hourly_profile(staged_trips_with_hour(inputs.trips(spark, source_dir)))


HOURLY_PICKUP_PROFILE_SQL = f"""{TRIP_CTES}
SELECT CAST(hour(pickup_ts) AS INTEGER) AS pickup_hour, count(*) AS rides,
       {round_sum(f"sum({units('net_revenue')})", 2)} AS revenue,
       {round_mean(f"sum({units('trip_distance')})", "count(trip_distance)", 3)} AS avg_trip_distance
FROM st GROUP BY 1"""


def approx_monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly trip KPIs with a sketch-based distinct count of vendors.

    Each staged trip is its own order, so orders are counted exactly.
    """
    return marts.approx_monthly_kpis(weighted_trip_cube(inputs.trips(spark, source_dir)), unique_order_ids=True)


def approx_segment_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged trips per payment channel and pickup zone; each trip is its own order."""
    return marts.approx_segment_orders(staged_trips_unkeyed(inputs.trips(spark, source_dir)), unique_order_ids=True)


def revenue_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Percent change of monthly revenue from the first to the last month."""
    return analytics.revenue_change(_kpis(spark, source_dir))


def revenue_change_sql(kpis: str) -> str:
    return f"""WITH k AS ({kpis}),
a AS (SELECT min(order_month) AS first_month, max(order_month) AS last_month,
             arg_min(revenue, order_month) AS first_revenue, arg_max(revenue, order_month) AS last_revenue,
             count(*) AS months FROM k)
SELECT first_month, last_month, first_revenue, last_revenue, months,
       CASE WHEN months < 2 THEN 0.0
            WHEN first_revenue IS NULL OR last_revenue IS NULL THEN NULL
            ELSE (last_revenue - first_revenue) / greatest(first_revenue, 1e-9) * 100 END AS revenue_change_pct
FROM a"""


REVENUE_CHANGE_SQL = revenue_change_sql(TRIP_MONTHLY_KPIS_SQL)


def revenue_hierarchy_channel_zone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue tree of the exported top segments: channel, then pickup zone."""
    top = marts.top_segments(_segments(spark, source_dir), 100)
    return analytics.revenue_hierarchy(top, ["payment_channel", "pickup_zone"])


REVENUE_HIERARCHY_CHANNEL_ZONE_SQL = f"""WITH t AS ({TOP_SEGMENTS_SQL})
SELECT 2 AS level, payment_channel, pickup_zone, revenue, avg_order_value FROM t
UNION ALL
SELECT 1 AS level, payment_channel, CAST(NULL AS VARCHAR) AS pickup_zone,
       CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CASE WHEN CAST(sum(CASE WHEN avg_order_value IS NOT NULL THEN CAST(revenue AS DECIMAL(18,2)) END) AS DOUBLE) <> 0
            THEN CAST(sum(CASE WHEN avg_order_value IS NOT NULL
                               THEN CAST(revenue AS DECIMAL(18,2)) * CAST(avg_order_value AS DECIMAL(18,2)) END)
                      AS DOUBLE)
                 / CAST(sum(CASE WHEN avg_order_value IS NOT NULL THEN CAST(revenue AS DECIMAL(18,2)) END) AS DOUBLE)
       END AS avg_order_value
FROM t GROUP BY payment_channel"""


def monthly_metric_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long monthly series: orders, active customers, revenue and precipitation.

    Both marts read one order cube, so the trips are aggregated once.
    """
    cube = weighted_trip_cube(inputs.trips(spark, source_dir))
    kpis = marts.mart_kpis(cube, unique_order_ids=True)
    return analytics.metric_series(kpis, marts.mart_weather_impact(cube, _weather(spark, source_dir)))


MONTHLY_METRIC_SERIES_SQL = f"""WITH k AS ({TRIP_MONTHLY_KPIS_SQL}), wi AS ({TRIP_WEATHER_IMPACT_SQL})
SELECT order_month, 'orders' AS metric, CAST(orders AS DOUBLE) AS value FROM k
UNION ALL SELECT order_month, 'active_customers', CAST(active_customers AS DOUBLE) FROM k
UNION ALL SELECT order_month, 'revenue', revenue FROM k
UNION ALL SELECT order_month, 'avg_precip_mm', avg_precip_mm FROM wi"""


def trip_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four checks of a trip build, over its stored raw orders; stored as ``quality_report``."""
    raw = trip_layers.conform_trips_to_orders(spark, source_dir)
    report = quality.quality_report(raw, staging.stage_orders(raw, rows_distinct=True))
    return Warehouse.for_mode(spark, trip_layers.TRIP_MODE).replace(report, "quality_report")


def check_negative_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged trips whose distance is still negative after cleaning."""
    return quality.check_below_min(staged_trips_unkeyed(inputs.trips(spark, source_dir)))


def report_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures of the trip build: fact records, failed checks, revenue change."""
    cube = weighted_trip_cube(inputs.trips(spark, source_dir))
    fact_count = cube.agg(F.sum("_w").alias("fact_records"))
    change = analytics.revenue_change(marts.mart_kpis(cube, unique_order_ids=True))
    report = trip_quality_report(spark, source_dir)
    return analytics.report_summary(TRIP_DATASET_KEY, fact_count, report, change)


def zone_daily_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides and revenue per pickup day and pickup zone (each staged trip once).

    Shows where demand concentrates; a zone holding a large share of pickups
    is aggregated map-side before the shuffle, so it does not load one task.
    """
    staged = staged_trips_unkeyed(inputs.trips(spark, source_dir))
    agg = staged.groupBy(F.col("order_date").alias("pickup_date"),
                         F.col("pu_location_id").cast("string").alias("pickup_zone")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rides"),
        F.sum(to_units("net_revenue")).alias("_rev"))
    return agg.select("pickup_date", "pickup_zone", "rides", rounded_units("_rev", 2).alias("revenue"))


ZONE_DAILY_DEMAND_SQL = f"""{TRIP_CTES}
SELECT order_date AS pickup_date, CAST(pu_location_id AS VARCHAR) AS pickup_zone, count(*) AS rides,
       {round_sum(f"sum({units('net_revenue')})", 2)} AS revenue
FROM st GROUP BY 1, 2"""


def payment_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup month and payment channel: rides and their share of the month's rides."""
    staged = staged_trips_unkeyed(inputs.trips(spark, source_dir))
    counts = staged.groupBy(F.trunc("order_date", "month").alias("order_month"), "channel").agg(
        F.count(F.lit(1)).cast("bigint").alias("rides"))
    # months x channels rows only: the window runs over the aggregate, not the trips
    total = F.sum("rides").over(Window.partitionBy("order_month"))
    return counts.select("order_month", F.col("channel").alias("payment_channel"), "rides",
                         (F.col("rides") / total).alias("ride_share"))


PAYMENT_MIX_BY_MONTH_SQL = f"""{TRIP_CTES},
c AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, channel, count(*) AS rides
      FROM st GROUP BY 1, 2)
SELECT order_month, channel AS payment_channel, rides,
       rides / sum(rides) OVER (PARTITION BY order_month) AS ride_share
FROM c"""


TRIP_QUALITY_REPORT_SQL = f"""{TRIP_CTES}
SELECT 'raw_order_duplicates' AS test, CAST(0 AS BIGINT) AS value
UNION ALL SELECT 'staging_null_net_revenue', CAST(count(*) FILTER (WHERE net_revenue IS NULL) AS BIGINT) FROM st
UNION ALL SELECT 'negative_distance_after_cleaning', CAST(count(*) FILTER (WHERE trip_distance < 0) AS BIGINT) FROM st
UNION ALL SELECT 'null_order_date_after_cleaning', CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) FROM st"""

CHECK_NEGATIVE_DISTANCE_SQL = f"""{TRIP_CTES}
SELECT 'negative_distance_after_cleaning' AS test, CAST(count(*) FILTER (WHERE trip_distance < 0) AS BIGINT) AS value
FROM st"""

REPORT_SUMMARY_SQL = f"""WITH c AS ({REVENUE_CHANGE_SQL}),
q AS ({TRIP_QUALITY_REPORT_SQL}),
n AS ({TRIP_CTES} SELECT CAST(coalesce(sum(k), 0) AS BIGINT) AS fact_records FROM f)
SELECT 'nyc_taxi_weather' AS dataset_key, n.fact_records,
       (SELECT CAST(count(*) FILTER (WHERE value > 0) AS BIGINT) FROM q) AS failed_checks,
       c.revenue_change_pct, printf('%.1f', c.revenue_change_pct) || '%' AS revenue_change_text
FROM c, n"""


def vendor_monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per pickup month and vendor (missing vendor as 0): trips, revenue, mean
    order value and mean distance, each staged trip counted once, to compare
    meter vendors over time."""
    staged = staged_trips_unkeyed(inputs.trips(spark, source_dir)).withColumn(
        "order_month", F.trunc("order_date", "month"))
    cube = marts.order_cube(staged, ["order_month", "customer_id"])
    return cube.select(
        "order_month", F.col("customer_id").alias("vendor_id"),
        F.col("_n").cast("bigint").alias("trips"),
        rounded_units("_rev", 2).alias("revenue"),
        rounded_mean("_rev", "_rev_n", 2).alias("avg_order_value"),
        rounded_mean("_dist", "_dist_n", 3).alias("avg_trip_distance"),
    )


VENDOR_MONTHLY_KPIS_SQL = f"""{TRIP_CTES}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, customer_id AS vendor_id, count(*) AS trips,
       {round_sum(f"sum({units('net_revenue')})", 2)} AS revenue,
       {round_mean(f"sum({units('net_revenue')})", "count(net_revenue)", 2)} AS avg_order_value,
       {round_mean(f"sum({units('trip_distance')})", "count(trip_distance)", 3)} AS avg_trip_distance
FROM st GROUP BY 1, 2"""
