"""Questions about any period, answered from small stored summaries of every day.

The summaries are sketches that merge: those of several days give the sketch of the
whole period. They are stored once per landed export, and no question reads the
exports again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.plans import inputs
from orderwell.plans.builds import TRIP_MODE
from orderwell.plans.retail_jobs import RETAIL_MODE
from orderwell.sources.tables import Warehouse

# log2 of the entries of a customer sketch: shared customers come out within 0.3 % of
# all customers of both periods (twice the standard error), small sets exactly.
CUSTOMER_SKETCH_LG_K = 16
# Size of a fare sketch; its quantiles lie within 0.4 % of the rank asked for.
FARE_SKETCH_K = 800
FARE_RANGES = (("2023-01-01", "2023-01-31"), ("2023-02-01", "2023-02-28"), ("2023-01-15", "2023-02-14"))


def daily_customers(orders: DataFrame) -> DataFrame:
    """order_day and a sketch of the customers who ordered on it."""
    return (orders.where("customer_id is not null and order_date is not null")
                  .groupBy(F.to_date("order_date").alias("order_day"))
                  .agg(F.theta_sketch_agg("customer_id", CUSTOMER_SKETCH_LG_K).alias("customers")))


def shared_customers(daily: DataFrame) -> DataFrame:
    """For every two calendar months in ``daily``: customers of both, and of at least one."""
    months = (daily.groupBy(F.trunc("order_day", "month").alias("month"))
                   .agg(F.theta_union_agg("customers", CUSTOMER_SKETCH_LG_K).alias("customers")).checkpoint())
    side = lambda name: months.select(F.col("month").alias(f"month_{name}"), F.col("customers").alias(name))
    # one row per calendar month on both sides
    pairs = side("a").join(side("b"), F.col("month_a") < F.col("month_b"))
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("bigint")
    return pairs.select("month_a", "month_b", size(F.theta_intersection("a", "b")).alias("customers_both"),
                        size(F.theta_union("a", "b", CUSTOMER_SKETCH_LG_K)).alias("customers_either"))


def customers_shared_between_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers that any two months have in common, estimated from stored daily sketches."""
    orders = inputs.retail_orders(spark, source_dir)
    return shared_customers(Warehouse.for_mode(spark, RETAIL_MODE).replace(daily_customers(orders), "daily_customers"))


CUSTOMERS_SHARED_BETWEEN_MONTHS_SQL = """
WITH m AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS month, customer_id FROM retail_orders
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
n AS (SELECT month, count(*) AS n FROM m GROUP BY 1)
SELECT a.month AS month_a, b.month AS month_b, count(y.customer_id) AS customers_both,
       any_value(a.n) + any_value(b.n) - count(y.customer_id) AS customers_either
FROM n a JOIN n b ON a.month < b.month JOIN m x ON x.month = a.month
LEFT JOIN m y ON y.month = b.month AND y.customer_id = x.customer_id
GROUP BY 1, 2"""


def daily_fares(trips: DataFrame) -> DataFrame:
    """pickup_zone, pickup_day and a sketch of the fares."""
    fare = F.nanvl("fare_amount", F.lit(None).cast("double"))
    return (trips.where(fare.isNotNull() & F.col("tpep_pickup_datetime").isNotNull())
                 .groupBy(F.coalesce(F.col("PULocationID").cast("string"), F.lit("-1")).alias("pickup_zone"),
                          F.to_date("tpep_pickup_datetime").alias("pickup_day"))
                 .agg(F.kll_sketch_agg_double("fare_amount", FARE_SKETCH_K).alias("fares")))


def fare_quantiles(daily: DataFrame, ranges: tuple[tuple[str, str], ...]) -> DataFrame:
    """Count, median and 99th percentile of the fares of every zone, for ranges of days, ends included."""
    asked = daily.sparkSession.createDataFrame(list(ranges), "a string, b string").select(
        F.to_date("a").alias("range_start"), F.to_date("b").alias("range_end"))
    within = daily.join(F.broadcast(asked), F.col("pickup_day").between(F.col("range_start"), F.col("range_end")))
    merged = within.groupBy("range_start", "range_end", "pickup_zone").agg(F.kll_merge_agg_double("fares").alias("sketch"))
    at = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    return merged.select("range_start", "range_end", "pickup_zone", F.kll_sketch_get_n_double("sketch").alias("fares"),
                         at(0.5).alias("median_fare"), at(0.99).alias("p99_fare"))


def zone_fare_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 99th percentile fare per pickup zone for several ranges of days."""
    daily = Warehouse.for_mode(spark, TRIP_MODE).replace(daily_fares(inputs.trips(spark, source_dir)), "daily_fares")
    return fare_quantiles(daily, FARE_RANGES)
