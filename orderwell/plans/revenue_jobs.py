"""Revenue jobs: what changed it, whom it depends on, what cleaning does to it and
what a trip should have cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.functions.codes import UNKNOWN_LOCATION, payment_channel
from orderwell.functions.money import clean_double, half_up_quotient, rounded_units, to_units
from orderwell.operators import analytics, conform, fares, quality, staging
from orderwell.plans import inputs
from orderwell.plans.sql_text import ALL_TRIPS, CHANNEL, STAGED_RETAIL, round_sum, units

# Pickups from the first day on are "before", those from the second on "after".
BEFORE, AFTER, END = "2023-01-01", "2023-02-01", "2023-03-01"


def revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payment channel and pickup zone, how much of the revenue change from
    January to February comes from the number of rides and how much from revenue
    per ride.

    The volume effect is the change in rides at the earlier revenue per ride; the
    rate effect is the rest, so both add up to the change to the cent.
    """
    pickup = F.col("tpep_pickup_datetime")
    day = lambda text: F.lit(text).cast("timestamp_ntz")
    trips = inputs.trips(spark, source_dir).where((pickup >= day(BEFORE)) & (pickup < day(END)))
    later = pickup >= day(AFTER)
    cents = F.coalesce(F.rint(clean_double("total_amount") * 100).cast("bigint"), F.lit(0))
    sums = trips.groupBy(
        payment_channel("payment_type").alias("payment_channel"),
        F.coalesce(F.col("PULocationID").cast("string"), F.lit(str(UNKNOWN_LOCATION))).alias("pickup_zone")).agg(
        F.count_if(~later).alias("rides_before"), F.count_if(later).alias("rides_after"),
        F.sum(F.when(later, 0).otherwise(cents)).alias("before"), F.sum(F.when(later, cents).otherwise(0)).alias("after"))
    # decimals: rides times revenue can exceed a 64-bit integer
    product = "(CAST(rides_after - rides_before AS DECIMAL(18, 0)) * CAST(before AS DECIMAL(19, 0)))"
    volume = F.expr(f"CASE WHEN rides_before = 0 THEN after ELSE {half_up_quotient(product, 'rides_before')} END")
    return sums.withColumn("volume", volume).select(
        "payment_channel", "pickup_zone", "rides_before", "rides_after",
        (F.col("before") / 100.0).alias("revenue_before"), (F.col("after") / 100.0).alias("revenue_after"),
        (F.col("volume") / 100.0).alias("volume_effect"),
        ((F.col("after") - F.col("before") - F.col("volume")) / 100.0).alias("rate_effect"))


REVENUE_CHANGE_DRIVERS_SQL = f"""WITH t AS (
  SELECT {CHANNEL} AS payment_channel, coalesce(CAST(PULocationID AS VARCHAR), '-1') AS pickup_zone,
         tpep_pickup_datetime >= '{AFTER}' AS later, CAST(round(coalesce(total_amount, 0) * 100) AS HUGEINT) AS c
  FROM ({ALL_TRIPS}) WHERE tpep_pickup_datetime >= '{BEFORE}' AND tpep_pickup_datetime < '{END}'),
s AS (SELECT payment_channel, pickup_zone, count(*) FILTER (NOT later) AS rb, count(*) FILTER (later) AS ra,
             coalesce(sum(c) FILTER (NOT later), 0) AS b, coalesce(sum(c) FILTER (later), 0) AS a FROM t GROUP BY 1, 2),
v AS (SELECT *, CASE WHEN rb = 0 THEN a
                     ELSE sign((ra - rb) * b) * ((2 * abs((ra - rb) * b) + rb) // (2 * rb)) END AS v FROM s)
SELECT payment_channel, pickup_zone, rb AS rides_before, ra AS rides_after, CAST(b AS DOUBLE) / 100 AS revenue_before,
       CAST(a AS DOUBLE) / 100 AS revenue_after, CAST(v AS DOUBLE) / 100 AS volume_effect,
       CAST(a - b - v AS DOUBLE) / 100 AS rate_effect
FROM v"""


def _raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform.land_retail_orders(inputs.retail_orders(spark, source_dir))


def customer_revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every retail customer ranked by revenue, with the share that they and all above hold."""
    staged = staging.stage_orders(_raw_orders(spark, source_dir)).where(F.col("customer_id").isNotNull())
    totals = staged.groupBy("customer_id").agg(F.coalesce(F.sum(to_units("net_revenue")), F.lit(0)).alias("revenue"))
    return analytics.revenue_concentration(totals.select("customer_id", rounded_units("revenue", 2).alias("revenue")))


CUSTOMER_REVENUE_CONCENTRATION_SQL = f"""WITH t AS (
  SELECT customer_id, {round_sum(f"coalesce(sum({units('net_revenue')}), 0)", 2)} AS revenue
  FROM ({STAGED_RETAIL}) WHERE customer_id IS NOT NULL GROUP BY 1),
c AS (SELECT *, CAST(round(revenue * 100) AS BIGINT) AS cents FROM t)
SELECT customer_id, revenue, row_number() OVER (ORDER BY cents DESC, customer_id) AS revenue_rank,
       CASE WHEN sum(cents) OVER () <> 0 THEN
         CAST(sum(cents) OVER (ORDER BY cents DESC, customer_id ROWS UNBOUNDED PRECEDING) AS DOUBLE)
         / CAST(sum(cents) OVER () AS DOUBLE) END AS cumulative_share
FROM c"""


def staging_impact_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that each cleaning step of the retail orders touches, and the revenue it adds or removes."""
    return quality.staging_impact(_raw_orders(spark, source_dir))


STAGING_IMPACT_REPORT_SQL = f"""WITH r AS (
  SELECT *, {units("CASE WHEN isnan(net_revenue) THEN NULL ELSE net_revenue END")} AS net,
         {units("CAST(gross_revenue AS DECIMAL(20,6)) * (1 - CAST(discount_rate AS DECIMAL(20,6)))")} AS derived
  FROM retail_orders),
g AS (SELECT *, count(*) - 1 AS surplus FROM ({STAGED_RETAIL.replace("SELECT DISTINCT", "SELECT", 1)}) GROUP BY ALL),
e AS (
  SELECT 'undated_dropped' AS repair, count(*) AS rows, -sum(net) AS effect FROM r WHERE order_date IS NULL
  UNION ALL SELECT 'quantity_raised', count(*), 0 FROM r WHERE order_date IS NOT NULL AND quantity < 1
  UNION ALL SELECT 'net_revenue_imputed', count(*), sum(derived) FROM r WHERE order_date IS NOT NULL AND net IS NULL
  UNION ALL SELECT 'duplicates_collapsed', coalesce(sum(surplus), 0), -sum(surplus * {units('net_revenue')}) FROM g)
SELECT repair, CAST(rows AS BIGINT) AS rows, CAST(coalesce(effect, 0) AS DOUBLE) / 10000 AS revenue_effect FROM e"""


def estimate_trip_fares(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every February trip should have cost by January's prices, beside its fare."""
    january, february = (inputs.trips(spark, source_dir, tables=(t,)) for t in ("trips_2023_01", "trips_2023_02"))
    return fares.estimate_fares(february, january).select(
        "tpep_pickup_datetime", "tpep_dropoff_datetime", "trip_distance", clean_double("RatecodeID").cast("bigint").alias("RatecodeID"),
        "PULocationID", "DOLocationID", "fare_amount", "estimated_fare")
