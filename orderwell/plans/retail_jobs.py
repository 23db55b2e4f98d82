"""Retail-mode layers, marts and checks, each as a job of (spark, source_dir).

Retail mode is the fallback build from the customer and order exports. Its
order ids can repeat (copies in the export, and copies that repairs leave
different), so distinct orders are counted with distinct aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwell.functions.money import round_cents_half_even
from orderwell.operators import analytics, conform, dimensions, facts, marts, quality, staging
from orderwell.plans import inputs
from orderwell.plans.sql_text import RETAIL_CTES, STAGED_RETAIL, round_mean, round_sum, units
from orderwell.sources.tables import Warehouse

RETAIL_MODE = "retail"


def derive_order_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross and net revenue of every order row recomputed from quantity, unit
    price and discount, rounded to cents (ties to even, as NumPy rounds)."""
    orders = inputs.retail_orders(spark, source_dir)
    gross = round_cents_half_even(F.col("quantity") * F.col("unit_price"))
    net = round_cents_half_even(gross * (F.lit(1.0) - F.col("discount_rate")))
    return orders.select("order_id", "quantity", "unit_price", "discount_rate",
                         gross.alias("gross_revenue"), net.alias("net_revenue"))


def land_retail_raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retail export as the raw orders layer, stored as ``raw_orders``."""
    raw = conform.land_retail_orders(inputs.retail_orders(spark, source_dir))
    return Warehouse.for_mode(spark, RETAIL_MODE).replace(raw, "raw_orders")


LAND_RETAIL_RAW_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, product_category, channel, quantity, unit_price, gross_revenue,
       discount_rate, CASE WHEN isnan(net_revenue) THEN NULL ELSE net_revenue END AS net_revenue,
       CAST(NULL AS DOUBLE) AS trip_distance, CAST(NULL AS BIGINT) AS pu_location_id,
       CAST(NULL AS BIGINT) AS do_location_id, CAST(NULL AS DATE) AS pickup_date
FROM retail_orders"""


def _staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_orders(conform.land_retail_orders(inputs.retail_orders(spark, source_dir)))


def stage_retail_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged retail orders, stored as ``stg_orders``."""
    return Warehouse.for_mode(spark, RETAIL_MODE).replace(_staged(spark, source_dir), "stg_orders")


STAGE_RETAIL_ORDERS_SQL = STAGED_RETAIL


def dim_retail_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer export projected, repeats kept, stored as ``raw_customers`` and ``dim_customers``."""
    wh = Warehouse.for_mode(spark, RETAIL_MODE)
    raw = wh.replace(conform.retail_customers_layer(inputs.retail_customers(spark, source_dir)), "raw_customers")
    return wh.replace(dimensions.dim_customers(raw), "dim_customers")


DIM_RETAIL_CUSTOMERS_SQL = "SELECT customer_id, signup_date, segment, country FROM retail_customers"


def retail_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged retail orders joined to the customer dimension, stored as ``fct_orders``."""
    fact = facts.fct_orders(_staged(spark, source_dir), inputs.retail_customers(spark, source_dir))
    return Warehouse.for_mode(spark, RETAIL_MODE).replace(fact, "fct_orders")


RETAIL_FACT_ORDERS_SQL = f"""{RETAIL_CTES}
SELECT order_id, customer_id, order_date, order_month, CAST(0 AS BIGINT) AS pickup_hour, product_category,
       channel, quantity, trip_distance, unit_price, discount_rate, net_revenue, pu_location_id,
       do_location_id, segment, country
FROM f"""


def _weighted(spark: SparkSession, source_dir: str, attrs: tuple[str, ...] = ()) -> DataFrame:
    return facts.weighted_fact(_staged(spark, source_dir), inputs.retail_customers(spark, source_dir), attrs)


def _kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.mart_kpis(_weighted(spark, source_dir))


def retail_monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly KPI mart of the retail build, stored as ``mart_kpis``."""
    return Warehouse.for_mode(spark, RETAIL_MODE).replace(_kpis(spark, source_dir), "mart_kpis")


RETAIL_MONTHLY_KPIS_SQL = f"""{RETAIL_CTES}
SELECT order_month, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS active_customers,
       {round_sum(f"sum({units('net_revenue')})", 2)} AS revenue,
       {round_mean(f"sum({units('net_revenue')})", "count(net_revenue)", 2)} AS avg_order_value,
       CAST(NULL AS DOUBLE) AS avg_trip_distance
FROM f GROUP BY 1"""


def retail_segment_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment mart of the retail build (per channel, no pickup zone), stored as
    ``mart_segment_performance``."""
    mart = marts.mart_segment_performance(_weighted(spark, source_dir))
    return Warehouse.for_mode(spark, RETAIL_MODE).replace(mart, "mart_segment_performance")


RETAIL_SEGMENT_PERFORMANCE_SQL = f"""{RETAIL_CTES}
SELECT channel AS payment_channel, CAST(NULL AS VARCHAR) AS pickup_zone,
       {round_sum(f"sum({units('net_revenue')})", 2)} AS revenue,
       count(DISTINCT order_id) AS orders,
       {round_mean(f"sum({units('net_revenue')})", "count(net_revenue)", 2)} AS avg_order_value,
       CAST(NULL AS DOUBLE) AS avg_trip_distance
FROM f GROUP BY 1"""


def _customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.mart_customer_segments(_weighted(spark, source_dir, ("segment", "country")))


def retail_customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per segment, country and category, stored as ``mart_customer_segments``."""
    return Warehouse.for_mode(spark, RETAIL_MODE).replace(_customer_segments(spark, source_dir),
                                                         "mart_customer_segments")


RETAIL_CUSTOMER_SEGMENTS_SQL = f"""{RETAIL_CTES}
SELECT segment, country, product_category,
       {round_sum(f"sum({units('net_revenue')})", 2)} AS revenue,
       count(DISTINCT order_id) AS orders,
       {round_mean(f"sum({units('net_revenue')})", "count(net_revenue)", 2)} AS avg_order_value
FROM f GROUP BY 1, 2, 3"""


def revenue_hierarchy_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue tree of the customer segment mart: segment, country, category."""
    return analytics.revenue_hierarchy(_customer_segments(spark, source_dir),
                                       ["segment", "country", "product_category"])


_REV = "CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE)"
_AOV = """CASE WHEN CAST(sum(CASE WHEN avg_order_value IS NOT NULL THEN CAST(revenue AS DECIMAL(18,2)) END) AS DOUBLE) <> 0
            THEN CAST(sum(CASE WHEN avg_order_value IS NOT NULL
                               THEN CAST(revenue AS DECIMAL(18,2)) * CAST(avg_order_value AS DECIMAL(18,2)) END)
                      AS DOUBLE)
                 / CAST(sum(CASE WHEN avg_order_value IS NOT NULL THEN CAST(revenue AS DECIMAL(18,2)) END) AS DOUBLE)
       END"""

REVENUE_HIERARCHY_SEGMENT_SQL = f"""WITH m AS ({RETAIL_CUSTOMER_SEGMENTS_SQL})
SELECT 3 AS level, segment, country, product_category, revenue, avg_order_value FROM m
UNION ALL
SELECT 2, segment, country, CAST(NULL AS VARCHAR), {_REV}, {_AOV} FROM m GROUP BY segment, country
UNION ALL
SELECT 1, segment, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), {_REV}, {_AOV} FROM m GROUP BY segment"""


def check_duplicate_order_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus raw retail rows per order key."""
    return quality.check_duplicate_keys(inputs.retail_orders(spark, source_dir))


CHECK_DUPLICATE_ORDER_KEYS_SQL = """
SELECT 'raw_order_duplicates' AS test, CAST(count(*) - count(DISTINCT order_id) AS BIGINT) AS value
FROM retail_orders"""


def check_null_net_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged retail rows whose net revenue is still missing."""
    return quality.check_null_values(_staged(spark, source_dir))


CHECK_NULL_NET_REVENUE_SQL = f"""
SELECT 'staging_null_net_revenue' AS test, CAST(count(*) FILTER (WHERE net_revenue IS NULL OR isnan(net_revenue))
       AS BIGINT) AS value
FROM ({STAGED_RETAIL})"""


def check_missing_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged retail rows without an order date."""
    return quality.check_missing_dates(_staged(spark, source_dir))


CHECK_MISSING_ORDER_DATES_SQL = f"""
SELECT 'null_order_date_after_cleaning' AS test, CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS value
FROM ({STAGED_RETAIL})"""


def retail_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four checks of a retail build, stored as ``quality_report``."""
    raw = conform.land_retail_orders(inputs.retail_orders(spark, source_dir))
    report = quality.quality_report(raw, _staged(spark, source_dir))
    return Warehouse.for_mode(spark, RETAIL_MODE).replace(report, "quality_report")


RETAIL_QUALITY_REPORT_SQL = f"""WITH s AS ({STAGED_RETAIL})
SELECT 'raw_order_duplicates' AS test,
       CAST((SELECT count(*) - count(DISTINCT order_id) FROM retail_orders) AS BIGINT) AS value
UNION ALL SELECT 'staging_null_net_revenue', CAST(count(*) FILTER (WHERE net_revenue IS NULL) AS BIGINT) FROM s
UNION ALL SELECT 'negative_distance_after_cleaning', CAST(count(*) FILTER (WHERE trip_distance < 0) AS BIGINT) FROM s
UNION ALL SELECT 'null_order_date_after_cleaning', CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) FROM s"""


def failed_check_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks of the retail report with a value above 0, and the number of checks."""
    return quality.failed_check_count(retail_quality_report(spark, source_dir))


FAILED_CHECK_COUNT_SQL = f"""WITH r AS ({RETAIL_QUALITY_REPORT_SQL})
SELECT CAST(count(*) FILTER (WHERE value > 0) AS BIGINT) AS failed_checks, CAST(count(*) AS BIGINT) AS checks
FROM r"""


def surviving_duplicate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids with more than one staged row."""
    return quality.surviving_duplicates(_staged(spark, source_dir))


SURVIVING_DUPLICATE_ORDERS_SQL = f"""
SELECT order_id, count(*) AS staged_rows FROM ({STAGED_RETAIL}) GROUP BY 1 HAVING count(*) > 1"""


def orphan_order_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids of staged orders missing from the customer export."""
    return quality.orphan_customers(_staged(spark, source_dir), inputs.retail_customers(spark, source_dir))


ORPHAN_ORDER_CUSTOMERS_SQL = f"""
SELECT customer_id, count(*) AS staged_rows FROM ({STAGED_RETAIL}) s
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM retail_customers WHERE customer_id IS NOT NULL)
GROUP BY 1"""


def revenue_derivation_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order rows whose stored revenue disagrees with quantity, price and discount."""
    return quality.revenue_derivation_issues(inputs.retail_orders(spark, source_dir))


REVENUE_DERIVATION_CHECK_SQL = """
WITH e AS (
  SELECT order_id, quantity, gross_revenue, CASE WHEN isnan(net_revenue) THEN NULL ELSE net_revenue END AS net,
         CAST(quantity AS DECIMAL(20,0)) * CAST(unit_price AS DECIMAL(20,6)) AS eg,
         CAST(quantity AS DECIMAL(20,0)) * CAST(unit_price AS DECIMAL(20,6))
           * (1 - CAST(discount_rate AS DECIMAL(20,6))) AS en
  FROM retail_orders)
SELECT order_id, quantity, gross_revenue, net AS net_revenue, CAST(eg AS DOUBLE) AS expected_gross,
       CAST(en AS DOUBLE) AS expected_net
FROM e
WHERE abs(CAST(gross_revenue AS DECIMAL(20,6)) - eg) > 0.005 OR net IS NULL
   OR abs(CAST(net AS DECIMAL(20,6)) - en) > 0.005"""


def customer_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of first order, the customers who order again in each later month."""
    orders = inputs.retail_orders(spark, source_dir).where("customer_id is not null and order_date is not null")
    # one row per customer and month, however many orders a customer places
    active = orders.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    age = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int")
    counts = (active.withColumn("cohort_month", first).withColumn("months_since_first", age)
                    .groupBy("cohort_month", "months_since_first").agg(F.count("*").alias("active_customers")))
    cohort = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_customers", cohort).withColumn(
        "retention", F.col("active_customers") / F.col("cohort_customers"))


CUSTOMER_RETENTION_COHORTS_SQL = """WITH o AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM retail_orders
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(m) AS c FROM o GROUP BY 1),
s AS (SELECT c, count(*) AS n FROM f GROUP BY 1)
SELECT c AS cohort_month, CAST(date_diff('month', c, m) AS INT) AS months_since_first, count(*) AS active_customers,
       n AS cohort_customers, count(*) / n AS retention
FROM o JOIN f USING (customer_id) JOIN s USING (c) GROUP BY c, m, n"""
