"""Whether discounts pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.functions.money import UNITS, to_units
from orderwell.operators import conform, staging
from orderwell.operators.joins import dimension_join
from orderwell.plans import inputs
from orderwell.plans.sql_text import STAGED_RETAIL

# Orders are compared with full-price orders that agree in all of these.
ALIKE = ["month", "category", "sales_channel", "segment"]


def compare_with_full_price(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per discount rate: what its orders bring in beyond full-price orders of the same kind.

    Orders are summed per kind and rate first, so only the kinds are compared with each other.
    """
    label = lambda c: F.lower(F.trim(F.col(c)))
    segments = customers.groupBy("customer_id").agg(F.max(label("segment")).alias("segment"))
    known = dimension_join(orders, segments, ["customer_id"], "left")
    kinds = (known.groupBy(F.trunc("order_date", "month").alias("month"), label("product_category").alias("category"),
                           label("channel").alias("sales_channel"), "segment", "discount_rate")
                  .agg(F.count("*").alias("n"), F.sum(to_units("gross_revenue")).alias("gross"),
                       F.sum(to_units("net_revenue")).alias("net")))
    full = F.col("discount_rate") == 0
    # both sides of a comparison meet in one row, where NULL labels are equal
    base = kinds.where(full).select(*[F.col(c).alias(f"full_{c}") for c in [*ALIKE, "n", "gross", "net"]])
    same = F.lit(True)
    for c in ALIKE:
        same = same & F.col(c).eqNullSafe(F.col(f"full_{c}"))
    pairs = kinds.where(F.col("discount_rate") > 0).join(base, same, "left")
    compared = F.sum(F.when(F.col("full_n").isNotNull(), F.col("n")))
    effect = lambda c: F.sum(F.col(c) - F.col("n") * F.col(f"full_{c}") / F.col("full_n")) / (compared * UNITS)
    return pairs.groupBy("discount_rate").agg(F.sum("n").alias("orders"), F.coalesce(compared, F.lit(0)).alias("compared_orders"),
                                              effect("gross").alias("gross_effect"), effect("net").alias("net_effect"))


def discount_payoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each discount rate sells and earns beyond full-price orders of the same kind."""
    orders = staging.stage_orders(conform.land_retail_orders(inputs.retail_orders(spark, source_dir)))
    return compare_with_full_price(orders, inputs.retail_customers(spark, source_dir))


DISCOUNT_PAYOFF_SQL = f"""
WITH c AS (SELECT customer_id, any_value(lower(trim(segment))) AS segment FROM retail_customers GROUP BY 1),
o AS (SELECT s.discount_rate, s.gross_revenue AS g, s.net_revenue AS n, date_trunc('month', s.order_date) AS m,
             lower(trim(s.product_category)) AS p, lower(trim(s.channel)) AS ch, c.segment AS seg
      FROM ({STAGED_RETAIL}) s LEFT JOIN c USING (customer_id)),
b AS (SELECT m, p, ch, seg, avg(g) AS g, avg(n) AS n FROM o WHERE discount_rate = 0 GROUP BY ALL)
SELECT o.discount_rate, count(*) AS orders, count(b.g) AS compared_orders,
       avg(o.g - b.g) AS gross_effect, avg(o.n - b.n) AS net_effect
FROM o LEFT JOIN b ON b.m = o.m AND b.p = o.p AND b.ch = o.ch AND b.seg IS NOT DISTINCT FROM o.seg
WHERE o.discount_rate > 0 GROUP BY 1"""
