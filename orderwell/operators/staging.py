"""Staging layer: filter, repair, reduce timestamps to dates, deduplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.functions.money import clean_double
from orderwell.functions.repairs import clamp_min, net_from_gross, null_if_below
from orderwell.schemas import STAGED_ORDER_COLUMNS


def repair_orders(raw: DataFrame) -> DataFrame:
    """Raw orders with repaired values, those without an order date included.

    Quantity below 1 becomes 1 (NULL stays NULL); negative distance becomes
    NULL; NULL or NaN net revenue becomes gross x (1 - discount), exact and
    unrounded; order and pickup date are the order timestamp's date.
    """
    day = F.to_date(F.col("order_date"))
    return raw.select(
        F.col("order_id"),
        F.col("customer_id"),
        day.alias("order_date"),
        day.alias("pickup_date"),
        F.col("product_category"),
        F.col("channel"),
        clamp_min("quantity", 1).alias("quantity"),
        null_if_below(clean_double("trip_distance"), 0.0).alias("trip_distance"),
        F.col("unit_price"),
        F.col("gross_revenue"),
        F.col("discount_rate"),
        F.coalesce(clean_double("net_revenue"),
                   net_from_gross("gross_revenue", "discount_rate")).alias("net_revenue"),
        F.col("pu_location_id"),
        F.col("do_location_id"),
    ).select(*STAGED_ORDER_COLUMNS)


def stage_orders(raw: DataFrame, rows_distinct: bool = False) -> DataFrame:
    """Staged orders from the raw order layer.

    Rows without an order date are dropped, the others repaired (see
    :func:`repair_orders`). Rows equal in all 14 columns then collapse.

    ``rows_distinct`` states that raw rows are already pairwise different (a
    unique surrogate order id), which makes the deduplication an identity and
    lets the shuffle it needs be skipped. Repairs never make two rows with
    different order ids equal.
    """
    staged = repair_orders(raw.where(F.col("order_date").isNotNull()))
    return staged if rows_distinct else staged.distinct()
