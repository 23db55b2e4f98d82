"""Marts over the order fact: monthly KPIs, segments, weather impact and more.

Marts read the fact in its weighted shape (see
:mod:`orderwell.operators.facts`); a materialised fact weighs 1 per row.
Measures follow one rule: revenue is the sum of net revenue rounded to cents,
averages are per fact row with a non-NULL value (so the mean order value is not
revenue over orders), distances round to three places. Sums are exact in
integer units and rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwell.functions.money import exact_mean, rounded_mean, rounded_units, to_units
from orderwell.operators.facts import WEIGHT, with_unit_weight
from orderwell.operators.joins import dimension_join


# Additive measures of a fact row, summed by every mart: staged rows, fact
# rows, and revenue and distance sums (in integer units) with their counts.
MEASURES = ["_n", "_w", "_rev", "_rev_n", "_dist", "_dist_n"]
CUBE_KEYS = ["order_month", "order_date", "customer_id", "channel", "pu_location_id"]
# Keys of a cube of staged orders, from which every mart can be made once it is joined to the customers.
STAGED_CUBE_KEYS = ["order_date", "customer_id", "channel", "pu_location_id", "product_category"]


def measure_rows(fact: DataFrame) -> DataFrame:
    """Fact rows (weighted or not) with the additive measure columns.

    An order cube already has them. One of staged orders that was joined to a
    dimension since has weights too, by which its sums are multiplied.
    """
    if all(m in fact.columns for m in MEASURES):
        if WEIGHT not in fact.columns:
            return fact
        return fact.withColumns({m: F.col(m) * F.col(WEIGHT) for m in MEASURES if m != "_n"}).drop(WEIGHT)
    f = with_unit_weight(fact)
    w = F.col(WEIGHT)
    rev, dist = to_units("net_revenue"), to_units("trip_distance")
    return f.withColumns({
        "_n": F.lit(1).cast("bigint"),
        "_w": w,
        "_rev": w * rev,
        "_rev_n": F.when(rev.isNotNull(), w),
        "_dist": w * dist,
        "_dist_n": F.when(dist.isNotNull(), w),
    })


def _sums() -> list[Column]:
    return [F.sum(m).alias(m) for m in MEASURES]


def order_cube(fact: DataFrame, keys: list[str] = CUBE_KEYS) -> DataFrame:
    """The fact summed per day, customer, channel and pickup location.

    Every trip mart groups by a coarser key (month, channel and zone, day), so
    they all read this cube instead of the fact. Its size is bounded by the
    calendar and the key domains, not by the number of orders: one pass over
    the fact, aggregated map-side, feeds every mart. Distinct order counts
    need unique order ids (one row per staged order).
    """
    return measure_rows(fact).groupBy(*keys).agg(*_sums())


def _orders(measured: DataFrame, unique_order_ids: bool) -> Column:
    # With one unique id per staged row, distinct orders are plain sums of
    # row counts: no distinct aggregation needed.
    if unique_order_ids:
        return F.sum("_n")
    if "order_id" not in measured.columns:
        raise ValueError("distinct order counts need order ids; an order cube needs unique ids")
    return F.count_distinct("order_id")


def mart_kpis(fact: DataFrame, unique_order_ids: bool = False) -> DataFrame:
    """Per ``order_month``: distinct orders, distinct customers, revenue,
    mean order value and mean trip distance. Months without fact rows are absent.

    ``fact`` is a fact, a weighted fact or an order cube. ``unique_order_ids``
    states that each staged row is a different order (trip facts), which turns
    the distinct order count into a count.
    """
    m = measure_rows(fact)
    agg = m.groupBy("order_month").agg(
        _orders(m, unique_order_ids).alias("orders"),
        F.count_distinct("customer_id").alias("active_customers"),
        *_sums(),
    )
    return agg.select(
        "order_month",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
        rounded_units("_rev", 2).alias("revenue"),
        rounded_mean("_rev", "_rev_n", 2).alias("avg_order_value"),
        rounded_mean("_dist", "_dist_n", 3).alias("avg_trip_distance"),
    )


def mart_segment_performance(fact: DataFrame, unique_order_ids: bool = False) -> DataFrame:
    """Per payment channel and pickup zone (the pickup location id as text):
    revenue, distinct orders, mean order value, mean trip distance."""
    m = measure_rows(fact)
    keyed = m.withColumn("payment_channel", F.col("channel")).withColumn(
        "pickup_zone", F.col("pu_location_id").cast("string"))
    agg = keyed.groupBy("payment_channel", "pickup_zone").agg(
        _orders(m, unique_order_ids).alias("orders"), *_sums())
    return agg.select(
        "payment_channel", "pickup_zone",
        rounded_units("_rev", 2).alias("revenue"),
        F.col("orders").cast("bigint").alias("orders"),
        rounded_mean("_rev", "_rev_n", 2).alias("avg_order_value"),
        rounded_mean("_dist", "_dist_n", 3).alias("avg_trip_distance"),
    )


def mart_customer_segments(fact: DataFrame, unique_order_ids: bool = False) -> DataFrame:
    """Per segment, country and product category: revenue, distinct orders and
    mean order value. NULL labels form their own groups.

    ``unique_order_ids``: see :func:`mart_kpis`. A weighted fact keeps a staged
    row at most once per (segment, country), so unique staged ids stay unique
    inside each group.
    """
    m = measure_rows(fact)
    agg = m.groupBy("segment", "country", "product_category").agg(
        _orders(m, unique_order_ids).alias("orders"), *_sums())
    return agg.select(
        "segment", "country", "product_category",
        rounded_units("_rev", 2).alias("revenue"),
        F.col("orders").cast("bigint").alias("orders"),
        rounded_mean("_rev", "_rev_n", 2).alias("avg_order_value"),
    )


def daily_fact_totals(fact: DataFrame) -> DataFrame:
    """Fact (or order cube) summed per order day.

    Joining weather to this table instead of to the fact keeps the weather join
    as small as the calendar, whatever the fact size.
    """
    return (measure_rows(fact).groupBy("order_month", F.col("order_date").alias("day")).agg(*_sums())
            .withColumnRenamed("_w", "rides"))


def mart_weather_impact(fact: DataFrame, weather: DataFrame) -> DataFrame:
    """Per ``order_month``: ride-weighted mean temperature and precipitation
    (unrounded; days without weather do not count), rides (fact rows), revenue
    and mean distance. Fact rows without weather are kept."""
    days = daily_fact_totals(fact)
    w = weather.select(F.col("pickup_date").alias("day"), "temp_c_mean", "precip_mm")
    joined = dimension_join(days, w, ["day"], "left")
    temp_u, precip_u = to_units("temp_c_mean"), to_units("precip_mm")
    agg = joined.groupBy("order_month").agg(
        F.sum(F.col("rides") * temp_u).alias("_temp"),
        F.sum(F.when(temp_u.isNotNull(), F.col("rides"))).alias("_temp_n"),
        F.sum(F.col("rides") * precip_u).alias("_precip"),
        F.sum(F.when(precip_u.isNotNull(), F.col("rides"))).alias("_precip_n"),
        F.sum("rides").alias("rides"),
        F.sum("_rev").alias("_rev"),
        F.sum("_dist").alias("_dist"),
        F.sum("_dist_n").alias("_dist_n"),
    )
    return agg.select(
        "order_month",
        exact_mean("_temp", "_temp_n").alias("avg_temp_c"),
        exact_mean("_precip", "_precip_n").alias("avg_precip_mm"),
        F.col("rides").cast("bigint").alias("rides"),
        rounded_units("_rev", 2).alias("revenue"),
        rounded_mean("_dist", "_dist_n", 3).alias("avg_trip_distance"),
    )


def top_segments(segments: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest-revenue segment rows with their 1-based ``position``.

    Ties are broken on channel and zone so the cut is deterministic. The sort
    is a top-k (each task keeps ``k`` rows), not a full sort.
    """
    order = [F.col("revenue").desc_nulls_last(), F.col("payment_channel").asc_nulls_last(),
             F.col("pickup_zone").asc_nulls_last()]
    top = segments.orderBy(*order).limit(k)
    # At most k rows remain, so a global window over them is cheap.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        *segments.columns,
    )


def hourly_profile(staged_with_hour: DataFrame) -> DataFrame:
    """Per pickup hour 0..23: rides, revenue and mean distance."""
    agg = measure_rows(staged_with_hour).groupBy("pickup_hour").agg(*_sums())
    return agg.select(
        F.col("pickup_hour").cast("int").alias("pickup_hour"),
        F.col("_w").cast("bigint").alias("rides"),
        rounded_units("_rev", 2).alias("revenue"),
        rounded_mean("_dist", "_dist_n", 3).alias("avg_trip_distance"),
    )


def daily_demand(staged: DataFrame) -> DataFrame:
    """Per pickup day: rides and exact revenue (in units, plus rounded)."""
    agg = measure_rows(staged).groupBy(F.col("order_date").alias("pickup_date")).agg(*_sums())
    return agg.select(
        "pickup_date",
        F.col("_w").cast("bigint").alias("rides"),
        rounded_units("_rev", 2).alias("revenue"),
        (F.col("_rev").cast("double") / F.lit(10000.0)).alias("revenue_exact"),
    )


def daily_rides_weather(staged: DataFrame, weather: DataFrame) -> DataFrame:
    """Daily demand beside that day's weather (NULL weather when no document covers it)."""
    demand = daily_demand(staged)
    w = weather.select("pickup_date", "temp_c_mean", "precip_mm", "snow_mm")
    return dimension_join(demand, w, ["pickup_date"], "left").select(
        "pickup_date", "rides", "revenue", "temp_c_mean", "precip_mm", "snow_mm", "revenue_exact")


# log2 of the HLL sketch size: relative error about 1.6%; small sets are counted exactly.
SKETCH_LG_K = 12


def approx_distinct(c: str, lg_k: int = SKETCH_LG_K) -> Column:
    """Distinct count from a mergeable HLL sketch (exact for small sets)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k))


def approx_monthly_kpis(fact: DataFrame, lg_k: int = SKETCH_LG_K, unique_order_ids: bool = False) -> DataFrame:
    """As :func:`mart_kpis`, with sketch-based distinct counts of orders and
    customers; sums and means stay exact. Orders with unique ids are counted."""
    agg = measure_rows(fact).groupBy("order_month").agg(
        (F.sum("_n") if unique_order_ids else approx_distinct("order_id", lg_k)).alias("orders"),
        approx_distinct("customer_id", lg_k).alias("active_customers"),
        *_sums(),
    )
    return agg.select(
        "order_month",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
        rounded_units("_rev", 2).alias("revenue"),
        rounded_mean("_rev", "_rev_n", 2).alias("avg_order_value"),
        rounded_mean("_dist", "_dist_n", 3).alias("avg_trip_distance"),
    )


def approx_segment_orders(fact: DataFrame, lg_k: int = SKETCH_LG_K, unique_order_ids: bool = False) -> DataFrame:
    """Sketch-based distinct orders per payment channel and pickup zone; orders
    with unique ids are counted."""
    orders = F.sum("_n") if unique_order_ids else approx_distinct("order_id", lg_k)
    return (measure_rows(fact).groupBy(F.col("channel").alias("payment_channel"),
                                       F.col("pu_location_id").cast("string").alias("pickup_zone"))
                              .agg(orders.cast("bigint").alias("approx_orders")))


def sort_rows(mart: DataFrame) -> DataFrame:
    """Display order of a mart: by month ascending when it has one, otherwise by
    revenue descending; NULLs last, labels break ties."""
    if "order_month" in mart.columns:
        return mart.orderBy(F.col("order_month").asc_nulls_last())
    labels = [F.col(c).asc_nulls_last() for c in mart.columns
              if c in ("payment_channel", "pickup_zone", "segment", "country", "product_category")]
    return mart.orderBy(F.col("revenue").desc_nulls_last(), *labels)
