"""Report analytics: headline figures, revenue trees, long series and weather
sensitivity, all as DataFrames computed on the cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Floor of the first month's revenue in the percent-change denominator.
CHANGE_DENOMINATOR_FLOOR = 1e-9


def revenue_change(kpis: DataFrame) -> DataFrame:
    """Percent change of revenue from the first to the last month of a KPI mart.

    (last - first) / max(first, 1e-9) x 100, unrounded; 0.0 with fewer than two
    months; NULL when either revenue is NULL. Also returns both months, both
    revenues and the month count.
    """
    agg = kpis.agg(
        F.min("order_month").alias("first_month"),
        F.max("order_month").alias("last_month"),
        F.min_by("revenue", "order_month").alias("first_revenue"),
        F.max_by("revenue", "order_month").alias("last_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("months"),
    )
    first, last = F.col("first_revenue"), F.col("last_revenue")
    pct = (F.when(F.col("months") < 2, F.lit(0.0))
            .when(first.isNull() | last.isNull(), F.lit(None).cast("double"))
            .otherwise((last - first) / F.greatest(first, F.lit(CHANGE_DENOMINATOR_FLOOR)) * 100.0))
    return agg.select("first_month", "last_month", "first_revenue", "last_revenue", "months",
                      pct.alias("revenue_change_pct"))


def revenue_hierarchy(rows: DataFrame, path: list[str]) -> DataFrame:
    """Revenue tree over the label columns ``path``, without a grand total.

    Leaves copy ``revenue`` and ``avg_order_value``; each parent has the sum of
    its leaves' revenue and the revenue-weighted mean of their
    ``avg_order_value`` (leaves with NULL value left out; NULL when the weight
    sum is 0). ``level`` is the depth (1 for the first label), so a NULL label
    is told apart from a parent row. Built with ``rollup`` and ``grouping_id``.
    Sums are exact decimals (revenues and values carry cents), so a parent does
    not depend on the order its leaves are added in.
    """
    valued = F.col("avg_order_value").isNotNull()
    revenue = F.col("revenue").cast("decimal(20,4)")
    weighted_value = revenue * F.col("avg_order_value").cast("decimal(20,4)")
    agg = rows.rollup(*path).agg(
        F.sum(revenue).cast("double").alias("revenue"),
        F.sum(F.when(valued, weighted_value)).cast("double").alias("_wv"),
        F.sum(F.when(valued, revenue)).cast("double").alias("_w"),
        F.grouping_id(*path).alias("_gid"),
    )
    depth = len(path)
    # grouping_id has one bit per rolled-up column; the number of set bits is
    # how many trailing labels were rolled up.
    level = F.lit(depth) - F.bit_count(F.col("_gid"))
    weighted = F.when(F.col("_w") != 0, F.col("_wv") / F.col("_w"))
    out = agg.withColumn("level", level.cast("int")).where(F.col("level") >= 1)
    leaf_rows = rows.select(F.lit(depth).cast("int").alias("level"), *path, "revenue", "avg_order_value")
    parents = out.where(F.col("level") < depth).select("level", *path, "revenue", weighted.alias("avg_order_value"))
    return leaf_rows.unionByName(parents)


def metric_series(kpis: DataFrame, weather_impact: DataFrame) -> DataFrame:
    """Long monthly series for charts: orders, active customers and revenue from
    the KPI mart, precipitation from the weather mart (NULL values kept)."""
    k = kpis.select("order_month", F.col("orders").cast("double").alias("orders"),
                    F.col("active_customers").cast("double").alias("active_customers"),
                    F.col("revenue").cast("double").alias("revenue"))
    long_k = k.unpivot("order_month", ["orders", "active_customers", "revenue"], "metric", "value")
    w = weather_impact.select("order_month", F.col("avg_precip_mm").cast("double").alias("avg_precip_mm"))
    long_w = w.unpivot("order_month", ["avg_precip_mm"], "metric", "value")
    return long_k.unionByName(long_w)


def percent_text(name: str) -> Column:
    """A percentage with one decimal and a percent sign; NULL stays NULL."""
    return F.when(F.col(name).isNotNull(), F.concat(F.format_string("%.1f", F.col(name)), F.lit("%")))


def report_summary(dataset_key: str, fact_count: DataFrame | None, report: DataFrame,
                   change: DataFrame) -> DataFrame:
    """Headline figures: fact records (0 if the fact is absent), failed checks,
    revenue change and its text with one decimal and a percent sign.

    ``fact_count`` is a one-row frame with ``fact_records``, or None when the
    fact table is absent. The one-row inputs are stacked as named values and
    folded into one row by a single aggregation.
    """
    parts = [
        report.agg(F.count_if(F.col("value") > 0).cast("double").alias("v"))
              .select(F.lit("failed_checks").alias("k"), "v"),
        change.select(F.lit("revenue_change_pct").alias("k"), F.col("revenue_change_pct").alias("v")),
    ]
    if fact_count is not None:
        parts.append(fact_count.select(F.lit("fact_records").alias("k"),
                                       F.col("fact_records").cast("double").alias("v")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)

    def value(name: str):
        return F.max(F.when(F.col("k") == name, F.col("v")))

    row = stacked.agg(
        F.coalesce(value("fact_records"), F.lit(0.0)).cast("bigint").alias("fact_records"),
        value("failed_checks").cast("bigint").alias("failed_checks"),
        value("revenue_change_pct").alias("revenue_change_pct"),
    )
    return row.select(
        F.lit(dataset_key).alias("dataset_key"),
        "fact_records",
        "failed_checks",
        "revenue_change_pct",
        percent_text("revenue_change_pct").alias("revenue_change_text"),
    )


def weather_correlation(daily: DataFrame) -> DataFrame:
    """Pearson correlations across days with both temperature and precipitation:
    rides vs precipitation, unrounded revenue vs precipitation, rides vs
    temperature. NULL with fewer than two days or a constant series."""
    days = daily.where(F.col("temp_c_mean").isNotNull() & F.col("precip_mm").isNotNull()).select(
        F.col("rides").cast("double").alias("rides"),
        F.col("revenue_exact").alias("revenue"),
        "precip_mm", "temp_c_mean")

    def corr(a: str, b: str):
        # Pearson's r from centred moments; a constant series has no correlation
        # (NULL), and the guarded division never divides by zero.
        ok = (F.count(F.lit(1)) >= 2) & (F.var_pop(a) > 0) & (F.var_pop(b) > 0)
        r = F.try_divide(F.covar_pop(a, b), F.sqrt(F.var_pop(a) * F.var_pop(b)))
        return F.when(ok, r)

    return days.agg(
        F.count(F.lit(1)).cast("bigint").alias("days"),
        corr("rides", "precip_mm").alias("corr_rides_precip"),
        corr("revenue", "precip_mm").alias("corr_revenue_precip"),
        corr("rides", "temp_c_mean").alias("corr_rides_temp"),
    )


def plane_fit(rows: DataFrame, y: str, x1: str, x2: str, *by: str, rel_tol: float = 1e-12) -> DataFrame:
    """Least-squares fit y ~ intercept + coef1 x x1 + coef2 x x2, one row per group of ``by``.

    Solved from centred second moments (one aggregation, two-by-two system).
    Also returns the number of rows, the mean of y and r squared. Coefficients
    are NULL with fewer than three rows or when the fit is not unique.
    """
    m = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(y).alias("mean"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"),
        F.covar_pop(x1, x1).alias("s11"), F.covar_pop(x2, x2).alias("s22"),
        F.covar_pop(x1, x2).alias("s12"), F.covar_pop(x1, y).alias("s1y"),
        F.covar_pop(x2, y).alias("s2y"), F.covar_pop(y, y).alias("syy"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    unique = (F.col("n") >= 3) & (det > F.lit(rel_tol) * F.col("s11") * F.col("s22")) & (F.col("s11") > 0) & (F.col("s22") > 0)
    b1 = (F.col("s1y") * F.col("s22") - F.col("s2y") * F.col("s12")) / det
    b2 = (F.col("s2y") * F.col("s11") - F.col("s1y") * F.col("s12")) / det
    fitted = m.withColumns({"coef1": F.when(unique, b1), "coef2": F.when(unique, b2)})
    rss = F.col("syy") - F.col("coef1") * F.col("s1y") - F.col("coef2") * F.col("s2y")
    return fitted.select(
        *by, F.col("n").cast("bigint").alias("n"), "mean",
        (F.col("mean") - F.col("coef1") * F.col("m1") - F.col("coef2") * F.col("m2")).alias("intercept"),
        "coef1", "coef2",
        F.when(F.col("syy") > 0, 1.0 - rss / F.col("syy")).alias("r_squared"),
    )


def weather_regression(daily: DataFrame) -> DataFrame:
    """Least-squares fit rides ~ intercept + precip_coef x precip + temp_coef x temp
    across days with both measures, with r squared (see :func:`plane_fit`)."""
    days = daily.where(F.col("temp_c_mean").isNotNull() & F.col("precip_mm").isNotNull()).withColumn(
        "rides", F.col("rides").cast("double"))
    return plane_fit(days, "rides", "precip_mm", "temp_c_mean").select(
        F.col("n").alias("days"), "intercept", F.col("coef1").alias("precip_coef"), F.col("coef2").alias("temp_coef"),
        "r_squared")


def revenue_concentration(totals: DataFrame) -> DataFrame:
    """Rank customers by revenue, with the share that they and all above hold.

    ``totals`` has customer_id and revenue (in whole cents), one row per customer.
    Customers are sorted in ranges of revenue, one task each. A range starts from
    the counts and sums of those before it, so no task sorts all customers.
    """
    order = [F.desc("cents"), F.asc("customer_id")]
    ranges = (totals.withColumn("cents", F.rint(F.col("revenue") * 100).cast("bigint"))
              .repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint())
    # one row per range
    above = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").agg(F.count("*").alias("n"), F.sum("cents").alias("held")).select(
        "range", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("ranked"),
        F.coalesce(F.sum("held").over(above), F.lit(0)).alias("held"), F.sum("held").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranges.join(F.broadcast(starts), "range").select(
        "customer_id", "revenue", (F.col("ranked") + F.row_number().over(within)).alias("revenue_rank"),
        F.when(F.col("total") != 0, (F.col("held") + F.sum("cents").over(within)) / F.col("total")).alias("cumulative_share"))
