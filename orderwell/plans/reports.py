"""Reports over finished builds: headline figures and totals of every stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.functions.codes import RETAIL_DATASET_KEY, TRIP_DATASET_KEY
from orderwell.operators import analytics
from orderwell.plans.builds import (
    BUILD_RETAIL_WAREHOUSE_SQL, BUILD_TRIP_WAREHOUSE_SQL, BuildResult, retail_build, trip_build,
)
from orderwell.plans.retail_jobs import RETAIL_MONTHLY_KPIS_SQL
from orderwell.plans.sql_text import DIM_WEATHER, TRIP_CTES, round_sum, units
from orderwell.plans.trip_marts import TRIP_MONTHLY_KPIS_SQL, revenue_change_sql
from orderwell.sources.tables import register_tables

HEADLINE_COUNTS = ("raw_customers", "raw_orders", "stg_orders", "fct_orders", "failed_checks")
# The revenue column of every table that is reconciled; customers and weather have none.
REVENUE_COLUMNS = {
    "raw_customers": None, "raw_orders": "net_revenue", "stg_orders": "net_revenue", "dim_customers": None,
    "fct_orders": "net_revenue", "dim_weather_daily": None, "mart_kpis": "revenue", "mart_weather_impact": "revenue",
    "mart_segment_performance": "revenue",
}


def headlines(build: BuildResult) -> DataFrame:
    """A build's row counts, failed checks and revenue change as text for a dashboard."""
    counts = build.summary.where(F.col("metric").isin(*HEADLINE_COUNTS)).select(
        F.col("metric").alias("figure"), F.format_number("value", 0).alias("value"))
    change = analytics.revenue_change(build.tables["mart_kpis"]).select(
        F.lit("revenue_change").alias("figure"), analytics.percent_text("revenue_change_pct").alias("value"))
    return counts.unionByName(change).select(F.lit(build.dataset_key).alias("dataset_key"), "figure", "value")


def report_headlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures of the trip build and the retail build."""
    return headlines(trip_build(spark, source_dir)).unionByName(headlines(retail_build(spark, source_dir)))


def _headlines_sql(key: str, metrics: str, kpis: str) -> str:
    return f"""SELECT '{key}' AS dataset_key, metric AS figure, format('{{:,}}', value) AS value
FROM ({metrics}) WHERE metric IN {HEADLINE_COUNTS}
UNION ALL SELECT '{key}', 'revenue_change', printf('%.1f', revenue_change_pct) || '%' FROM ({revenue_change_sql(kpis)})"""


REPORT_HEADLINES_SQL = (_headlines_sql(TRIP_DATASET_KEY, BUILD_TRIP_WAREHOUSE_SQL, TRIP_MONTHLY_KPIS_SQL) + "\nUNION ALL "
                        + _headlines_sql(RETAIL_DATASET_KEY, BUILD_RETAIL_WAREHOUSE_SQL, RETAIL_MONTHLY_KPIS_SQL))


def reconcile_trip_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and revenue of every table of a trip build, to show where revenue multiplies.

    The build's stored tables become views under their names, which stay for
    further queries in the session.
    """
    register_tables(trip_build(spark, source_dir).tables)

    def total(table: str, column: str | None) -> str:
        revenue = f"CAST(sum(CAST({column} AS DECIMAL(18, 4))) AS DECIMAL(30, 2))" if column else "NULL"
        return f"SELECT '{table}' AS table_name, count(*) AS rows, CAST({revenue} AS DOUBLE) AS revenue FROM {table}"

    return spark.sql(" UNION ALL ".join(total(t, c) for t, c in REVENUE_COLUMNS.items()))


def _reconcile_sql() -> str:
    total = lambda weight: round_sum(f"sum({weight} * {units('net_revenue')})", 2)
    return f"""{TRIP_CTES},
c AS (SELECT count(*) AS n FROM (SELECT DISTINCT coalesce(VendorID, 0),
        CASE payment_type WHEN 1 THEN 'card' WHEN 2 THEN 'cash' ELSE 'other' END FROM trips)),
r AS (SELECT {total('k')} AS revenue FROM f),
m AS (SELECT count(DISTINCT date_trunc('month', order_date)) AS months, count(DISTINCT (channel, pu_location_id)) AS segments FROM st)
SELECT 'raw_customers' AS table_name, n AS rows, CAST(NULL AS DOUBLE) AS revenue FROM c
UNION ALL SELECT 'dim_customers', n, NULL FROM c
UNION ALL SELECT 'raw_orders', count(*), {total('1').replace('net_revenue', 'coalesce(total_amount, 0)')} FROM trips
UNION ALL SELECT 'stg_orders', count(*), {total('1')} FROM st
UNION ALL SELECT 'fct_orders', CAST(sum(k) AS BIGINT), {total('k')} FROM f
UNION ALL SELECT 'dim_weather_daily', count(*), NULL FROM ({DIM_WEATHER})
UNION ALL SELECT 'mart_kpis', months, revenue FROM m, r
UNION ALL SELECT 'mart_weather_impact', months, revenue FROM m, r
UNION ALL SELECT 'mart_segment_performance', segments, revenue FROM m, r"""


RECONCILE_TRIP_WAREHOUSE_SQL = _reconcile_sql()
