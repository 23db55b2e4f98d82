"""Incremental rebuild of the monthly KPI table as monthly trip files land.

Every landed file is reduced to sums per month and vendor, which form a table of
their own. A corrected file replaces the table of its earlier version. The months
that the old or the new version reaches, late rows included, are then added up
again from the tables of all files; other months keep theirs. Sums and KPIs become
current in one step, so a landing that dies halfway changes nothing and can simply
be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.operators.conform import trips_to_orders
from orderwell.operators.staging import stage_orders
from orderwell.sources.tables import Warehouse
from orderwell.sources.trips import DEFAULT_TRIP_TABLES, read_trip_file, table_path
from orderwell.streaming.monthly_kpis import partial_aggregates, kpis_from_partials

INCREMENTAL_MODE = "incremental"
# Folders of the tables: one of sums per landed file, one of KPIs per month.
SUMS = "sums"
KPIS = "mart_kpis"


def land_trip_file(spark: SparkSession, trips: DataFrame, source: str, root: str) -> DataFrame:
    """Take in one file and refresh the KPI months it touches, now or in its earlier version.

    Returns the months touched. A month that no trip falls into any more keeps a
    row with zero orders, which :func:`read_kpis` leaves out.
    """
    warehouse = Warehouse(spark, root)
    draft, sums = warehouse.draft(), warehouse.folders(f"{SUMS}/")
    own = f"{SUMS}/{source}"
    staged = stage_orders(trips_to_orders(trips, id_col=None), rows_distinct=True)
    landed = draft.replace(partial_aggregates(staged, 0), own)
    earlier = sums.pop(own, None)
    touched = landed if earlier is None else landed.unionByName(spark.read.parquet(earlier))
    touched = touched.select("order_month").distinct().checkpoint()
    known = landed.unionByName(spark.read.parquet(*sums.values())) if sums else landed
    kpis = touched.join(kpis_from_partials(known), "order_month", "left").fillna({"orders": 0}).checkpoint()
    for month in touched.orderBy("order_month").collect():  # calendar months of a file: few
        draft.replace(kpis.where(F.col("order_month") == month.order_month).coalesce(1), f"{KPIS}/order_month={month.order_month}")
    draft.commit()
    return touched


def read_kpis(spark: SparkSession, root: str) -> DataFrame:
    months = Warehouse(spark, root).folders(f"{KPIS}/")
    return spark.read.parquet(*months.values()).where("orders > 0").select(
        F.col("order_month").cast("date").alias("order_month"), "orders", "active_customers", "revenue",
        "avg_order_value", "avg_trip_distance")


def refresh_changed_months(spark: SparkSession, source_dir: str,
                           tables: tuple[str, ...] = DEFAULT_TRIP_TABLES) -> DataFrame:
    """Land the monthly trip files in order (January, then February), refreshing
    only the touched months after each; return the KPI table after the last.

    Each call starts a new incremental table in its own folder, so the result
    reflects exactly the files landed by this call.
    """
    root = f"{Warehouse.for_mode(spark, INCREMENTAL_MODE).root}/run-{uuid.uuid4().hex[:12]}"
    for t in tables:
        land_trip_file(spark, read_trip_file(spark, table_path(source_dir, t), t), t, root)
    return read_kpis(spark, root)
