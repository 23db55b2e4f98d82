"""Streaming monthly trip KPIs as trip files land.

Each micro-batch reads its newly landed files (per-file schema
reconciliation, see :mod:`orderwell.streaming.ingest`) and reduces them to
partial aggregates per (month, vendor). Partials are stored per batch in a
table partitioned by month, so the running state survives restarts and a
replayed batch overwrites its own partial instead of adding to it. The months
a batch touches, late trips included (there is no lateness cut-off), are then
recomputed from all stored partials of those months and only their KPI
partitions are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderwell.functions.money import rounded_mean, rounded_units, to_units
from orderwell.operators.conform import trips_to_orders
from orderwell.operators.staging import stage_orders
from orderwell.streaming.ingest import FILES_PER_BATCH, landed_files, read_landed
from orderwell.streaming.merge import read_touched, replace_partitions

PARTIALS = "partials"
KPIS = "kpis"


def partial_aggregates(staged: DataFrame, batch_id: int) -> DataFrame:
    """Per (order_month, vendor): trips, revenue and distance sums in units."""
    return (staged.groupBy(F.trunc("order_date", "month").alias("order_month"), "customer_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum(to_units("net_revenue")).alias("rev_units"),
                 F.count(to_units("net_revenue")).alias("rev_n"),
                 F.sum(to_units("trip_distance")).alias("dist_units"),
                 F.count(to_units("trip_distance")).alias("dist_n"))
            .withColumn("batch_id", F.lit(batch_id).cast("bigint")))


def kpis_from_partials(partials: DataFrame) -> DataFrame:
    """Month KPIs (one row per trip, no vendor fan-out) from stored partials."""
    agg = partials.groupBy("order_month").agg(
        F.sum("trips").alias("orders"),
        F.count_distinct("customer_id").alias("active_customers"),
        F.sum("rev_units").alias("_rev"),
        F.sum("trips").alias("_rev_n"),
        F.sum("dist_units").alias("_dist"),
        F.sum("dist_n").alias("_dist_n"),
    )
    return agg.select(
        "order_month",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("active_customers").cast("bigint").alias("active_customers"),
        rounded_units("_rev", 2).alias("revenue"),
        rounded_mean("_rev", "_rev_n", 2).alias("avg_order_value"),
        rounded_mean("_dist", "_dist_n", 3).alias("avg_trip_distance"),
    )


def kpi_batch(spark: SparkSession, state_dir: str):
    root = state_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in batch.collect()]
        if not paths:
            return
        staged = stage_orders(trips_to_orders(read_landed(spark, paths), id_col=None), rows_distinct=True)
        partial = partial_aggregates(staged, batch_id).checkpoint(eager=True)
        # Replace this batch's partials in the months it touches (idempotent on replay).
        (partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("order_month", "batch_id").parquet(f"{root}/{PARTIALS}"))
        touched = partial.select("order_month").distinct()
        stored = read_touched(spark, f"{root}/{PARTIALS}", touched, "order_month")
        kpis = kpis_from_partials(stored).checkpoint(eager=True)
        replace_partitions(kpis, f"{root}/{KPIS}", "order_month")
    return handle


def start_monthly_kpis(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
                       available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    writer = (landed_files(spark, landing_dir, files_per_batch).writeStream
              .foreachBatch(kpi_batch(spark, state_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_monthly_kpis(spark: SparkSession, state_dir: str) -> DataFrame:
    """The KPI table the stream maintains."""
    return spark.read.parquet(f"{state_dir.rstrip('/')}/{KPIS}").select(
        F.col("order_month").cast("date").alias("order_month"), "orders", "active_customers", "revenue",
        "avg_order_value", "avg_trip_distance")
