"""Merging weather documents into the daily weather table as they land.

The stream keeps, per day, the newest fetch seen so far in its state store
(a streaming ``max_by`` on ``fetched_at``) and emits the days a document
changed. Each batch keeps the days whose fetch is newer than the stored one,
merges them into a table partitioned by month (again keeping the newest
``fetched_at`` per day) and rewrites only the months they fall in. Landing
order does not matter, an older document never replaces a newer one, and a
document landed twice writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderwell.schemas import WEATHER_DOCUMENT_SCHEMA, WEATHER_MEASURES
from orderwell.sources.weather import scan_weather_documents
from orderwell.streaming.merge import read_touched, replace_partitions, table_exists

def newest_per_day(days: DataFrame) -> DataFrame:
    """Per day: the newest fetch's values and its ``fetched_at``, plus the month."""
    newest = F.struct("fetched_at", *WEATHER_MEASURES)
    return (days.groupBy("day").agg(F.max_by(newest, F.col("fetched_at")).alias("w"))
            .select(F.col("day").alias("pickup_date"),
                    F.col("w.temperature_2m_mean").alias("temp_c_mean"),
                    F.col("w.precipitation_sum").alias("precip_mm"),
                    F.col("w.snowfall_sum").alias("snow_mm"),
                    F.col("w.fetched_at").alias("fetched_at")))


def merge_batch(spark: SparkSession, table_dir: str):
    def handle(updated: DataFrame, batch_id: int) -> None:
        updated = updated.withColumn("month", F.trunc("pickup_date", "month"))
        stored_all = spark.read.parquet(table_dir) if table_exists(spark, table_dir) else None
        if stored_all is not None:
            # only days whose newest fetch is newer than the stored one change the table
            known = stored_all.select("pickup_date", F.col("fetched_at").alias("_stored_at"))
            updated = (updated.join(known, "pickup_date", "left")
                              .where(F.col("_stored_at").isNull() | (F.col("fetched_at") > F.col("_stored_at")))
                              .drop("_stored_at"))
        changed = updated.checkpoint(eager=True)
        if changed.isEmpty():
            return
        touched = changed.select("month").distinct()
        stored = read_touched(spark, table_dir, touched, "month")
        rows = changed if stored is None else stored.unionByName(changed)
        merged = (rows.groupBy("pickup_date", "month")
                  .agg(F.max_by(F.struct("fetched_at", "temp_c_mean", "precip_mm", "snow_mm"),
                                F.col("fetched_at")).alias("w"))
                  .select("pickup_date", "w.temp_c_mean", "w.precip_mm", "w.snow_mm", "w.fetched_at", "month")
                  .checkpoint(eager=True))
        replace_partitions(merged, table_dir, "month")
    return handle


def landed_documents(spark: SparkSession, landing_dir: str, files_per_batch: int) -> DataFrame:
    """Stream of newly landed weather documents (Parquet files of the document schema, at any depth)."""
    return (spark.readStream.schema(WEATHER_DOCUMENT_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(landing_dir))


def start_weather_upsert(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                         available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Start merging landed weather documents (Parquet files of the document schema)."""
    docs = landed_documents(spark, landing_dir, files_per_batch)
    writer = (newest_per_day(scan_weather_documents(docs)).writeStream
              .outputMode("update")
              .foreachBatch(merge_batch(spark, table_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_weather_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged daily weather table: pickup_date, temp_c_mean, precip_mm, snow_mm."""
    return spark.read.parquet(table_dir).select(
        F.col("pickup_date").cast("date").alias("pickup_date"), "temp_c_mean", "precip_mm", "snow_mm")
