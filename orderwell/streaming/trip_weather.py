"""Trips beside the weather of their day, as both land.

A trip waits for its day's weather and lands without it once the wait is over.
The weather of a trip depends on its day alone, so no trip is held in memory
or moved: every batch appends its trips once, and a small table says which days
have weather. Of that weather only the earliest usable fetch of a day counts, so
later revisions are forgotten as they arrive. Reading joins the two tables and
leaves out trips that still wait.

Both streams keep their progress in checkpoints, and a repeated batch replaces
its first attempt. Files may land in any order: when a document lands after one
that was fetched later, the day's trips show its weather from then on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderwell.sources.tables import read_if_exists
from orderwell.sources.weather import scan_weather_documents
from orderwell.streaming.ingest import FILES_PER_BATCH, landed_files, read_landed
from orderwell.streaming.weather_upsert import landed_documents

# Days from the start of a trip's day in which a document with its weather must be fetched.
WAIT_DAYS = 21

TRIPS, WEATHER, CLOCK = "trips", "weather", "clock"


def wait_ends(day: str):
    """The moment from which trips of ``day`` no longer wait."""
    return F.date_add(day, WAIT_DAYS).cast("timestamp_ntz")


def earliest_per_day(days: DataFrame) -> DataFrame:
    """Per day the values of its earliest fetch; copies of a document count once."""
    first = F.min(F.struct("weather_fetched_at", "temp_c_mean", "precip_mm"))
    return days.groupBy("day").agg(first.alias("w")).select("day", "w.*")


def usable_weather(docs: DataFrame) -> DataFrame:
    """Per day the earliest of ``docs`` that was fetched while trips of that day waited."""
    fetched = F.col("fetched_at")
    days = scan_weather_documents(docs).where((fetched >= F.col("day").cast("timestamp_ntz")) & (fetched < wait_ends("day")))
    return earliest_per_day(days.select("day", fetched.alias("weather_fetched_at"),
                                        F.col("temperature_2m_mean").alias("temp_c_mean"),
                                        F.col("precipitation_sum").alias("precip_mm")))


def trip_batch(spark: SparkSession, table_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in batch.collect()]
        if paths:
            (read_landed(spark, paths).where("tpep_pickup_datetime is not null")
             .select(F.col("tpep_pickup_datetime").alias("pickup_at"), "PULocationID", "total_amount")
             .write.mode("overwrite").parquet(f"{table_dir}/{TRIPS}/batch_id={batch_id}"))
    return handle


def weather_batch(spark: SparkSession, table_dir: str):
    def handle(docs: DataFrame, batch_id: int) -> None:
        days = usable_weather(docs)
        stored = read_if_exists(spark.read.parquet, f"{table_dir}/{WEATHER}")
        if stored is not None:
            known = (stored.where(F.col("batch_id") < batch_id).groupBy("day")
                     .agg(F.min("weather_fetched_at").alias("_known_at")))
            days = (days.join(known, "day", "left")
                    .where(F.col("_known_at").isNull() | (F.col("weather_fetched_at") < F.col("_known_at")))
                    .drop("_known_at").checkpoint())
        days.coalesce(1).write.mode("overwrite").parquet(f"{table_dir}/{WEATHER}/batch_id={batch_id}")
        # the clock moves last, so that no wait ends before the weather of its day is stored
        (docs.agg(F.max("fetched_at").alias("reached")).coalesce(1)
         .write.mode("overwrite").parquet(f"{table_dir}/{CLOCK}/batch_id={batch_id}"))
    return handle


def start_trips_with_weather(spark: SparkSession, trips_dir: str, documents_dir: str, table_dir: str, checkpoint_dir: str,
                             available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> list[StreamingQuery]:
    """Start the trip stream and the weather stream; with ``available_now`` both stop once all landed files are in."""
    root = table_dir.rstrip("/")
    when = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    streams = {TRIPS: (landed_files(spark, trips_dir, files_per_batch), trip_batch),
               WEATHER: (landed_documents(spark, documents_dir, files_per_batch), weather_batch)}
    return [rows.writeStream.foreachBatch(batch(spark, root)).option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .trigger(**when).start() for name, (rows, batch) in streams.items()]


def read_trips_with_weather(spark: SparkSession, table_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Trips that have their day's weather or no longer wait for it.

    The newest fetch landed so far tells the time. ``as_of`` is a later time known to
    have been reached, for when documents stop coming.
    """
    root = table_dir.rstrip("/")
    trips = spark.read.parquet(f"{root}/{TRIPS}").drop("batch_id").withColumn("day", F.to_date("pickup_at"))
    none_yet = spark.createDataFrame([], "day date, weather_fetched_at timestamp_ntz, temp_c_mean double, precip_mm double")
    weather = read_if_exists(spark.read.parquet, f"{root}/{WEATHER}")
    clock = read_if_exists(spark.read.parquet, f"{root}/{CLOCK}")
    times = [as_of, clock and clock.agg(F.max("reached")).first()[0]]
    reached = F.lit(max((t for t in times if t), default=None)).cast("timestamp_ntz")
    # one row a day, however many trips or documents there are
    days = F.broadcast(none_yet if weather is None else earliest_per_day(weather))
    return (trips.join(days, "day", "left")
            .where(F.col("weather_fetched_at").isNotNull() | (wait_ends("day") <= reached)).drop("day"))
