"""Dimension tables: customers and daily weather."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.schemas import CUSTOMER_COLUMNS


def dim_customers(raw_customers: DataFrame) -> DataFrame:
    """Customer dimension: the raw customers projected, without deduplication."""
    return raw_customers.select(*CUSTOMER_COLUMNS)


def dim_weather_daily(weather_days: DataFrame) -> DataFrame:
    """One row per day, taken whole from the latest fetched document listing it.

    ``weather_days`` is the output of
    :func:`orderwell.sources.weather.scan_weather_documents`. A NULL measure in
    the newest document stays NULL (no filling from older documents). Documents
    with equal ``fetched_at`` are identical copies, so ties do not matter. The
    choice is a grouped ``max_by`` whose partial aggregation runs map-side.
    """
    latest = F.max_by(
        F.struct("temperature_2m_mean", "precipitation_sum", "snowfall_sum"),
        # a document of unknown age counts as older than any other
        F.struct("fetched_at"),
    )
    return (weather_days.groupBy(F.col("day").alias("pickup_date"))
            .agg(latest.alias("_w"))
            .select(
                "pickup_date",
                F.col("_w.temperature_2m_mean").alias("temp_c_mean"),
                F.col("_w.precipitation_sum").alias("precip_mm"),
                F.col("_w.snowfall_sum").alias("snow_mm"),
            ))


def carried_weather(weather: DataFrame, days: int) -> DataFrame:
    """The weather to use on each day: its own, or that of the newest of the ``days`` before it.

    A day counts only with both temperature and precipitation. Every day offers its weather to
    the following ones, so that facts of any size find theirs by an equal date.
    """
    complete = weather.where("temp_c_mean is not null and precip_mm is not null")
    offered = complete.select(F.explode(F.sequence("pickup_date", F.date_add("pickup_date", days))).alias("day"),
                              F.struct(F.col("pickup_date").alias("weather_date"), "temp_c_mean", "precip_mm").alias("w"))
    return offered.groupBy(F.col("day").alias("pickup_date")).agg(F.max("w").alias("w")).select("pickup_date", "w.*")
