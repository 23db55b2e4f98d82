"""Landed daily-weather documents.

A document holds parallel daily lists (``time`` and one list per measure).
Scanning zips the lists into one row per document and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwell.schemas import WEATHER_DOCUMENT_SCHEMA, WEATHER_MEASURES


def read_weather_documents(spark: SparkSession, path: str) -> DataFrame:
    """Weather documents stored as a Parquet table, one row per landed response."""
    return spark.read.parquet(path)


def read_weather_json(spark: SparkSession, path: str) -> DataFrame:
    """Weather documents landed as JSON files at any depth below ``path``, one document per file.

    Responses as served do not say when they were fetched; they take the time
    their file was written. Files written at the same moment, as storage with coarse
    times shows them, follow each other by a microsecond in the order of their paths.
    """
    docs = spark.read.schema(WEATHER_DOCUMENT_SCHEMA).option("multiLine", True).option("recursiveFileLookup", True).json(path)
    files = docs.select("*", F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("_written"),
                        F.col("_metadata.file_path").alias("_path"))
    place = F.row_number().over(Window.partitionBy("_written").orderBy("_path"))
    seen = F.col("_written") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (place / 1_000_000).cast("decimal(18,6)"))
    return files.withColumn("fetched_at", F.coalesce("fetched_at", seen)).select(*docs.columns)


def scan_weather_documents(docs: DataFrame) -> DataFrame:
    """One row per document and list position of ``daily.time``.

    Columns: fetched_at, day, temperature_2m_mean, precipitation_sum,
    snowfall_sum. A NULL element gives NULL; a missing or NULL measure list gives
    NULL on every day of its document. Dates are parsed strictly: text that is
    not an ISO date fails the job. Values keep the document's units.
    """
    daily_fields = set(docs.schema["daily"].dataType.fieldNames())
    n_days = F.size(F.col("daily.time"))
    lists = [F.col("daily.time").alias("t")]
    for m in WEATHER_MEASURES:
        empty = F.array_repeat(F.lit(None).cast("double"), F.greatest(n_days, F.lit(0)))
        src = F.col(f"daily.{m}").cast("array<double>") if m in daily_fields else None
        lists.append((F.coalesce(src, empty) if src is not None else empty).alias(m))
    zipped = docs.select(
        "fetched_at",
        F.inline(F.arrays_zip(*lists)),
    )
    parsed = F.try_to_date(F.col("t"), "yyyy-MM-dd")
    day = F.when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparseable weather date: "), F.coalesce(F.col("t"), F.lit("NULL")))),
    ).otherwise(parsed)
    return zipped.select(
        "fetched_at",
        day.cast("date").alias("day"),
        *[F.col(m) for m in WEATHER_MEASURES],
    )
