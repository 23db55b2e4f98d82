"""Loading the landed input tables of a source folder.

A source folder holds one Parquet table per input: the monthly trip files
(``trips_2023_01``, ``trips_2023_02``), ``weather_documents``,
``retail_customers`` and ``retail_orders``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwell.sources.retail import read_retail_customers, read_retail_orders
from orderwell.sources.tables import read_if_exists
from orderwell.sources.trips import DEFAULT_TRIP_TABLES, scan_trip_files, table_path, trip_paths
from orderwell.sources.weather import read_weather_documents, read_weather_json, scan_weather_documents

WEATHER_TABLE = "weather_documents"
RETAIL_CUSTOMERS_TABLE = "retail_customers"
RETAIL_ORDERS_TABLE = "retail_orders"


def trips(spark: SparkSession, source_dir: str, with_source: bool = False,
          tables: tuple[str, ...] = DEFAULT_TRIP_TABLES) -> DataFrame:
    """All monthly trip rows under the trip schema."""
    return scan_trip_files(spark, trip_paths(source_dir, tables), with_source=with_source)


def weather_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed weather documents: the Parquet table, or else the JSON responses
    in the folder ``weather_documents``."""
    table = read_if_exists(lambda path: read_weather_documents(spark, path), table_path(source_dir, WEATHER_TABLE))
    return read_weather_json(spark, f"{source_dir.rstrip('/')}/{WEATHER_TABLE}") if table is None else table


def weather_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per weather document and listed day."""
    return scan_weather_documents(weather_documents(spark, source_dir))


def retail_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_retail_customers(spark, table_path(source_dir, RETAIL_CUSTOMERS_TABLE))


def retail_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_retail_orders(spark, table_path(source_dir, RETAIL_ORDERS_TABLE))
