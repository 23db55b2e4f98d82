"""Retail customer and order exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderwell.schemas import CUSTOMER_COLUMNS, RETAIL_ORDER_COLUMNS


def read_retail_customers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*CUSTOMER_COLUMNS)


def read_retail_orders(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*RETAIL_ORDER_COLUMNS)
