"""Month-partitioned tables that streaming batches update in place.

A batch replaces only the month partitions it touches (dynamic partition
overwrite); every other month keeps its files. Rows to write are checkpointed
first, so a batch may read the partitions it is about to replace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.sources.tables import read_if_exists


def table_exists(spark: SparkSession, path: str) -> bool:
    return read_if_exists(spark.read.parquet, path) is not None


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the ``partition_col`` partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col).parquet(path))


def read_touched(spark: SparkSession, path: str, touched: DataFrame, col: str) -> DataFrame | None:
    """Stored rows of the touched partitions, or None when the table does not exist yet.

    The touched partition values, a few months, become a filter on the partition
    column, so only their files are listed and read.
    """
    if not table_exists(spark, path):
        return None
    values = [r[0] for r in touched.select(col).distinct().collect()]
    chosen = F.col(col).isin([v for v in values if v is not None])
    return spark.read.parquet(path).where(chosen | F.col(col).isNull() if None in values else chosen)
