"""Landing trip exports whose pickup times are text.

Rows with an unreadable time stay in the landed table, without a pickup time. The reject
table lists each of them once, with its file, column, text and reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.operators.timestamps import read_timestamp
from orderwell.sources.tables import Warehouse

# One table of each kind per export.
LANDED, REJECTS = "text_trips", "rejects"


def land_text_export(export: DataFrame, source: str, warehouse: Warehouse, column: str = "pickup_text") -> None:
    """Land one export: its rows with ``pickup_at``, and the reject table beside them.

    Both tables replace those of an earlier landing of ``source`` in one step, so landing the
    same export again changes nothing.
    """
    draft = warehouse.draft()
    read = export.withColumn("_read", read_timestamp(F.col(column))).select(
        F.lit(source).alias("source"), *export.columns, F.col("_read.at").alias("pickup_at"),
        F.col("_read.reason").alias("reject_reason"))
    landed = draft.replace(read, f"{LANDED}/{source}")
    draft.replace(landed.where("reject_reason is not null").select(
        "source", F.lit(column).alias("column_name"), F.col(column).alias("text"), F.col("reject_reason").alias("reason")),
        f"{REJECTS}/{source}")
    draft.commit()


def read_landed(spark: SparkSession, warehouse: Warehouse, kind: str = LANDED) -> DataFrame:
    """All landed rows, or with ``REJECTS`` all rejected ones."""
    return spark.read.parquet(*warehouse.folders(f"{kind}/").values())
