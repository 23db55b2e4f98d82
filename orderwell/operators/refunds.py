"""Refunds and the charges that they take back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.functions.money import rounded_units, to_units

# What a refund shares with its charge, beside the opposite amount.
SAME_TRIP = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]


def net_daily_rides(trips: DataFrame) -> DataFrame:
    """Per pickup day: rows, pairs of refund and charge, refunds without a charge, rides left and revenue.

    Rows of the same trip and amount are interchangeable, so each such group has as many pairs as
    the smaller of its numbers of refunds and charges. They are counted where they lie and never listed.
    """
    amount = F.nanvl("total_amount", F.lit(None).cast("double"))
    groups = (trips.where("tpep_pickup_datetime is not null")
                   .groupBy(*SAME_TRIP, F.abs(amount).alias("amount"))
                   .agg(F.count("*").alias("rows"), F.count_if(amount < 0).alias("refunds"),
                        F.count_if(amount > 0).alias("charges"), F.sum(to_units("total_amount")).alias("units")))
    pairs = F.least("refunds", "charges")
    days = groups.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date")).agg(
        F.sum("rows").alias("recorded_rows"), F.sum(pairs).alias("voided_trips"),
        F.sum(F.col("refunds") - pairs).alias("open_refunds"), F.coalesce(F.sum("units"), F.lit(0)).alias("revenue"))
    return days.select("pickup_date", "recorded_rows", "voided_trips", "open_refunds",
                       (F.col("recorded_rows") - 2 * F.col("voided_trips") - F.col("open_refunds")).alias("rides"),
                       rounded_units("revenue", 2).alias("revenue"))
