"""What a trip should cost, learnt from other trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.functions.money import clean_double
from orderwell.operators.analytics import plane_fit
from orderwell.operators.joins import dimension_join

# Trips beyond these are not priced by distance and time.
MAX_MILES = 100
MAX_MINUTES = 180
# Trips a rate code needs for prices of its own.
MIN_TRIPS = 30


def _measured(trips: DataFrame) -> DataFrame:
    """Add ``rate``, ``miles`` and ``minutes``; the last two are NULL where either is implausible."""
    miles = F.col("trip_distance")
    minutes = F.timestamp_diff("SECOND", "tpep_pickup_datetime", "tpep_dropoff_datetime") / 60
    plausible = (miles > 0) & (miles <= MAX_MILES) & (minutes > 0) & (minutes <= MAX_MINUTES)
    return trips.withColumns({"rate": F.coalesce(clean_double("RatecodeID").cast("bigint"), F.lit(-1).cast("bigint")),
                              "miles": F.when(plausible, miles), "minutes": F.when(plausible, minutes)})


def estimate_fares(trips: DataFrame, known: DataFrame) -> DataFrame:
    """``trips`` with ``estimated_fare``, from the fares of the ``known`` trips only.

    A fare is a start price plus prices per mile and minute, fitted by least
    squares per rate code; rare codes take the prices of all trips. A trip whose
    distance or duration is missing or implausible gets the mean fare of its
    rate code. Refunds are no prices and are not learnt from.
    """
    priced = _measured(known).where("fare_amount > 0 and miles is not null and not isnan(fare_amount)")
    prices = plane_fit(priced, "fare_amount", "miles", "minutes", "rate").where(f"n >= {MIN_TRIPS}").drop("n", "r_squared")
    general = plane_fit(priced, "fare_amount", "miles", "minutes").first()

    def value(name: str):
        return F.coalesce(name, F.lit(general[name]).cast("double"), F.lit(0.0))

    fare = value("intercept") + value("coef1") * F.col("miles") + value("coef2") * F.col("minutes")
    # a code without a unique fit has no prices per mile and minute, only a mean
    fitted = F.when(F.col("mean").isNull() | F.col("intercept").isNotNull(), F.when(fare < 0, 0.0).otherwise(fare))
    return (dimension_join(_measured(trips), prices, ["rate"])
            .withColumn("estimated_fare", F.coalesce(fitted, value("mean"))).select(*trips.columns, "estimated_fare"))
