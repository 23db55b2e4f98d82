"""Code lookups and constants of the order model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trip payment codes that name a sales channel; every other code is "other".
PAYMENT_CHANNELS = {1: "card", 2: "cash"}
OTHER_CHANNEL = "other"

# Constants a trip row takes when mapped to the order record.
TRIP_PRODUCT_CATEGORY = "Taxi Ride"
TRIP_SIGNUP_DATE = "2020-01-01 00:00:00"
TRIP_COUNTRY = "US"
UNKNOWN_LOCATION = -1
UNKNOWN_VENDOR = 0

# Run labels of the two build modes.
TRIP_DATASET_KEY = "nyc_taxi_weather"
RETAIL_DATASET_KEY = "synthetic_fallback"


def payment_channel(code: Column | str) -> Column:
    """Map a payment code to card, cash or other (NULL and unknown codes too)."""
    code = F.col(code) if isinstance(code, str) else code
    out = None
    for value, label in PAYMENT_CHANNELS.items():
        out = (F.when(code == value, label) if out is None else out.when(code == value, label))
    return out.otherwise(OTHER_CHANNEL)


def vendor_key(vendor: Column | str) -> Column:
    """A trip's vendor as customer key; a missing vendor is 0."""
    vendor = F.col(vendor) if isinstance(vendor, str) else vendor
    return F.coalesce(vendor.cast("bigint"), F.lit(UNKNOWN_VENDOR).cast("bigint"))
