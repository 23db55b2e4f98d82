"""Fare estimates: their error on trips that were not learnt from, and odd rows."""

import datetime as dt
import math
import os
from statistics import median

import pytest
from pyspark.sql import functions as F

from orderwell.operators.fares import estimate_fares
from orderwell.plans import inputs, revenue_jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_error_is_half_of_a_constant_guess(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    rows = revenue_jobs.estimate_trip_fares(spark, source).collect()
    assert len(rows) == inputs.trips(spark, source, tables=("trips_2023_02",)).count()
    assert all(math.isfinite(r["estimated_fare"]) for r in rows)
    known = inputs.trips(spark, source, tables=("trips_2023_01",)).where("fare_amount is not null").collect()
    guess = median(r["fare_amount"] for r in known)
    charged = [r for r in rows if r["fare_amount"] is not None]
    error = median(abs(r["estimated_fare"] - r["fare_amount"]) for r in charged)
    assert error <= median(abs(guess - r["fare_amount"]) for r in charged) / 2


def _trips(spark, rows):
    start = dt.datetime(2023, 1, 1)
    return spark.createDataFrame(
        [(start, None if m is None else start + dt.timedelta(minutes=m), d, r, f) for m, d, r, f in rows],
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, "
        "RatecodeID double, fare_amount double")


def test_prices_per_rate_code_and_odd_trips(spark):
    # code 1 costs 3 + 2 a mile + 0.5 a minute, code 2 always 70
    known = [(m, float(d), 1.0, 3 + 2 * d + 0.5 * m) for m in range(1, 12) for d in range(1, 7)]
    known += [(m, float(d), 2.0, 70.0) for m in range(20, 31) for d in range(10, 16)]
    asked = _trips(spark, [(10, 4.0, 1.0, None), (25, 12.0, 2.0, 1.0), (None, 4.0, 2.0, None), (-5, 1e6, 2.0, None),
                           (10, None, None, None), (10, float("nan"), 1.0, None),
                           (10, 4.0, float("nan"), None)])
    got = [r["estimated_fare"] for r in estimate_fares(asked, _trips(spark, known)).collect()]
    assert got[:4] == pytest.approx([16.0, 70.0, 70.0, 70.0])
    assert all(map(math.isfinite, got))


def test_nothing_to_learn_from(spark):
    asked = _trips(spark, [(10, 4.0, 1.0, 20.0)])
    assert estimate_fares(asked, asked.where(F.lit(False))).first()["estimated_fare"] == 0.0
